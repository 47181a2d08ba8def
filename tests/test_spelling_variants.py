"""Spelling variants against a brute-force fold of the validated values."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from tests.conftest import data_dir
from vitrine.plans.quality import SPELLING_COLUMNS, spelling_variants
from vitrine.sources.store import open_store


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, folder):
    store = open_store(spark, data_dir(folder))
    want = set()
    for table, column in SPELLING_COLUMNS:
        counts = Counter(r[0] for r in store.table(table).select(column).collect() if r[0] is not None)
        groups: dict[str, list[str]] = {}
        for value in counts:
            groups.setdefault(unicodedata.normalize("NFC", value).strip().casefold(), []).append(value)
        for folded, raws in groups.items():
            if len(raws) > 1:
                want |= {(table, column, raw, folded, counts[raw], len(raws)) for raw in raws}
    got = {tuple(r) for r in spelling_variants(store).collect()}
    assert got == want
    assert got  # the shop's tables do carry variants
