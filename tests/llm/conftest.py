"""Helpers for tests on small made-up corpora."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark):
    """A documents table from (doc_id, text) pairs."""

    def make(rows):
        full = [(i, t, "en", "web", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
