"""Fingerprint groups equal a comparison of all pairs of made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrine.llm import simhash
from vitrine.llm.simhash import fingerprint, simhash_components


def components(ids: list[int], prints: list[int], max_bits: int) -> dict[int, int]:
    """The smallest id that links reach, found by comparing all pairs."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, x in zip(ids, prints, strict=True):
            for j, y in zip(ids, prints, strict=True):
                if (x ^ y).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_is_the_majority_of_spark_hashes(spark):
    """Spark's own hash of the shingles gives the same bits."""
    words = ["one", "two", "three", "ﬁve", "one", "two", "three"]
    shingles = [(" ".join(words[i : i + 3]),) for i in range(5)]
    hashes = [h % 2**64 for (h,) in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 5)
    assert fingerprint("  One\ttwo THREE\nﬁve one  two three ", 3) == want
    assert fingerprint("one two", 3) == spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0] % 2**64
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_equals_comparison_of_all_pairs(spark, corpus, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 30)
    monkeypatch.setattr(simhash, "LEAF", 5)
    source = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = source.choices(vocabulary, k=150)
        texts.append(" ".join(words))
        for _ in range(source.choice([0, 1, 8])):
            words = words.copy()
            words[source.randrange(150)] = "changed"
            texts.append(" ".join(words))
    texts += ["", None, "\t", "word", "Word", "very long " * 30_000]
    rows = list(enumerate(texts))
    source.shuffle(rows)
    docs = corpus(rows).withColumn("fingerprint", F.lit("x")).withColumn("component_id", F.lit("y"))
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash_components(docs).collect()}
    prints = [fingerprint(t, 3) for t in texts]
    want = components(list(range(len(texts))), prints, 3)
    assert found == {i: (prints[i], want[i]) for i in range(len(texts))}
    assert len(set(want.values())) < len(texts) - 20


@pytest.mark.parametrize("spread", [64, 12])
def test_search_loses_no_link(spread):
    """Random fingerprints, over all bits and in one narrow cluster, in trees of many shards."""
    source = np.random.default_rng(spread)
    bits = source.integers(0, 2, (3000, 64)) * (np.arange(64) < spread)
    near = bits[:1000] ^ (source.random((1000, 64)) < 0.03)
    prints = np.unique(np.packbits(np.concatenate([bits, near]).astype(np.uint8), axis=1).view(">u8").astype(np.uint64))
    ids, own = np.arange(len(prints)), np.ones(len(prints), dtype=bool)
    links = simhash._shard_links(3)((0,), pd.DataFrame({"fingerprint": prints.view(np.int64), "first_id": ids, "own": own}))
    # One half alone finds the pairs that differ in at most one of its bits.
    high = np.uint64(0xFFFFFFFF00000000)
    a, b = np.nonzero((np.bitwise_count(prints[:, None] ^ prints) <= 3) & (np.bitwise_count((prints[:, None] ^ prints) & high) <= 1))
    want = simhash._joined(ids, a, b)
    got = simhash._joined(ids, links["a"].to_numpy(), links["b"].to_numpy())
    assert (got[a] == got[b]).all() and len(np.unique(want)) >= len(np.unique(got))


def test_rows_without_id_and_repeated_rows(spark, corpus):
    text = "the same words in every row of this table"
    rows = simhash_components(corpus([(None, text), (5, text), (5, text), (7, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, None), (5, 5), (5, 5), (7, 5)]


def test_empty_table(spark, corpus):
    assert simhash_components(corpus([])).collect() == []
