"""Whitened embeddings equal a direct computation on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.whitening import on_grid, whiten

VECTORS = "vec_id long, embedding array<float>, weight string, x string, copies int"


def made_up(n: int = 60, width: int = 5) -> list[list[float]]:
    """Correlated vectors, a third of which are copies of the first."""
    random = np.random.default_rng(1)
    rows = random.normal(size=(n, width)) @ random.normal(size=(width, width))
    rows[::3] = rows[0]
    return rows.astype(np.float32).tolist()


def whitened(spark, rows, **options):
    """Rows carry columns named like the operator's own."""
    table = spark.createDataFrame([(i, v, "a", "b", 7) for i, v in rows], VECTORS)
    return whiten(table.drop("x").withColumn("x", on_grid(F.col("embedding"))), **options).collect()


@pytest.mark.parametrize("count_copies", [True, False])
def test_equals_direct_computation(spark, count_copies):
    vectors = made_up()
    found = {r["vec_id"]: r for r in whitened(spark, list(enumerate(vectors)), components=3, count_copies=count_copies)}
    x = np.floor(np.array(vectors, dtype=np.float64) * 64).astype(np.int64) + 1_000_000
    fitted = x if count_copies else np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    strongest = np.argsort(-values)[:3]
    want = (x - total / n) @ directions[:, strongest] / np.sqrt(values[strongest])
    got = np.array([found[i]["whitened"] for i in range(len(x))])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(found[0]["explained"], values[strongest] / values.sum())
    assert found[0]["identity_error"] < 1e-9
    assert [int(found[i]["deviation"]) for i in range(len(x))] == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_unfit_vectors_are_left_out(spark):
    good = made_up(12)
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = whitened(spark, [*enumerate(good), *((100 + i, v) for i, v in enumerate(odd)), (None, good[1]), (3, good[3])])
    assert sorted(r["vec_id"] for r in rows if r["vec_id"] is not None) == sorted([*range(12), 3])
    assert len(rows) == 14 and rows[0]["n"] == 14


def test_vectors_without_variance_have_no_components(spark):
    rows = whitened(spark, [(i, [1.0, 2.0]) for i in range(4)])
    assert [(r["whitened"], r["explained"], int(r["deviation"]), r["identity_error"]) for r in rows] == [([], [], 0, 0.0)] * 4


def test_empty_table(spark):
    assert whitened(spark, []) == []


def test_deviations_beyond_64_bits_are_exact(spark):
    table = spark.createDataFrame([(1, [0]), (2, [3_000_000_000]), (3, [3])], "vec_id long, x array<long>")
    found = {r["vec_id"]: int(r["deviation"]) for r in whiten(table).collect()}
    assert found == {1: 3_000_000_003**2, 2: 5_999_999_997**2, 3: 2_999_999_994**2}
