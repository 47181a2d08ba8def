"""Whitening of embeddings, fitted on distinct vectors that are weighted by how often they occur.

1. Embeddings are rounded down to a grid of whole numbers, so that equal
   vectors meet. Each distinct vector is kept once, with its number of copies.
2. Means are taken from exact integer sums. Every task centres its vectors,
   weights them and multiplies them with themselves; the products are added up
   to one covariance matrix, whose size depends on the number of dimensions alone.
3. The matrix's eigenvectors, scaled by the square roots of the eigenvalues,
   turn each distinct vector into whitened values once. A join hands them to
   every row that holds the vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the largest eigenvalue below which a component has no variance but rounding noise.
LEAST_VARIANCE = 1e-10


def on_grid(embedding: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """The entries times ``steps``, rounded down, plus ``shift``; null if the vector or an entry is null or not finite."""
    entries = embedding.cast("array<double>")
    whole = F.transform(entries, lambda c: F.floor(c * steps) + shift)
    odd = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~odd, whole)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _products(values: Callable[[pa.RecordBatch], np.ndarray]):
    """The weighted sum of each vector's products with itself, one row of the matrix at a time, for a whole task."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                rows = values(batch)
                total = total + (rows.T * batch["weight"].to_numpy()) @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))], ["i", "products"])

    return of_batches


def _covariance(vectors: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], n: int, width: int) -> np.ndarray:
    """The covariance of centred vectors; the driver receives one number for each pair of dimensions."""
    parts = vectors.mapInArrow(_products(values), "i int, products array<double>")
    sums = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product"))
    out = np.zeros((width, width))
    for i, j, product in sums.collect():
        out[i, j] = product / n
    return out


def _deviation(offsets: np.ndarray, n: int, rest: np.ndarray) -> pa.Array:
    """The exact sum of (n * offset - rest)**2 for each vector."""
    reach = n * (int(np.abs(offsets).max(initial=0)) + 1)
    exact = np.int64 if reach * reach * len(rest) < 2**63 else object
    scaled = offsets.astype(exact) * n - rest.astype(exact)
    return pa.array([Decimal(x) for x in (scaled * scaled).sum(axis=1).tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> DataFrame:
    """Project vectors of whole numbers on their strongest components, each scaled to a variance of one.

    Takes (vec_id, x array<long>) and any other columns. Returns one row for
    each row with a whole vector: vec_id, n (the weight of all fitted vectors),
    deviation (sum over dimensions of (n * x - total of x)**2, exact), whitened
    and explained (per component: value, and share of the variance, falling)
    and identity_error (largest entry of the whitened values' covariance minus
    the identity matrix). With ``count_copies`` off, each distinct vector has a
    weight of one in the fit.

    Rows without a vector or with an empty one are left out, and so are those with another number of
    entries than most (than the longer ones, if two numbers are equally common).
    Components without variance can't be scaled and are left out, so equal
    vectors alone give empty lists. Rows that repeat an id or have none are
    returned like any other. An empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", "x").where("size(x) > 0")
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = vectors.groupBy("x").agg(weight.alias("weight"), F.count("*").alias("copies")).checkpoint()
    common = distinct.groupBy(F.size("x").alias("width")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("width")).first()
    width = common["width"] if common else 0
    distinct = distinct.where(F.size("x") == width)

    sums = distinct.select(F.posexplode("x").alias("j", "x"), "weight").groupBy("j").agg(F.sum(F.col("x") * F.col("weight")), F.sum("weight"))
    sums = sorted(sums.collect())
    n = sums[0][2] if sums else 1
    # Whole parts of the means are taken off first, so that no digit is lost.
    floors, rest = np.array([divmod(total, n) for _, total, _ in sums], dtype=np.int64).reshape(-1, 2).T
    centred = lambda batch: (_matrix(batch, "x") - floors) - rest / n

    covariance = _covariance(distinct, centred, n, len(floors))
    values, directions = np.linalg.eigh(covariance)
    strong = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_VARIANCE * values[-1]]
    scaled = directions[:, strong] / np.sqrt(values[strong])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [batch["x"], batch["weight"], _deviation(_matrix(batch, "x") - floors, n, rest), pa.array(list(centred(batch) @ scaled))]
                yield pa.RecordBatch.from_arrays(found, ["x", "weight", "deviation", "whitened"])

    whitened = distinct.mapInArrow(project, "x array<long>, weight long, deviation decimal(38,0), whitened array<double>").checkpoint()
    identity = np.eye(len(strong))
    error = np.abs(_covariance(whitened, lambda batch: _matrix(batch, "whitened"), n, len(strong)) - identity).max(initial=0.0)
    shares = F.array(*(F.lit(float(values[i] / np.trace(covariance))) for i in strong)).cast("array<double>")
    return vectors.join(whitened, "x").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(float(error)).alias("identity_error")
    )
