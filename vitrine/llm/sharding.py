"""Place documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the document's id and the child's
own name, divided by the child's weight; the smallest wins. A change of weights
below one region leaves all other regions' draws as they are, so documents move
only into or within the subtree that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.expressions import unused

#: Weights of the shards of each rack of each region.
Tree = tuple[tuple[tuple[float, ...], ...], ...]

#: Two regions of two racks of two shards.
EIGHT_SHARDS: Tree = (((1.0, 1.0), (1.0, 1.0)), ((1.0, 1.0), (1.0, 1.0)))

#: Rows of a shard that are numbered together.
NUMBERED_ROWS = 100_000


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """Add one shard in a region of its own, so that documents move into the new shard and nowhere else."""
    return (*tree, ((weight,),))


def _winner(key: Column, names: list[str], weights: list[float]) -> Column:
    """The index of the child with the smallest weighted draw."""
    unit = lambda name: (F.pmod(F.xxhash64(key, F.lit(name)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    draws = [F.struct((-F.log(unit(n)) / w).alias("draw"), F.lit(i).alias("child")) for i, (n, w) in enumerate(zip(names, weights, strict=True)) if w > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key; shards are counted from 0 through the tree. Rows without a key share one shard."""
    region = _winner(key, [f"{r}" for r in range(len(tree))], [sum(map(sum, racks)) for racks in tree])
    shard, first = None, 0
    for r, racks in enumerate(tree):
        rack = _winner(key, [f"{r}.{k}" for k in range(len(racks))], [sum(shards) for shards in racks])
        for k, shards in enumerate(racks):
            own = F.lit(first) + _winner(key, [f"{r}.{k}.{s}" for s in range(len(shards))], list(shards))
            here = (region == r) & (rack == k)
            shard = F.when(here, own) if shard is None else shard.when(here, own)
            first += len(shards)
    return shard.cast("int")


def shard_documents(docs: DataFrame, tree: Tree = EIGHT_SHARDS) -> DataFrame:
    """Add shard, grown_shard (with one more shard) and slot, the row's place in its shard from 0 without gaps.

    Takes doc_id and any other columns but these three, which are replaced. The
    id alone decides the shard, so repeated rows go to the same one and each gets
    a slot of its own. Slots follow a hash of the id: a shard is numbered in
    parts of bounded size, whose offsets are summed from their row counts.
    """
    docs = docs.drop("shard", "grown_shard", "slot")
    own = unused(docs, "_slots")
    part, offset, row = f"{own}_part", f"{own}_offset", f"{own}_row"
    parts = 1 + docs.count() // NUMBERED_ROWS
    placed = docs.withColumns({
        "shard": shard_of(F.col("doc_id"), tree),
        "grown_shard": shard_of(F.col("doc_id"), with_new_region(tree)),
        part: F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(parts)),
    })
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", part).agg(F.count("*").alias("n"))
        .select("shard", part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(offset))
    )
    order = Window.partitionBy("shard", part).orderBy("doc_id")
    return (
        placed.withColumn(row, F.row_number().over(order))
        .join(offsets, ["shard", part])
        .select(*(c for c in docs.columns), "shard", "grown_shard", (F.col(offset) + F.col(row) - 1).alias("slot"))
    )
