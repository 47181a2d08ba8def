"""Mix sources, languages and topics to target shares of tokens by raking (iterative proportional fitting).

Tokens are summed per cell, a cell being one combination of source, language
and topic. Each sweep scales the cells to the targets of one dimension after
the other until all marginals agree. A document is then drawn with a probability
in proportion to its cell's factor. Rows are never repeated, so a rare value that
is wanted more often than it occurs is drawn whole and misses its target, instead
of shrinking the rest of the sample to its own size.

The cells are aggregated before anything else, so a source that holds a third
of all documents is a handful of rows here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import spaced_words, unused

#: A text belongs to the first topic whose pattern it holds, else to "general".
TOPIC_PATTERNS = {
    "legal": r"(?i)\blicen[sc]ed? |copyright|all rights reserved",
    "contact": r"[A-Za-z0-9._-]@[A-Za-z0-9-]+\.[a-z]|\+[0-9]{2} ?[0-9]",
    "tabular": r" \| [^\n|]* \| ",
}

#: Cells that one task scales. As many are also broadcast to the documents; more are joined by a shuffle.
CELLS_PER_TASK = 100_000

#: The share of the mixture that may be missing because rare cells are drawn whole.
MISSING = 0.02


def topic(text: Column) -> Column:
    """The topic of a whole text; null is "general"."""
    found = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in TOPIC_PATTERNS.items()]
    return F.coalesce(*found, F.lit("general"))


def _value(column: Column) -> Column:
    return F.coalesce(F.nullif(column.cast("string"), F.lit("")), F.lit("unknown"))


def token_cells(docs: DataFrame, dimensions: dict[str, Column], text: str = "text") -> DataFrame:
    """Tokens (words) of each combination of the dimensions; null and empty values are "unknown"."""
    keys = [_value(column).alias(name) for name, column in dimensions.items()]
    tokens = F.sum(F.size(spaced_words(F.col(text)))).cast("double")
    return docs.groupBy(*keys).agg(tokens.alias("tokens")).where("tokens > 0")


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """(value, share): shares in proportion to the tokens of each value, raised to ``power``.

    A power of 1 keeps the present shares; a smaller one moves tokens from large values to small ones.
    """
    return cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def _target(cells: DataFrame, dimension: str, wanted: float | dict[str, float]) -> DataFrame:
    if isinstance(wanted, dict):
        return cells.sparkSession.createDataFrame([(v, float(share)) for v, share in wanted.items()], "value string, share double")
    return tempered_shares(cells, dimension, wanted)


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, sweeps: int = 50) -> DataFrame:
    """Add ``factor``, by which to scale each cell's tokens so that every marginal meets its target, and the gaps that remain.

    ``targets`` maps a dimension to (value, share). Shares count relative to
    their sum over the values that occur; a value without a target gets nothing.
    Sweeps end when no marginal is off by more than ``tolerance`` of all tokens.
    Targets can contradict each other, for instance where every source has one
    language. Sweeps then end when they no longer improve, or after ``sweeps``.
    ``<dimension>_target`` is the share that the cell's value should have, and
    ``<dimension>_gap`` by how much the share it has is larger.
    """
    n, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    # In as few parts as their number needs, a sweep over the cells shuffles little or nothing.
    parts = 1 + n // CELLS_PER_TASK
    cells = cells.coalesce(parts)
    for name, target in targets.items():
        shares = cells.select(name).distinct().join(target.withColumnRenamed("value", name), name, "left").fillna(0.0, ["share"])
        whole = shares.agg(F.sum("share")).first()[0]
        cells = cells.join(shares.select(name, (F.col("share") / F.lit(whole)).alias(f"{name}_target")), name)
    if not total:
        return cells.withColumns({"factor": F.lit(0.0)} | {f"{name}_gap": F.lit(0.0) for name in targets})
    cells = cells.withColumn("scaled", F.col("tokens") / total).checkpoint().coalesce(parts)
    furthest = math.inf
    for _ in range(sweeps):
        for name in targets:
            got = cells.groupBy(name).agg(F.sum("scaled").alias("got"))
            step = F.when(F.col("got") > 0, F.col(f"{name}_target") / F.col("got")).otherwise(0.0)
            cells = cells.join(got, name).withColumn("scaled", F.col("scaled") * step).drop("got")
        cells = cells.checkpoint().coalesce(parts)
        before, furthest = furthest, max(_gap(cells, "scaled", name).agg(F.max(F.abs(f"{name}_gap"))).first()[0] for name in targets)
        if furthest <= tolerance or before - furthest < tolerance / 100:
            break
    return _with_gaps(cells, "scaled", list(targets)).withColumn("factor", F.col("scaled") * total / F.col("tokens")).drop("scaled")


def _gap(cells: DataFrame, share: str, name: str) -> DataFrame:
    """(value, gap): the sum of the shares of each value of a dimension, less its target."""
    return cells.groupBy(name).agg((F.sum(share) - F.first(f"{name}_target")).alias(f"{name}_gap"))


def _with_gaps(cells: DataFrame, share: str, dimensions: list[str]) -> DataFrame:
    found = cells
    for name in dimensions:
        found = found.join(_gap(cells, share, name), name)
    return found


def whole_from(cells: DataFrame, missing: float = MISSING, least_drawn: float = 0.0) -> float:
    """The factor from which on cells are drawn whole; smaller factors are drawn in proportion to it.

    The lower it is, the larger the sample and the more tokens rare cells lack.
    It is the lowest at which they lack at most the share ``missing`` of the
    mixture, and lower still where less than ``least_drawn`` of all tokens
    would be drawn.
    """
    # Cells of nearly equal factors count as one, so that a bounded number reaches the driver.
    level = F.floor(F.log2("factor") * 64)
    rows = cells.where("factor > 0").groupBy(level).agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("factor")), F.min("factor"), F.max("factor")).collect()
    if not rows:
        return 1.0
    levels = [(tokens, wanted / tokens) for _, tokens, wanted, _, _ in rows]
    tokens, wanted = sum(t for t, _ in levels), sum(t * f for t, f in levels)

    def enough(scale: float) -> bool:
        lacking = sum(t * max(0.0, f - scale) for t, f in levels)
        return lacking <= missing * wanted or sum(t * min(1.0, f / scale) for t, f in levels) < least_drawn * tokens

    low, high = min(r[3] for r in rows), max(r[4] for r in rows)
    if enough(low):
        return low
    for _ in range(50):
        middle = math.sqrt(low * high)
        low, high = (low, middle) if enough(middle) else (middle, high)
    return high


def draw_mixture(
    docs: DataFrame,
    dimensions: dict[str, Column],
    targets: dict[str, float | dict[str, float]],
    seed: int = 0,
    text: str = "text",
    missing: float = MISSING,
    least_drawn: float = 0.0,
) -> DataFrame:
    """Add _mix: the dimensions' values, the gap of each, the probability of the document and whether it is drawn.

    ``targets`` gives each dimension either the weights of its values, where a
    value that isn't named gets nothing, or a power: its present shares raised to
    it are the target. ``<dimension>_gap`` is the share of the drawn tokens that
    the document's value is expected to have, less its target; it is null where
    the cell has no tokens.

    No document is drawn twice, so a wanted value that is rare limits the sample.
    Up to the share ``missing`` of the mixture may be lacking for a larger one.
    With ``least_drawn`` at least that share of all tokens is drawn, at the
    expense of the targets.

    Takes doc_id, the text and the columns that ``dimensions`` use; other
    columns pass through. The draw depends on doc_id and seed alone: rows that
    repeat a doc_id within a cell are drawn together, and so are rows without
    one. A text without words has no tokens to balance and is drawn whenever its
    cell is; where the whole cell has none, it is always drawn.
    """
    cells = token_cells(docs, dimensions, text).checkpoint()
    n = cells.count()
    cells = cells.coalesce(1 + n // CELLS_PER_TASK)
    factors = rake(cells, {name: _target(cells, name, targets[name]) for name in dimensions})
    factors = factors.withColumn("p", F.least(F.lit(1.0), F.col("factor") / whole_from(factors, missing, least_drawn)))
    whole = factors.agg(F.sum(F.col("tokens") * F.col("p"))).first()[0]
    drawn = factors.withColumn("share", F.col("tokens") * F.col("p") / F.lit(whole)).drop(*(f"{name}_gap" for name in dimensions))
    factors = _with_gaps(drawn, "share", list(dimensions))
    own = unused(docs, "_mixing")
    keys, gaps = [f"{own}_value_{name}" for name in dimensions], [f"{name}_gap" for name in dimensions]
    factors = factors.select(*(F.col(n).alias(k) for n, k in zip(dimensions, keys, strict=True)), F.struct("p", *gaps).alias(own))
    if n <= CELLS_PER_TASK:
        factors = F.broadcast(factors)
    placed = docs.withColumns({k: _value(c) for k, c in zip(keys, dimensions.values(), strict=True)})
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    probability = F.coalesce(F.col(own)["p"], F.lit(1.0))
    mixed = F.struct(
        *(F.col(k).alias(n) for n, k in zip(dimensions, keys, strict=True)),
        *(F.col(own)[gap].alias(gap) for gap in gaps),
        probability.alias("probability"),
        (chance < probability).alias("drawn"),
    )
    return placed.join(factors, keys, "left").select(*(docs[f"`{c}`"] for c in docs.columns if c != "_mix"), mixed.alias("_mix"))
