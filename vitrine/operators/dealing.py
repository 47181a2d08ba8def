"""Dealing rows out by key into tasks of bounded memory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a table that one task sorts, joins or counts at a time.
TASK_ROWS = 250_000


def parts_for(*tables: DataFrame) -> int:
    """As many partitions as any shuffle has, or more where they would hold over ``TASK_ROWS`` rows of the largest table.

    Rows are counted, since compressed bytes say little about them; for Parquet files that takes only the footers.
    """
    counts = reduce(DataFrame.unionByName, (df.agg(F.count("*").alias("n")) for df in tables))
    rows = counts.agg(F.max("n")).first()[0]
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def deal_out(df: DataFrame, *keys: str, parts: int | None = None) -> DataFrame:
    """Deal the rows out by ``keys`` into ``parts`` partitions, or as many as ``df`` needs, and keep all of them.

    Without a number, Spark merges partitions that are small as compressed
    bytes.  Sorted ids compress so well that a merged partition can hold
    millions of rows, which are then sorted, joined and counted in one task's memory.
    Tables that are joined later should have the same number.
    """
    return df.repartition(parts or parts_for(df), *keys)
