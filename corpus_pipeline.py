"""Prepare a corpus for training: quality, near duplicates, benchmark leaks, mixture, shards.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each stage's result as Parquet under the session's checkpoint folder and hands
what it reads back to the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import contamination
from vitrine.llm.expressions import unused
from vitrine.llm.jobs import mix
from vitrine.llm.near_duplicates import near_duplicate_components
from vitrine.llm.quality_rules import quality_verdicts
from vitrine.llm.sharding import shard_documents


def _identity() -> Column:
    """The doc_id; rows without one get a number above 2**62 that follows from their text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _identity())


def _without(docs: DataFrame, rejected: DataFrame, once: bool = False) -> DataFrame:
    """The documents that are not among the rejected; with ``once``, one row of each id and text."""
    key = unused(docs, "_identity")
    left = docs.withColumn(key, _identity()).join(rejected.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti")
    if once:
        digest = unused(docs, "_digest")
        left = left.withColumn(digest, F.xxhash64("text")).dropDuplicates([key, digest])
    return left.select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rule or a risk-controlled cutoff of their language."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(docs, quality_verdicts(_identified(docs), labels).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles, and one row of each that is repeated."""
    return _without(docs, near_duplicate_components(_identified(docs)).where("not kept"), once=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, contamination(_identified(docs), benchmark).where("contaminated"))


def draw_mixture_sample(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that tokens meet the target shares of source, language and topic."""
    return mix(docs).where("_mix.drawn").select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", draw_mixture_sample),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the sharded corpus."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the pipeline")
    target = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
