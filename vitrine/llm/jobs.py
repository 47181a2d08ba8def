"""Corpus operators applied to the tables of a folder with production parameters.

Every function takes (spark, folder), reads the whole of <folder>/<table>.parquet
and returns one row for each document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import contamination
from vitrine.llm.license_scan import scan_licenses
from vitrine.llm.main_text import extract_main_text
from vitrine.llm.mixing import draw_mixture, topic
from vitrine.llm.near_duplicates import near_duplicate_components
from vitrine.llm.quality_classifier import score_quality
from vitrine.llm.quality_rules import quality_verdicts
from vitrine.llm.repeated_lines import without_repeated_lines
from vitrine.llm.repeated_text import without_repeated_text
from vitrine.llm.sharding import shard_documents
from vitrine.llm.simhash import simhash_components
from vitrine.llm.whitening import on_grid, whiten

#: How strongly the present shares of tokens are kept when sources are mixed.
MIX_POWERS = {"source": 0.8, "lang": 0.8, "topic": 1.0}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus."""
    found = without_repeated_text(_table(spark, folder, "documents"), span=100)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without long lines and passages of several lines that stand earlier in the corpus."""
    return without_repeated_lines(_table(spark, folder, "documents"))


def mix(docs: DataFrame) -> DataFrame:
    """Draw a mixture of sources, languages and topics; adds _mix."""
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}
    return draw_mixture(docs, dimensions, MIX_POWERS)


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document in the target mixture, and whether it is drawn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mix(docs).select("doc_id", "_mix.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, failed rules and verdict for each document; without a cutoff, its language has too few labels."""
    found = quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "cutoff", "failed_measures")


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document among eight shards, and its shard among nine."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return shard_documents(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that belong to benchmark passages, and whether they contaminate it."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under links of 80 % shared two-word shingles."""
    return near_duplicate_components(_table(spark, folder, "documents"), shingle_words=2, threshold=0.8)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    found = extract_main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and quoted license texts of each document."""
    found = scan_licenses(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").alias("first_word"),
        F.array_max("phrases.place").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from three quarters of the labels."""
    found = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's values on the 32 strongest components, one row for each, with what the components explain."""
    found = whiten(_table(spark, folder, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("x")))
    entries = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry")
    return found.select("vec_id", "n", "deviation", "identity_error", entries).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "entry.whitened", "entry.explained", "identity_error"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, and its group under links of at most three differing bits."""
    found = simhash_components(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
