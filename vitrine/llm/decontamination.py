"""Find benchmark items inside documents by winnowing.

Of every window of consecutive k-gram hashes, a document keeps the smallest
one. Benchmark items keep all of theirs. A passage of ``span`` shared words
holds at least one whole window, so it shares at least one fingerprint, and no
passage of that length can be missed. Where a fingerprint is met, the passages
around it are compared with those of the benchmark word by word.

An item shorter than ``span`` counts as one passage of its own length; each such
length that occurs gets fingerprints that guarantee passages of that length.

Documents meet distinct fingerprints and distinct passages, never items, so a
phrase that many items share costs no more than one that a single item holds.
Only passages that are really there lead to the names of their items.
Everything is a column expression, a join or an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import let, plain_words

#: Words in a fingerprinted k-gram.
GRAM = 5


def _grams(words: Column, length: int) -> Column:
    """The hash of every ``length`` consecutive words."""
    rolled = lambda hashes: F.transform(
        F.sequence(F.lit(0), F.size(hashes) - length), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(length)))
    )
    none = F.array().cast("array<bigint>")
    return F.when(F.size(words) < length, none).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), rolled))


def _fingerprints(words: Column, span: int) -> Column:
    """The smallest k-gram hash of every ``span`` words, as runs of passages that share it: span, hash, first and last start."""
    gram = min(GRAM, span)
    window = span - gram + 1
    none = F.array().cast("array<struct<span:int,hash:bigint,first:int,last:int>>")

    def least(grams: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(grams) - window + 1), lambda i: F.array_min(F.slice(grams, i, window)))

    def runs(minima: Column) -> Column:
        begins = F.filter(
            F.transform(minima, lambda h, i: F.when((i == 0) | (h != F.get(minima, i - 1)), i)), lambda i: i.isNotNull()
        )
        run = lambda starts: lambda i, k: F.struct(
            F.lit(span).alias("span"),
            F.get(minima, i).alias("hash"),
            i.alias("first"),
            (F.coalesce(F.get(starts, k + 1), F.size(minima)) - 1).alias("last"),
        )
        return let(begins, lambda starts: F.transform(starts, run(starts)))

    found = let(_grams(words, gram), lambda grams: let(least(grams), runs))
    return F.when(F.size(words) < span, none).otherwise(found)


def _passage(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _passages_of_runs(words: Column, runs: Column) -> Column:
    """The passages that start within the runs: start, end and text."""

    def of_run(run: Column) -> Column:
        last = F.least(run["last"], F.size(words) - run["span"])
        passage = lambda i: F.struct(
            i.alias("start"), (i + run["span"]).alias("end"), _passage(words, i, run["span"]).alias("passage")
        )
        none = F.array().cast("array<struct<start:int,end:int,passage:string>>")
        return F.when(last < run["first"], none).otherwise(F.transform(F.sequence(run["first"], last), passage))

    return F.flatten(F.transform(runs, of_run))


def _covered(stretches: Column) -> Column:
    """How many places lie in at least one of the stretches (start, end)."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))
    step = lambda s, x: F.struct(
        (s["total"] + F.greatest(x["end"] - F.greatest(s["end"], x["start"]), F.lit(0))).alias("total"),
        F.greatest(s["end"], x["end"]).alias("end"),
    )
    return F.aggregate(F.sort_array(stretches), start, step, lambda s: s["total"])


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 13) -> DataFrame:
    """Report for every document the words that belong to a benchmark passage of ``span`` words.

    Takes docs (doc_id, text) and benchmark (item_id, text), with any other
    columns. Returns one row for each document row: doc_id, n_words, n_hit,
    item_ids (sorted as strings) and contaminated, which is true where at least
    one word in twenty is hit.

    Texts that are null or hold no word hit nothing, and without items nothing
    is hit. Texts may have any length. Repeated rows are judged one by one, as
    are rows without a doc_id. Items that repeat an item_id count once; words of
    items without one are hit like others, but can't be named in item_ids.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("span", F.least(F.size("words"), F.lit(span)))
    )
    spans = sorted(r["span"] for r in items.select("span").distinct().collect()) or [span]  # at most `span` numbers
    grams = F.coalesce(*(F.when(F.col("span") == s, _grams(F.col("words"), min(GRAM, s))) for s in spans))
    theirs = items.select("span", F.explode(grams).alias("hash")).distinct()

    # Rows that share a key only look at each other's places too, where the comparison of passages finds nothing new.
    docs = docs.select(
        "doc_id", "text", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("key")
    )
    met = (
        docs.select("key", plain_words(F.col("text")).alias("words"))
        .select("key", F.explode(F.concat(*(_fingerprints(F.col("words"), s) for s in spans))).alias("run"))
        .select("key", "run.*")
        .join(theirs, ["span", "hash"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("span", "first", "last")).alias("runs"))
    )
    read = let(
        plain_words(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(F.col("runs").isNotNull(), _passages_of_runs(words, F.col("runs"))).alias("passages"),
        ),
    )
    # The checkpoint also fixes the numbers of the rows.
    rows = docs.join(met, "key", "left").select("doc_id", read.alias("r")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "r.*").checkpoint()

    starts = F.sequence(F.lit(0), F.size("words") - F.col("span"))
    holders = (
        items.select("item_id", F.explode(F.transform(starts, lambda i: _passage(F.col("words"), i, F.col("span")))).alias("passage"))
        .groupBy("passage")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("holders", F.md5(F.to_json("item_ids")))
    )
    hits = (
        rows.select("row", F.explode("passages").alias("p"))
        .select("row", "p.*")
        .join(holders.select("passage", "holders"), "passage")
        .groupBy("row")
        .agg(_covered(F.collect_list(F.struct("start", "end"))).alias("n_hit"), F.collect_set("holders").alias("holders"))
        .select("row", "n_hit", F.explode("holders").alias("holders"))
        .join(holders.select("holders", "item_ids").dropDuplicates(["holders"]), "holders")
        .groupBy("row", "n_hit")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    )
    return (
        rows.select("row", "doc_id", "n_words")
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )
