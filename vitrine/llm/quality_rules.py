"""Quality rules whose cutoffs keep the rate of wrongly rejected good documents under a stated limit.

A document fails the base rule when it has fewer than ten words or when more
than a fifth of its words lie in repeated five-word windows. The rest is judged
by one noise level: four measures, each as a percentage of the limit that text
filters commonly use for it, of which the highest counts. A stratum's cutoff
starts at these limits and is raised until labelled good documents show it to be
safe: the exact binomial distribution gives the number of them that a cutoff may
reject while the true rate stays under the limit with the stated confidence.
Cutoffs are nested and are tried from the most lenient one down, which needs no
correction; strata share the allowed error by Bonferroni's rule. A stratum with
too few labels for any guarantee gets no cutoff and loses nothing beyond the
base rule; its documents say so.

Everything is a column expression or an aggregation; the histogram of each
stratum has a fixed number of levels, whatever the number of labels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import SPACES, let, spaced_words

#: Measures of noise and their usual limits: symbols of # * $ % & | < > and exclamation marks for each word,
#: words in repeated five-word windows for each word, repeated lines for each line.
LIMITS = {"symbols": 0.1, "exclamations": 0.1, "repeated_words": 0.2, "repeated_lines": 0.3}
#: Noise of a document at a usual limit, and the level that stands for everything above.
AT_LIMIT, TOP_LEVEL = 100, 1000


def _words_in_repeated_windows(words: Column, length: int = 5) -> Column:
    """How many words lie in a window of ``length`` words that the text holds more than once."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda x, at: F.coalesce(F.get(rows, at)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(rows, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        step = lambda s, i: F.struct((s["total"] + i + length - F.greatest(s["end"], i)).alias("total"), (i + length).alias("end"))
        return F.aggregate(let(placed, repeated), start, step, lambda s: s["total"])

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - length), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(length)))
        )
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(words) < length, 0).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of each row by counts over the whole of it; null counts as empty."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = let(
        spaced_words(F.col(text)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _words_in_repeated_windows(words).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = let(
        lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    )
    return docs.select(
        *(F.col(c) for c in docs.columns if c != text),
        counts.alias("_words"),
        line_counts.alias("_lines"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    ).select(*(c for c in docs.columns if c != text), "_words.*", "n_symbols", "n_exclamations", "_lines.*")


def _levels() -> dict[str, Column]:
    per = lambda name, n, of: F.least(
        F.ceil(F.round(AT_LIMIT / LIMITS[name] * F.col(n) / F.greatest(F.col(of), F.lit(1)), 6)), F.lit(TOP_LEVEL)
    ).cast("int")
    return {
        "symbols": per("symbols", "n_symbols", "n_words"),
        "exclamations": per("exclamations", "n_exclamations", "n_words"),
        "repeated_words": per("repeated_words", "n_repeat_words", "n_words"),
        "repeated_lines": per("repeated_lines", "n_dup_lines", "n_lines"),
    }


def allowed_rejections(n: Column, rate: float, log_error: Column) -> Column:
    """The largest k for which a binomial count over n trials at ``rate`` is at most k with a probability of at most exp(log_error).

    -1 where there is none. Terms are added as logarithms, so that any n works.
    """
    first = n * math.log1p(-rate)
    start = F.struct(first.alias("term"), F.lit(float("-inf")).alias("sum"), F.lit(-1).cast("long").alias("k"))

    def step(s: Column, j: Column) -> Column:
        high, low = F.greatest(s["sum"], s["term"]), F.least(s["sum"], s["term"])
        total = high + F.log1p(F.exp(low - high))
        following = s["term"] + F.log(F.greatest(n - j, F.lit(1e-300))) - F.log(j + 1) + math.log(rate / (1 - rate))
        return F.struct(following.alias("term"), total.alias("sum"), F.when(total <= log_error, j).otherwise(s["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * rate).cast("long")), start, step, lambda s: s["k"])


def risk_controlled_cutoffs(
    statistics: DataFrame, good: DataFrame, stratum: str, false_rejections: float = 0.02, error: float = 0.05
) -> DataFrame:
    """(stratum, n_labelled, cutoff): reject a document whose noise is above the cutoff; null where labels are too few.

    ``statistics`` comes from :func:`with_statistics`; ``good(doc_id)`` names
    labelled documents that ought to stay. In each stratum, the cutoff rejects
    at most the share ``false_rejections`` of good documents that pass the base
    rule, with a probability of at least 1 - ``error`` over all strata. Four
    strata need 217 labels each.
    """
    labelled = statistics.where(~_base_failed()).join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    histogram = (
        labelled.groupBy(F.col(stratum).alias("stratum"), F.greatest(*_levels().values()).alias("level"))
        .agg(F.count("*").alias("n"))
        .groupBy("stratum")
        .agg(F.sum("n").alias("n_labelled"), F.sort_array(F.collect_list(F.struct("level", "n")), asc=False).alias("levels"))
        .checkpoint()
    )
    # Strata that no share of the error could give a cutoff aren't tested, so they take none of it.
    tests = max(1, histogram.where(F.col("n_labelled") * math.log1p(-false_rejections) <= math.log(error)).count())
    most = allowed_rejections(F.col("n_labelled").cast("double"), false_rejections, F.lit(math.log(error / tests)))
    start = F.struct(F.lit(0).cast("long").alias("above"), F.lit(TOP_LEVEL).alias("cutoff"))
    down = lambda s, x: F.struct(
        (s["above"] + x["n"]).alias("above"),
        F.when(s["above"] <= F.col("most"), F.greatest(x["level"], F.lit(AT_LIMIT))).otherwise(s["cutoff"]).alias("cutoff"),
    )
    return histogram.withColumn("most", most).select(
        "stratum", "n_labelled", F.when(F.col("most") >= 0, F.aggregate("levels", start, down, lambda s: s["cutoff"])).alias("cutoff")
    )


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge(statistics: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add base_failed, cutoff, failed_measures (sorted names) and kept to each row of statistics."""
    above = F.array(*(F.when(level > F.col("cutoff"), F.lit(name)) for name, level in sorted(_levels().items())))
    return (
        statistics.join(cutoffs.select("stratum", "cutoff"), F.col(stratum).eqNullSafe(F.col("stratum")), "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("failed_measures", F.array_compact(above))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_measures") == 0))
        .drop("stratum")
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge every document: counts, base_failed, the stratum's cutoff, failed_measures and kept.

    Takes (doc_id, text, the stratum) and labels (doc_id, quality), where 1
    marks a good document. A null text has no words and fails the base rule;
    a null stratum is a stratum of its own. Where a stratum has too few labels,
    its cutoff is null and the base rule alone decides. Repeated rows are judged
    row by row, texts may have any length, and an empty table gives no rows.
    """
    # Statistics are narrow, and both the cutoffs and the verdicts read them.
    statistics = with_statistics(docs.select("doc_id", F.col(stratum).alias("_stratum"), "text")).checkpoint()
    cutoffs = risk_controlled_cutoffs(statistics, labels.where("quality = 1"), "_stratum")
    return judge(statistics, cutoffs, "_stratum").withColumnRenamed("_stratum", stratum)
