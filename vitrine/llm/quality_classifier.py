"""Score text quality with a sparse ensemble of rules.

A forest of shallow trees is grown on statistics of labelled texts. Every path from a
root to an inner node or leaf is a rule, a conjunction of comparisons. A logistic
regression with an L1 penalty keeps the few rules that matter and weighs them.
The result is a plain column expression: a sum of weights of the rules that hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.quality_rules import with_statistics

#: Statistics of a text that rules compare, computed from :func:`with_statistics`.
FEATURES: dict[str, tuple[str, str]] = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_for_each_line": ("n_words", "n_lines"),
}

_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)")


@dataclass(frozen=True)
class Rule:
    """Conditions (feature, whether above, cutoff) that must all hold, and what that adds to the log-odds."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        tests = [F.col(name) > cutoff if above else F.col(name) <= cutoff for name, above, cutoff in self.conditions]
        return reduce(Column.__and__, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, for rows that hold the features."""
        terms = [F.when(rule.holds(), rule.weight).otherwise(0.0) for rule in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def with_features(docs: DataFrame) -> DataFrame:
    """Replace the text of each row by the features; a null text counts as empty."""
    counts = with_statistics(docs)
    rest = [c for c in docs.columns if c != "text"]
    return counts.select(*rest, *((F.col(n) / F.greatest(F.col(of), F.lit(1))).alias(name) for name, (n, of) in FEATURES.items()))


def _paths(tree: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """The conditions on the way to every node below the root of a tree that Spark has described."""
    found, path, names = set(), {}, list(FEATURES)
    for line in tree.splitlines():
        if condition := _CONDITION.match(line):
            depth = len(condition[1])
            path = {d: c for d, c in path.items() if d < depth} | {
                depth: (names[int(condition[2])], condition[3] == ">", float(condition[4]))
            }
            found.add(tuple(path.values()))
    return found


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, most_rows: int = 200_000) -> RuleEnsemble:
    """Learn an ensemble from the features and ``quality`` (0 or 1) of labelled rows.

    Trees and weights are fitted on at most about ``most_rows`` rows, drawn by a
    hash of doc_id. Labels of a single kind give a constant score.
    """
    labelled = labelled.where("quality in (0, 1)").withColumn("quality", F.col("quality").cast("double"))
    rows, good = labelled.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0.0))).first()
    if good in (0, rows):
        return RuleEnsemble((), 0.0 if not rows else 4.0 if good else -4.0)
    share = most_rows / rows
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(labelled).checkpoint()
    forest = RandomForestClassifier(labelCol="quality", featuresCol="_features", numTrees=trees, maxDepth=depth, seed=1, minInstancesPerNode=5)
    grown = forest.fit(labelled.select("quality", "_features"))
    rules = [Rule(path) for path in sorted(set().union(*(_paths(tree.toDebugString) for tree in grown.trees)))]
    if not rules:
        return RuleEnsemble((), 4.0 if good * 2 > rows else -4.0)
    held = labelled.select("quality", *(rule.holds().cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="_rules").transform(held)
    lasso = LogisticRegression(labelCol="quality", featuresCol="_rules", elasticNetParam=1.0, regParam=penalty, maxIter=50)
    fitted = lasso.fit(held.select("quality", "_rules"))
    weights = fitted.coefficients.toArray()
    kept = tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights, strict=True) if w)
    return RuleEnsemble(kept, float(fitted.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, held_out_part: int = 2, parts: int = 4) -> DataFrame:
    """Score every text after learning from the labelled ones that aren't held out.

    Takes docs (doc_id, text) and labels (doc_id, quality), with any other
    columns. A document is held out where crc32 of its id as text, modulo
    ``parts``, is ``held_out_part``; no label of such a document is read.
    Returns for each row: doc_id, held_out and score, the probability of
    quality 1. Null and empty texts are scored by the same rules. Rows without
    a doc_id aren't held out and have no label. Contradicting labels of a
    document all count.
    """
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts
    features = with_features(docs.select("doc_id", "text")).checkpoint()
    known = labels.where((part != held_out_part) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    ensemble = fit_rules(features.join(known, "doc_id"))
    held_out = F.col("doc_id").isNotNull() & (part == held_out_part)
    return features.select("doc_id", held_out.alias("held_out"), ensemble.score().alias("score"))
