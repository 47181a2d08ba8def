"""What customers buy next: products that buyers bought one after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.facts import delivered_lines
from vitrine.sources.store import Store
from vitrine.sources.workspace import written_once


def frequent_purchase_sequences(store: Store, min_share_pct: int = 1) -> DataFrame:
    """Sequences of two or three products that at least ``min_share_pct`` percent of buyers bought on rising days.

    Other purchases may lie between. Returns items, buyers, buyers_pct (of all
    buyers) and next_pct (of those who follow the sequence without its last
    product).

    A sequence can't be more frequent than its parts, so products and pairs below
    the limit are dropped before they are extended. For a buyer it is enough to
    know the earliest day on which a beginning is complete and the last day on
    which the next product was bought.
    """
    bought = delivered_lines(store, ("customer_id", "order_date")).groupBy("customer_id", "product_id", "order_date").agg(F.lit(1)).select(
        "customer_id", "product_id", "order_date")
    bought = written_once(bought, "frequent_purchase_sequences")
    spans = bought.groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    total = bought.agg(F.count_distinct("customer_id")).first()[0]
    frequent: Column = F.col("buyers") * 100 >= total * min_share_pct

    singles = spans.groupBy("product_id").agg(F.count("*").alias("buyers")).where(frequent).checkpoint()
    # Buyers of b products on average leave at most 100 b / min_share_pct of them, so they fit a broadcast.
    few = F.broadcast(singles.select("product_id"))
    spans = spans.join(few, "product_id").checkpoint()
    bought = bought.join(few, "product_id")

    first = spans.select("customer_id", F.col("product_id").alias("a"), F.col("first_day").alias("since"))
    then = bought.select("customer_id", F.col("product_id").alias("b"), "order_date")
    # For each buyer and pair in order: the day on which the pair is complete.
    steps = first.join(then, "customer_id").where("order_date > since").groupBy("customer_id", "a", "b").agg(F.min("order_date").alias("since"))
    steps = steps.checkpoint()
    pairs = steps.groupBy("a", "b").agg(F.count("*").alias("buyers")).where(frequent).checkpoint()

    last = spans.select("customer_id", F.col("product_id").alias("c"), "last_day")
    follows = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    longer = steps.join(pairs.select("a", "b"), ["a", "b"]).join(last, "customer_id").where("last_day > since").join(follows, ["b", "c"])
    triples = longer.groupBy("a", "b", "c").agg(F.count("*").alias("buyers")).where(frequent)

    before = singles.select(F.col("product_id").alias("a"), F.col("buyers").alias("before"))
    found = pairs.join(before, "a").select(F.array("a", "b").alias("items"), "buyers", "before").unionByName(
        triples.join(pairs.withColumnRenamed("buyers", "before"), ["a", "b"]).select(F.array("a", "b", "c").alias("items"), "buyers", "before"))
    share = lambda whole: 100 * F.col("buyers") / whole
    return found.select("items", "buyers", share(F.lit(total)).alias("buyers_pct"), share(F.col("before")).alias("next_pct"))
