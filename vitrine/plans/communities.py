"""Families of products that customers tend to buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.dealing import deal_out, parts_for
from vitrine.operators.pairs import order_products, product_id_pairs
from vitrine.plans.facts import delivered_lines
from vitrine.sources.store import Store

#: How many standard deviations the common orders of two products must lie above chance.
LEAST_SURPRISE = 3


def surprising_pairs(lines: DataFrame, min_orders: int, parts: int | None = None) -> DataFrame:
    """(a, b, weight) in both directions for products that share more orders than their popularity explains."""
    per_order = order_products(lines).checkpoint()
    orders = per_order.agg(F.count_distinct("order_id")).first()[0]
    sold = per_order.groupBy("product_id").agg(F.count("*").alias("n"))
    n = lambda side: sold.select(F.col("product_id").alias(f"product_{side}_id"), F.col("n").alias(f"n_{side}"))
    parts = parts or parts_for(per_order)
    pairs = product_id_pairs(deal_out(per_order, "order_id", parts=parts), None).select("product_a_id", "product_b_id")
    # Most pairs occur once or twice, so each task would otherwise hold nearly all pairs of its orders.
    dealt = deal_out(pairs, "product_a_id", "product_b_id", parts=parts)
    pairs = dealt.groupBy("product_a_id", "product_b_id").agg(F.count("*").alias("both")).where(F.col("both") >= min_orders)
    expected = F.col("n_a") * F.col("n_b") / orders
    surprise = (F.col("both") - expected) / F.sqrt(expected)
    pairs = pairs.join(n("a"), "product_a_id").join(n("b"), "product_b_id").where(surprise >= LEAST_SURPRISE)
    # Whole numbers add up to the same sum in any order, so every run gives the same families.
    weight = F.round(surprise * 100).cast("long").alias("weight")
    edge = lambda a, b: F.struct(F.col(f"product_{a}_id").alias("a"), F.col(f"product_{b}_id").alias("b"), weight)
    return pairs.select(F.inline(F.array(edge("a", "b"), edge("b", "a"))))


def product_communities(store: Store, min_orders: int = 5, max_rounds: int = 30) -> DataFrame:
    """The family of each product on a delivered order, found by label propagation.

    Every product starts as a family of its own and then joins the family to
    which its surprising pairs add up most, until nothing changes or for
    ``max_rounds`` rounds. Half of the products move in a round, so that two can't
    swap families forever. Returns product_id, product_name, community (a product
    id that names it) and community_size.
    """
    lines = delivered_lines(store, ()).select("order_id", "product_id")
    lines = lines.join(store.products.select("product_id"), "product_id", "left_semi")
    edges = surprising_pairs(lines, min_orders, store.parts).checkpoint()
    labels = edges.select(F.col("a").alias("product_id"), F.col("a").alias("community")).distinct().checkpoint()
    quiet = 0
    for turn in range(max_rounds):
        votes = edges.join(labels, edges["b"] == labels["product_id"]).groupBy("a", "community").agg(F.sum("weight").alias("weight"))
        winner = votes.groupBy("a").agg(F.max(F.struct("weight", (-F.col("community")).alias("low"))).alias("best")).select(F.col("a").alias("product_id"), (-F.col("best.low")).alias("chosen"))
        moves = F.pmod(F.xxhash64("product_id"), F.lit(2)) == turn % 2
        moved = labels.join(winner, "product_id").withColumn("chosen", F.when(moves, F.col("chosen")).otherwise(F.col("community"))).checkpoint()
        quiet = quiet + 1 if moved.where("chosen <> community").isEmpty() else 0
        labels = moved.select("product_id", F.col("chosen").alias("community"))
        if quiet == 2:
            break
    sold = lines.select("product_id").distinct().join(store.products.select("product_id", "product_name"), "product_id")
    named = sold.join(labels, "product_id", "left").withColumn("community", F.coalesce("community", "product_id"))
    sizes = named.groupBy("community").agg(F.count("*").alias("community_size"))
    return named.join(sizes, "community").select("product_id", "product_name", "community", "community_size")
