"""Customer lists and rates that campaigns start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import percent
from vitrine.plans.customers import rfm_segments
from vitrine.plans.facts import delivered_lines, totals_of_lines
from vitrine.sources.store import Store
from vitrine.sources.workspace import written_once


def _product_categories(store: Store) -> DataFrame:
    return store.products.select("product_id", "category_id").join(store.categories, "category_id").select("product_id", "category_name")


def favourite_categories(store: Store, lines: DataFrame) -> DataFrame:
    """(customer_id, favourite_category): the category each customer of ``lines`` spent most on; ties go to the smaller name."""
    spent = (
        lines.groupBy("customer_id", "product_id").agg(F.sum("amount").alias("amount"))
        .join(_product_categories(store), "product_id")
        .groupBy("customer_id", "category_name").agg(F.sum("amount").alias("amount"))
    )
    first = F.min(F.struct((-F.col("amount")).alias("amount"), F.col("category_name").alias("name")))
    return spent.groupBy("customer_id").agg(first.alias("first")).select("customer_id", F.col("first.name").alias("favourite_category"))


def reactivation_targets(store: Store) -> DataFrame:
    """Every at-risk customer, formerly good and now idle, with past value and favourite category."""
    lines = delivered_lines(store, ("customer_id", "order_date")).select("order_id", "customer_id", "order_date", "product_id", "amount")
    lines = written_once(lines, "reactivation_targets")
    idle = rfm_segments(store, orders=totals_of_lines(lines)).filter(F.col("segment") == "at_risk")
    # Only the lines of idle customers travel on to be added up by product and category.
    theirs = lines.join(idle.select("customer_id").hint("merge"), "customer_id", "left_semi")
    return idle.join(favourite_categories(store, theirs), "customer_id", "left").select(
        "customer_id", "customer_name", "recency_days", "monetary", "favourite_category")


def repeat_customers_by_first_product(store: Store) -> DataFrame:
    """Repeat-purchase rate of buyers by the categories found in their first delivered order.

    A buyer counts once in each of those categories, and under a null category
    if the order has no line of a known one.
    """
    buyers = (
        store.delivered_orders().groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.min(F.struct("order_date", "order_id")).alias("first"))
        .join(store.customers.select("customer_id"), "customer_id", "left_semi")
        .select(F.col("first.order_id").alias("order_id"), "orders")
    )
    categories = (
        store.items.select("order_id", "product_id").join(buyers.select("order_id"), "order_id", "left_semi").distinct()
        .join(_product_categories(store), "product_id")
        .select("order_id", "category_name").distinct()
    )
    rates = buyers.join(categories, "order_id", "left").groupBy("category_name").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers"))
    return rates.select("category_name", "buyers", "repeat_buyers",
                        percent(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate_pct"))
