"""Shared facts behind the reports: line amounts, order totals, customer totals.

Lines are totalled per order *before* they meet the orders table, so every
report that works at order, customer or period grain joins one row per order
instead of every line.  The order total is exact; rounding happens only in
the reports, at the grain they publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import line_amount
from vitrine.sources.store import Store


def lines_per_order(store: Store) -> DataFrame:
    """order_id, line_count, order_total over validated lines (any product)."""
    return store.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_amount()).alias("order_total"),
    )


def order_totals(store: Store) -> DataFrame:
    """One row per validated delivered order with its line count and exact total.

    Columns: order_id, customer_id, order_date, line_count, order_total
    (null without lines), has_lines.
    """
    if store.totals is not None:
        return store.totals
    per_order = lines_per_order(store)
    return (
        store.delivered_orders()
        .select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .select(
            "order_id", "customer_id", "order_date",
            F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
            F.col("order_total").cast("decimal(38,2)").alias("order_total"),
            (F.coalesce(F.col("line_count"), F.lit(0)) > 0).alias("has_lines"),
        )
    )


def delivered_lines(store: Store, order_columns: tuple[str, ...] = ("order_date",)) -> DataFrame:
    """Validated lines of validated delivered orders, with an ``amount`` column.

    Lines of unknown orders drop out; ``order_columns`` are carried from the
    order onto each line.
    """
    orders = store.delivered_orders().select("order_id", *order_columns)
    return (
        store.items.select("order_id", "product_id", "quantity", "unit_price")
        .join(orders, "order_id")
        .withColumn("amount", line_amount())
    )


def totals_of_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``order_totals`` that have lines, from delivered lines that carry customer_id and order_date."""
    return lines.groupBy("order_id", "customer_id", "order_date").agg(F.sum("amount").cast("decimal(38,2)").alias("order_total"))


def customer_totals(store: Store) -> DataFrame:
    """Per validated customer: order counts by class, delivered spend and dates."""
    orders = store.orders.select("order_id", "customer_id", "status")
    all_orders = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("all_orders"))
    delivered = order_totals(store).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("has_lines")).alias("orders_with_lines"),
        F.sum("order_total").alias("spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        store.customers.select("customer_id")
        .join(all_orders, "customer_id", "left")
        .join(delivered, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("all_orders", F.lit(0)).cast("bigint").alias("all_orders"),
            F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
            F.coalesce("orders_with_lines", F.lit(0)).cast("bigint").alias("orders_with_lines"),
            F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
            "first_order_date", "last_order_date",
        )
    )


def buyer_values(store: Store) -> DataFrame:
    """Buying customers: validated customers with a delivered order that has lines.

    Columns: customer_id, first_name, last_name, order_count (delivered orders
    with lines), last_order_date, spend (exact).
    """
    per_customer = (
        order_totals(store).filter("has_lines")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.max("order_date").alias("last_order_date"),
            F.sum("order_total").alias("spend"),
        )
    )
    return store.customers.select("customer_id", "first_name", "last_name").join(per_customer, "customer_id")
