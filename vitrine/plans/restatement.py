"""How reported revenue came about and how later status changes restate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_OUT, line_amount, round_money
from vitrine.functions.periods import month_label
from vitrine.functions.status import CANCELLED, DELIVERED, REFUNDED
from vitrine.plans.facts import lines_per_order
from vitrine.plans.quality import apply_status_log
from vitrine.sources.store import Store, validate_table

# What can become of a raw order line, in the order in which the outcomes are tried.
OUTCOMES = ("repeated", "key_conflict", "null_value", "unknown_order", "rejected_order",
            "cancelled", "refunded", "reported", "other_status")


def order_status_history(store: Store) -> DataFrame:
    """One row per period in which an order held a status, from the change log.

    Changes without a status and changes of unknown orders are ignored. Of
    several changes at the same moment the one with the greatest log_id counts.
    Periods of one order leave no gap; the last has no end and is current.
    """
    changes = (
        store.raw_log().filter(F.col("status").isNotNull())
        .join(store.orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id", "changed_at")
        .agg(F.max(F.struct("log_id", "status")).alias("last"))
        .select("order_id", "changed_at", "last.status")
    )
    # An order has a handful of changes once repeats are gone.
    in_time = Window.partitionBy("order_id").orderBy("changed_at")
    starts = changes.withColumn("before", F.lag("status").over(in_time)).filter(~F.col("before").eqNullSafe(F.col("status")))
    valid_to = F.lead("changed_at").over(in_time)
    return starts.select(
        "order_id", "status", F.col("changed_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def restated_monthly_revenue(store: Store) -> DataFrame:
    """Delivered revenue per month of order, as first reported and after the logged status changes."""
    reported = F.col("previous_status") == F.lit(store.delivered_status)
    restated = F.col("status") == F.lit(store.delivered_status)
    orders = apply_status_log(store).filter(reported | restated).join(lines_per_order(store), "order_id")
    revenue = lambda counted: round_money(F.sum(F.when(counted, F.col("order_total")).otherwise(0)))
    return (
        orders.groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(
            revenue(reported).alias("reported_revenue"),
            revenue(restated).alias("restated_revenue"),
            F.count_if(reported & ~restated).alias("orders_removed"),
            F.count_if(restated & ~reported).alias("orders_added"),
        )
        .select(
            "month", "reported_revenue", "restated_revenue",
            (F.col("restated_revenue") - F.col("reported_revenue")).cast(MONEY_OUT).alias("revenue_change"),
            "orders_removed", "orders_added",
        )
    )


def revenue_reconciliation(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and value of the raw order lines per outcome: what reaches revenue, and what removes the rest.

    Takes the raw tables. Every raw line has exactly one of ``OUTCOMES``; an
    outcome without lines is listed with zeros.
    """
    value = F.coalesce(line_amount(), F.lit(0)).cast(MONEY_OUT)
    has_null = F.greatest(*[F.col(c).isNull() for c in items.columns])
    per_key = (
        items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("order_item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(value).alias("value"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.sum(value * (F.col("copies") - 1)).alias("repeats_value"),
            F.max(has_null).alias("has_null"),
            F.max("order_id").alias("order_id"),
        )
    )
    own = F.when(F.col("rows") > 1, "key_conflict").when(F.col("has_null"), "null_value")
    part = lambda outcome, order_id, lines, amount: F.struct(
        outcome.alias("outcome"), order_id.alias("order_id"), lines.cast("long").alias("lines"), amount.cast(MONEY_OUT).alias("value"))
    parts = F.array(
        part(F.lit("repeated"), F.lit(None).cast("long"), F.col("repeats"), F.col("repeats_value")),
        part(own, F.when(own.isNull(), F.col("order_id")), F.col("rows"), F.col("value")),
    )
    # Totalled per order before the orders are joined: one row for each order and for each outcome already known.
    lines = per_key.select(F.inline(parts)).groupBy("outcome", "order_id").agg(F.sum("lines").alias("lines"), F.sum("value").alias("value"))
    known = orders.select("order_id").distinct().join(
        validate_table(orders, "shop_orders").select("order_id", "status"), "order_id", "left"
    ).withColumn("known", F.lit(True))
    by_order = (
        F.when(F.col("known").isNull(), "unknown_order")
        .when(F.col("status").isNull(), "rejected_order")
        .when(F.col("status") == CANCELLED, "cancelled")
        .when(F.col("status") == REFUNDED, "refunded")
        .when(F.col("status") == DELIVERED, "reported")
        .otherwise("other_status")
    )
    totals = lines.join(known, "order_id", "left").groupBy(F.coalesce("outcome", by_order).alias("outcome")).agg(
        F.sum("lines").alias("lines"), F.sum("value").alias("value"))
    listed = items.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    return listed.join(totals, "outcome", "left").select(
        "outcome", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("value", F.lit(0)).cast(MONEY_OUT).alias("line_value"))
