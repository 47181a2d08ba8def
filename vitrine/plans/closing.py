"""Closing the books: revenue as it was known at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_OUT
from vitrine.functions.periods import month_label, utc_date
from vitrine.plans.facts import lines_per_order
from vitrine.sources.store import Store


def known_statuses(store: Store) -> DataFrame:
    """The status of each order as month after month came to know it.

    Returns order_id, month (of the order), status, since (the first month whose
    end knows this status) and until (the first one that knows another message;
    null if none does). A month's end knows the messages received by then; of
    those the latest change counts, whenever it was received.
    """
    orders = store.orders.select("order_id", month_label(F.col("order_date")).alias("month"), F.col("status").alias("own"))
    message = F.struct("changed_at", "log_id", "status").alias("message")
    log = store.raw_log().where("status is not null").select("order_id", month_label(utc_date(F.col("received_at"))).alias("received"), message)
    log = log.groupBy("order_id", "received").agg(F.max("message").alias("message"))
    news = orders.join(log, "order_id").select("order_id", "month", "own", F.greatest("month", "received").alias("since"), "message")
    news = news.unionByName(orders.withColumn("since", F.col("month")), allowMissingColumns=True)
    order = Window.partitionBy("order_id").orderBy("since")
    known = news.groupBy("order_id", "month", "own", "since").agg(F.max("message").alias("message"))
    status = F.coalesce(F.max("message").over(order)["status"], F.col("own"))
    return known.select("order_id", "month", status.alias("status"), "since", F.lead("since").over(order).alias("until"))


def orders_at_close(known: DataFrame, close_month: str) -> DataFrame:
    """Orders with the status that they had for the books at the end of ``close_month``."""
    return known.where((F.col("since") <= close_month) & (F.col("until").isNull() | (F.col("until") > close_month))).select("order_id", "month", "status")


def monthly_close(store: Store, known: DataFrame) -> DataFrame:
    """Delivered revenue and orders of each order month as known at each month's end.

    ``known`` comes from :func:`known_statuses`. Later messages never change an
    earlier close. Each period in which an order counts as delivered adds it at
    its first close and takes it off at the next, so an order is touched as often
    as its status changes, not once for each close.
    """
    totals = lines_per_order(store).select("order_id", "order_total")
    sold = known.join(totals, "order_id")
    change = lambda when, sign: F.struct(F.col(when).alias("close_month"), F.lit(sign).alias("orders"), (F.col("order_total") * sign).alias("revenue"))
    changes = sold.where(F.col("status") == store.delivered_status).select("month", F.inline(F.array(change("since", 1), change("until", -1))))
    changes = changes.where("close_month is not null").groupBy("month", "close_month").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # Everything below has calendar size.
    dates = store.orders.select(month_label(F.col("order_date")).alias("close_month")).distinct()
    received = store.raw_log().select(month_label(utc_date(F.col("received_at"))).alias("close_month")).distinct()
    months = sold.select("month").distinct()
    grid = dates.union(received).where("close_month is not null").distinct().join(months, F.col("month") <= F.col("close_month"))
    so_far = Window.partitionBy("month").orderBy("close_month")
    running = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return grid.join(changes, ["month", "close_month"], "left").select(
        "close_month", "month", running("revenue").cast(MONEY_OUT).alias("revenue"), running("orders").cast("long").alias("orders"))
