"""The streaming jobs: order ingest, status merge, daily status counts, daily revenue.

Each job keeps everything in its ``work`` folder.  Run again with the same
folder, it resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.periods import utc_date
from vitrine.functions.status import CANONICAL_STATUSES
from vitrine.operators.dealing import deal_out, parts_for
from vitrine.plans.revenue import daily_revenue
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.store import Store, validate_table
from vitrine.streaming.sources import stream_table
from vitrine.streaming.tables import PublishedTable, land_new_rows, land_rows, landed_rows


def run_batches(stream: DataFrame, of_batch: Callable[[DataFrame, int], None], work: str, available_now: bool = True) -> None:
    """Hand each micro-batch to ``of_batch``: until the input is used up, or every minute until stopped."""
    writer = stream.writeStream.foreachBatch(of_batch).option("checkpointLocation", f"{work}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    writer.start().awaitTermination()


# ------------------------------------------------------------------ order ingest

def stream_order_ingest(spark: SparkSession, root: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append incoming order rows to the table ``<work>/orders`` and return it.

    An exact repeat of a stored row is not stored again, however late it
    arrives; rows that differ in any column are all stored.
    """
    table = f"{work}/orders"
    stream = stream_table(spark, root, "shop_orders", max_files_per_trigger)
    run_batches(stream, lambda batch, n: land_new_rows(batch, table, n, "order_date"), work)
    return landed_rows(spark, table, SCHEMAS["shop_orders"])


# ------------------------------------------------------------------ status merge

def merge_statuses(current: DataFrame, messages: DataFrame) -> DataFrame:
    """Give each order the status of its greatest (changed_at, log_id) so far.

    The greatest message is the same in whatever order, and however often,
    messages arrive, so a late or repeated one never moves an order backwards.
    """
    change = F.struct("changed_at", "log_id", "status")
    latest = messages.where("status is not null").groupBy("order_id").agg(F.max(change).alias("new"))
    applied = F.struct(F.col("status_changed_at").alias("changed_at"), "log_id", "status")
    return (
        current.join(latest, "order_id", "left")
        .withColumn("change", F.greatest(F.when(F.col("from_log"), applied), F.col("new")))
        .select("order_id", "customer_id", "order_date", F.coalesce("change.status", "previous_status").alias("status"),
                "previous_status", F.col("change.changed_at").alias("status_changed_at"),
                F.col("change").isNotNull().alias("from_log"), F.col("change.log_id").alias("log_id"))
    )


def stream_status_merge(store: Store, root: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the table ``<work>/current_orders`` at the latest logged status of each order, and return it.

    The validated orders are its first version; every micro-batch publishes the next one.
    """
    table = PublishedTable(store.spark, f"{work}/current_orders")
    if table.read() is None:
        table.publish(store.orders.select(
            "order_id", "customer_id", "order_date", "status", F.col("status").alias("previous_status"),
            F.lit(None).cast("timestamp").alias("status_changed_at"), F.lit(False).alias("from_log"),
            F.lit(None).cast("long").alias("log_id")), -1)
    stream = stream_table(store.spark, root, "order_status_log", max_files_per_trigger)
    run_batches(stream, lambda batch, n: table.publish(merge_statuses(table.read(before=n), batch), n), work)
    return table.read().drop("log_id")


# ----------------------------------------------------------- daily status counts

def stream_daily_status_counts(spark: SparkSession, root: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count status messages per day of change and canonical status in ``<work>/daily_status_counts``; return the counts.

    A repeated message (same log_id) counts once and a late one always counts:
    new messages are told from repeats by the stored ones of the same months.
    """
    table, messages = PublishedTable(spark, f"{work}/daily_status_counts"), f"{work}/messages"

    def count(batch: DataFrame, n: int) -> None:
        found = batch.where(F.col("status").isin(*CANONICAL_STATUSES) & F.col("log_id").isNotNull()).select(
            utc_date(F.col("changed_at")).alias("change_date"), "status", "log_id")
        land_new_rows(found, messages, n, "change_date")
        new = landed_rows(spark, messages, found.schema, n + 1, F.col("batch_id") == n)
        counts = new.groupBy("change_date", "status").agg(F.count("*").alias("messages"))
        earlier = table.read(before=n)
        if earlier is not None:
            counts = counts.unionByName(earlier).groupBy("change_date", "status").agg(F.sum("messages").alias("messages"))
        table.publish(counts, n)

    run_batches(stream_table(spark, root, "order_status_log", max_files_per_trigger), count, work)
    counts = table.read()
    return counts if counts is not None else spark.createDataFrame([], "change_date date, status string, messages long")


# ----------------------------------------------------------------- daily revenue

def _both_streams(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    """Orders and order lines as one stream with a column for each table; a row fills one of them."""
    tables = ("shop_orders", "order_items")
    row = lambda t, own: F.struct(*SCHEMAS[t].fieldNames()) if t == own else F.lit(None).cast(SCHEMAS[t])
    orders, items = (
        stream_table(spark, root, own, max_files_per_trigger).select(*(row(t, own).alias(t) for t in tables)) for own in tables
    )
    return orders.unionByName(items)


def touched_days(orders: DataFrame, items: DataFrame, new_orders: DataFrame, new_items: DataFrame) -> DataFrame:
    """Order days whose figures new rows can change, given all landed rows.

    These are the days of every landed version of the new orders, and of the
    orders of every landed version of the new lines: a late conflicting copy
    takes earlier rows of its key out of the result.
    """
    parts = parts_for(orders, items)
    line_ids = deal_out(new_items.select("order_item_id"), "order_item_id", parts=parts).distinct()
    lines = items.join(line_ids, "order_item_id", "left_semi")
    order_ids = deal_out(new_orders.select("order_id").union(lines.select("order_id")), "order_id", parts=parts).distinct()
    return orders.join(order_ids, "order_id", "left_semi").select("order_date").distinct()


def revenue_of_days(orders: DataFrame, items: DataFrame, days: DataFrame) -> DataFrame:
    """Daily revenue of ``days`` from all landed rows.

    Validation needs every version of a key, so all landed rows of each order
    with a version on one of the days are used, and of each line with a version
    in one of those orders.
    """
    parts = parts_for(orders, items)
    keys = deal_out(orders.join(days, "order_date", "left_semi").select("order_id"), "order_id", parts=parts).distinct()
    line_ids = deal_out(items.join(keys, "order_id", "left_semi").select("order_item_id"), "order_item_id", parts=parts).distinct()
    store = Store(
        categories=None, products=None, customers=None, status_log=None,
        orders=validate_table(orders.join(keys, "order_id", "left_semi"), "shop_orders", parts),
        items=validate_table(items.join(line_ids, "order_item_id", "left_semi"), "order_items", parts),
    )
    return daily_revenue(store).join(days, "order_date", "left_semi")


def stream_daily_revenue(spark: SparkSession, root: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily delivered revenue current in ``<work>/daily_revenue`` while orders and lines arrive; return it.

    Both tables arrive in one query.  Each micro-batch lands its rows, computes
    the days they can change anew and publishes the daily table, so a line that
    comes before its order, or a late conflicting copy, counts as soon as it lands.
    """
    table = PublishedTable(spark, f"{work}/daily_revenue")

    def update(batch: DataFrame, n: int) -> None:
        rows = []
        for name in ("shop_orders", "order_items"):
            folder, schema = f"{work}/landed/{name}", SCHEMAS[name]
            land_rows(batch.where(F.col(name).isNotNull()).select(f"{name}.*"), folder, n)
            rows.append((landed_rows(spark, folder, schema, n + 1), landed_rows(spark, folder, schema, n + 1, F.col("batch_id") == n)))
        (orders, new_orders), (items, new_items) = rows
        days = touched_days(orders, items, new_orders, new_items).checkpoint()
        daily = revenue_of_days(orders, items, days)
        earlier = table.read(before=n)
        table.publish(daily if earlier is None else daily.unionByName(earlier.join(days, "order_date", "left_anti")), n)

    run_batches(_both_streams(spark, root, max_files_per_trigger), update, work)
    daily = table.read()
    empty = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("revenue", T.DecimalType(38, 2)),
                          T.StructField("orders", T.LongType()), T.StructField("lines", T.LongType())])
    return daily if daily is not None else spark.createDataFrame([], empty)
