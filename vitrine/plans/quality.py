"""Data-quality reports over the raw tables, and the status-log merge.

These reports read the raw tables as given (or reduced to distinct rows where
stated) and describe what the store load would reject or what looks wrong:
key conflicts, missing required values, dangling references, status spelling
variants, late loads and late messages.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.periods import utc_date
from vitrine.functions.status import CANONICAL_STATUSES
from vitrine.operators.dealing import deal_out
from vitrine.sources.schemas import FOREIGN_KEYS, MERGED_TABLES, SCHEMAS, TABLES, key_column, required_columns
from vitrine.sources.store import Store


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _has_required_null(table: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns(table)])


def key_summary(raw: DataFrame, table: str) -> DataFrame:
    """Per key of a raw table: raw rows, distinct rows, and whether its row has a required null."""
    key = key_column(table)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(_has_required_null(table).cast("int")).alias("has_null"),
    )


def quarantine_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every key the store load rejects, with the reason and the distinct rows set aside."""
    frames = []
    for table in TABLES:
        s = key_summary(raw[table], table)
        reason = F.when(F.col("distinct_rows") > 1, "key_conflict").when(F.col("has_null") == 1, "null_required")
        frames.append(s.select(
            F.lit(table).alias("table_name"), F.col(key_column(table)).cast("bigint").alias("row_key"),
            reason.alias("reason"),
            F.when(F.col("distinct_rows") > 1, F.col("distinct_rows")).otherwise(1).cast("bigint").alias(
                "rejected_rows"),
        ).filter(F.col("reason").isNotNull()))
    return _union(frames)


def row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows of each raw table, repeats included."""
    return _union([raw[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in TABLES])


def _parent_keys(raw: dict[str, DataFrame], parent: str) -> DataFrame:
    # Repeated keys do no harm in an anti join.
    keys = raw[parent].select(F.col(key_column(parent)).alias("_pk"))
    return deal_out(keys, "_pk").hint("merge") if parent in MERGED_TABLES else keys


def _orphans(raw: dict[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    rows = raw[child].filter(F.col(column).isNotNull())
    return rows.join(_parent_keys(raw, parent), rows[column] == F.col("_pk"), "left_anti")


def audit_store(raw: dict[str, DataFrame]) -> DataFrame:
    """Counts of not-null, primary-key and foreign-key violations in the raw tables.

    A row without a key violates the primary key, and so does every row but one of each key.
    """
    frames = []
    for table in TABLES:
        df = raw[table]
        key = key_column(table)
        cols = SCHEMAS[table].fieldNames()
        checks = [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                           F.count_if(F.col(c).isNull()).cast("bigint").alias("violations")) for c in cols]
        checks.append(F.struct(F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"),
                               F.count_if(F.col(key).isNull()).cast("bigint").alias("violations")))
        frames.append(df.agg(F.array(*checks).alias("c")).select(F.lit(table).alias("table_name"), F.inline("c")))
        # Rows are dealt out before keys are told apart: one file can hold more keys than a task's memory.
        copies = deal_out(df.select(key).where(F.col(key).isNotNull()), key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(copies.agg(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                                 F.lit("primary_key").alias("rule"), F.sum(F.col("n") - 1).alias("violations")))
    for child, column, parent in FOREIGN_KEYS:
        frames.append(_orphans(raw, child, column, parent).agg(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("rule"), F.count(F.lit(1)).cast("bigint").alias("violations")))
    return _union(frames).groupBy("table_name", "column_name", "rule").agg(F.sum("violations").alias("violations"))


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw child row whose reference matches no parent key, grouped with repeats counted."""
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        frames.append(
            _orphans(raw, child, column, parent)
            .groupBy(F.col(key_column(child)).cast("bigint").alias("row_key"),
                     F.col(column).cast("bigint").alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("orphan_rows"))
            .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                    "row_key", "missing_id", "orphan_rows"))
    return _union(frames)


def resembled_status_udf():
    """Pandas UDF: the canonical status a raw value equals after NFC, trimming and case folding.

    Built inside a function so that the workers receive it by value and need
    no copy of this package.
    """
    canonical = tuple(CANONICAL_STATUSES)

    @F.pandas_udf(T.StringType())
    def resembled_status(raw: pd.Series) -> pd.Series:
        import unicodedata as ud

        def fold(text: str) -> str:
            return ud.normalize("NFC", text).strip().casefold()

        folded = {fold(s): s for s in canonical}
        return raw.map(lambda v: None if v is None or pd.isna(v) else folded.get(fold(v)))

    return resembled_status


def nonstandard_statuses(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw status values that are not byte-equal to a canonical status, with the status they resemble.

    Values are counted first, so the Python folding runs once per distinct
    spelling, not once per row.
    """
    resembled = resembled_status_udf()
    frames = []
    for table in ("shop_orders", "order_status_log"):
        counts = raw[table].groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("row_count"))
        odd = counts.filter(F.col("raw_status").isNull() | ~F.col("raw_status").isin(*CANONICAL_STATUSES))
        frames.append(odd.select(F.lit(table).alias("table_name"), "raw_status", "row_count",
                                 resembled(F.col("raw_status")).alias("canonical_status")))
    return _union(frames)


def late_loaded_orders(store: Store) -> DataFrame:
    """Orders whose id is larger than that of some order placed on a strictly later date."""
    per_day = store.orders.groupBy("order_date").agg(F.min("order_id").alias("day_min"))
    # One row per calendar day: the suffix minimum runs over a calendar-sized list.
    later = Window.orderBy(F.col("order_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_later = per_day.select("order_date", F.min("day_min").over(later).alias("first_later_id"))
    return store.orders.select("order_id", "order_date").join(first_later, "order_date").filter(
        F.col("order_id") > F.col("first_later_id")).select("order_id", "order_date", "first_later_id")


def late_status_messages(raw_log: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Per arrival day (UTC), messages that arrived more than a day after the change they describe."""
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    late = raw_log.distinct().filter(delay > F.lit(max_delay_hours * 3_600_000_000))
    return late.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count_distinct("log_id").alias("late_messages"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def status_log_winners(orders: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Per order, the log message that sets its current status.

    The winner has the greatest changed_at, ties going to the greatest log_id.
    The maximum of (changed_at, log_id, status) is order independent and
    idempotent, so repeated and late messages cannot change the outcome.
    """
    msgs = raw_log.filter(F.col("status").isNotNull()).join(orders.select("order_id"), "order_id", "left_semi")
    return msgs.groupBy("order_id").agg(F.max(F.struct("changed_at", "log_id", "status")).alias("w")).select(
        "order_id", F.col("w.status").alias("log_status"), F.col("w.changed_at").alias("log_changed_at"))


def apply_status_log(store: Store) -> DataFrame:
    """Validated orders with the status of their latest logged change."""
    winners = status_log_winners(store.orders, store.raw_log())
    return store.orders.join(winners, "order_id", "left").select(
        "order_id", "customer_id", "order_date",
        F.coalesce("log_status", "status").alias("status"),
        F.col("status").alias("previous_status"),
        F.col("log_changed_at").alias("status_changed_at"),
        F.col("log_status").isNotNull().alias("from_log"),
    )


# Text columns whose values reports compare exactly, so spelling variants split groups.
SPELLING_COLUMNS: tuple[tuple[str, str], ...] = (
    ("products", "product_name"),
    ("customers", "acquisition_channel"),
    ("customers", "city"),
)


def folded_text_udf():
    """Pandas UDF: text after NFC normalisation, trimming and case folding (built for shipping by value)."""

    @F.pandas_udf(T.StringType())
    def folded(raw: pd.Series) -> pd.Series:
        import unicodedata as ud

        return raw.map(lambda v: None if v is None or pd.isna(v) else ud.normalize("NFC", v).strip().casefold())

    return folded


def spelling_variants(store: Store, columns: tuple[tuple[str, str], ...] = SPELLING_COLUMNS) -> DataFrame:
    """Values of text columns that differ only by case, surrounding spaces or accent form.

    One row per raw spelling whose folded form has more than one raw spelling
    in its column: table_name, column_name, raw_value, folded_value, row_count
    (validated rows with that spelling), spellings (raw spellings of the
    folded form).  Values are counted first, so folding runs once per
    distinct spelling.
    """
    fold = folded_text_udf()
    frames = []
    for table, column in columns:
        counts = store.table(table).filter(F.col(column).isNotNull()).groupBy(
            F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                    "raw_value", fold(F.col("raw_value")).alias("folded_value"), "row_count"))
    values = _union(frames)
    # Partitioned by folded spelling: each group holds a handful of spellings.
    per_fold = Window.partitionBy("table_name", "column_name", "folded_value")
    return values.withColumn("spellings", F.count(F.lit(1)).over(per_fold)).filter(F.col("spellings") > 1).select(
        "table_name", "column_name", "raw_value", "folded_value", F.col("row_count").cast("bigint"),
        F.col("spellings").cast("bigint"))
