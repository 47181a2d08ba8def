"""The validated store: raw tables reduced to rows the reports can trust.

Validation rules, applied per table:

1. exact repeated rows are kept once;
2. every distinct row whose key (first column) occurs in more than one
   distinct row is rejected as a key conflict, since no row says which is
   current;
3. remaining rows with a null in a required column are rejected.

Foreign keys, status spellings, text and dates are neither checked nor
changed: the reports decide how to treat them.

The rules run as one aggregation per table, grouped by the key: the smallest
and largest whole row of each key are equal exactly when the key has a single
distinct row.  Rows are dealt out by key before they are compared.  Nearly all
keys are unique, so comparing them in each file first would sort whole files
in memory and send every row twice.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.status import DELIVERED
from vitrine.operators.dealing import deal_out, parts_for
from vitrine.sources.raw import read_raw_tables, read_table, table_path
from vitrine.sources.schemas import GROWING_TABLES, MERGED_TABLES, SCHEMAS, TABLES, key_column, required_columns
from vitrine.sources.versions import current_tables


def _row(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def validate_table(df: DataFrame, table: str, parts: int | None = None) -> DataFrame:
    """Surviving rows of one raw table, one per accepted key, raw values kept.

    Growing tables are dealt out into ``parts`` partitions, or as many as their rows need.
    """
    key = key_column(table)
    cols = df.columns
    # The key is required, so rows without one never survive and needn't gather in one task.
    keyed = df.where(F.col(key).isNotNull())
    dealt = deal_out(keyed, key, parts=parts or parts_for(df)) if table in GROWING_TABLES else keyed.repartition(key)
    grouped = dealt.groupBy(key).agg(F.min(_row(df)).alias("_lo"), F.max(_row(df)).alias("_hi"))
    ok = F.col("_lo").eqNullSafe(F.col("_hi"))
    for c in required_columns(table):
        ok = ok & F.col(f"_lo.{c}").isNotNull()
    # The key comes from the grouping, so Spark knows that the rows are dealt out and sorted by it: joins on it needn't do so again.
    return grouped.filter(ok).select(*[F.col(key) if c == key else F.col(f"_lo.{c}").alias(c) for c in cols])


@dataclass(frozen=True)
class Store:
    """The six tables of a shop, as DataFrames.

    ``status_log`` is the validated change log; ``raw_status_log`` keeps the
    messages as they arrived, for the status-merge jobs, which apply their own
    rules to them.  ``delivered_status`` is the status value that counts as a
    sale.  ``parts`` is the number of partitions into which growing tables are
    dealt out, if it is known, and ``totals`` holds the result of ``order_totals``
    where several reports share it.
    """

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    status_log: DataFrame
    raw_status_log: DataFrame | None = None
    delivered_status: str = DELIVERED
    parts: int | None = None
    totals: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def table(self, name: str) -> DataFrame:
        return {
            "categories": self.categories,
            "products": self.products,
            "customers": self.customers,
            "shop_orders": self.orders,
            "order_items": self.items,
            "order_status_log": self.status_log,
        }[name]

    def raw_log(self) -> DataFrame:
        """The change log as it arrived, or the validated log when no raw copy is kept."""
        return self.raw_status_log if self.raw_status_log is not None else self.status_log

    def delivered_orders(self) -> DataFrame:
        """Validated orders whose status is exactly the delivered value."""
        return self.orders.filter(F.col("status") == F.lit(self.delivered_status))


def store_from_tables(tables: dict[str, DataFrame], validate: bool = True,
                      delivered_status: str = DELIVERED) -> Store:
    """Build a store from DataFrames named like the raw tables.

    With ``validate`` the load rules run lazily inside every plan that reads
    the store; pass ``validate=False`` for tables already written by
    :func:`vitrine.sources.build.build_store`.
    """
    # One number for all tables, so that a join of two of them moves neither again.
    parts = parts_for(*(tables[t] for t in sorted(GROWING_TABLES))) if validate else None
    v = {t: (validate_table(df, t, parts) if validate else df) for t, df in tables.items()}
    v |= {t: v[t].hint("merge") for t in MERGED_TABLES}
    return Store(
        categories=v["categories"],
        products=v["products"],
        customers=v["customers"],
        orders=v["shop_orders"],
        items=v["order_items"],
        status_log=v["order_status_log"],
        raw_status_log=tables["order_status_log"],
        delivered_status=delivered_status,
        parts=parts,
    )


def open_store(spark: SparkSession, root: str, fmt: str = "parquet", delivered_status: str = DELIVERED) -> Store:
    """Raw tables of a store folder, validated on the fly."""
    return store_from_tables(read_raw_tables(spark, root, fmt), delivered_status=delivered_status)


def read_validated_store(spark: SparkSession, root: str, status_log_root: str | None = None) -> Store:
    """A store written by ``build_store`` or ``write_store``: its tables are read as they are.

    The validated store also holds a validated status log; the raw log may be
    read from ``status_log_root`` instead when a job needs the raw messages.
    """
    tables, published = {}, current_tables(spark, root)
    for t in TABLES:
        df = spark.read.parquet(published.get(t, table_path(root, t)))
        tables[t] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[t].fields])
    store = store_from_tables(tables, validate=False)
    if status_log_root is not None:
        store = replace(store, raw_status_log=read_table(spark, status_log_root, "order_status_log"))
    return store
