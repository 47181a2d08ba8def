"""Active customers over any period, from one small summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.periods import month_label
from vitrine.sources.store import Store

#: Logarithm of a sketch's registers: a standard error of about 0.8 % in at most 16 kB.
SKETCH_SIZE = 14


def daily_customer_sketches(store: Store) -> DataFrame:
    """order_date and a sketch of the customers with a delivered order on that day, which can be merged with others."""
    return store.delivered_orders().groupBy("order_date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def active_customers(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """The estimated number of distinct customers in each period (first_day, last_day and any other columns).

    Both tables have calendar size. Periods without an order have no row.
    """
    within = (F.col("order_date") >= F.col("first_day")) & (F.col("order_date") <= F.col("last_day"))
    return periods.join(sketches, within).groupBy(periods.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))


def rolling_active_customers(sketches: DataFrame, months: tuple[int, ...] = (3, 12)) -> DataFrame:
    """Customers active in the last 3 and 12 calendar months, for each month with a delivered order."""
    start = F.trunc("order_date", "month")
    ends = sketches.select(start.alias("start")).distinct()
    spans = F.explode(F.array(*(F.lit(m) for m in months))).alias("months")
    periods = ends.select(spans, "start").select(
        "months", F.add_months("start", 1 - F.col("months")).alias("first_day"), F.last_day("start").alias("last_day"))
    found = active_customers(sketches, periods).groupBy(month_label(F.col("last_day")).alias("month")).pivot("months", list(months)).agg(F.first("active_customers"))
    return found.select("month", *(F.col(str(m)).alias(f"active_{m}_months") for m in months))
