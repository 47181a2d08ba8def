"""Expected sales of each product, for deciding what to restock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.facts import delivered_lines
from vitrine.sources.store import Store


def product_demand_forecast(store: Store, cutoff: Column | None = None, days: int = 28, history: int = 364) -> DataFrame:
    """Units of each product expected in the ``days`` after ``cutoff`` (by default the last day with a delivered order).

    A single product sells too few units in a month to tell a trend from chance,
    but the shop as a whole doesn't. So the forecast is the shop's units in the
    last ``days``, shared out by each product's part of the units in the last
    ``history`` days. Nothing after the cutoff is read. Returns product_id,
    recent_units (sold in the last ``days``) and forecast_units for every product
    sold by then.
    """
    cutoff = store.delivered_orders().agg(F.max("order_date")).scalar() if cutoff is None else cutoff
    age = F.date_diff(cutoff, "order_date")
    lines = delivered_lines(store).withColumn("age", age).where("age >= 0")
    units = lambda limit: F.coalesce(F.sum(F.when(F.col("age") < limit, F.col("quantity"))), F.lit(0))
    sold = lines.groupBy("product_id").agg(units(days).alias("recent_units"), units(history).alias("year_units"))
    totals = lines.agg(units(days).alias("recent"), units(history).alias("year"))
    share = F.try_divide(F.col("year_units"), totals.select("year").scalar())
    forecast = F.coalesce(share * totals.select("recent").scalar(), F.lit(0.0))
    return sold.select("product_id", "recent_units", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"))
