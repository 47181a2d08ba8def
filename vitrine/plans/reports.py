"""The twelve store analyses as one export, written as CSV reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans import customers, products, revenue
from vitrine.plans.facts import order_totals
from vitrine.sources.csv import read_csv, write_csv
from vitrine.sources.store import Store
from vitrine.sources.workspace import written_once

# Report name -> analysis with its default parameters, in export order.
ANALYSES: dict[str, Callable[[Store], DataFrame]] = {
    "monthly_revenue_growth": revenue.monthly_revenue_growth,
    "rfm_segments": customers.rfm_segments,
    "cohort_retention": customers.cohort_retention,
    "top_products_by_category": products.top_products_by_category,
    "quarterly_running_revenue": revenue.quarterly_running_revenue,
    "customer_value_ranking": customers.customer_value_ranking,
    "customer_lifecycle": customers.customer_lifecycle,
    "product_pairs": products.product_pairs,
    "channel_performance": customers.channel_performance,
    "average_basket_trend": revenue.average_basket_trend,
    "customer_yearly_growth": customers.customer_yearly_growth,
    "product_abc": products.product_abc,
}


def with_shared_tables(store: Store) -> Store:
    """The same store, with its large tables validated and its orders totalled once for all reports that follow."""
    once = lambda df: written_once(df, "shared_tables")
    store = replace(store, customers=once(store.customers).hint("merge"), orders=once(store.orders).hint("merge"), items=once(store.items))
    return replace(store, totals=once(order_totals(store)))


def export_reports(store: Store, out_root: str, names: list[str] | None = None) -> DataFrame:
    """Run the analyses and write each to ``<out_root>/<name>`` as CSV with a header.

    Each report replaces earlier output of the same name.  The returned
    frame counts the rows of each written report by reading it back, so it
    also proves that the files parse with the report's own schema.
    """
    store, frames = with_shared_tables(store), []
    for name in names or list(ANALYSES):
        df = ANALYSES[name](store)
        path = f"{out_root.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(store.spark, path, df.schema)
        frames.append(back.agg(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, frames)
