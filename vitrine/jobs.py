"""Entry points: one function per report, taking a session and a store folder.

Each job reads the raw tables under ``path`` (``<path>/<table>.parquet``),
validates them on the fly with the store rules and runs one report.  Jobs
that write files (store builds, exports, samples, streams) put them under
the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import (
    activity,
    breaks,
    campaigns,
    closing,
    communities,
    cube,
    customers,
    forecast,
    products,
    quality,
    recommendations,
    restatement,
    revenue,
    sequences,
    spelling,
    survival,
)
from vitrine.sources.raw import read_raw_tables, read_table
from vitrine.sources.store import open_store

#: Where the order system keeps the store's tables: its name for each, and for their columns.
ORDER_SYSTEM: dict[str, tuple[str, dict[str, str]]] = {
    "customers": ("customer", {"customer_id": "c_custkey", "acquisition_channel": "c_mktsegment"}),
    "shop_orders": ("orders", {"order_id": "o_orderkey", "customer_id": "o_custkey", "order_date": "o_orderdate", "status": "o_orderstatus"}),
    "order_items": ("lineitem", {"order_id": "l_orderkey", "product_id": "l_partkey", "quantity": "l_quantity", "unit_price": "l_extendedprice"}),
}


def monthly_revenue_growth(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_revenue_growth(open_store(spark, path))


def quarterly_running_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.quarterly_running_revenue(open_store(spark, path))


def average_basket_trend(spark: SparkSession, path: str) -> DataFrame:
    return revenue.average_basket_trend(open_store(spark, path))


def weekly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.weekly_revenue(open_store(spark, path))


def restated_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return restatement.restated_monthly_revenue(open_store(spark, path))


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.daily_revenue(open_store(spark, path))


def store_overview(spark: SparkSession, path: str) -> DataFrame:
    return revenue.store_overview(open_store(spark, path))


def monthly_active_customers(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_active_customers(open_store(spark, path))


def approx_monthly_active_customers(spark: SparkSession, path: str) -> DataFrame:
    return revenue.approx_monthly_active_customers(open_store(spark, path))


def monthly_orders_by_status(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_orders_by_status(open_store(spark, path))


def monthly_revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_revenue_by_category(open_store(spark, path))


def category_revenue_share(spark: SparkSession, path: str) -> DataFrame:
    return revenue.category_revenue_share(open_store(spark, path))


def discount_depth_by_category(spark: SparkSession, path: str) -> DataFrame:
    return revenue.discount_depth_by_category(open_store(spark, path))


def category_gross_margin(spark: SparkSession, path: str) -> DataFrame:
    return revenue.category_gross_margin(open_store(spark, path))


def revenue_by_channel_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_channel_month(open_store(spark, path))


def city_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.city_revenue(open_store(spark, path))


def basket_size_distribution(spark: SparkSession, path: str) -> DataFrame:
    return revenue.basket_size_distribution(open_store(spark, path))


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return revenue.approx_order_value_quantiles(open_store(spark, path))


def approx_basket_median_by_quarter(spark: SparkSession, path: str) -> DataFrame:
    return revenue.approx_basket_median_by_quarter(open_store(spark, path))


def revenue_breaks(spark: SparkSession, path: str) -> DataFrame:
    return breaks.revenue_breaks(open_store(spark, path))


def revenue_cube(spark: SparkSession, path: str) -> DataFrame:
    return cube.revenue_cube(open_store(spark, path))


# ----------------------------------------------------------------- customers

def customer_survival(spark: SparkSession, path: str) -> DataFrame:
    return survival.customer_survival(open_store(spark, path))


def frequent_purchase_sequences(spark: SparkSession, path: str) -> DataFrame:
    return sequences.frequent_purchase_sequences(open_store(spark, path))


def rfm_segments(spark: SparkSession, path: str) -> DataFrame:
    return customers.rfm_segments(open_store(spark, path))


def rfm_segment_summary(spark: SparkSession, path: str) -> DataFrame:
    return customers.rfm_segment_summary(customers.rfm_segments(open_store(spark, path)))


def rfm_segments_as_of(spark: SparkSession, path: str, days: int = 365) -> DataFrame:
    """Segments as they stood ``days`` days before the latest delivered order."""
    store = open_store(spark, path)
    return customers.rfm_segments(store, F.date_sub(customers.latest_delivery_date(store), days))


def reactivation_targets(spark: SparkSession, path: str) -> DataFrame:
    return campaigns.reactivation_targets(open_store(spark, path))


def repeat_customers_by_first_product(spark: SparkSession, path: str) -> DataFrame:
    return campaigns.repeat_customers_by_first_product(open_store(spark, path))


def segment_migration(spark: SparkSession, path: str) -> DataFrame:
    return customers.segment_migration(open_store(spark, path))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_retention(open_store(spark, path))


def cohort_retention_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_retention_by_channel(open_store(spark, path))


def cohort_retention_matrix(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_retention_matrix(customers.cohort_retention(open_store(spark, path)))


def cohort_revenue(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_revenue(open_store(spark, path))


def repeat_rate_by_cohort(spark: SparkSession, path: str) -> DataFrame:
    return customers.repeat_rate_by_cohort(open_store(spark, path))


def time_to_second_order(spark: SparkSession, path: str) -> DataFrame:
    return customers.time_to_second_order(open_store(spark, path))


def approx_inter_order_gap_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return customers.approx_inter_order_gap_quantiles(open_store(spark, path))


def customer_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_lifecycle(open_store(spark, path))


def inactive_customer_share(spark: SparkSession, path: str) -> DataFrame:
    return customers.inactive_customer_share(customers.customer_lifecycle(open_store(spark, path)))


def channel_performance(spark: SparkSession, path: str) -> DataFrame:
    return customers.channel_performance(open_store(spark, path))


def status_mix_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return customers.status_mix_by_channel(open_store(spark, path))


def orders_before_signup(spark: SparkSession, path: str) -> DataFrame:
    return customers.orders_before_signup(open_store(spark, path))


def customer_value_ranking(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_value_ranking(open_store(spark, path))


def customer_value_deciles(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_value_deciles(open_store(spark, path))


def customer_yearly_spend(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_yearly_spend(open_store(spark, path))


def customer_yearly_growth(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_yearly_growth(open_store(spark, path))


def customer_totals(spark: SparkSession, path: str) -> DataFrame:
    from vitrine.plans.facts import customer_totals as totals
    return totals(open_store(spark, path))


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    from vitrine.plans.facts import order_totals as totals
    return totals(open_store(spark, path))


# ------------------------------------------------------------------ products

def top_products_by_category(spark: SparkSession, path: str) -> DataFrame:
    return products.top_products_by_category(open_store(spark, path))


def product_abc(spark: SparkSession, path: str) -> DataFrame:
    return products.product_abc(open_store(spark, path))


def abc_class_summary(spark: SparkSession, path: str) -> DataFrame:
    return products.abc_class_summary(products.product_abc(open_store(spark, path)))


def product_revenue_ranking(spark: SparkSession, path: str) -> DataFrame:
    return products.product_revenue_ranking(open_store(spark, path))


def products_never_sold(spark: SparkSession, path: str) -> DataFrame:
    return products.products_never_sold(open_store(spark, path))


def product_refund_rates(spark: SparkSession, path: str) -> DataFrame:
    return products.product_refund_rates(open_store(spark, path))


def approx_heavy_products(spark: SparkSession, path: str) -> DataFrame:
    return products.approx_heavy_products(open_store(spark, path))


def product_pairs(spark: SparkSession, path: str) -> DataFrame:
    return products.product_pairs(open_store(spark, path))


def product_pairs_all(spark: SparkSession, path: str) -> DataFrame:
    return products.product_pairs_all(open_store(spark, path))


def product_pairs_by_order(spark: SparkSession, path: str) -> DataFrame:
    return products.product_pairs_by_order(open_store(spark, path))


def frequently_bought_with(spark: SparkSession, path: str) -> DataFrame:
    return products.frequently_bought_with(open_store(spark, path))


def frequent_product_sets(spark: SparkSession, path: str) -> DataFrame:
    return products.frequent_product_sets(open_store(spark, path))


def association_rules(spark: SparkSession, path: str) -> DataFrame:
    return products.association_rules(open_store(spark, path))


def product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return recommendations.product_recommendations(open_store(spark, path))


def product_demand_forecast(spark: SparkSession, path: str, held_back_days: int = 28) -> DataFrame:
    """The forecast as it would have been made four weeks ago, so that it can be compared with what was sold since."""
    store = open_store(spark, path)
    return forecast.product_demand_forecast(store, F.date_sub(customers.latest_delivery_date(store), held_back_days))


def product_communities(spark: SparkSession, path: str) -> DataFrame:
    return communities.product_communities(open_store(spark, path))


# ------------------------------------------------------------------- quality

def row_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.row_counts(read_raw_tables(spark, path))


def audit_store(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_store(read_raw_tables(spark, path))


def quarantine_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.quarantine_rows(read_raw_tables(spark, path))


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_references(read_raw_tables(spark, path))


def nonstandard_statuses(spark: SparkSession, path: str) -> DataFrame:
    return quality.nonstandard_statuses(read_raw_tables(spark, path, tables=("shop_orders", "order_status_log")))


def late_loaded_orders(spark: SparkSession, path: str) -> DataFrame:
    return quality.late_loaded_orders(open_store(spark, path))


def late_status_messages(spark: SparkSession, path: str) -> DataFrame:
    return quality.late_status_messages(read_table(spark, path, "order_status_log"))


def revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return restatement.revenue_reconciliation(read_table(spark, path, "order_items"), read_table(spark, path, "shop_orders"))


def apply_status_log(spark: SparkSession, path: str) -> DataFrame:
    return quality.apply_status_log(open_store(spark, path))


# ------------------------------------------------------- jobs that write files

def build_store(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Validate the raw tables into the store at ``out``, in place of an earlier one."""
    from vitrine.sources.build import build_store as build
    from vitrine.sources.workspace import run_folder
    return build(spark, path, out or run_folder(spark, "build_store"))


def _validated_copy(spark: SparkSession, path: str, job: str, out: str | None = None):
    """Build the validated store once into a folder and read it back, with the raw log kept."""
    from vitrine.sources.build import build_store as build
    from vitrine.sources.store import read_validated_store
    from vitrine.sources.workspace import run_folder
    folder = out or run_folder(spark, job)
    build(spark, path, f"{folder}/store")
    return read_validated_store(spark, f"{folder}/store", status_log_root=path), folder


def export_reports(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the twelve analyses as CSV to ``<out>/reports``, in place of earlier ones."""
    from vitrine.plans.reports import export_reports as export
    store, folder = _validated_copy(spark, path, "export_reports", out)
    return export(store, f"{folder}/reports")


def store_csv_round_trip(spark: SparkSession, path: str) -> DataFrame:
    from vitrine.sources.build import store_csv_round_trip as round_trip
    store, folder = _validated_copy(spark, path, "store_csv_round_trip")
    return round_trip(store, f"{folder}/csv")


def customer_sample(spark: SparkSession, path: str) -> DataFrame:
    from vitrine.sources.build import write_store
    from vitrine.sources.store import read_validated_store
    from vitrine.sources.workspace import run_folder
    folder = run_folder(spark, "customer_sample")
    write_store(customers.sample_store(open_store(spark, path)), f"{folder}/sample")
    return customers.customer_sample_summary(read_validated_store(spark, f"{folder}/sample"))


def apply_status_log_table(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge the status log into the orders of the store at ``out``, which is built first if it is new."""
    from vitrine.sources.build import build_store as build
    from vitrine.sources.build import merge_status_log
    from vitrine.sources.versions import current_tables
    from vitrine.sources.workspace import run_folder
    store = out or run_folder(spark, "apply_status_log")
    if not current_tables(spark, store):
        build(spark, path, store)
    return merge_status_log(spark, store, read_table(spark, path, "order_status_log"))


def conform_store(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Take over the order system's tables as the store at ``out`` and report its channels."""
    from vitrine.sources.build import import_store
    from vitrine.sources.workspace import run_folder
    tables = {table: spark.read.parquet(f"{path}/{given}.parquet") for table, (given, _) in ORDER_SYSTEM.items()}
    names = {table: columns for table, (_, columns) in ORDER_SYSTEM.items()}
    store = import_store(spark, tables, out or run_folder(spark, "conform_store"), names, delivered_status="F")
    return customers.channel_performance(store)


def rolling_active_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store a summary of each day's customers at ``out`` and answer for the last 3 and 12 months from these alone."""
    from vitrine.sources.workspace import run_folder
    target = f"{out or run_folder(spark, 'rolling_active_customers')}/daily_customer_sketches.parquet"
    activity.daily_customer_sketches(open_store(spark, path)).write.mode("overwrite").parquet(target)
    return activity.rolling_active_customers(spark.read.parquet(target))


def monthly_close(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store at ``out`` what each month's end knew of the orders, and its figures; return the figures."""
    from vitrine.sources.workspace import run_folder
    folder, store = out or run_folder(spark, "monthly_close"), open_store(spark, path)
    closing.known_statuses(store).write.mode("overwrite").parquet(f"{folder}/known_statuses.parquet")
    known = spark.read.parquet(f"{folder}/known_statuses.parquet")
    closing.monthly_close(store, known).write.mode("overwrite").parquet(f"{folder}/monthly_close.parquet")
    return spark.read.parquet(f"{folder}/monthly_close.parquet")


def order_status_history(spark: SparkSession, path: str) -> DataFrame:
    """Write the status history of all orders as a table and return it."""
    from vitrine.sources.workspace import run_folder
    target = f"{run_folder(spark, 'order_status_history')}/order_status_history.parquet"
    restatement.order_status_history(open_store(spark, path)).write.parquet(target)
    return spark.read.parquet(target)


def standardise_store(spark: SparkSession, path: str) -> DataFrame:
    """Write a store in which each text value has one spelling and return the replacements."""
    from vitrine.sources.build import write_store
    from vitrine.sources.workspace import run_folder
    store, replaced = spelling.standardise_store(open_store(spark, path))
    write_store(store, f"{run_folder(spark, 'standardise_store')}/store")
    return replaced


# ------------------------------------------------------------------- streams
# A stream resumes when it gets the work folder of an earlier run; without one it starts anew.

def stream_order_ingest(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    from vitrine.sources.workspace import run_folder
    from vitrine.streaming import jobs as streams
    return streams.stream_order_ingest(spark, path, work or run_folder(spark, "stream_order_ingest"))


def stream_status_merge(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    from vitrine.sources.workspace import run_folder
    from vitrine.streaming import jobs as streams
    return streams.stream_status_merge(open_store(spark, path), path, work or run_folder(spark, "stream_status_merge"))


def stream_daily_status_counts(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    from vitrine.sources.workspace import run_folder
    from vitrine.streaming import jobs as streams
    return streams.stream_daily_status_counts(spark, path, work or run_folder(spark, "stream_daily_status_counts"))


def stream_daily_revenue(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    from vitrine.sources.workspace import run_folder
    from vitrine.streaming import jobs as streams
    return streams.stream_daily_revenue(spark, path, work or run_folder(spark, "stream_daily_revenue"))


# -------------------------------------------------------------------- models

def rfm_kmeans_segments(spark: SparkSession, path: str) -> DataFrame:
    from vitrine.plans import models
    return models.rfm_kmeans_segments(open_store(spark, path))


def churn_propensity(spark: SparkSession, path: str) -> DataFrame:
    from vitrine.plans import models
    return models.churn_propensity(open_store(spark, path))


def customer_value_forecast(spark: SparkSession, path: str) -> DataFrame:
    from vitrine.plans import models
    return models.customer_value_forecast(open_store(spark, path))


def spelling_variants(spark: SparkSession, path: str) -> DataFrame:
    return quality.spelling_variants(open_store(spark, path))
