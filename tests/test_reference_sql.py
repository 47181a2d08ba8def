"""Every report with reference SQL returns exactly what the SQL states.

Runs on the smallest store and on the odd store, whose tables carry nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, normalise, run_sql
from vitrine import jobs
from vitrine.plans import (
    campaigns_sql,
    customers_sql,
    periods_sql,
    products_sql,
    quality_sql,
    reports_sql,
    restatement_sql,
    revenue_sql,
    spelling_sql,
)

CASES = {
    "monthly_revenue_growth": (jobs.monthly_revenue_growth, revenue_sql.MONTHLY_REVENUE_GROWTH_SQL),
    "quarterly_running_revenue": (jobs.quarterly_running_revenue, revenue_sql.QUARTERLY_RUNNING_REVENUE_SQL),
    "average_basket_trend": (jobs.average_basket_trend, revenue_sql.AVERAGE_BASKET_TREND_SQL),
    "daily_revenue": (jobs.daily_revenue, revenue_sql.DAILY_REVENUE_SQL),
    "weekly_revenue": (jobs.weekly_revenue, revenue_sql.WEEKLY_REVENUE_SQL),
    "store_overview": (jobs.store_overview, revenue_sql.STORE_OVERVIEW_SQL),
    "monthly_active_customers": (jobs.monthly_active_customers, revenue_sql.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "monthly_orders_by_status": (jobs.monthly_orders_by_status, revenue_sql.MONTHLY_ORDERS_BY_STATUS_SQL),
    "revenue_by_channel_month": (jobs.revenue_by_channel_month, revenue_sql.REVENUE_BY_CHANNEL_MONTH_SQL),
    "city_revenue": (jobs.city_revenue, revenue_sql.CITY_REVENUE_SQL),
    "rfm_segments": (jobs.rfm_segments, customers_sql.RFM_SEGMENTS_SQL),
    "rfm_segment_summary": (jobs.rfm_segment_summary, customers_sql.RFM_SEGMENT_SUMMARY_SQL),
    "cohort_retention": (jobs.cohort_retention, customers_sql.COHORT_RETENTION_SQL),
    "cohort_retention_by_channel": (jobs.cohort_retention_by_channel, customers_sql.COHORT_RETENTION_BY_CHANNEL_SQL),
    "cohort_revenue": (jobs.cohort_revenue, customers_sql.COHORT_REVENUE_SQL),
    "repeat_rate_by_cohort": (jobs.repeat_rate_by_cohort, customers_sql.REPEAT_RATE_BY_COHORT_SQL),
    "time_to_second_order": (jobs.time_to_second_order, customers_sql.TIME_TO_SECOND_ORDER_SQL),
    "customer_lifecycle": (jobs.customer_lifecycle, customers_sql.CUSTOMER_LIFECYCLE_SQL),
    "inactive_customer_share": (jobs.inactive_customer_share, customers_sql.INACTIVE_CUSTOMER_SHARE_SQL),
    "channel_performance": (jobs.channel_performance, customers_sql.CHANNEL_PERFORMANCE_SQL),
    "customer_value_ranking": (jobs.customer_value_ranking, customers_sql.CUSTOMER_VALUE_RANKING_SQL),
    "customer_value_deciles": (jobs.customer_value_deciles, customers_sql.CUSTOMER_VALUE_DECILES_SQL),
    "customer_yearly_spend": (jobs.customer_yearly_spend, customers_sql.CUSTOMER_YEARLY_SPEND_SQL),
    "customer_yearly_growth": (jobs.customer_yearly_growth, customers_sql.CUSTOMER_YEARLY_GROWTH_SQL),
    "customer_totals": (jobs.customer_totals, customers_sql.CUSTOMER_TOTALS_SQL),
    "order_totals": (jobs.order_totals, customers_sql.ORDER_TOTALS_SQL),
    "status_mix_by_channel": (jobs.status_mix_by_channel, customers_sql.STATUS_MIX_BY_CHANNEL_SQL),
    "orders_before_signup": (jobs.orders_before_signup, customers_sql.ORDERS_BEFORE_SIGNUP_SQL),
    "cohort_retention_matrix": (jobs.cohort_retention_matrix, customers_sql.COHORT_RETENTION_MATRIX_SQL),
    "segment_migration": (jobs.segment_migration, customers_sql.SEGMENT_MIGRATION_SQL),
    "top_products_by_category": (jobs.top_products_by_category, products_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "product_abc": (jobs.product_abc, products_sql.PRODUCT_ABC_SQL),
    "abc_class_summary": (jobs.abc_class_summary, products_sql.ABC_CLASS_SUMMARY_SQL),
    "product_revenue_ranking": (jobs.product_revenue_ranking, products_sql.PRODUCT_REVENUE_RANKING_SQL),
    "products_never_sold": (jobs.products_never_sold, products_sql.PRODUCTS_NEVER_SOLD_SQL),
    "product_refund_rates": (jobs.product_refund_rates, products_sql.PRODUCT_REFUND_RATES_SQL),
    "product_pairs": (jobs.product_pairs, products_sql.PRODUCT_PAIRS_SQL),
    "product_pairs_all": (jobs.product_pairs_all, products_sql.PRODUCT_PAIRS_ALL_SQL),
    "product_pairs_by_order": (jobs.product_pairs_by_order, products_sql.PRODUCT_PAIRS_BY_ORDER_SQL),
    "frequently_bought_with": (jobs.frequently_bought_with, products_sql.FREQUENTLY_BOUGHT_WITH_SQL),
    "frequent_product_sets": (jobs.frequent_product_sets, products_sql.FREQUENT_PRODUCT_SETS_SQL),
    "association_rules": (jobs.association_rules, products_sql.ASSOCIATION_RULES_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, products_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    "category_revenue_share": (jobs.category_revenue_share, products_sql.CATEGORY_REVENUE_SHARE_SQL),
    "monthly_revenue_by_category": (jobs.monthly_revenue_by_category, products_sql.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "discount_depth_by_category": (jobs.discount_depth_by_category, products_sql.DISCOUNT_DEPTH_BY_CATEGORY_SQL),
    "category_gross_margin": (jobs.category_gross_margin, products_sql.CATEGORY_GROSS_MARGIN_SQL),
    "row_counts": (jobs.row_counts, quality_sql.ROW_COUNTS_SQL),
    "audit_store": (jobs.audit_store, quality_sql.AUDIT_STORE_SQL),
    "quarantine_rows": (jobs.quarantine_rows, quality_sql.QUARANTINE_ROWS_SQL),
    "orphan_references": (jobs.orphan_references, quality_sql.ORPHAN_REFERENCES_SQL),
    "nonstandard_statuses": (jobs.nonstandard_statuses, quality_sql.NONSTANDARD_STATUSES_SQL),
    "late_loaded_orders": (jobs.late_loaded_orders, quality_sql.LATE_LOADED_ORDERS_SQL),
    "late_status_messages": (jobs.late_status_messages, quality_sql.LATE_STATUS_MESSAGES_SQL),
    "apply_status_log": (jobs.apply_status_log, quality_sql.APPLY_STATUS_LOG_SQL),
    "build_store": (jobs.build_store, quality_sql.BUILD_STORE_SQL),
    "store_csv_round_trip": (jobs.store_csv_round_trip, quality_sql.STORE_CSV_ROUND_TRIP_SQL),
    "export_reports": (jobs.export_reports, reports_sql.EXPORT_REPORTS_SQL),
    "stream_order_ingest": (jobs.stream_order_ingest, quality_sql.STREAM_ORDER_INGEST_SQL),
    "stream_status_merge": (jobs.stream_status_merge, quality_sql.APPLY_STATUS_LOG_SQL),
    "stream_daily_status_counts": (jobs.stream_daily_status_counts, quality_sql.STREAM_DAILY_STATUS_COUNTS_SQL),
    "stream_daily_revenue": (jobs.stream_daily_revenue, revenue_sql.DAILY_REVENUE_SQL),
    "rfm_segments_as_of": (jobs.rfm_segments_as_of, customers_sql.RFM_SEGMENTS_AS_OF_SQL),
    "reactivation_targets": (jobs.reactivation_targets, campaigns_sql.REACTIVATION_TARGETS_SQL),
    "repeat_customers_by_first_product": (jobs.repeat_customers_by_first_product, campaigns_sql.REPEAT_CUSTOMERS_BY_FIRST_PRODUCT_SQL),
    "restated_monthly_revenue": (jobs.restated_monthly_revenue, restatement_sql.RESTATED_MONTHLY_REVENUE_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, restatement_sql.REVENUE_RECONCILIATION_SQL),
    "order_status_history": (jobs.order_status_history, restatement_sql.ORDER_STATUS_HISTORY_SQL),
    "standardise_store": (jobs.standardise_store, spelling_sql.STANDARDISE_STORE_SQL),
    "conform_store": (jobs.conform_store, periods_sql.CONFORM_STORE_SQL),
    "revenue_cube": (jobs.revenue_cube, periods_sql.REVENUE_CUBE_SQL),
    "monthly_close": (jobs.monthly_close, periods_sql.MONTHLY_CLOSE_SQL),
    "customer_survival": (jobs.customer_survival, periods_sql.CUSTOMER_SURVIVAL_SQL),
    "frequent_purchase_sequences": (jobs.frequent_purchase_sequences, periods_sql.FREQUENT_PURCHASE_SEQUENCES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = normalise(job(spark, path).collect())
    want = normalise(run_sql(path, sql))
    assert got == want
