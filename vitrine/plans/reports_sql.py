"""Reference SQL for the report export: the row count of each exported report."""

from vitrine.plans import customers_sql, products_sql, revenue_sql

_REPORT_SQL = {
    "monthly_revenue_growth": revenue_sql.MONTHLY_REVENUE_GROWTH_SQL,
    "rfm_segments": customers_sql.RFM_SEGMENTS_SQL,
    "cohort_retention": customers_sql.COHORT_RETENTION_SQL,
    "top_products_by_category": products_sql.TOP_PRODUCTS_BY_CATEGORY_SQL,
    "quarterly_running_revenue": revenue_sql.QUARTERLY_RUNNING_REVENUE_SQL,
    "customer_value_ranking": customers_sql.CUSTOMER_VALUE_RANKING_SQL,
    "customer_lifecycle": customers_sql.CUSTOMER_LIFECYCLE_SQL,
    "product_pairs": products_sql.PRODUCT_PAIRS_SQL,
    "channel_performance": customers_sql.CHANNEL_PERFORMANCE_SQL,
    "average_basket_trend": revenue_sql.AVERAGE_BASKET_TREND_SQL,
    "customer_yearly_growth": customers_sql.CUSTOMER_YEARLY_GROWTH_SQL,
    "product_abc": products_sql.PRODUCT_ABC_SQL,
}

EXPORT_REPORTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql}) q) AS row_count" for name, sql in _REPORT_SQL.items())
