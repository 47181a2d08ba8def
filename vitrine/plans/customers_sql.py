"""Reference SQL for the customer reports, over the raw tables registered as views.

Written with plain SQL window functions (NTILE, RANK, LAG) rather than the
ranged operators the Spark plans use, so each statement is an independent
statement of what the report returns.
"""

from vitrine.sources.oracle import pct_sql, ratio_sql, with_validated

# Delivered orders with lines and their exact totals; the latest delivery date.
_ORDER_TOTALS = """,
ot AS (SELECT o.order_id, o.customer_id, o.order_date,
              sum(CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price) AS total
       FROM v_shop_orders o JOIN v_order_items i ON i.order_id = o.order_id
       WHERE o.status = 'Livrée' GROUP BY 1, 2, 3),
as_of AS (SELECT max(order_date) AS day FROM v_shop_orders WHERE status = 'Livrée')"""

_RFM = """,
b AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
             CAST(date_diff('day', max(ot.order_date), (SELECT day FROM as_of)) AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(round(sum(ot.total), 2) AS DECIMAL(38,2)) AS monetary
      FROM v_customers c JOIN ot ON ot.customer_id = c.customer_id
      GROUP BY c.customer_id, c.first_name, c.last_name),
s AS (SELECT *, 5 - ntile(4) OVER (ORDER BY recency_days, customer_id) AS score_r,
             ntile(4) OVER (ORDER BY frequency, customer_id) AS score_f,
             ntile(4) OVER (ORDER BY monetary, customer_id) AS score_m FROM b)
SELECT customer_id, customer_name, recency_days, frequency, monetary,
       CAST(score_r AS INTEGER) AS score_r, CAST(score_f AS INTEGER) AS score_f, CAST(score_m AS INTEGER) AS score_m,
       CAST(score_r + score_f + score_m AS INTEGER) AS score_total,
       CASE WHEN score_r >= 3 AND score_f >= 3 AND score_m >= 3 THEN 'champion'
            WHEN score_r >= 3 AND score_f >= 2 THEN 'loyal'
            WHEN score_r <= 2 AND score_f >= 3 THEN 'at_risk'
            WHEN score_r >= 3 AND score_f <= 2 THEN 'new_or_occasional'
            ELSE 'lost' END AS segment
FROM s"""

RFM_SEGMENTS_SQL = with_validated(_ORDER_TOTALS + _RFM)

# The same scores a year before the latest delivery, from the orders known then.
RFM_SEGMENTS_AS_OF_SQL = with_validated(""",
as_of AS (SELECT (max(order_date) - INTERVAL 365 DAY)::DATE AS day FROM v_shop_orders WHERE status = 'Livrée'),
ot AS (SELECT o.order_id, o.customer_id, o.order_date, sum(CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price) AS total
       FROM v_shop_orders o JOIN v_order_items i ON i.order_id = o.order_id
       WHERE o.status = 'Livrée' AND o.order_date <= (SELECT day FROM as_of) GROUP BY 1, 2, 3)""" + _RFM)

RFM_SEGMENT_SUMMARY_SQL = (
    "WITH rfm AS (" + RFM_SEGMENTS_SQL + f""")
SELECT segment, count(*) AS customer_count,
       {pct_sql('count(*)', '(SELECT count(*) FROM rfm)')} AS customer_pct,
       CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue
FROM rfm GROUP BY segment""")

_COHORTS = """,
co AS (SELECT customer_id, acquisition_channel, strftime(signup_date, '%Y-%m') AS cohort_month,
              year(signup_date) * 12 + month(signup_date) AS ci FROM v_customers),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)"""

COHORT_RETENTION_SQL = with_validated(_COHORTS + f""",
act AS (SELECT co.cohort_month, year(o.order_date) * 12 + month(o.order_date) - co.ci AS off,
               count(DISTINCT o.customer_id) AS active
        FROM v_shop_orders o JOIN co ON co.customer_id = o.customer_id
        WHERE o.status = 'Livrée' GROUP BY 1, 2)
SELECT a.cohort_month, sz.cohort_size, CAST(a.off AS INTEGER) AS month_offset, a.active AS active_customers,
       {pct_sql('a.active', 'sz.cohort_size')} AS retention_pct
FROM act a JOIN sz ON sz.cohort_month = a.cohort_month WHERE a.off BETWEEN 0 AND 12""")

COHORT_RETENTION_BY_CHANNEL_SQL = with_validated(_COHORTS + f""",
csz AS (SELECT acquisition_channel, cohort_month, count(*) AS cohort_size FROM co GROUP BY 1, 2),
act AS (SELECT co.acquisition_channel, co.cohort_month, year(o.order_date) * 12 + month(o.order_date) - co.ci AS off,
               count(DISTINCT o.customer_id) AS active
        FROM v_shop_orders o JOIN co ON co.customer_id = o.customer_id
        WHERE o.status = 'Livrée' GROUP BY 1, 2, 3)
SELECT a.acquisition_channel, a.cohort_month, CAST(a.off AS INTEGER) AS month_offset, s.cohort_size,
       a.active AS active_customers, {pct_sql('a.active', 's.cohort_size')} AS retention_pct
FROM act a JOIN csz s ON s.cohort_month = a.cohort_month AND s.acquisition_channel = a.acquisition_channel
WHERE a.off BETWEEN 0 AND 12""")

COHORT_REVENUE_SQL = with_validated(_COHORTS + _ORDER_TOTALS + f""",
rv AS (SELECT co.cohort_month, year(ot.order_date) * 12 + month(ot.order_date) - co.ci AS off, sum(ot.total) AS amount
       FROM ot JOIN co ON co.customer_id = ot.customer_id GROUP BY 1, 2)
SELECT rv.cohort_month, CAST(rv.off AS INTEGER) AS month_offset, sz.cohort_size,
       CAST(round(rv.amount, 2) AS DECIMAL(38,2)) AS revenue,
       {ratio_sql('rv.amount', 'sz.cohort_size', 2)} AS revenue_per_customer
FROM rv JOIN sz ON sz.cohort_month = rv.cohort_month WHERE rv.off BETWEEN 0 AND 12""")

REPEAT_RATE_BY_COHORT_SQL = with_validated(_COHORTS + f""",
d AS (SELECT customer_id, count(*) AS n FROM v_shop_orders WHERE status = 'Livrée' GROUP BY 1),
x AS (SELECT co.cohort_month, count(*) AS cohort_size, count(*) FILTER (WHERE d.n >= 1) AS buyers,
             count(*) FILTER (WHERE d.n >= 2) AS repeat_buyers
      FROM co LEFT JOIN d ON d.customer_id = co.customer_id GROUP BY 1)
SELECT cohort_month, cohort_size, buyers, repeat_buyers, {pct_sql('repeat_buyers', 'buyers')} AS repeat_rate_pct FROM x""")

TIME_TO_SECOND_ORDER_SQL = with_validated(_COHORTS + """,
r AS (SELECT customer_id, order_date, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
      FROM v_shop_orders WHERE status = 'Livrée'),
g AS (SELECT a.customer_id, date_diff('day', a.order_date, b.order_date) AS gap
      FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.rn = 1 AND b.rn = 2)
SELECT co.cohort_month, count(*) AS repeat_customers, CAST(median(gap) AS DOUBLE) AS median_days,
       CAST(avg(gap) AS DOUBLE) AS mean_days, CAST(min(gap) AS INTEGER) AS min_days, CAST(max(gap) AS INTEGER) AS max_days
FROM g JOIN co ON co.customer_id = g.customer_id GROUP BY 1""")

CUSTOMER_LIFECYCLE_SQL = with_validated(f""",
d AS (SELECT customer_id, count(*) AS n, max(order_date) AS last_day FROM v_shop_orders WHERE status = 'Livrée' GROUP BY 1),
as_of AS (SELECT max(order_date) AS day FROM v_shop_orders WHERE status = 'Livrée'),
s AS (SELECT CASE WHEN coalesce(d.n, 0) = 0 THEN 'never_ordered' WHEN d.n = 1 THEN 'one_time'
                  WHEN date_diff('day', d.last_day, (SELECT day FROM as_of)) > 180 THEN 'repeat_churned'
                  ELSE 'repeat_active' END AS st
      FROM v_customers c LEFT JOIN d ON d.customer_id = c.customer_id)
SELECT st AS lifecycle_status, count(*) AS customer_count,
       {pct_sql('count(*)', '(SELECT count(*) FROM v_customers)')} AS customer_pct
FROM s GROUP BY st""")

INACTIVE_CUSTOMER_SHARE_SQL = (
    "WITH lc AS (" + CUSTOMER_LIFECYCLE_SQL + """),
x AS (SELECT sum(customer_count) FILTER (WHERE lifecycle_status IN ('one_time', 'repeat_churned')) AS inactive,
             sum(customer_count) AS total,
             sum(customer_count) FILTER (WHERE lifecycle_status <> 'never_ordered') AS buyers FROM lc)
SELECT CAST(coalesce(inactive, 0) AS BIGINT) AS inactive_count, """
    + pct_sql("coalesce(inactive, 0)", "total") + " AS pct_of_customers, "
    + pct_sql("coalesce(inactive, 0)", "coalesce(buyers, 0)") + " AS pct_of_buyers FROM x")

CHANNEL_PERFORMANCE_SQL = with_validated(f""",
oa AS (SELECT o.order_id, o.customer_id, sum(CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price) AS total
       FROM v_shop_orders o LEFT JOIN v_order_items i ON i.order_id = o.order_id
       WHERE o.status = 'Livrée' GROUP BY 1, 2),
pc AS (SELECT customer_id, count(*) AS orders, coalesce(sum(total), 0) AS value FROM oa GROUP BY 1),
x AS (SELECT c.acquisition_channel, count(*) AS customer_count, sum(coalesce(pc.value, 0)) AS total,
             count(*) FILTER (WHERE pc.orders >= 2) AS repeaters
      FROM v_customers c LEFT JOIN pc ON pc.customer_id = c.customer_id GROUP BY 1)
SELECT acquisition_channel, customer_count, {ratio_sql('total', 'customer_count', 2)} AS avg_customer_value,
       CAST(round(total, 2) AS DECIMAL(38,2)) AS total_value, {pct_sql('repeaters', 'customer_count')} AS repeat_rate_pct
FROM x""")

CUSTOMER_VALUE_RANKING_SQL = with_validated(_ORDER_TOTALS + f""",
pop AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
               CAST(round(sum(ot.total), 2) AS DECIMAL(38,2)) AS lifetime_value, count(*) AS order_count
        FROM v_customers c JOIN ot ON ot.customer_id = c.customer_id GROUP BY c.customer_id, c.first_name, c.last_name),
r AS (SELECT *, dense_rank() OVER (ORDER BY lifetime_value DESC) AS value_rank,
             rank() OVER (ORDER BY lifetime_value) - 1 AS lower, count(*) OVER () AS n FROM pop)
SELECT customer_id, customer_name, lifetime_value, order_count, CAST(value_rank AS INTEGER) AS value_rank,
       coalesce({pct_sql('lower', '(n - 1)')}, 0.0) AS percentile,
       CASE WHEN n > 1 AND lower * 10 >= 9 * (n - 1) THEN 'top_10'
            WHEN n > 1 AND lower * 4 >= 3 * (n - 1) THEN 'top_25' ELSE 'rest' END AS value_tier
FROM r ORDER BY lifetime_value DESC, customer_id LIMIT 30""")

CUSTOMER_VALUE_DECILES_SQL = with_validated(_ORDER_TOTALS + f""",
pop AS (SELECT c.customer_id, CAST(round(sum(ot.total), 2) AS DECIMAL(38,2)) AS v
        FROM v_customers c JOIN ot ON ot.customer_id = c.customer_id GROUP BY 1),
t AS (SELECT v, ntile(10) OVER (ORDER BY v DESC, customer_id) AS decile FROM pop),
d AS (SELECT decile, count(*) AS customer_count, sum(v) AS revenue, min(v) AS min_value, max(v) AS max_value FROM t GROUP BY 1)
SELECT CAST(decile AS INTEGER) AS decile, customer_count, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {pct_sql('revenue', '(SELECT sum(revenue) FROM d)')} AS revenue_pct, min_value, max_value FROM d""")

CUSTOMER_YEARLY_SPEND_SQL = with_validated(_ORDER_TOTALS + f""",
cy AS (SELECT ot.customer_id, year(ot.order_date) AS yr, CAST(round(sum(ot.total), 2) AS DECIMAL(38,2)) AS spend
       FROM ot JOIN v_customers c ON c.customer_id = ot.customer_id GROUP BY 1, 2),
g AS (SELECT *, lag(spend) OVER (PARTITION BY customer_id ORDER BY yr) AS prev FROM cy)
SELECT customer_id, CAST(yr AS INTEGER) AS year, spend, prev AS previous_spend,
       {pct_sql('(spend - prev)', 'prev')} AS growth_pct FROM g""")

CUSTOMER_YEARLY_GROWTH_SQL = (
    "WITH ys AS (" + CUSTOMER_YEARLY_SPEND_SQL + """)
SELECT ys.customer_id, c.first_name || ' ' || c.last_name AS customer_name, ys.year, ys.previous_spend, ys.spend, ys.growth_pct
FROM ys JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = ys.customer_id
WHERE ys.previous_spend IS NOT NULL
ORDER BY ys.growth_pct DESC NULLS LAST, ys.customer_id, ys.year LIMIT 20""")

CUSTOMER_TOTALS_SQL = with_validated(""",
oa AS (SELECT o.order_id, o.customer_id, o.order_date, count(i.order_id) AS nl,
              sum(CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price) AS total
       FROM v_shop_orders o LEFT JOIN v_order_items i ON i.order_id = o.order_id
       WHERE o.status = 'Livrée' GROUP BY 1, 2, 3),
d AS (SELECT customer_id, count(*) AS delivered_orders, count(*) FILTER (WHERE nl > 0) AS orders_with_lines,
             sum(total) AS spend, min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM oa GROUP BY 1),
a AS (SELECT customer_id, count(*) AS all_orders FROM v_shop_orders GROUP BY 1)
SELECT c.customer_id, coalesce(a.all_orders, 0) AS all_orders, coalesce(d.delivered_orders, 0) AS delivered_orders,
       coalesce(d.orders_with_lines, 0) AS orders_with_lines, CAST(coalesce(d.spend, 0) AS DECIMAL(38,2)) AS spend,
       d.first_order_date, d.last_order_date
FROM v_customers c LEFT JOIN a ON a.customer_id = c.customer_id LEFT JOIN d ON d.customer_id = c.customer_id""")

ORDER_TOTALS_SQL = with_validated("""
SELECT o.order_id, o.customer_id, o.order_date, count(i.order_id) AS line_count,
       CAST(sum(CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price) AS DECIMAL(38,2)) AS order_total,
       count(i.order_id) > 0 AS has_lines
FROM v_shop_orders o LEFT JOIN v_order_items i ON i.order_id = o.order_id
WHERE o.status = 'Livrée' GROUP BY 1, 2, 3""")

STATUS_MIX_BY_CHANNEL_SQL = with_validated(f""",
x AS (SELECT c.acquisition_channel, count(*) AS n, count(*) FILTER (WHERE o.status = 'Livrée') AS d,
             count(*) FILTER (WHERE o.status = 'Annulée') AS ca, count(*) FILTER (WHERE o.status = 'Remboursée') AS r
      FROM v_shop_orders o JOIN v_customers c ON c.customer_id = o.customer_id
      WHERE o.status IN ('Livrée', 'Annulée', 'Remboursée') GROUP BY 1)
SELECT acquisition_channel, n AS orders, {pct_sql('d', 'n')} AS delivered_pct, {pct_sql('ca', 'n')} AS cancelled_pct,
       {pct_sql('r', 'n')} AS refunded_pct FROM x""")

ORDERS_BEFORE_SIGNUP_SQL = with_validated("""
SELECT o.order_id, o.customer_id, o.order_date, c.signup_date,
       CAST(date_diff('day', o.order_date, c.signup_date) AS INTEGER) AS days_before
FROM v_shop_orders o JOIN v_customers c ON c.customer_id = o.customer_id WHERE o.order_date < c.signup_date""")


COHORT_RETENTION_MATRIX_SQL = (
    "WITH r AS (" + COHORT_RETENTION_SQL + """),
c AS (SELECT cohort_month, row_number() OVER (ORDER BY cohort_month) - 1 AS pos FROM (SELECT DISTINCT cohort_month FROM r))
SELECT c.cohort_month, """
    + ", ".join(f"max(CASE WHEN r.month_offset = {k} THEN r.retention_pct END) AS m{k}" for k in range(13))
    + """
FROM c JOIN r ON r.cohort_month = c.cohort_month WHERE c.pos % 3 = 0 GROUP BY c.cohort_month""")


def _segments_as_of(name: str, as_of: str) -> str:
    """CTEs ``<name>_b`` and ``<name>`` scoring buyers with delivered orders dated on or before ``as_of``."""
    return f""",
{name}_b AS (SELECT c.customer_id, CAST(date_diff('day', max(ot.order_date), {as_of}) AS INTEGER) AS recency_days,
                 count(*) AS frequency, round(sum(ot.total), 2) AS monetary
          FROM v_customers c JOIN ot ON ot.customer_id = c.customer_id
          WHERE ot.order_date <= {as_of} GROUP BY c.customer_id),
{name}_s AS (SELECT customer_id, 5 - ntile(4) OVER (ORDER BY recency_days, customer_id) AS r,
                 ntile(4) OVER (ORDER BY frequency, customer_id) AS f,
                 ntile(4) OVER (ORDER BY monetary, customer_id) AS m FROM {name}_b),
{name} AS (SELECT customer_id, CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'champion' WHEN r >= 3 AND f >= 2 THEN 'loyal'
                 WHEN r <= 2 AND f >= 3 THEN 'at_risk' WHEN r >= 3 AND f <= 2 THEN 'new_or_occasional'
                 ELSE 'lost' END AS segment FROM {name}_s)"""


SEGMENT_MIGRATION_SQL = with_validated(
    _ORDER_TOTALS
    + _segments_as_of("seg_before", "((SELECT day FROM as_of) - INTERVAL 365 DAY)::DATE")
    + _segments_as_of("seg_after", "(SELECT day FROM as_of)")
    + """,
moved AS (SELECT coalesce(b.segment, 'none') AS segment_before, coalesce(a.segment, 'none') AS segment_after
          FROM v_customers c LEFT JOIN seg_before b ON b.customer_id = c.customer_id
          LEFT JOIN seg_after a ON a.customer_id = c.customer_id)
SELECT segment_before, segment_after, count(*) AS customer_count FROM moved
WHERE NOT (segment_before = 'none' AND segment_after = 'none') GROUP BY 1, 2""")
