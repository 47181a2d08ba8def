"""Reference SQL for the revenue reports, written independently of the Spark plans.

Each constant states what a report returns over the raw tables registered as
views under their own names.  Rounding uses exact decimal arithmetic
half away from zero, as the reports do.
"""

from vitrine.sources.oracle import pct_sql, ratio_sql, with_validated

_LINES = """,
dl AS (SELECT o.order_id, o.customer_id, o.order_date, i.product_id, i.quantity,
              CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price AS amount
       FROM v_order_items i JOIN v_shop_orders o ON o.order_id = i.order_id
       WHERE o.status = 'Livrée')"""

MONTHLY_REVENUE_GROWTH_SQL = with_validated(_LINES + f""",
m AS (SELECT strftime(order_date, '%Y-%m') AS month, round(sum(amount), 2) AS revenue FROM dl GROUP BY 1),
g AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS previous_revenue FROM m)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(previous_revenue AS DECIMAL(38,2)) AS previous_revenue,
       {pct_sql('(revenue - previous_revenue)', 'previous_revenue')} AS growth_pct
FROM g""")

QUARTERLY_RUNNING_REVENUE_SQL = with_validated(_LINES + """,
q AS (SELECT year(order_date) || '-T' || quarter(order_date) AS quarter, round(sum(amount), 2) AS revenue FROM dl GROUP BY 1)
SELECT quarter, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
FROM q""")

DAILY_REVENUE_SQL = with_validated(_LINES + """
SELECT order_date, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM dl GROUP BY order_date""")

WEEKLY_REVENUE_SQL = with_validated(_LINES + """
SELECT strftime(o.order_date, '%G-W%V') AS week, CAST(date_trunc('week', o.order_date) AS DATE) AS week_start,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS buyers
FROM dl JOIN v_shop_orders o USING (order_id) GROUP BY 1, 2""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_validated("""
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS delivered_orders
FROM v_shop_orders WHERE status = 'Livrée' GROUP BY 1""")

STORE_OVERVIEW_SQL = with_validated(_LINES + """
SELECT (SELECT count(*) FROM v_categories) AS category_count,
       (SELECT count(*) FROM v_products) AS product_count,
       (SELECT count(*) FROM v_customers) AS customer_count,
       (SELECT count(*) FROM v_shop_orders) AS order_count,
       (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM dl) AS delivered_revenue""")

AVERAGE_BASKET_TREND_SQL = with_validated(_LINES + f""",
ot AS (SELECT order_id, order_date, sum(amount) AS total FROM dl GROUP BY 1, 2),
q AS (SELECT year(order_date) || '-T' || quarter(order_date) AS quarter,
             {ratio_sql('sum(total)', 'count(*)', 2)} AS avg_basket FROM ot GROUP BY 1),
p AS (SELECT *, lag(avg_basket) OVER (ORDER BY quarter) AS prev FROM q)
SELECT quarter, avg_basket, {ratio_sql('(avg_basket + coalesce(prev, avg_basket))', '2', 2)} AS moving_avg_basket FROM p""")

MONTHLY_ORDERS_BY_STATUS_SQL = with_validated(f""",
x AS (SELECT strftime(order_date, '%Y-%m') AS month, status, count(*) AS order_count FROM v_shop_orders GROUP BY 1, 2)
SELECT month, status, order_count, {pct_sql('order_count', 'sum(order_count) OVER (PARTITION BY month)')} AS order_pct
FROM x""")

REVENUE_BY_CHANNEL_MONTH_SQL = with_validated(_LINES + """
SELECT c.acquisition_channel, strftime(dl.order_date, '%Y-%m') AS month,
       CAST(round(sum(dl.amount), 2) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT dl.customer_id) AS buyers, count(DISTINCT dl.order_id) AS orders
FROM dl JOIN v_customers c ON c.customer_id = dl.customer_id GROUP BY 1, 2""")

CITY_REVENUE_SQL = with_validated(_LINES + """,
s AS (SELECT customer_id, sum(amount) AS spend FROM dl GROUP BY 1)
SELECT c.city, count(*) AS customers, count(s.customer_id) AS buyers,
       CAST(round(coalesce(sum(s.spend), 0), 2) AS DECIMAL(38,2)) AS revenue
FROM v_customers c LEFT JOIN s ON s.customer_id = c.customer_id GROUP BY 1""")
