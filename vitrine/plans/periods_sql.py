"""Reference SQL for the cube, survival, purchase sequences, month ends and another system's channels."""

from vitrine.sources.oracle import pct_sql, ratio_sql, with_validated

REVENUE_CUBE_SQL = with_validated("""
, l AS (SELECT o.order_id, o.customer_id, acquisition_channel, category_name, strftime(order_date, '%Y-%m') AS month, quantity * i.unit_price AS amount
        FROM v_order_items i JOIN v_shop_orders o ON o.order_id = i.order_id AND status = 'Livrée'
        LEFT JOIN v_customers c ON c.customer_id = o.customer_id
        LEFT JOIN v_products p ON p.product_id = i.product_id LEFT JOIN v_categories k ON k.category_id = p.category_id)
SELECT grouping(acquisition_channel) = 0, grouping(category_name) = 0, grouping(month) = 0, acquisition_channel, category_name, month,
       CAST(sum(amount) AS DECIMAL(38,2)), count(DISTINCT order_id), count(DISTINCT customer_id)
FROM l GROUP BY CUBE (acquisition_channel, category_name, month)""")

# Walks through every day after a buyer's first order, so it shares no shortcut with the report.
CUSTOMER_SURVIVAL_SQL = with_validated("""
, o AS (SELECT DISTINCT customer_id, acquisition_channel, order_date FROM v_shop_orders JOIN v_customers USING (customer_id) WHERE status = 'Livrée')
, e AS (SELECT max(order_date) AS last_day FROM v_shop_orders WHERE status = 'Livrée')
, b AS (SELECT customer_id, acquisition_channel, min(order_date) AS first_day FROM o GROUP BY ALL)
, d AS (SELECT customer_id, acquisition_channel, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM b, e)
, s AS (SELECT d.*, max(order_date) OVER (PARTITION BY d.customer_id ORDER BY day) AS latest FROM d LEFT JOIN o ON o.customer_id = d.customer_id AND order_date = day)
, f AS (SELECT acquisition_channel, customer_id, min(day - first_day) FILTER (day - latest > 180) AS lost_after, max(day - first_day) AS followed FROM s GROUP BY ALL)
, t AS (SELECT acquisition_channel, lost_after AS days, count(*) AS lost FROM f WHERE lost_after IS NOT NULL GROUP BY ALL)
, r AS (SELECT t.acquisition_channel, days, count(*) AS at_risk, any_value(lost) AS lost FROM t JOIN f
        ON f.acquisition_channel = t.acquisition_channel AND coalesce(lost_after, followed) >= days GROUP BY ALL)
SELECT acquisition_channel, days, at_risk, lost, 100 * product(1 - lost / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY days) FROM r""")

# Lists every sequence that any buyer follows before it counts them.
FREQUENT_PURCHASE_SEQUENCES_SQL = with_validated("""
, p AS (SELECT DISTINCT customer_id, product_id, order_date FROM v_order_items JOIN v_shop_orders USING (order_id) WHERE status = 'Livrée')
, n AS (SELECT count(DISTINCT customer_id) AS n FROM p)
, s1 AS (SELECT [product_id] AS items, count(DISTINCT customer_id) AS buyers FROM p GROUP BY ALL)
, s2 AS (SELECT [a.product_id, b.product_id] AS items, count(DISTINCT a.customer_id) AS buyers
         FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.order_date < b.order_date GROUP BY ALL)
, s3 AS (SELECT [a.product_id, b.product_id, c.product_id] AS items, count(DISTINCT a.customer_id) AS buyers
         FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.order_date < b.order_date
         JOIN p c ON a.customer_id = c.customer_id AND b.order_date < c.order_date GROUP BY ALL)
, s AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT x.items, x.buyers, 100 * x.buyers / n, 100 * x.buyers / y.buyers
FROM s x JOIN s y ON y.items = x.items[:-2] CROSS JOIN n WHERE len(x.items) > 1 AND x.buyers * 100 >= n""")

MONTHLY_CLOSE_SQL = with_validated("""
, t AS (SELECT order_id, sum(quantity * unit_price) AS total FROM v_order_items GROUP BY order_id)
, o AS (SELECT *, strftime(order_date, '%Y-%m') AS month FROM v_shop_orders)
, m AS (SELECT DISTINCT order_id, status, changed_at, log_id, strftime(received_at, '%Y-%m') AS received FROM order_status_log)
, c AS (SELECT month AS close_month FROM o UNION SELECT received FROM m)
, w AS (SELECT close_month, order_id, arg_max(status, (changed_at, log_id)) AS status FROM c JOIN m ON received <= close_month
        WHERE status IS NOT NULL GROUP BY ALL)
, k AS (SELECT c.close_month, month, total, coalesce(w.status, o.status) = 'Livrée' AS delivered
        FROM c JOIN o ON month <= c.close_month JOIN t USING (order_id) LEFT JOIN w ON w.close_month = c.close_month AND w.order_id = o.order_id)
SELECT close_month, month, CAST(coalesce(sum(total) FILTER (delivered), 0) AS DECIMAL(38,2)), count(*) FILTER (delivered) FROM k GROUP BY ALL""")

CONFORM_STORE_SQL = f"""
WITH c AS (SELECT c_custkey, c_mktsegment FROM customer WHERE c_custkey IS NOT NULL AND c_mktsegment IS NOT NULL)
, o AS (SELECT o_orderkey, o_custkey FROM orders WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_orderstatus = 'F')
, l AS (SELECT l_orderkey, sum(CAST(l_quantity AS INT) * CAST(l_extendedprice AS DECIMAL(12,2))) AS total FROM lineitem
        WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity = floor(l_quantity) AND l_extendedprice IS NOT NULL GROUP BY l_orderkey)
, v AS (SELECT c_custkey, c_mktsegment, count(o_orderkey) AS orders, coalesce(sum(total), 0) AS value
        FROM c LEFT JOIN o ON o_custkey = c_custkey LEFT JOIN l ON l_orderkey = o_orderkey GROUP BY ALL)
SELECT c_mktsegment, count(*), {ratio_sql('sum(value)', 'count(*)', 2)}, CAST(sum(value) AS DECIMAL(38,2)), {pct_sql('count(*) FILTER (orders >= 2)', 'count(*)')}
FROM v GROUP BY c_mktsegment"""
