"""Reference SQL for the campaign lists and rates."""

from vitrine.plans.customers_sql import RFM_SEGMENTS_SQL
from vitrine.sources.oracle import pct_sql, with_validated

REACTIVATION_TARGETS_SQL = with_validated(""",
rfm AS (""" + RFM_SEGMENTS_SQL + """),
spent AS (SELECT o.customer_id, g.category_name, sum(CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price) AS amount
          FROM v_shop_orders o JOIN v_order_items i ON i.order_id = o.order_id JOIN v_products p ON p.product_id = i.product_id
          JOIN v_categories g ON g.category_id = p.category_id WHERE o.status = 'Livrée' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, category_name) AS place FROM spent)
SELECT r.customer_id, r.customer_name, r.recency_days, r.monetary, f.category_name AS favourite_category
FROM rfm r LEFT JOIN ranked f ON f.customer_id = r.customer_id AND f.place = 1 WHERE r.segment = 'at_risk'""")

REPEAT_CUSTOMERS_BY_FIRST_PRODUCT_SQL = with_validated(f""",
d AS (SELECT o.customer_id, o.order_id, row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id) AS place,
             count(*) OVER (PARTITION BY o.customer_id) AS orders
      FROM v_shop_orders o JOIN v_customers c ON c.customer_id = o.customer_id WHERE o.status = 'Livrée'),
g AS (SELECT DISTINCT i.order_id, k.category_name FROM v_order_items i JOIN v_products p ON p.product_id = i.product_id
      JOIN v_categories k ON k.category_id = p.category_id),
x AS (SELECT g.category_name, count(*) AS buyers, count(*) FILTER (WHERE d.orders >= 2) AS repeat_buyers
      FROM d LEFT JOIN g ON g.order_id = d.order_id WHERE d.place = 1 GROUP BY 1)
SELECT category_name, buyers, repeat_buyers, {pct_sql('repeat_buyers', 'buyers')} AS repeat_rate_pct FROM x""")
