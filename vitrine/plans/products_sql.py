"""Reference SQL for the product and category reports, over the raw tables as views."""

from vitrine.sources.oracle import pct_sql, ratio_sql, with_validated

# Validated lines of validated delivered orders, with their exact amounts.
_LINES = """,
dl AS (SELECT o.order_id, o.order_date, i.product_id, i.quantity,
              CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price AS amount
       FROM v_order_items i JOIN v_shop_orders o ON o.order_id = i.order_id WHERE o.status = 'Livrée')"""

TOP_PRODUCTS_BY_CATEGORY_SQL = with_validated(_LINES + """,
r AS (SELECT c.category_name, p.product_name, round(sum(dl.amount), 2) AS revenue
      FROM dl JOIN v_products p ON p.product_id = dl.product_id JOIN v_categories c ON c.category_id = p.category_id
      GROUP BY 1, 2),
k AS (SELECT *, rank() OVER (PARTITION BY category_name ORDER BY revenue DESC) AS category_rank FROM r)
SELECT category_name, product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(category_rank AS INTEGER) AS category_rank
FROM k WHERE category_rank <= 3""")

PRODUCT_ABC_SQL = with_validated(_LINES + f""",
nr AS (SELECT p.product_name, CAST(round(sum(dl.amount), 2) AS DECIMAL(38,2)) AS revenue
       FROM dl JOIN v_products p ON p.product_id = dl.product_id GROUP BY 1),
c AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC) AS cum, sum(revenue) OVER () AS tot FROM nr)
SELECT product_name, revenue, {pct_sql('cum', 'tot')} AS cumulative_pct,
       CASE WHEN cum * 100 <= tot * 80 THEN 'A' WHEN cum * 100 <= tot * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c""")

ABC_CLASS_SUMMARY_SQL = (
    "WITH abc AS (" + PRODUCT_ABC_SQL + f""")
SELECT abc_class, count(*) AS product_count, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       {pct_sql('sum(revenue)', '(SELECT sum(revenue) FROM abc)')} AS revenue_pct
FROM abc GROUP BY abc_class""")

PRODUCT_REVENUE_RANKING_SQL = with_validated(_LINES + f""",
pr AS (SELECT p.product_id, p.product_name, sum(dl.quantity) AS units, sum(dl.amount) AS amount,
              CAST(round(sum(dl.amount), 2) AS DECIMAL(38,2)) AS revenue
       FROM dl JOIN v_products p ON p.product_id = dl.product_id GROUP BY 1, 2)
SELECT product_id, product_name, units, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       {pct_sql('amount', '(SELECT sum(amount) FROM pr)', 2)} AS revenue_pct
FROM pr""")

PRODUCTS_NEVER_SOLD_SQL = with_validated(_LINES + """
SELECT product_id, product_name, category_id, unit_price FROM v_products
WHERE product_id NOT IN (SELECT product_id FROM dl)""")

PRODUCT_REFUND_RATES_SQL = with_validated(f""",
x AS (SELECT i.product_id, count(*) FILTER (WHERE o.status = 'Livrée') AS d,
             count(*) FILTER (WHERE o.status = 'Annulée') AS c, count(*) FILTER (WHERE o.status = 'Remboursée') AS r
      FROM v_order_items i JOIN v_shop_orders o ON o.order_id = i.order_id
      WHERE o.status IN ('Livrée', 'Annulée', 'Remboursée') GROUP BY 1)
SELECT product_id, d AS delivered_lines, c AS cancelled_lines, r AS refunded_lines, {pct_sql('r', '(d + r)')} AS refund_rate_pct
FROM x""")

_LINE_PAIRS = """,
li AS (SELECT i.order_id, i.product_id, p.product_name FROM v_order_items i JOIN v_products p ON p.product_id = i.product_id),
np AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_count
       FROM li a JOIN li b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)"""

PRODUCT_PAIRS_ALL_SQL = with_validated(_LINE_PAIRS + """
SELECT product_a, product_b, pair_count FROM np WHERE pair_count >= 3""")

PRODUCT_PAIRS_SQL = with_validated(_LINE_PAIRS + """
SELECT product_a, product_b, pair_count FROM np WHERE pair_count >= 3
ORDER BY pair_count DESC, product_a, product_b LIMIT 15""")

FREQUENTLY_BOUGHT_WITH_SQL = with_validated(_LINE_PAIRS + """,
both_ways AS (SELECT product_a AS anchor, product_b AS partner, pair_count FROM np WHERE product_a <> product_b
              UNION ALL SELECT product_b, product_a, pair_count FROM np WHERE product_a <> product_b),
agg AS (SELECT anchor, partner, sum(pair_count) AS pair_count FROM both_ways GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY anchor ORDER BY pair_count DESC, partner) AS position FROM agg)
SELECT anchor, partner, CAST(pair_count AS BIGINT) AS pair_count, CAST(position AS INTEGER) AS position FROM k WHERE position <= 5""")

PRODUCT_PAIRS_BY_ORDER_SQL = with_validated(_LINES + """,
b AS (SELECT DISTINCT order_id, product_id FROM dl)
SELECT a.product_id AS product_a_id, c.product_id AS product_b_id, count(*) AS order_count
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 3""")

_BASKETS = _LINES + """,
b AS (SELECT DISTINCT order_id, product_id FROM dl),
nb AS (SELECT count(DISTINCT order_id) AS n FROM b),
s1 AS (SELECT product_id, count(*) AS support FROM b GROUP BY 1),
s2 AS (SELECT a.product_id AS x, c.product_id AS y, count(*) AS support
       FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id GROUP BY 1, 2
       HAVING count(*) * 1000 >= (SELECT n FROM nb))"""

FREQUENT_PRODUCT_SETS_SQL = with_validated(_BASKETS + """,
s3 AS (SELECT a.product_id AS x, c.product_id AS y, d.product_id AS z, count(*) AS support
       FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
                JOIN b d ON d.order_id = a.order_id AND c.product_id < d.product_id
       GROUP BY 1, 2, 3 HAVING count(*) * 1000 >= (SELECT n FROM nb))
SELECT [product_id] AS items, 1 AS size, support, support * 100 / (SELECT n FROM nb) AS support_pct
FROM s1 WHERE support * 1000 >= (SELECT n FROM nb)
UNION ALL SELECT [x, y], 2, support, support * 100 / (SELECT n FROM nb) FROM s2
UNION ALL SELECT [x, y, z], 3, support, support * 100 / (SELECT n FROM nb) FROM s3""")

ASSOCIATION_RULES_SQL = with_validated(_BASKETS + """,
r AS (SELECT x AS antecedent, y AS consequent, support FROM s2 UNION ALL SELECT y, x, support FROM s2)
SELECT r.antecedent, r.consequent, r.support, r.support / sa.support AS confidence,
       (r.support / sa.support) / (sc.support / (SELECT n FROM nb)) AS lift
FROM r JOIN s1 sa ON sa.product_id = r.antecedent JOIN s1 sc ON sc.product_id = r.consequent
WHERE r.support * 20 >= sa.support""")

BASKET_SIZE_DISTRIBUTION_SQL = with_validated(_LINES + f""",
o AS (SELECT order_id, count(DISTINCT product_id) AS basket_size, sum(amount) AS total FROM dl GROUP BY 1),
s AS (SELECT basket_size, count(*) AS order_count, sum(total) AS total FROM o GROUP BY 1)
SELECT CAST(basket_size AS INTEGER) AS basket_size, order_count,
       {pct_sql('order_count', '(SELECT sum(order_count) FROM s)')} AS order_pct,
       {ratio_sql('total', 'order_count', 2)} AS avg_order_total FROM s""")

_CATEGORY_LINES = _LINES + """,
cl AS (SELECT dl.*, c.category_name, p.unit_price AS list_price, p.cost_price
       FROM dl JOIN v_products p ON p.product_id = dl.product_id JOIN v_categories c ON c.category_id = p.category_id)"""

CATEGORY_REVENUE_SHARE_SQL = with_validated(_CATEGORY_LINES + f""",
x AS (SELECT category_name, sum(amount) AS amount, count(DISTINCT product_id) AS products_sold FROM cl GROUP BY 1)
SELECT category_name, CAST(round(amount, 2) AS DECIMAL(38,2)) AS revenue, products_sold,
       {pct_sql('amount', '(SELECT sum(amount) FROM x)')} AS revenue_pct FROM x""")

MONTHLY_REVENUE_BY_CATEGORY_SQL = with_validated(_CATEGORY_LINES + f""",
x AS (SELECT strftime(order_date, '%Y-%m') AS month, category_name, sum(amount) AS amount, count(*) AS lines,
             sum(quantity) AS units FROM cl GROUP BY 1, 2),
m AS (SELECT month, sum(amount) AS month_amount FROM x GROUP BY 1)
SELECT x.month, category_name, CAST(round(amount, 2) AS DECIMAL(38,2)) AS revenue, lines, CAST(units AS BIGINT) AS units,
       {pct_sql('amount', 'month_amount')} AS share_pct
FROM x JOIN m ON m.month = x.month""")

DISCOUNT_DEPTH_BY_CATEGORY_SQL = with_validated(_CATEGORY_LINES + f""",
x AS (SELECT category_name, count(*) AS lines, sum(CAST(quantity AS DECIMAL(38,2)) * list_price) AS list_value,
             sum(amount) AS paid_value FROM cl GROUP BY 1)
SELECT category_name, lines, CAST(list_value AS DECIMAL(38,2)) AS list_value, CAST(paid_value AS DECIMAL(38,2)) AS paid_value,
       {pct_sql('(list_value - paid_value)', 'list_value')} AS discount_pct FROM x""")

CATEGORY_GROSS_MARGIN_SQL = with_validated(_CATEGORY_LINES + f""",
x AS (SELECT category_name, sum(amount) AS revenue, sum(CAST(quantity AS DECIMAL(38,2)) * cost_price) AS cost
      FROM cl WHERE cost_price IS NOT NULL GROUP BY 1)
SELECT category_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(revenue - cost AS DECIMAL(38,2)) AS margin, {pct_sql('(revenue - cost)', 'revenue')} AS margin_pct FROM x""")
