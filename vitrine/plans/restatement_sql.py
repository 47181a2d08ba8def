"""Reference SQL for the status history, restated revenue and the reconciliation of order lines."""

from vitrine.sources.oracle import with_validated

ORDER_STATUS_HISTORY_SQL = with_validated(""",
c AS (SELECT order_id, changed_at, arg_max(status, log_id) AS status FROM order_status_log
      WHERE status IS NOT NULL AND order_id IN (SELECT order_id FROM v_shop_orders) GROUP BY 1, 2),
p AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at) AS before FROM c),
s AS (SELECT order_id, status, changed_at, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS following
      FROM p WHERE before IS DISTINCT FROM status)
SELECT order_id, status, changed_at AT TIME ZONE 'UTC' AS valid_from, following AT TIME ZONE 'UTC' AS valid_to,
       following IS NULL AS is_current FROM s""")

RESTATED_MONTHLY_REVENUE_SQL = with_validated(""",
w AS (SELECT order_id, arg_max(status, (changed_at, log_id)) AS status FROM order_status_log WHERE status IS NOT NULL GROUP BY 1),
t AS (SELECT order_id, sum(CAST(quantity AS DECIMAL(38,2)) * unit_price) AS total FROM v_order_items GROUP BY 1),
x AS (SELECT strftime(o.order_date, '%Y-%m') AS month, t.total, o.status = 'Livrée' AS before,
             coalesce(w.status, o.status) = 'Livrée' AS after
      FROM v_shop_orders o JOIN t ON t.order_id = o.order_id LEFT JOIN w ON w.order_id = o.order_id),
m AS (SELECT month, coalesce(sum(total) FILTER (WHERE before), 0) AS reported, coalesce(sum(total) FILTER (WHERE after), 0) AS restated,
             count(*) FILTER (WHERE before AND NOT after) AS removed, count(*) FILTER (WHERE after AND NOT before) AS added
      FROM x WHERE before OR after GROUP BY 1)
SELECT month, CAST(reported AS DECIMAL(38,2)) AS reported_revenue, CAST(restated AS DECIMAL(38,2)) AS restated_revenue,
       CAST(restated - reported AS DECIMAL(38,2)) AS revenue_change, removed AS orders_removed, added AS orders_added FROM m""")

REVENUE_RECONCILIATION_SQL = with_validated(""",
n AS (SELECT *, row_number() OVER (PARTITION BY order_item_id, order_id, product_id, quantity, unit_price) AS copy FROM order_items),
k AS (SELECT order_item_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
x AS (SELECT CASE WHEN n.copy > 1 THEN 'repeated'
                  WHEN k.distinct_rows > 1 THEN 'key_conflict'
                  WHEN n.order_item_id IS NULL OR n.order_id IS NULL OR n.product_id IS NULL OR n.quantity IS NULL
                       OR n.unit_price IS NULL THEN 'null_value'
                  WHEN n.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'unknown_order'
                  WHEN o.order_id IS NULL THEN 'rejected_order'
                  WHEN o.status = 'Annulée' THEN 'cancelled'
                  WHEN o.status = 'Remboursée' THEN 'refunded'
                  WHEN o.status = 'Livrée' THEN 'reported'
                  ELSE 'other_status' END AS outcome,
             coalesce(CAST(n.quantity AS DECIMAL(38,2)) * n.unit_price, 0) AS value
      FROM n JOIN k ON k.order_item_id IS NOT DISTINCT FROM n.order_item_id
      LEFT JOIN v_shop_orders o ON o.order_id = n.order_id)
SELECT l.outcome, count(x.outcome) AS lines, CAST(coalesce(sum(x.value), 0) AS DECIMAL(38,2)) AS line_value
FROM (SELECT unnest(['repeated', 'key_conflict', 'null_value', 'unknown_order', 'rejected_order', 'cancelled', 'refunded',
                     'reported', 'other_status']) AS outcome) l
LEFT JOIN x ON x.outcome = l.outcome GROUP BY 1""")
