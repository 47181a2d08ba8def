"""Reference SQL for the data-quality reports and the status-log merge."""

from vitrine.sources.oracle import with_validated
from vitrine.sources.schemas import FOREIGN_KEYS, SCHEMAS, TABLES, key_column, required_columns


def _row_counts() -> str:
    return "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)


ROW_COUNTS_SQL = _row_counts()


def _audit() -> str:
    parts = []
    for t in TABLES:
        for c in SCHEMAS[t].fieldNames():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}")
        k = key_column(t)
        parts.append(f"SELECT '{t}', '{k}', 'primary_key', count(*) - count(DISTINCT {k}) FROM {t}")
    for child, col, parent in FOREIGN_KEYS:
        pk = key_column(parent)
        parts.append(f"SELECT '{child}', '{col}', 'foreign_key', count(*) FROM {child} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


AUDIT_STORE_SQL = _audit()


def _quarantine() -> str:
    parts = []
    for t in TABLES:
        k = key_column(t)
        has_null = " OR ".join(f"{c} IS NULL" for c in required_columns(t))
        parts.append(
            f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_key, "
            f"CASE WHEN count(*) > 1 THEN 'key_conflict' ELSE 'null_required' END AS reason, count(*) AS rejected_rows "
            f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} "
            f"HAVING count(*) > 1 OR bool_or({has_null})")
    return "\nUNION ALL ".join(parts)


QUARANTINE_ROWS_SQL = _quarantine()


def _orphans() -> str:
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        pk, ck = key_column(parent), key_column(child)
        parts.append(
            f"SELECT '{child}' AS table_name, '{col}' AS column_name, CAST({ck} AS BIGINT) AS row_key, "
            f"CAST({col} AS BIGINT) AS missing_id, count(*) AS orphan_rows FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY 3, 4")
    return "\nUNION ALL ".join(parts)


ORPHAN_REFERENCES_SQL = _orphans()


def _build_counts() -> str:
    parts = []
    for t in TABLES:
        k = key_column(t)
        has_null = " OR ".join(f"{c} IS NULL" for c in required_columns(t))
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, sum(n) AS distinct_rows, "
            f"sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS key_conflict_rows, "
            f"sum(CASE WHEN n = 1 AND has_null THEN 1 ELSE 0 END) AS null_rows "
            f"FROM (SELECT {k}, count(*) AS n, bool_or({has_null}) AS has_null FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k})")
    body = "\nUNION ALL ".join(parts)
    return (f"SELECT table_name, rows_read, CAST(distinct_rows AS BIGINT) AS distinct_rows, "
            f"CAST(key_conflict_rows AS BIGINT) AS key_conflict_rows, CAST(null_rows AS BIGINT) AS null_rows, "
            f"CAST(distinct_rows - key_conflict_rows - null_rows AS BIGINT) AS rows_written FROM ({body})")


BUILD_STORE_SQL = _build_counts()

NONSTANDARD_STATUSES_SQL = """
SELECT table_name, raw_status, count(*) AS row_count,
       CASE WHEN raw_status IS NULL THEN NULL
            WHEN lower(trim(nfc_normalize(raw_status))) = 'livrée' THEN 'Livrée'
            WHEN lower(trim(nfc_normalize(raw_status))) = 'annulée' THEN 'Annulée'
            WHEN lower(trim(nfc_normalize(raw_status))) = 'remboursée' THEN 'Remboursée' END AS canonical_status
FROM (SELECT 'shop_orders' AS table_name, status AS raw_status FROM shop_orders
      UNION ALL SELECT 'order_status_log', status FROM order_status_log)
WHERE raw_status IS NULL OR raw_status NOT IN ('Livrée', 'Annulée', 'Remboursée')
GROUP BY 1, 2"""

LATE_LOADED_ORDERS_SQL = with_validated("""
SELECT o.order_id, o.order_date, f.first_later_id
FROM v_shop_orders o
JOIN (SELECT d.order_date, (SELECT min(x.order_id) FROM v_shop_orders x WHERE x.order_date > d.order_date) AS first_later_id
      FROM (SELECT DISTINCT order_date FROM v_shop_orders) d) f ON f.order_date = o.order_date
WHERE o.order_id > f.first_later_id""")

LATE_STATUS_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_status_log),
l AS (SELECT log_id, received_at, epoch_us(received_at) - epoch_us(changed_at) AS delay_us FROM d
      WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000)
SELECT CAST(to_timestamp(epoch_us(received_at) // 86400000000 * 86400) AS DATE) AS received_date,
       count(DISTINCT log_id) AS late_messages, max(delay_us // 1000000) AS max_delay_seconds
FROM l GROUP BY 1"""

APPLY_STATUS_LOG_SQL = with_validated(""",
m AS (SELECT DISTINCT * FROM order_status_log WHERE status IS NOT NULL
      AND order_id IN (SELECT order_id FROM v_shop_orders)),
w AS (SELECT order_id, arg_max(status, (changed_at, log_id)) AS log_status, max(changed_at) AS log_changed_at
      FROM m GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, coalesce(w.log_status, o.status) AS status, o.status AS previous_status,
       w.log_changed_at AT TIME ZONE 'UTC' AS status_changed_at, w.log_status IS NOT NULL AS from_log
FROM v_shop_orders o LEFT JOIN w ON w.order_id = o.order_id""")

STREAM_ORDER_INGEST_SQL = "SELECT DISTINCT order_id, customer_id, order_date, status FROM shop_orders"

STREAM_DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(to_timestamp(epoch_us(changed_at) // 86400000000 * 86400) AS DATE) AS change_date, status,
       count(DISTINCT log_id) AS messages
FROM order_status_log WHERE status IN ('Livrée', 'Annulée', 'Remboursée') GROUP BY 1, 2"""

STORE_CSV_ROUND_TRIP_SQL = ("SELECT table_name, rows_written, rows_written AS rows_read_back, 0 AS mismatched_rows FROM ("
                            + BUILD_STORE_SQL + ")")
