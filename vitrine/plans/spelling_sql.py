"""Reference SQL for the replacements that give text values one spelling."""

from vitrine.sources.oracle import with_validated


def _replaced(table: str, column: str) -> str:
    canonical = "CASE folded WHEN 'livrée' THEN 'Livrée' WHEN 'annulée' THEN 'Annulée' WHEN 'remboursée' THEN 'Remboursée' END"
    fixed = canonical if column == "status" else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, v.old_value, s.new_value, count(*) AS row_count
FROM (SELECT {column} AS old_value, lower(trim(nfc_normalize({column}))) AS folded FROM v_{table} WHERE {column} IS NOT NULL) v
JOIN (SELECT folded, coalesce({fixed}, trimmed) AS new_value
      FROM (SELECT folded, trimmed, row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, trimmed) AS place
            FROM (SELECT trim(nfc_normalize({column})) AS trimmed, lower(trim(nfc_normalize({column}))) AS folded
                  FROM v_{table} WHERE {column} IS NOT NULL) GROUP BY 1, 2)
      WHERE place = 1) s ON s.folded = v.folded
WHERE v.old_value <> s.new_value GROUP BY ALL"""


STANDARDISE_STORE_SQL = with_validated("\nUNION ALL ".join([
    _replaced("products", "product_name"), _replaced("customers", "city"),
    _replaced("customers", "acquisition_channel"), _replaced("shop_orders", "status"),
]))
