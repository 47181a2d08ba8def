"""SQL text that states the store's validation rules for an independent SQL engine.

Reports carry reference SQL next to their Spark code; each statement starts
with ``VALIDATED_TABLES_SQL``, which defines ``v_<table>`` for every raw table
registered under its own name, following the same rules as
:func:`vitrine.sources.store.validate_table`.
"""

from __future__ import annotations

from vitrine.sources.schemas import SCHEMAS, key_column, required_columns


def _validated_cte(table: str) -> str:
    key = key_column(table)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in required_columns(table))
    return (
        f"v_{table} AS (SELECT d.* FROM (SELECT DISTINCT * FROM {table}) d "
        f"WHERE d.{key} IN (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) = 1) "
        f"AND {not_null})"
    )


# WITH-clause body defining v_categories, v_products, ... from the raw tables.
VALIDATED_TABLES_SQL = ",\n".join(_validated_cte(t) for t in SCHEMAS if t != "order_status_log")


def with_validated(body: str) -> str:
    """Prefix extra CTEs and a final query with the validated-table CTEs.

    ``body`` continues the WITH clause: ``", x AS (...) SELECT ..."`` or
    ``" SELECT ..."``.
    """
    return "WITH " + VALIDATED_TABLES_SQL + body


def ratio_sql(num: str, den: str, places: int) -> str:
    """SQL for exact ``num / den`` rounded half away from zero, as DECIMAL(38, places).

    Inputs carry at most two decimals; the arithmetic runs on 128-bit
    integers, so no binary rounding can move a value across a boundary.
    """
    n = f"CAST(CAST({num} AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d}))))"
    scale = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * {scale} AS DECIMAL(38,{places})) END)"


def pct_sql(part: str, whole: str, places: int = 1) -> str:
    """SQL for ``100 x part / whole`` rounded half away from zero, as DOUBLE."""
    return f"CAST({ratio_sql(f'(CAST({part} AS DECIMAL(38,2)) * 100)', whole, places)} AS DOUBLE)"
