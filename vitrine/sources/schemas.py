"""Declared schemas of the shop's six raw tables.

Every table's first column is its key.  All columns are required except the
ones listed in ``OPTIONAL_COLUMNS``; the store load rejects rows with a null in
a required column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("cost_price", MONEY),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("acquisition_channel", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
])

ORDER_STATUS_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

# Table name -> declared schema, in load order.
SCHEMAS: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_status_log": ORDER_STATUS_LOG,
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns that may be null in a valid row; every other column is required.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "products": frozenset({"cost_price"}),
    "customers": frozenset({"city"}),
}

#: Tables that grow with the shop's business. Their compressed files make a column of keys look small enough
#: to broadcast when it is in fact too large for the driver, so joins with these tables are merged.
MERGED_TABLES = frozenset({"customers", "shop_orders"})

#: All tables that grow with the shop's business, whether or not other tables refer to them.
GROWING_TABLES = MERGED_TABLES | {"order_items", "order_status_log"}

# Child table, child column, parent table: the references between tables.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("products", "category_id", "categories"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_status_log", "order_id", "shop_orders"),
)


def key_column(table: str) -> str:
    """The key of a table is its first declared column."""
    return SCHEMAS[table].fieldNames()[0]


def required_columns(table: str) -> list[str]:
    optional = OPTIONAL_COLUMNS.get(table, frozenset())
    return [c for c in SCHEMAS[table].fieldNames() if c not in optional]
