"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.store import store_from_tables

TABLES = ("categories", "products", "customers", "shop_orders", "order_items", "order_status_log", "customer", "orders", "lineitem")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vitrine-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-ck-"))
    yield session


@pytest.fixture
def shop(spark):
    """A store from made-up rows: (customer, order, day, products) for each order, all delivered.

    Every customer comes from the channel that ``channels`` names for them, or from "shop".
    """

    def make(orders, channels=None):
        tables = {t: spark.createDataFrame([], schema) for t, schema in SCHEMAS.items()}
        day = dt.date(2024, 1, 1)
        items = [(o, p) for _, o, _, products in orders for p in products]
        rows = {
            "categories": [(1, "All")],
            "products": [(p, f"Product {p}", 1, Decimal("2.00"), None) for p in sorted({p for _, p in items})],
            "customers": [(c, "A", "B", None, day, (channels or {}).get(c, "shop")) for c in sorted({c for c, *_ in orders})],
            "shop_orders": [(o, c, d if isinstance(d, dt.date) else day + dt.timedelta(days=d), "Livrée") for c, o, d, _ in orders],
            "order_items": [(i, o, p, 1, Decimal("2.00")) for i, (o, p) in enumerate(items)],
        }
        tables |= {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()}
        return store_from_tables(tables, validate=False)

    return make


def run_sql(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples: floats to 9 places, decimals normalised, arrays as tuples."""

    def value(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, Decimal):
            return v.normalize()
        if isinstance(v, (list, tuple)):
            return tuple(value(x) for x in v)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(value(x) for x in r) for r in rows), key=repr)
