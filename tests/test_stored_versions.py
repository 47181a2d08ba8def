"""Stores are replaced as a whole, merged by key, and loaded from other systems without losing a value unnoticed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalise
from vitrine import jobs
from vitrine.plans.closing import known_statuses, orders_at_close
from vitrine.sources.csv import read_export, write_csv
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.store import open_store, read_validated_store


def orders(spark, *rows):
    return spark.createDataFrame([(i, 1, dt.date(2024, 1, 1), status) for i, status in rows], SCHEMAS["shop_orders"])


def test_a_second_build_replaces_the_first(spark, tmp_path):
    jobs.build_store(spark, data_dir("odd"), str(tmp_path))
    jobs.build_store(spark, data_dir("sf0.001"), str(tmp_path))
    want = open_store(spark, data_dir("sf0.001")).orders
    assert normalise(read_validated_store(spark, str(tmp_path)).orders.collect()) == normalise(want.collect())


def export(spark, folder, **changed):
    """A made-up export: columns in any order, texts that look like markers, and values that aren't of their type."""
    tables = {
        "categories": spark.createDataFrame([("Café \u0001", "1"), ("\u0001", "2")], "category_name string, category_id string"),
        "products": spark.createDataFrame(
            [("1", "9.999", "Cup", "5", ""), ("1", "1,50", "Mug", "6", None)], "category_id string, unit_price string, product_name string, product_id string, note string"),
        "customers": spark.createDataFrame(
            [("7", " Zoé", 'B"B', "2024-02-29", "web"), ("8", "", "C", "2024-02-30", "web"), ("9", "D", "D", "2024", "web")],
            "customer_id string, first_name string, last_name string, signup_date string, acquisition_channel string"),
        "shop_orders": spark.createDataFrame([("1", "7", "2024-03-01", "sent"), ("1.5", "7", "2024-03-01", "sent")], "order_id string, customer_id string, order_date string, status string"),
        "order_items": spark.createDataFrame(
            [("1", "1", "5", "2", "4.00"), ("2", "1", "5", "n/a", "4.00"), ("3", "1", "5", "99999999999", "4.00")],
            "order_item_id string, order_id string, product_id string, quantity string, unit_price string"),
    } | changed
    for table, df in tables.items():
        write_csv(df, f"{folder}/{table}.csv")
    return {table: read_export(spark, f"{folder}/{table}.csv") for table in tables}


def test_orders_as_known_at_a_chosen_close(spark):
    """A refund that is received late changes the books from then on, not before."""
    from vitrine.sources.store import store_from_tables

    tables = {t: spark.createDataFrame([], schema) for t, schema in SCHEMAS.items()}
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    tables["shop_orders"] = orders(spark, (1, "Livrée"))
    tables["order_status_log"] = spark.createDataFrame([(1, 1, "Remboursée", at(1, 20), at(3, 5)), (2, 1, "Livrée", at(1, 10), at(4, 1))], SCHEMAS["order_status_log"])
    known = known_statuses(store_from_tables(tables))
    status = lambda month: [r["status"] for r in orders_at_close(known, month).collect()]
    assert [status(m) for m in ("2023-12", "2024-01", "2024-02", "2024-03", "2024-04")] == [[], ["Livrée"], ["Livrée"], ["Remboursée"], ["Remboursée"]]
    assert known.where(F.col("until").isNull()).count() == 1
