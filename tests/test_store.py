"""Store validation rules on hand-made rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from vitrine.plans.quality import quarantine_rows
from vitrine.sources.csv import read_csv
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.store import validate_table

DECOMPOSED = unicodedata.normalize("NFD", "Livrée")


def orders(spark):
    rows = [
        (1, 10, dt.date(2024, 1, 1), "Livrée"),
        (1, 10, dt.date(2024, 1, 1), "Livrée"),      # exact repeat: kept once
        (2, 11, dt.date(2024, 1, 2), "Livrée"),
        (2, 11, dt.date(2024, 1, 2), "Annulée"),     # same key, other status: both rejected
        (3, 12, dt.date(2024, 1, 3), None),          # required null: rejected
        (4, 13, dt.date(2024, 1, 4), DECOMPOSED),    # spelling variant: kept as is
        (5, 14, dt.date(2024, 1, 5), " Livrée"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def test_validation_rules(spark):
    kept = validate_table(orders(spark), "shop_orders").collect()
    assert sorted(r.order_id for r in kept) == [1, 4, 5]
    assert {r.order_id: r.status for r in kept}[4] == DECOMPOSED


def test_optional_columns_may_be_null(spark):
    rows = [(1, "Bague", 3, Decimal("9.90"), None), (2, "Bague", 3, None, Decimal("1.00"))]
    kept = validate_table(spark.createDataFrame(rows, SCHEMAS["products"]), "products").collect()
    assert [r.product_id for r in kept] == [1]


def test_csv_with_columns_in_another_order_is_refused(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path / "pairs.csv"), StructType.fromDDL("a long, b long")).collect()


def test_customers_and_orders_are_never_broadcast(shop, capsys):
    store = shop([(1, 1, 0, [1]), (2, 2, 0, [1])])
    store.items.join(store.orders, "order_id").join(store.customers.select("customer_id"), "customer_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_rows_are_dealt_out_before_they_are_compared(spark, capsys):
    """The plan reads from the bottom up: every aggregation stands above the only exchange."""
    validate_table(orders(spark), "shop_orders").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
