"""Plans that reuse what they have computed, and that keep the memory of one task bounded."""

from __future__ import annotations

from dataclasses import replace

import pytest

from vitrine.operators import dealing
from vitrine.plans.campaigns import reactivation_targets
from vitrine.plans.communities import surprising_pairs
from vitrine.plans.products import product_pairs_by_order, product_revenue_ranking
from vitrine.plans.quality import audit_store
from vitrine.plans.reports import export_reports
from vitrine.plans.revenue import monthly_active_customers
from vitrine.plans.sequences import frequent_purchase_sequences
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.store import store_from_tables, validate_table
from vitrine.streaming.jobs import touched_days


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [product_revenue_ranking, reactivation_targets, frequent_purchase_sequences])
def test_order_lines_are_read_once(spark, shop, report):
    store = shop([(c, 10 * c + k, 30 * k, [1, 2 + k]) for c in range(1, 9) for k in range(3)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    items = store.items
    report(replace(store, items=items.mapInArrow(counted, items.schema))).collect()
    assert read.value == items.count()


@pytest.mark.parametrize("table", ["customers", "shop_orders", "order_items", "order_status_log"])
def test_validated_rows_stay_dealt_out_by_key(spark, table):
    key = SCHEMAS[table].fieldNames()[0]
    valid = validate_table(spark.createDataFrame([], SCHEMAS[table]), table)
    text = plan(valid.groupBy(key).count())
    assert text.count("Exchange") == 1 and "REPARTITION_BY_NUM" in text


def test_audit_counts_missing_and_repeated_keys(spark):
    raw = {t: spark.createDataFrame([], s) for t, s in SCHEMAS.items()}
    raw["categories"] = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], SCHEMAS["categories"])
    audit = audit_store(raw)
    found = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in audit.collect()}
    assert found["categories", "category_id", "primary_key"] == 4
    assert found["categories", "category_id", "not_null"] == 2
    assert found["customers", "customer_id", "primary_key"] == 0
    # Keys are told apart only after they are dealt out, never within a whole file.
    assert "count(distinct" not in plan(audit) and "REPARTITION_BY_NUM" in plan(audit)


def test_partitions_grow_with_the_rows(spark, shop, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 10)
    made = shop([(c, c, c, [1, 2, 3]) for c in range(30)])
    store = store_from_tables({t: made.table(t) for t in SCHEMAS})
    assert store.parts == 9
    for table in (store.orders, store.items, store.customers):
        assert "REPARTITION_BY_NUM" in plan(table) and ", 9), REPARTITION_BY_NUM" in plan(table)


def test_pairs_and_customers_are_dealt_out_before_they_are_counted(shop):
    store = shop([(c, c, c, [1, 2, 3]) for c in range(30)])
    assert "REPARTITION_BY_NUM" in plan(product_pairs_by_order(store))
    assert "REPARTITION_BY_NUM" in plan(monthly_active_customers(store))
    assert "REPARTITION_BY_NUM" in plan(surprising_pairs(store.items, 1))
    assert {tuple(r) for r in product_pairs_by_order(store).collect()} == {(1, 2, 30), (1, 3, 30), (2, 3, 30)}


def test_export_reads_order_lines_once(spark, shop, tmp_path):
    store = shop([(c, 10 * c + k, 30 * k, [1, 2 + k]) for c in range(1, 9) for k in range(3)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    items = store.items
    export_reports(replace(store, items=items.mapInArrow(counted, items.schema)), str(tmp_path)).collect()
    assert read.value == items.count()


def test_stream_deals_ids_out_before_telling_them_apart(shop):
    store = shop([(c, c, c, [1, 2]) for c in range(1, 6)])
    days = touched_days(store.orders, store.items, store.orders.where("order_id = 2"), store.items.where("order_id = 4"))
    assert plan(days).count("REPARTITION_BY_NUM") >= 2
    assert sorted(r["order_date"].day for r in days.collect()) == [3, 5]
