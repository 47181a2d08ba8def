"""Customer reports checked against brute-force versions and against each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir, normalise
from vitrine.plans import customers, products
from vitrine.sources.store import open_store


def test_rankings_do_not_depend_on_number_of_ranges(spark):
    store = open_store(spark, data_dir("sf0.001"))
    one = customers.rfm_segments(store).collect()
    many = customers.rfm_segments(store, ranges=16).collect()
    assert normalise(one) == normalise(many)
    assert normalise(customers.customer_value_deciles(store).collect()) == normalise(
        customers.customer_value_deciles(store, ranges=50).collect())
    assert normalise(products.product_abc(store).collect()) == normalise(
        products.product_abc(store, ranges=8).collect())
    assert normalise(products.product_revenue_ranking(store).collect()) == normalise(
        products.product_revenue_ranking(store, ranges=12).collect())


def test_value_ranking_top_rows_equal_full_ranking(spark):
    store = open_store(spark, data_dir("sf0.001"))
    full = customers.customer_value_ranking(store, limit=None, ranges=45).limit(30).collect()
    top = customers.customer_value_ranking(store).collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in top]


def test_segment_migration_brute_force(spark):
    store = open_store(spark, data_dir("sf0.001"))
    as_of = store.delivered_orders().agg(F.max("order_date")).first()[0]
    import datetime as dt
    before = {r.customer_id: r.segment for r in customers.rfm_segments(store, as_of - dt.timedelta(days=365)).collect()}
    after = {r.customer_id: r.segment for r in customers.rfm_segments(store).collect()}
    counts: dict = {}
    for c in [r.customer_id for r in store.customers.collect()]:
        pair = (before.get(c, "none"), after.get(c, "none"))
        if pair != ("none", "none"):
            counts[pair] = counts.get(pair, 0) + 1
    got = {(r.segment_before, r.segment_after): r.customer_count for r in customers.segment_migration(store).collect()}
    assert got == counts


def test_retention_matrix_keeps_every_third_cohort(spark):
    store = open_store(spark, data_dir("sf0.001"))
    retention = customers.cohort_retention(store)
    cells = {(r.cohort_month, r.month_offset): r.retention_pct for r in retention.collect()}
    cohorts = sorted({c for c, _ in cells})
    grid = {r.cohort_month: r for r in customers.cohort_retention_matrix(retention).collect()}
    assert sorted(grid) == cohorts[::3]
    for c, row in grid.items():
        assert [row[f"m{k}"] for k in range(13)] == [cells.get((c, k)) for k in range(13)]
