"""Survival, sequences, active customers, recommendations, families and breaks on made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.plans.activity import active_customers, daily_customer_sketches
from vitrine.plans.breaks import revenue_breaks
from vitrine.plans.communities import product_communities
from vitrine.plans.forecast import product_demand_forecast
from vitrine.plans.sequences import frequent_purchase_sequences
from vitrine.plans.survival import customer_survival
from vitrine.sources.store import open_store


def test_survival_equals_hand_worked_table(shop):
    """Idle for 181 days is lost; an order on that very day still saves a customer; a later return doesn't.

    Everyone is followed to day 400. 1 is lost after 181 days, 2 orders on day 181
    and is lost on day 362, 3 is lost after 181 and comes back, 4 began on day 300
    and is known for 100 days only, 5 began on day 10 and is lost after 181.
    """
    orders = [(1, 0), (2, 0), (2, 181), (3, 0), (3, 182), (4, 300), (5, 10), (6, 250), (6, 400)]
    store = shop([(c, i, day, [1]) for i, (c, day) in enumerate(orders)], {5: "web"})
    rows = {(r["acquisition_channel"], r["days"]): (r["at_risk"], r["lost"], r["survival_pct"]) for r in customer_survival(store).collect()}
    assert rows == {("shop", 181): (3, 2, pytest.approx(100 / 3)), ("shop", 362): (1, 1, 0), ("web", 181): (1, 1, 0)}


def test_sequences_need_rising_days_and_keep_repeats(shop):
    """1 then 2 then 1 on three days; 3 with 2 on the same day doesn't follow it."""
    store = shop([(1, 1, 0, [1, 1]), (1, 2, 5, [2, 3]), (1, 3, 9, [1]), (2, 4, 0, [1]), (2, 5, 0, [2]), (3, 6, 3, [9])])
    rows = {tuple(r["items"]): (r["buyers"], round(r["buyers_pct"], 6), r["next_pct"]) for r in frequent_purchase_sequences(store).collect()}
    third = round(100 / 3, 6)
    assert rows == {
        (1, 2): (1, third, 50), (1, 3): (1, third, 50), (1, 1): (1, third, 50), (2, 1): (1, third, 50), (3, 1): (1, third, 100),
        (1, 2, 1): (1, third, 100), (1, 3, 1): (1, third, 100),
    }


def test_any_period_from_daily_summaries(spark):
    store = open_store(spark, data_dir("sf0.01"))
    spans = [(dt.date(2024, 2, 3), dt.date(2024, 2, 3)), (dt.date(2023, 12, 20), dt.date(2024, 3, 9)), (dt.date(2023, 1, 1), dt.date(2025, 12, 31))]
    periods = spark.createDataFrame(spans, "first_day date, last_day date")
    found = {r["first_day"]: r["active_customers"] for r in active_customers(daily_customer_sketches(store), periods).collect()}
    for first, last in spans:
        exact = store.delivered_orders().where(F.col("order_date").between(first, last)).agg(F.count_distinct("customer_id")).first()[0]
        assert found[first] == pytest.approx(exact, rel=0.05)


def tasteful_purchases(customers: int = 400) -> dict[int, list[int]]:
    """Customers of four tastes buy mostly among 10 products of their taste, and everyone buys product 0."""
    source = random.Random(4)
    return {c: [0, *source.sample(range(1 + 10 * (c % 4), 11 + 10 * (c % 4)), 6), source.randrange(1, 41)] for c in range(customers)}


def test_planted_families_are_found_again_and_again(shop):
    source = random.Random(8)
    orders = [(i, i, i % 50, [0] * (i % 3 == 0) + source.sample(range(1 + 5 * (i % 3), 6 + 5 * (i % 3)), 3)) for i in range(300)]
    runs = [{r["product_id"]: r["community"] for r in product_communities(shop(orders)).collect()} for _ in range(2)]
    assert runs[0] == runs[1]
    families = defaultdict(set)
    for product, family in runs[0].items():
        families[family].add(product)
    assert {frozenset(f - {0}) for f in families.values()} - {frozenset()} == {frozenset(range(1 + 5 * k, 6 + 5 * k)) for k in range(3)}


@pytest.mark.parametrize("turn", [None, 60])
def test_breaks_in_growth_apart_from_seasons(shop, turn):
    """Weekly orders with a strong yearly wave; in one series growth stops being flat in week 60."""
    import math

    source, monday, orders = random.Random(2), dt.date(2022, 1, 3), []
    for week in range(150):
        trend = 0.02 * max(0, week - turn) if turn else 0
        n = 40 * math.exp(trend + 0.4 * math.sin(2 * math.pi * week / 52.18) + source.gauss(0, 0.05))
        orders += [(1, len(orders) + i, monday + dt.timedelta(days=7 * week + i % 7), [1]) for i in range(round(n))]
    rows = revenue_breaks(shop(orders)).collect()
    if turn is None:
        assert rows == []
    else:
        (row,) = rows
        assert abs((row["from_week"] - monday).days / 7 - turn) <= 3
        assert abs(row["yearly_growth_before_pct"]) < 10 and row["yearly_growth_after_pct"] == pytest.approx(184, abs=20)


def test_forecast_reads_nothing_after_its_date_and_beats_the_last_month(spark):
    store = open_store(spark, data_dir("sf0.01"))
    end = store.delivered_orders().agg(F.max("order_date")).first()[0]
    cutoff = end - dt.timedelta(days=28)
    found = {r["product_id"]: r for r in product_demand_forecast(store, F.lit(cutoff)).collect()}
    from dataclasses import replace

    past = replace(store, orders=store.orders.where(F.col("order_date") <= cutoff))
    assert found == {r["product_id"]: r for r in product_demand_forecast(past, F.lit(cutoff)).collect()}
    later = store.items.join(store.delivered_orders().where(F.col("order_date") > cutoff), "order_id").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    sold = {r["product_id"]: r["units"] for r in later.collect()}
    error = lambda column: sum(abs(r[column] - sold.get(p, 0)) for p, r in found.items())
    assert error("forecast_units") < 0.8 * error("recent_units")
