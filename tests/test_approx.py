"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir, run_sql
from vitrine import jobs
from vitrine.sources.oracle import with_validated

FOLDERS = ["sf0.01", "odd"]

_TOTALS = with_validated(""",
ot AS (SELECT o.order_id, o.order_date, sum(CAST(i.quantity AS DECIMAL(38,2)) * i.unit_price) AS total
       FROM v_shop_orders o JOIN v_order_items i ON i.order_id = o.order_id WHERE o.status = 'Livrée' GROUP BY 1, 2)
SELECT order_date, total FROM ot""")


def _within(values: list, picked, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    positions = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(p - target) <= slack for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_active_customers_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {r.month: r.active_customers for r in jobs.monthly_active_customers(spark, path).collect()}
    approx = {r.month: r.active_customers for r in jobs.approx_monthly_active_customers(spark, path).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles(spark, folder):
    path = data_dir(folder)
    totals = [r[1] for r in run_sql(path, _TOTALS)]
    got = jobs.approx_order_value_quantiles(spark, path).collect()
    assert sorted(r.quantile for r in got) == [0.5, 0.9, 0.99]
    assert all(_within(totals, r.order_total, r.quantile) for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_median_by_quarter(spark, folder):
    path = data_dir(folder)
    by_quarter: dict[str, list] = {}
    for day, total in run_sql(path, _TOTALS):
        by_quarter.setdefault(f"{day.year}-T{(day.month - 1) // 3 + 1}", []).append(total)
    got = jobs.approx_basket_median_by_quarter(spark, path).collect()
    assert {r.quarter for r in got} == set(by_quarter)
    for r in got:
        assert r.orders == len(by_quarter[r.quarter])
        assert _within(by_quarter[r.quarter], r.median_basket, 0.5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_products(spark, folder):
    path = data_dir(folder)
    counts = dict(run_sql(path, with_validated(" SELECT product_id, count(*) FROM v_order_items GROUP BY 1")))
    total = sum(counts.values())
    got = {r.product_id: r.est_lines for r in jobs.approx_heavy_products(spark, path).collect()}
    assert all(p in got for p, c in counts.items() if c >= 0.01 * total)
    assert all(counts[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_inter_order_gap_quantiles(spark, folder):
    path = data_dir(folder)
    orders = run_sql(path, with_validated(
        " SELECT customer_id, order_date, order_id FROM v_shop_orders WHERE status = 'Livrée'"))
    per: dict[int, list] = {}
    for c, d, o in orders:
        per.setdefault(c, []).append((d, o))
    gaps = []
    for rows in per.values():
        rows.sort()
        gaps += [(b[0] - a[0]).days for a, b in zip(rows, rows[1:])]
    got = jobs.approx_inter_order_gap_quantiles(spark, path).collect()
    assert sorted(r.quantile for r in got) == [0.25, 0.5, 0.75]
    for r in got:
        assert r.gaps == len(gaps)
        assert _within(gaps, r.gap_days, r.quantile)
