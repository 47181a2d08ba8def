"""Physical plans: no cartesian products, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vitrine import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_revenue_growth", "product_pairs", "customer_lifecycle",
                                  "late_loaded_orders", "frequent_product_sets", "cohort_retention"])
def test_no_cartesian_product(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_active_customers(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date,status:string>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
