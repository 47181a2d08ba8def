"""Streams survive restarts, samples keep whole customers, CSV keeps every value."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_dir, normalise
from vitrine import jobs
from vitrine.plans import customers
from vitrine.plans.quality import apply_status_log
from vitrine.plans.revenue import daily_revenue
from vitrine.sources.csv import read_csv, write_csv
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.store import open_store
from vitrine.streaming import jobs as streams


def in_files(spark, folder, **parts):
    """The odd tables dealt out over several files, so that each stream arrives in many micro-batches."""
    for table, n in parts.items():
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").repartition(n).write.parquet(f"{folder}/{table}.parquet")
    return folder


def rerun_last_batch(work):
    """Take back the last commit, as if the job had stopped after it wrote the batch and before it said so."""
    commits = [p for p in (Path(work) / "_checkpoint/commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert len(commits) > 1


def assert_resumes(run, work, want):
    want = normalise(want.collect())
    assert normalise(run().collect()) == want
    rerun_last_batch(work)
    assert normalise(run().collect()) == want


def test_order_ingest_stores_each_row_once_over_restarts(spark, tmp_path):
    source = in_files(spark, f"{tmp_path}/in", shop_orders=4)
    want = spark.read.parquet(f"{source}/shop_orders.parquet").distinct()
    assert_resumes(lambda: streams.stream_order_ingest(spark, source, f"{tmp_path}/work", 1), f"{tmp_path}/work", want)


def test_status_merge_equals_batch_merge_over_restarts(spark, tmp_path):
    source, store = in_files(spark, f"{tmp_path}/in", order_status_log=4), open_store(spark, data_dir("odd"))
    run = lambda: streams.stream_status_merge(store, source, f"{tmp_path}/work", 1)
    assert_resumes(run, f"{tmp_path}/work", apply_status_log(store))


def test_status_counts_keep_messages_that_are_months_late(spark, tmp_path):
    # Made-up messages: the last file repeats the first message and brings one from half a year earlier.
    day = lambda m: dt.datetime(2024, m, 1, 12)
    files = [[(1, 1, "Livrée", day(9), day(9))], [(2, 1, "Annulée", day(10), day(10))],
             [(1, 1, "Livrée", day(9), day(9)), (3, 2, "Livrée", day(3), day(10)), (4, 2, "livrée", day(3), day(10))]]
    for rows in files:
        spark.createDataFrame(rows, SCHEMAS["order_status_log"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/order_status_log.parquet")
    want = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "Livrée", 1), (dt.date(2024, 9, 1), "Livrée", 1), (dt.date(2024, 10, 1), "Annulée", 1)],
        "change_date date, status string, messages long")
    run = lambda: streams.stream_daily_status_counts(spark, f"{tmp_path}/in", f"{tmp_path}/work", 1)
    assert_resumes(run, f"{tmp_path}/work", want)


def test_sample_keeps_whole_customers(spark):
    path = data_dir("sf0.01")
    store = open_store(spark, path)
    sample = customers.sample_store(store, 0.01)
    kept = sample.customers.select("customer_id")
    n_customers = store.customers.count()
    n_kept = kept.count()
    assert abs(n_kept - 0.01 * n_customers) <= max(10, 0.002 * n_customers)
    # every order of a kept customer is in, and nothing of anyone else
    want_orders = store.orders.join(kept, "customer_id", "left_semi")
    assert sample.orders.exceptAll(want_orders).count() == 0
    assert want_orders.exceptAll(sample.orders).count() == 0
    want_items = store.items.join(want_orders.select("order_id"), "order_id", "left_semi")
    assert sample.items.exceptAll(want_items).count() == 0 and want_items.exceptAll(sample.items).count() == 0
    # the same inputs always give the same sample
    assert customers.sample_store(store, 0.01).customers.exceptAll(sample.customers).count() == 0


def test_customer_sample_job_writes_a_readable_store(spark):
    summary = jobs.customer_sample(spark, data_dir("sf0.001"))
    assert summary.columns == ["customer_id", "orders", "lines"]
    assert summary.filter(F.col("orders") < 0).count() == 0


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up customer rows for the test: empty strings, quotes, spaces, newlines, decomposed accents.
    rows = [
        (1, "", "O'Brien", None, dt.date(2024, 2, 29), "Newsletter"),
        (2, ' "Zoé" ', "Le\nGall", "", dt.date(2023, 1, 1), " Parrainage "),
        (3, "Gaëlle", "x" * 500, "Saint-Étienne", None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["customers"])
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, f"{folder}/customers.csv")
    back = read_csv(spark, f"{folder}/customers.csv", SCHEMAS["customers"])
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0

    log = spark.createDataFrame(
        [(1, 2, "Livrée", dt.datetime(2024, 1, 1, 10, 0, 0, 123456), dt.datetime(2024, 1, 2, 0, 0, 0, 1))],
        SCHEMAS["order_status_log"])
    write_csv(log, f"{folder}/log.csv")
    assert read_csv(spark, f"{folder}/log.csv", SCHEMAS["order_status_log"]).exceptAll(log).count() == 0

    money = spark.createDataFrame([(1, 2, 3, 4, Decimal("0.10"))], SCHEMAS["order_items"])
    write_csv(money, f"{folder}/items.csv")
    assert read_csv(spark, f"{folder}/items.csv", SCHEMAS["order_items"]).exceptAll(money).count() == 0


def test_daily_revenue_equals_the_report_over_restarts(spark, tmp_path):
    # Repeated rows and conflicting keys land in later batches than the rows they concern.
    source = in_files(spark, f"{tmp_path}/in", shop_orders=3, order_items=4)
    run = lambda: streams.stream_daily_revenue(spark, source, f"{tmp_path}/work", 1)
    assert_resumes(run, f"{tmp_path}/work", daily_revenue(open_store(spark, data_dir("odd"))))


def test_compressed_csv_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, "Thé"), (2, None), (3, "")], SCHEMAS["categories"])
    write_csv(rows, f"{tmp_path}/categories.csv", "gzip")
    parts = [p.name for p in (tmp_path / "categories.csv").glob("part-*")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
    found = read_csv(spark, f"{tmp_path}/categories.csv", SCHEMAS["categories"]).collect()
    assert {tuple(r) for r in found} == {(1, "Thé"), (2, None), (3, "")}
