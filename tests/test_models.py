"""Model-based scores: held-out quality and output laws."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.plans import models
from vitrine.sources.store import open_store


def test_churn_model_ranks_held_out_customers(spark):
    store = open_store(spark, data_dir("sf0.01"))
    data = models.churn_training_set(store)
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    from pyspark.ml.classification import LogisticRegression
    model = models._scaled(models.FEATURES, LogisticRegression(maxIter=100, regParam=0.01)).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6
    scores = models.churn_propensity(store)
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scores.filter(F.col("frequency") < 2).count() == 0


def test_value_forecast_beats_last_year_on_held_out_customers(spark):
    store = open_store(spark, data_dir("sf0.01"))
    data = models.value_training_set(store)
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    from pyspark.ml.regression import GBTRegressor
    model = models._scaled(models.FEATURES, GBTRegressor(maxIter=40, maxDepth=4, seed=7)).fit(train)
    scored = model.transform(test).select(
        F.abs(F.col("prediction") - F.col("label")).alias("model_err"),
        F.abs(F.col("recent_spend").cast("double") - F.col("label")).alias("naive_err"))
    errs = scored.agg(F.avg("model_err").alias("m"), F.avg("naive_err").alias("n")).first()
    assert errs.m < errs.n
    out = models.customer_value_forecast(store)
    assert out.filter(F.col("forecast_next_12_months") < 0).count() == 0


def test_kmeans_clusters_are_numbered_by_spend(spark):
    store = open_store(spark, data_dir("sf0.001"))
    out = models.rfm_kmeans_segments(store, k=4)
    stats = sorted(out.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("m")).collect())
    assert [r.cluster for r in stats] == [1, 2, 3, 4]
    means = [r.m for r in stats]
    assert means == sorted(means, reverse=True)


@pytest.mark.parametrize("job", [models.churn_propensity, models.customer_value_forecast, models.rfm_kmeans_segments])
def test_models_read_the_order_lines_once(spark, shop, job):
    """However often an estimator reads its features, the orders behind them are totalled a single time."""
    store = shop([(c, 10 * c + i, 97 * i + c, [1 + (c + i) % 7] * (1 + c % 3)) for c in range(1, 10) for i in range(1 + c % 6)])
    reads = spark.sparkContext.accumulator(0)

    def seen(row):
        reads.add(1)
        return row

    items = spark.createDataFrame(store.items.rdd.map(seen), store.items.schema)
    assert job(replace(store, items=items)).collect()
    assert reads.value == store.items.count()
