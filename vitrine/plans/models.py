"""Model-based customer scores with Spark ML: RFM clusters, churn risk, spend forecast.

Features come from the same delivered-order facts as the rule-based reports,
computed "as of" a date so a model can learn from an earlier cut-off and
score the present.  Training and scoring run as distributed Spark ML jobs;
only model coefficients and cluster centres reach the driver.  An estimator
reads its input several times, so orders and features are computed once and
checkpointed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_OUT
from vitrine.plans.customers import rfm_base
from vitrine.plans.facts import order_totals
from vitrine.sources.store import Store

FEATURES = ["recency_days", "frequency", "log_spend", "tenure_days", "recent_orders", "log_recent_spend"]


def _totalled_once(store: Store) -> tuple[DataFrame, Column]:
    """The order totals as a checkpoint, and the latest delivery date, for several looks at the same orders."""
    orders = order_totals(store).select("customer_id", "order_date", "order_total").checkpoint()
    return orders, F.lit(orders.agg(F.max("order_date")).first()[0]).cast("date")


def customer_features(store: Store, as_of: Column, recent_days: int = 365, orders: DataFrame | None = None) -> DataFrame:
    """Per customer with a delivered order on or before ``as_of``: behaviour features at that date.

    ``orders`` are the store's order totals, if they are at hand.
    """
    orders = order_totals(store) if orders is None else orders
    orders = orders.filter(F.col("order_date") <= as_of).withColumn("total", F.coalesce(F.col("order_total"), F.lit(0)))
    recent = F.col("order_date") > F.date_sub(as_of, recent_days)
    per = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("spend"),
        F.count_if(recent).alias("recent_orders"),
        F.sum(F.when(recent, F.col("total")).otherwise(0)).alias("recent_spend"),
    )
    return per.join(store.customers.select("customer_id"), "customer_id").select(
        "customer_id",
        F.datediff(as_of, "last_order").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("spend").cast(MONEY_OUT).alias("spend"),
        F.log1p(F.col("spend").cast("double")).alias("log_spend"),
        F.datediff(as_of, "first_order").cast("double").alias("tenure_days"),
        F.col("recent_orders").cast("double").alias("recent_orders"),
        F.col("recent_spend").cast(MONEY_OUT).alias("recent_spend"),
        F.log1p(F.col("recent_spend").cast("double")).alias("log_recent_spend"),
    )


def _spend_between(orders: DataFrame, start: Column, end: Column) -> DataFrame:
    """customer_id, delivered spend with order_date in (start, end]."""
    return (orders.filter((F.col("order_date") > start) & (F.col("order_date") <= end))
            .groupBy("customer_id").agg(F.sum(F.coalesce("order_total", F.lit(0))).alias("future_spend"),
                                        F.count(F.lit(1)).alias("future_orders")))


def _scaled(features: list[str], estimator) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        estimator,
    ])


def churn_training_set(store: Store, horizon_days: int = 180, orders: DataFrame | None = None, as_of: Column | None = None) -> DataFrame:
    """Repeat customers at (latest date - horizon), labelled 1 when no delivered order followed."""
    if orders is None:
        orders, as_of = _totalled_once(store)
    cutoff = F.date_sub(as_of, horizon_days)
    later = _spend_between(orders, cutoff, as_of)
    feats = customer_features(store, cutoff, orders=orders).filter(F.col("frequency") >= 2)
    return feats.join(later, "customer_id", "left").withColumn(
        "label", F.col("future_orders").isNull().cast("double"))


def churn_propensity(store: Store, horizon_days: int = 180) -> DataFrame:
    """Probability that each repeat customer goes ``horizon_days`` without a delivered order.

    A logistic regression learns from the customers who were repeat buyers
    ``horizon_days`` before the latest delivery date and whether they ordered
    again; it then scores today's repeat buyers from today's features.
    """
    orders, as_of = _totalled_once(store)
    train = churn_training_set(store, horizon_days, orders, as_of).select(*FEATURES, "label").checkpoint()
    model = _scaled(FEATURES, LogisticRegression(maxIter=100, regParam=0.01)).fit(train)
    current = customer_features(store, as_of, orders=orders).filter(F.col("frequency") >= 2)
    scored = model.transform(current)
    return scored.select(
        "customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"),
        F.col("spend").alias("monetary"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def value_training_set(store: Store, horizon_days: int = 365, orders: DataFrame | None = None, as_of: Column | None = None) -> DataFrame:
    """Buyers at (latest date - horizon) with the spend of the following ``horizon_days``."""
    if orders is None:
        orders, as_of = _totalled_once(store)
    cutoff = F.date_sub(as_of, horizon_days)
    later = _spend_between(orders, cutoff, as_of)
    return customer_features(store, cutoff, orders=orders).join(later, "customer_id", "left").withColumn(
        "label", F.coalesce(F.col("future_spend"), F.lit(0)).cast("double"))


def customer_value_forecast(store: Store, horizon_days: int = 365, seed: int = 7) -> DataFrame:
    """Forecast each buyer's delivered spend over the next ``horizon_days`` days.

    Gradient-boosted trees learn the next-year spend from features one year
    before the latest delivery date, then predict from today's features.
    """
    orders, as_of = _totalled_once(store)
    train = value_training_set(store, horizon_days, orders, as_of).select(*FEATURES, "label").checkpoint()
    model = _scaled(FEATURES, GBTRegressor(maxIter=40, maxDepth=4, seed=seed)).fit(train)
    current = customer_features(store, as_of, orders=orders)
    return model.transform(current).select(
        "customer_id", F.col("recent_spend").alias("spend_last_12_months"),
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).cast(MONEY_OUT).alias("forecast_next_12_months"),
    )


def rfm_kmeans_segments(store: Store, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster buying customers on recency, frequency and spend with k-means.

    Inputs are recency, log frequency and log spend, standardised.  Clusters
    are numbered 1..k by mean spend, highest first, so labels are stable
    between runs.
    """
    base = rfm_base(store).withColumn("log_frequency", F.log1p(F.col("frequency").cast("double"))).withColumn(
        "log_monetary", F.log1p(F.col("monetary").cast("double"))).withColumn(
        "recency", F.col("recency_days").cast("double")).checkpoint()
    model = _scaled(["recency", "log_frequency", "log_monetary"],
                    KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id")).fit(base)
    clustered = model.transform(base)
    # One row per cluster: k rows, ordered in one task.
    order = clustered.groupBy("cluster_id").agg(F.avg(F.col("monetary").cast("double")).alias("mean_spend"))
    order = order.select("cluster_id", F.row_number().over(Window.orderBy(F.col("mean_spend").desc(), "cluster_id"))
                         .cast("int").alias("cluster"))
    return clustered.join(F.broadcast(order), "cluster_id").select(
        "customer_id", "customer_name", "recency_days", "frequency", "monetary", "cluster")
