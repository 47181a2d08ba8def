"""How long buyers stay before they are first lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.store import Store


def customer_survival(store: Store, idle_days: int = 180) -> DataFrame:
    """The Kaplan-Meier estimate of buyers that aren't lost yet, per acquisition channel and day since the first order.

    A buyer is lost on the first day on which their latest delivered order is
    more than ``idle_days`` ago; a later return doesn't matter. Buyers who aren't
    lost by the latest delivered order of all are followed up to that date, so
    recent customers count for the days that are known of them. Returns a row for
    each channel and day on which a buyer is lost: days, at_risk, lost and
    survival_pct.
    """
    orders = store.delivered_orders().join(store.customers.select("customer_id", "acquisition_channel"), "customer_id")
    end = store.delivered_orders().agg(F.max("order_date")).scalar()
    days = orders.groupBy("customer_id", "acquisition_channel", "order_date").agg(F.lit(1))
    each = Window.partitionBy("customer_id")
    # The first day on which the order of this row is too long ago, unless another order comes by then.
    limit = F.date_add("order_date", idle_days + 1)
    following = F.coalesce(F.lead("order_date").over(each.orderBy("order_date")), F.date_add(end, 1))
    buyers = days.withColumn("lost_on", F.when(following > limit, limit)).groupBy("customer_id", "acquisition_channel").agg(
        F.min("lost_on").alias("lost_on"), F.min("order_date").alias("first_day"))
    followed = F.date_diff(F.coalesce("lost_on", end), F.col("first_day")).alias("days")
    per_day = buyers.select("acquisition_channel", followed, "lost_on").groupBy("acquisition_channel", "days").agg(
        F.count("*").alias("buyers"), F.count("lost_on").alias("lost"))
    # From here on there is at most a row for each channel and day.
    channel = Window.partitionBy("acquisition_channel")
    at_risk = F.sum("buyers").over(channel.orderBy(F.desc("days")))
    staying = F.product(1 - F.col("lost") / F.col("at_risk")).over(channel.orderBy("days"))
    return per_day.withColumn("at_risk", at_risk).where("lost > 0").select(
        "acquisition_channel", "days", "at_risk", "lost", (100 * staying).alias("survival_pct"))
