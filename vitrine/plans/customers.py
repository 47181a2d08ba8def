"""Customer analyses: RFM scores, cohorts, lifecycle, value rankings and growth.

Global rankings over customers (quartiles, deciles, dense ranks) never run as
an unpartitioned window: they use :mod:`vitrine.operators.ranking`, or, for a
top-k report, rank only the few rows that can reach the output.  Per-customer
windows run on rows already aggregated to (customer, period) grain, so a
customer with a huge order history still contributes few rows to its window.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_OUT, mean_money, percent, round_money, round_ratio
from vitrine.functions.periods import customer_name, month_index, month_label
from vitrine.functions.status import CANCELLED, REFUNDED
from vitrine.operators.ranking import ntile, number_rows, tile_of
from vitrine.plans.facts import order_totals
from vitrine.sources.store import Store

SEGMENTS = ("champion", "loyal", "at_risk", "new_or_occasional", "lost")
LIFECYCLE = ("never_ordered", "one_time", "repeat_churned", "repeat_active")


def latest_delivery_date(store: Store) -> Column:
    """Scalar: latest order_date of any delivered order (with or without lines)."""
    return store.delivered_orders().agg(F.max("order_date")).scalar()


def _as_of_column(store: Store, as_of: date | Column | None) -> Column:
    if as_of is None:
        return latest_delivery_date(store)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


# --------------------------------------------------------------------------- RFM

def rfm_base(store: Store, as_of: date | Column | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and spend of each buying customer as of a date.

    Only delivered orders with lines dated on or before ``as_of`` count; ``orders``
    are their totals, if the caller has them already.
    """
    as_of_col = _as_of_column(store, as_of)
    orders = order_totals(store).filter(F.col("has_lines")) if orders is None else orders
    if as_of is not None:
        orders = orders.filter(F.col("order_date") <= as_of_col)
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_total").alias("spend"),
    )
    return (
        store.customers.select("customer_id", "first_name", "last_name")
        .join(per_customer, "customer_id")
        .select(
            "customer_id",
            customer_name().alias("customer_name"),
            F.datediff(as_of_col, F.col("last_order")).cast("int").alias("recency_days"),
            F.col("frequency").cast("bigint").alias("frequency"),
            round_money(F.col("spend")).alias("monetary"),
        )
    )


def rfm_segments(store: Store, as_of: date | Column | None = None,
                 ranges: int | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Score buying customers on recency, frequency and spend quartiles; assign a segment.

    Quartiles split rows ordered by (value, customer_id) into four tiles whose
    sizes differ by at most one, larger tiles first.  Recency scores
    ``5 - quartile`` so recent buyers score high.
    """
    base = rfm_base(store, as_of, orders).checkpoint()
    quartile = lambda value: tile_of(base, value, "customer_id", 4, ranges)
    scored = base.select("*", (5 - quartile("recency_days")).alias("score_r"), quartile("frequency").alias("score_f"),
                         quartile("monetary").alias("score_m"))
    r, f, m = F.col("score_r"), F.col("score_f"), F.col("score_m")
    segment = (
        F.when((r >= 3) & (f >= 3) & (m >= 3), "champion")
        .when((r >= 3) & (f >= 2), "loyal")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r >= 3) & (f <= 2), "new_or_occasional")
        .otherwise("lost")
    )
    return scored.select(
        "customer_id", "customer_name", "recency_days", "frequency", "monetary",
        "score_r", "score_f", "score_m",
        (r + f + m).cast("int").alias("score_total"),
        segment.alias("segment"),
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers, share of scored customers and spend per RFM segment."""
    seg = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"), F.sum("monetary").alias("revenue"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return seg.select(
        "segment", "customer_count", percent(F.col("customer_count"), total).alias("customer_pct"),
        F.col("revenue").cast(MONEY_OUT).alias("revenue"),
    )


def segment_migration(store: Store, days: int = 365, ranges: int | None = None) -> DataFrame:
    """How customers moved between RFM segments over the last ``days`` days."""
    after_as_of = latest_delivery_date(store)
    before = rfm_segments(store, F.date_sub(after_as_of, days), ranges).select(
        "customer_id", F.col("segment").alias("segment_before"))
    after = rfm_segments(store, None, ranges).select("customer_id", F.col("segment").alias("segment_after"))
    moved = (
        store.customers.select("customer_id")
        .join(before, "customer_id", "left")
        .join(after, "customer_id", "left")
        .select(
            F.coalesce("segment_before", F.lit("none")).alias("segment_before"),
            F.coalesce("segment_after", F.lit("none")).alias("segment_after"),
        )
        .filter((F.col("segment_before") != "none") | (F.col("segment_after") != "none"))
    )
    return moved.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customer_count"))


# ------------------------------------------------------------------------ cohorts

def _cohorts(store: Store, *extra: str) -> DataFrame:
    return store.customers.select(
        "customer_id", *extra,
        month_label(F.col("signup_date")).alias("cohort_month"),
        month_index(F.col("signup_date")).alias("cohort_index"),
    )


def _active_months(store: Store) -> DataFrame:
    """Distinct (customer_id, month index) with a delivered order."""
    return (
        store.delivered_orders()
        .select("customer_id", month_index(F.col("order_date")).alias("order_month"))
        .distinct()
    )


def _cohort_activity(store: Store, group: tuple[str, ...], max_offset: int) -> DataFrame:
    cohorts = _cohorts(store, *[g for g in group if g != "cohort_month"])
    sizes = cohorts.groupBy(*group).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        _active_months(store).join(cohorts, "customer_id")
        .withColumn("month_offset", (F.col("order_month") - F.col("cohort_index")).cast("int"))
        .filter(F.col("month_offset").between(0, max_offset))
        .groupBy(*group, "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, list(group)).select(
        *group, F.col("cohort_size").cast("bigint").alias("cohort_size"), "month_offset",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def cohort_retention(store: Store, max_offset: int = 12) -> DataFrame:
    """Share of each signup-month cohort with a delivered order N calendar months later."""
    return _cohort_activity(store, ("cohort_month",), max_offset)


def cohort_retention_by_channel(store: Store, max_offset: int = 12) -> DataFrame:
    """Signup-cohort retention split by acquisition channel."""
    df = _cohort_activity(store, ("acquisition_channel", "cohort_month"), max_offset)
    return df.select("acquisition_channel", "cohort_month", "month_offset", "cohort_size",
                     "active_customers", "retention_pct")


def cohort_retention_matrix(retention: DataFrame, max_offset: int = 12, every: int = 3) -> DataFrame:
    """Retention grid: every ``every``-th cohort by position, one column per month offset."""
    cohorts = retention.select("cohort_month").distinct()
    # One row per signup month: a calendar-sized list, numbered in one task.
    kept = cohorts.withColumn("pos", F.row_number().over(Window.orderBy("cohort_month")) - 1).filter(
        F.col("pos") % every == 0).select("cohort_month")
    grid = (
        retention.join(kept, "cohort_month")
        .groupBy("cohort_month")
        .pivot("month_offset", list(range(max_offset + 1)))
        .agg(F.first("retention_pct"))
    )
    full = kept.join(grid, "cohort_month", "left")
    return full.select("cohort_month", *[F.col(str(k)).cast("double").alias(f"m{k}") for k in range(max_offset + 1)])


def cohort_revenue(store: Store, max_offset: int = 12) -> DataFrame:
    """Delivered revenue of each signup cohort per month offset, total and per member."""
    cohorts = _cohorts(store)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (
        order_totals(store).filter("has_lines")
        .groupBy("customer_id", month_index(F.col("order_date")).alias("order_month"))
        .agg(F.sum("order_total").alias("amount"))
    )
    rev = (
        per_month.join(cohorts, "customer_id")
        .withColumn("month_offset", (F.col("order_month") - F.col("cohort_index")).cast("int"))
        .filter(F.col("month_offset").between(0, max_offset))
        .groupBy("cohort_month", "month_offset").agg(F.sum("amount").alias("amount"))
    )
    return rev.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", F.col("cohort_size").cast("bigint").alias("cohort_size"),
        round_money(F.col("amount")).alias("revenue"),
        mean_money(F.col("amount"), F.col("cohort_size")).alias("revenue_per_customer"),
    )


def _delivered_per_customer(store: Store) -> DataFrame:
    return store.delivered_orders().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("delivered"), F.max("order_date").alias("last_order"))


def repeat_rate_by_cohort(store: Store) -> DataFrame:
    """Per signup cohort: size, buyers, repeat buyers and repeat rate among buyers."""
    per = _cohorts(store).join(_delivered_per_customer(store), "customer_id", "left")
    agg = per.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("delivered") >= 1).alias("buyers"),
        F.count_if(F.col("delivered") >= 2).alias("repeat_buyers"),
    )
    return agg.select("cohort_month", "cohort_size", "buyers", "repeat_buyers",
                      percent(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate_pct"))


def _orders_per_day(store: Store) -> DataFrame:
    """Delivered orders per (customer, day): ordering by (date, id) only matters across days."""
    return store.delivered_orders().groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))


def time_to_second_order(store: Store) -> DataFrame:
    """Days from a customer's first to second delivered order, summarised per signup cohort."""
    per_day = _orders_per_day(store)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    # Only the first two days per customer matter; Spark trims each map task to
    # two rows per customer before the shuffle.
    first_two = per_day.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    per_customer = first_two.groupBy("customer_id").agg(
        F.min(F.when(F.col("rn") == 1, F.col("order_date"))).alias("d1"),
        F.min(F.when(F.col("rn") == 1, F.col("n"))).alias("n1"),
        F.min(F.when(F.col("rn") == 2, F.col("order_date"))).alias("d2"),
    )
    gaps = per_customer.select(
        "customer_id",
        F.when(F.col("n1") >= 2, F.lit(0)).otherwise(F.datediff("d2", "d1")).alias("gap"),
    ).filter(F.col("gap").isNotNull())
    per_cohort = gaps.join(_cohorts(store), "customer_id").groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.median("gap").cast("double").alias("median_days"),
        F.avg("gap").cast("double").alias("mean_days"),
        F.min("gap").cast("int").alias("min_days"),
        F.max("gap").cast("int").alias("max_days"),
    )
    return per_cohort


def _gap_histogram(store: Store) -> DataFrame:
    """gap_days -> number of consecutive delivered-order pairs with that gap."""
    per_day = _orders_per_day(store)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    across = (
        per_day.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
        .filter(F.col("gap").isNotNull())
        .select(F.col("gap").cast("int").alias("gap_days"), F.lit(1).cast("long").alias("w"))
    )
    same_day = per_day.filter(F.col("n") > 1).select(F.lit(0).alias("gap_days"), (F.col("n") - 1).cast("long").alias("w"))
    return across.unionByName(same_day).groupBy("gap_days").agg(F.sum("w").alias("pairs"))


def approx_inter_order_gap_quantiles(store: Store, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Quartiles of days between consecutive delivered orders of the same customer.

    Gaps are counted per distinct value (whole days, so a calendar-bounded
    histogram) and each quantile is read off the cumulative histogram at
    position ceil(q x G): exact, which the allowed error includes.
    """
    hist = _gap_histogram(store)
    # One row per distinct gap length: bounded by the calendar span.
    w = Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("pairs").over(w)).withColumn("G", F.sum("pairs").over(Window.partitionBy()))
    qs = F.array(*[F.lit(q) for q in quantiles])
    picked = (
        cum.select("*", F.explode(qs).alias("quantile"))
        .filter(F.col("cum") >= F.ceil(F.col("quantile") * F.col("G")))
        .groupBy("quantile").agg(F.min("gap_days").alias("gap_days"), F.max("G").alias("gaps"))
    )
    return picked.select(F.col("quantile").cast("double"), F.col("gap_days").cast("int"), F.col("gaps").cast("bigint"))


# ---------------------------------------------------------------------- lifecycle

def customer_lifecycle(store: Store, churn_days: int = 180, as_of: date | Column | None = None) -> DataFrame:
    """Customers that never ordered, ordered once, repeat and active, or repeat and churned."""
    as_of_col = _as_of_column(store, as_of)
    per = store.customers.select("customer_id").join(_delivered_per_customer(store), "customer_id", "left")
    n = F.coalesce(F.col("delivered"), F.lit(0))
    status = (
        F.when(n == 0, "never_ordered")
        .when(n == 1, "one_time")
        .when(F.datediff(as_of_col, F.col("last_order")) > churn_days, "repeat_churned")
        .otherwise("repeat_active")
    )
    counts = per.groupBy(status.alias("lifecycle_status")).agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select("lifecycle_status", "customer_count",
                         percent(F.col("customer_count"), total).alias("customer_pct"))


def inactive_customer_share(lifecycle: DataFrame) -> DataFrame:
    """Share of customers, and of buyers, who ordered once or churned after repeat buying."""
    s = F.col("lifecycle_status")
    agg = lifecycle.agg(
        F.sum(F.when(s.isin("one_time", "repeat_churned"), F.col("customer_count")).otherwise(0)).alias("inactive"),
        F.sum("customer_count").alias("total"),
        F.sum(F.when(s != "never_ordered", F.col("customer_count")).otherwise(0)).alias("buyers"),
    )
    return agg.select(
        F.col("inactive").cast("bigint").alias("inactive_count"),
        percent(F.col("inactive"), F.col("total")).alias("pct_of_customers"),
        percent(F.col("inactive"), F.col("buyers")).alias("pct_of_buyers"),
    )


def channel_performance(store: Store, repeat_min: int = 2) -> DataFrame:
    """Customers, mean and total delivered value, and repeat rate per acquisition channel."""
    per = order_totals(store).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value"))
    joined = store.customers.select("customer_id", "acquisition_channel").join(per, "customer_id", "left")
    value = F.coalesce(F.col("value"), F.lit(0))
    agg = joined.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum(value).alias("total"),
        F.count_if(F.col("orders") >= repeat_min).alias("repeaters"),
    )
    return agg.select(
        "acquisition_channel", "customer_count",
        mean_money(F.col("total"), F.col("customer_count")).alias("avg_customer_value"),
        round_money(F.col("total")).alias("total_value"),
        percent(F.col("repeaters"), F.col("customer_count")).alias("repeat_rate_pct"),
    )


def status_mix_by_channel(store: Store) -> DataFrame:
    """Share of delivered, cancelled and refunded orders per acquisition channel."""
    orders = store.orders.filter(F.col("status").isin(store.delivered_status, CANCELLED, REFUNDED)).select("customer_id", "status")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == store.delivered_status).alias("d"),
        F.count_if(F.col("status") == CANCELLED).alias("c"),
        F.count_if(F.col("status") == REFUNDED).alias("r"),
    )
    agg = per_customer.join(store.customers.select("customer_id", "acquisition_channel"), "customer_id").groupBy(
        "acquisition_channel").agg(*[F.sum(c).alias(c) for c in ("n", "d", "c", "r")])
    return agg.select(
        "acquisition_channel", F.col("n").cast("bigint").alias("orders"),
        percent(F.col("d"), F.col("n")).alias("delivered_pct"),
        percent(F.col("c"), F.col("n")).alias("cancelled_pct"),
        percent(F.col("r"), F.col("n")).alias("refunded_pct"),
    )


def orders_before_signup(store: Store) -> DataFrame:
    """Orders dated strictly before their customer's signup date."""
    joined = store.orders.select("order_id", "customer_id", "order_date").join(
        store.customers.select("customer_id", "signup_date"), "customer_id")
    return joined.filter(F.col("order_date") < F.col("signup_date")).select(
        "order_id", "customer_id", "order_date", "signup_date",
        F.datediff("signup_date", "order_date").cast("int").alias("days_before"),
    )


# -------------------------------------------------------------------- value ranks

def buyer_lifetime_values(store: Store) -> DataFrame:
    """Buying customers with lifetime_value (rounded) and order_count."""
    per = order_totals(store).filter("has_lines").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_total").alias("spend"))
    return store.customers.select("customer_id", "first_name", "last_name").join(per, "customer_id").select(
        "customer_id", customer_name().alias("customer_name"),
        round_money(F.col("spend")).alias("lifetime_value"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


def _tier(lower: Column, n_minus_1: Column, tiers: tuple[float, float]) -> Column:
    """Value tier from pr = lower / (n - 1), compared exactly by cross-multiplying."""
    top, upper = (Fraction(str(t)) for t in tiers)

    def at_least(frac: Fraction) -> Column:
        return F.when(n_minus_1 == 0, F.lit(0) >= F.lit(frac.numerator)).otherwise(
            lower * F.lit(frac.denominator) >= n_minus_1 * F.lit(frac.numerator))

    return F.when(at_least(top), "top_10").when(at_least(upper), "top_25").otherwise("rest")


def customer_value_ranking(store: Store, limit: int | None = 30, tiers: tuple[float, float] = (0.9, 0.75),
                           ranges: int | None = None) -> DataFrame:
    """Rank buying customers by lifetime value: dense rank, percentile and tier.

    Ranks and percentiles cover every buyer.  With a limit, only the values
    that can reach the top ``limit`` rows are ranked: every customer above the
    smallest listed value is listed, so counting customers at or above each
    listed value is a filter and an aggregation over at most ``limit``
    distinct values.
    """
    pop = buyer_lifetime_values(store)
    n = pop.agg(F.count(F.lit(1))).scalar()
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc()]
    if limit is not None:
        top = pop.orderBy(*order).limit(limit)
        floor_value = top.agg(F.min("lifetime_value")).scalar()
        values = pop.filter(F.col("lifetime_value") >= floor_value).groupBy("lifetime_value").agg(
            F.count(F.lit(1)).alias("k"))
        # At most `limit` distinct values reach this window.
        w = Window.orderBy(F.col("lifetime_value").desc())
        ranks = values.select(
            "lifetime_value",
            F.row_number().over(w).alias("value_rank"),
            F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("at_or_above"),
        )
        ranked = top.join(ranks, "lifetime_value")
    else:
        values = pop.groupBy("lifetime_value").agg(F.count(F.lit(1)).alias("k"))
        numbered, _ = number_rows(values, [("lifetime_value", False)], sums=["k"], ranges=ranges)
        ranks = numbered.select("lifetime_value", F.col("row_number").alias("value_rank"),
                                F.col("cum_k").alias("at_or_above"))
        ranked = pop.join(ranks, "lifetime_value")
    # As a column the total is looked up once, not in each expression.
    ranked = ranked.withColumn("buyers", n)
    n = F.col("buyers")
    lower = n - F.col("at_or_above")
    out = ranked.select(
        "customer_id", "customer_name", "lifetime_value", "order_count",
        F.col("value_rank").cast("int").alias("value_rank"),
        F.coalesce(round_ratio(lower * F.lit(100), n - F.lit(1), 1), F.lit(0)).cast("double").alias("percentile"),
        _tier(lower, n - F.lit(1), tiers).alias("value_tier"),
    )
    out = out.orderBy(*order)
    return out if limit is None else out.limit(limit)


def customer_value_deciles(store: Store, tiles: int = 10, ranges: int | None = None) -> DataFrame:
    """Split buyers into value deciles (1 = highest) and report each decile's share of revenue."""
    pop = buyer_lifetime_values(store).select("customer_id", "lifetime_value")
    numbered, n = number_rows(pop, [("lifetime_value", False), ("customer_id", True)], ranges=ranges)
    tiled = numbered.withColumn("decile", ntile(F.col("row_number"), n, tiles))
    agg = tiled.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("lifetime_value").alias("revenue"),
        F.min("lifetime_value").alias("min_value"), F.max("lifetime_value").alias("max_value"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select(
        F.col("decile").cast("int"), "customer_count", F.col("revenue").cast(MONEY_OUT).alias("revenue"),
        percent(F.col("revenue"), total).alias("revenue_pct"),
        F.col("min_value").cast(MONEY_OUT), F.col("max_value").cast(MONEY_OUT),
    )


# ------------------------------------------------------------------ yearly spend

def customer_yearly_spend(store: Store) -> DataFrame:
    """Every customer-year of delivered spend with the previous purchasing year and growth."""
    per_year = (
        order_totals(store).filter("has_lines")
        .join(store.customers.select("customer_id"), "customer_id")
        .groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(round_money(F.sum("order_total")).alias("spend"))
    )
    w = Window.partitionBy("customer_id").orderBy("year")
    prev = F.lag("spend").over(w)
    return per_year.select(
        "customer_id", F.col("year").cast("int"), "spend", prev.alias("previous_spend"),
    ).withColumn(
        "growth_pct", percent(F.col("spend") - F.col("previous_spend"), F.col("previous_spend")))


def customer_yearly_growth(store: Store, limit: int | None = 20) -> DataFrame:
    """The largest year-on-year changes in a customer's delivered spend, highest first."""
    spend = customer_yearly_spend(store).filter(F.col("previous_spend").isNotNull())
    top = spend.orderBy(F.col("growth_pct").desc_nulls_last(), "customer_id", "year")
    if limit is not None:
        top = top.limit(limit)
    names = store.customers.select("customer_id", customer_name().alias("customer_name"))
    return top.join(names, "customer_id").select(
        "customer_id", "customer_name", "year", "previous_spend", "spend", "growth_pct"
    ).orderBy(F.col("growth_pct").desc_nulls_last(), "customer_id", "year")


# ------------------------------------------------------------------------ sample

def sampled_customers(store: Store, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Validated customers kept independently with probability ``fraction``.

    The decision is a hash of the customer id and the seed, so the same input
    always gives the same sample and every task decides on its own rows.
    """
    resolution = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(resolution))
    return store.customers.filter(bucket < F.lit(int(round(fraction * resolution))))


def sample_store(store: Store, fraction: float = 0.01, seed: int = 42) -> Store:
    """A development-sized store: sampled customers with all of their orders and lines."""
    customers = sampled_customers(store, fraction, seed)
    orders = store.orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    items = store.items.join(orders.select("order_id"), "order_id", "left_semi")
    log = store.status_log.join(orders.select("order_id"), "order_id", "left_semi")
    return Store(categories=store.categories, products=store.products, customers=customers,
                 orders=orders, items=items, status_log=log, delivered_status=store.delivered_status)


def customer_sample_summary(sample: Store) -> DataFrame:
    """customer_id, orders and lines of each sampled customer."""
    lines = sample.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    per = sample.orders.select("order_id", "customer_id").join(lines, "order_id", "left").groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("lines", F.lit(0))).alias("lines"))
    return sample.customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
