"""Revenue over time, by category, channel and city.

Revenue is the exact sum of quantity x price paid over lines of delivered
orders; a report rounds it to cents only at the grain it publishes.  Series
are sparse: a period without revenue has no row.

Windows over periods (months, quarters, days) run without a partition key on
purpose: their inputs are already aggregated to one row per period, a few
hundred rows whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_OUT, mean_money, percent, round_money, round_ratio
from vitrine.functions.periods import month_label, quarter_label
from vitrine.operators.dealing import deal_out, parts_for
from vitrine.plans.facts import buyer_values, delivered_lines, order_totals
from vitrine.sources.store import Store


def _orders_with_lines(store: Store) -> DataFrame:
    return order_totals(store).filter("has_lines")


def monthly_revenue_growth(store: Store) -> DataFrame:
    """Delivered revenue per month and its change from the previous month with revenue."""
    monthly = (
        _orders_with_lines(store)
        .groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(round_money(F.sum("order_total")).alias("revenue"))
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (
        monthly.withColumn("previous_revenue", prev)
        .select(
            "month", "revenue", "previous_revenue",
            round_ratio((F.col("revenue") - F.col("previous_revenue")) * F.lit(100),
                        F.col("previous_revenue"), 1).cast("double").alias("growth_pct"),
        )
    )


def quarterly_running_revenue(store: Store) -> DataFrame:
    """Delivered revenue per calendar quarter with a running total across years."""
    quarterly = (
        _orders_with_lines(store)
        .groupBy(quarter_label(F.col("order_date")).alias("quarter"))
        .agg(round_money(F.sum("order_total")).alias("revenue"))
    )
    upto = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return quarterly.select("quarter", "revenue", F.sum("revenue").over(upto).cast(MONEY_OUT).alias("cumulative_revenue"))


def average_basket_trend(store: Store, periods: int = 2) -> DataFrame:
    """Mean delivered order value per quarter and its moving average over ``periods`` rows."""
    quarterly = (
        _orders_with_lines(store)
        .groupBy(quarter_label(F.col("order_date")).alias("quarter"))
        .agg(mean_money(F.sum("order_total"), F.count(F.lit(1))).alias("avg_basket"))
    )
    frame = Window.orderBy("quarter").rowsBetween(1 - periods, Window.currentRow)
    return quarterly.select(
        "quarter", "avg_basket",
        round_ratio(F.sum("avg_basket").over(frame), F.count(F.lit(1)).over(frame), 2)
        .cast(MONEY_OUT).alias("moving_avg_basket"),
    )


def weekly_revenue(store: Store) -> DataFrame:
    """Delivered revenue, orders with lines and their buyers per ISO week.

    A week runs from Monday to Sunday and belongs to the year of its Thursday.
    """
    monday = F.date_trunc("week", "order_date").cast("date")
    thursday = F.date_add("week_start", 3)
    return (
        _orders_with_lines(store)
        .groupBy(monday.alias("week_start"))
        .agg(
            round_money(F.sum("order_total")).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .select(
            F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear("week_start")).alias("week"),
            "week_start", "revenue", "orders", "buyers",
        )
    )


def daily_revenue(store: Store) -> DataFrame:
    """Delivered revenue, orders with lines and their lines per calendar day."""
    return (
        _orders_with_lines(store)
        .groupBy("order_date")
        .agg(
            round_money(F.sum("order_total")).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("line_count").cast("bigint").alias("lines"),
        )
    )


def store_overview(store: Store) -> DataFrame:
    """One row: table sizes of the validated store and its exact delivered revenue."""
    spark = store.spark
    revenue = delivered_lines(store, ()).agg(F.sum("amount").cast(MONEY_OUT).alias("r"))
    return spark.range(1).select(
        store.categories.agg(F.count(F.lit(1))).scalar().alias("category_count"),
        store.products.agg(F.count(F.lit(1))).scalar().alias("product_count"),
        store.customers.agg(F.count(F.lit(1))).scalar().alias("customer_count"),
        store.orders.agg(F.count(F.lit(1))).scalar().alias("order_count"),
        revenue.scalar().alias("delivered_revenue"),
    )


def monthly_active_customers(store: Store) -> DataFrame:
    """Distinct customers with a delivered order, and delivered orders, per month."""
    # Dealt out by customer, each task tells a bounded number of customers apart.
    return (
        deal_out(store.delivered_orders().select("customer_id", "order_date"), "customer_id", parts=store.parts or parts_for(store.orders))
        .groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count(F.lit(1)).alias("delivered_orders"),
        )
    )


def approx_monthly_active_customers(store: Store, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month with a HyperLogLog++ sketch.

    A relative standard deviation of 1% keeps every estimate well inside 5% of
    the exact count while each task only ships a fixed-size sketch per month.
    """
    return (
        store.delivered_orders()
        .groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(F.approx_count_distinct("customer_id", relative_sd).alias("active_customers"))
    )


def monthly_orders_by_status(store: Store) -> DataFrame:
    """Orders per month and raw status text, with each status's share of the month."""
    counts = (
        store.orders.groupBy(month_label(F.col("order_date")).alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    month_total = F.sum("order_count").over(Window.partitionBy("month"))
    return counts.select("month", "status", "order_count", percent(F.col("order_count"), month_total).alias("order_pct"))


def _product_lines(store: Store, *group: str) -> DataFrame:
    """Delivered lines aggregated per product (and extra order columns) before any product join.

    Pre-aggregating by product id means a product on a tenth of all lines
    reaches the product join as one row per group, not as millions of lines.
    """
    return (
        delivered_lines(store, tuple(c for c in group if c != "product_id"))
        .groupBy(*group, "product_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
        )
    )


def _with_category(df: DataFrame, store: Store, product_columns: tuple[str, ...] = ()) -> DataFrame:
    products = store.products.select("product_id", "category_id", *product_columns)
    return df.join(products, "product_id").join(store.categories, "category_id")


def monthly_revenue_by_category(store: Store) -> DataFrame:
    """Delivered revenue, lines and units per month and category, with the category's share of the month."""
    per_product = _product_lines(store, "order_date").withColumn("month", month_label(F.col("order_date")))
    per_product = per_product.groupBy("month", "product_id").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )
    cat = _with_category(per_product, store).groupBy("month", "category_name").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return cat.select(
        "month", "category_name", round_money(F.col("amount")).alias("revenue"),
        F.col("lines").cast("bigint").alias("lines"), F.col("units").cast("bigint").alias("units"),
        percent(F.col("amount"), month_total).alias("share_pct"),
    )


def category_revenue_share(store: Store) -> DataFrame:
    """Delivered revenue, distinct products sold and revenue share per category."""
    cat = _with_category(_product_lines(store), store).groupBy("category_name").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("products_sold")
    )
    total = F.sum("amount").over(Window.partitionBy())
    return cat.select(
        "category_name", round_money(F.col("amount")).alias("revenue"),
        F.col("products_sold").cast("bigint").alias("products_sold"),
        percent(F.col("amount"), total).alias("revenue_pct"),
    )


def discount_depth_by_category(store: Store) -> DataFrame:
    """How far paid prices fall below list prices on delivered lines, per category."""
    per = _with_category(_product_lines(store), store, ("unit_price",))
    cat = per.groupBy("category_name").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.col("units") * F.col("unit_price")).alias("list_value"),
        F.sum("amount").alias("paid_value"),
    )
    return cat.select(
        "category_name", F.col("lines").cast("bigint").alias("lines"),
        F.col("list_value").cast(MONEY_OUT).alias("list_value"),
        F.col("paid_value").cast(MONEY_OUT).alias("paid_value"),
        round_ratio((F.col("list_value") - F.col("paid_value")) * F.lit(100), F.col("list_value"), 1)
        .cast("double").alias("discount_pct"),
    )


def category_gross_margin(store: Store) -> DataFrame:
    """Delivered revenue, cost of goods and gross margin per category, over costed products."""
    per = _with_category(_product_lines(store), store, ("cost_price",)).filter(F.col("cost_price").isNotNull())
    cat = per.groupBy("category_name").agg(
        F.sum("amount").alias("revenue"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cost"),
    )
    margin = F.col("revenue") - F.col("cost")
    return cat.select(
        "category_name",
        F.col("revenue").cast(MONEY_OUT).alias("revenue"),
        F.col("cost").cast(MONEY_OUT).alias("cost"),
        margin.cast(MONEY_OUT).alias("margin"),
        round_ratio(margin * F.lit(100), F.col("revenue"), 1).cast("double").alias("margin_pct"),
    )


def revenue_by_channel_month(store: Store) -> DataFrame:
    """Delivered revenue, buyers and orders per acquisition channel and month."""
    orders = _orders_with_lines(store).join(store.customers.select("customer_id", "acquisition_channel"), "customer_id")
    return (
        orders.groupBy("acquisition_channel", month_label(F.col("order_date")).alias("month"))
        .agg(
            round_money(F.sum("order_total")).alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def city_revenue(store: Store) -> DataFrame:
    """Customers, buyers and delivered revenue per customer city (null cities form one group)."""
    buyers = buyer_values(store).select("customer_id", "spend")
    return (
        store.customers.select("customer_id", "city")
        .join(buyers, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("spend").alias("buyers"),
            round_money(F.coalesce(F.sum("spend"), F.lit(0))).alias("revenue"),
        )
    )


def basket_size_distribution(store: Store) -> DataFrame:
    """Delivered orders with lines by number of distinct products, with share and mean total."""
    per_order = (
        delivered_lines(store, ())
        .groupBy("order_id")
        .agg(F.count_distinct("product_id").alias("basket_size"), F.sum("amount").alias("total"))
    )
    sizes = per_order.groupBy(F.col("basket_size").cast("int").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("total")
    )
    all_orders = F.sum("order_count").over(Window.partitionBy())
    return sizes.select(
        "basket_size", "order_count", percent(F.col("order_count"), all_orders).alias("order_pct"),
        mean_money(F.col("total"), F.col("order_count")).alias("avg_order_total"),
    )


def approx_order_value_quantiles(store: Store, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of delivered order totals (rank error about 1/accuracy)."""
    q = _orders_with_lines(store).agg(
        F.percentile_approx("order_total", list(quantiles), accuracy).alias("v")
    )
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("v").alias("order_total")))
    ).select(F.col("quantile").cast("double"), F.col("order_total").cast(MONEY_OUT))


def approx_basket_median_by_quarter(store: Store, accuracy: int = 10_000) -> DataFrame:
    """Per quarter: exact count of delivered orders with lines and their approximate median total."""
    return (
        _orders_with_lines(store)
        .groupBy(quarter_label(F.col("order_date")).alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("order_total", 0.5, accuracy).cast(MONEY_OUT).alias("median_basket"),
        )
    )
