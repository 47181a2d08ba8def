"""Product analyses: rankings, ABC classes, refunds, pairs and frequent sets.

Line-level work is aggregated per product id before any join with the
catalogue, so a product found on a large share of lines (gift wrap) reaches
the join as one row.  Rankings across the whole catalogue use the ranged
numbering of :mod:`vitrine.operators.ranking`; per-category top-k uses a rank
filter, which Spark trims inside each map task before shuffling.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_OUT, percent, round_money
from vitrine.functions.status import CANCELLED, REFUNDED
from vitrine.operators.dealing import deal_out, parts_for
from vitrine.operators.pairs import name_pair_counts, order_products, product_id_pairs
from vitrine.operators.ranking import number_rows
from vitrine.plans.facts import delivered_lines
from vitrine.sources.store import Store


def _per_product(store: Store) -> DataFrame:
    return delivered_lines(store, ()).groupBy("product_id").agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("units"))


def top_products_by_category(store: Store, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue product names per category, ties kept."""
    per = (
        _per_product(store)
        .join(store.products.select("product_id", "product_name", "category_id"), "product_id")
        .join(store.categories, "category_id")
        .groupBy("category_name", "product_name")
        .agg(round_money(F.sum("amount")).alias("revenue"))
    )
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc())
    return per.withColumn("category_rank", F.rank().over(w)).filter(F.col("category_rank") <= n).select(
        "category_name", "product_name", "revenue", F.col("category_rank").cast("int"))


def _name_revenue(store: Store) -> DataFrame:
    return (
        _per_product(store)
        .join(store.products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(round_money(F.sum("amount")).alias("revenue"))
    )


def product_abc(store: Store, cuts: tuple[int, int] = (80, 95), ranges: int | None = None) -> DataFrame:
    """ABC classes of sold product names by cumulative share of delivered revenue.

    Names with equal revenue share one cumulative value (a RANGE frame).  The
    cumulative sums run over distinct revenue values, numbered in ranges.
    """
    names = _name_revenue(store).checkpoint()
    values = names.groupBy("revenue").agg(F.sum("revenue").alias("tied"))
    numbered, _ = number_rows(values, [("revenue", False)], sums=["tied"], ranges=ranges)
    total = names.agg(F.sum("revenue")).scalar()
    cum = F.col("cum_tied")
    a, b = cuts
    abc = F.when(cum * 100 <= total * a, "A").when(cum * 100 <= total * b, "B").otherwise("C")
    return names.join(numbered.select("revenue", "cum_tied"), "revenue").select(
        "product_name", "revenue", percent(cum, total).alias("cumulative_pct"), abc.alias("abc_class"))


def abc_class_summary(abc: DataFrame) -> DataFrame:
    """Product-name count, revenue and revenue share per ABC class."""
    agg = abc.groupBy("abc_class").agg(F.count(F.lit(1)).alias("product_count"), F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select("abc_class", "product_count", F.col("revenue").cast(MONEY_OUT).alias("revenue"),
                      percent(F.col("revenue"), total).alias("revenue_pct"))


def product_revenue_ranking(store: Store, ranges: int | None = None) -> DataFrame:
    """Every sold product id ranked by delivered revenue across the catalogue."""
    per = _per_product(store).join(store.products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", F.col("units").cast("bigint").alias("units"),
        "amount", round_money(F.col("amount")).alias("revenue")).checkpoint()
    values = per.groupBy("revenue").agg(F.count(F.lit(1)).alias("k"))
    numbered, _ = number_rows(values, [("revenue", False)], sums=["k"], ranges=ranges)
    ranks = numbered.select("revenue", (F.col("cum_k") - F.col("k") + 1).cast("int").alias("revenue_rank"))
    total = per.agg(F.sum("amount")).scalar()
    return per.join(ranks, "revenue").select(
        "product_id", "product_name", "units", "revenue", "revenue_rank",
        percent(F.col("amount"), total, 2).alias("revenue_pct"))


def products_never_sold(store: Store) -> DataFrame:
    """Catalogue products with no line on a delivered order, judged by id."""
    # One row per product and task is shuffled, however many lines a product has.
    sold = delivered_lines(store, ()).select("product_id").distinct()
    return store.products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category_id", "unit_price")


def product_refund_rates(store: Store) -> DataFrame:
    """Lines on delivered, cancelled and refunded orders per product, with the refund rate."""
    orders = store.orders.filter(F.col("status").isin(store.delivered_status, CANCELLED, REFUNDED)).select("order_id", "status")
    lines = store.items.select("order_id", "product_id").join(orders, "order_id")
    agg = lines.groupBy("product_id").agg(
        F.count_if(F.col("status") == store.delivered_status).alias("delivered_lines"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_lines"),
        F.count_if(F.col("status") == REFUNDED).alias("refunded_lines"),
    )
    return agg.select("product_id", "delivered_lines", "cancelled_lines", "refunded_lines",
                      percent(F.col("refunded_lines"), F.col("delivered_lines") + F.col("refunded_lines"))
                      .alias("refund_rate_pct"))


def approx_heavy_products(store: Store, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counting per product id is one partially aggregated shuffle whose size is
    the number of products, not lines, so the counts are exact.
    """
    counts = store.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = store.items.agg(F.count(F.lit(1))).scalar()
    ratio = Fraction(str(share))
    num, den = ratio.numerator, ratio.denominator
    return counts.filter(F.col("est_lines") * F.lit(den) >= total * F.lit(num)).select(
        "product_id", F.col("est_lines").cast("bigint"))


# -------------------------------------------------------------------------- pairs

def _known_lines(store: Store) -> DataFrame:
    return store.items.select("order_id", "product_id")


def product_pairs_all(store: Store, min_count: int = 3) -> DataFrame:
    """Product-name pairs found on lines of the same order at least ``min_count`` times."""
    return name_pair_counts(_known_lines(store), store.products).filter(F.col("pair_count") >= min_count)


def product_pairs(store: Store, min_count: int = 3, limit: int | None = 15) -> DataFrame:
    """The name pairs most often found on lines of the same order, any status."""
    out = product_pairs_all(store, min_count).orderBy(F.col("pair_count").desc(), "product_a", "product_b")
    return out if limit is None else out.limit(limit)


def frequently_bought_with(store: Store, top: int = 5) -> DataFrame:
    """For each product name, the ``top`` names most often on lines of the same orders."""
    pairs = name_pair_counts(_known_lines(store), store.products).filter(F.col("product_a") != F.col("product_b"))
    both = pairs.select(F.col("product_a").alias("anchor"), F.col("product_b").alias("partner"), "pair_count").unionByName(
        pairs.select(F.col("product_b").alias("anchor"), F.col("product_a").alias("partner"), "pair_count"))
    agg = both.groupBy("anchor", "partner").agg(F.sum("pair_count").cast("bigint").alias("pair_count"))
    w = Window.partitionBy("anchor").orderBy(F.col("pair_count").desc(), F.col("partner"))
    return agg.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= top).select(
        "anchor", "partner", "pair_count", F.col("position").cast("int"))


def _delivered_baskets(store: Store) -> DataFrame:
    """(order_id, product_id) of delivered orders with lines, one row per distinct product."""
    return order_products(delivered_lines(store, ())).select("order_id", "product_id")


def product_pairs_by_order(store: Store, min_orders: int = 3) -> DataFrame:
    """Pairs of product ids bought together, counted by distinct delivered orders."""
    pairs = product_id_pairs(_delivered_baskets(store).withColumn("lines", F.lit(1)), None).select("product_a_id", "product_b_id")
    # Most pairs occur once or twice, so each task would otherwise hold nearly all pairs of its orders.
    dealt = deal_out(pairs, "product_a_id", "product_b_id", parts=store.parts or parts_for(store.items))
    return dealt.groupBy("product_a_id", "product_b_id").agg(F.count(F.lit(1)).alias("order_count")).filter(
        F.col("order_count") >= min_orders)


def _frequent(store: Store, min_support: float):
    baskets = _delivered_baskets(store)
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    ratio = Fraction(str(min_support))

    def frequent(c: Column) -> Column:
        # support >= min_support x N, compared exactly on integers.
        return c * F.lit(ratio.denominator) >= n_baskets * F.lit(ratio.numerator)

    threshold = frequent
    singles = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support")).filter(
        frequent(F.col("support")))
    # Apriori: a frequent pair only holds frequent products, so baskets are cut to those first.
    # With b products in a mean basket there are at most b / min_support frequent ones, so they fit a broadcast.
    kept = baskets.join(F.broadcast(singles.select("product_id")), "product_id", "left_semi")
    pairs = product_id_pairs(kept.withColumn("lines", F.lit(1)), None)
    pair_support = pairs.groupBy("product_a_id", "product_b_id").agg(F.count(F.lit(1)).alias("support")).filter(
        frequent(F.col("support")))
    return baskets, kept, n_baskets, threshold, singles, pairs, pair_support


def frequent_product_sets(store: Store, min_support: float = 0.001) -> DataFrame:
    """Sets of one to three products found together in at least ``min_support`` of baskets."""
    baskets, kept, n, threshold, singles, pairs, pair_support = _frequent(store, min_support)
    # Triples extend a frequent pair of the basket by a larger product id; the
    # two other sub-pairs must be frequent too.
    basket_pairs = pairs.join(pair_support.select("product_a_id", "product_b_id"), ["product_a_id", "product_b_id"],
                              "left_semi")
    third = kept.select("order_id", F.col("product_id").alias("product_c_id"))
    triples = basket_pairs.join(third, "order_id").filter(F.col("product_c_id") > F.col("product_b_id"))
    ac = pair_support.select(F.col("product_a_id"), F.col("product_b_id").alias("product_c_id"))
    bc = pair_support.select(F.col("product_a_id").alias("product_b_id"), F.col("product_b_id").alias("product_c_id"))
    triples = triples.join(ac, ["product_a_id", "product_c_id"], "left_semi").join(
        bc, ["product_b_id", "product_c_id"], "left_semi")
    triple_support = triples.groupBy("product_a_id", "product_b_id", "product_c_id").agg(
        F.count(F.lit(1)).alias("support")).filter(threshold(F.col("support")))

    def out(items: Column, size: int, df: DataFrame) -> DataFrame:
        return df.select(items.alias("items"), F.lit(size).cast("int").alias("size"),
                         F.col("support").cast("bigint").alias("support"),
                         ((F.col("support") * 100).cast("double") / n.cast("double")).alias("support_pct"))

    return (
        out(F.array(F.col("product_id")), 1, singles)
        .unionByName(out(F.array("product_a_id", "product_b_id"), 2, pair_support))
        .unionByName(out(F.array("product_a_id", "product_b_id", "product_c_id"), 3, triple_support))
    )


def association_rules(store: Store, min_support: float = 0.001, min_confidence: float = 0.05) -> DataFrame:
    """Single-product rules X then Y with support, confidence and lift."""
    _, _, n, _, singles, _, pair_support = _frequent(store, min_support)
    both = pair_support.select(F.col("product_a_id").alias("antecedent"), F.col("product_b_id").alias("consequent"),
                               "support").unionByName(
        pair_support.select(F.col("product_b_id").alias("antecedent"), F.col("product_a_id").alias("consequent"),
                            "support"))
    sa = singles.select(F.col("product_id").alias("antecedent"), F.col("support").alias("sa"))
    sc = singles.select(F.col("product_id").alias("consequent"), F.col("support").alias("sc"))
    rules = both.join(sa, "antecedent").join(sc, "consequent")
    confidence = F.col("support").cast("double") / F.col("sa").cast("double")
    lift = F.col("confidence") / (F.col("sc").cast("double") / n.cast("double"))
    conf = Fraction(str(min_confidence))
    confident = F.col("support") * F.lit(conf.denominator) >= F.col("sa") * F.lit(conf.numerator)
    return rules.filter(confident).withColumn("confidence", confidence).select(
        "antecedent", "consequent", F.col("support").cast("bigint"), "confidence", lift.alias("lift"))
