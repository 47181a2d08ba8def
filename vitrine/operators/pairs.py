"""Products bought together: pairs of order lines within an order.

Lines are first reduced to one row per (order, product) with the number of
lines, so a product repeated on an order is carried as a weight instead of as
extra rows.  Pairs come from a self-join on the order id with
``product_a < product_b``: Spark streams the join, and adaptive execution
splits an order whose partition is far larger than the others.  Product
attributes (names) are joined only after the pairs are aggregated per product
pair, so a product present on a tenth of all lines never meets the product
table line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_products(lines: DataFrame) -> DataFrame:
    """(order_id, product_id, lines) from order lines."""
    return lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def product_id_pairs(per_order: DataFrame, weight: str | None = "lines") -> DataFrame:
    """Per order, every pair of different products, smaller id first.

    Returns order_id, product_a_id, product_b_id and ``weight`` = the number of
    line pairs (product of the two line counts), or 1 when ``weight`` is None.
    """
    a = per_order.select("order_id", F.col("product_id").alias("product_a_id"),
                         (F.col(weight) if weight else F.lit(1)).alias("wa"))
    b = per_order.select("order_id", F.col("product_id").alias("product_b_id"),
                         (F.col(weight) if weight else F.lit(1)).alias("wb"))
    return a.join(b, "order_id").filter(F.col("product_a_id") < F.col("product_b_id")).select(
        "order_id", "product_a_id", "product_b_id", (F.col("wa") * F.col("wb")).cast("long").alias("weight"))


def line_pair_counts(lines: DataFrame) -> DataFrame:
    """(product_a_id, product_b_id, pair_count): pairs of lines counted over all orders."""
    return product_id_pairs(order_products(lines)).groupBy("product_a_id", "product_b_id").agg(
        F.sum("weight").alias("pair_count"))


def name_pair_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(product_a, product_b, pair_count) by product name; unknown products drop out."""
    names_a = products.select(F.col("product_id").alias("product_a_id"), F.col("product_name").alias("product_a"))
    names_b = products.select(F.col("product_id").alias("product_b_id"), F.col("product_name").alias("product_b"))
    return (
        line_pair_counts(lines).join(names_a, "product_a_id").join(names_b, "product_b_id")
        .groupBy("product_a", "product_b").agg(F.sum("pair_count").cast("bigint").alias("pair_count"))
    )
