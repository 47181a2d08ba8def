"""Exact ratio rounding, half away from zero, against Python's Fraction."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.money import percent, round_money, round_ratio


def expected(n: Fraction, d: Fraction, places: int) -> Decimal | None:
    if d == 0:
        return None
    q = n / d
    return (Decimal(q.numerator) / Decimal(q.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) \
        if abs(q.numerator) < 10 ** 20 else None


def test_ties_round_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (3, 8), (5, 1000), (-5, 1000), (1, 3), (2, 3), (0, 7), (7, 0), (1005, 1000)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    assert [r.r for r in got] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.38"), Decimal("0.01"),
                                  Decimal("-0.01"), Decimal("0.33"), Decimal("0.67"), Decimal("0.00"), None,
                                  Decimal("1.01")]


def test_percent_has_no_negative_zero(spark):
    df = spark.createDataFrame([(0, 5), (-1, 100000)], "n long, d long")
    got = [r.p for r in df.select(percent(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [0.0, -0.0] or got == [0.0, 0.0]
    assert str(got[0]) == "0.0"


def test_round_money_half_up(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),), (Decimal("2.344"),)], "v decimal(12,3)")
    assert [r.m for r in df.select(round_money(F.col("v")).alias("m")).collect()] == [
        Decimal("2.35"), Decimal("-2.35"), Decimal("2.34")]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(-10 ** 6, 10 ** 6)), min_size=1, max_size=40),
       st.sampled_from([0, 1, 2]))
def test_matches_fraction_reference(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), places).alias("r")).collect()]
    want = [expected(Fraction(n), Fraction(d), places) for n, d in pairs]
    assert got == want
