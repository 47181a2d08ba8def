"""Exact money arithmetic and half-away-from-zero rounding.

Money is summed as decimals, never as doubles.  Ratios (averages, shares,
growth rates) are rounded from the exact fraction with integer arithmetic, so
a value that lies exactly on a rounding boundary always rounds away from zero
and no binary floating-point error can push it to the other side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_OUT = "decimal(38,2)"
_INT = "decimal(38,0)"


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Exact amount of an order line: quantity x price paid per unit."""
    return F.col(quantity) * F.col(unit_price) if isinstance(quantity, str) else quantity * unit_price


def round_money(amount: Column) -> Column:
    """Round an exact decimal amount to cents, half away from zero."""
    return F.round(amount, 2).cast(MONEY_OUT)


def _as_cents(value: Column) -> Column:
    # Every input has at most two decimals, so scaling by 100 is exact.
    return (value.cast("decimal(38,2)") * F.lit(100)).cast(_INT)


def _int_div(a: Column, b: Column) -> Column:
    # Floor division of non-negative integral decimals, exact at any size.
    return ((a - a % b) / b).cast(_INT)


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Exact ``numerator / denominator`` rounded to ``places`` decimals.

    Both inputs are integers or decimals with at most two decimals.  The
    result is a decimal with ``places`` decimals, rounded half away from zero,
    and null when the denominator is zero or null.
    """
    n = _as_cents(numerator)
    d = _as_cents(denominator)
    scale = F.lit(10 ** places).cast(_INT)
    q = _int_div(F.lit(2).cast(_INT) * F.abs(n) * scale + F.abs(d), F.lit(2).cast(_INT) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / scale).cast(f"decimal(38,{places})"))


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 x part / whole`` rounded half away from zero, as a double."""
    return round_ratio(part.cast("decimal(38,2)") * F.lit(100), whole, places).cast("double")


def mean_money(total: Column, count: Column) -> Column:
    """Exact mean of money values, rounded to cents half away from zero."""
    return round_ratio(total, count, 2).cast(MONEY_OUT)
