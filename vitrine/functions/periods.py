"""Calendar labels used to bucket orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(day: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column) -> Column:
    """Calendar quarter of a date labelled like '2024-T3'."""
    return F.concat(F.year(day).cast("string"), F.lit("-T"), F.quarter(day).cast("string"))


def month_index(day: Column) -> Column:
    """year x 12 + month, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def customer_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """Display name of a customer: first name, a space, last name."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)
