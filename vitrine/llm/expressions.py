"""Column expressions over whole texts that the other modules share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which parts the words of running text.
SPACES = " \t\n\x0b\f\r"


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` begins with it."""
    while any(c.lower().startswith(name) for c in df.columns):
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def spaced_words(text: Column) -> Column:
    """The words between ASCII white space, in order; null has none."""
    trimmed = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def plain_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; null has none.

    Every other ASCII character first becomes a space, so that one split finds the words.
    """
    letters = F.btrim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    split = lambda x: F.when(x == "", F.array().cast("array<string>")).otherwise(F.split(x, " "))
    return let(letters, lambda x: let(ascii_lower(x), split))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, upper, upper.lower())).otherwise(F.lower(text))
