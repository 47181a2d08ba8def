"""One spelling for text values that differ only by case, surrounding spaces or accent form."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.status import CANONICAL_STATUSES
from vitrine.plans.quality import folded_text_udf
from vitrine.sources.store import Store

# Table, its field in the store, and the column whose spellings are settled, each on its own.
STANDARDISED = (
    ("products", "products", "product_name"),
    ("customers", "customers", "city"),
    ("customers", "customers", "acquisition_channel"),
    ("shop_orders", "orders", "status"),
)


def trimmed_text_udf():
    """Pandas UDF: text after NFC normalisation and trimming (built for shipping by value)."""

    @F.pandas_udf(T.StringType())
    def trimmed(raw: pd.Series) -> pd.Series:
        import unicodedata as ud

        return raw.map(lambda v: None if v is None or pd.isna(v) else ud.normalize("NFC", v).strip())

    return trimmed


def replacements(df: DataFrame, column: str, fixed: tuple[str, ...] = ()) -> DataFrame:
    """(old_value, new_value, row_count) for each value of a column that isn't its group's standard spelling.

    Values that are equal once trimmed and case-folded form a group, whose
    standard is the trimmed spelling that most rows hold, ties going to the
    smallest; a spelling in ``fixed`` is always its group's standard. Values are
    counted first, so Python sees each distinct value once.
    """
    trimmed, folded = trimmed_text_udf(), folded_text_udf()
    values = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("row_count"))
    values = values.select("old_value", "row_count", trimmed("old_value").alias("trimmed"), folded("old_value").alias("folded"))
    spellings = values.groupBy("folded", "trimmed").agg(F.sum("row_count").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("n"), F.col("trimmed")))
    given = [F.when(F.col("folded") == spelling.casefold(), F.lit(spelling)) for spelling in fixed]
    standards = spellings.groupBy("folded").agg(most.alias("most")).select("folded", F.coalesce(*given, "most.trimmed").alias("new_value"))
    return values.join(standards, "folded").filter(F.col("old_value") != F.col("new_value")).select("old_value", "new_value", "row_count")


def standardise_store(store: Store) -> tuple[Store, DataFrame]:
    """A store in which each value has one spelling, and the list of replacements.

    The list has table_name, column_name, old_value, new_value and row_count.
    Nulls stay null, letters with and without an accent stay different, and
    standardising the result again changes nothing.
    """
    listed = []
    for table, field, column in STANDARDISED:
        rows = getattr(store, field)
        # The written store and the list read the same replacements.
        changes = replacements(rows, column, CANONICAL_STATUSES if column == "status" else ()).checkpoint()
        renamed = rows.join(changes.select(F.col("old_value").alias(column), "new_value"), column, "left")
        renamed = renamed.withColumn(column, F.coalesce("new_value", column)).select(*rows.columns)
        store = replace(store, **{field: renamed})
        listed.append(changes.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "old_value", "new_value", "row_count"))
    return store, reduce(DataFrame.unionByName, listed)
