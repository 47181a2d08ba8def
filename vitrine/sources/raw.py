"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.csv import read_csv
from vitrine.sources.schemas import SCHEMAS, TABLES


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of one table under a store folder: ``<root>/<table>.<fmt>``."""
    return f"{root.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table, projected onto its declared schema.

    Parquet keeps its own physical types, so columns are selected by name and
    cast to the declared type, and so do other formats that name their columns;
    CSV is parsed with the declared schema.
    """
    schema = SCHEMAS[table]
    path = table_path(root, table, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    df = spark.read.format(fmt).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                    tables: tuple[str, ...] = TABLES) -> dict[str, DataFrame]:
    """All raw tables of a store folder, by name."""
    return {t: read_table(spark, root, t, fmt) for t in tables}
