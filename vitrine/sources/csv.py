"""CSV files that round-trip exactly.

Written files are UTF-8 with one header row.  A null is an empty field and
an empty string is a quoted empty field (``""``); embedded quotes are
doubled; leading and trailing spaces are kept; timestamps keep their
microseconds and offset.  Reading uses the declared schema and keeps the
null / empty-string distinction by telling the parser that unquoted empty
fields are the null marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for unquoted empty fields while a file is read; drawn anew for each session, so that no text equals it.
_NULL_MARK = uuid.uuid4().hex

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as CSV, replacing earlier output at ``path``; ``compression`` is "gzip" or any other that Spark knows."""
    (df.write.mode("overwrite").options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""').option("compression", compression)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema.

    A header that names other columns, or the same ones in another order, is an error.
    """
    return (spark.read.schema(schema).options(**_COMMON)
            .option("multiLine", "true").option("mode", "FAILFAST").option("enforceSchema", "false")
            .option("nullValue", _NULL_MARK).option("emptyValue", "")
            .csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV file with a header: every column as text, under its own name.

    Lines with more or fewer fields than the header keep the fields that they have.
    """
    options = _COMMON | {"multiLine": "true", "enforceSchema": "false", "nullValue": _NULL_MARK, "emptyValue": ""}
    names = spark.read.options(**options).csv(path).columns
    return spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).options(**options).csv(path)
