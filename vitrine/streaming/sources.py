"""Opening a stored table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.raw import table_path
from vitrine.sources.schemas import SCHEMAS


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``<root>/<table>.parquet`` with the declared schema.

    A table stored as one file is picked out of its folder by name; a table
    stored as a folder of part files streams those files in arrival order.
    """
    path = table_path(root, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
