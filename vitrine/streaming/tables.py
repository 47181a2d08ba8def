"""Tables that streams write: landed rows, one partition for each micro-batch, and published results.

After a stop, Spark may run the last micro-batch again.  A batch therefore reads
only what earlier batches wrote and replaces its own output, so running it twice
gives the same tables as running it once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.periods import month_label


def _file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as that system names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def land_rows(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Store the rows of a micro-batch as they are."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def land_new_rows(batch: DataFrame, folder: str, batch_id: int, day: str) -> None:
    """Store each distinct row of a micro-batch that no earlier batch stored.

    Equal rows have the same ``day``, so only stored rows of the months that
    the batch holds are read, however long the history is.
    """
    rows = batch.distinct().withColumn("month", F.coalesce(month_label(F.col(day)), F.lit("none")))
    months = [r["month"] for r in rows.select("month").distinct().collect()]  # as many as the calendar has
    stored = landed_rows(batch.sparkSession, folder, batch.schema, batch_id, F.col("month").isin(months))
    same = reduce(Column.__and__, (F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in batch.columns))
    new = rows.alias("new").join(stored.alias("stored"), same, "left_anti")
    new.write.mode("overwrite").partitionBy("month").parquet(f"{folder}/batch_id={batch_id}")


def landed_rows(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None,
                where: Column | None = None) -> DataFrame:
    """Landed rows of all batches, or of those before a given one; ``where`` may name batch_id and month."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    placed = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("month", T.StringType())])
    rows = spark.read.schema(placed).parquet(folder)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    if where is not None:
        rows = rows.where(where)
    return rows.select(*schema.fieldNames())


class PublishedTable:
    """A result that a stream replaces as a whole with each micro-batch.

    Each batch writes ``version=<batch>``; readers take the newest complete
    version, so they never see half a table.  Versions that this object wrote
    are deleted once two newer ones exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.written = spark, folder, []

    def _versions(self) -> list[int]:
        fs, path = _file_system(self.spark, f"{self.folder}/version=*/_SUCCESS")
        return [int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(path) or ()]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest before a batch; None where there is none."""
        versions = [v for v in self._versions() if before is None or v < before]
        return self.spark.read.parquet(f"{self.folder}/version={max(versions)}") if versions else None

    def publish(self, table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.folder}/version={batch_id}")
        self.written.append(batch_id)
        while len(self.written) > 2:
            fs, path = _file_system(self.spark, f"{self.folder}/version={self.written.pop(0)}")
            fs.delete(path, True)
