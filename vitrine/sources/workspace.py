"""Where jobs put the files they write when the caller gives no folder.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage, in a fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write files")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/vitrine/{job}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` now and return it as stored, for plans that read it several times.

    Like ``checkpoint``, but as compressed columns, which suits large tables: each reader takes the columns it needs.
    """
    path = f"{run_folder(df.sparkSession, job)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
