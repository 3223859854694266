"""Where jobs keep their intermediate and output folders.

All scratch space lives under the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage. Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under :func:`work_dir` for one run of ``name``."""
    return f"{work_dir(spark)}/ragline/{name}-{uuid.uuid4().hex}"


def table(spark: SparkSession, base_dir: str, name: str):
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def with_places(stored: DataFrame, name: str = "place") -> DataFrame:
    """A table read from files, with the number of each row in the order in which it was written.

    Spark names files in the order of the partitions they hold, but reads them in another.
    """
    at = stored.select("*", F.col("_metadata.file_name").alias("file_"), F.col("_metadata.row_index").alias("row_"))
    # One row per file. Names grow longer when their numbers do.
    before = Window.orderBy(F.length("file_"), "file_").rowsBetween(Window.unboundedPreceding, -1)
    files = at.groupBy("file_").count().select("file_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before_"))
    return at.join(F.broadcast(files), "file_").select(*stored.columns, (F.col("before_") + F.col("row_")).alias(name))
