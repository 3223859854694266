"""Keeping a table keyed by file line up to date as deliveries and lookups change.

Upsert: each delivery batch is published once into a log under the table's
folder (``batch=<id>``); the table is the newest row per key over the log,
newest meaning the greatest ``(arrived_at, rec_id)``. Merging is therefore
idempotent (a rerun batch finds itself published and changes nothing) and
order-free, costs only the batch's own rows, and the read is one partially
aggregated ``max_by`` per key, so a key redelivered many times never gathers
in one task. :func:`merge_batches` merges many batches with one write, and
:func:`compact` folds the log into a single base snapshot.

Refresh: when the lookup changes, only keys whose last payload changed can
change a row; those keys (at most one row per vocabulary word) are broadcast
and the facts probed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.operators.joins import last_per_key
import uuid

from ragline.sinks.publish import list_dirs, list_files, move, path_exists, publish, remove_own


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: str) -> bool:
    """Publish ``batch`` into the table at ``target`` as batch ``batch_id``.

    Returns False, changing nothing, when that batch was already merged.
    """
    path = f"{target}/batch={batch_id}"
    if path_exists(spark, path):
        return False
    publish(spark, path, lambda staging: batch.write.parquet(staging))
    return True


def merge_batches(spark: SparkSession, target: str, rows: DataFrame, batch: str, row_id: str = "rec_id") -> list[str]:
    """Merge many batches at once: ``rows`` holds a ``batch`` column naming each row's batch.

    Rows whose ``row_id`` the table already holds are left out, so a rerun changes
    nothing and rows that arrive late for a merged batch are added to it. One write,
    partitioned by batch, goes into a staging folder of this run; its files are then
    moved into the table. Returns the batches that got rows. If a file cannot be
    moved, the run fails and the staging folder keeps what was not moved.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    staging = f"{parent}/_{name}.batches-{uuid.uuid4().hex}"
    if path_exists(spark, target) and list_dirs(spark, target):
        rows = rows.join(spark.read.parquet(target).select(row_id), row_id, "left_anti")
    rows.withColumnRenamed(batch, "batch").write.partitionBy("batch").parquet(staging)
    folders = [f for f in sorted(list_dirs(spark, staging)) if f.startswith("batch=")]
    for folder in folders:
        _make_dir(spark, f"{target}/{folder}")
        for file in list_files(spark, f"{staging}/{folder}"):
            if not move(spark, f"{staging}/{folder}/{file}", f"{target}/{folder}/{file}"):
                raise OSError(f"could not move {staging}/{folder}/{file} into {target}")
    remove_own(spark, staging)
    return [f.removeprefix("batch=") for f in folders]


def _make_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath))


def merged_table(
    spark: SparkSession,
    target: str,
    keys: Sequence[str] = ("file_path", "line_no"),
    order: Sequence[str] = ("arrived_at", "rec_id"),
) -> DataFrame:
    """The current table: for every key, the row with the greatest ``order``."""
    log = spark.read.parquet(target)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(
    spark: SparkSession,
    target: str,
    into: str,
    keys: Sequence[str] = ("file_path", "line_no"),
    order: Sequence[str] = ("arrived_at", "rec_id"),
) -> str:
    """Write the current table at ``target`` as one base batch of a new table at ``into``."""
    merge_batch(spark, into, merged_table(spark, target, keys, order), "base")
    return into


def payload_changes(
    keyed_facts: DataFrame,
    old_lookup: DataFrame,
    new_lookup: DataFrame,
    vocabulary: Sequence[str],
    key: str = "key",
) -> DataFrame:
    """Fact rows whose last-per-key payload differs between two lookups (null counts as a value).

    Both lookups are ``ord, key, payload`` frames. Returns the fact columns
    with ``old_payload`` and ``new_payload``.
    """
    words = list(vocabulary)
    old = last_per_key(old_lookup.where(F.col("key").isin(words))).select("key", F.col("payload").alias("old_payload"))
    new = last_per_key(new_lookup.where(F.col("key").isin(words))).select("key", F.col("payload").alias("new_payload"))
    changed = old.join(new, "key", "full").where(~F.col("old_payload").eqNullSafe(F.col("new_payload")))
    changed = changed.withColumnRenamed("key", key)
    return keyed_facts.join(F.broadcast(changed), key)


def apply_changes(enriched: DataFrame, changes: DataFrame, row_id: str = "rec_id") -> DataFrame:
    """The enriched rows after a lookup change: changed rows get their new payload or leave.

    ``enriched`` holds ``payload``; ``changes`` holds the same columns plus
    ``old_payload`` and ``new_payload``. Rows that gain a payload are added.
    """
    kept = enriched.join(changes.select(row_id), row_id, "left_anti")
    gained = changes.where(F.col("new_payload").isNotNull()).withColumn("payload", F.col("new_payload"))
    return kept.unionByName(gained.select(*enriched.columns))


def merge_payload_changes(spark: SparkSession, target: str, changes: DataFrame, version: int) -> DataFrame:
    """Merge the rows of :func:`payload_changes` into the stored enrichment at ``target``; returns the current table.

    The table is a log of ``rec_id, line, key, payload, version``, where the highest version of a row
    counts. Only the changed rows are written, and a row that lost its payload leaves the table.
    """
    rows = changes.select("rec_id", "line", "key", F.col("new_payload").alias("payload"), F.lit(version).alias("version"))
    merge_batch(spark, target, rows, f"refresh-{version}")
    return merged_table(spark, target, keys=["rec_id"], order=["version"]).where("payload is not null").drop("version")
