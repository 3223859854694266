"""Streaming join of facts with a lookup whose payloads change over time.

Facts and changes arrive as streams. A fact meets the change of its key that is in force when it
arrives, and is issued again whenever a later change takes effect. Each run reads the changes that
have arrived first, issues what they mean for facts of earlier runs, and then reads the new facts.

Under its ``state`` folder a run keeps a log of the changes, a log of the facts and the checkpoints
of both streams. Every fact is logged with the newest batch of changes known at that time: changes
up to it are issued with the fact, those after it by the run that reads them. So each pair has one
place where it is issued, and a batch that is repeated after a stop finds its rows already there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragline.operators.joins import fits_broadcast
from ragline.sinks.publish import list_dirs, path_exists, publish
from ragline.streaming.io import versioned_batches

# Changed keys by which the log of facts is filtered before it is joined.
FILTER_KEYS = 1_000


def _newest(spark: SparkSession, path: str, prefix: str) -> int:
    """The highest number of the folders ``<prefix><number>`` under ``path``, or -1."""
    return max((int(name[len(prefix) :]) for name in list_dirs(spark, path) if name.startswith(prefix)), default=-1)


def _spans(log: DataFrame, on: str, since: str) -> DataFrame:
    """Changes with ``until``, the moment at which the next one of their key takes effect, or null."""
    later = Window.partitionBy(on).orderBy(F.unix_micros(since)).rangeBetween(1, Window.unboundedFollowing)
    timed = log.where(F.col(on).isNotNull() & F.col(since).isNotNull()).withColumnRenamed("batch_id", "change_batch")
    return timed.withColumn("until", F.min(since).over(later))


def _issue(facts: DataFrame, spans: DataFrame, which: Column, on: str, at: str, since: str) -> DataFrame:
    """Facts with each change that is in force at their time or takes effect later, where ``which`` holds."""
    due = F.col(at).isNotNull() & (F.col("until").isNull() | (F.col(at) < F.col("until")))
    pairs = facts.drop("batch_id").join(F.broadcast(spans) if fits_broadcast(spans) else spans, on)
    return pairs.where(due & which).withColumn("issued_at", F.greatest(at, since)).drop("until", "known", "change_batch")


def follow_lookup(
    facts: DataFrame,
    changes: DataFrame,
    sink: str,
    state: str,
    on: str = "key",
    at: str = "arrived_at",
    since: str = "since",
) -> DataFrame:
    """Append to ``sink`` what newly arrived facts and changes give, and return all of its rows.

    ``facts`` and ``changes`` are streams that share only the column ``on``. A row of the sink has
    their columns and ``issued_at``, the later of both times. A change holds from ``since``, that
    moment included, until a later one of its key; changes that start together all hold. Rows
    without a key or a time give nothing, and repeated rows each count.

    Neither the order of files nor the size of batches alters the rows. Changes are expected before
    the facts that arrive under them: one that is read in a later run than such facts is issued for
    them too, but the row that it replaces stays. The row with the latest ``since`` is always right.
    """
    log, seen = f"{state}/changes", f"{state}/facts"
    spark = facts.sparkSession
    versioned_batches(changes, log, f"{state}/changes.checkpoint", mode="append").awaitTermination()
    known, done = _newest(spark, log, "batch_id="), _newest(spark, sink, "part=changes-")

    if done < known and path_exists(spark, seen):
        new = _spans(spark.read.parquet(log), on, since).where(F.col("change_batch") > done)
        earlier = spark.read.parquet(seen)
        keys = [r[0] for r in new.select(on).distinct().limit(FILTER_KEYS + 1).collect()]
        if len(keys) <= FILTER_KEYS:
            # The log is sorted by key, so files are read only where they hold changed ones.
            earlier = earlier.where(F.col(on).isin(keys))
        again = _issue(earlier, new, F.col("change_batch") > F.col("known"), on, at, since)
        publish(spark, f"{sink}/part=changes-{known}", lambda staging: again.write.parquet(staging))

    def issue(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored, part = f"{seen}/batch_id={batch_id}", f"{sink}/part=facts-{batch_id}"
        if not path_exists(session, stored):
            rows = batch.where(F.col(on).isNotNull()).withColumn("known", F.lit(known)).sortWithinPartitions(on)
            publish(session, stored, lambda staging: rows.write.parquet(staging))
        if not path_exists(session, part):
            spans = _spans(session.read.parquet(log), on, since)
            first = _issue(session.read.parquet(stored), spans, F.col("change_batch") <= F.col("known"), on, at, since)
            publish(session, part, lambda staging: first.write.parquet(staging))

    query = facts.writeStream.option("checkpointLocation", f"{state}/facts.checkpoint").foreachBatch(issue)
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(sink).drop("part")
