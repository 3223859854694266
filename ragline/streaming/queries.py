"""Continuous versions of the enrichment and clustering queries.

Each function turns a streaming DataFrame of raw lines into a streaming
DataFrame of results; the static side (lookup or seeds) is small and rides
along as a broadcast or as literals, so the stream itself is never shuffled
except by the running aggregations, whose state is one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.functions.text import split_fields
from ragline.operators import clustering as K
from ragline.operators.joins import last_per_key
from ragline.operators.keys import GENDER_WORDS, extract_key
from ragline.sources.lines import point_problem


def enrich(stream: DataFrame, lookup: DataFrame, vocabulary=GENDER_WORDS) -> DataFrame:
    """Keyed fact lines of the stream joined with the last payload of their key.

    ``lookup`` is a static ``ord, key, payload`` frame; it is reduced to the
    vocabulary's keys, one row each, and broadcast to every micro-batch.
    """
    keyed = extract_key(stream.withColumn("fields", split_fields("line")), vocabulary).drop("fields")
    last = last_per_key(lookup.where(F.col("key").isin(list(vocabulary)))).drop("ord")
    return keyed.where(F.col("key").isNotNull()).join(F.broadcast(last), "key")


def key_counts_by_hour(stream: DataFrame, vocabulary=GENDER_WORDS) -> DataFrame:
    """Running count of fact rows per (arrival hour, key), null key included.

    No watermark: late rows are never dropped. The state is one row per hour
    and key, which the fixed vocabulary keeps small.
    """
    keyed = extract_key(stream.withColumn("fields", split_fields("line")), vocabulary)
    # Counted in seconds, so that hours are those of UTC in every session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("arrived_at").cast("timestamp")) / 3600) * 3600)
    return keyed.groupBy(hour.alias("hour_start"), "key").agg(
        F.count(F.lit(1)).alias("rows")
    )


def split_points(stream: DataFrame, dims: int, dtype: str = "double") -> tuple[DataFrame, DataFrame]:
    """Split a stream of point lines into well-formed points and quarantined lines with a reason."""
    checked = stream.withColumn("problem", point_problem("line", dtype, labelled=True, dims=dims))
    bad = checked.where(F.col("problem").isNotNull())
    tokens = split_fields("line", " ")
    # A later filter on the coordinates may be tried on lines with a problem too.
    coordinates = F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))).try_cast(f"array<{dtype}>")
    good = checked.where(F.col("problem").isNull()).withColumn("features", coordinates)
    return good, bad


def assign_stream(points: DataFrame, seeds: K.Centroids) -> DataFrame:
    """Label a stream of points with their nearest seed (no shuffle)."""
    return K.assign_nearest(points, seeds, validate=False)


def cluster_stats(assigned: DataFrame, dims: int) -> DataFrame:
    """Running member count and element-wise coordinate sums per cluster."""
    sums = [F.sum(F.col("features")[i]).alias(f"_s{i}") for i in range(dims)]
    return assigned.groupBy("cluster_id").agg(*sums, F.count(F.lit(1)).alias("n")).select(
        "cluster_id", F.array(*[F.col(f"_s{i}") for i in range(dims)]).alias("sums"), "n"
    )
