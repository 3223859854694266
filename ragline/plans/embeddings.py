"""Clustering of a vector table (``embeddings``: ``vec_id, embedding array<float>, label``).

The vectors are clustered as doubles, seeded by the rows whose id is below
``seed_ids_below`` (their id becomes the cluster id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.operators import clustering as K
from ragline.session import fresh_dir, table

FIXED_UPDATES = 14
MAX_ROUNDS = 15


def vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """``vec_id, features array<double>, label``."""
    return table(spark, base_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("features"), "label"
    )


def seeds(points: DataFrame, seed_ids_below: int = 10) -> K.Centroids:
    """The vectors with ``vec_id < seed_ids_below`` as centroids numbered by their id."""
    rows = points.where(F.col("vec_id") < seed_ids_below).select(
        F.col("vec_id").cast("int").alias("cluster_id"), F.col("features").alias("centroid")
    )
    return K.collect_centroids(rows)


def embedding_kmeans_fixed_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's cluster after exactly 14 updates from the first ten vectors."""
    points = vectors(spark, base_dir)
    labels, _ = K.kmeans_fixed(points, seeds(points), FIXED_UPDATES, labels_to=fresh_dir(spark, "labels"))
    return labels.select("vec_id", "cluster_id")


def embedding_kmeans_converge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's cluster in the round the run settles (at most 15 rounds)."""
    points = vectors(spark, base_dir)
    labels, run = K.kmeans_converge(points, seeds(points), MAX_ROUNDS, labels_to=fresh_dir(spark, "labels"))
    return labels.select("vec_id", "cluster_id", F.lit(run.stop_round).cast("int").alias("rounds"))


def embedding_label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors counted by their label (null included) and their fixed-round cluster."""
    points = vectors(spark, base_dir)
    labels, _ = K.kmeans_fixed(points, seeds(points), FIXED_UPDATES, labels_to=fresh_dir(spark, "labels"))
    return labels.groupBy("label", "cluster_id").agg(F.count(F.lit(1)).alias("rows"))
