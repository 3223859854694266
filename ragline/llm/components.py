"""Connected components of links between rows, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.session import fresh_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def spanning_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b, the smallest node that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for links with columns ``a`` and ``b``.

    Rounds of two steps turn every component into a star around its smallest node: first
    each node hands its larger neighbours to its smallest one, then its smaller ones. A
    round is a minimum per node and a join; the number of rounds grows with the logarithm
    of the longest chain. Nodes without links, self-links and nulls give no rows.
    """
    pairs = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return pairs
        seen = state
        both = pairs.select("node", "root").union(pairs.select(F.col("root"), F.col("node"))).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        up = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(least, "u").where("v > low").select(F.col("v").alias("node"), F.col("low").alias("root"))
        pairs = stored(down.union(least.select("u", "low")).where("node != root").distinct(), "links")
