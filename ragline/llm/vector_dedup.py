"""Near-duplicate vectors: spherical k-means deals them into cells, cosines are taken within cells.

No link is lost at a border. A vector also visits each other cell in which a vector within
the angle of the threshold could live, and every vector looks for partners in its own cell
only, so each link counts once on either side. Equal vectors are compared as one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.llm.components import connected_components, spanning_labels, stored
from ragline.llm.vectors import comparable, matrix, unit

# Vectors that k-means learns from, at most, and the cells it may make: 1024 centroids fit a broadcast.
FIT_ROWS, MAX_CELLS = 20_000, 1024
CELL_ROWS = 4000
# Vectors compared with as many others in one task; a larger cell is compared in pairs of blocks.
BLOCK_ROWS = 2048


def spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` unit centroids of unit rows, from evenly spaced first ones; empty cells keep theirs."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)]
    for _ in range(rounds):
        cell = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit row's own cell, and a table of the cells that it must visit."""
    near = rows @ centres.T
    home = near.argmax(axis=1)
    gap = np.linalg.norm(centres[home][:, None] - centres[None], axis=2)
    behind = near.max(axis=1)[:, None] - near
    visits = behind <= (math.sqrt(max(0.0, 1 - threshold**2)) + 1e-9) * gap
    visits[np.arange(len(rows)), home] = True
    return home, visits


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the asking rows with the asked ones, and one link of each row to its local component."""
    rows, asks, asked = unit(matrix(group["v"])), group["asks"].to_numpy(), group["asked"].to_numpy()
    q, p = np.flatnonzero(asks), np.flatnonzero(asked)
    linked = rows[q] @ rows[p].T >= threshold
    n_links = np.zeros(len(group), np.int64)
    n_links[q] = linked @ group["copies"].to_numpy()[p]
    a, b = np.nonzero(linked)
    key = group["key"].to_numpy()
    return pd.DataFrame({"key": key, "n_links": n_links, "other": key[spanning_labels(len(group), q[a], p[b])]})


def link_vectors(vectors: DataFrame, threshold: float, vector: str = "embedding", same: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked when ``same`` is equal and not null and their cosine is at least
    ``threshold``, over 0. Vectors that are null, zero or not finite have no links, nor have
    vectors of different lengths. One row of each component is kept, that of the smallest id.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col(same).alias("same"), comparable(vector).alias("v"))
    rows = rows.withColumn("key", F.when(F.col("same").isNotNull() & F.col("v").isNotNull(), F.xxhash64("same", "v")))
    distinct = stored(
        rows.where("key is not null").groupBy("key").agg(
            F.first("same").alias("same"), F.first("v").alias("v"),
            F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("low_id"),
        ),
        "vectors",
    )
    # The largest label decides how many cells are needed, since labels are apart already.
    n = distinct.groupBy("same").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    sample = distinct.select("v").orderBy(F.xxhash64("key")).limit(FIT_ROWS).toPandas()["v"]
    size = int(sample.map(len).mode()[0]) if n else 0
    learned = unit(matrix(sample[sample.map(len) == size])) if n else np.zeros((0, 0))
    centres = spherical_kmeans(learned, min(MAX_CELLS, len(learned), -(-n // CELL_ROWS))) if n else learned

    def deal(batches):
        for batch in batches:
            fits = batch["v"].map(len) == size
            other = batch[~fits].drop(columns="v").assign(cell=-batch["v"][~fits].map(len), asks=True)
            yield other.astype({"cell": "int32"})
            for start in range(0, int(fits.sum()), 256):
                part = batch[fits].iloc[start : start + 256]
                home, visits = cells_of(unit(matrix(part["v"])), centres, threshold)
                row, cell = np.nonzero(visits)
                yield part.drop(columns="v").iloc[row].assign(cell=cell.astype("int32"), asks=cell == home[row])

    kind = rows.schema["same"].dataType.simpleString()
    dealt = distinct.select("key", "same", "v").mapInPandas(deal, f"key long, same {kind}, cell int, asks boolean")
    dealt = stored(dealt, "cells")
    sizes = dealt.groupBy("same", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key", F.lit(1)), "blocks").cast("int")
    each = F.sequence(F.lit(0), F.col("blocks") - 1)

    def role(x, y, asks, asked):
        return F.struct(x.alias("x"), y.alias("y"), asks.alias("asks"), asked.alias("asked"))

    # Block x asks block y. A row sits in its own block, as one that asks in a row of pairs and as one asked in a column.
    asking = F.transform(each, lambda y: role(F.col("own"), y, F.col("asks"), y == F.col("own")))
    answering = F.transform(F.filter(each, lambda x: x != F.col("own")), lambda x: role(x, F.col("own"), F.lit(False), F.lit(True)))
    pairs = (
        dealt.join(sizes, ["same", "cell"]).withColumn("own", own)
        .select("key", "same", "cell", F.explode(F.concat(asking, answering)).alias("r"))
        .where("r.asks or r.asked").select("key", "same", "cell", "r.*")
        .join(distinct.select("key", "v", "copies"), "key")
    )
    found = stored(
        pairs.groupBy("same", "cell", "x", "y").applyInPandas(
            lambda group: _compare(group, threshold), "key long, n_links long, other long"
        ),
        "vector-links",
    )
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("key").agg((F.sum("n_links") - 1).alias("n_links"))
    member = distinct.select("key", "low_id").join(roots.withColumnRenamed("node", "key"), "key", "left")
    member = member.withColumn("root", F.coalesce("root", "key"))
    lowest = member.groupBy("root").agg(F.min("low_id").alias("component_id"))
    known = member.join(lowest, "root").join(counts, "key").select("key", "n_links", "component_id")
    result = rows.select("vec_id", "key").join(known, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
