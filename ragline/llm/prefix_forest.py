"""Nearest vectors by a forest of sorted hash strings (LSH forest).

Each tree gives a vector a string of 64 bits, the sides of 64 random planes on which it
lies, and keeps the strings sorted. A query descends to its longest matching prefix in
every tree. Then all trees ascend together, one bit at a time, until the rows that share
the prefix are enough; those are compared exactly.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragline.llm.vectors import comparable, matrix, unit

BITS = 64
TREES = 48
# Rows that a search looks up over all trees together, as a share of the rows of a block.
EFFORT = 0.6
# Rows of one forest, queries that a task answers from it, and those that descend at once.
BLOCK_ROWS, BLOCK_QUERIES, QUERIES_AT_ONCE = 32_768, 32_768, 1024


class PrefixForest:
    """Sorted hash strings of unit rows; equal rows give equal forests."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, seed: int = 0):
        random = np.random.default_rng(seed)
        self.middle = rows.mean(axis=0)
        self.planes = random.normal(size=(trees, rows.shape[1], BITS))
        self.order, self.strings = [], []
        for strings in self._strings(rows):
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.strings.append(strings[order])
        self.n = len(rows)

    def _strings(self, rows: np.ndarray) -> list[np.ndarray]:
        sides = (np.packbits((rows - self.middle) @ planes > 0, axis=1) for planes in self.planes)
        return [s.view(">u8").ravel().astype(np.uint64) for s in sides]

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the rows that share the longest prefix with which the trees give ``wanted``."""
        own = self._strings(queries)
        low = np.zeros((BITS + 1, len(own), len(queries)), np.int64)
        high = np.full_like(low, self.n)
        for bits in range(1, BITS + 1):
            rest = np.uint64(2 ** (BITS - bits) - 1)
            for t, (strings, q) in enumerate(zip(self.strings, own, strict=True)):
                low[bits, t] = np.searchsorted(strings, q & ~rest)
                high[bits, t] = np.searchsorted(strings, q | rest, side="right")
            if (high[bits] - low[bits]).sum(axis=0).max() < wanted:
                break
        enough = (high - low).sum(axis=1) >= wanted
        enough[0] = True
        enough[bits + 1 :] = False
        for q in range(len(queries)):
            level, found = np.flatnonzero(enough[:, q])[-1], np.zeros(self.n, bool)
            for t, order in enumerate(self.order):
                found[order[low[level, t, q] : high[level, t, q]]] = True
            yield np.flatnonzero(found)


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, effort: float) -> pd.DataFrame:
    """The ``k`` nearest of a block for each query; vectors of another length take no part."""
    found = []
    for size, asked in queries.groupby(queries["v"].map(len)):
        block = index[index["v"].map(len) == size]
        if block.empty:
            continue
        ids, rows, asks = block["vec_id"].to_numpy(), unit(matrix(block["v"])), unit(matrix(asked["v"]))
        wanted, forest = max(50 * k, int(effort * len(rows))), PrefixForest(rows, trees)
        parts = (forest.candidates(asks[i : i + QUERIES_AT_ONCE], wanted) for i in range(0, len(asks), QUERIES_AT_ONCE))
        for query, ask, near in zip(asked["vec_id"], asks, itertools.chain.from_iterable(parts), strict=True):
            near = near[ids[near] != query]
            if len(near) > 4 * k:
                score = rows[near] @ ask
                near = near[score >= np.partition(score, -k)[-k] - 1e-12]
            # Added up in one order for every row, so equal vectors have equal scores.
            score = (rows[near] * ask).sum(axis=1)
            top = np.lexsort((ids[near], -score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[top]], "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int, vector: str = "embedding", trees: int = TREES, effort: float = EFFORT,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest rows found.

    Both tables have ``vec_id`` and the vector; a row with the query's own id is no answer.
    Equal scores rank the smaller id first. Vectors that are null, zero or not finite take no part.
    The rows form blocks with a forest each, and every group of queries visits every block.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), comparable(vector).alias("v")).where("v is not null")
    asked = queries.select(F.col("vec_id").cast("long"), comparable(vector).alias("v")).where("v is not null")
    blocks, groups = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, visits: str, m: int) -> DataFrame:
        at = F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int").alias(own)
        return df.select("*", at, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(visits))

    near = dealt(rows, "block", blocks, "grp", groups).groupBy("block", "grp").cogroup(
        dealt(asked, "grp", groups, "block", blocks).groupBy("block", "grp")
    ).applyInPandas(
        lambda index, ask: _search(index, ask, k, trees, effort), "query_id long, vec_id long, score double"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
