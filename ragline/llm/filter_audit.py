"""How document filters overlap: what each would remove at every place in every order.

The filters that a document fails are a mask, so a table comes down to a few counts per
mask. A filter order is a permutation, and its inverse gives the position of each filter.
The step at which an order removes a mask is the smallest position among the filters that it
fails: the min-plus product of the masks and the positions. Counts scattered by that step
give what every step removes, and what it would have removed had others not come first.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragline.llm.components import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = ("n", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def removal_steps(orders: np.ndarray, n_masks: int) -> np.ndarray:
    """Step from 0 at which each order removes each mask, as ``[mask, order]``; kept masks have the step after the last.

    ``orders`` holds filter numbers in the order in which they apply. Bit f of a mask says that filter f fails.
    """
    n = orders.shape[1]
    positions = np.argsort(orders, axis=1)
    fails = np.arange(n_masks)[:, None] >> np.arange(n) & 1
    return np.minimum((np.where(fails, 0, n)[:, None, :] + positions[None]).min(axis=2), n)


def audit_filters(masks: DataFrame, filters: str) -> DataFrame:
    """For every ``part``, order of ``filters`` (``filter_order``) and ``step`` from 1, what its filter does.

    ``masks`` has ``part``, ``fails`` (bit f is set where filter f fails) and the numbers of
    documents ``n``, ``good`` and ``toxic``; rows of one part and mask are added. A null part is
    the empty one. Columns returned: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter, but removed earlier), ``unique_fails`` (failing its filter alone),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley`` (removed by its filter,
    over all orders). A part is at most one count per mask, whatever its size. An empty table has
    no parts. The orders grow with the factorial of the filters, of which there may be up to seven.
    """
    if not 0 < len(filters) <= 7 or len(set(filters)) < len(filters):
        raise ValueError("one to seven filters with a letter each are needed")
    n, n_masks = len(filters), 1 << len(filters)
    orders = np.array(list(permutations(range(n))))
    names = ["".join(filters[f] for f in order) for order in orders]
    steps = removal_steps(orders, n_masks)
    fails = np.arange(n_masks)[:, None] >> np.arange(n) & 1

    def audit(batches):
        for batch in batches:
            for part, cells in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                weights = np.zeros((n_masks, len(WEIGHTS)), np.int64)
                for cell in cells:
                    weights[cell["fails"]] += [cell[w] for w in WEIGHTS]
                lost = np.zeros((len(orders), n + 1, len(WEIGHTS)), np.int64)
                np.add.at(lost, (np.arange(len(orders))[None], steps), weights[:, None])
                removed = lost[:, :n, 0]
                failing, alone = fails.T @ weights[:, 0], weights[1 << np.arange(n), 0]
                shapley = np.zeros(n, np.int64)
                np.add.at(shapley, orders, removed)
                counts = [
                    weights[:, 0].sum() - removed.cumsum(axis=1), removed, failing[orders] - removed, alone[orders],
                    lost[:, :n, 1], lost[:, :n, 2], shapley[orders],
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * orders.size, pa.string()), pa.array(np.repeat(names, n)),
                        pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))), *(pa.array(c.ravel()) for c in counts),
                    ],
                    ["part", "filter_order", "step", *COUNTS],
                )

    part = F.coalesce(F.col("part").cast("string"), F.lit(""))
    cells = masks.groupBy(part.alias("part"), F.col("fails").cast("int").alias("fails")).agg(*(F.sum(w).cast("long").alias(w) for w in WEIGHTS))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", *WEIGHTS)).alias("cells"))
    return parts.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def text_failures(text: Column) -> Column:
    """The first four filters as a mask: few words, repeated words, many capitals, and characters of code."""
    words, distinct = F.regexp_count(text, F.lit(WORD)), F.size(F.array_distinct(F.array_remove(F.split(text, SPACE), "")))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    failures = [
        words < 50, 100 * distinct.cast("long") < 65 * words.cast("long"),
        100 * capitals.cast("long") > 5 * F.length(text).cast("long"), text.rlike(r"[#$%&*|]"),
    ]
    return sum((failed.cast("int") * (1 << i) for i, failed in enumerate(failures)), F.lit(0))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (the source) and mask of failed filters: input of :func:`audit_filters` for ``ABCDE``.

    A: under 50 words. B: fewer than 65 different words in 100. C: over 5 capitals A to Z in 100
    characters. D: any of ``#$%&*|``. E: the text is that of a smaller ``doc_id``. A null text is
    empty. A document without an id is no later copy and has no labels. ``good`` and ``toxic``
    count the documents with a label row of quality 1 and toxic 1.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string").alias("part"), text.alias("text"))
    judged = read.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("same"), text_failures(F.col("text")).alias("fails"))
    # Repeated rows come down to one, so no document and no text makes a large group below.
    rows = stored(judged.groupBy("doc_id", "part", "same", "fails").agg(F.count(F.lit(1)).alias("n")), "failures")
    unnamed = rows.where("doc_id is null").select("part", "fails", "n", F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    first = rows.where("doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("copy", F.lit(0))
    marks = labels.select(F.col("doc_id").cast("long"), *(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int").alias(c) for c in ("quality", "toxic")))
    marks = marks.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    named = rows.where("doc_id is not null").join(first, ["same", "doc_id"], "left").join(marks, "doc_id", "left")
    return named.select(
        "part", (F.col("fails") + F.coalesce("copy", F.lit(16))).alias("fails"), "n",
        *((F.coalesce(c, F.lit(0)) * F.col("n")).alias(c) for c in ("good", "toxic")),
    ).union(unnamed)
