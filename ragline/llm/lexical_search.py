"""Ranked lexical search of all documents for a set of items, scoring equal bags of words once.

Of each document only the terms that some item has matter, with their number and the length of
the document. Documents for which these agree are one class and get one score for every item.
Classes are found by hash and told apart by their full content. Each is scored once, and its
members take their ranks by ascending ``doc_id``.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragline.llm.components import stored

# Bytes as terms see them: A to Z in lower case, everything else of ASCII but digits and letters as a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Bytes of a text split at once.
STRETCH = 1 << 20
# Terms times items of one block. A larger set of items is answered in blocks, with a pass over the documents for each.
BLOCK_CELLS = 1 << 23
# Classes times terms scored at once, and terms whose scores a double adds exactly.
TABLE_CELLS, EXACT_TERMS = 1 << 21, 1 << 17


def term_counts(text: bytes, known: dict[bytes, int]) -> tuple[int, Counter]:
    """The number of terms of a text, and how often it has each of the ``known`` ones."""
    text, n, found, start = text.translate(TERM_BYTES), 0, Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + STRETCH)
        end = len(text) if end < 0 else end
        terms = text[start:end].split()
        n += len(terms)
        counts = Counter(terms)
        for term in counts.keys() & known.keys():
            found[known[term]] += counts[term]
        start = end
    return n, found


def item_blocks(items: DataFrame):
    """Terms of the items, as lists of ``(item_id, terms)`` that are scored together."""
    block, terms = {}, set()
    for item, text in items.select("item_id", F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        own = set((text or b"").translate(TERM_BYTES).split())
        if item not in block and block and (len(block) + 1) * len(terms | own) > BLOCK_CELLS:
            yield block
            block, terms = {}, set()
        block[item] = block.get(item, set()) | own
        terms |= own
    if block:
        yield block


def _search(docs: DataFrame, block: dict, k: int) -> DataFrame:
    """The ``k`` best documents for each item of one block."""
    names = list(block)
    known = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}

    def read(batches):
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1):
                n, found = term_counts(text.as_py() or b"", known)
                own = np.array(sorted(found.items()), "<u4").reshape(-1, 2)
                sizes.append(n)
                bags.append(own.T.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    bags = stored(source.mapInArrow(read, "doc_id long, n long, bag binary").where("n > 0"), "bags", compression="zstd")

    def holders(batches):
        found = np.zeros(len(known), np.int64)
        for batch in batches:
            for bag in batch.column(0):
                found[np.frombuffer(bag.as_buffer(), "<u4").reshape(2, -1)[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["term", "docs"])

    total = bags.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weight = np.zeros(len(known), np.int64)
    # At most one row for each term of the items.
    for term, df in bags.select("bag").mapInArrow(holders, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        weight[term] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1)))

    length = F.expr(f"10 + (90 * cast(n as decimal(20, 0)) * {total['docs']}) div {max(1, total['terms'])}")
    classed = bags.where(F.length("bag") > 0).select("doc_id", length.alias("m"), "bag").withColumn("hash", F.xxhash64("m", "bag"))
    # Only the first k members of a class can be among the k best; each task leaves out others before the shuffle.
    place = F.row_number().over(Window.partitionBy("hash", "m", "bag").orderBy(F.asc_nulls_last("doc_id")))
    classes = classed.withColumn("place", place).where(F.col("place") <= k).groupBy("hash", "m", "bag").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "doc_id"))), lambda r: r["doc_id"]).alias("members")
    )

    holds = np.zeros((len(known), len(names)))
    for i, terms in enumerate(block.values()):
        holds[[known[t] for t in terms], i] = 1

    def score(batches):
        best = [[] for _ in names]
        rows = max(1, TABLE_CELLS // max(1, len(known)))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                table = np.zeros((part.num_rows, len(known)))
                for row, m, bag in zip(table, part.column(0).to_pylist(), part.column(1), strict=True):
                    term, tf = np.frombuffer(bag.as_buffer(), "<u4").reshape(2, -1).astype(np.int64)
                    row[term] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                scores = sum(
                    (table[:, i : i + EXACT_TERMS] @ holds[i : i + EXACT_TERMS]).astype(np.int64) for i in range(0, len(known), EXACT_TERMS)
                )
                members = part.column(2)
                first = [m[0].as_py() for m in members]
                for own, column in zip(best, scores.T, strict=True):
                    least = max(1, own[-1][0] if len(own) == k else 1, np.partition(column, -k)[-k] if len(column) > k else 1)
                    new = np.flatnonzero(column >= least)
                    if len(new):
                        own += [(int(column[r]), first[r], members[int(r)].as_py()) for r in new]
                        own.sort(key=lambda c: (-c[0], c[1] is None, c[1]))
                        del own[k:]
        found = [(name, score, ids) for name, own in zip(names, best, strict=True) for score, _, ids in own]
        columns = zip(*found, strict=True) if found else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], ["item_id", "score", "members"])

    found = classes.select("m", "bag", "members").mapInArrow(score, "item_id long, score long, members array<long>")
    ranked = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.select("item_id", "score", F.explode("members").alias("doc_id")).withColumn("rank", ranked).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for every item.

    A term is a run of letters and digits, where every character outside ASCII counts as a letter
    and A to Z are lower-cased. Its weight grows with its rarity (``floor(1000 * ln((2N + 2) /
    (2df + 1)))``), and its share of the score with its number in the document, less in longer
    ones. Scores are whole numbers; documents that score 0 are left out, and equal scores are
    ranked by ascending ``doc_id``, null last. A null or empty text has no terms. Rows of one
    ``item_id`` are one item with the terms of all its texts; a repeated document takes a rank for
    each row. Without documents or items there are no rows.
    """
    found = None
    for block in item_blocks(items.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text"))):
        answers = _search(docs, block, k).select("item_id", "rank", "doc_id", "score")
        found = answers if found is None else found.union(answers)
    empty = "item_id long, rank int, doc_id long, score long"
    return docs.sparkSession.createDataFrame([], empty) if found is None else found
