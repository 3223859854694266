"""Packing documents into windows of fixed length, each filled with texts like its first one.

Documents are encoded once and stored. They are then sorted by the terms that stand out in
each, so similar ones of the whole corpus come together. A task takes shards of them, each
with an inverted index from token ids to its documents, weighted by BM25 with statistics of
the whole corpus. When a window has room left, its first document is the query: the unused
documents of the shard that resemble it most follow, and the last one is cut where the
window ends and goes on in the next. So only the last window of a task has padding.
Windows are numbered in the order of their first texts in the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.llm.components import stored
from ragline.llm.tokens import release_encoders, text_encoder
from ragline.session import with_places

# A shard of the index is closed at so many documents or ids.
SHARD_DOCS, SHARD_IDS = 512, 1_000_000
K1, B = 1.2, 0.75
# An id is common in a shard when one in so many documents has it.
COMMON = 32
# Terms by which documents are sorted, and windows that one document may begin.
KEY_TERMS, DOC_WINDOWS = 4, 1 << 20


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a document, ascending, and how often it has each; ids of two bytes are sorted faster."""
    ids = np.sort(ids, kind="stable")
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], np.diff(first, append=len(ids))


class ShardIndex:
    """Inverted index of a shard: for every id that occurs, the documents with it and their BM25 weights.

    Ids in many documents are added up for all pairs of documents at once, by a product of matrices.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.n, self.used = len(documents), np.zeros(len(documents), bool)
        terms, uses = zip(*map(term_counts, documents), strict=True)
        sizes = np.array([len(ids) for ids in documents])
        owner, term, tf = np.repeat(np.arange(self.n, dtype=np.int32), [len(t) for t in terms]), np.concatenate(terms), np.concatenate(uses)
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[owner] / mean_length))
        # Ids of two bytes are sorted several times as fast.
        order = np.argsort(term.astype(np.uint16) if len(idf) <= 1 << 16 else term, kind="stable")
        self.terms, self.owner, self.weight = terms, owner[order], weight[order]
        present, first = np.unique(term[order], return_index=True)
        self.first, self.last = np.zeros(len(idf), np.int64), np.zeros(len(idf), np.int64)
        self.first[present], self.last[present] = first, np.append(first[1:], len(term))
        common = present[(self.last - self.first)[present] * COMMON >= self.n]
        self.row, rows, has = np.full(len(idf), -1), np.zeros((len(common), self.n)), np.zeros((self.n, len(common)))
        self.row[common] = np.arange(len(common))
        held = self.row[term]
        held, owner, weight = held[held >= 0], owner[held >= 0], weight[held >= 0]
        rows[held, owner], has[owner, held] = weight, 1
        self.common = has @ rows

    def scores(self, document: int) -> np.ndarray:
        """BM25 of every document for the ids of one of them."""
        terms = self.terms[document]
        terms = terms[self.row[terms] < 0]
        first = self.first[terms]
        n = self.last[terms] - first
        at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(self.owner[at], self.weight[at], self.n) + self.common[document]


def standing_out(ids: np.ndarray, idf: np.ndarray, rank: np.ndarray) -> list[int]:
    """Ranks of the terms of a document with the highest tf-idf, highest first; those of rank -1 don't count."""
    terms, uses = term_counts(ids)
    ranks = rank[terms]
    weight, found = np.where(ranks >= 0, uses * idf[terms], -1.0), []
    # The first of equal ones is taken, which is the smallest id.
    while len(found) < KEY_TERMS and weight[best := int(weight.argmax())] >= 0:
        found.append(int(ranks[best]))
        weight[best] = -1.0
    return found


def fill_windows(index: ShardIndex, sizes: list[int], window: int, room: int):
    """Pieces ``(document, start, length)`` in the order in which they fill windows.

    ``room`` is what the window open at the start has left. Every id is in one piece.
    """
    for seed in range(index.n):
        if index.used[seed]:
            continue
        document, scores = seed, None
        while document is not None:
            index.used[document] = True
            start = 0
            while start < sizes[document]:
                length = min(room, sizes[document] - start)
                yield document, start, length
                start, room = start + length, room - length
                if not room:
                    # What is left of a document is the first text of the next window.
                    room, seed, scores = window, document, None
            if room == window:
                break
            scores = index.scores(seed) if scores is None else scores
            free = np.where(index.used, -1.0, scores)
            document = int(free.argmax()) if not index.used.all() else None


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024, place: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` are little-endian unsigned 32-bit integers. Pieces of a sequence are gapless from
    offset 0 and hold at most ``window`` ids. Each document ends with ``end_id``, so a null or
    empty text is that id alone; repeated rows are packed each. An empty table gives no rows.
    ``place`` names a column of distinct whole numbers from 0 on that order the rows: sequences
    are numbered, with gaps, in the order of the places of their first texts.
    """
    at = F.col(place).cast("long") if place else F.lit(None).cast("long")
    source = docs.select(F.col("doc_id").cast("long"), at.alias("place"), F.col("text").cast("string"))

    vocabulary = max(text_encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    # Ids are held in as few bytes as they need until they are packed.
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")

    def encode(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            done = 0
            for ids in encoder.column(batch.column(2), end_id):
                rows, done = batch.slice(done, len(ids)), done + len(ids)
                tokens = pc.divide(pc.binary_length(ids), 4)
                _, ends, data = ids.buffers()
                ends = np.frombuffer(ends, np.int64) // 4 * kind.itemsize
                short = pa.Array.from_buffers(
                    pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(np.frombuffer(data, "<u4").astype(kind))]
                )
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], tokens, short.cast(pa.binary())], ["doc_id", "place", "doc_tokens", "ids"])

    encoded = stored(source.mapInArrow(encode, "doc_id long, place long, doc_tokens long, ids binary"), "encoded", compression="zstd")
    if not place:
        encoded = with_places(encoded.drop("place"))

    def terms(batches):
        release_encoders()
        found, seen = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, bool)
        for batch in batches:
            for ids in batch.column(0):
                seen[np.frombuffer(ids.as_buffer(), kind)] = True
                own = np.flatnonzero(seen)
                found[own] += 1
                seen[own] = False
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "docs"])

    size = encoded.agg(F.count(F.lit(1)).alias("n"), F.avg("doc_tokens").alias("mean")).first()
    # At most one row for each id of the vocabulary.
    counts = encoded.select("ids").mapInArrow(terms, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    idf = np.zeros(vocabulary)
    idf[counts["term"].astype(int)] = np.log(1 + (size["n"] - counts["docs"] + 0.5) / (counts["docs"] + 0.5))

    # Terms of one document bring nothing together; rare ones come first.
    counts = counts[counts["docs"] > 1].sort_values(["docs", "term"])
    rank = np.full(vocabulary, -1)
    rank[counts["term"].astype(int)] = np.arange(len(counts))

    def key(column):
        release_encoders()
        keys = [standing_out(np.frombuffer(ids.as_buffer(), kind), idf, rank) for ids in column]
        return pa.array(keys, pa.list_(pa.int64()))

    # The place splits documents with equal terms over tasks.
    keyed = encoded.select("doc_id", "place", "ids", F.arrow_udf(key, "array<long>").asNondeterministic()("ids").alias("key"))
    together = keyed.repartitionByRange("key", "place").sortWithinPartitions("key", "place").select("doc_id", "place", "ids")

    def pack(batches):
        release_encoders()
        sequence, room, names, places, documents, total = 0, window, [], [], [], 0

        def shard():
            nonlocal sequence, room
            rows, sizes = [], [len(d) for d in documents]
            for d, start, length in fill_windows(ShardIndex(documents, idf, size["mean"]), sizes, window, room):
                if room == window:
                    sequence = places[d] * DOC_WINDOWS + -(-start // window)
                rows.append((
                    names[d], start, length, documents[d][start : start + length].astype("<u4").tobytes(), sizes[d],
                    sequence, window - room,
                ))
                room -= length
                if not room:
                    room = window
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE.types, strict=True)], schema=PIECE)

        for batch in batches:
            for name, at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                names.append(name)
                places.append(at)
                documents.append(np.frombuffer(ids.as_py(), kind))
                total += len(documents[-1])
                if len(names) >= SHARD_DOCS or total >= SHARD_IDS:
                    yield shard()
                    names, places, documents, total = [], [], [], 0
        if names:
            yield shard()

    return together.mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
