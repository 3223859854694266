"""Token ids stored in the fewest bits the vocabulary needs, in blocks that open anywhere.

A table folder has two parts. ``blocks`` holds the ids: one row has whole documents in
ascending order, their ids packed one after another in ``width`` bits each, and the place
of each document in it. ``shards`` says where the ids of each file begin in the
whole. Id number i of a block starts at bit ``i * width``, so a reader unpacks any
stretch with NumPy and never touches the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragline.llm.tokens import text_encoder, texts_of

# A block is closed when it has so many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 18


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids, each under ``2 ** width``, in ``width`` bits each, highest bit first."""
    if width == 16:
        return ids.astype(">u2").tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width :]).tobytes()


def unpack_ids(packed: bytes, width: int, start: int, n: int) -> np.ndarray:
    """``n`` ids from number ``start`` on."""
    first, last = start * width, (start + n) * width
    raw = np.frombuffer(packed, np.uint8, -(-last // 8) - first // 8, first // 8)
    if width == 16:
        return raw.view(">u2").astype("<u4")
    bits = np.unpackbits(raw)[first % 8 :][: n * width].reshape(n, width)
    full = np.zeros((n, 32), np.uint8)
    full[:, 32 - width :] = bits
    return np.packbits(full, axis=1).view(">u4").ravel().astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts and write them under ``path``, a new folder, by ascending ``doc_id``.

    Each document ends with ``end_id``, so a null or empty text is that id alone.
    Rows that share a ``doc_id`` stand together, ordered by text; null ids come first.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def blocks(batches):
        encode, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        width = max(1, int(max(encode.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        end = np.array([end_id], "<u4").tobytes()
        first, n, names, lengths, parts = 0, 0, [], [], []

        def block():
            row = {
                "shard": shard, "first": first, "n_ids": n, "width": width, "doc_ids": names,
                "lengths": lengths, "ids": pack_ids(np.frombuffer(b"".join(parts), "<u4"), width),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                ids = encode(text) + end
                names.append(name)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                n += len(ids) // 4
                if n >= block_ids:
                    yield block()
                    first, n, names, lengths, parts = first + n, 0, [], [], []
        if names:
            yield block()

    ordered.mapInArrow(
        blocks,
        "shard int, first long, n_ids long, width int, doc_ids array<long>, lengths array<long>, ids binary",
    ).write.parquet(f"{path}/blocks")
    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("shard_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    starts.write.parquet(f"{path}/shards")


BLOCK = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers)."""
    # One row per written file, so small enough to broadcast at any size of data.
    shards = F.broadcast(spark.read.parquet(f"{path}/shards").select("shard", "shard_start"))
    blocks = spark.read.parquet(f"{path}/blocks").join(shards, "shard")

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = unpack_ids(row["ids"], row["width"], 0, row["n_ids"]).tobytes()
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first"] + row["shard_start"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    wanted = blocks.select("first", "shard_start", "n_ids", "width", "doc_ids", "lengths", "ids")
    return wanted.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, n: int) -> np.ndarray:
    """Ids ``start`` to ``start + n`` of the whole; only the blocks that hold them are read."""
    shards = F.broadcast(spark.read.parquet(f"{path}/shards").select("shard", "shard_start"))
    at = F.col("first") + F.col("shard_start")
    rows = (
        spark.read.parquet(f"{path}/blocks").join(shards, "shard")
        .where((at < start + n) & (at + F.col("n_ids") > start))
        .select(at.alias("at"), "n_ids", "width", "ids").orderBy("at").collect()
    )
    parts = []
    for r in rows:
        a, b = max(start, r["at"]), min(start + n, r["at"] + r["n_ids"])
        parts.append(unpack_ids(r["ids"], r["width"], a - r["at"], b - a))
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
