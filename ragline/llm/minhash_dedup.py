"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

A document is its set of word shingles. Documents that agree in a band of MinHash values
share a bucket. Within buckets, odd sketches compare two documents: the smallest hashes of
each are folded into a bitmap of parities, and the ones in the XOR of two bitmaps count
their different hashes. Pairs that may be similar enough are confirmed on full sets.

Copies never multiply. Documents with equal sets are one node, and buckets with the same
nodes are one bucket. A task compares whole buckets, or blocks of a large one, and returns for
each node one other that its links reach, so a group gives no more rows than it has members.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.llm.components import connected_components, spanning_labels, stored
from ragline.llm.tokens import texts_of

WORDS = 5
# 20 bands of 4 values miss a pair of similarity 0.85 once in two million times, and one of 0.8 once in 30,000.
BANDS, BAND_VALUES = 20, 4
# A sketch takes about so many hashes of a set, all of a smaller one, and has SKETCH_BITS parities.
SAMPLES, SKETCH_BITS = 2048, 4096
# Nodes and shingles of a block that is compared with itself or another one in a task.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 2_000_000
# Shingles of the buckets and blocks that share a task's table, and pairs whose sketches it holds at once.
TABLE_SHINGLES, PAIRS_AT_ONCE = 2_000_000, 1 << 15
# The rows of a bucket are dealt over so many partitions when they meet the bucket's size.
BUCKET_PARTS = 16
# Bytes of a text hashed at once, and of a word that is replaced by a digest.
STRETCH, LONG_WORD = 1 << 20, 1 << 16

_RANDOM = np.random.default_rng(20)
_ODD = _RANDOM.integers(0, 2**63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER, _STEP = _ODD[:256], _ODD[256:257]
_PLACE, _MIN, _BAND = _ODD[260:265], _ODD[270 : 270 + BANDS * BAND_VALUES, None], _ODD[400 : 400 + BAND_VALUES]
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    for shift, odd in ((32, 500), (29, 501)):
        x = (x ^ (x >> np.uint64(shift))) * _ODD[odd]
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a fixed odd number and of its inverse, modulo 2 ** 64."""
    inverse = np.array([pow(int(_STEP[0]), -1, 2**64)], np.uint64)
    return tuple(np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.repeat(x, n - 1))) for x in (_STEP, inverse))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    sizes = [len(w) for w in words]
    if max(sizes, default=0) > LONG_WORD:
        words = [w if len(w) <= LONG_WORD else xxhash.xxh3_128_digest(w) for w in words]
        sizes = [len(w) for w in words]
    ends = np.cumsum(sizes, dtype=np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8)
    powers, inverses = _powers(1 << max(17, int(len(letters)).bit_length()))
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(_LETTER[letters] * powers[: len(letters)], dtype=np.uint64))
    starts = np.append(0, ends[:-1])
    return _mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of five words, in lower case.

    Words end at ASCII white space, and only A to Z are lowered. Fewer words are one shingle;
    without words there is none. A long text is hashed in stretches.
    """
    data = text.encode("utf-8", "surrogatepass").lower()
    found, last, start = [], np.zeros(0, np.uint64), 0
    while start < len(data):
        cut = _SPACE.search(data, start + STRETCH) if len(data) > start + STRETCH else None
        end = cut.start() if cut else len(data)
        words = data[start:end].split()
        start = end
        if words:
            hashes = np.append(last, _word_hashes(words))
            n = len(hashes) - WORDS + 1
            if n > 0:
                found.append(np.unique(_mix(sum(hashes[i : i + n] * _PLACE[i] for i in range(WORDS)))))
            last = hashes[-WORDS + 1 :]
    if found:
        return found[0] if len(found) == 1 else np.unique(np.concatenate(found))
    return _mix((last * _PLACE[: len(last)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(last))) if len(last) else last


def band_hashes(hashes: np.ndarray) -> np.ndarray:
    """One bucket number for each band of MinHash values."""
    parts = [(hashes[i : i + 8192] * _MIN).min(axis=1) for i in range(0, len(hashes), 8192)]
    low = np.min(parts, axis=0).reshape(BANDS, BAND_VALUES)
    return _mix((_mix(low) * _BAND).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def set_keys(hashes: np.ndarray) -> tuple[int, int]:
    """Two independent hashes of a whole set."""
    sums = (_mix(hashes + np.uint64(n)).sum(dtype=np.uint64, keepdims=True) for n in (7, 8))
    return tuple(int(_mix(s).view(np.int64)[0]) for s in sums)


def sketch_level(size: int) -> int:
    """How often the samples of a set of this size are halved: its sketch has the hashes below ``2 ** (64 - level)``."""
    return (max(0, int(size) - 1) // SAMPLES).bit_length()


def odd_sketch(hashes: np.ndarray, level: int) -> np.ndarray:
    """Parities of the sampled hashes of a sorted set."""
    samples = hashes[: np.searchsorted(hashes, np.uint64(2 ** (64 - int(level)) - 1), side="right")]
    bits = np.bincount((_mix(samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def may_reach(ones: np.ndarray, sizes: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs may share ``percent`` of their union, by the ones in the XOR of their sketches.

    ``sizes`` are sums over both sets. Different hashes that fall together cancel out, so ones
    never exceed the different samples: at level 0, which samples whole sets, no pair is lost.
    At others the samples of a pair at the threshold exceed their mean by six deviations at most.
    """
    most = sizes * ((100 - percent) / (100 + percent)) / 2.0**levels
    return ones <= np.where(levels == 0, most, most + 6 * np.sqrt(most) + 6)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _signatures(docs: DataFrame, place: str | None) -> DataFrame:
    """``doc_id``, ``place``, ``text_hash``, two hashes of the set, ``n_shingles`` and ``bands``."""

    def read(batches):
        for batch in batches:
            rows = []
            for text in texts_of(batch.column(3)):
                hashes = shingle_hashes(text)
                rows.append((*set_keys(hashes), len(hashes), band_hashes(hashes).view(np.int64)) if len(hashes) else (None, None, 0, None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "place", "text_hash", "key", "key_2", "n_shingles", "bands"],
            )

    at = F.col(place) if place else F.monotonically_increasing_id()
    source = _texts(docs, at.alias("place"))
    return source.select("doc_id", "place", "text_hash", "text").mapInArrow(
        read, "doc_id long, place long, text_hash long, key long, key_2 long, n_shingles long, bands array<long>"
    )


def _texts(docs: DataFrame, *more) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"), *more)


def _candidates(group: np.ndarray, asks: np.ndarray, asked: np.ndarray):
    """Pairs of rows of one group, of which one asks and the other is asked, some at a time.

    Rows are sorted by group. Two rows that both ask and are asked meet once.
    """
    p, q = np.flatnonzero(asks), np.flatnonzero(asked)
    first, last = (np.searchsorted(group[q], group[p], side) for side in ("left", "right"))
    # A row that is asked too meets only later ones of its kind; the earlier ones have asked it.
    first = np.where(asked[p], np.searchsorted(q, p, side="right"), first)
    n = last - first
    ends = np.cumsum(n)
    for part in np.split(np.arange(len(p)), np.flatnonzero(np.diff(ends // PAIRS_AT_ONCE)) + 1):
        m = n[part]
        yield np.repeat(p[part], m), q[np.repeat(first[part] - np.cumsum(m) + m, m) + np.arange(m.sum())]


def _links(table: pa.Table, percent: int) -> pa.Table:
    """For nodes of the table, ``a`` and a node ``b`` that confirmed links between its rows reach.

    Rows have ``bucket``, ``x``, ``y`` (together a group), ``node``, ``root`` (equal for nodes known to be
    connected), ``asks``, ``asked`` and the full set in ``hashes``.
    """
    table = table.combine_chunks()
    bucket, x, y, node, root = (table[c].to_numpy() for c in ("bucket", "x", "y", "node", "root"))
    order = np.lexsort((node, y, x, bucket))
    new = np.any([np.diff(c[order], prepend=-1) != 0 for c in (bucket, x, y)], axis=0)
    new[0] = True
    nodes, row, at = np.unique(node, return_index=True, return_inverse=True)
    held = table["hashes"].chunk(0)
    sets = [np.frombuffer(held[int(r)].as_buffer(), np.uint64) for r in row]
    sizes = np.array([len(s) for s in sets])
    levels = np.array([sketch_level(n) for n in sizes])
    # Sets of similar size are compared at the higher of their levels, which differ by one at most.
    sketches = np.stack([[odd_sketch(s, level), odd_sketch(s, level + 1)] for s, level in zip(sets, levels, strict=True)])

    _, first, same = np.unique(root[row], return_index=True, return_inverse=True)
    start = label = first[same]
    found = []
    asks, asked = (table[c].to_numpy(zero_copy_only=False)[order] for c in ("asks", "asked"))
    for p, q in _candidates(np.cumsum(new), asks, asked):
        a, b = at[order[p]], at[order[q]]
        close = (label[a] != label[b]) & (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))
        a, b = a[close], b[close]
        level = np.maximum(levels[a], levels[b])
        up = [np.minimum(level - levels[i], 1) for i in (a, b)]
        ones = np.bitwise_count(sketches[a, up[0]] ^ sketches[b, up[1]]).sum(axis=1, dtype=np.int64)
        total = sizes[a] + sizes[b]
        good = may_reach(ones, total, level, percent) | (np.abs(levels[a] - levels[b]) > 1)
        found.append((a[good], b[good], (ones * 2.0**level / total)[good]))
    a, b, apart = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((b, apart, a))
    a, b, tries = a[order], b[order], 1
    while True:
        left = label[a] != label[b]
        a, b = a[left], b[left]
        if not len(a):
            break
        # The likeliest partners of each node, more in every round; what they connect needs no further comparison.
        first = np.flatnonzero(np.diff(a, prepend=-1))
        now = np.arange(len(a)) - np.repeat(first, np.diff(first, append=len(a))) < tries
        good = np.array([similar(sets[i], sets[j], percent) for i, j in zip(a[now], b[now], strict=True)], bool)
        label = spanning_labels(len(nodes), np.concatenate([np.arange(len(nodes)), a[now][good]]), np.concatenate([label, b[now][good]]))
        a, b, tries = a[~now], b[~now], 2 * tries
    joined = np.flatnonzero(label != start)
    return pa.table({"a": nodes[joined], "b": nodes[label[joined]]})


def _compared(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found in each group ``bucket, x, y`` of ``rows``; many small groups share a task's table."""
    tables = F.lit(max(1, (rows.agg(F.sum("size")).first()[0] or 0) // TABLE_SHINGLES))
    dealt = rows.drop("size").join(sets, "node").withColumn("t", F.pmod(F.xxhash64("bucket", "x", "y"), tables))
    return dealt.groupBy("t").applyInArrow(lambda table: _links(table, percent), "a long, b long")


def _across_blocks(large: DataFrame, links: DataFrame) -> DataFrame:
    """Rows that bring together nodes of different blocks of a bucket which no links connect yet.

    Nodes outside the largest component of their bucket ask those of all blocks.
    """
    roots = connected_components(links).withColumnRenamed("node", "n")
    placed = large.join(roots, F.col("node") == F.col("n"), "left").withColumn("root", F.coalesce("root", "node")).drop("n")
    placed = stored(placed, "large-buckets")
    counts = placed.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.sum("count").alias("n"), F.max("count").alias("n_main"),
    )
    open_ = counts.where("n > n_main").select("bucket", "main", ((F.col("n") - F.col("n_main")) / F.col("n")).alias("share"))
    # The nodes outside the largest component are dealt into groups the size of a block.
    own = placed.join(open_, "bucket").withColumn("groups", F.ceil(F.col("blocks") * F.col("share")).cast("int"))
    group = F.pmod(F.xxhash64("node", F.lit(1)), "groups").cast("int")

    def role(x, y, asks):
        return F.struct(x.alias("x"), y.alias("y"), F.lit(asks).alias("asks"), F.lit(not asks).alias("asked"))

    asked = F.transform(F.sequence(F.lit(0), F.col("groups") - 1), lambda x: role(x, F.col("y"), False))
    asks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda y: role(group, y, True))
    roles = F.when(F.col("root") == F.col("main"), asked).otherwise(F.concat(asked, asks))
    return own.select("bucket", "node", "root", "size", F.explode(roles).alias("r")).select("bucket", "node", "root", "size", "r.*")


def near_duplicates(docs: DataFrame, percent: int = 80, place: str | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of five-word shingles share at least ``percent`` of
    their union. A component is named after its smallest ``doc_id``, and one row of that id is kept:
    the first, also when the id is repeated. A null ``doc_id`` is larger than all others. A null,
    empty or blank text has no shingles and no links, and is kept. ``place`` names a column of
    distinct whole numbers that order the rows; it is returned too, to tell rows of one id apart.
    """
    read = stored(_signatures(docs, place), "signatures")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place", "text_hash")
    sets_of = ["key", "key_2", "n_shingles"]
    nodes = read.where("n_shingles > 0").groupBy(*sets_of).agg(F.min(row).alias("low"), F.first("bands").alias("bands"))
    # A node is numbered by the place of its first row.
    nodes = stored(nodes.select(F.col("low.place").alias("node"), *sets_of, "low", "bands"), "nodes")

    buckets = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    mixed = F.xxhash64("node")
    shared = buckets.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("all"), F.min("node").alias("low"), F.max("node").alias("high"),
        F.bit_xor(mixed).alias("mixed"), F.sum(F.shiftright(mixed, 36)).alias("mixed_2"),
    ).where("n > 1")
    # Near copies share many buckets; one of those with the same nodes is enough.
    chosen = shared.groupBy("n", "all", "low", "high", "mixed", "mixed_2").agg(F.min("bucket").alias("bucket"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("all") / BLOCK_SHINGLES)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(BUCKET_PARTS - 1)))
    members = buckets.withColumn("part", F.pmod(mixed, F.lit(BUCKET_PARTS)).cast("int")).join(
        chosen.select("bucket", F.least(blocks, "n").cast("int").alias("blocks"), parts.alias("part")), ["bucket", "part"]
    )
    members = stored(members.withColumn("y", F.pmod(mixed, "blocks").cast("int")).select("bucket", "node", "size", "blocks", "y"), "members")

    # Full sets of the nodes that share a bucket, each from the text of its first row.
    wanted = members.select("node").distinct().join(nodes.select("node", "low"), "node")
    wanted = wanted.select("node", F.col("low.doc_id").alias("id"), F.col("low.text_hash").alias("hash"))
    texts = _texts(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))

    def full(batches):
        for batch in batches:
            sets = [shingle_hashes(text).tobytes() for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "hashes"])

    sets = stored(texts.select("node", "text").mapInArrow(full, "node long, hashes binary").dropDuplicates(["node"]), "sets")
    both = F.lit(True)
    within = members.select("bucket", F.lit(0).alias("x"), "y", "node", F.col("node").alias("root"), "size", both.alias("asks"), both.alias("asked"))
    links = stored(_compared(within, sets, percent), "links")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = stored(links.union(_compared(_across_blocks(large, links), sets, percent)), "links")

    roots = connected_components(links)
    placed = nodes.select("node", *sets_of, "low").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("first"))
    known = placed.join(lowest, "root").select(*sets_of, "first")
    return read.select("doc_id", "place", *sets_of).join(known, sets_of, "left").select(
        "doc_id", *(["place"] if place else []), "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("first.place") == F.col("place"), F.lit(True)).alias("kept"),
    )
