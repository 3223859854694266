"""Removing passages that occur more than once in a corpus, by suffix arrays over its shared parts.

A string of WIDTH bytes is repeated when it also starts elsewhere. Each such string has one
anchor, its smallest hash of ANCHOR bytes, so equal strings have equal anchors, and strings
that start side by side mostly share theirs. Those form a fragment. Fragments whose anchor
occurs once cannot hold a repeat and go no further; fragments that occur twice as they are
hold nothing else. The others meet by anchor, and the suffixes of each such set are sorted
with a difference cover: triples at two of three positions are named in order, the string
of names is sorted the same way, the remaining suffixes are merged in, and neighbours
with equal prefixes of WIDTH bytes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragline.llm.components import stored
from ragline.llm.minhash_dedup import _LETTER, _mix, _powers
from ragline.llm.tokens import texts_of

WIDTH, ANCHOR = 200, 64
# Strings looked at together, and bytes of short texts that are joined for that.
STRETCH, JOINED = 1 << 19, 1 << 17
# Fragments in one suffix array, and fragments of one anchor beyond which their strings are counted apart.
TABLE_ROWS, ANCHOR_ROWS = 1_500, 8_000


def _packed(*columns: np.ndarray) -> np.ndarray:
    """One number per row that sorts like the columns in turn."""
    packed = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if (int(packed.max(initial=0)) + 1) * size >= 2**63:
            packed = _names(packed)
        packed = packed * size + column
    return packed


def _names(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers from 0 on, in the order of the keys."""
    top = int(keys.max(initial=0)) + 1
    if top <= 1 << 25:
        there = np.zeros(top, bool)
        there[keys] = True
        return (np.cumsum(there) - 1)[keys]
    order = np.argsort(keys)
    ordered = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
    return names


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an array of positive numbers, in sorted order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    # A sampled triple of zeros may stand at the end, so the two sampled classes never run together.
    s = np.append(text, np.zeros(4, text.dtype)).astype(np.int64)
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)])
    names = _names(_packed(s[sample], s[sample + 1], s[sample + 2]))
    if names.max() + 1 == len(sample):
        order = np.empty(len(sample), np.int64)
        order[names] = np.arange(len(sample))
    else:
        order = suffix_order(names + 1)
    sampled = sample[order]
    rank = np.zeros(n + 5, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    # Suffixes of the third class follow in the order of their first element and the sampled suffix after it.
    zero = sampled[sampled % 3 == 1] - 1
    first = s[zero]
    zero = zero[np.argsort(first.astype(np.uint16) if s.max() < 1 << 16 else first, kind="stable")]
    sampled = sampled[sampled < n]
    place = np.zeros(n, np.int64)
    place[zero] = np.arange(len(zero))
    place[sampled] = np.arange(len(sampled))
    # They are compared over one element with the first class, and over two with the second.
    for kind, columns in ((1, lambda i: (s[i], rank[i + 1])), (2, lambda i: (s[i], s[i + 1], rank[i + 2]))):
        other = sampled[sampled % 3 == kind]
        both = _packed(*(np.concatenate(c) for c in zip(columns(zero), columns(other), strict=True)))
        a, b = both[: len(zero)], both[len(zero) :]
        place[zero] += np.searchsorted(b, a)
        place[other] += np.searchsorted(a, b)
    result = np.empty(n, np.int64)
    result[place] = np.arange(n)
    return result


def repeated_prefixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the WIDTH bytes from each start also follow another of the starts."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text.astype(np.int64) + 1)
    order = order[wanted[order]]
    # Eight bytes at a time: WIDTH is a multiple of eight.
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(7, np.uint8)), 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    a, b = order[:-1], order[1:]
    for i in range(0, WIDTH, 8):
        same = words[a + i] == words[b + i]
        a, b = a[same], b[same]
    found = np.zeros(len(text), bool)
    found[a] = found[b] = True
    return found[starts]


def fragments(data: np.ndarray, sizes: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """First and last start of the strings of each fragment, its anchor's hash and its own.

    ``data`` may be several texts of the given sizes, which no string crosses.
    """
    left = len(data) - np.arange(len(data)) if sizes is None else np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    found = []
    for begin in range(0, len(data) - WIDTH + 1, STRETCH):
        part = data[begin : begin + STRETCH + WIDTH - 1]
        powers, inverses = _powers(1 << max(17, len(part).bit_length()))
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(_LETTER[part] * powers[: len(part)], dtype=np.uint64))
        grams = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverses[: len(part) - ANCHOR + 1])
        low, size, span = (grams & ~np.uint64(0xFFFFF)) | np.arange(len(grams), dtype=np.uint64), 1, WIDTH - ANCHOR + 1
        while size < span:
            step = min(size, span - size)
            low, size = np.minimum(low[:-step], low[step:]), size + step
        anchor = (low & np.uint64(0xFFFFF)).astype(np.int64)
        anchor[left[begin : begin + len(anchor)] < WIDTH] = -1
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        inside = anchor[first] >= 0
        first, last = first[inside], last[inside]
        own = _mix((sums[last + WIDTH] - sums[first]) * inverses[first] + (last - first).astype(np.uint64))
        found.append((first + begin, last + begin, grams[anchor[first]].view(np.int64), own.view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def _repeats_in(rows: pd.DataFrame) -> pd.DataFrame:
    """For fragments that occur once, the runs of their strings that another fragment has too."""
    sizes = rows["data"].map(len).to_numpy()
    text, offsets = np.frombuffer(b"".join(rows["data"]), np.uint8), np.cumsum(sizes) - sizes
    n = sizes - WIDTH + 1
    starts = np.repeat(offsets - np.cumsum(n) + n, n) + np.arange(n.sum())
    repeated, found = np.split(repeated_prefixes(text, starts), np.cumsum(n)[:-1]), []
    for anchor, own, uses, flags in zip(rows["anchor"], rows["own"], rows["uses"], repeated, strict=True):
        if uses == 1 and flags.any():
            found.append((anchor, own, *_runs(flags)))
    return pd.DataFrame(found, columns=["anchor", "own", "first", "last"])


def _repeated_strings(docs: DataFrame, uses: DataFrame) -> DataFrame:
    """``anchor``, ``own``, ``first``, ``last``: which strings of each fragment are repeated; null for all of them."""
    whole = uses.where("uses > 1").select("anchor", "own", F.lit(None).cast("array<long>").alias("first"), F.lit(None).cast("array<long>").alias("last"))
    mixed = uses.where("kinds > 1 and singles > 0")
    wanted = mixed.groupBy("row").agg(F.collect_list(F.struct("anchor", "own", "uses", "kinds")).alias("wanted"))
    texts = docs.join(wanted, "row").select("text", "wanted")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, asked in zip(texts_of(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                data = _bytes(text)
                place = {(a, o): (f, z) for f, z, a, o in zip(*(c.tolist() for c in fragments(data)), strict=True)}
                for w in asked:
                    # Another text whose row has the same hash may hold the fragment.
                    if (w["anchor"], w["own"]) in place:
                        first, last = place[w["anchor"], w["own"]]
                        rows.append({**w, "data": data[first : last + WIDTH].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, FRAGMENT)

    pieces = stored(texts.mapInArrow(cut, "anchor long, own long, uses long, kinds long, data binary").dropDuplicates(["anchor", "own"]), "fragments")
    tables = F.lit(max(1, pieces.count() // TABLE_ROWS))
    sorted_ = pieces.where(F.col("kinds") <= ANCHOR_ROWS).groupBy(F.pmod(F.xxhash64("anchor"), tables)).applyInPandas(
        _repeats_in, "anchor long, own long, first array<long>, last array<long>"
    )
    # An anchor at the edge of a very common passage has as many fragments as documents; their strings are counted by hash.
    at = pieces.where(F.col("kinds") > ANCHOR_ROWS).select(
        "anchor", "own", "uses", "data", F.explode(F.sequence(F.lit(0).cast("long"), F.octet_length("data") - WIDTH)).alias("at")
    )
    string = F.substring("data", F.col("at").cast("int") + 1, F.lit(WIDTH))
    strings = at.select("anchor", "own", "uses", "at", F.xxhash64(string).alias("h"), F.crc32(string).alias("c"))
    common = strings.groupBy("h", "c").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = strings.where("uses = 1").join(common, ["h", "c"]).groupBy("anchor", "own").agg(F.collect_list("at").alias("first"))
    return whole.union(sorted_).union(counted.select("anchor", "own", "first", F.col("first").alias("last")))


FRAGMENT = pa.schema([("anchor", pa.int64()), ("own", pa.int64()), ("uses", pa.int64()), ("kinds", pa.int64()), ("data", pa.binary())])


def _row_hash() -> Column:
    """What rows are joined by. Rows may share it: each takes only what its own text holds."""
    return F.xxhash64("doc_id", "text")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (binary, what is left of the text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that lies in a string of WIDTH bytes which also starts elsewhere in the
    table, the same text included. Strings are judged on the input and end with their text.
    A null text is empty; columns of these names are replaced, and all rows are kept.
    """
    names = ("kept", "n_bytes", "n_removed", "n_spans")
    row = _row_hash().alias("row")
    texts = docs.select(row, F.col("text").cast("string").alias("text"))

    def read(batches):
        def found(rows, texts):
            sizes = np.array([len(t) for t in texts])
            first, _, anchor, own = fragments(np.frombuffer(b"".join(texts), np.uint8), sizes)
            row = np.array(rows)[np.searchsorted(np.cumsum(sizes), first, "right")]
            return pa.RecordBatch.from_arrays([pa.array(row), pa.array(anchor), pa.array(own)], ["row", "anchor", "own"])

        for batch in batches:
            rows, texts, size = [], [], 0
            for row, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                text = text.encode("utf-8", "surrogatepass")
                if len(text) < WIDTH:
                    continue
                # Joined texts fit in a stretch: only a text alone is cut, at the same places whenever it is read.
                if rows and size + len(text) > min(JOINED, STRETCH):
                    yield found(rows, texts)
                    rows, texts, size = [], [], 0
                rows.append(row)
                texts.append(text)
                size += len(text)
            if rows:
                yield found(rows, texts)

    held = stored(texts.mapInArrow(read, "row long, anchor long, own long"), "anchors", compression="zstd")
    seen = held.groupBy("anchor", "own").agg(F.count(F.lit(1)).alias("uses"), F.min("row").alias("row"))
    kinds = held.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(seen.join(kinds, "anchor"), "shared")
    per_anchor = shared.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.count_if(F.col("uses") == 1).alias("singles"))
    uses = stored(shared.join(per_anchor, "anchor"), "uses")
    repeats = stored(_repeated_strings(texts, uses), "repeats")
    per_row = held.join(repeats, ["anchor", "own"]).groupBy("row").agg(
        F.collect_set(F.struct("anchor", "own", "first", "last")).alias("repeats")
    )

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, repeats_of in columns:
            kept, counts = [], []
            for text, repeats in zip(texts_of(column), repeats_of, strict=True):
                if not repeats.is_valid:
                    kept.append(None)
                    counts.append((0, 0))
                    continue
                data = _bytes(text)
                edge = np.zeros(len(data) + 1, np.int64)
                known = {(r["anchor"], r["own"]): (r["first"], r["last"]) for r in repeats.as_py()}
                for first, last, anchor, own in zip(*(c.tolist() for c in fragments(data)), strict=True):
                    runs = known.get((anchor, own))
                    if runs:
                        for a, b in [(0, last - first)] if runs[0] is None else zip(*runs, strict=True):
                            edge[first + a] += 1
                            edge[first + b + WIDTH] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                kept.append(data[~gone].tobytes())
                counts.append((int(gone.sum()), len(_runs(gone)[0])))
            removed, spans = zip(*counts, strict=True) if counts else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"]
            )

    # Texts without repeats stay out of Python. Marked so that a filter on the result does not cut again.
    cut_text = F.arrow_udf(cut, "kept binary, n_removed long, n_spans long").asNondeterministic()
    # The struct keeps columns of the table apart from those added here.
    rows = docs.select(row, F.struct(*[c for c in docs.columns if c not in names]).alias("all"))
    text = F.col("all")["text"].cast("string")
    done = rows.join(per_row, "row", "left").withColumn("cut", cut_text(F.when(F.col("repeats").isNotNull(), text), "repeats"))
    whole = F.coalesce(text, F.lit("")).cast("binary")
    return done.select(
        *[F.col("all")[c].alias(c) for c in docs.columns if c not in names],
        F.coalesce("cut.kept", whole).alias("kept"), F.octet_length(whole).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
    )
