"""Allow and block rules for URLs, looked up in a sorted, memory-mapped array of digests.

A rule is a host and the start of a path, as in ``example.com/de/``. Rules are sorted by the
64-bit xxhash of their text and laid out in files that every executor maps into memory, so
Python workers share one copy and read only the pages that they touch. A batch of URLs is
probed with one binary search over the digests. The stored text of every hit is compared in
full, so two strings with one digest are never confused.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.session import fresh_dir

# Entries of one file: what the driver holds while it lays the rules out.
FILE_ENTRIES = 1_000_000
# Spark's xxhash64 starts from this seed.
SEED = 42
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class DigestArray:
    """Strings with a value each, sorted by digest, over the bytes of a file.

    Layout: the number of entries, their digests, where each key and value ends, and their bytes.
    """

    def __init__(self, data: np.ndarray):
        n = int(data[:8].view(np.int64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.int64)
        self.ends = data[8 + 8 * n : 16 + 24 * n].view(np.int64)
        self.text = data[16 + 24 * n :]

    @staticmethod
    def pack(entries: list[tuple[int, bytes, bytes]]) -> bytes:
        """The bytes of a file for ``(digest, key, value)`` in the order of their digests."""
        ends = np.cumsum([0, *(len(x) for _, key, value in entries for x in (key, value))], dtype=np.int64)
        head = np.array([len(entries), *(digest for digest, _, _ in entries)], np.int64)
        return b"".join([head.tobytes(), ends.tobytes(), *(x for _, key, value in entries for x in (key, value))])

    def probe(self, digests: np.ndarray, keys: list[bytes]) -> dict[int, bytes]:
        """The values found, by the place of their key in ``keys``."""
        found, at = {}, np.searchsorted(self.digests, digests)
        asked = np.arange(len(keys))
        while len(asked):
            hit = at < len(self.digests)
            hit[hit] = self.digests[at[hit]] == digests[asked[hit]]
            asked, at = asked[hit], at[hit]
            start, middle, end = (self.ends[2 * at + i] for i in range(3))
            same = np.array([self.text[a:b].tobytes() == keys[k] for k, a, b in zip(asked, start, middle, strict=True)], bool)
            for k, a, b in zip(asked[same], middle[same], end[same], strict=True):
                found[int(k)] = self.text[a:b].tobytes()
            # Another string has this digest: the next entry may be the right one.
            asked, at = asked[~same], at[~same] + 1
        return found


@functools.lru_cache(maxsize=64)
def _mapped(name: str) -> DigestArray:
    return DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))


def _lookup(names: list[str], keys: list[bytes]) -> dict[bytes, bytes]:
    """The values of those ``keys`` that any of the files holds."""
    keys = list(dict.fromkeys(keys))
    digests = np.fromiter((xxhash.xxh64_intdigest(k, SEED) for k in keys), np.uint64, len(keys)).view(np.int64)
    return {keys[k]: value for name in names for k, value in _mapped(name).probe(digests, keys).items()}


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, A_TO_Z, A_TO_Z.lower())


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def write_rules(rules: DataFrame, file_entries: int = FILE_ENTRIES) -> list[str]:
    """Lay ``rule`` and ``verdict`` out as digest arrays and give them to every executor; returns the file names.

    Rows with a null are ignored, hosts are put in lower case, and of different verdicts for one
    rule the last in alphabetical order holds (``block`` over ``allow``). A rule without a slash
    fits every path of its host. Spark sorts the rules; the driver holds one file at a time.
    """
    host = F.translate(F.substring_index("rule", "/", 1), A_TO_Z, A_TO_Z.lower())
    path = F.col("rule").substr(F.length(host) + 1, F.length("rule"))
    parts = rules.where("rule is not null and verdict is not null").select(host.alias("host"), path.alias("path"), "verdict")
    # A rule is stored under "r", and under "h" each host with the different lengths of its paths.
    whole = parts.groupBy(F.concat(F.lit("r"), "host", "path").alias("key")).agg(F.max("verdict").alias("value"))
    sizes = F.sort_array(F.collect_set(F.octet_length("path")))
    hosts = parts.groupBy(F.concat(F.lit("h"), "host").alias("key")).agg(F.concat_ws(",", sizes.cast("array<string>")).alias("value"))
    # The longest host bounds the part of a URL's host that is looked at.
    longest = F.max(F.octet_length("host")).cast("string")
    entries = whole.union(hosts).union(parts.agg(F.lit("longest").alias("key"), F.coalesce(longest, F.lit("0")).alias("value")))
    ordered = entries.select(F.xxhash64("key").alias("digest"), "key", "value").orderBy("digest")

    spark, names, held = rules.sparkSession, [], []
    folder = fresh_dir(spark, "url-rules")

    def close():
        name = f"url-rules-{folder[-32:]}-{len(names)}"
        _write_bytes(spark, f"{folder}/{name}", DigestArray.pack(held))
        spark.sparkContext.addFile(f"{folder}/{name}")
        names.append(name)
        held.clear()

    for row in ordered.toLocalIterator():
        held.append((row["digest"], row["key"].encode(), row["value"].encode()))
        if len(held) == file_entries:
            close()
    if held:
        close()
    return names


def _fitting(names: list[str], hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
    """The longest rule that fits each URL, and its verdict."""
    longest = int(_lookup(names, [b"longest"])[b"longest"])
    ends: dict[str, list[bytes]] = {}
    for host in set(hosts):
        tail = host.encode()
        # The host itself, and what follows each of its dots.
        cuts = [0] if len(tail) <= longest else []
        at = tail.find(b".", max(0, len(tail) - longest - 1))
        while at >= 0:
            cuts.append(at + 1)
            at = tail.find(b".", at + 1)
        ends[host] = [tail[c:] for c in cuts]
    known = _lookup(names, [b"h" + end for all_ends in ends.values() for end in all_ends])
    sizes = {key[1:]: [int(n) for n in value.split(b",")] for key, value in known.items()}
    tried = []
    for host, path in zip(hosts, paths, strict=True):
        path = path.encode()
        rules = [end + path[:n] for end in ends[host] for n in sizes.get(end, ()) if n <= len(path)]
        # Of two rules of one length that of the longer host comes first.
        tried.append(sorted(rules, key=len, reverse=True))
    verdicts = _lookup(names, [b"r" + rule for rules in tried for rule in rules])
    best = [next((r for r in rules if b"r" + r in verdicts), None) for rules in tried]
    return [(r.decode(), verdicts[b"r" + r].decode()) if r is not None else (None, None) for r in best]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", file_entries: int = FILE_ENTRIES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``rule`` (host and start of the path) and ``verdict``. A rule fits its host and
    all hosts under it when the URL's path starts with its own; the longest that fits decides, and
    without one ``default`` does. A URL that is null or has no ``://`` has an empty host and path,
    which no rule with a host fits. Repeated rows are judged each; other columns are ignored.
    """
    names = write_rules(rules, file_entries)

    def judge(batches):
        for batch in batches:
            hosts, paths = (batch.column(i).to_pylist() for i in (1, 2))
            found = _fitting(names, hosts, paths)
            rule, verdict = pa.array([r for r, _ in found], pa.string()), pa.array([v or default for _, v in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], ["page_id", "host", "path", "rule", "verdict"])

    source = pages.select(F.col("page_id").cast("long"), url_host("url").alias("host"), url_path("url").alias("path"))
    return source.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
