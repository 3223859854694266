"""Lookup joins of ragged fact records with a keyed lookup.

Four shapes are offered:

* :func:`join_sort_merge` and :func:`join_shuffle_hash` - many-to-many inner
  equi-joins that keep every lookup line of a key (fan-out);
* :func:`lookup_left` and :func:`join_broadcast` - one payload per key, the
  last in file order (see :func:`last_per_key`);
* :func:`join_any_field` - no key column at all: the leftmost field of the
  record that equals *any* lookup key.

Skew: a handful of keys can hold most fact rows (two words lead 80% of the
person lines). Adaptive execution splits such partitions while a join runs. A
caller that knows the hot keys, for instance from :func:`hot_keys`, can have
them dealt over several buckets from the start; only their lookup rows are
replicated. Null keys of a left join meet nothing, so they are spread over all
partitions. Broadcasts happen only behind a size check, with a shuffle join
beyond it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.functions.text import first_in

# Default limits for putting a lookup side into a broadcast.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Share of the fact rows read to find hot keys.
HOT_KEY_SAMPLE = 0.01
# Most lookup keys turned into an in-memory set for the any-field join.
ANY_FIELD_MAX_KEYS = 1_000

SALT = "_salt"


def last_per_key(
    lookup: DataFrame,
    key: str = "key",
    payload: str = "payload",
    order: str = "ord",
) -> DataFrame:
    """One row per key with the payload of its last line in ``order``.

    A hash aggregation with a map-side partial step, so a key repeated on
    many lines never gathers in one task. Not ``dropDuplicates``, whose
    choice of survivor is arbitrary.
    """
    return lookup.groupBy(key).agg(
        F.max_by(payload, order).alias(payload),
        F.max(order).alias(order),
    )


def fits_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of text.

    One pass over ``df``; each task sends one row with its count and size.
    """
    size_terms = [
        F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
        for f in df.schema.fields
    ]
    row_bytes = sum(size_terms[1:], size_terms[0]) if size_terms else F.lit(0)
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes + F.lit(16)).alias("b")).first()
    return probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(fact: DataFrame, on: str = "key", fraction: float = HOT_KEY_SAMPLE) -> dict:
    """Keys with over twice a shuffle partition's fair share of the rows, and the buckets each needs.

    Fewer than half as many keys as there are partitions can be that frequent. They are
    found in a sample, by one sketch per task; what the sample misses changes only the plan.
    This reads the facts once more, so it pays where the same keys are joined again and again.
    """
    # A sketch tracks up to a million keys.
    parts = min(_partitions(fact), 125_000)
    rows = fact.where(F.col(on).isNotNull()).select(F.col(on).alias("k")).sample(fraction, seed=1)
    # The sketch's counts are off by less than half a fair share.
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(k, {parts}, {8 * parts})").alias("top")).first()
    return {r["item"]: math.ceil(r["count"] * parts / found["n"]) for r in found["top"] or [] if r["count"] * parts > 2 * found["n"]}


def _spread_join(fact: DataFrame, lookup: DataFrame, on: str, how: str, hint: str | None, hot: Mapping | None) -> DataFrame:
    """Equi-join on ``on`` with the ``hot`` keys and null keys spread over buckets.

    A fact row's bucket follows from its place in its input split, so equal rows part
    ways and a repeated task deals its rows as before.
    """
    buckets = F.lit(1)
    if hot:
        buckets = F.coalesce(F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])[F.col(on)], buckets)
    if hot or how == "left":
        of_row = F.when(F.col(on).isNull(), F.lit(_partitions(fact))).otherwise(buckets)
        fact = fact.withColumn(SALT, F.pmod(F.monotonically_increasing_id(), of_row).cast("int"))
        lookup = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), buckets - 1)))
        return fact.join(lookup.hint(hint) if hint else lookup, [on, SALT], how).drop(SALT)
    return fact.join(lookup.hint(hint) if hint else lookup, on, how)


def join_sort_merge(fact: DataFrame, lookup: DataFrame, on: str = "key", hot: Mapping | None = None) -> DataFrame:
    """Many-to-many inner equi-join planned as a sort-merge join.

    Every lookup row of a key pairs with every fact row of that key. Both
    sides are shuffled on the key; sort-merge spills, so neither side has to
    fit in memory. ``hot`` names keys to split and the buckets of each; without it
    the facts are read once and skew is left to adaptive execution.
    """
    return _spread_join(fact, lookup, on, "inner", "merge", hot)


def join_shuffle_hash(fact: DataFrame, lookup: DataFrame, on: str = "key", hot: Mapping | None = None) -> DataFrame:
    """Many-to-many inner equi-join planned as a shuffled hash join.

    Same rows as :func:`join_sort_merge`. The lookup side of each partition
    is built into a hash table, so it suits a lookup much smaller than the
    facts but too large to broadcast.
    """
    return _spread_join(fact, lookup, on, "inner", "shuffle_hash", hot)


def join_sized(
    fact: DataFrame,
    last: DataFrame,
    on: str,
    how: str = "inner",
    small: bool | None = None,
    hot: Mapping | None = None,
) -> DataFrame:
    """Equi-join that broadcasts ``last`` only when it is known or checked to be small.

    ``small=None`` runs :func:`fits_broadcast`. Otherwise both sides shuffle
    on ``on``, with the ``hot`` keys split over salt buckets.
    """
    if small is None:
        small = fits_broadcast(last)
    if small:
        return fact.join(F.broadcast(last), on, how)
    return _spread_join(fact, last, on, how, None, hot)


def lookup_left(
    fact: DataFrame,
    lookup: DataFrame,
    on: str = "key",
    payload: str = "payload",
    order: str = "ord",
    small: bool | None = None,
    hot: Mapping | None = None,
) -> DataFrame:
    """Give every fact row its key's last payload, or null; keeps every row.

    The reduced lookup is broadcast when ``small`` is true or when it passes
    :func:`fits_broadcast`; otherwise both sides shuffle on the key, with the
    ``hot`` keys split.
    """
    last = last_per_key(lookup.select(on, payload, order), on, payload, order).drop(order)
    return join_sized(fact, last, on, "left", small, hot)


def join_broadcast(
    fact: DataFrame,
    lookup: DataFrame,
    on: str = "key",
    payload: str = "payload",
    order: str = "ord",
    small: bool | None = None,
    hot: Mapping | None = None,
) -> DataFrame:
    """Inner join with the last payload per key: at most one row per fact row."""
    last = last_per_key(lookup.select(on, payload, order), on, payload, order).drop(order)
    return join_sized(fact, last, on, "inner", small, hot)


def join_any_field(
    fact: DataFrame,
    lookup: DataFrame,
    fields: str = "fields",
    key: str = "key",
    payload: str = "payload",
    order: str = "ord",
    max_keys: int = ANY_FIELD_MAX_KEYS,
) -> DataFrame:
    """Join each fact row on its leftmost field equal to any lookup key.

    No vocabulary applies: every lookup key counts, the empty string
    included, and later fields are tried when earlier ones match nothing.
    The last payload per key wins. At most one output row per fact row.

    With up to ``max_keys`` distinct keys, the keys become an in-memory set
    and the facts stay in place. Beyond that the fields are exploded with
    their positions, joined to the keys, and the leftmost match is kept for
    every row. Both ways give the same rows.
    """
    last = last_per_key(lookup.select(key, payload, order), key, payload, order).drop(order)
    few = last.limit(max_keys + 1).collect()
    if len(few) <= max_keys:
        known = fact.sparkSession.createDataFrame(few, last.schema)
        return fact.withColumn(key, first_in(fields, [r[key] for r in few])).join(F.broadcast(known), key)
    numbered = fact.select(F.monotonically_increasing_id().alias("_row"), F.struct(*fact.columns).alias("_fact"))
    exploded = numbered.select("_row", "_fact", F.posexplode(f"_fact.{fields}").alias("_pos", key))
    matched = join_sized(exploded, last, key)
    best = matched.groupBy("_row").agg(F.min_by(F.struct("_fact", key, payload), "_pos").alias("_m"))
    return best.select("_m._fact.*", f"_m.{key}", f"_m.{payload}")
