"""Interleaving sources so that every prefix of the mixture keeps their target weights.

Each source is cut into blocks of equal size. With weight w, its block number i (from 0)
may start at slot ``i / w`` and must be done by slot ``(i + 1) / w``. Taking the block
with the earliest deadline among those released (Pfair scheduling) keeps every source
within one block of its exact share after every slot. Weights are whole shares of a
period, so the schedule of one period, a small table, repeats for the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 16
PERIOD = 1000
# Documents of a source are dealt into groups of about so many for running sums.
GROUP_ROWS = 20_000


def source_shares(sizes: DataFrame, targets: Mapping[str, float] | None, power: float, period: int) -> DataFrame:
    """``source`` and ``share``, its slots in a period, for a table of ``source`` and ``bytes``.

    Weights are the ``targets``, or else ``bytes ** power``. A source always has a slot, so
    sources without a target come last but are kept; the period grows by what that adds.
    """
    if targets is None:
        weight = F.pow(F.greatest("bytes", F.lit(1)).cast("double"), F.lit(power))
    else:
        given = [F.when(F.col("source") == k, F.lit(float(v))) for k, v in targets.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    weighted = sizes.select("source", weight.alias("weight"))
    total = F.sum("weight").over(Window.partitionBy())
    part = F.when(total > 0, F.col("weight") / total).otherwise(F.lit(0.0))
    return weighted.select("source", F.greatest(F.lit(1), F.round(part * period)).cast("int").alias("share"))


def earliest_deadline_first(shares: Column, period: Column) -> Column:
    """The source taken at each slot of one period, as positions in the array ``shares``."""

    def step(state: Column, slot: Column) -> Column:
        # Slots are whole, so a release rounds down and a deadline rounds up.
        waiting = F.transform(state["done"], lambda n, s: F.when(
            F.floor(n * period / F.get(shares, s)) <= slot,
            F.struct(F.ceil((n + 1) * period / F.get(shares, s)).alias("deadline"), s.alias("s")),
        ))
        taken = F.array_min(waiting)["s"]
        return F.struct(
            F.transform(state["done"], lambda n, s: n + F.when(s == taken, 1).otherwise(0)).alias("done"),
            F.concat(state["taken"], F.array(taken)).alias("taken"),
        )

    start = F.struct(
        F.transform(shares, lambda _: F.lit(0)).alias("done"), F.lit([]).cast("array<int>").alias("taken"),
    )
    return F.aggregate(F.sequence(F.lit(0), period - 1), start, step, lambda state: state["taken"])


def mixing_schedule(shares: DataFrame) -> DataFrame:
    """One row per slot of a period: ``source``, ``turn`` (its slots before, in the period),
    ``slot``, ``share`` and ``period``. It has as many rows as the shares add up to."""
    listed = shares.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("all"))
    sized = listed.select("all", F.col("all.share").alias("shares")).where(F.size("all") > 0).withColumn(
        "period", F.aggregate("shares", F.lit(0), lambda a, b: a + b)
    )
    slots = sized.select("all", "period", F.posexplode(earliest_deadline_first(F.col("shares"), F.col("period"))).alias("slot", "s"))
    earlier = Window.partitionBy("s").orderBy("slot")
    return slots.select(
        F.get("all", F.col("s"))["source"].alias("source"), F.get("all", F.col("s"))["share"].alias("share"),
        (F.row_number().over(earlier) - 1).alias("turn"), "slot", "period",
    )


def mix_sources(
    docs: DataFrame,
    targets: Mapping[str, float] | None = None,
    power: float = 0.5,
    period: int = PERIOD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``mix_slot`` (bigint) and ``mix_place`` (bigint): sorted by both, they are the mixture.

    The slot belongs to the block of its source in which the document begins; the place is
    its first byte in the source. Every row is kept: when a source runs out, its slots stay
    empty and the others go on in their proportions. The order within a source is that of
    a hash. A null source is a source, a null text is empty; columns of these two names
    are replaced. Sources should number fewer than a few thousand, as the schedule lists them.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", "text").alias("h"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
    )
    # One group for each GROUP_ROWS rows of the table, so no window holds a whole source.
    groups = max(1, docs.count() // GROUP_ROWS)
    grouped = rows.withColumn("g", F.pmod("h", F.lit(groups)))
    sums = grouped.groupBy("source", "g").agg(F.sum("bytes").alias("group_bytes"))
    before = Window.partitionBy("source").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("source_"), F.col("g").alias("g_"),
        F.coalesce(F.sum("group_bytes").over(before), F.lit(0)).alias("group_start"),
    )
    inside = Window.partitionBy("source", "g").orderBy("h", "bytes").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        grouped.withColumn("place", F.coalesce(F.sum("bytes").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("source_")) & (F.col("g") == F.col("g_")), "left")
        .withColumn("place", F.col("place") + F.col("group_start"))
    )
    shares = source_shares(sums.groupBy("source").agg(F.sum("group_bytes").alias("bytes")), targets, power, period)
    schedule = mixing_schedule(shares)
    per_source = schedule.select(F.col("source").alias("source_s"), "share", "turn", "slot", "period")
    width = shares.select(F.col("source").alias("source_w"), F.col("share").alias("slots"))
    block = F.floor(F.col("place") / block_bytes)
    mixed = (
        placed.join(F.broadcast(width), F.col("source").eqNullSafe(F.col("source_w")))
        .withColumns({"cycle": F.floor(block / F.col("slots")), "in_cycle": F.pmod(block, "slots")})
        .join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("source_s")) & (F.col("in_cycle") == F.col("turn")))
    )
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_slot", "mix_place")]
    return mixed.select(*kept, (F.col("cycle") * F.col("period") + F.col("slot")).alias("mix_slot"), F.col("place").alias("mix_place"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """Rows laid out in the order of the mixture, for a writer that keeps the order of partitions."""
    return mixed.repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place")
