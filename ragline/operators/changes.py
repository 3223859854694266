"""As-of joins: each row meets the change of its key that was in force at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragline.operators.joins import fits_broadcast

SLICE_SECONDS = 86_400


def join_in_force(
    fact: DataFrame,
    changes: DataFrame,
    on: str = "key",
    at: str = "arrived_at",
    since: str = "since",
    order: str = "ord",
    small: bool | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Every fact row with the columns of the latest change of its key up to its time ``at``, or nulls.

    A change holds from ``since``, that moment included, until the next one of its key; of changes
    that start together the last in ``order`` holds. So a later change never alters earlier rows.

    Each change becomes a span of time, and a row meets the one span that holds it. Few spans
    (``small``, or found so by :func:`ragline.operators.joins.fits_broadcast`) are broadcast. Others
    are repeated for each slice of time that they cover, and rows meet only those of their own key
    and slice: a long history is not tried change by change, and a hot key is split by time.
    """
    values = [c for c in changes.columns if c not in (on, since)]
    following = F.lead(since).over(Window.partitionBy(on).orderBy(since, order))
    spans = changes.where(F.col(on).isNotNull() & F.col(since).isNotNull()).select(
        F.col(on).alias("_on"), F.col(since).alias("_since"), following.alias("_until"), F.struct(*values).alias("_change")
    )
    holds = (F.col(on) == F.col("_on")) & (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    if fits_broadcast(spans) if small is None else small:
        return fact.join(F.broadcast(spans), holds, "left").select(*fact.columns, "_change.*")

    def slice_of(time):
        return F.floor(F.unix_seconds(time) / slice_seconds)

    first, last = fact.agg(F.min(slice_of(F.col(at))), F.max(slice_of(F.col(at)))).first()
    start, end = F.greatest(slice_of(F.col("_since")), F.lit(first)), F.least(F.coalesce(slice_of(F.col("_until")), F.lit(last)), F.lit(last))
    covered = spans.where(start <= end).withColumn("_covers", F.explode(F.sequence(start, end)))
    sliced = fact.withColumn("_slice", slice_of(F.col(at)))
    return sliced.join(covered, holds & (F.col("_slice") == F.col("_covers")), "left").select(*fact.columns, "_change.*")
