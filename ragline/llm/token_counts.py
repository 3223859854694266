"""Exact histogram of encoded document lengths, from which every context limit is answered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragline.llm.tokens import token_lengths


def length_histogram(lengths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Answers for each length that occurs, taken as a context limit, from rows with ``n_tokens``.

    ``n_docs`` documents have exactly that length and ``n_longer`` more; the share
    ``quantile`` is at most as long. ``total_tokens`` counts the documents up to that
    length, and ``truncated_tokens`` all documents when longer ones are cut there.
    Between two lengths that occur, a limit L gives
    ``truncated_tokens + n_longer * (L - n_tokens)`` of the lower one.

    Only the histogram is ordered, and it has at most one row per length and group.
    An empty table gives no rows; a null group is a group.
    """
    counts = lengths.groupBy(*by, "n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    group = Window.partitionBy(*by)
    longer = group.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    shorter = group.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    n_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    sums = counts.withColumns({
        "n_longer": n_longer,
        "total_tokens": F.sum(F.col("n_docs") * F.col("n_tokens")).over(shorter),
        "n_all": F.sum("n_docs").over(group),
    })
    return sums.select(
        *by, "n_tokens", "n_docs", "n_longer",
        (1 - F.col("n_longer") / F.col("n_all")).alias("quantile"),
        "total_tokens",
        (F.col("total_tokens") + F.col("n_longer") * F.col("n_tokens")).alias("truncated_tokens"),
    )


def token_counts(docs: DataFrame, tokenizer: str, by: Sequence[str] = ()) -> DataFrame:
    """:func:`length_histogram` of the whole texts of ``docs``, encoded with ``tokenizer``."""
    return length_histogram(token_lengths(docs, tokenizer, by), by)
