"""Finding the join key of a ragged record by value, wherever it sits in the line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.functions.text import first_in, first_in_line, position_in

# The seven gender words the person files use as join keys, matched exactly and case-sensitively.
GENDER_WORDS = ("Eunuch", "Female", "Intersex", "Male", "Non-Binary", "Transgender", "unknown")


def extract_key(
    fact: DataFrame,
    vocabulary: Sequence[str] = GENDER_WORDS,
    fields: str = "fields",
    out: str = "key",
    line: str | None = "line",
) -> DataFrame:
    """Add ``out``: the leftmost field exactly equal to a vocabulary word, else null.

    Every row is kept. Case, white space, quotes and byte-order marks count.
    When the raw comma-separated ``line`` column is present the key is read
    from it directly; otherwise from the ``fields`` array.
    """
    if line is not None and line in fact.columns and "" not in vocabulary:
        return fact.withColumn(out, first_in_line(line, vocabulary))
    return fact.withColumn(out, first_in(fields, vocabulary))


def filter_keyed(
    fact: DataFrame,
    vocabulary: Sequence[str] = GENDER_WORDS,
    fields: str = "fields",
    out: str = "key",
    line: str | None = "line",
) -> DataFrame:
    """Keep only rows holding a vocabulary word, each once, with its key."""
    return extract_key(fact, vocabulary, fields, out, line).where(F.col(out).isNotNull())


def key_position(
    fact: DataFrame,
    vocabulary: Sequence[str] = GENDER_WORDS,
    fields: str = "fields",
    out: str = "key_pos",
) -> DataFrame:
    """Add the 0-based position of the key field, or null when there is none."""
    return fact.withColumn(out, position_in(fields, vocabulary))
