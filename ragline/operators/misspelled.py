"""Finding words that are spelled with one wrong character, by equality joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragline.functions.text import first_in
from ragline.operators.joins import ANY_FIELD_MAX_KEYS, join_sized


def _forms(text: Column, is_word: bool) -> Column:
    """Strings by which a field and a word meet exactly if one change of a character turns one into the other.

    Both leave out one character in turn. A replaced character is missing at the same place of both
    (``=``), one too many only in the field (``+``), and one too few only in the word (``-``).
    """
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))

    def without(mark: Column | None) -> Column:
        return F.transform(
            places,
            lambda i: F.concat(F.concat(F.lit("="), i.cast("string"), F.lit(":")) if mark is None else mark, F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)),
        )

    shortened, whole = ("-", "+") if is_word else ("+", "-")
    same = F.array(F.concat(F.lit("!"), text), F.concat(F.lit(whole), text))
    return F.array_distinct(F.concat(same, without(None), without(F.lit(shortened))))


def match_near_words(fact: DataFrame, words: Sequence[str], fields: str = "fields", max_words: int = ANY_FIELD_MAX_KEYS) -> DataFrame:
    """Rows with a field equal to one of ``words`` or one character away from it, with ``found`` and ``key``.

    ``found`` is the leftmost field equal to a word, else the leftmost near one; ``key`` is that word,
    of several near ones the first in code point order. One character inserted, deleted or
    replaced counts as near; two swapped ones don't. Each row comes out once, others are dropped.

    Rows with an equal field are found in place for up to ``max_words`` words. The fields of the
    others are joined with an index of all words with one character left out, so no field is
    compared with every word.
    """
    words = sorted(set(words))
    if not words:
        return fact.limit(0).select("*", F.lit("").alias("found"), F.lit("").alias("key"))
    exact = first_in(fields, words) if len(words) <= max_words else F.lit(None).cast("string")
    marked = fact.withColumn("_exact", exact)
    equal = marked.where(F.col("_exact").isNotNull()).select(*fact.columns, F.col("_exact").alias("found"), F.col("_exact").alias("key"))

    shortest, longest = min(map(len, words)) - 1, max(map(len, words)) + 1
    rest = marked.where(F.col("_exact").isNull()).select(F.monotonically_increasing_id().alias("_row"), F.struct(*fact.columns).alias("_fact"))
    each = rest.select("_row", "_fact", F.posexplode(f"_fact.{fields}").alias("_pos", "_field")).where(F.length("_field").between(shortest, longest))
    asked = each.withColumn("_form", F.explode(_forms(F.col("_field"), is_word=False)))
    known = fact.sparkSession.createDataFrame([(w,) for w in words], "_word string")
    index = known.select("_word", F.explode(_forms(F.col("_word"), is_word=True)).alias("_form"))
    near = join_sized(asked, index, "_form")
    best = near.groupBy("_row").agg(
        F.min_by(F.struct("_fact", "_field", "_word"), F.struct(F.col("_field") != F.col("_word"), "_pos", "_word")).alias("_best")
    )
    return equal.union(best.select("_best._fact.*", "_best._field", "_best._word"))
