"""Column expressions for numeric tokens and dense vectors stored as arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragline.functions.text import ColumnOrName, _col

# Plain decimal spellings: integers, decimals with optional fraction, and exponents.
DECIMAL_BODY = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_RE = "^" + DECIMAL_BODY + r"\z"
# Textual non-finite values that parse as numbers but can never be coordinates.
NON_FINITE_WORD_RE = r"^[+-]?(?:NaN|Infinity)\z"
# Integer spellings for 64-bit coordinates.
INTEGER_BODY = r"[+-]?[0-9]+"
INTEGER_RE = "^" + INTEGER_BODY + r"\z"


def coordinate_tokens(tokens: ColumnOrName, labelled: bool) -> Column:
    """Every token but the last when the line ends with a label, else all tokens."""
    tokens = _col(tokens)
    if not labelled:
        return tokens
    return F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))


def token_problem(coords: ColumnOrName, dtype: str) -> Column:
    """``'not_a_number'`` or ``'non_finite'`` for the first failing kind, else null.

    ``dtype`` is ``'double'`` or ``'bigint'``. A bigint token must be an
    integer spelling that fits in 64 bits.
    """
    coords = _col(coords)
    if dtype == "bigint":
        bad = F.exists(coords, lambda t: ~t.rlike(INTEGER_RE) | t.try_cast("bigint").isNull())
        return F.when(bad, F.lit("not_a_number"))
    if dtype != "double":
        raise ValueError(f"dtype must be 'double' or 'bigint', not {dtype!r}")
    not_number = F.exists(coords, lambda t: ~(t.rlike(DECIMAL_RE) | t.rlike(NON_FINITE_WORD_RE)))
    non_finite = F.exists(
        coords,
        lambda t: t.rlike(NON_FINITE_WORD_RE)
        | F.isnan(t.try_cast("double"))
        | (F.abs(t.try_cast("double")) == F.lit(float("inf"))),
    )
    return F.when(not_number, F.lit("not_a_number")).when(non_finite, F.lit("non_finite"))


def line_pattern(dims: int, dtype: str, labelled: bool) -> str:
    """A regular expression a well-formed point line (trailing spaces removed) matches in full."""
    num = INTEGER_BODY if dtype == "bigint" else DECIMAL_BODY
    if labelled:
        return f"^(?:{num} ){{{dims}}}[^ ]+\\z"
    return f"^{num}(?: {num}){{{dims - 1}}}\\z"


def plain_line_pattern(dims: int, dtype: str, labelled: bool) -> str:
    """A regular expression for the usual well-formed point lines, whose numbers are too short to overflow.

    A match needs no further check. Other lines, such as those with long exponents, may be well formed too.
    """
    num = r"[+-]?[0-9]{1,18}+" if dtype == "bigint" else r"[+-]?(?:[0-9]{1,200}+(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2}+)?+"
    return f"^(?:{num} ){{{dims}}}[^ ]+ *\\z" if labelled else f"^{num}(?: {num}){{{dims - 1}}} *\\z"


def poison(values: Sequence[Column]) -> Column:
    """Null if any value is null, NaN if any is NaN or infinite, else 0.

    An unrolled sum of ``value * 0`` that stays in generated code, used to
    test a whole vector for finiteness in one expression.
    """
    total = None
    for v in values:
        term = v * F.lit(0)
        total = term if total is None else total + term
    return total


def parse_vector(coords: ColumnOrName, dtype: str) -> Column:
    """Cast validated coordinate tokens to ``array<dtype>``."""
    return _col(coords).cast(f"array<{dtype}>")


def squared_distance(features: ColumnOrName, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a literal centre.

    The sum is unrolled per dimension and accumulated left to right, so it
    stays inside whole-stage code generation and rounds the same way on every
    engine that adds one dimension at a time.
    """
    features = _col(features)
    total = None
    for i, c in enumerate(centre):
        # Null beyond the end: Spark may evaluate this before a filter on the length.
        diff = F.get(features, i).cast("double") - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    if total is None:
        raise ValueError("centre must have at least one coordinate")
    return total


def squared_distance_between(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Squared Euclidean distance between two array columns of equal length."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )
