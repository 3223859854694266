"""Column expressions for ragged delimited text.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """Quote ``sep`` for a Java regular expression."""
    if not sep:
        raise ValueError("separator must not be empty")
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split ``line`` at every ``sep`` and drop trailing empty fields.

    This is the classic ``String.split`` contract of line-oriented batch
    programs: ``a,b,,`` gives ``[a, b]``, ``a,,b`` gives ``[a, '', b]``,
    an empty line gives ``['']`` and a line made only of separators gives
    ``[]``. Nothing is trimmed, unquoted or case-folded.
    """
    line = _col(line)
    q = _quote(sep)
    # Trimming one character is much faster than a search for its last run.
    stripped = F.rtrim(line, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(line, f"(?:{q})+\\z", "")
    only_separators = (stripped == F.lit("")) & (line != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, q, -1)
    )


def first_in(fields: ColumnOrName, words: Sequence[str]) -> Column:
    """The leftmost element of ``fields`` that exactly equals one of ``words``, else null."""
    words = list(words)
    if not words:
        return F.lit(None).cast("string")
    return F.get(F.filter(_col(fields), lambda x: x.isin(words)), 0)


def first_in_line(line: ColumnOrName, words: Sequence[str], sep: str = ",") -> Column:
    """The leftmost field of ``line`` that exactly equals one of ``words``, else null.

    Same answer as ``first_in(split_fields(line, sep), words)`` for non-empty
    words, but one generated regular-expression scan instead of building an
    array of fields for every row.
    """
    words = [w for w in words if w]
    if not words:
        return F.lit(None).cast("string")
    q = _quote(sep)
    alternatives = "|".join(_quote(w) for w in words)
    found = F.regexp_extract(_col(line), f"(?:^|{q})({alternatives})(?={q}|\\z)", 1)
    return F.when(found != F.lit(""), found)


def position_in(fields: ColumnOrName, words: Sequence[str]) -> Column:
    """0-based position of the leftmost element of ``fields`` found in ``words``, else null."""
    words = list(words)
    if not words:
        return F.lit(None).cast("int")
    flags = F.transform(_col(fields), lambda x: x.isin(words))
    pos = F.array_position(flags, True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def batch_date(path: ColumnOrName) -> Column:
    """The date of the first path segment written exactly as ``YYYY-MM-DD``, else null."""
    text = F.regexp_extract(_col(path), r"(?:^|/)(\d{4}-\d{2}-\d{2})(?=/|$)", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


# A field without quotes, or one in double quotes whose inner ones are doubled.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'


def well_quoted(line: ColumnOrName) -> Column:
    """Whether double quotes occur only around whole fields, and doubled inside them."""
    return _col(line).rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def quoted_fields(line: ColumnOrName) -> Column:
    """The comma-separated fields of a line for which :func:`well_quoted` holds, without their outer quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(f",({_FIELD})"), F.lit(1))
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
