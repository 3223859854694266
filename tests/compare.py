"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    base_dir = base_dir.removeprefix("file:")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = f"{base_dir}/{name}"
            if os.path.isdir(path):
                path = f"{path}/*.parquet"
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None) if value.utcoffset() is None else (value - value.utcoffset()).replace(tzinfo=None)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _coarse(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.4g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((str(type(v)), str(_coarse(v))) if v is not None else ("", "") for v in row)


def assert_same(df, base_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and the same bag of rows.

    Floats compare with a relative tolerance, since sums of doubles depend on
    the order of addition.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = sorted((tuple(_norm(v, 12) for v in r) for r in s_rows), key=_sort_key)
    right = sorted((tuple(_norm(v, 12) for v in r) for r in d_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b, rel):
            raise AssertionError(f"rows differ: spark {a} vs sql {b}")
    return len(left)
