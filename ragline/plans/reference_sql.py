"""DuckDB statements that state, in plain SQL, what each query returns.

They run over the same Parquet tables registered as views under their own
names and serve as an independent check of the Spark plans. A query whose
result is approximate, random or a side effect has no statement here.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement stored as ``sql/<name>.sql`` beside the plans."""
    return resources.files("ragline.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all stored statements."""
    folder = resources.files("ragline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
