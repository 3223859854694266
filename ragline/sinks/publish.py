"""All-or-nothing publication of an output folder.

A job writes into a hidden staging folder beside its target and renames it
into place only once the write has committed. A stopped attempt therefore
leaves nothing at the target path, and a rerun publishes a complete folder.
A failed write removes its own staging folder; one left by a lost process stays
hidden (its name starts with a dot) and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging_path)`` and move the result to ``target`` when it completes.

    Fails if ``target`` already exists. Returns ``target``.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"output folder already exists: {target}")
    parent, _, name = target.rstrip("/").rpartition("/")
    # A leading underscore would not hide a name like batch_id=3: Spark takes it for a partition.
    staging = f"{parent}/.{name}.attempt-{uuid.uuid4().hex}"
    try:
        write(staging)
    except BaseException:
        remove_own(spark, staging)
        raise
    fs, src, jvm = _fs(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {target}")
    return target


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly under ``path``."""
    fs, hpath, _ = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]
    return [n for n in names if not n.startswith((".", "_"))]


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` on their file system; False if it could not be done."""
    fs, src, jvm = _fs(spark, source)
    return bool(fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)
