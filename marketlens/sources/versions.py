"""Tables that each run replaces whole, without disturbing their readers.

Every run writes a new folder, ``version-000001`` and so on, under the table's
path, and marks it when it is complete. Readers take the latest marked version. A
result that was read from an older one stays readable, and a failed run leaves no
mark, so the table stays as it was. Nothing is deleted here: let the storage expire
old versions once no reader can need them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

COMPLETE = "_COMPLETE"  # readers of a folder skip files that begin with an underscore


def _folder(spark: SparkSession, path: str):
    """The path and its filesystem, whichever the session can reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of all versions in ascending order, unfinished ones too."""
    folder, files = _folder(spark, table_path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(m[1]) for m in (re.fullmatch(r"version-(\d+)", name) for name in names) if m)


def versions(spark: SparkSession, table_path: str) -> list[str]:
    """Paths of the complete versions, oldest first."""
    paths = [f"{table_path.rstrip('/')}/version-{n:06d}" for n in _numbers(spark, table_path)]
    marks = [_folder(spark, f"{path}/{COMPLETE}") for path in paths]
    return [path for path, (mark, files) in zip(paths, marks) if files.exists(mark)]


def current(spark: SparkSession, table_path: str) -> str:
    """Path of the latest complete version."""
    complete = versions(spark, table_path)
    if not complete:
        raise FileNotFoundError(f"{table_path} has no complete version")
    return complete[-1]


def publish(spark: SparkSession, table_path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the path of a new version, then make it the current one; returns that path.

    ``write`` must refuse an existing path, as Spark's writers do by default: of
    two runs that take the same number, one then fails.
    """
    path = f"{table_path.rstrip('/')}/version-{max(_numbers(spark, table_path), default=0) + 1:06d}"
    write(path)
    mark, files = _folder(spark, f"{path}/{COMPLETE}")
    files.create(mark).close()
    return path
