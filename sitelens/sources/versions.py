"""Output folders that are replaced as a whole.

Every run writes a new version, and readers only ever see the newest finished
one, so they never meet half of one run and half of another. A run that stopped
is taken up again: its finished steps are kept. One that failed for its input is
given up. Old versions stay on disk.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DONE, GIVEN_UP = "_DONE", "_GIVEN_UP"


def _path(spark: SparkSession, path: str):
    """(Hadoop path, its file system)."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _path(spark, path)
    return files.exists(found)


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Version folders, oldest first."""
    found, files = _path(spark, folder)
    return sorted(f.getPath().toString() for f in files.listStatus(found)) if files.exists(found) else []


def current(spark: SparkSession, folder: str) -> str | None:
    """The newest finished version in ``folder``, if there is one."""
    return next((v for v in reversed(_versions(spark, folder)) if exists(spark, f"{v}/{DONE}")), None)


def begin(spark: SparkSession, folder: str) -> str:
    """A new version in ``folder``, or the newest one if its run stopped before the end."""
    versions = _versions(spark, folder)
    if versions and not any(exists(spark, f"{versions[-1]}/{end}") for end in (DONE, GIVEN_UP)):
        return versions[-1]
    return f"{folder}/{time.time_ns():020d}"


def finish(spark: SparkSession, version: str, end: str = DONE) -> None:
    """Let readers switch to ``version``; with GIVEN_UP, let the next run start afresh instead."""
    found, files = _path(spark, f"{version}/{end}")
    files.create(found, True).close()


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A version to write in; it becomes the current one if the block ends well, and is given up on a ValueError."""
    version = begin(spark, folder)
    try:
        yield version
    except ValueError:
        finish(spark, version, GIVEN_UP)
        raise
    finish(spark, version)


def step(spark: SparkSession, path: str, build: Callable[[], DataFrame], needs_rows: str = "") -> DataFrame:
    """The table that ``build`` gives, written to ``path`` unless an earlier try has finished it, and read back.

    With ``needs_rows`` an empty table is an error of that text.
    """
    marker = f"{path}{DONE}"
    if exists(spark, marker):
        schema = StructType.fromJson(json.loads(spark.read.text(marker, wholetext=True).first()[0]))
        return spark.read.schema(schema).parquet(path)
    built = build()
    built.write.mode("overwrite").parquet(path)
    written = spark.read.schema(built.schema).parquet(path)
    if needs_rows and written.isEmpty():
        raise ValueError(needs_rows)
    found, files = _path(spark, marker)
    out = files.create(found, True)
    out.write(bytearray(built.schema.json().encode()))
    out.close()
    return written
