"""Versions of a dataset, each in a folder of its own.

A version counts once its mark is written, after all its files; the latest
marked version is the one in use. So whenever a run is stopped, readers find
one whole version: the earlier one, or the new one. Nothing is moved, which on
object stores would be a copy, and a version that is being read stays as it is.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

MARK = "_complete"


@dataclass(frozen=True)
class Version:
    """``at`` is its begin in milliseconds; ``facts`` is what its writer noted, None while it is unfinished."""

    path: str
    at: int
    facts: dict | None = field(default=None, compare=False)


def _files(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _read_mark(spark: SparkSession, path: str) -> dict | None:
    where, files = _files(spark, f"{path}/{MARK}")
    if not files.exists(where):
        return None
    stream = files.open(where)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    except ValueError:  # The writer stopped within the mark.
        return None
    finally:
        stream.close()


def _begun(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Begin and path of all versions under ``folder``, the latest first."""
    where, files = _files(spark, folder)
    if not files.exists(where):
        return []
    names = [s.getPath().getName() for s in files.listStatus(where) if s.isDirectory()]
    return [(int(n.split("-")[0]), f"{folder}/{n}") for n in sorted(names, reverse=True) if n.split("-")[0].isdigit()]


def versions(spark: SparkSession, folder: str) -> list[Version]:
    """All versions under ``folder``, the latest first, unfinished ones included."""
    return [Version(path, at, _read_mark(spark, path)) for at, path in _begun(spark, folder)]


def latest(spark: SparkSession, folder: str) -> Version | None:
    """The version in use, or None."""
    every = (Version(path, at, _read_mark(spark, path)) for at, path in _begun(spark, folder))
    return next((version for version in every if version.facts is not None), None)


def begin(spark: SparkSession, folder: str) -> str:
    """The path of a new version, later than all others."""
    others = _begun(spark, folder)
    at = max(int(time.time() * 1000), others[0][0] + 1 if others else 0)
    return f"{folder}/{at:015d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, path: str, facts: dict) -> None:
    """Puts the written version in use."""
    where, files = _files(spark, f"{path}/{MARK}")
    stream = files.create(where, False)
    stream.write(bytearray(json.dumps(facts).encode()))
    stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder ``path``."""
    where, files = _files(spark, path)
    return files.exists(where)


def size(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``."""
    where, files = _files(spark, path)
    return files.getContentSummary(where).getLength()
