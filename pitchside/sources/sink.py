"""Writing finished reports so that other tools can read them.

``write_report`` writes a folder as Parquet or CSV and replaces its content.
``publish`` writes each version of an output to a folder of its own and puts it
in use once it is whole; ``published`` says which one is in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.sources import versions

# CSV layout: a header row, fields quoted with '"', quotes doubled inside
# quoted fields, \N for a null so that an empty string survives, and no
# trimming of leading or trailing spaces. A text that looks like the null, or
# like such a text already written this way, gets one backslash more.
NULL_LIKE = r"^(\\+N)$"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}

FORMATS = ("parquet", "csv")


def _csv_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.regexp_replace(n, pattern, replacement).alias(n) if n in texts else F.col(n) for n in df.columns])


def _save(df: DataFrame, path: str, fmt: str, mode: str) -> None:
    if fmt == "csv":
        _csv_texts(df, NULL_LIKE, r"\\$1").write.mode(mode).options(**CSV_OPTIONS).csv(path)
    else:
        df.write.mode(mode).parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes ``df`` to the folder ``path`` as Parquet or CSV, replacing what was there."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    _save(df, path, fmt, "overwrite")


def read_report(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Reads a folder written by ``write_report`` back with the report's declared types."""
    if fmt == "csv":
        written = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
        return _csv_texts(written, r"^\\(\\+N)$", "$1")
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> tuple[str, int]:
    """Writes ``df`` as a new version of the output ``name`` and puts it in use.

    Returns the version's folder and the number of rows written. The version
    it replaces stays as it is, for runs that are still reading it.
    """
    spark = df.sparkSession
    path = versions.begin(spark, f"{root.rstrip('/')}/{name}")
    written = Observation()
    _save(df.observe(written, F.count(F.lit(1)).alias("rows")), path, fmt, "errorifexists")
    rows = written.get["rows"]
    versions.complete(spark, path, {"rows": rows})
    return path, rows


def published(spark: SparkSession, root: str, name: str) -> str:
    """The folder that holds the output ``name`` as last published."""
    version = versions.latest(spark, f"{root.rstrip('/')}/{name}")
    if version is None:
        raise FileNotFoundError(f"no output {name!r} under {root}")
    return version.path
