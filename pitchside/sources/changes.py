"""Snapshots that store only what changed in the source.

Each table is divided into ranges of the id by which new rows arrive. A range
is summed up by its number of rows and a digest of all its values. Ranges
whose digest is as in the last snapshot are taken over from it; only the
others are written anew. A snapshot lists where each of its ranges lies, so it
reads like a full copy, and older snapshots stay readable.

Ranges are kept as the first snapshot of a table laid them out. New ids then
fall into new ranges, and the ranges before them stay unchanged.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.schemas import SEASON_TABLES
from pitchside.sources import versions
from pitchside.sources.catalog import conform, table_path

# Rows in a range, on average. A snapshot lists one entry per range.
ROWS_PER_RANGE = 1_000_000
# The id by which a table's new rows follow its old ones.
RANGE_IDS = {"match_minutes": "match_id", "match_actions": "match_id", "attendance": "training_id"}
RANGE = "_range"


def _range_of(table: str, shift: int) -> Column:
    """Number of a row's range; rows without an id have a range of their own, the least."""
    return F.coalesce(F.shiftright(F.col(RANGE_IDS.get(table, "id")).cast("long"), shift), F.lit(-(1 << 63)))


def _layout(source: DataFrame, table: str, rows_per_range: int) -> int:
    """Low bits of an id that don't matter for its range."""
    key = F.col(RANGE_IDS.get(table, "id")).cast("decimal(20,0)")
    rows, span = source.agg(F.count(key), F.max(key) - F.min(key)).first()
    return max(0, math.ceil(math.log2(max(1, int(span or 0)) * rows_per_range / max(1, rows)))) if rows else 0


def _digests(rows: DataFrame, columns: list[str]) -> dict[int, tuple[int, int, int]]:
    """Per range: number of rows, and the sums of both halves of their hashes.

    A hash skips nulls, so each value goes in with whether it is one.
    """
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    halves = rows.select(RANGE, F.xxhash64(*values).alias("hash")).select(
        RANGE, F.col("hash").bitwiseAND(0xFFFFFFFF).alias("low"), F.shiftrightunsigned("hash", 32).alias("high")
    )
    found = halves.groupBy(RANGE).agg(F.count("*"), F.sum("low"), F.sum("high"))
    return {r[0]: (r[1], r[2], r[3]) for r in found.toLocalIterator()}


def _read_ranges(spark: SparkSession, facts: dict, ranges: list[str] | None = None) -> DataFrame:
    """Rows of a table of a snapshot, or of some of its ranges."""
    schema = T.StructType.fromJson(facts["schema"])
    paths = [path for number, (path, *_) in facts["ranges"].items() if ranges is None or number in ranges]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _surplus(new: DataFrame, old: DataFrame) -> tuple[int, int]:
    """Rows that only ``new`` and only ``old`` has; rows count as often as they occur."""
    both = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    more = both.groupBy(*new.columns).agg(F.sum("_sign").alias("_more"))
    added, removed = more.agg(F.sum(F.greatest("_more", F.lit(0))), F.sum(F.greatest(-F.col("_more"), F.lit(0)))).first()
    return added or 0, removed or 0


def _copy_changes(
    spark: SparkSession, source_root: str, table: str, target: str, previous: dict | None, rows_per_range: int
) -> tuple[dict, int, int]:
    """Writes the changed ranges of one table; returns what the snapshot notes of it, rows added and removed."""
    source = spark.read.parquet(table_path(source_root, table))
    gone_whole = 0
    if previous and T.StructType.fromJson(previous["schema"]) != source.schema:
        # With other columns or types, no row is as it was.
        gone_whole, previous = sum(rows for _, rows, *_ in previous["ranges"].values()), None
    shift = previous["shift"] if previous else _layout(source, table, rows_per_range)
    ranged = source.withColumn(RANGE, _range_of(table, shift))
    known = {int(number): tuple(digest) for number, (_, *digest) in previous["ranges"].items()} if previous else {}
    found = _digests(ranged, source.columns)
    changed = [number for number, digest in found.items() if known.get(number) != digest]
    gone = [str(number) for number in known if number not in found]

    kept = {str(n): previous["ranges"][str(n)] for n in found if n not in set(changed)} if previous else {}
    facts = {"schema": source.schema.jsonValue(), "shift": shift, "ranges": kept}
    if changed:
        # The hint deals out large ranges over several tasks and joins small ones.
        ranged.where(F.col(RANGE).isin(changed)).hint("rebalance", RANGE).write.partitionBy(RANGE).parquet(target)
        # What counts is what was written, also if the source has changed since its digests were taken.
        written = spark.read.schema(T.StructType([*source.schema.fields, T.StructField(RANGE, T.LongType())])).parquet(target)
        for number, digest in _digests(written, source.columns).items():
            facts["ranges"][str(number)] = [f"{target}/{RANGE}={number}", *digest]
    numbers = [str(n) for n in changed]
    before = _read_ranges(spark, previous, [*numbers, *gone]) if previous else source.limit(0)
    added, removed = _surplus(_read_ranges(spark, facts, numbers), before) if changed or gone else (0, 0)
    return facts, added, removed + gone_whole


def snapshot_changes(
    spark: SparkSession, source_root: str, root: str, rows_per_range: int = ROWS_PER_RANGE, parallel_tables: int = 4
) -> DataFrame:
    """Takes a snapshot of the eight season tables and reports its changes since the last complete one.

    One row per table: ``table_name``, ``rows``, and how many rows were
    ``added`` and ``removed``; a changed row counts in both. Rows are compared
    in all columns, null equal to null. The snapshot counts once all
    tables are written; after a stop the last one stays in use.
    """
    last = versions.latest(spark, f"{root.rstrip('/')}/snapshot")
    path = versions.begin(spark, f"{root.rstrip('/')}/snapshot")

    def copy(table: str) -> tuple[dict, int, int]:
        previous = last.facts[table] if last else None
        return _copy_changes(spark, source_root, table, table_path(path, table), previous, rows_per_range)

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        copied = dict(zip(SEASON_TABLES, pool.map(copy, SEASON_TABLES), strict=True))
    versions.complete(spark, path, {table: facts for table, (facts, _, _) in copied.items()})
    rows = [
        (table, sum(rows for _, rows, *_ in facts["ranges"].values()), added, removed)
        for table, (facts, added, removed) in copied.items()
    ]
    return spark.createDataFrame(rows, "table_name string, rows bigint, added bigint, removed bigint")


def read_snapshot(spark: SparkSession, root: str, version: versions.Version | None = None) -> dict[str, DataFrame]:
    """The tables of a snapshot, by default the latest, with their declared types, ready for any report."""
    version = version or versions.latest(spark, f"{root.rstrip('/')}/snapshot")
    if version is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return {t: conform(_read_ranges(spark, version.facts[t]), t, schema) for t, schema in SEASON_TABLES.items()}
