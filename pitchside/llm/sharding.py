"""Shuffling a corpus into shards in two passes.

The first pass scatters documents over buckets by a seeded hash; a bucket
fits in memory. The second shuffles each bucket: its documents are numbered in
a fixed order, and a Fisher-Yates shuffle of those numbers gives each its new
place. Buckets follow one another, and the row of places is cut into shards
whose row counts are at most one apart. Each task writes the buckets that it
has shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.text import as_record

# Text in one bucket on average; one of its rows of numbers is all that must fit in memory whole.
BUCKET_BYTES = 4 << 20
# Buckets whose numbers one task shuffles.
BUCKETS_PER_TASK = 16
# Buckets whose row counts are added up together, before those of all such groups are.
BUCKETS_PER_SUM = 4096


def shuffle_into_shards(
    docs: DataFrame, key: Column, size: Column, shards: int = 8, seed: int = 29, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Places every document at random in one of ``shards`` shards.

    Returns one row per input row: ``record`` (the row), ``shard`` (from 0) and
    ``slot``, its place within the shard (from 0, without gaps). ``key`` should
    tell documents apart; together with ``seed`` it fixes the result. Null keys
    are allowed; rows repeated whole get places of their own. ``size`` is in
    bytes and sets the number of buckets only. An empty table gives an empty
    result.
    """
    rows, total = docs.agg(F.count("*"), F.sum(size)).first()
    buckets = max(1, math.ceil((total or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets))
    scattered = docs.select(as_record(docs).alias("record"), key.alias("key"), bucket.alias("bucket"))

    counts = docs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("group", F.floor(F.col("bucket") / BUCKETS_PER_SUM))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    within = F.sum("rows").over(before(Window.partitionBy("group").orderBy("bucket")))
    groups = counts.groupBy("group").agg(F.sum("rows").alias("rows")).select(
        "group", F.coalesce(F.sum("rows").over(before(Window.orderBy("group"))), F.lit(0)).alias("first")
    )
    # shuffle() draws from one random sequence per partition: a fixed number of
    # partitions in a fixed order makes a repeated task draw the same numbers.
    places = (
        counts.withColumn("start", F.coalesce(within, F.lit(0))).join(groups, "group")
        .select("bucket", "rows", (F.col("first") + F.col("start")).alias("start"))
        .repartition(math.ceil(buckets / BUCKETS_PER_TASK), "bucket")
        .sortWithinPartitions("bucket")
        .select("bucket", "start", F.shuffle(F.sequence(F.lit(0), F.col("rows") - 1), seed).alias("places"))
    )
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("key", F.xxhash64("record")))
    return (
        scattered.select("record", "bucket", number.alias("number"))
        .join(places, "bucket")
        .select("record", (F.col("start") + F.element_at("places", F.col("number"))).alias("place"))
        .select("record", "place", F.expr(f"int(place * {shards} div {max(rows, 1)})").alias("shard"))
        .select(
            "record",
            "shard",
            # The first place of shard s is the least p with p * shards >= s * rows.
            F.expr(f"place - (shard * {rows}L + {shards - 1}) div {shards}").alias("slot"),
        )
    )


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Writes the result of ``shuffle_into_shards`` as one folder per shard and returns what the files hold.

    A file's rows are in order of their slots. Each row keeps its slot, so that a
    shard can be read in order from all its files.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path).select(shuffled.columns)
