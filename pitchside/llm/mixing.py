"""Mixing sources to target weights by systematic sampling.

Every document expects the same number of copies as the others of its source:
the source's target divided by its size. The expected copies are summed along
the source, one random offset per source is added, and a document is emitted
once for every whole number that its step of the sum crosses. A random half of
the documents comes first, in order of rising size, then the other half in order
of falling size. So neighbours are alike in size, what one side of the longest
documents takes too much the other side tends to take too little, and the words
taken come close to the target, not only the number of documents.

The sum runs over blocks of a source: blocks are counted first, each block
gets the number of documents before it, and only documents of one block are
sorted together. A source that holds most of the corpus is spread over tens
of thousands of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.text import as_record

# A source may be repeated at most so many times.
MAX_REPEATS = 3
# Blocks of one source: size classes, eight to each doubling of the size, times SPREAD.
CLASSES_PER_DOUBLING = 8
MOST_CLASSES = 64 * CLASSES_PER_DOUBLING
SPREAD = 1024
# Offsets are multiples of 1 / STEPS from 0 up to 1, so adding them to whole copies is exact.
STEPS = 1 << 20


def source_targets(sizes: DataFrame, cap: int = MAX_REPEATS) -> DataFrame:
    """Target of each source: one row (source, is_null, source_size) in, with ``target`` added.

    In code point order, nulls last, sources weigh 1, 2, 3, 1, 2, 3 and so on.
    They share the total size by weight; a target stops at ``cap`` times the
    source's size and the rest is shared again among the others. In the end
    each target is min(cap * size, level * weight): ordered by cap * size /
    weight, the level is the largest quotient of what is left to share and the
    weight left to share it. One row per source passes here, never documents.
    """
    by_name = Window.orderBy("is_null", "source")
    weight = ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double")
    capped = F.col("source_size") * F.lit(float(cap))
    fill = Window.orderBy(F.col("capped") / F.col("weight"), "is_null", "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.select("*", weight.alias("weight"), capped.alias("capped"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("capped").over(before), F.lit(0.0))) / F.sum("weight").over(after),
        )
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("capped", F.col("level") * F.col("weight")))
        .select("source", "is_null", "source_size", "target")
    )


def mix_sources(docs: DataFrame, source: Column, size: Column, order: Column, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per input row: ``record`` (the row), ``size``,
    ``source_size``, ``target`` (both of its source) and ``copies``, 0 to 3.
    ``order`` breaks ties, so the same input gives the same mix. A null source
    is a source of its own; documents of size 0 may be taken but add nothing,
    and a source of size 0 has target 0. An empty table gives an empty result.
    """
    keys = ["source", "is_null", "size_class", "spread"]
    rows = docs.select(
        as_record(docs).alias("record"),
        F.coalesce(source, F.lit("")).alias("source"),
        source.isNull().alias("is_null"),
        size.cast("long").alias("size"),
        order.alias("order"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("half"), order), F.lit(2)) == 0).alias("rising"),
    ).withColumn("number", F.floor(F.log2(F.col("size") + 1.0) * CLASSES_PER_DOUBLING)).select(
        *["record", "source", "is_null", "size", "order"],
        F.when(F.col("rising"), F.col("size")).otherwise(-F.col("size")).alias("turn"),
        F.when(F.col("rising"), F.col("number") - MOST_CLASSES).otherwise(MOST_CLASSES - F.col("number")).cast("int").alias("size_class"),
        F.pmod(F.xxhash64(F.lit(seed), "order"), F.lit(SPREAD)).cast("int").alias("spread"),
    )
    blocks = rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum("size").alias("block_size"))
    sources = blocks.groupBy("source", "is_null").agg(F.sum("block_size").alias("source_size"))
    earlier = (
        Window.partitionBy("source", "is_null").orderBy("size_class", "spread")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = blocks.select(*keys, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")).join(
        source_targets(sources), ["source", "is_null"]
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source", "is_null"), F.lit(STEPS)) / float(STEPS)
    place = F.col("start") + F.row_number().over(Window.partitionBy(*keys).orderBy("turn", "order"))
    return (
        rows.join(starts, keys)
        .select("record", "size", "source_size", "target", rate.alias("rate"), offset.alias("offset"), place.alias("place"))
        .select(
            "record",
            "size",
            "source_size",
            "target",
            (
                F.floor(F.col("offset") + F.col("rate") * F.col("place"))
                - F.floor(F.col("offset") + F.col("rate") * (F.col("place") - 1))
            ).cast("int").alias("copies"),
        )
    )
