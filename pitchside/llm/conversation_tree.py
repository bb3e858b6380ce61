"""The prefix tree of a corpus of conversations: which openings are shared, and what sharing them saves.

Conversations often begin alike: the same system prompt, the same first
question. Every different sequence of first turns is a node of the tree, and
the conversations that begin with it are its members.

Most openings are a single conversation's own, and these need no exact
grouping. A count-min sketch of all prefix digests is taken first. Its
estimates are never too low, so an estimate of one proves that the prefix, and
with it the rest of the conversation, is nobody else's: that tail's nodes are
written where the conversation is. Only prefixes that may be shared are
grouped exactly. The sketch has a fixed largest size; in a corpus too big for
it, fewer tails are proven and more prefixes are grouped, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.text import saved, word_count

# Cells in each of the sketch's two rows: eight for each prefix, 2^27 at most (16 MB as bits).
CELLS_PER_PREFIX = 8
LEAST_CELLS = 1 << 16
MOST_CELLS = 1 << 27
# Bits in one of Spark's bitmaps.
BITMAP = 4096 * 8
# Conversation ids are joined to text in blocks of so many successive ids, a power of two.
ID_BLOCK_BITS = 12
NODE = ["depth", "high", "low"]


def _prefixes(turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column) -> DataFrame:
    """Per turn: conversation, depth, the 128-bit digest of all turns up to it, and its words.

    A digest is the exclusive or of the turns' hashes, each taken with its
    place, so it is a running aggregate that long conversations need no memory for.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    hashed = turns.select(
        conversation.cast("long").alias("conversation"),
        turn.alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("high"),
        F.xxhash64(F.lit(2), role, text).alias("low"),
        word_count(text).alias("words"),
    ).where("conversation is not null")
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "high", "low")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hashed.withColumn("depth", F.row_number().over(order)).select(
        "conversation",
        "depth",
        F.bit_xor(F.xxhash64("high", "depth")).over(so_far).alias("high"),
        F.bit_xor(F.xxhash64("low", "depth")).over(so_far).alias("low"),
        "words",
    )


def _may_be_shared(prefixes: DataFrame) -> Column:
    """True unless the sketch's estimate for a prefix is one."""
    wanted = CELLS_PER_PREFIX * prefixes.count()
    cells = min(max(LEAST_CELLS, 1 << wanted.bit_length()), MOST_CELLS)
    cell = F.explode(F.array(F.pmod("high", F.lit(cells)), F.pmod("low", F.lit(cells)) + cells))
    # Of a cell's count, only whether it is more than one matters.
    crowded = prefixes.select(cell.alias("cell")).groupBy("cell").count().where("count > 1")
    number, place = F.bitmap_bucket_number(F.col("cell") + 1), F.bitmap_bit_position(F.col("cell") + 1)
    bits = np.zeros(max(2 * cells, BITMAP) // 8, np.uint8)
    for row in crowded.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(place).alias("bits")).collect():
        start = (row["number"] - 1) * BITMAP // 8
        bits[start : start + BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    sketch = prefixes.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def crowded_twice(high: pd.Series, low: pd.Series) -> pd.Series:
        table, both = sketch.value, np.ones(len(high), bool)
        for row, digest in enumerate((high, low)):
            cell = digest.to_numpy() % cells + row * cells
            both &= (table[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return pd.Series(both)

    return crowded_twice("high", "low")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; the blocks of a node follow one another in order."""
    fields = [("depth", pa.int32()), ("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())]
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, high, low, ids in zip(*(batch.column(name).to_pylist() for name in [*NODE, "ids"]), strict=True):
            if (depth, high, low) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, high, low), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d, strict=True)) for d in done], pa.schema(fields))
    if node:
        last = dict(zip([*NODE, "ends_sha256"], (*node, digest.hexdigest()), strict=True))
        yield pa.RecordBatch.from_pylist([last], pa.schema(fields))


def _ends(path: DataFrame) -> DataFrame:
    """Per node where conversations end: the checksum of their ids, ascending, joined by commas.

    A checksum needs its input in order, so one task reads a node's ids; it gets
    them as text in blocks and keeps none of them.
    """
    ids = F.array_sort(F.collect_list("conversation")).cast("array<string>")
    blocks = (
        path.where("depth = length")
        .groupBy(*NODE, F.shiftright("conversation", ID_BLOCK_BITS).alias("block"))
        .agg(F.array_join(ids, ",").alias("ids"))
    )
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").drop("block")
    return ordered.mapInArrow(_list_digests, "depth int, high long, low long, ends_sha256 string")


def conversation_tree(
    turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column, known: DataFrame | None = None
) -> DataFrame:
    """The nodes of the prefix tree, the root (no turns, depth 0) included.

    ``turns`` has a row per turn; ``conversation`` is a whole number, and rows
    without one are left out. Turns are taken in order of ``turn``, nulls
    first; ties, also between repeated rows, are put in an order that depends
    on role and text alone. A null role or text counts as empty. ``known`` has
    one column with the ids of further conversations, which may have no turns.
    Without any conversation there is no node.

    A node is named by ``conv_id``, its least member, and ``depth``. Further
    columns: ``parent_conv_id`` (null for the root), ``n_convs`` members,
    ``n_children``, ``n_leaves`` (nodes without children under it, itself
    included), ``saved_tokens`` (words that need no second pass if every node
    under it is processed once instead of once for each member) and
    ``ends_sha256``, the checksum of the members that end here.
    """
    prefixes = saved(_prefixes(turns, conversation, turn, role, text))
    whole = Window.partitionBy("conversation")
    marked = prefixes.withColumn("shared", _may_be_shared(prefixes)).select(
        "*",
        F.max("depth").over(whole).alias("length"),
        F.min(F.when(~F.col("shared"), F.col("depth"))).over(whole).alias("own_from"),
    )
    marked = marked.withColumn("own_from", F.coalesce("own_from", F.col("length") + 1)).drop("shared")
    nothing = [F.lit(0).alias("depth"), F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low")]
    nothing.append(F.lit(0).cast("long").alias("words"))
    roots = marked.where("depth = 1").select("conversation", *nothing, "length", "own_from")
    if known is not None:
        ids = known.select(F.col(known.columns[0]).cast("long").alias("conversation")).distinct()
        silent = ids.where("conversation is not null").join(roots.select("conversation"), "conversation", "left_anti")
        roots = roots.union(silent.select("conversation", *nothing, F.lit(0), F.lit(1)))
    # Each conversation's way down the tree, as far as others may come along.
    path = saved(marked.where("depth < own_from").select(roots.columns).union(roots))

    members = path.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("conversation").alias("least"), F.count_if(F.expr("depth = length")).alias("ends")
    )
    every = path.where("depth = 0").agg(
        F.count("*").alias("n_convs"), F.min("conversation").alias("least"), F.count_if(F.expr("length = 0")).alias("ends")
    ).first()
    named = path.where("depth > 0").join(members, NODE).unionByName(
        path.where("depth = 0").select("*", *[F.lit(every[c]).cast("long").alias(c) for c in ("n_convs", "least", "ends")])
    )

    # A node belongs to its least member, which then owns the rest of its way too.
    # So each node is counted once, by its owner, at every node above it.
    upwards = Window.partitionBy("conversation").orderBy(F.col("depth").desc())
    below = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned, has_tail = F.col("least") == F.col("conversation"), F.col("own_from") <= F.col("length")
    counted = named.select(
        "*",
        F.lead("least").over(upwards).alias("parent"),
        F.coalesce(F.lag(owned).over(upwards), has_tail).cast("long").alias("child"),
        F.first(has_tail | (owned & (F.col("ends") == F.col("n_convs")))).over(below).cast("long").alias("leaf"),
        F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)).over(below).alias("saved"),
    )
    shared = (
        counted.groupBy(*NODE)
        .agg(
            F.min("least").alias("conv_id"),
            F.min("parent").alias("parent_conv_id"),
            F.min("n_convs").alias("n_convs"),
            F.sum("child").alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum("saved").alias("saved_tokens"),
        )
        .join(_ends(path), NODE, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
    )

    last = F.col("depth") == F.col("length")
    tails = (
        named.where("depth = own_from - 1 and own_from <= length")
        .select("conversation", "least", "own_from", "length", F.explode(F.sequence("own_from", "length")).alias("depth"))
        .select(
            F.col("conversation").alias("conv_id"),
            "depth",
            F.when(F.col("depth") == F.col("own_from"), F.col("least")).otherwise(F.col("conversation")).alias("parent_conv_id"),
            F.lit(1).cast("long").alias("n_convs"),
            F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"),
            F.sha2(F.when(last, F.col("conversation").cast("string")).otherwise("").cast("binary"), 256).alias("ends_sha256"),
        )
    )
    return shared.select(tails.columns).union(tails).withColumn("depth", F.col("depth").cast("long"))
