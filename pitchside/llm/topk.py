"""Exact search for the highest inner products in three phases.

Vectors are cut into slices of their components, so a score is the sum of one
part per slice. First, each slice lists its highest parts for every query;
the best candidates among them are scored in full, and the k-th of those
scores is a floor that the true k-th score can't lie below. Then every slice
returns all vectors whose part reaches an even share of that floor: a vector
whose parts all stay below their share can't reach it. Last, these vectors are
scored in full, and the k highest are the answer.

Work is dealt out in blocks, a block of queries against a block of vectors
and one slice at a time, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.text import saved

SLICES = 2
# A query's highest parts that are scored in full for its floor, for each result wanted.
# More of them raise the floor, and fewer vectors reach their share of it.
LISTED = 16
# Vectors and queries in one block.
BLOCK = 8192
# Queries compared with a block of vectors at once.
AT_ONCE = 256
# A vector's copies are dealt over so many groups when their least ids are looked for.
SPREAD = 64


def whole_vectors(table: DataFrame, key: Column, vector: Column, scale: int) -> DataFrame:
    """(id, vector): each component times ``scale``, rounded down to a whole number.

    Rows without an id or a vector, or with a null or non-finite component, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return table.where(key.isNotNull() & F.coalesce(finite, F.lit(False))).select(key.alias("id"), scaled.alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _parts(choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares a block of queries with a block of vectors; ``choose`` marks the pairs to return."""

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(vectors):
            left, right = _matrix(queries["part"]), _matrix(vectors["part"])
            query, entry = queries["query"].to_numpy(), vectors["entry"].to_numpy()
            share = queries["share"].to_numpy()
            for i in range(0, len(left), AT_ONCE):
                parts = left[i : i + AT_ONCE] @ right.T
                row, column = np.nonzero(choose(parts, share[i : i + AT_ONCE]))
                found.append((query[i + row], entry[column], parts[row, column]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query", "entry", "part"), columns, strict=True)))

    return compare


def _highest(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Marks the k highest parts of each query; among equal ones, any."""

    def choose(parts: np.ndarray, _: np.ndarray) -> np.ndarray:
        marked = np.zeros(parts.shape, bool)
        best = np.argpartition(-parts, min(k, parts.shape[1]) - 1, axis=1)[:, :k]
        np.put_along_axis(marked, best, True, axis=1)
        return marked

    return choose


def _at_least(parts: np.ndarray, share: np.ndarray) -> np.ndarray:
    return parts >= share[:, None]


def _sliced(table: DataFrame, width: int, blocks: int, block: str) -> DataFrame:
    """One row per vector and slice, with the block it belongs to."""
    parts = F.array(*[F.slice("vector", i * width + 1, width) for i in range(SLICES)])
    return table.select(
        "*", F.posexplode(parts).alias("slice", "part"), F.pmod(F.xxhash64(table.columns[0]), F.lit(blocks)).alias(block)
    ).drop("vector")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the highest inner products for each query: (query_id, rank, vec_id, score).

    ``vectors`` has (id, vector) with whole-number components and ids that
    differ; ``is_query`` is a condition on ``id``. Equal
    scores rank by id. A query with fewer than ``k`` other vectors gets all of
    them. Equal vectors are searched for as one, and only their k + 1 least ids
    can ever be returned.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return empty

    # Shorter vectors count as filled up with zeros.
    vectors = vectors.select("id", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))).alias("vector"))
    # Copies: each distinct vector once, with the least ids that have it.
    salted = Window.partitionBy("vector", F.pmod(F.xxhash64("id"), F.lit(SPREAD))).orderBy("id")
    few = vectors.withColumn("n", F.row_number().over(salted)).where(F.col("n") <= k + 1).drop("n")
    distinct = saved(
        few.groupBy("vector")
        .agg(F.slice(F.array_sort(F.collect_list("id")), 1, k + 1).alias("ids"))
        .select(F.col("ids")[0].alias("entry"), "vector", "ids")
    )
    wanted = saved(vectors.where(is_query).select(F.col("id").alias("query"), "vector"))
    entries, queries = distinct.count(), wanted.count()
    if not queries:
        return empty
    vector_blocks, query_blocks = math.ceil(entries / BLOCK), math.ceil(queries / BLOCK)
    width = math.ceil(width / SLICES)
    keys = ["slice", "vector_block", "query_block"]
    right = _sliced(distinct.select("entry", "vector"), width, vector_blocks, "vector_block").withColumn(
        "query_block", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)"))
    )

    def compared(shares: DataFrame, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
        left = _sliced(shares, width, query_blocks, "query_block").withColumn(
            "vector_block", F.explode(F.expr(f"sequence(0L, {vector_blocks - 1}L)"))
        )
        pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys))
        return pairs.applyInArrow(_parts(choose), "query long, entry long, part double")

    def scored(pairs: DataFrame) -> DataFrame:
        """Full scores of (query, entry), one row for each id that can be returned."""
        score = F.aggregate(
            F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x
        )
        return (
            pairs.join(wanted, "query")
            .join(distinct.select("entry", F.col("vector").alias("other"), "ids"), "entry")
            .select("query", score.cast("long").alias("score"), F.explode("ids").alias("id"))
            .where("id <> query")
        )

    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    # First phase: the highest parts of each slice, over all blocks, and a floor from their full scores.
    lists = compared(wanted.withColumn("share", F.lit(0.0)), _highest(k + 1))
    top = Window.partitionBy("query").orderBy(F.col("part").desc(), "entry")
    first = lists.withColumn("n", F.row_number().over(top)).where(F.col("n") <= LISTED * (k + 1))
    floor = (
        scored(first.select("query", "entry").distinct())
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == k)
        .select("query", (F.col("score") / SLICES).alias("share"))
    )
    # Second phase: all that reach their share; a query without a floor takes all vectors.
    shares = saved(wanted.join(floor, "query", "left").withColumn("share", F.coalesce("share", F.lit(float("-inf")))))
    enough = compared(shares, _at_least).select("query", "entry").distinct()
    # Third phase: full scores.
    return (
        scored(enough)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
    )
