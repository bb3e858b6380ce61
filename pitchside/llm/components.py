"""Connected components of a graph given by its links, over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.text import saved


def _to_least(links: DataFrame) -> DataFrame:
    """Links (node, other), each ``other`` and ``node`` sent to the least neighbour of ``node``.

    Joining on the inverted node makes Spark deal out both sides afresh, so
    adaptive execution can split a node that has very many links.
    """
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.select(F.bitwise_not("node").alias("key"), "node", "other").join(
        least.select(F.bitwise_not("node").alias("key"), "least"), "key"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the least node it can reach: (node, component).

    ``links`` has two bigint columns, in either direction, repeats allowed;
    links with a null are ignored. Two steps alternate until nothing changes:
    every larger neighbour of a node is linked to the node's least neighbour,
    then every smaller one is. Both keep the components as they are and leave,
    in the end, one star around each component's least node. The number of
    turns grows with the logarithm of the graph's size; each turn's links are
    saved, so no turn repeats an earlier one.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = saved(links.distinct())
    mark = None
    while True:
        both = links.union(links.select("other", "node"))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = saved(large.where("node > other").distinct())
        moved = _to_least(large)
        small = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            moved.select("node", "least")
        )
        links = saved(small.where("node > other").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", "other").distinct()
            )
        mark = now
