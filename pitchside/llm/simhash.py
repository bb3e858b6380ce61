"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each says what most hashes of its word
shingles have there, so similar texts have fingerprints that differ in few
bits. Fingerprints within ``max_distance`` bits are found by hashing balls:
each one emits every value within half that distance of itself, and two balls
around close fingerprints meet in a common value. An odd distance has no half;
one block of bits is left out then, each of four in turn. One of the differing
bits lies in one of the blocks, and the rest is an even distance. Values that
meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.components import connected_components
from pitchside.llm.text import saved

BITS = 64
BLOCKS = 4
SEED = 42
# Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 for a text without words.

    A-Z count as lower case. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*columns, strict=False))), np.dtype("<u8")
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed bigint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return of(text)


def _ball(max_distance: int) -> list[tuple[int, int]]:
    """(bits kept, bits flipped) of every value that a fingerprint emits, as signed 64-bit numbers."""
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    every, width = (1 << BITS) - 1, BITS // BLOCKS
    left_out = [((1 << width) - 1) << (i * width) for i in range(BLOCKS)] if max_distance % 2 else [0]
    ball = []
    for block in left_out:
        bits = [1 << i for i in range(BITS) if not block >> i & 1]
        for flips in range(max_distance // 2 + 1):
            ball += [(signed(every ^ block), signed(sum(some))) for some in combinations(bits, flips)]
    return ball


def _differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits; of a signed number, only the absolute value's bits would count."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning(values: list[int], max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that join whatever the links within ``max_distance`` bits join, one fewer than the values at most."""
    rest = np.array(values, np.int64)
    while len(rest):
        edge, rest = [rest[0]], rest[1:]
        while edge and len(rest):
            value = edge.pop()
            near = _differing(rest, value) <= max_distance
            found, rest = rest[near], rest[~near]
            edge += list(found)
            yield from ((int(value), int(other)) for other in found)


def _links(max_distance: int):
    """Reads (key, fingerprint) sorted by both and yields links between fingerprints that share a key."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(last: int) -> pa.RecordBatch:
            """Of the whole groups before row ``last``."""
            starts = np.flatnonzero(np.r_[True, keys[1:last] != keys[: last - 1]]) if last else np.empty(0, np.int64)
            sizes = np.diff(np.r_[starts, last])
            two = starts[sizes == 2]
            a, b = values[two], values[two + 1]
            close = _differing(a, b) <= max_distance
            more = [
                link
                for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True)
                for link in _spanning(values[start : start + size], max_distance)
            ]
            c = np.array(more, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.r_[a[close], c[:, 0]]), pa.array(np.r_[b[close], c[:, 1]])], ["a", "b"]
            )

        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy()]
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield links(last)
            keys, values = keys[last:], values[last:]
        yield links(len(keys))

    return find


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to join all that differ in ``max_distance`` bits or fewer.

    ``fingerprints`` has one bigint column without repeats.
    """
    name = fingerprints.columns[0]
    ball = F.array(*[F.struct(F.lit(keep).alias("keep"), F.lit(flip).alias("flip")) for keep, flip in _ball(max_distance)])
    emitted = fingerprints.select(F.col(name).alias("value"), F.inline(ball)).select(
        F.col("value").bitwiseAND(F.col("keep")).bitwiseXOR(F.col("flip")).alias("key"), "value"
    )
    return (
        emitted.repartition("key")
        .sortWithinPartitions("key", "value")
        .mapInArrow(_links(max_distance), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, key: Column, text: Column, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Fingerprint and group of each document: (key, fingerprint, component).

    ``component`` is the least key that can be reached from the document over
    links between fingerprints of ``max_distance`` differing bits or fewer; a
    document without such links is a component of its own. Texts without words
    all have fingerprint 0 and so belong together. Null keys never name a
    component. Exact copies share one fingerprint and are counted once in the
    search, however many there are.
    """
    prints = saved(docs.select(key.alias("key"), fingerprint_column(text, shingle_words).alias("fingerprint")))
    first = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("first")))
    groups = connected_components(close_fingerprints(first.select("fingerprint"), max_distance))
    member = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    least = member.groupBy("group").agg(F.min("first").alias("component"))
    component = saved(member.join(least, "group").select("fingerprint", "component"))
    return prints.join(component, "fingerprint").select("key", "fingerprint", "component")
