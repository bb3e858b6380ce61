"""Removing passages that a corpus has already had, by prefix-partitioned suffix trees.

A passage is repeated if a window of WINDOW words starts earlier in the same
document or in one with a smaller id. Such windows are the deep nodes of a
suffix tree over all texts: suffixes that share their first WINDOW words meet
there. One tree over a corpus fits in no memory, so suffixes are divided by
prefixes, as long as it takes for a group to fit, and each group gets a tree of
its own.

Only few suffixes take part. Of the prefixes of one length in a window, the one
with the least hash is its anchor; equal windows have equal anchors, and
neighbouring windows mostly share one. Repeats within a chunk of documents are
found there. An anchor that only one chunk has can't lie in a window of
another, so only the text around the others is sent to the trees, and of that
only stretches with a window that the chunk hasn't had before.

A common phrase, or the end of a shared passage, stands in a different stretch
in every document. The stretches of each anchor are therefore counted first,
for all PREFIXES. Windows whose anchor has too many are divided by their anchor
of the next length, and in the end by all their words: equal windows still
meet, and each chunk sends a whole window once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

WINDOW = 20
# Words in a prefix, from the shortest on. The longest prefix is a whole window.
PREFIXES = (8, 14)
# Text in one chunk of documents, on average: at least so much, and more for very large corpora.
CHUNK_BYTES = 2 << 20
BALANCE_BYTES = 32
# Stretches of one anchor that may meet in one tree, to within a factor of two.
MOST_TOGETHER = 1000
# The lowest bits of an anchor are free for what is said about it.
NOTE = np.uint64(15)

STRETCH = np.dtype([("anchor", "u8"), ("doc", "i8"), ("row", "u4"), ("first", "u4"), ("windows", "u4")])
LOST = np.dtype([("row", "u4"), ("first", "u4"), ("after", "u4")])
FACTOR, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(factor: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, factor, np.uint64)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _prefixes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of so many words from each word on, but for the last ones."""
    count = len(words) - length + 1
    found = np.zeros(count, np.uint64)
    for i in range(length):
        found = found * np.uint64(FACTOR) + words[i : i + count]
    return _mixed(found)


class Chunk:
    """The words of some documents in a row, and the stretches of text around their anchors.

    Documents stand in order of id and text, so a chunk read again is the same.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"]
        self.order = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        split = [(t or "").encode("utf-8", "replace").split() for t in table["text"].to_pylist()]
        self.sizes = np.array([len(words) for words in split], np.int64)
        self.offsets = np.r_[0, np.cumsum(self.sizes)]
        self.text = b" ".join([word for words in split for word in words]) + b" "
        letters = np.frombuffer(self.text, np.uint8)
        self.ends = np.flatnonzero(letters == 32) if len(self.text) > 1 else np.empty(0, np.int64)
        self.starts = np.r_[0, self.ends[:-1] + 1] if len(self.ends) else self.ends
        self._anchors(letters)

    def _anchors(self, letters: np.ndarray) -> None:
        """Finds each window's anchors and joins neighbouring windows with the same ones.

        ``levels`` has, for each length of prefixes, the stretches and the number
        of each one's first window. Stretches of a longer prefix lie within those
        of the shorter ones.
        """
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        if len(row) < WINDOW:
            self.window, self.hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
            self.levels = [(np.empty(0, np.int64), np.empty(0, STRETCH))]
            return
        size = 1 << math.ceil(math.log2(len(letters) + 1))
        sums = np.r_[np.uint64(0), np.cumsum((letters + np.uint64(1)) * _powers(FACTOR, size)[: len(letters)])]
        words = _mixed((sums[self.ends] - sums[self.starts]) * _powers(INVERSE, size)[self.starts])
        # Each window's first word and hash.
        self.window = window = np.flatnonzero(row[: len(row) - WINDOW + 1] == row[WINDOW - 1 :])
        self.hashes = _prefixes(words, WINDOW)[window]
        self.levels = []
        new = np.arange(len(window)) == 0
        for length in PREFIXES:
            prefixes = _prefixes(words, length)
            least = np.lib.stride_tricks.sliding_window_view(prefixes, WINDOW - length + 1).argmin(axis=1)
            anchor = window + least[window]
            new[1:] |= anchor[1:] != anchor[:-1]
            first = np.flatnonzero(new)
            windows = np.diff(np.r_[first, len(window)])
            self.levels.append((first, self._placed(first, prefixes[anchor[first]] & ~NOTE, windows)))

    def _placed(self, first: np.ndarray, anchor: np.ndarray, windows: np.ndarray | int) -> np.ndarray:
        """Stretches that start with the windows numbered ``first``."""
        word = self.window[first]
        row = np.searchsorted(self.offsets, word, side="right") - 1
        placed = np.empty(len(first), STRETCH)
        placed["anchor"], placed["windows"] = anchor, windows
        placed["row"], placed["doc"], placed["first"] = row, self.order[row], word - self.offsets[row]
        return placed

    def texts(self, first: np.ndarray, windows: np.ndarray | int = 1) -> list[bytes]:
        """The words of so many windows from each of those numbered ``first`` on."""
        word = self.window[first]
        ends = self.ends[word + windows + (WINDOW - 2)]
        return [self.text[a:b] for a, b in zip(self.starts[word].tolist(), ends.tolist(), strict=True)]

    def anchor_counts(self) -> np.ndarray:
        """Every anchor once, noting the binary digits of its number of different stretches."""
        anchors = []
        for first, stretches in self.levels:
            last = first + stretches["windows"].astype(np.int64) - 1
            # The first and the last window hold all words of a stretch.
            ends = _mixed(self.hashes[first] * np.uint64(FACTOR) + self.hashes[last])
            anchors.append(stretches["anchor"][np.unique(ends, return_index=True)[1]])
        anchor, counts = np.unique(np.concatenate(anchors), return_counts=True)
        return anchor | np.minimum(np.frexp(counts)[1], int(NOTE)).astype(np.uint64)

    def repeats(self) -> np.ndarray:
        """For each window, whether it starts earlier in the chunk."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        later = np.flatnonzero(np.r_[False, hashes[1:] == hashes[:-1]][: len(order)])
        found = np.zeros(len(order), bool)
        found[order[later]] = [a == b for a, b in zip(self.texts(order[later]), self.texts(order[later - 1]), strict=True)]
        return found

    def sent(self, often: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Stretches around the anchors ``often``, with their texts.

        Each window goes by its shortest prefix that isn't noted as frequent, or
        else alone, by all its words.
        """
        new = ~self.repeats()
        frequent = often[(often & NOTE) > 0] & ~NOTE
        left = np.ones(len(new), bool)
        sent, texts = [], []
        for first, stretches in self.levels if len(new) else []:
            divided = np.isin(stretches["anchor"], frequent)
            whole = np.isin(stretches["anchor"], often) & ~divided & left[first] & np.logical_or.reduceat(new, first)
            sent.append(stretches[whole])
            texts += self.texts(first[whole], stretches["windows"][whole].astype(np.int64))
            left &= np.repeat(divided, stretches["windows"])
        single = np.flatnonzero(left & new)
        return np.concatenate([*sent, self._placed(single, self.hashes[single], 1)]), texts + self.texts(single)


def _dealt(part: np.ndarray, chunk: int, data: np.ndarray, texts: list[bytes] | None = None) -> pa.Table:
    """``data`` as one row for each part it belongs to."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    rows = list(zip(parts.tolist(), np.split(order, starts[1:]), strict=False))
    columns = {
        "part": pa.array([g for g, _ in rows], pa.int64()),
        "chunk": pa.array([chunk] * len(rows), pa.int64()),
        "data": pa.array([data[r].tobytes() for _, r in rows], pa.binary()),
    }
    if texts is not None:
        columns["texts"] = pa.array([b"\n".join([texts[i] for i in r.tolist()]) for _, r in rows], pa.binary())
    return pa.table(columns)


def _joined(table: pa.Table, kind: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(table["data"].to_pylist()), kind)


def _tree(suffixes: list[tuple[bytes, int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Windows, as (stretch, number of the window), that start earlier elsewhere.

    Each suffix has its first WINDOW words and where it starts: document, row,
    word, stretch. In sorted order the suffixes below a node of that depth
    stand together, the earliest first.
    """
    for _, node in groupby(sorted(suffixes), key=lambda s: s[0]):
        next(node)
        yield from ((stretch, word) for _, _, _, word, stretch in node)


def _repeated_windows(table: pa.Table) -> pa.Table:
    """Builds the trees of one group of suffixes and returns what is repeated, by chunk."""
    rows = [np.frombuffer(d, STRETCH) for d in table["data"].to_pylist()]
    stretches = np.concatenate(rows)
    chunk = np.repeat(table["chunk"].to_numpy(), [len(r) for r in rows])
    texts = [t for joined in table["texts"].to_pylist() for t in joined.split(b"\n")]
    order = np.lexsort((stretches["first"], stretches["row"], stretches["doc"], stretches["anchor"]))
    place = list(zip(*(stretches[n].tolist() for n in ("doc", "row", "first", "windows")), strict=True))
    lost: list[tuple[int, int, int]] = []
    for _, same in groupby(order.tolist(), key=stretches["anchor"].tolist().__getitem__):
        seen: dict[bytes, int] = {}
        for i in same:
            if seen.setdefault(texts[i], i) != i:
                lost.append((i, place[i][2], place[i][2] + place[i][3]))
        if len(seen) > 1:
            suffixes = []
            for text, i in seen.items():
                words = text.split(b" ")
                doc, row, first, windows = place[i]
                suffixes += [(b" ".join(words[w : w + WINDOW]), doc, row, first + w, i) for w in range(windows)]
            lost += [(i, word, word + 1) for i, word in _tree(suffixes)]
    found = np.empty(len(lost), LOST)
    which, found["first"], found["after"] = np.array(lost, np.int64).reshape(-1, 3).T
    found["row"] = stretches["row"][which]
    chunks, part = np.unique(chunk[which], return_inverse=True)
    dealt = _dealt(part, 0, found)
    return pa.table({"chunk": pa.array(chunks, pa.int64()), "data": dealt["data"]})


def chunk_bytes(corpus_bytes: int) -> int:
    """Text in one chunk of a corpus of that size.

    A window that every document has is sent once by each chunk, and all of
    them meet in one group. With chunks that grow as the square root of the
    corpus, so does that group: at 100 TB, chunks have 57 MB and there are
    fewer than two million.
    """
    return max(CHUNK_BYTES, math.isqrt(int(corpus_bytes) * BALANCE_BYTES))


def _in_chunks(docs: DataFrame, key: Column, text: Column) -> tuple[GroupedData, int]:
    """(doc_id, text) grouped by chunk, and the number of chunks."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, math.ceil(size / chunk_bytes(size)))
    number = F.pmod(F.xxhash64(key), F.lit(chunks)).alias("chunk")
    return docs.select(key.cast("long").alias("doc_id"), text.alias("text"), number).groupBy("chunk"), chunks


def _divided(dealt: GroupedData, chunks: int, most: int) -> DataFrame:
    """The stretches that other chunks may have too, by the part that builds their trees: (part, chunk, data, texts)."""

    def anchors(table: pa.Table) -> pa.Table:
        found = Chunk(table).anchor_counts()
        return _dealt((found & ~NOTE) % np.uint64(chunks), table["chunk"][0].as_py(), found)

    def shared(table: pa.Table) -> pa.Table:
        """For each chunk, those of its anchors that others have too, noting the frequent ones."""
        noted = _joined(table, "u8")
        found, which, counts = np.unique(noted & ~NOTE, return_inverse=True, return_counts=True)
        stretches = np.bincount(which, np.exp2((noted & NOTE).astype(float) - 1), len(found))
        often = found[counts > 1] | (stretches > most)[counts > 1].astype(np.uint64)
        of_chunk = [np.frombuffer(d, "u8") & ~NOTE for d in table["data"].to_pylist()]
        kept = [often[np.isin(often & ~NOTE, a)].tobytes() for a in of_chunk]
        return pa.table({"chunk": table["chunk"], "data": pa.array(kept, pa.binary())})

    def stretches(table: pa.Table, often: pa.Table) -> pa.Table:
        if not len(table):
            return _dealt(np.empty(0, np.int64), 0, np.empty(0, STRETCH), [])
        data, texts = Chunk(table).sent(_joined(often, "u8"))
        return _dealt(data["anchor"] % np.uint64(chunks), table["chunk"][0].as_py(), data, texts)

    part = "part long, chunk long, data binary"
    often = dealt.applyInArrow(anchors, part).groupBy("part").applyInArrow(shared, "chunk long, data binary")
    return dealt.cogroup(often.groupBy("chunk")).applyInArrow(stretches, f"{part}, texts binary")


def remove_repeats(docs: DataFrame, key: Column, text: Column) -> DataFrame:
    """Each document without the words of repeated windows: (doc_id, text, n_words, n_removed).

    ``key`` is a bigint; rows with a null key count as the last ones, and rows
    with equal keys as different documents in order of their text. The text
    comes back as its kept words with single spaces between them; a null or
    empty text gives an empty one. Windows are judged on the texts as given.
    """
    dealt, chunks = _in_chunks(docs, key, text)

    def cut(table: pa.Table, lost: pa.Table) -> pa.Table:
        """The documents of a chunk without their repeated windows."""
        chunk = Chunk(table)
        copies = chunk.window[chunk.repeats()]
        ranges = _joined(lost, LOST)
        starts = np.r_[chunk.offsets[ranges["row"]] + ranges["first"], copies].astype(np.int64)
        windows = np.r_[ranges["after"] - ranges["first"], np.ones(len(copies))].astype(np.int64)
        change = np.zeros(len(chunk.starts) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + windows + WINDOW - 1, -1)
        removed = np.cumsum(change[:-1]) > 0
        words = np.array(chunk.text[:-1].split(b" "), object)[: len(removed)]
        texts, counts = [], []
        for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:], strict=True):
            texts.append(b" ".join(words[a:b][~removed[a:b]]).decode("utf-8"))
            counts.append(int(removed[a:b].sum()))
        return pa.table(
            {"doc_id": chunk.ids, "text": pa.array(texts, pa.string()), "n_words": chunk.sizes, "n_removed": pa.array(counts, pa.int64())}
        )

    lost = _divided(dealt, chunks, MOST_TOGETHER).groupBy("part").applyInArrow(_repeated_windows, "chunk long, data binary")
    return dealt.cogroup(lost.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long"
    )
