"""Byte-pair encoding and decoding of whole corpora with a published vocabulary.

The distinct words of a batch are encoded together. An index lists, for every
pair of neighbouring tokens that the vocabulary can merge, all its places in
the batch. Pairs are taken by rank, lowest first; merging one updates only the
lists of the pairs next to its places. Every text is then put together from
its words' tokens.

The vocabulary is a ``tokenizers`` file of the byte-level kind; results equal
that library's own.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

# How the byte-level kind cuts texts into words.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A word never runs on from a visible character into a space or a new line, so
# texts can be cut there first. Texts with other white space are left to WORDS alone.
PARTS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Characters of text encoded at once, and parts remembered before starting afresh.
SLICE_CHARS = 8 << 20
REMEMBERED = 400_000
# Tokens or bytes put together at once.
JOINED = 1 << 20

# In a row of tokens: past a word's end, and merged into the token before.
END, GONE = 65535, 65534
NO_RANK = 1 << 30


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if visible, else the next one from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Ragged:
    """Rows of different lengths in one flat array; row i is flat[starts[i] : starts[i + 1]]."""

    flat: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(rows: list[np.ndarray], kind: type) -> Ragged:
        return Ragged(np.concatenate([np.empty(0, kind), *rows]), np.r_[0, np.cumsum([len(r) for r in rows], dtype=np.int64)])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def row(self, i: int) -> np.ndarray:
        return self.flat[self.starts[i] : self.starts[i + 1]]

    def extended(self, more: Ragged) -> Ragged:
        return Ragged(np.r_[self.flat, more.flat], np.r_[self.starts, more.starts[1:] + self.starts[-1]])

    def joined(self, picks: list[np.ndarray]) -> Ragged:
        """One row for each of ``picks``: the rows it names, one after another."""
        named = np.concatenate([np.empty(0, np.int32), *picks])
        sizes = self.starts[named + 1] - self.starts[named]
        ends = np.r_[0, np.cumsum(sizes)]
        flat = self.flat[np.arange(ends[-1]) + np.repeat(self.starts[named] - ends[:-1], sizes)]
        return Ragged(flat, ends[np.r_[0, np.cumsum([len(p) for p in picks], dtype=np.int64)]])


class Known:
    """Parts of texts met so far: their numbers, given in the order they are first asked for, and their tokens."""

    def __init__(self):
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.tokens = Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))


def _apart(at: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the places of a token doubled, those that remain when runs are paired off from the left."""
    kept, taken = [], -1
    for i, (a, b) in enumerate(zip(at.tolist(), gone.tolist(), strict=True)):
        if a != taken:
            kept.append(i)
            taken = b
    return at[kept], gone[kept]


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to ``most`` or less, one row at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if sizes:
        yield start, len(sizes)


class BytePairs:
    """A vocabulary read from the text of a ``tokenizers`` file; sent to the tasks as that text."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def _file(self) -> dict:
        return json.loads(self.definition)

    @cached_property
    def added(self) -> dict[str, int]:
        """Texts that are one token wherever they stand, such as the end-of-text mark."""
        return {t["content"]: t["id"] for t in self._file["added_tokens"]}

    @cached_property
    def _added_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")

    @cached_property
    def tokens(self) -> Ragged:
        """The bytes of every token, by its number."""
        letters = _byte_letters()
        found = {i: bytes(letters[c] for c in t) for t, i in self._file["model"]["vocab"].items()}
        found |= {i: t.encode() for t, i in self.added.items()}
        return Ragged.of([np.frombuffer(found.get(i, b""), np.uint8) for i in range(max(found) + 1)], np.uint8)

    @cached_property
    def _of_byte(self) -> np.ndarray:
        vocab = self._file["model"]["vocab"]
        return np.array([vocab[letter] for letter, _ in sorted(_byte_letters().items(), key=lambda x: x[1])], np.int64)

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs as left * 65536 + right in order, their ranks, and by rank (left, right, merged token)."""
        vocab = self._file["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in self._file["model"]["merges"]]
        rows = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64)
        keys = rows[:, 0] << 16 | rows[:, 1]
        order = np.argsort(keys)
        return keys[order], order, rows

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NO_RANK."""
        keys, ranks, _ = self.merges
        wanted = left << 16 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], NO_RANK)

    def encode_words(self, words: list[str]) -> Ragged:
        """Tokens of each word, all words encoded together over one index of pairs."""
        data = [w.encode("utf-8", "replace") for w in words]
        ends = np.cumsum([len(d) for d in data], dtype=np.int64)
        n = int(ends[-1]) if len(ends) else 0
        # All words in one row; place n stands for whatever is outside a word.
        tokens = np.r_[self._of_byte[np.frombuffer(b"".join(data), np.uint8)], END]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[np.r_[0, ends]] = n

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Enters the pairs that start at ``places`` in the index."""
            ranks = self._ranks(tokens[places], tokens[after[places]])
            places, ranks = places[ranks < NO_RANK], ranks[ranks < NO_RANK]
            if len(ranks):
                order = np.argsort(ranks, kind="stable")
                places, ranks = places[order], ranks[order]
                cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
                for a, b, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist(), strict=False):
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(active, rank)
                    index[rank].append(places[a:b])

        add(np.arange(n))
        by_rank = self.merges[2].tolist()
        while active:
            rank = heapq.heappop(active)
            left, right, merged = by_rank[rank]
            at = index.pop(rank)
            at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
            gone = after[at]
            still = (tokens[at] == left) & (tokens[gone] == right)  # neither was merged meanwhile
            at, gone = at[still], gone[still]
            if left == right and len(at) > 1:
                at, gone = _apart(at, gone)
            tokens[at], tokens[gone] = merged, GONE
            following = after[gone]
            after[at], before[following] = following, at
            previous = before[at]
            add(np.concatenate([previous[previous < n], at]))
        kept = tokens[:n] != GONE
        return Ragged(tokens[:n][kept], np.r_[0, np.cumsum(kept)][np.r_[0, ends]])

    def encode_texts(self, texts: list[str], known: Known) -> Iterator[tuple[int, int, Ragged]]:
        """(first text, text after the last, their tokens), again and again. ``known`` is added to."""
        if len(known.number) > REMEMBERED:
            known.__init__()
        numbers = []
        for text in texts:
            parts: list[str] = []
            for i, stretch in enumerate(self._added_pattern.split(text) if self.added else [text]):
                if i % 2:
                    parts.append(stretch)
                else:
                    parts += (WORDS if OTHER_SPACE.search(stretch) else PARTS).findall(stretch)
            numbers.append(np.fromiter(map(known.number.__getitem__, parts), np.int32, len(parts)))
        new = list(islice(known.number, len(known.tokens.starts) - 1, None))
        words = [[p] if p in self.added else WORDS.findall(p) for p in new]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(chain(self.added, chain.from_iterable(words))))}
        encoded = Ragged.of([np.array([i]) for i in self.added.values()], np.int64).extended(
            self.encode_words([w for w in distinct if w not in self.added])
        )
        tokens = encoded.joined([np.array([distinct[w] for w in ws], np.int32) for ws in words])
        known.tokens = known.tokens.extended(Ragged(tokens.flat.astype(np.int32), tokens.starts))
        part_sizes = known.tokens.sizes
        sizes = [int(part_sizes[n].sum()) for n in numbers]
        for a, b in slices(sizes, JOINED):
            yield a, b, known.tokens.joined(numbers[a:b])

    def decode(self, ids: Ragged) -> Iterator[str]:
        """The text of each row of tokens; bytes that are no UTF-8 become U+FFFD."""
        data = self.tokens.joined([ids.row(i) for i in range(len(ids.starts) - 1)])
        for i in range(len(data.starts) - 1):
            yield data.row(i).tobytes().decode("utf-8", "replace")


def read_vocabulary(path: str) -> BytePairs:
    """The vocabulary in a ``tokenizers`` file on the driver's machine."""
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encode(docs: DataFrame, key: Column, text: Column, vocabulary: BytePairs) -> DataFrame:
    """(key, ids): the tokens of each text. A null text counts as empty and has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, known = BytePairs(shared.value), Known()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, last in slices([len(t) for t in texts], SLICE_CHARS):
                for a, b, ids in pairs.encode_texts(texts[first:last], known):
                    rows = pa.ListArray.from_arrays(pa.array(ids.starts.astype(np.int32)), pa.array(ids.flat))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first + a, b - a), rows], ["key", "ids"])

    rows = docs.select(key.alias("key"), text.alias("text"))
    return rows.mapInArrow(over, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """(key, ids, text): the text of each row of tokens; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            sizes = [n or 0 for n in pc.list_value_length(batch.column(1)).to_pylist()]
            for a, b in slices(sizes, JOINED):
                rows = batch.slice(a, b - a)
                flat = rows.column(1).flatten().to_numpy()
                texts = pairs.decode(Ragged(flat, np.r_[0, np.cumsum(sizes[a:b], dtype=np.int64)]))
                missing = rows.column(1).is_null()
                texts = pc.if_else(missing, None, pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), texts], ["key", "ids", "text"])

    key = encoded.schema["key"].dataType.simpleString()
    return encoded.select("key", "ids").mapInArrow(over, f"key {key}, ids array<int>, text string")
