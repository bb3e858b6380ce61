"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word that something follows is a restaurant, and each word that followed
it is a customer there, seated at a table with its like. A table's first guest
is sent on as a customer to the one parent restaurant that all contexts share,
so words seen after many different words become likely everywhere. Who opened
a table isn't known: seatings are drawn by Gibbs sampling, the customers of
one word at a time given all others, and the probabilities averaged over the
draws. A text's score is the sum of its words' log probabilities.

Counts come from the whole corpus, so no step may gather it:

1. Documents are written as chunks of word numbers, with each chunk's words.
2. A chunk's different pairs of neighbouring words are dealt to buckets by
   context. A context with more than its share of the corpus is dealt over
   several buckets by the second word. However often a pair occurs, a chunk
   sends it once.
3. Each bucket adds up its pairs, seats their customers, and answers every
   chunk in the order in which it asked. Meanwhile it keeps a copy of the
   parent restaurant with its own customers only.
4. Buckets of words add up the customers that the parent got, seat them, and
   answer the chunks too.
5. Each chunk scores its documents with the answers.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.text import shared_folder

# Words in a chunk, and different words or pairs in a bucket, on average. Both must fit in a task's memory.
CHUNK_WORDS = 2_500_000
BUCKET_ENTRIES = 1_500_000
# The model: discount and strength of the contexts' restaurants and of their parent.
DISCOUNT, STRENGTH = 0.8, 1.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 1.0
# Sweeps over all customers, and those of them, the last ones, whose seatings are averaged.
SWEEPS = 6
AVERAGED = 4
SEED = 31
# Up to so many customers of one word in one restaurant, the number of their tables is drawn exactly.
EXACT = 32

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Stands for the end of a text, and before its first word. No word contains a line feed.
END = b"\n"

CHUNKS = "chunk long, keys array<long>, learned array<boolean>, lengths array<int>, words binary, counts binary, tokens binary"
ARROW_CHUNKS = pa.schema(
    [("chunk", pa.int64()), ("keys", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32()))]
    + [(name, pa.binary()) for name in ("words", "counts", "tokens")]
)
# What chunks and buckets send each other: columns of numbers, packed. ``sender`` is the chunk that waits for an answer.
MAIL = "bucket int, sender long, first binary, second binary, third binary, fourth binary"
ARROW_MAIL = pa.schema(
    [("bucket", pa.int32()), ("sender", pa.int64())] + [(name, pa.binary()) for name in ("first", "second", "third", "fourth")]
)
SCORES = "key long, learned boolean, n_tokens long, n_known long, base_score double, score double"
ARROW_SCORES = pa.schema(
    [("key", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
    + [("base_score", pa.float64()), ("score", pa.float64())]
)


def pack(numbers: np.ndarray) -> bytes:
    """An array as compressed bytes, its length and type first."""
    head = np.array([len(numbers)], np.int64).tobytes() + numbers.dtype.str.encode()
    return head + pa.compress(np.ascontiguousarray(numbers).tobytes() or b"\0", codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    length, kind = int(np.frombuffer(data, np.int64, 1)[0]), np.dtype(data[8:11].decode())
    return np.frombuffer(pa.decompress(data[11:], max(1, length * kind.itemsize), codec="zstd", asbytes=True), kind, length)


def _chunk(number: int, words: dict[bytes, int], keys: list, learned: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
    """A chunk's row; its words are put in order of their hashes, so buckets take whole slices."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    lengths = np.array([len(t) for t in tokens])
    every = rank[np.concatenate(tokens)]
    counts = np.bincount(every[np.repeat(learned, lengths)], minlength=len(order)).astype(np.int32)
    row = {
        "chunk": number, "keys": keys, "learned": learned, "lengths": lengths.tolist(),
        "words": pack(hashes[order]), "counts": pack(counts), "tokens": pack(every),
    }
    return pa.RecordBatch.from_pylist([row], ARROW_CHUNKS)


def _write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, size = TaskContext.get().partitionId() << 32, 0
    words: dict[bytes, int] = defaultdict(lambda: len(words))
    keys, learned, tokens = [], [], []
    for batch in batches:
        for key, learn, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            found = (text.as_py() or b"").translate(LOWER).split() + [END]
            keys.append(key.as_py())
            learned.append(learn.as_py())
            tokens.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            size += len(found)
            if size >= CHUNK_WORDS:
                yield _chunk(number, words, keys, learned, tokens)
                words.clear()
                number, size, keys, learned, tokens = number + 1, 0, [], [], []
    if keys:
        yield _chunk(number, words, keys, learned, tokens)


def _slices(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the ascending ``hashes`` begins, and where the last ends."""
    borders = [(b << 64) // buckets for b in range(1, buckets)]
    return np.r_[0, np.searchsorted(hashes, np.array(borders, np.uint64)), len(hashes)]


class Pairs:
    """A chunk's different pairs of neighbouring words, in order of their bucket."""

    def __init__(self, row: dict, buckets: int, spread: dict[int, int]):
        self.words, tokens = unpack(row["words"]), unpack(row["tokens"])
        lengths = np.array(row["lengths"])
        before = np.r_[np.int32(0), tokens[:-1]]
        before[np.r_[0, np.cumsum(lengths)[:-1]]] = np.searchsorted(self.words, np.uint64(xxhash.xxh64_intdigest(END)))
        pairs, self.of_token = np.unique(before * np.int64(len(self.words)) + tokens, return_inverse=True)
        del before, tokens
        context, word = (part.astype(np.int32) for part in np.divmod(pairs, len(self.words)))
        del pairs
        wide = np.ones(len(self.words), np.uint64)
        for hashed, width in spread.items():
            at = np.searchsorted(self.words, np.uint64(hashed))
            if at < len(self.words) and self.words[at] == hashed:
                wide[at] = width
        # The low bits, as the high ones divide words among their own buckets.
        low = self.words & np.uint64(0xFFFFFFFF)
        bucket = (low[context] + low[word] % wide[context]) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.of_token = place[self.of_token]
        del place
        self.context, self.word = context[order], word[order]
        self.starts = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
        learned = np.repeat(np.array(row["learned"]), lengths)
        self.counts = np.bincount(self.of_token[learned], minlength=len(order)).astype(np.int32)


def _log_seatings(most: int, discount: float) -> np.ndarray:
    """Logarithms of the number of ways, weighted by the discount, to seat n customers at t tables: [n, t]."""
    ways = np.full((most + 1, most + 1), -np.inf)
    ways[1, 1] = 0.0
    for n in range(1, most):
        t = np.arange(1, n + 1)
        ways[n + 1, 1 : n + 1] = np.log(n - discount * t) + ways[n, 1 : n + 1]
        ways[n + 1, 1 : n + 2] = np.logaddexp(ways[n + 1, 1 : n + 2], ways[n, 0 : n + 1])
    return ways


def draw_tables(
    customers: np.ndarray, others: np.ndarray, likely: np.ndarray, discount: float, strength: float, random: np.random.Generator
) -> np.ndarray:
    """Tables for each word's customers, who all get up and sit down again while everyone else stays.

    ``others`` are the tables that other words have in the same restaurant,
    ``likely`` the parent's probability of the word. More than EXACT customers
    come in one by one at first, then in groups of a sixteenth of those seated.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    ways = _log_seatings(EXACT, discount)
    for n in range(2, EXACT + 1):
        rows = np.flatnonzero(customers == n)
        if len(rows):
            opened = np.log(strength + discount * (others[rows, None] + np.arange(n))) + np.log(likely[rows, None])
            weights = np.cumsum(opened, axis=1) + ways[n, 1 : n + 1]
            tables[rows] = 1 + np.argmax(weights + random.gumbel(size=weights.shape), axis=1)
    rows = np.flatnonzero(customers > EXACT)
    seated = 1
    while len(rows):
        group = np.minimum(max(1, seated // 16), customers[rows] - seated)
        new = (strength + discount * (others[rows] + tables[rows])) * likely[rows]
        tables[rows] += random.binomial(group, new / (new + seated - discount * np.minimum(tables[rows], seated)))
        seated += max(1, seated // 16)
        rows = rows[customers[rows] > seated]
    return tables


def _add_up(found: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(found, weights=numbers, minlength=size)


def _seat_pairs(buckets: int, word_buckets: int):
    """Answers for the chunks of one bucket of pairs, and what it tells the buckets of words."""

    def seat(key: tuple[pa.Scalar], mail: pa.Table) -> pa.Table:
        number, letters = key[0].as_py(), mail.sort_by("sender").to_pylist()
        contexts = [np.repeat(unpack(m["first"]), unpack(m["second"])) for m in letters]
        sizes = np.array([len(c) for c in contexts])
        context, word = np.concatenate(contexts), np.concatenate([unpack(m["third"]) for m in letters])
        # Words have 64-bit hashes, and pairs a mix of both.
        mixed = (context ^ (context >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
        _, first, of_row = np.unique(mixed, return_index=True, return_inverse=True)
        of_row = of_row.astype(np.int32)
        customers = _add_up(of_row, np.concatenate([unpack(m["fourth"]) for m in letters]), len(first)).astype(np.int64)
        letters = [m["sender"] for m in letters]
        context, word = context[first], word[first]
        del mixed, contexts, first
        places, place = np.unique(context, return_inverse=True)
        words, dish = np.unique(word, return_inverse=True)
        random = np.random.default_rng([SEED, number])
        tables, total = np.minimum(customers, 1), np.zeros(len(customers))
        for sweep in range(SWEEPS):
            sent = _add_up(dish, tables, len(words))
            likely = (sent + 0.5) / (sent.sum() + 0.5 * len(words))
            others = _add_up(place, tables, len(places))[place] - tables
            tables = draw_tables(customers, others, likely[dish], DISCOUNT, STRENGTH, random)
            total += tables if sweep >= SWEEPS - AVERAGED else 0
        total /= AVERAGED
        answers = np.split((customers - DISCOUNT * total).astype(np.float32)[of_row], np.cumsum(sizes)[:-1])
        sent = [
            {"bucket": None, "sender": sender, "first": pack(np.array([number], np.int32)), "second": pack(a)}
            for sender, a in zip(letters, answers, strict=True)
        ]
        # Tables per context, and customers per word for the parent, to the words' own buckets.
        for hashes, numbers, column in ((places, _add_up(place, total, len(places)), "third"), (words, _add_up(dish, total, len(words)), "fourth")):
            some = numbers > 0
            hashes, numbers = hashes[some], numbers[some].astype(np.float32)
            starts = _slices(hashes, word_buckets)
            sent += [
                {"bucket": b, "sender": None, "first": pack(hashes[i:j]), column: pack(numbers[i:j])}
                for b, (i, j) in enumerate(zip(starts, starts[1:], strict=False)) if j > i
            ]
        return pa.Table.from_pylist(sent, ARROW_MAIL)

    return seat


def _seat_words(word_buckets: int):
    """The parent restaurant's part in one bucket of words. Each chunk gets, for its words: occurrences, tables
    that the word's own restaurant has, and the parent's customers less discounts. One letter has the bucket's totals."""

    def seat(key: tuple[pa.Scalar], mail: pa.Table) -> pa.Table:
        number, letters = key[0].as_py(), mail.sort_by("sender").to_pylist()
        hashes = [unpack(m["first"]) for m in letters]
        words, of_row = np.unique(np.concatenate(hashes), return_inverse=True)
        starts = np.r_[0, np.cumsum([len(h) for h in hashes])]
        count, opened, customers = (np.zeros(len(words)) for _ in range(3))
        for m, i, j in zip(letters, starts, starts[1:], strict=False):
            for column, total in (("second", count), ("third", opened), ("fourth", customers)):
                if m[column]:
                    total += _add_up(of_row[i:j], unpack(m[column]), len(words))
        guests = np.maximum(np.rint(customers), customers > 0).astype(np.int64)
        random = np.random.default_rng([SEED, word_buckets, number])
        tables, total = np.minimum(guests, 1), np.zeros(len(words))
        likely = np.full(len(words), 1 / (1 + word_buckets * max(1, (count > 0).sum())))
        for sweep in range(SWEEPS):
            others = np.maximum(word_buckets * tables.sum() - tables, 0)
            tables = draw_tables(guests, others, likely, PARENT_DISCOUNT, PARENT_STRENGTH, random)
            total += tables if sweep >= SWEEPS - AVERAGED else 0
        total /= AVERAGED
        known = guests - PARENT_DISCOUNT * total
        sums = np.array([count.sum(), (count > 0).sum(), guests.sum(), total.sum()])
        sent = [{"bucket": number, "sender": None, "first": pack(sums)}]
        for m, i, j in zip(letters, starts, starts[1:], strict=False):
            if m["sender"] is not None:
                at = of_row[i:j]
                answer = {"second": pack(count[at].astype(np.int64)), "third": pack(opened[at].astype(np.float32)), "fourth": pack(known[at].astype(np.float32))}
                sent.append({"bucket": number, "sender": m["sender"], **answer})
        return pa.Table.from_pylist(sent, ARROW_MAIL)

    return seat


def _score_chunk(buckets: int, spread: dict[int, int], sums: np.ndarray):
    occurrences, known_words, guests, tables = sums

    def score(chunk: pa.Table, mail: pa.Table) -> pa.Table:
        row, letters = chunk.to_pylist()[0], mail.to_pylist()
        pairs = Pairs(row, buckets, spread)
        own = np.zeros(len(pairs.word), np.float32)
        for m in letters:
            if m["bucket"] is None:
                bucket = unpack(m["first"])[0]
                own[pairs.starts[bucket] : pairs.starts[bucket + 1]] = unpack(m["second"])
        of_words = sorted((m for m in letters if m["bucket"] is not None), key=lambda m: m["bucket"])
        count, opened, known = (np.concatenate([unpack(m[c]) for m in of_words]) for c in ("second", "third", "fourth"))
        unknown = (PARENT_STRENGTH + PARENT_DISCOUNT * tables) / (known_words + 1)
        parent = (known + unknown) / (PARENT_STRENGTH + guests)
        context = pairs.context
        likely = (own + (STRENGTH + DISCOUNT * opened[context]) * parent[pairs.word]) / (STRENGTH + count[context])
        tokens, lengths = unpack(row["tokens"]), np.array(row["lengths"])
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        base = np.log10((count + 1) / (occurrences + known_words + 1))
        return pa.table(
            [
                row["keys"], row["learned"], lengths,
                np.add.reduceat((count > 0)[tokens].astype(np.int64), starts),
                np.add.reduceat(base[tokens], starts),
                np.add.reduceat(np.log10(likely)[pairs.of_token], starts),
            ],
            schema=ARROW_SCORES,
        )

    return score


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, of which later steps read only the columns they need."""
    path = f"{shared_folder(df.sparkSession)}/language-model-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _crowded_contexts(chunks: DataFrame, total: int, buckets: int) -> dict[int, int]:
    """Over how many buckets the pairs of very common words are dealt.

    A word with two buckets' worth of the corpus has more than one bucket's
    worth in chunks where it is that common. So chunks name only such words, and
    the result has fewer words than there are buckets.
    """
    if buckets == 1:
        return {}

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpack(row["words"]), unpack(row["counts"])
                some = counts * buckets > counts.sum()
                yield pa.RecordBatch.from_arrays([words[some].view(np.int64), counts[some].astype(np.int64)], ["word", "count"])

    found = chunks.select("words", "counts").mapInArrow(common, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    rows = found.where(F.col("count") * buckets > total).collect()
    return {r["word"] % (1 << 64): math.ceil(r["count"] * buckets / total) for r in rows}


def score_texts(docs: DataFrame, key: Column, text: Column, learned: Column) -> DataFrame:
    """Log10 probability of every text under the model learned from those where ``learned`` is true.

    Returns one row per input row: ``key`` (a whole number, may be null or
    repeated), ``learned``, ``n_tokens`` (words and one end), ``n_known``
    (tokens met in learned texts), ``train_tokens``, ``base_score`` (the score
    under single words' frequencies, one added to each) and ``score``. Words
    are compared without the case of A to Z, by 64-bit hashes. A null text is an
    empty one; an empty table gives an empty result. Without any learned text
    all words are equally unlikely. A text must fit in a task's memory.
    """
    chunks = _written(
        docs.select(key.cast("long").alias("key"), F.coalesce(learned, F.lit(False)).alias("learned"), text.cast("binary").alias("text"))
        .mapInArrow(_write_chunks, CHUNKS)
    )
    tokens = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = word_buckets = 1 + tokens // (2 * BUCKET_ENTRIES)
    spread = _crowded_contexts(chunks, tokens, buckets)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = Pairs(row, buckets, spread)
                for b, (i, j) in enumerate(zip(pairs.starts, pairs.starts[1:], strict=False)):
                    if j > i:
                        new = np.r_[0, 1 + np.flatnonzero(np.diff(pairs.context[i:j]))]
                        letter = {
                            "bucket": b, "sender": row["chunk"],
                            "first": pack(pairs.words[pairs.context[i:j][new]]), "second": pack(np.diff(np.r_[new, j - i]).astype(np.int32)),
                            "third": pack(pairs.words[pairs.word[i:j]]), "fourth": pack(pairs.counts[i:j]),
                        }
                        yield pa.RecordBatch.from_pylist([letter], ARROW_MAIL)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpack(row["words"]), unpack(row["counts"])
                starts = _slices(words, word_buckets)
                letters = [
                    {"bucket": b, "sender": row["chunk"], "first": pack(words[i:j]), "second": pack(counts[i:j])}
                    for b, (i, j) in enumerate(zip(starts, starts[1:], strict=False)) if j > i
                ]
                yield pa.RecordBatch.from_pylist(letters, ARROW_MAIL)

    asked = chunks.select("chunk", "learned", "lengths", "words", "tokens").mapInArrow(ask_pairs, MAIL)
    seated = _written(asked.groupBy("bucket").applyInArrow(_seat_pairs(buckets, word_buckets), MAIL))
    about_words = chunks.select("chunk", "words", "counts").mapInArrow(ask_words, MAIL).union(seated.where("sender is null"))
    parent = _written(about_words.groupBy("bucket").applyInArrow(_seat_words(word_buckets), MAIL))
    totals = [unpack(r["first"]) for r in parent.where("sender is null").select("first").toLocalIterator()]
    sums = np.sum(totals, axis=0) if totals else np.zeros(4)
    answers = seated.where("sender is not null").union(parent.where("sender is not null"))
    return (
        chunks.drop("counts").groupBy("chunk").cogroup(answers.groupBy("sender"))
        .applyInArrow(_score_chunk(buckets, spread, sums), SCORES)
        .withColumn("train_tokens", F.lit(int(sums[0])).cast("long"))
    )
