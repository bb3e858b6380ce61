"""The language model: seatings against enumeration, probabilities that add up, better scores than single words'."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import pitman_yor

SCHEMA = "doc_id long, text string, score string"


def _scores(spark, rows, learned="doc_id % 5 <> 0", parts=3):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return pitman_yor.score_texts(docs, F.col("doc_id"), F.col("text"), F.expr(learned)).collect()


def _partitions(n: int):
    """Table sizes of every way to seat n customers."""
    if n == 0:
        yield []
        return
    for sizes in _partitions(n - 1):
        yield [*sizes, 1]
        for i in range(len(sizes)):
            yield [*sizes[:i], sizes[i] + 1, *sizes[i + 1 :]]


def test_ways_to_sit_equal_enumeration():
    discount = 0.3
    ways = pitman_yor._log_seatings(7, discount)
    for n in range(1, 8):
        total = Counter()
        for sizes in _partitions(n):
            total[len(sizes)] += math.prod(math.prod(j - discount for j in range(1, size)) for size in sizes)
        assert np.allclose([total[t] for t in range(1, n + 1)], np.exp(ways[n, 1 : n + 1]))


def test_tables_are_drawn_with_their_probability():
    """Four customers: the share of each number of tables over many draws, against the restaurant's own rule."""
    discount, strength, likely, others = 0.5, 1.0, 0.2, 3
    weight = Counter()
    for sizes in _partitions(4):
        opened = math.prod((strength + discount * (others + j)) * likely for j in range(len(sizes)))
        weight[len(sizes)] += opened * math.prod(math.prod(j - discount for j in range(1, size)) for size in sizes)
    n = 100_000
    drawn = pitman_yor.draw_tables(
        np.full(n, 4), np.full(n, others), np.full(n, likely), discount, strength, np.random.default_rng(1)
    )
    share = np.bincount(drawn, minlength=5)[1:] / n
    assert np.allclose(share, [weight[t] / sum(weight.values()) for t in range(1, 5)], atol=0.01)


def test_large_groups_sit_at_few_tables():
    customers = np.array([0, 1, 33, 1000, 100_000])
    tables = pitman_yor.draw_tables(customers, np.zeros(5), np.full(5, 0.01), 0.5, 1.0, np.random.default_rng(2))
    assert tables[0] == 0 and tables[1] == 1 and (tables[2:] >= 1).all() and (tables[2:] < customers[2:] / 10).all()


@pytest.mark.parametrize("entries", [pitman_yor.BUCKET_ENTRIES, 300])
def test_counts_and_single_word_scores(spark, monkeypatch, entries):
    """Also with many buckets, over which the pairs of the commonest word are spread."""
    monkeypatch.setattr(pitman_yor, "BUCKET_ENTRIES", entries)
    draw = np.random.default_rng(3)
    texts = [" ".join("and" if draw.random() < 0.3 else f"w{i}" for i in draw.zipf(1.5, 20) % 30) for _ in range(200)]
    learned = [(5 * i + 1, t, None) for i, t in enumerate(texts)]
    tested = [(10_000 + 5 * i, f"And {w}", None) for i, w in enumerate([*sorted({w for t in texts for w in t.split()}), "never"])]
    found = {r["key"]: r for r in _scores(spark, learned + tested)}

    counts = Counter(w for t in texts for w in t.split())
    total, words = sum(counts.values()) + len(texts), len(counts) + 1
    assert {r["train_tokens"] for r in found.values()} == {total}
    for key, text, _ in tested:
        occurrences = [counts[w] for w in text.lower().split()] + [len(texts)]
        assert math.isclose(found[key]["base_score"], sum(math.log10((c + 1) / (total + words + 1)) for c in occurrences))
        assert (found[key]["n_tokens"], found[key]["n_known"]) == (3, sum(c > 0 for c in occurrences))
        assert math.isfinite(found[key]["score"])


def test_all_words_after_one_have_probability_one():
    """One chunk and one bucket, straight through the steps that Spark deals out."""
    import pyarrow as pa

    # Made-up text of four words.
    text = b"a b a c a b b c a d a a b".split()
    words = {w: i for i, w in enumerate(dict.fromkeys([*text, pitman_yor.END]))}
    tokens = [np.array([words[w] for w in text] + [words[pitman_yor.END]], np.int32)]
    # Every known word after "a", then an unknown one: only their own probabilities are compared.
    learned = [True] + [False] * (len(words) + 1)
    following = [w for w in words] + [b"unknown"]
    words[b"unknown"] = len(words)
    tokens += [np.array([words[b"a"], words[w]], np.int32) for w in following]
    row = pitman_yor._chunk(0, words, list(range(len(tokens))), learned, tokens).to_pylist()[0]
    pairs = pitman_yor.Pairs(row, 1, {})
    letter = {
        "bucket": 0, "sender": 0, "first": pitman_yor.pack(pairs.words[pairs.context]),
        "second": pitman_yor.pack(np.ones(len(pairs.context), np.int32)),
        "third": pitman_yor.pack(pairs.words[pairs.word]), "fourth": pitman_yor.pack(pairs.counts),
    }
    key = (pa.scalar(0),)
    seated = pitman_yor._seat_pairs(1, 1)(key, pa.Table.from_pylist([letter], pitman_yor.ARROW_MAIL)).to_pylist()
    asked = {"bucket": 0, "sender": 0, "first": row["words"], "second": row["counts"]}
    about = [asked] + [m for m in seated if m["sender"] is None]
    parent = pitman_yor._seat_words(1)(key, pa.Table.from_pylist(about, pitman_yor.ARROW_MAIL)).to_pylist()
    sums = next(pitman_yor.unpack(m["first"]) for m in parent if m["sender"] is None)
    answers = [m for m in seated + parent if m["sender"] is not None]
    scored = pitman_yor._score_chunk(1, {}, sums)(
        pa.Table.from_pylist([row], pitman_yor.ARROW_CHUNKS), pa.Table.from_pylist(answers, pitman_yor.ARROW_MAIL)
    ).to_pylist()[1:]
    # All texts begin with "a"; summed over every second word, the probability of "a" after a start is left.
    start = sum(10 ** s["score"] for s in scored)
    alone = pitman_yor.unpack(next(m for m in parent if m["sender"] == 0)["fourth"])
    customers, tables = sums[2], sums[3]
    a = list(pairs.words).index(pitman_yor.xxhash.xxh64_intdigest(b"a"))
    own = {(c, w): i for i, (c, w) in enumerate(zip(pairs.context, pairs.word, strict=True))}
    end = list(pairs.words).index(pitman_yor.xxhash.xxh64_intdigest(pitman_yor.END))
    kept = pitman_yor.unpack(next(m for m in seated if m["sender"] == 0)["second"])[own[end, a]]
    opened = pitman_yor.unpack(next(m for m in parent if m["sender"] == 0)["third"])[end]
    count = pitman_yor.unpack(next(m for m in parent if m["sender"] == 0)["second"])[end]
    unknown = (pitman_yor.PARENT_STRENGTH + pitman_yor.PARENT_DISCOUNT * tables) / (sums[1] + 1)
    of_a = (alone[a] + unknown) / (pitman_yor.PARENT_STRENGTH + customers)
    begin = (kept + (pitman_yor.STRENGTH + pitman_yor.DISCOUNT * opened) * of_a) / (pitman_yor.STRENGTH + count)
    assert math.isclose(start, begin, rel_tol=1e-5)


def test_held_out_texts_score_better_than_by_single_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    scored = pitman_yor.score_texts(docs, F.col("doc_id"), F.col("text"), F.col("doc_id") % 7 != 2).where("not learned")
    score, base, tokens = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score / tokens > base / tokens + 0.3


def test_odd_texts(spark):
    assert _scores(spark, []) == []
    rows = [(1, None, "x"), (1, "", "x"), (None, "A b", "x"), (2, "a B " * 300_000, "x"), (2, "a b", None)]
    found = sorted(_scores(spark, rows), key=str)
    assert len(found) == 5 and all(math.isfinite(r["score"]) for r in found)
    by_length = {r["n_tokens"]: r for r in found}
    assert set(by_length) == {1, 3, 600_001} and by_length[3]["n_known"] == 3
    # Nothing learned: every token is as unlikely as any other.
    nothing = {r["n_tokens"]: r for r in _scores(spark, rows, learned="false")}
    assert nothing[3]["n_known"] == 0 and math.isclose(nothing[3]["score"], 3 * nothing[1]["score"], abs_tol=1e-9)
