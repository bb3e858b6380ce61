"""Repeated passages and near-duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchside.llm import simhash, substring_dedup
from pitchside.llm.components import connected_components

WORDS = [f"w{i}" for i in range(40)]
PASSAGE = " ".join(f"p{i}" for i in range(55))


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n", "one", "w " * 70, PASSAGE]
    for _ in range(30):
        words = rng.choices(WORDS, k=rng.randint(1, 90))
        if rng.random() < 0.4:
            words.insert(rng.randrange(len(words)), PASSAGE)
        texts.append(" ".join(words))
    return texts + rng.choices(texts, k=10)


def _without_repeats(rows: list[tuple[int, str | None]]) -> dict[int, tuple[str, int, int]]:
    seen, result = set(), {}
    for doc, text in sorted(rows):
        words = (text or "").split()
        removed = set()
        for i in range(len(words) - substring_dedup.WINDOW + 1):
            window = tuple(words[i : i + substring_dedup.WINDOW])
            if window in seen:
                removed |= set(range(i, i + substring_dedup.WINDOW))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in removed)
        result[doc] = (kept, len(words), len(removed))
    return result


@pytest.mark.parametrize("chunk_bytes", [200, 1 << 20])
def test_repeated_windows_equal_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(substring_dedup, "BALANCE_BYTES", 0)
    rows = list(enumerate(_texts(3)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, chunk string")
    found = substring_dedup.remove_repeats(docs, F.col("doc_id"), F.col("text")).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == _without_repeats(rows)


@pytest.mark.parametrize("most", [0, 4])
def test_frequent_anchors_lose_no_repeats(spark, monkeypatch, most):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 900)
    monkeypatch.setattr(substring_dedup, "BALANCE_BYTES", 0)
    monkeypatch.setattr(substring_dedup, "MOST_TOGETHER", most)
    rows = list(enumerate(_texts(8)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = substring_dedup.remove_repeats(docs, F.col("doc_id"), F.col("text")).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == _without_repeats(rows)


def test_a_passage_in_different_documents_makes_no_large_tree(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 100_000)
    rows = [(i, " ".join([*(f"a{i}x{j}" for j in range(30)), PASSAGE, *(f"b{i}x{j}" for j in range(30))])) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dealt, chunks = substring_dedup._in_chunks(docs, F.col("doc_id"), F.col("text"))
    sent = substring_dedup._divided(dealt, chunks, 50).select("data").collect()
    anchors = np.concatenate([np.frombuffer(r["data"], substring_dedup.STRETCH)["anchor"] for r in sent])
    assert 1 < chunks < 50
    assert 0 < np.unique(anchors, return_counts=True)[1].max() <= 100


def test_prefixes_grow_until_their_group_is_small(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 20_000)
    # Made-up texts: a passage that two have, a phrase with different words around it, and one passage in all of them.
    phrase = " ".join(f"q{j}" for j in range(9))
    rows = []
    for i in range(400):
        own = [" ".join(f"{name}{i // 2}x{j}" for j in range(25)) for name in "abc"]
        rows.append((i, f"z{i} {own[0]} y{i} {own[1]} {phrase} {own[2]} x{i} {PASSAGE} w{i} v{i}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dealt, chunks = substring_dedup._in_chunks(docs, F.col("doc_id"), F.col("text"))
    sent = substring_dedup._divided(dealt, chunks, 50).select("data").collect()
    anchors = np.concatenate([np.frombuffer(r["data"], substring_dedup.STRETCH)["anchor"] for r in sent])
    whole = substring_dedup.Chunk(docs.toArrow())
    by_length = [np.isin(anchors, stretches["anchor"]).sum() for _, stretches in whole.levels]
    by_length.append(np.isin(anchors, whole.hashes).sum())
    assert len(by_length) == 3 and min(by_length) > 0 and sum(by_length) == len(anchors)
    found = substring_dedup.remove_repeats(docs, F.col("doc_id"), F.col("text")).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == _without_repeats(rows)


def test_chunks_and_their_number_both_stay_small():
    assert substring_dedup.chunk_bytes(10**9) == substring_dedup.CHUNK_BYTES
    size = 100 * 10**12
    assert substring_dedup.chunk_bytes(size) < 64 << 20
    assert size / substring_dedup.chunk_bytes(size) < 2_000_000


def test_repeats_in_an_empty_table_and_without_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeats(empty, F.col("doc_id"), F.col("text")).count() == 0
    rows = spark.createDataFrame([(None, PASSAGE), (None, PASSAGE), (7, PASSAGE), (7, PASSAGE)], empty.schema)
    found = substring_dedup.remove_repeats(rows, F.col("doc_id"), F.col("text")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 55), (0, 55), (7, 0), (7, 55)]


def test_fingerprint_equals_its_definition():
    for text in _texts(5):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = (2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64))
        assert simhash.fingerprint(text, 3) == sum(1 << b for b, one in enumerate(bits) if one)


@pytest.mark.parametrize("distance", [2, 3])
def test_links_join_all_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(4):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    signed = sorted(int(v) for v in np.array(list(values), np.uint64).view(np.int64))
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "value long"), distance)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}

    group = {v: v for v in signed}
    for _ in signed:
        for a in signed:
            near = [group[b] for b in signed if bin((a ^ b) & (2**64 - 1)).count("1") <= distance]
            if min(near) < group[a]:
                group[a] = min(near)
    assert {v: found.get(v, v) for v in signed} == group


def test_long_chains_and_hubs_become_one_component(spark):
    chain = [(i, i + 1) for i in range(60)]
    hub = [(100, i) for i in range(101, 160)] + [(100, 100), (None, 3)]
    found = connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_near_duplicate_groups_of_odd_rows(spark):
    rows = [(5, "a b c d"), (2, "A b  c d"), (9, None), (8, ""), (None, "a b c d"), (5, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicates(docs, F.col("doc_id"), F.col("text")).collect()
    assert sorted((r["key"] or 0, r["component"]) for r in found) == [(0, 2), (2, 2), (5, 2), (5, 2), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0), F.col("doc_id"), F.col("text")).count() == 0
