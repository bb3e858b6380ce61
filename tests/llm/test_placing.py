"""Mixing, sharding and vector search, each against a plain version."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from pitchside.llm import mixing, sharding, topk


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, s, int(rng.lognormal(4, 1)), "x") for i, s in enumerate(["b"] * 900 + ["a"] * 300 + [None] * 300 + ["c"] * 9)]
    rows.append((len(rows), "d", 0, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, record string")
    mix = lambda: mixing.mix_sources(docs, F.col("source"), F.col("size"), F.col("doc_id")).collect()
    found = mix()
    assert sorted(found) == sorted(mix()) and len(found) == len(rows)

    size = Counter()
    for _, source, n, _ in rows:
        size[source] += n
    target, left = {}, dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2], strict=True))
    while left:
        share = (sum(size.values()) - sum(target.values())) / sum(left.values())
        over = [s for s, w in left.items() if share * w > 3 * size[s]]
        target |= {s: 3 * size[s] for s in over} or {s: share * w for s, w in left.items()}
        left = {s: w for s, w in left.items() if over and s not in over}
    taken = Counter()
    for r in found:
        assert 0 <= r["copies"] <= 3
        assert abs(r["target"] - target[r["record"]["source"]]) < 1e-6
        taken[r["record"]["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in target.items())
    assert mixing.mix_sources(docs.limit(0), F.col("source"), F.col("size"), F.col("doc_id")).count() == 0


def test_every_document_of_a_low_rate_source_can_be_taken(spark):
    """Two hundred sources alike, each with its own offset and a rate of a quarter."""
    sizes = {0: [4 * n for n in range(1, 9)], 1: list(range(1, 9)), 2: list(range(1, 9))}
    rows = [(1000 * s + n, f"{s:03}", n) for s in range(600) for n in sizes[s % 3]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = Counter()
    for r in mixing.mix_sources(docs, F.col("source"), F.col("size"), F.col("doc_id")).where("copies > 0").collect():
        if int(r["record"]["source"]) % 3 == 0:
            assert abs(r["target"] * 4 - r["source_size"]) < 1e-6
            taken[r["size"]] += 1
    assert set(taken) == set(sizes[0]) and min(taken.values()) > 25


def test_written_shards_hold_what_was_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKETS_PER_SUM", 3)
    long = "long text " * 100_000
    rows = [(i, None if i % 9 == 0 else long if i == 5 else f"t{i}", i % 3) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    shuffled = sharding.shuffle_into_shards(docs, F.col("doc_id"), F.lit(100), bucket_bytes=1000)
    written = sharding.write_shards(shuffled, str(tmp_path / "shards"))
    assert written.dtypes == shuffled.dtypes
    found = written.collect()
    assert Counter(tuple(r["record"]) for r in found) == Counter(rows)
    assert sorted(found, key=str) == sorted(shuffled.collect(), key=str)
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, n) for s in range(8) for n in range(63 if s % 2 == 0 else 62)]
    # Neighbours in the input end up far apart.
    near = sum(abs(a["record"]["doc_id"] - b["record"]["doc_id"]) < 5 for a, b in zip(found, found[1:], strict=False))
    assert near < 30
    assert sharding.write_shards(shuffled.limit(0), str(tmp_path / "none")).count() == 0


def test_shards_hold_every_row_once(spark):
    rows = [(i if i % 50 else None, f"t{i % 7}", i) for i in range(1003)] + [(4, "t", 4)] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long")
    shuffle = lambda: sharding.shuffle_into_shards(docs, F.col("doc_id"), F.lit(100), bucket_bytes=5000).collect()
    found = shuffle()
    assert Counter(tuple(r["record"]) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    place = lambda rows: sorted((r["shard"], r["slot"], r["record"]["doc_id"] or 0) for r in rows)
    assert place(found) == place(shuffle())
    assert sharding.shuffle_into_shards(docs.limit(0), F.col("doc_id"), F.lit(1)).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 70)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (200, 7)).tolist() + [[0.25] * 7] * 60
    rows = list(enumerate(vectors)) + [(900, None), (1000, [1.0, None]), (1100, [float("nan")] * 7), (None, vectors[0])]
    table = topk.whole_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id"), F.col("embedding"), 1024
    )
    found = topk.top_k(table, F.col("id") % 20 == 0, 10).collect()
    whole = np.floor(np.array(vectors) * 1024)
    expected = []
    for query in range(0, len(vectors), 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:10]
        expected += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected
    assert topk.top_k(table.limit(0), F.col("id") == 0).count() == 0
    assert topk.top_k(table.where("id < 3"), F.col("id") == 0).count() == 2
