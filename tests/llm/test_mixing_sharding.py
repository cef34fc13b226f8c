"""Mixes and shards: targets, exact sizes, uniformity and odd rows."""

from collections import Counter, defaultdict

import numpy as np

from sparkglm.llm.mixing import mix_sources, take_mix
from sparkglm.llm.sharding import communication_matrix, hypergeometric, shard_rows


def shared_out(sizes, weights):
    """Share by weight, cap at three sizes and share again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = total - sum(full.values())
        free = {s: rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        over = {s: 3 * sizes[s] for s in free if free[s] > 3 * sizes[s]}
        if not over:
            return full | free
        full |= over


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [None, "a", "b", "é", "z", "tiny", ""][min(6, int(rng.exponential(2)))], " w" * int(rng.integers(0, 60)), 1) for i in range(4000)]
    rows += [(9000, "none", None, 1), (9001, "none", " ", 1), (5, "a", "w w", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mix_sources(docs, [1, 2, 3]).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    targets = shared_out(sizes, [1, 2, 3])
    for r in got:
        assert abs(r.target - targets[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7), [1, 2, 3]).collect()))


def test_longer_documents_are_worth_more_copies(spark):
    # Sixteen times the words are worth twice the copies; the second source only makes room for less than all.
    rows = [(i, "a", "w " * (4 if i % 2 else 64)) for i in range(4000)] + [(i, "b", "w " * 20) for i in range(4000, 8000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), [1, 3]).collect()
    copies = {n: np.mean([r.copies for r in got if r.source == "a" and r["size"] == n]) for n in (4, 64)}
    assert 0.1 < copies[4] < 0.9 and abs(copies[64] / copies[4] - 2) < 0.15


def test_mix_leaves_columns_alone(spark):
    columns = ["of", "copy", "size", "chance", "row", "target", "copies", "length", "last", "whole"]
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w w w", *[str(i)] * len(columns)) for i in range(50)], "doc_id long, source string, text string, " + ", ".join(f"`{c}` string" for c in columns))
    got = take_mix(docs, [1, 2])
    assert got.columns == docs.columns and all(set(r[3:]) == {str(r.doc_id)} for r in got.collect())
    assert take_mix(docs.limit(0), [1]).count() == 0


def test_mix_of_nothing(spark):
    kind = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], kind), [1]).count() == 0
    assert [r.copies for r in mix_sources(spark.createDataFrame([(1, "a", None)], kind), [1]).collect()] == [0]


def test_hypergeometric_has_its_mean_and_variance():
    rng = np.random.default_rng(1)
    draws = [hypergeometric(rng, 700, 300, 100) for _ in range(4000)]
    assert abs(np.mean(draws) - 70) < 0.3
    assert abs(np.var(draws) - 100 * 0.7 * 0.3 * 900 / 999) < 1.5
    assert hypergeometric(rng, 5, 0, 3) == 3 and hypergeometric(rng, 0, 5, 3) == 0
    large = hypergeometric(rng, 10**12, 3 * 10**12, 10**6)
    assert abs(large - 250_000) < 3000


def test_matrix_keeps_both_totals():
    matrix = communication_matrix([10, 0, 7, 30], [16, 16, 15], 3)
    assert matrix.sum(axis=1).tolist() == [10, 0, 7, 30] and matrix.sum(axis=0).tolist() == [16, 16, 15]


def test_shards_are_exact_and_even(spark, monkeypatch):
    monkeypatch.setattr("sparkglm.llm.sharding.CELL_ROWS", 100)
    rows = [(i if i % 9 else None, "t" * (i % 5), i % 3) for i in range(1000)] + [(7, "same", 0)] * 30
    table = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    got = shard_rows(table, 7).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((a, b) for a, b, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(map(len, slots.values())) <= {147, 148} and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, got)) == sorted(map(str, shard_rows(table.repartition(5), 7).collect()))
    assert shard_rows(table.limit(0), 7).count() == 0
