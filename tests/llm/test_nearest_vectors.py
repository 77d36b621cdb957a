"""Nearest vectors against brute force on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from silverline.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, score string"


def found(spark, rows, k, every=5):
    out = {}
    for r in nv.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def brute_force(rows, k, every=5):
    kept = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in kept:
        if q % every == 0:
            best = sorted((-float(kept[q] @ v), i) for i, v in kept.items() if i != q)[:k]
            out[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return {q: b for q, b in out.items() if b}


def test_small_tables_are_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 3)], "x") for i in range(120)]  # many equal vectors and products
    rows += [(200, None, None), (205, [], None), (210, [1.0, None, 2.0], None), (215, [float("nan"), 1.0, 1.0], None),
             (220, [float("inf"), 1.0, 1.0], None), (225, [0.0, 0.0, 0.0], None), (None, [1.0, 1.0, 1.0], None), (230, [3.0, -0.0, 0.0], None),
             (231, [3.0, 0.0, 0.0], None), (232, [1.0], None)]
    expected = brute_force([r for r in rows if r[0] != 232], 7)
    assert found(spark, rows + rows[:3], 7) == expected


def test_recall_over_shards(spark, monkeypatch):
    monkeypatch.setattr(nv, "SHARD_ROWS", 900)
    monkeypatch.setattr(nv, "QUERY_BLOCK", 100)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=24) * rng.uniform(0.5, 2)], "x") for i in range(3000)]
    got, expected = found(spark, rows, 10, 20), brute_force(rows, 10, 20)
    assert got.keys() == expected.keys() and all(len(v) == 10 for v in got.values())
    assert np.mean([len({i for _, i, _ in got[q]} & {i for _, i, _ in expected[q]}) / 10 for q in got]) >= 0.95


def test_empty_and_single(spark):
    assert found(spark, [], 5) == {}
    assert found(spark, [(0, [1.0, 2.0], None)], 5) == {}
