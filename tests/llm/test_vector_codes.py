"""Vector codes against a plain search of all entries in every round, on small made-up vectors."""

from collections import defaultdict

import numpy as np
import pytest

from silverline.llm.vector_codes import compress_vectors, look_again, look_at_all

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).reshape(parts, -1), g)
            for i, v, g, _ in rows if v and None not in v and np.isfinite(v).all()]
    books = [[v[p] for _, v, _ in sorted(rows, key=lambda r: r[0])[:entries]] for p in range(parts)]
    nearest = lambda p, x: min((int(((x - e) ** 2).sum()), n) for n, e in enumerate(books[p]))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, _ in rows:
            for p in range(parts):
                members[p, nearest(p, v[p])[1]].append(v[p])
        for (p, n), of in members.items():
            books[p][n] = np.sum(of, axis=0) // len(of)
    found, by_label = [], defaultdict(int)
    for i, v, g in rows:
        best = [nearest(p, v[p]) for p in range(parts)]
        found.append((i, "".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best), g))
        by_label[g] += found[-1][2]
    return sorted((i, code, error, by_label[g]) for i, code, error, g in found), np.array(books)


@pytest.mark.parametrize("parts, entries, rounds, width, spread", [(4, 16, 3, 12, 1.0), (2, 64, 2, 4, 0.02), (3, 5, 2, 3, 40.0)])
def test_equals_full_search(spark, parts, entries, rounds, width, spread):
    rng = np.random.default_rng(entries)
    centres = rng.normal(size=(7, width)) * spread
    rows = [(i, [float(x) for x in centres[i % 7] + rng.normal(size=width) * spread / 8], [None, 1, 2][i % 3], "x")
            for i in rng.permutation(600).tolist()]
    rows += [(700, None, 1, "x"), (-1, [float("nan")] * width, 1, "x"), (-2, [None] * width, 1, "x"), (-3, [], 1, "x"),
             (-4, [float("inf")] * width, 2, "x"), (500, rows[5][1], None, "x"), (500, rows[5][1], None, "x")]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries, rounds)
    expected, expected_books = brute_force(rows, parts, entries, rounds)
    assert (books == expected_books).all()
    assert sorted(tuple(r) for r in codes.collect()) == expected


def test_few_vectors_and_none(spark):
    docs = spark.createDataFrame([(1, [0.5, 1.0], None, "x"), (2, [0.5, -1.0], None, "x"), (3, [1.0], 4, "x")], SCHEMA)
    codes, books = compress_vectors(docs, parts=2)
    assert sorted(tuple(r) for r in codes.collect()) == [(1, "0000", 0, 0), (2, "0001", 0, 0)]
    assert books.tolist() == [[[128], [128]], [[256], [-256]]]
    codes, books = compress_vectors(docs.limit(0))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(docs, parts=3)


def test_most_points_stay_without_looking():
    rng = np.random.default_rng(2)
    entries = rng.integers(-200, 200, (64, 4))
    points = entries[rng.integers(0, 64, 2000)] + rng.integers(-9, 9, (2000, 4))
    code, _, near, bounds = look_at_all(points, entries, 8)
    moved_to = entries + rng.integers(-2, 3, entries.shape)
    moved = np.sqrt(((moved_to - entries) ** 2).sum(axis=1))
    again = look_again(points, moved_to, moved, code, near, bounds)
    expected = look_at_all(points, moved_to, 8)
    assert (again[0] == expected[0]).all() and (again[1] == expected[1]).all()
    assert (again[4] == 0).mean() > 0.8
