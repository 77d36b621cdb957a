"""Repeated passages against a comparison of all 200-byte strings, on small made-up texts."""

import random
from collections import Counter

import pytest

from silverline.llm.repeated_passages import LENGTH, without_repeats
from silverline.llm.suffix_order import suffix_order


def test_suffix_order():
    rng = random.Random(1)
    for t in range(3000):
        text = bytes(rng.choice(b"ab" if t % 2 else b"a\xffbc") for _ in range(rng.randrange(30))) * rng.choice([1, 1, 3])
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts):
    raws = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + LENGTH] for r in raws for i in range(len(r) - LENGTH + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - LENGTH + 1):
            if counts[r[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        out.append((len(r), sum(gone), sum(g and not p for g, p in zip(gone, b"\0" + gone)), bytes(c for c, g in zip(r, gone) if not g)))
    return out


@pytest.mark.parametrize("max_kinds", [2000, 3])
def test_equals_all_strings(spark, max_kinds):
    rng = random.Random(max_kinds)
    fresh = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [fresh(rng.choice([180, 200, 230, 700])) for _ in range(6)]
    texts = [None, "", "a" * 150, "a" * 201, "xyz" * 120, "xyz" * 70, fresh(199), fresh(200)]
    for _ in range(60):
        texts.append("".join(rng.choice([fresh(rng.randrange(1, 300)), (p := rng.choice(passages)), p[rng.randrange(50):], p[:-rng.randrange(1, 60)]]) for _ in range(rng.randrange(1, 6))))
    long = fresh(900)
    texts += [long[:i] + "#" + long[i + 1:] for i in rng.sample(range(900), 12)] + [texts[-1]] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, max_kinds).collect()}
    assert found == dict(enumerate(brute_force(texts)))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "q" * 10 + "".join(map(str, range(150))))] * 2, "doc_id long, text string")
    assert {r.n_removed == r.n_bytes for r in without_repeats(docs).collect()} == {True}
    assert without_repeats(docs.limit(0)).count() == 0
