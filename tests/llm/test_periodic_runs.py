"""Periodic stretches against a search over all periods and places, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverline.llm.periodic_runs import WaveletTree, collapse_runs, run_digests


def brute_force(words, least_periods=4, least_words=6):
    periodic = lambda part, q: all(a == b for a, b in zip(part, part[q:]))
    runs, gone = [], set()
    for start in range(len(words)):
        for q in range(1, len(words) // least_periods + 1):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            part = words[start:end]
            if (len(part) >= max(least_words, least_periods * q) and not (start and words[start - 1] == words[start - 1 + q])
                    and not any(periodic(part, p) for p in range(1, q))):
                runs.append((start, len(part), q))
                gone.update(range(start + q, end))
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, " a\x0ba\x0ca a\ra a a a", "x y " * 4 + "x", "é ß " * 300]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randrange(1, 10))]
            words += (part * rng.choice([1, 1, 3, 4, 5, 9]))[:rng.randrange(1, 80)]
        texts.append(" ".join(words))
    return texts + texts[-3:]


def test_equals_search_over_all_periods(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        assert found[i] == (len(words), *brute_force(words)), text


def test_digests_name_the_longest_stretch(spark):
    text = "p q " * 4 + "- " + "r " * 8 + "end"
    docs = spark.createDataFrame([(1, text), (2, "plain text"), (None, None)], "doc_id long, text string")
    one, two, empty = sorted(run_digests(docs).collect(), key=lambda r: r.doc_id or 9)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert one[1:] == (2, 0, 8, 2, 4000, sha("0,8,2\n9,8,1\n"), sha("p q - r end"))
    assert two[1:] == (0, None, None, None, None, sha(""), sha("plain text"))
    assert empty[1:] == (0, None, None, None, None, sha(""), sha(""))


def test_very_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1,)], "doc_id long").withColumn(
        "text", F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50_000)), lambda i: (i % 12_345).cast("string")), " "),
                         F.repeat(F.lit(" again"), 300_000)))
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 50_000, 12_345), (50_000, 300_000, 1)]
    assert len(row.collapsed.split()) == 12_346
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, least_periods=2)


def test_successors():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 64, 100):
        values = rng.permutation(n)
        low, high, after = rng.integers(0, n + 1, 200), rng.integers(0, n + 1, 200), rng.integers(0, n, 200)
        low, high = np.minimum(low, high), np.maximum(low, high)
        expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, after)]
        assert WaveletTree(values).successors(low, high, after).tolist() == expected
