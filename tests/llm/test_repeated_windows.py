"""Repeated word sequences against a comparison of all windows, on small made-up texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silverline.llm.repeated_windows import level_lengths, without_repeated_windows


def brute_force(texts, window):
    texts = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    counts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - window + 1) if counts[tuple(t[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return out


@pytest.mark.parametrize("window", [35, 4, 13, 80])
def test_equals_all_windows(spark, window):
    rng = random.Random(window)
    fresh = lambda n: [str(rng.randrange(30)) for _ in range(n)]
    passages = [fresh(rng.choice([window - 1, window, window + 3, 3 * window])) for _ in range(6)]
    texts = [None, "", " \n", "a", "A b " * window, "a b " * window, "a " * (window - 1), "z " * (window + 1), "é ß " * window]
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(1, 6)):
            p = rng.choice(passages)
            words += rng.choice([fresh(rng.randrange(1, 2 * window)), p, p[rng.randrange(5):], p[:-rng.randrange(1, 5)]])
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    long = fresh(5 * window)
    texts += [" ".join(long[:i] + ["#"] + long[i + 1:]) for i in rng.sample(range(5 * window), 12)] + [texts[-1]] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_windows(docs, window).collect()}
    assert found == dict(enumerate(brute_force(texts, window)))


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x " + text), (None, None)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed, r.kept) for r in without_repeated_windows(docs).collect()) == [
        (0, 0, ""), (40, 40, ""), (40, 40, ""), (41, 40, "x")]
    assert without_repeated_windows(docs.limit(0)).count() == 0
    assert without_repeated_windows(docs.limit(1)).first().n_removed == 0


def test_very_long_text(spark):
    numbers = lambda a, b: F.array_join(F.transform(F.sequence(F.lit(a), F.lit(b)), lambda i: i.cast("string")), " ")
    docs = spark.createDataFrame([(1,)], "doc_id long").withColumn("text", F.concat_ws(" ", numbers(1, 400_000), numbers(1_001, 1_100)))
    row = without_repeated_windows(docs).first()
    assert (row.n_words, row.n_removed) == (400_100, 200)


def test_levels_double():
    assert level_lengths(35) == [9, 18, 35]
    assert level_lengths(4) == [1, 2, 4]
