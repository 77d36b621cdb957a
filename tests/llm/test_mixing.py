"""Mixing to target weights, on small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from silverline.llm import mixing

SCHEMA = "doc_id long, text string, words string, rate string, row string"
TARGETS = {"a": 0.3, "b": 0.7}


def made_up(spark, seed=1):
    rng = random.Random(seed)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(2, 8)))
    letters = {"a": "abcde", "b": "vwxyz"}
    names = ["a" if i % 4 else "b" for i in range(800)]
    rows = [(i, " ".join(word(letters[n]) for _ in range(rng.randrange(5, 80))), "", None, None) for i, n in enumerate(names)]
    rows += [(900, None, None, None, None), (901, "", None, None, None), (None, "abc vwx", None, None, None)]
    labelled = [(i, n) for i, n in enumerate(names) if i % 3 == 0] + [(1, None), (2, "other"), (5000, "a")]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labelled, "doc_id long, domain string"), names


def test_expected_words_match_targets(spark):
    docs, labelled, names = made_up(spark)
    rows = mixing.mixed_rates(docs, labelled, TARGETS).collect()
    assert len(rows) == 803 and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    assert np.mean([("a", "b")[int(np.argmax(r.domains))] == names[r["row"].doc_id] for r in rows if (r["row"].doc_id or 900) < 900]) > 0.98
    totals = np.sum([np.array(r.domains) * r.words * r.rate for r in rows], axis=0)
    assert np.allclose(totals / totals.sum(), [0.3, 0.7], atol=1e-4)


def test_no_document_is_dropped_when_rows_are_repeated(spark):
    docs, labelled, names = made_up(spark, 2)
    mixed = mixing.mixed_documents(docs, labelled, TARGETS)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert set(counts) == {r.doc_id for r in docs.collect()}
    assert np.mean([counts[i] for i, n in enumerate(names) if n == "b"]) > 3


def test_empty_tables(spark):
    docs, labelled, _ = made_up(spark)
    assert mixing.mixed_rates(docs.limit(0), labelled, TARGETS).count() == 0
    assert {tuple(r.domains) for r in mixing.mixed_rates(docs.limit(9), labelled.limit(0), TARGETS).collect()} == {(0.5, 0.5)}
