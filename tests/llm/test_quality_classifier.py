"""The quality classifier: held-out accuracy, and trees against a plain walk. All texts are made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from silverline.llm import quality_classifier as qc
from silverline.llm.boosted_trees import DEPTH, fit

DOCS, LABELS = "doc_id long, text string, score string, quality string", "doc_id long, quality int, text string"


def test_flat_trees_equal_a_plain_walk():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit(x, y)
    for row, score in zip(x[:50], model.score(x[:50])):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            for _ in range(DEPTH):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12
    assert np.mean((model.score(x) >= 0.5) == y) > 0.97


def test_learns_made_up_junk(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(rng.randrange(1, 200)))
    bad = lambda: rng.choice([lambda: " ".join([word()] * 40), lambda: good().upper() + "!!", lambda: good().replace(" ", "### ")])()
    rows = [(i, (good if i % 2 else bad)(), None, None) for i in range(600)] + [(600, None, "", ""), (601, "", "", ""), (601, "", "", "")]
    labels = [(i, i % 2, None) for i in range(600)] + [(600, None, None), (5000, 1, None)]
    scores = qc.learned_quality(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS), F.col("doc_id") < 400).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scores if 400 <= r.doc_id < 600]) > 0.9


def test_no_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], DOCS)
    assert qc.learned_quality(docs, spark.createDataFrame([], LABELS), F.lit(True)).first().score == 0.5
    assert qc.learned_quality(docs.limit(0), spark.createDataFrame([(1, 1, "")], LABELS), F.lit(True)).count() == 0
    assert qc.text_statistics(pa.array([None, ""])).tolist() == [[0] * len(qc.STATISTICS)] * 2


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = qc.document_quality_scores(spark, folder).where("held_out")
    judged = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    good, bad = (judged[judged.quality == q].score.to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.9
