"""Mixing documents to target domain weights, with soft membership.

A classifier learned from a labelled table gives each document a probability per domain. Least squares then fits a rate
for each document, such that the expected words per domain match the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import saved, text_slices
from silverline.llm.shingles import word_hashes
from silverline.plans.tables import table

CELLS = 256  # hashed pairs of neighbouring bytes, the classifier's features
MAX_ROUNDS = 30
TOLERANCE = 1e-6  # of all words

# Shares of words by language that a training run asks for.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the square roots of its byte pairs' shares by cell, and its number of words."""
    rows, words = [], []
    for _, _, raw, offsets in text_slices(texts):
        words.append(np.diff(word_hashes(raw, offsets)[1]))
        wide = raw.astype(np.uint32)
        cells = ((wide[:-1] * 31 + wide[1:]) * np.uint32(2654435761)) >> np.uint32(24)
        for a, b in zip(offsets[:-1], offsets[1:]):
            counts = np.bincount(cells[a:max(a, b - 1)], minlength=CELLS)
            rows.append(np.sqrt(counts / max(counts.sum(), 1)))
    return np.array(rows).reshape(-1, CELLS), np.concatenate(words) if words else np.zeros(0, np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], np.ascontiguousarray(rows).ravel())


def _learn(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets of a linear classifier over ``domains``, from all labelled rows."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), _lists(_features(batch.column("text"))[0].astype(np.float32))],
                                             ["label", "cells"])

    place = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labelled.select("doc_id", place.cast("double").alias("label")).where("label >= 0")
    rows = saved(docs.select("doc_id", "text").join(known, "doc_id").select("label", "text")
                 .mapInArrow(measure, "label double, cells array<float>"), "labelled-cells")
    counts = np.zeros(len(domains))
    for row in rows.groupBy("label").count().collect():
        counts[int(row["label"])] = row["count"]
    weights, offsets = np.zeros((len(domains), CELLS)), np.log(counts + 1)
    seen = np.flatnonzero(counts)
    if len(seen) > 1:
        model = LogisticRegression(featuresCol="features", family="multinomial", regParam=1e-4, maxIter=40).fit(
            rows.select("label", array_to_vector("cells").alias("features")))
        weights[:model.numClasses] = model.coefficientMatrix.toArray()
        offsets = np.full(len(domains), -np.inf)
        offsets[seen] = model.interceptVector.toArray()[seen]
    return weights, offsets


def _with_domains(docs: DataFrame, weights: np.ndarray, offsets: np.ndarray) -> DataFrame:
    """``row``, the whole input row, with its ``words`` and its ``domains``, a probability for each domain."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, words = _features(batch.column("text"))
            scores = cells @ weights.T + offsets
            scores = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(words, pa.int64()), _lists(scores / scores.sum(1, keepdims=True))],
                                             ["row", "words", "domains"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.select("row", F.lit(0).cast("long").alias("words"), F.array().cast("array<double>").alias("domains")).schema
    return rows.mapInArrow(run, schema)


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after the given gradient steps from rate 1, each cut off at ``least``."""
    rate = F.lit(max(1.0, least))
    if not steps:
        return rate
    taken = F.array(*(F.array(*map(F.lit, map(float, s))) for s in steps))
    along = lambda s: F.aggregate(F.zip_with("domains", s, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(taken, rate, lambda r, s: F.greatest(r - along(s), F.lit(float(least))))


def _fit(members: DataFrame, targets: np.ndarray, least: float) -> list[np.ndarray]:
    """Projected gradient steps for ``words, domains``; every step is one aggregation to a total per domain.

    Residuals are whitened by the domains' overlap, which makes a step of length 1 safe and a few steps enough.
    """
    d = len(targets)
    sums = members.agg(F.sum("words"), *(F.sum(F.col("words") * F.col("domains")[i] * F.col("domains")[j]) for i in range(d) for j in range(d)),
                       *(F.sum(F.col("words") * F.col("domains")[i]) for i in range(d))).first()
    if not sums[0]:
        return []
    overlap = np.array(sums[1:1 + d * d], float).reshape(d, d) / sums[0]
    shares = np.array(sums[1 + d * d:], float) / sums[0]
    asked = targets > 0
    wanted = targets / targets.sum() * max(shares[asked] / targets[asked] * targets.sum())
    whiten = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    for _ in range(MAX_ROUNDS):
        missing = shares - wanted
        if np.abs(missing).max() < TOLERANCE:
            break
        steps.append(whiten @ missing)
        weighted = members.select(F.col("words") * _rate(steps, least) / sums[0], "domains").toDF("mass", "domains")
        before, shares = shares, np.array(weighted.agg(*(F.sum(F.col("mass") * F.col("domains")[i]) for i in range(d))).first(), float)
        if np.abs(shares - before).max() < TOLERANCE / 10:
            break
    return steps


def mixed_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Fit a rate for each row of ``docs(doc_id, text)`` so that expected words per domain are shared out as ``targets``.

    ``labelled(doc_id, domain)`` names domains of some documents; labels outside ``targets`` are ignored. The total is
    the smallest with which no domain shrinks. Returns ``row`` (the input row), ``words``, ``domains`` (probabilities in
    the order of ``targets``), ``rate`` (at least ``least``) and ``copies``, a whole number with that expectation which
    depends on doc_id alone. A null or blank text has no words and weighs nothing. Without labels all domains are
    equally likely. A domain that no document may belong to can't be filled; the others are then matched as well as
    least squares allows.
    """
    model = _learn(docs, labelled, list(targets))
    members = saved(_with_domains(docs.select("text"), *model).select("words", "domains"), "domain-members")
    steps = _fit(members, np.array(list(targets.values()), float), least)
    chance = F.pmod(F.xxhash64(F.col("row.doc_id"), F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (_with_domains(docs, *model).withColumn("rate", _rate(steps, least))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with rows repeated to meet the targets. No row is dropped: every rate is at least 1."""
    rated = mixed_rates(docs, labelled, targets, least=1.0)
    return rated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of the documents that reviewers have labelled: ``doc_id, domain``."""
    return docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.col("lang").alias("domain"))


def document_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that bring all ``documents`` to the target languages, with each row's words and language probabilities."""
    docs = table(spark, tables_dir, "documents")
    rated = mixed_rates(docs.select("doc_id", "text"), labelled_languages(docs, table(spark, tables_dir, "labels")), LANGUAGE_TARGETS)
    return rated.select("row.doc_id", "words", *(F.col("domains")[i].alias(f"p_{name}") for i, name in enumerate(LANGUAGE_TARGETS)),
                        "rate", "copies")
