"""A learned quality score for documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.boosted_trees import BoostedTrees, fit
from silverline.llm.common import saved, text_slices
from silverline.llm.shingles import word_hashes
from silverline.plans.tables import table

MAX_LABELLED = 20_000  # labelled rows that a model is fitted on; the rest change it little

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b"\n", b".,;:", b"!?", b"#*$%&|<>@^~=+_\\/{}[]",
            b"'\"()-`", bytes(range(128, 256))]
_MEMBER = np.zeros((256, len(_CLASSES)))
for _column, _bytes in enumerate(_CLASSES):
    _MEMBER[list(_bytes), _column] = 1

STATISTICS = ["upper", "lower", "digits", "blanks", "line_breaks", "stops", "marks", "symbols", "quotes", "beyond_ascii",
              "log_bytes", "log_words", "word_bytes", "distinct_words", "commonest_word", "repeated_pairs", "byte_entropy"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The ``STATISTICS`` of each text, a row each; all 0 for an empty or null one."""
    out = []
    for _, _, raw, offsets in text_slices(texts):
        words, at = word_hashes(raw, offsets)
        pairs = words[:-1] * np.uint64(3) + words[1:]
        for i in range(len(offsets) - 1):
            n, mine = offsets[i + 1] - offsets[i], words[at[i]:at[i + 1]]
            row = np.zeros(len(STATISTICS))
            if n:
                share = np.bincount(raw[offsets[i]:offsets[i + 1]], minlength=256) / n
                row[:10] = share @ _MEMBER
                row[10], row[16] = np.log1p(n), -np.sum(share[share > 0] * np.log2(share[share > 0]))
            if len(mine):
                counts = np.unique(mine, return_counts=True)[1]
                row[11:15] = np.log1p(len(mine)), n / len(mine), len(counts) / len(mine), counts.max() / len(mine)
            if len(mine) > 1:
                row[15] = 1 - len(np.unique(pairs[at[i]:at[i + 1] - 1])) / (len(mine) - 1)
            out.append(row)
    return np.array(out).reshape(-1, len(STATISTICS))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column("text"))
        flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), flat], ["doc_id", "statistics"])


def _scores(model: BoostedTrees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])
    return run


def learned_quality(docs: DataFrame, labels: DataFrame, teaches: Column, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``: ``doc_id, score``, the likelihood that its label is 1.

    ``labels(doc_id, quality)`` teaches the model where ``teaches`` holds and the label is 0 or 1. Of more than
    ``max_labelled`` such rows those with the smallest hashed doc_id are taken. Only statistics of the text are inputs.
    Null texts count as empty. Without usable labels every score is one half.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = saved(docs.mapInArrow(_measure, "doc_id long, statistics array<double>"), "text-statistics")
    taught = (labels.where(teaches & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("quality"))
              .join(measured, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
              .select("quality", "statistics").toArrow().combine_chunks())
    x = taught["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS)) if taught.num_rows else np.zeros((0, len(STATISTICS)))
    model = fit(x, taught["quality"].to_numpy())
    return measured.mapInArrow(_scores(model), "doc_id long, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from two thirds of ``labels``; the rest is held out by doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = learned_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
