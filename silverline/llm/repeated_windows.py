"""Removing word sequences that occur more than once anywhere in a corpus, found level by level.

A long window can only repeat where a shorter one in it does. So the search starts with short windows, and only those
that repeat are extended to twice their length, until the wanted length is reached or nothing is left.

The first level need not look at every short window: each long one is represented by the short window in it with the
smallest hash. Equal long windows choose equal ones, at the same place. From there on, the long windows that chose one
short window are followed together, and surroundings that are equal throughout, as in copies, are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import joined_words, saved, split_words, text_slices
from silverline.llm.shingles import EXACT, _powers_up_to, mixed, word_hashes
from silverline.plans.tables import table

WINDOW = 35


def level_lengths(window: int) -> list[int]:
    """Window lengths from about a quarter of ``window`` up, each twice the one before but for the last."""
    lengths = [-(-window // 4)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _sequence_hasher(words: np.ndarray):
    """A function that hashes the words from ``a`` up to ``b``, for whole arrays of places."""
    power, inverse = _powers_up_to(len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:len(words)], dtype=np.uint64)])
    return lambda a, b: mixed((total[b] - total[a]) * inverse[a])


def _chosen_grams(window: int):
    """For each short window that long ones chose: where it is, the starts ``first`` to ``last`` of these, and hashes."""
    short = level_lengths(window)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, raw, offsets in text_slices(batch.column("text")):
                words, at = word_hashes(raw, offsets, EXACT)
                if len(words) < window:
                    continue
                hashed = _sequence_hasher(words)
                grams = hashed(np.arange(len(words) - short + 1), np.arange(short, len(words) + 1))
                near = np.lib.stride_tricks.sliding_window_view(grams, window - short + 1)
                place = near.argmin(axis=1) + np.arange(len(near))
                text = np.searchsorted(at, np.arange(len(near)), "right") - 1
                whole = np.arange(len(near)) + window <= at[text + 1]  # doesn't run on into the next text
                starts, place, text = np.flatnonzero(whole), place[whole], text[whole]
                if len(starts) == 0:
                    continue
                new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
                first, last = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1]
                place, text = place[new], text[new]
                around = mixed(hashed(first, last + window) + mixed(((place - first) * window + last - first).astype(np.uint64)))
                base = at[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row + text)), pa.array(grams[place].view(np.int64)), pa.array(around.view(np.int64)),
                     *(pa.array((x - base).astype(np.int32)) for x in (first, last, place))],
                    ["key", "gram", "around", "first", "last", "place"])
    return run


def _extended(window: int):
    """For each chosen short window, per level, the hash of the window that stands for each long one.

    That is the short one extended to the right as far as the long one allows, else to the left, else shifted to fit.
    """
    short, *lengths = level_lengths(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            for row, end, raw, offsets in text_slices(batch.column("text")):
                words, at = word_hashes(raw, offsets, EXACT)
                hashed, part = _sequence_hasher(words), lists.slice(row, end - row)
                places = part.flatten()
                first, last, place = (places.field(x).to_numpy().astype(np.int64) for x in ("first", "last", "place"))
                base = np.repeat(at[:-1], np.diff(part.offsets.to_numpy()))
                counts = last - first + 1
                ends = np.cumsum(counts)
                steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
                start, gram = np.repeat(base + first, counts) + steps, np.repeat(base + place, counts)
                levels = []
                for length in lengths:
                    left = gram + short - length
                    begin = np.where(start + window >= gram + length, gram, np.where(left >= start, left, start + window - length))
                    begin = start if length == window else begin
                    levels.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                                           pa.array(hashed(begin, begin + length).view(np.int64))))
                yield pa.RecordBatch.from_arrays(
                    [places.field(x) for x in ("gram", "around", "n")] + levels,
                    ["gram", "around", "n", *(f"level_{x}" for x in lengths)])
    return run


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text").cast(pa.large_string()).fill_null(""), batch.column("ranges")
            for row, end, _, _ in text_slices(texts):
                words, at = split_words(texts.slice(row, end - row))
                part = lists.slice(row, end - row)
                ranges = part.flatten()
                base = np.repeat(at[:-1], part.value_lengths().fill_null(0).to_numpy())
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, base + ranges.field("from").to_numpy(), 1)
                np.add.at(edges, base + ranges.field("to").to_numpy() + window, -1)
                kept = np.cumsum(edges[:-1]) == 0
                left = np.diff(np.concatenate([[0], np.cumsum(kept)])[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(np.diff(at)), pa.array(np.diff(at) - left),
                     joined_words(words, at, kept)], ["doc_id", "n_words", "n_removed", "kept"])
    return run


def without_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word of ``docs(doc_id, text)`` that lies in a sequence of ``window`` words which starts anywhere else too.

    Returns a row per input row: ``doc_id, n_words, n_removed, kept``, where ``kept`` joins the words that remain by one
    space. All occurrences go, the first included; sequences in one document count, also where they overlap. They are
    judged on the input and never run from one document into another.

    Words are whatever stands between ASCII blanks, compared exactly. A null, empty or blank text has none. Repeated rows
    are occurrences of their own; an empty table gives no rows. Other columns are ignored.
    """
    if window < 4:
        raise ValueError("a window has at least 4 words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    # Computed twice rather than written: that costs less time than disk.
    chosen = docs.select("key", "text").mapInArrow(
        _chosen_grams(window), "key long, gram long, around long, first int, last int, place int")
    # Keys that repeat are written before they are joined, so that Spark can split the rows of a very frequent one.
    twice = saved(chosen.groupBy("gram").count().where("count > 1").select("gram"), "repeated-grams")
    chosen = saved(chosen.join(twice, "gram"), "repeated-window-grams")

    kinds = (chosen.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "place")).alias("at"))
             .groupBy("at.key").agg(F.collect_list(F.struct("gram", "around", "n", "at.first", "at.last", "at.place")).alias("places")))
    lengths = level_lengths(window)[1:]
    columns = "".join(f", level_{x} array<long>" for x in lengths)
    kinds = saved(docs.join(kinds, "key").dropDuplicates(["key"]).select("text", "places").mapInArrow(
        _extended(window), f"gram long, around long, n long{columns}"), "window-levels")
    # All windows in surroundings that occur twice repeat. The others are candidates, of which each level keeps fewer.
    settled, candidates = kinds.where("n > 1"), kinds.where("n = 1")
    for length, longer in zip(lengths, [*lengths[1:], window]):
        part = F.explode(F.array_distinct(F.filter(f"level_{length}", lambda w: w.isNotNull()))).alias("w")
        seen = candidates.select("gram", "around", part)
        twice = saved(settled.select("n", part).unionByName(seen.select(F.lit(1).cast("long").alias("n"), "w"))
                      .groupBy("w").agg(F.sum("n").alias("times"), F.min("n").alias("least"))
                      .where("times > 1 AND least = 1").select("w"), "repeated-windows")
        seen = seen.join(twice, "w").groupBy("gram", "around").agg(F.collect_set("w").alias("repeated"))
        # A long window whose part doesn't repeat is left out of the next level.
        candidates = saved(candidates.join(seen, ["gram", "around"]).withColumn(f"level_{longer}", F.zip_with(
            f"level_{longer}", f"level_{length}", lambda w, part: F.when(F.array_contains("repeated", part), w)))
            .drop("repeated"), "window-candidates")
        if candidates.isEmpty():
            break

    at = F.filter(F.transform(f"level_{window}", lambda w, i: F.when(w.isNotNull(), i)), lambda i: i.isNotNull())
    found = candidates.select("gram", "around", at.alias("at")).select("gram", "around", F.arrays_zip(
        F.filter("at", lambda i: ~F.array_contains("at", i - 1)).alias("from"),
        F.filter("at", lambda i: ~F.array_contains("at", i + 1)).alias("to")).alias("runs"))
    everywhere = F.array(F.struct(F.lit(0).alias("from"), (F.size(f"level_{window}") - 1).alias("to"))).alias("runs")
    found = saved(found.unionByName(settled.select("gram", "around", everywhere)), "repeated-window-runs")
    ranges = (chosen.join(found, ["gram", "around"]).select("key", F.explode(F.transform("runs", lambda r: F.struct(
        (F.col("first") + r["from"]).alias("from"), (F.col("first") + r["to"]).alias("to")))).alias("range"))
        .groupBy("key").agg(F.collect_set("range").alias("ranges")))
    return docs.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, kept string")


def document_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without repeated sequences of 35 words: sizes, and a digest of the text."""
    return without_repeated_windows(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
