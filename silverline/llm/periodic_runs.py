"""Stretches of a text that repeat one sequence of words over and over, such as "buy now buy now buy now buy now".

A stretch with period ``q`` that holds at least four periods contains a block of ``2**k`` words, ``q <= 2**k < 2 * q``
(or 4 words for the shortest periods), which starts at a multiple of ``2**(k - 1)``. Within the stretch, occurrences of
such a block lie exactly ``q`` apart. So each repeated block asks for its next occurrence no further away than its own
length; the step of that progression is the one candidate period, and the stretch is extended from there to both sides.

The occurrences of a block are a range of the suffix array, and the next one after a place is a successor in that range,
which a wavelet tree over the array finds. Texts are handled together, about a megabyte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import joined_words, split_words, text_slices

LEAST_PERIODS = 4
LEAST_WORDS = 6
_FIRST_LEVEL = 2  # blocks of 4 words serve periods of 1 to 4


class WaveletTree:
    """Successor queries over ranges of a list of distinct numbers from 0 to its length."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, int, np.ndarray]] = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(1 - ones, out=zeros_before[1:])
            self.levels.append((bit, int(zeros_before[-1]), zeros_before))
            ones = ones.astype(bool)
            values = np.concatenate([values[~ones], values[ones]])

    def successors(self, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
        """For each range ``[low, high)`` the smallest of its numbers greater than ``after``, or -1."""
        a, b, passed = low, high, np.zeros(len(low), np.int64)
        for bit, zeros, before in self.levels:  # how many numbers of the range are at most ``after``
            a0, b0 = before[a], before[b]
            one = (after >> bit) & 1 == 1
            passed += np.where(one, b0 - a0, 0)
            a, b = np.where(one, zeros + a - a0, a0), np.where(one, zeros + b - b0, b0)
        passed += b - a
        found = passed < high - low
        a, b, rank, value = low[found], high[found], passed[found], np.zeros(int(found.sum()), np.int64)
        for bit, zeros, before in self.levels:  # the number of that rank
            a0, b0 = before[a], before[b]
            one = rank >= b0 - a0
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b0 - a0), rank)
            a, b = np.where(one, zeros + a - a0, a0), np.where(one, zeros + b - b0, b0)
        out = np.full(len(low), -1, np.int64)
        out[found] = value
        return out


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted ``keys``, the place where each one's run of equal keys begins."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``symbols``, and for 1, 2, 4, ... symbols the first place in it of each prefix of that length.

    The last symbol must occur once only. The last list has a place of its own for every suffix.
    """
    n, length = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int32)
    rank[order] = _group_starts(symbols[order])
    levels = [rank]
    while True:
        sizes = np.bincount(rank, minlength=n)
        places = np.flatnonzero(sizes[rank[order]] > 1)  # only suffixes that are not told apart yet are sorted again
        if len(places) == 0:
            return order, levels
        suffixes = order[places]
        keys = rank[suffixes].astype(np.int64) * n + rank[suffixes + length]
        by_key = np.argsort(keys, kind="stable")
        order[places] = suffixes = suffixes[by_key]
        rank = rank.copy()
        rank[suffixes] = places[_group_starts(keys[by_key])]
        levels.append(rank)
        length *= 2


def find_runs(symbols: np.ndarray, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All maximal periodic stretches as rows ``start, length, period``, by start and then period.

    ``period`` is the smallest one of the stretch. The last symbol must occur once only.
    """
    order, levels = suffix_ranks(symbols)
    n, asked = len(symbols), []
    for k in range(_FIRST_LEVEL, len(levels)):
        rank = levels[k]
        blocks = np.arange(0, n, 1 << (k - 1))
        low = rank[blocks].astype(np.int64)
        size = np.bincount(rank, minlength=n)[low]
        again = size > 1
        asked.append(np.stack([blocks[again], low[again], (low + size)[again], np.full(int(again.sum()), 1 << k)]))
    if not asked or sum(a.shape[1] for a in asked) == 0:
        return np.zeros((0, 3), np.int64)
    block, low, high, reach = np.concatenate(asked, axis=1)
    period = WaveletTree(order).successors(low, high, block) - block
    near = (period > 0) & (period <= reach)
    block, period = block[near], period[near]

    start, end = block.copy(), block.copy()
    for k in range(len(levels) - 1, -1, -1):  # equal stretches of 2**k symbols, the longest first
        rank, step = levels[k], 1 << k
        same = rank[end] == rank[end + period]
        end += np.where(same, step, 0)
        before = np.maximum(start - step, 0)
        same = (start >= step) & (rank[before] == rank[before + period])
        start -= np.where(same, step, 0)
    length = end + period - start
    long = length >= np.maximum(least_words, least_periods * period)
    return np.unique(np.stack([start, length, period], axis=1)[long], axis=0)


def _collapse(least_periods: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            for first, end, _, _ in text_slices(texts):
                words, at = split_words(texts.slice(first, end - first))
                counts = np.diff(at)
                ids = words.dictionary_encode()
                # A symbol of its own ends each text, so that nothing runs on into the next one.
                text_of = np.repeat(np.arange(len(counts)), counts)
                symbols = np.empty(len(words) + len(counts), np.int64)
                symbols[np.arange(len(words)) + text_of] = ids.indices.to_numpy()
                symbols[at[1:] + np.arange(len(counts))] = len(ids.dictionary) + np.arange(len(counts))
                start, length, period = find_runs(symbols, least_periods, least_words).T

                owner = np.searchsorted(at[1:] + np.arange(len(counts)), start)
                start = start - owner  # now a place in ``words``
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - at[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(counts),
                     pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32), runs),
                     joined_words(words, at, np.cumsum(edges[:-1]) == 0)], ["doc_id", "n_words", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the periodic stretches of each of ``docs(doc_id, text)`` and keep one period of each.

    Returns a row per input row: ``doc_id, n_words, runs, collapsed``. ``runs`` lists ``start, length, period``, counted in
    words from 0, of every stretch that repeats its first ``period`` words (the smallest such number), holds at least
    ``least_periods`` periods and ``least_words`` words, and that a word more on either side would break; by start, then
    period. ``collapsed`` is the text without the words that some stretch holds after its first period, the others
    joined by one space.

    Words are whatever stands between ASCII blanks. A null, empty or blank text has no words and no stretches.
    Repeated rows are handled one by one; an empty table gives no rows; other columns are ignored. A text is
    handled whole by one task, which takes some 300 bytes of memory a word.
    """
    if least_periods < LEAST_PERIODS or least_words < LEAST_WORDS:
        raise ValueError(f"stretches of fewer than {LEAST_PERIODS} periods or {LEAST_WORDS} words are not found")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _collapse(least_periods, least_words),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of periodic stretches, the longest one, and digests of all of them and of what is left.

    Among stretches of one length, the first counts, then the one of smaller period. ``exponent_milli`` is its length in
    thousandths of its period. A document without stretches has nulls there.
    """
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
