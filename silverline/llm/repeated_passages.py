"""Removing passages that occur more than once anywhere in a corpus, byte by byte.

Every string of ``LENGTH`` bytes holds one anchor: the 100-byte string in it with the smallest hash. Equal strings have
equal anchors in equal places, so only neighbourhoods of anchors that occur twice can hold repeats. Neighbourhoods that
are all equal are repeated whole. Where they differ, suffix arrays of the differing ones tell which strings recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import saved, text_slices
from silverline.llm.shingles import _powers_up_to, mixed
from silverline.llm.suffix_order import suffix_order
from silverline.plans.tables import table

LENGTH = 200
ANCHOR = 100
WINDOWS = LENGTH - ANCHOR + 1  # places of an anchor in a string
MAX_KINDS = 2_000  # neighbourhoods of one anchor that are sorted in one task
_PLACE_BITS = 24
_SEGMENT = 1 << 22


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    count = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each anchor of a text, the starts ``first`` to ``last`` of the strings that hold it, and a hash of them all."""
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    for batch in batches:
        for row, _, raw, offsets in text_slices(batch.column("text")):
            power, inverse = _powers_up_to(len(raw) + 1)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * power[:len(raw)], dtype=np.uint64)])
            hashed = lambda a, b: mixed((total[b] - total[a]) * inverse[a])
            rows, found = [], []
            for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                for a in range(begin, end - LENGTH + 1, _SEGMENT):
                    b = min(a + _SEGMENT + LENGTH - 1, end)
                    grams = hashed(np.arange(a, b - ANCHOR + 1), np.arange(a + ANCHOR, b + 1))
                    # The place in the low bits makes the leftmost of equal anchors the smallest.
                    chosen = _smallest((grams & ~mask) | np.arange(len(grams), dtype=np.uint64), WINDOWS) & mask
                    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
                    last = np.concatenate([first[1:], [len(chosen)]]) - 1
                    place = chosen[first].astype(np.int64)
                    rows.append(np.full(len(first), row + i))
                    found.append(np.stack([grams[place].view(np.int64), mixed(hashed(a + first, a + last + LENGTH) + (place - first).astype(np.uint64))
                                           .view(np.int64), a - begin + first, a - begin + last, a - begin + place]))
            if rows:
                anchor, around, first, last, place = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(np.concatenate(rows))), pa.array(anchor), pa.array(around),
                     pa.array(first), pa.array(last), pa.array(place)], ["key", "anchor", "around", "first", "last", "place"])


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def _sorted_repeats(group: pa.Table) -> pa.Table:
    """Which strings of the neighbourhoods of each anchor occur in more than one of them.

    The anchor itself is the same in all and stands as one byte that no text holds. In suffix order, equal strings are
    neighbours.
    """
    by_anchor: dict[int, list[tuple[int, bytes, int, int]]] = {}
    for anchor, *kind in zip(*(group[c].to_pylist() for c in ("anchor", "around", "bytes", "strings", "ahead"))):
        by_anchor.setdefault(anchor, []).append(tuple(kind))
    out: list[tuple[int, int, int, int]] = []
    for anchor, kinds in by_anchor.items():
        joined = b"\xfe".join(text[:ahead] + b"\xff" + text[ahead + ANCHOR:] for _, text, _, ahead in kinds)
        valid, repeated, start = np.zeros(len(joined), bool), np.zeros(len(joined), bool), 0
        starts = []
        for _, text, strings, _ in kinds:
            valid[start:start + strings] = True
            starts.append(start)
            start += len(text) - ANCHOR + 2
        order = np.array(suffix_order(joined))
        order = order[valid[order]].tolist()
        for a, b in zip(order, order[1:]):
            if joined[a:a + WINDOWS] == joined[b:b + WINDOWS]:
                repeated[a] = repeated[b] = True
        for (around, _, strings, _), start in zip(kinds, starts):
            out.extend((anchor, around, int(a), int(b)) for a, b in zip(*_runs(repeated[start:start + strings])))
    columns = list(zip(*out)) or [[], [], [], []]
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor", "around", "from", "to"), columns)})


def _merged(ranges: pa.Scalar) -> list[tuple[int, int]]:
    """The ranges of a text joined where they meet or overlap."""
    out: list[tuple[int, int]] = []
    if ranges.is_valid:
        for a, b in sorted(zip(*(ranges.values.field(i).to_pylist() for i in (0, 1)))):
            if out and a <= out[-1][1]:
                out[-1] = out[-1][0], max(b, out[-1][1])
            else:
                out.append((a, b))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            raw, gone = (text.as_py() or "").encode(), _merged(ranges)
            ends = [0, *(x for r in gone for x in r), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((len(raw), len(raw) - len(kept), len(gone), kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))]
            if rows else [pa.array([], t) for t in (batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, max_kinds: int = MAX_KINDS) -> DataFrame:
    """Cut every byte of ``docs(doc_id, text)`` that lies in a string of 200 bytes which starts anywhere else too.

    Returns a row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept``, where ``kept`` joins the bytes that
    remain. All occurrences go, the first included; strings in one document count, also where they overlap. Matches are
    judged on the input and never run from one document into another. A null text is empty. Repeated rows are
    occurrences of their own. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    anchors = docs.select("key", "text").mapInArrow(
        _anchors, "key long, anchor long, around long, first long, last long, place long")
    twice = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    hits = saved(anchors.join(twice, "anchor"), "repeated-anchors")

    kinds = (hits.groupBy("anchor", "around")
             .agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "place")).alias("at")))
    mixed_anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    places = kinds.join(mixed_anchors, "anchor").select("anchor", "around", "kinds", "at.*")
    texts = docs.select("key", F.encode("text", "UTF-8").alias("raw")).where(F.length("raw") >= LENGTH)
    differing = saved(texts.join(places, "key").select(
        "anchor", "around", "kinds", (F.col("last") - F.col("first") + 1).alias("strings"), (F.col("place") - F.col("first")).alias("ahead"),
        F.expr(f"substring(raw, int(first) + 1, int(last - first) + {LENGTH})").alias("bytes")).dropDuplicates(["anchor", "around"]), "differing-neighbourhoods")

    few = differing.where(F.col("kinds") <= max_kinds)
    blocks = max(1, -(-few.count() // max_kinds))
    some = few.groupBy(F.pmod("anchor", F.lit(blocks))).applyInArrow(_sorted_repeats, "anchor long, around long, from long, to long")
    # An anchor with very many neighbourhoods is not gathered in one task: its strings are counted by their hashes.
    strings = (differing.where(F.col("kinds") > max_kinds)
               .select("anchor", "around", "bytes", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("from"))
               .select("anchor", "around", "from", F.xxhash64(F.expr(f"substring(bytes, int(from) + 1, {LENGTH})")).alias("string")))
    often = strings.groupBy("string").count().where("count > 1").select("string")
    many = strings.join(often, "string", "left_semi").select("anchor", "around", "from", F.col("from").alias("to"))

    whole = kinds.where("n > 1").select("anchor", "around", F.lit(0).cast("long").alias("from"), F.lit(None).cast("long").alias("to"))
    repeated = hits.join(whole.unionByName(some).unionByName(many), ["anchor", "around"])
    ranges = repeated.groupBy("key").agg(F.collect_set(F.struct(
        (F.col("first") + F.col("from")).alias("start"), (F.coalesce(F.col("first") + F.col("to"), "last") + LENGTH).alias("end"))).alias("ranges"))
    return docs.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without repeated passages: sizes, and a digest of the remaining bytes."""
    return without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
