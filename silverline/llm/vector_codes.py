"""Compress vectors to a few bytes: each part of a vector is replaced by the number of the nearest entry of a codebook.

The codebooks are learned in rounds. After the first, most parts needn't look at their whole codebook again: beside its
entry, each part keeps a list of the next closest ones with a lower bound on its distance to each, and one bound for all
the others. When entries move, the bounds shrink by as much. A part whose own entry is still closer than all bounds stays
where it is; one that isn't sure compares as far down its list as the bounds ask, and only beyond its end all entries.
Lists get shorter where the last round needed few of their places. All comparisons are made on whole numbers, so the
bounds save work and never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import saved
from silverline.plans.tables import table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LISTED = 4  # entries that a part lists at first
_ENOUGH = 0.99  # share of parts that a shorter list must serve
_STATE = "vec_id long, label string, points binary, code binary, listed binary, bounds binary, error long"


def _whole_numbers(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if scaled.size and vectors.shape[1] * np.square(2 * np.abs(scaled).max()) >= 2.0**55:
        raise ValueError("components are too large to be compared as whole numbers")
    return scaled.astype(np.int32)


def _apart(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of ``points`` to ``entries``, which broadcast against each other."""
    return np.square(points.astype(np.int64) - entries).sum(axis=-1)


def _below(values: np.ndarray) -> np.ndarray:
    """``values`` in half precision, rounded down so that they stay lower bounds."""
    with np.errstate(over="ignore"):
        short = values.astype(np.float16)
    return np.where(short > values, np.nextafter(short, np.float16(-np.inf)), short)


def look_at_all(points: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, ...]:
    """Nearest entry of each point, its squared distance, the next ``listed`` ones, and their bounds and that of the rest."""
    squares = np.zeros((len(points), len(entries)), np.int64)
    for i in range(points.shape[1]):
        squares += np.square(points[:, i, None].astype(np.int64) - entries[:, i])
    rows = np.arange(len(points))
    code = squares.argmin(axis=1)
    error = squares[rows, code]
    others = squares.astype(np.float64)
    others[rows, code] = np.inf
    near = np.argsort(others, axis=1)[:, :listed + 1]
    bounds = np.sqrt(np.take_along_axis(others, near, axis=1))
    if near.shape[1] <= listed:
        bounds[:, -1] = np.inf
    return code, error, near[:, :bounds.shape[1] - 1], bounds


def look_again(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, near: np.ndarray,
               bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ``look_at_all`` gives, after ``entries`` moved by the distances ``moved``; and how far each point had to look.

    That is 0 for a point whose bounds settle it, and one more than its list is long for one that compared all entries.
    """
    listed = near.shape[1]
    error = _apart(points, entries[code])
    bounds = bounds.astype(np.float64)
    bounds[:, :listed] -= moved[near]
    bounds[:, listed] -= moved.max()
    least = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]  # the smallest bound from each place on
    depth = (np.sqrt(error)[:, None] * (1 + 1e-9) >= least).sum(axis=1)

    unsure = np.flatnonzero((depth > 0) & (depth <= listed))
    if len(unsure):
        looked = depth[unsure].max()
        asked = np.column_stack([code[unsure], near[unsure, :looked]]).astype(np.int64)
        squares = _apart(points[unsure, None], entries[asked])
        best = np.lexsort((asked, squares), axis=1)[:, 0]
        rows = np.arange(len(unsure))
        code[unsure], error[unsure] = asked[rows, best], squares[rows, best]
        # The entry that was nearest before takes the winner's place in the list.
        asked[rows, best], squares[rows, best] = asked[:, 0], squares[:, 0]
        near[unsure, :looked], bounds[unsure, :looked] = asked[:, 1:], np.sqrt(squares[:, 1:])
    order = np.argsort(bounds[:, :listed], axis=1)
    near = np.take_along_axis(near, order, axis=1)
    bounds[:, :listed] = np.take_along_axis(bounds[:, :listed], order, axis=1)

    lost = np.flatnonzero(depth > listed)
    if len(lost):
        code[lost], error[lost], near[lost], bounds[lost] = look_at_all(points[lost], entries, listed)
    return code, error, near, bounds, depth


def _cells(column: pa.Array, kind, *shape: int) -> np.ndarray:
    """The bytes of a binary column of equally long values as one array."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, kind).reshape(len(column), *shape).copy()


def _blobs(cells: np.ndarray) -> pa.Array:
    cells = np.ascontiguousarray(cells).reshape(len(cells), -1)
    width = cells.shape[1] * cells.itemsize
    return pa.Array.from_buffers(pa.binary(), len(cells), [
        None, pa.py_buffer((np.arange(len(cells) + 1) * width).astype(np.int32)), pa.py_buffer(cells.tobytes())])


def _state(batch: pa.RecordBatch, points, code, near, bounds, error) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("vec_id"), batch.column("label"), _blobs(points), _blobs(code.astype(np.uint8)),
         _blobs(near.astype(np.uint8)), _blobs(_below(bounds)), pa.array(error.sum(axis=1))],
        ["vec_id", "label", "points", "code", "listed", "bounds", "error"])


def _first_codes(books: np.ndarray):
    """Give every part of every vector its nearest entry of ``books`` (by part, entry and place in the part)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            points = _whole_numbers(flat.reshape(batch.num_rows, -1)).reshape(batch.num_rows, len(books), -1)
            found = [look_at_all(points[:, p], book, LISTED) for p, book in enumerate(books)]
            code, error, near, bounds = (np.stack(x, axis=1) for x in zip(*found))
            yield _state(batch, points, code, near, bounds, error)
    return run


def _next_codes(books: np.ndarray, moved: np.ndarray):
    """The same for entries that moved since, starting from what each part knew before."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            widths = pc.binary_length(mixed.column("listed"))
            for width in pc.unique(widths).to_pylist():
                batch, listed = mixed.filter(pc.equal(widths, width)), width // parts
                points = _cells(batch.column("points"), np.int32, parts, books.shape[2])
                code = _cells(batch.column("code"), np.uint8, parts)
                near = _cells(batch.column("listed"), np.uint8, parts, listed)
                bounds = _cells(batch.column("bounds"), np.float16, parts, listed + 1)
                found = [look_again(points[:, p], books[p], moved[p], code[:, p], near[:, p], bounds[:, p]) for p in range(parts)]
                code, error, near, bounds, depth = (np.stack(x, axis=1) for x in zip(*found))
                served = np.cumsum(np.bincount(depth.ravel(), minlength=listed + 2)) / depth.size
                kept = min(max(1, int(np.searchsorted(served, _ENOUGH))), listed)
                bounds = np.concatenate([bounds[..., :kept], bounds[..., kept:].min(axis=-1, keepdims=True)], axis=-1)
                yield _state(batch, points, code, near[..., :kept], bounds, error)
    return run


def _sums(parts: int, entries: int):
    """Per task, the number of parts at each entry and the sum of each of their components, as numbered cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            code = _cells(batch.column("code"), np.uint8, parts)
            points = _cells(batch.column("points"), np.int32, parts, -1)
            total = np.zeros((parts, entries, points.shape[2] + 1), np.int64) if total is None else total
            for p in range(parts):
                np.add.at(total[p, :, 0], code[:, p], 1)
                np.add.at(total[p, :, 1:], code[:, p], points[:, p])
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])
    return run


def _recentred(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry at the mean of its parts, rounded down. An entry without parts stays."""
    parts, entries, width = books.shape
    cells = (state.select("code", "points").mapInArrow(_sums(parts, entries), "cell long, value long")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())  # one row a cell, however many vectors
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    total = total.reshape(parts, entries, width + 1)
    count = total[..., :1]
    return np.where(count > 0, total[..., 1:] // np.maximum(count, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each of the ``parts`` equal parts of ``vectors(vec_id, embedding, label)``, and encode them.

    Components count as whole numbers, ``floor(256 * x)``. The codebooks start as the parts of the vectors with the
    ``entries`` smallest vec_ids. In each round every part takes its nearest entry (ties to the lower number), then every
    entry moves to the mean of its parts, rounded down.

    Returns the codes and the codebooks. The codes are a row per vector: ``vec_id, code`` (the entries' numbers, two hex
    digits each), ``error`` (the squared distances of its parts, summed) and ``label_error`` (the errors summed over all
    vectors of that label; those without one count together). The codebooks are numbers by part, entry and place.

    Vectors that are null or empty, or hold a null, NaN or infinity, take no part, nor do those of another length than
    most. Repeated rows are vectors of their own. With fewer vectors than ``entries`` the codebooks are as much smaller;
    an empty table gives no rows and empty codebooks. Other columns are ignored. Vectors are never shuffled.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits tells 1 to 256 entries apart")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                           "embedding").where(finite & (F.size("embedding") > 0))
    usual = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    valid = valid.where(F.size("embedding") == length)

    first = valid.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).toArrow()
    start = _whole_numbers(np.array(first["embedding"].to_pylist(), np.float64).reshape(-1, length))
    books = start.reshape(len(start), parts, length // parts).transpose(1, 0, 2).astype(np.int64)

    if len(start):
        state = saved(valid.mapInArrow(_first_codes(books), _STATE), "vector-codes")
        for left in reversed(range(rounds)):
            before, books = books, _recentred(state, books)
            moved = np.sqrt(_apart(books, before)) * (1 + 1e-9)
            state = state.mapInArrow(_next_codes(books, moved), _STATE)
            state = saved(state if left else state.select("vec_id", "label", "code", "error"), "vector-codes")
    else:
        state = valid.sparkSession.createDataFrame([], _STATE)

    by_label = saved(state.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    codes = (state.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
             .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error"))
    return codes, books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of 16 bytes for all ``embeddings``, with a digest of the codebooks that they were made with."""
    codes, books = compress_vectors(table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))
