"""Helpers that the corpus operators share: saved tables, names bound inside expressions, batched text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.workspace import new_work_dir

# A word is a run of characters other than the ASCII blanks: space, tab, line feed, vertical tab, form feed, return.
BLANKS = "\\x20\\x09-\\x0D"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into the shared work folder and read back.

    The rows are computed once and their lineage ends there, so a lost executor costs only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_slices(texts: pa.ChunkedArray | pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of strings into runs of rows of about ``max_bytes`` (one longer text makes a run of its own).

    Yields ``(first_row, end_row, utf8_bytes, offsets)``; row ``i`` of the run holds ``utf8_bytes[offsets[i]:offsets[i + 1]]``.
    Null texts count as empty.
    """
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, n + 1 + column.offset)[column.offset:]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` (large strings) in one array, and the place there of each text's first word.

    A last place, the number of words, ends the list.
    """
    parts = pc.ascii_split_whitespace(texts)
    flat, offsets = parts.flatten(), parts.offsets.to_numpy()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real), before[offsets - offsets[0]]


def joined_words(words: pa.Array, at: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's words where ``kept``, joined by one space; ``words`` and ``at`` as ``split_words`` gives them."""
    before = np.concatenate([[0], np.cumsum(kept)])
    lists = pa.ListArray.from_arrays(before[at].astype(np.int32), words.filter(pa.array(kept)))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
