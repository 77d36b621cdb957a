"""Dealing rows to tasks so that the memory of a task doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` with equal ``keys`` in the same task, in as many tasks as give each about ``ROWS_PER_TASK`` of the ``rows``.

    Spark's own shuffles have a set number of tasks, whatever the size of the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
