"""Top-n per group and per-group previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, by: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group of ``by`` under a total ``order``.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit before the shuffle, so each map
    task sends at most ``n`` rows per group and a hot group never reaches one reducer whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def preview_per_group(df: DataFrame, by: str, n: int) -> DataFrame:
    """Up to ``n`` rows of each group of ``by`` in one pass (a sub-multiset of each group's rows).

    Rows are picked by a 64-bit hash of the whole row, a single cheap sort key that makes the choice
    repeatable without sorting long text columns.
    """
    others = [c for c in df.columns if c != by]
    return top_n(df, [by], [F.xxhash64(*others)], n, rank="__preview_rank").drop("__preview_rank")
