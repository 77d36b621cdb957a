"""Exact-duplicate detection and removal over all columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.operators.spread import spread_by


def row_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equals NULL, NaN equals NaN), with its number of copies.

    Rows are dealt out by a hash of all columns to tasks of a bounded size.  Tables are mostly distinct rows, so grouping them
    before the shuffle as well would fill the memory of the scanning tasks and save nothing.
    """
    hashed = spread_by(df.withColumn("__hash", F.xxhash64(*df.columns)), ["__hash"], df.count())
    return hashed.groupBy("__hash", *df.columns).agg(F.count(F.lit(1)).alias(copies)).drop("__hash")


def exact_repeats(df: DataFrame, min_copies: int = 2, copies: str = "copies") -> DataFrame:
    """One row per distinct row occurring at least ``min_copies`` times, with its number of copies."""
    return row_copies(df, copies).where(F.col(copies) >= min_copies)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def one_row_per_key(df: DataFrame, keys: list[str], order: Column | str | None = None) -> DataFrame:
    """One whole row for each distinct key (NULL is one key).

    Without ``order`` any row of the key may survive.  With ``order`` the row with the smallest ``order``
    value survives, picked by a map-side combined ``min_by``, so a hot key never gathers in one task.
    """
    if order is None:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order_col).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)
