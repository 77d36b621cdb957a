"""Missing-value handling where NaN counts as missing, as it does in the pandas steps these jobs replace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values are unchanged.  Only meaningful on floating columns."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_present(df: DataFrame, name: str) -> Column:
    """True when the value is neither NULL nor (for floating columns) NaN."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def positive(df: DataFrame, name: str) -> Column:
    """``value > 0`` that never holds for NaN (Spark orders NaN above every number) and is NULL for NULL.

    Left bare so that a filter on it reaches the Parquet scan; wrap it in ``coalesce(..., False)`` before
    negating it.
    """
    c = F.col(name)
    cond = c > 0
    if is_floating(df, name):
        cond = cond & ~F.isnan(c)
    return cond


def member_of(c: Column | str, values: list) -> Column:
    """``c IN values`` as a plain boolean: a missing value is never a member (false, not NULL)."""
    return F.coalesce(_col(c).isin(*values), F.lit(False))
