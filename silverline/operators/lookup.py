"""Label -> category lookups where the last listing of a label wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_CATEGORY = "Other"


def resolve_last_wins(
    listing: DataFrame,
    label: str = "label",
    category: str = "category",
    order: str = "listed_at",
) -> DataFrame:
    """One row per distinct label: the category of its highest-``order`` listing, and how often it is listed."""
    return listing.groupBy(label).agg(
        F.max_by(category, order).alias(category),
        F.count(F.lit(1)).cast("int").alias("listings"),
    )


def with_category(
    df: DataFrame,
    resolved: DataFrame,
    value: str,
    out: str,
    label: str = "label",
    category: str = "category",
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Add ``out`` = category of the label equal to ``value`` (exact match), else ``default``.

    ``resolved`` must hold one row per label (see :func:`resolve_last_wins`), so the left join never
    multiplies rows.
    """
    key = "__lookup_label"
    lk = resolved.select(F.col(label).alias(key), F.col(category).alias(out))
    joined = df.join(lk, F.col(value) == F.col(key), "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default))).drop(key)
