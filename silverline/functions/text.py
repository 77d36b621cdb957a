"""Text helpers for object names, labels and character counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(url: Column | str) -> Column:
    """Text after the last ``/``, exactly as written (still percent-encoded); a trailing ``/`` gives ``''``."""
    return F.substring_index(_col(url), "/", -1)


def char_count(c: Column | str) -> Column:
    """Number of characters (code points), 0 for NULL."""
    return F.coalesce(F.length(_col(c)), F.lit(0)).cast("int")


def fold_spaces(c: Column | str) -> Column:
    """Lower case, every run of white space collapsed to one space, and trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))


def normalise_name(name: str) -> str:
    """Column-name rule of the silver zone: lower case, each space character becomes ``_``; nothing is trimmed."""
    return name.lower().replace(" ", "_")
