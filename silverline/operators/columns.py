"""Column renaming and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from silverline.functions.text import normalise_name


class ColumnCollisionError(ValueError):
    """Two column names normalise to the same name."""


def name_mapping(names: list[str]) -> list[tuple[int, str, str]]:
    """``(position, original, normalised)`` for each name; raises naming both columns on a collision."""
    seen: dict[str, str] = {}
    out = []
    for pos, name in enumerate(names, start=1):
        norm = normalise_name(name)
        if norm in seen:
            raise ColumnCollisionError(
                f"columns {seen[norm]!r} and {name!r} both normalise to {norm!r}"
            )
        seen[norm] = name
        out.append((pos, name, norm))
    return out


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn each space into ``_`` in one projection; fail on collisions."""
    mapping = name_mapping(df.columns)
    return df.toDF(*[norm for _, _, norm in mapping])
