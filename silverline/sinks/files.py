"""Parquet and CSV sinks.

Partitioned writes first rebalance on the partition keys so each task writes few, well-sized files per
partition instead of one small file per task and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_parquet(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet dataset at ``path``; a rerun adds the rows again."""
    df.write.mode("append").parquet(path)


def write_partitioned(df: DataFrame, path: str, keys: list[str], mode: str = "append") -> None:
    """Write ``df`` partitioned by ``keys``.

    With ``mode="overwrite"`` only the partitions present in ``df`` are replaced (dynamic partition
    overwrite), so a rerun of one period leaves the others untouched.
    """
    writer = df.hint("rebalance", *keys).write.partitionBy(*keys).mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet dataset at ``path``; an existing path is an error, never deleted."""
    df.write.mode("errorifexists").parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row and no index column to the new folder ``path`` (an existing
    folder is an error, never deleted); ``single_file`` coalesces to one part."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", "true").csv(path)
