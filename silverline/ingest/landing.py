"""Fetch files named in a manifest into a store, in parallel on the executors.

Every fetched file is written under a temporary name and renamed into place once it has the length that its server
announced, so no partial file ever sits under its final name.  A small hidden file beside it records its URL: a file
already present is not fetched again, and another URL with the same base name never passes for it.  A file that some
other tool put there counts as whole when it is as long as its source.  The status table is written once and read back, so a re-evaluation of the plan never fetches twice.
"""

from __future__ import annotations

import shutil
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources.files import filesystem_for
from silverline.workspace import new_work_dir

STATUS_SCHEMA = "url string, object_name string, status string, bytes bigint, error string, action string"
CHUNK = 1 << 20


class LandingError(RuntimeError):
    """A fetch failed under the fail-fast policy."""


def _store(url: str, dest: str, timeout: float, keep: str) -> tuple[int, str]:
    """Bring the file at ``url`` to ``dest``; returns its length and whether it was ``kept``, ``replaced`` or ``fetched``.

    ``keep`` says which stored file stays: ``never``, ``known`` (one that came from this URL, or is as long as the source)
    or ``whole`` (only one as long as the source).
    """
    from pyarrow import fs as pafs

    filesystem, path = filesystem_for(dest)
    info = filesystem.get_file_info(path)
    there = info.type == pafs.FileType.File
    parent, name = path.rsplit("/", 1)
    origin = f"{parent}/.{name}.url"
    if there and keep != "never" and filesystem.get_file_info(origin).type == pafs.FileType.File:
        with filesystem.open_input_stream(origin) as file:
            stored = file.read().decode()
        if stored != url:
            raise FileExistsError(f"{name} is already there from {stored}")
        if keep == "known":
            return int(info.size), "kept"
    tmp = f"{parent}/.landing-{uuid.uuid4().hex}"
    try:
        with urllib.request.urlopen(url.strip(), timeout=timeout) as resp:
            announced = resp.headers.get("Content-Length")
            if there and keep != "never" and announced is not None and int(announced) == info.size:
                return int(info.size), "kept"
            filesystem.create_dir(parent, recursive=True)
            with filesystem.open_output_stream(tmp, compression=None) as out:
                shutil.copyfileobj(resp, out, CHUNK)
        size = int(filesystem.get_file_info(tmp).size)
        if announced is not None and size != int(announced):
            raise OSError(f"got {size} of {announced} bytes")
        with filesystem.open_output_stream(origin) as file:
            file.write(url.encode())
        filesystem.move(tmp, path)
    except BaseException:
        if filesystem.get_file_info(tmp).type == pafs.FileType.File:
            filesystem.delete_file(tmp)
        raise
    return int(filesystem.get_file_info(path).size), "replaced" if there else "fetched"


def _fetcher(store_root: str, fail_fast: bool, timeout: float, keep: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url, name in zip(pdf["url"], pdf["object_name"]):
                try:
                    if name.endswith("/"):
                        raise ValueError("the URL names no file (empty base name)")
                    size, action = _store(url, f"{store_root.rstrip('/')}/{name}", timeout, keep)
                    out.append((url, name, "ok", size, None, action))
                except Exception as exc:  # every failure becomes a status row or stops the run
                    if fail_fast:
                        raise LandingError(f"fetching {name} from {url} failed: {exc}") from exc
                    out.append((url, name, "failed", None, f"{type(exc).__name__}: {exc}" or "failed", None))
            yield pd.DataFrame(out, columns=["url", "object_name", "status", "bytes", "error", "action"]).astype(
                {"bytes": "Int64"}
            )

    return fetch


def land(
    spark: SparkSession,
    manifest: DataFrame,
    store_root: str,
    fail_fast: bool,
    status_dir: str | None = None,
    timeout: float = 60.0,
    parallelism: int | None = None,
    keep: str | None = None,
) -> DataFrame:
    """Fetch each ``(url, object_name)`` of ``manifest`` to ``store_root/object_name``.

    ``fail_fast`` stops the run at the first failed fetch (files stored before it stay), and a rerun fetches
    every file again and moves it over the stored one.  Otherwise each failure is recorded, the rest go on, and
    files already stored whole are kept.  ``keep="whole"`` compares every stored file's length with its source's, and fetches
    those that differ.  Returns ``(url, object_name, status, bytes, error, action)``; the action is ``kept``, ``replaced``,
    ``fetched`` or, for a failure, NULL.
    """
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    status_dir = status_dir or new_work_dir(spark, "landing-status")
    spread = manifest.select("url", "object_name").repartition(parallelism, "object_name")
    status = spread.mapInPandas(_fetcher(store_root, fail_fast, timeout, keep or ("never" if fail_fast else "known")), STATUS_SCHEMA)
    status.write.mode("errorifexists").parquet(status_dir)
    return spark.read.parquet(status_dir)


def land_raw_files(spark: SparkSession, urls: DataFrame, store_root: str, prefix: str = "raw/") -> DataFrame:
    """Best-effort landing of distinct URLs into ``prefix`` by base name, with a status row per URL."""
    manifest = urls.select("url").distinct().withColumn(
        "object_name", F.concat(F.lit(prefix), F.substring_index("url", "/", -1))
    )
    return land(spark, manifest, store_root, fail_fast=False).drop("action")


def land_period_files(
    spark: SparkSession, manifest: DataFrame, base_url: str, store_root: str, prefix: str = "bronze/"
) -> DataFrame:
    """Fail-fast landing of monthly files ``base_url + file_name`` into ``prefix``; returns the manifest with
    ``object_name`` and stored ``bytes``."""
    named = manifest.withColumns(
        {"url": F.concat(F.lit(base_url), "file_name"), "object_name": F.concat(F.lit(prefix), "file_name")}
    )
    status = land(spark, named, store_root, fail_fast=True)
    return named.join(status.select("object_name", "bytes"), "object_name").select(
        "type", "year", "month", "file_name", "object_name", "bytes"
    )


def repair_period_files(spark: SparkSession, manifest: DataFrame, base_url: str, store_root: str, prefix: str = "bronze/") -> DataFrame:
    """Complete a half-finished landing of monthly files: fetch those that are missing or shorter or longer than their source.

    Returns the manifest with ``object_name`` and ``action``: ``kept``, ``replaced``, ``fetched``, or ``unavailable`` for a
    file that the source doesn't give, which doesn't stop the others.
    """
    named = manifest.withColumns(
        {"url": F.concat(F.lit(base_url), "file_name"), "object_name": F.concat(F.lit(prefix), "file_name")}
    )
    status = land(spark, named, store_root, fail_fast=False, keep="whole")
    return named.join(status.select("object_name", F.coalesce("action", F.lit("unavailable")).alias("action")), "object_name").select(
        "type", "year", "month", "file_name", "object_name", "action"
    )
