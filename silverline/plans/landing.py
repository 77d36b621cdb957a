"""Landing queries: URL base names, the monthly trip manifest and best-effort landing of count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.ingest.landing import land_raw_files
from silverline.ingest.manifest import period_manifest, url_base_names as base_names
from silverline.plans.tables import table
from silverline.workspace import new_work_dir


def url_base_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing URL with its object name: the text after the last ``/``, exactly as written."""
    return base_names(table(spark, tables_dir, "source_urls"))


def trip_period_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing manifest of monthly trip file names from the list of taxi periods."""
    return period_manifest(table(spark, tables_dir, "trip_periods"))


def count_files_landing(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Fetch every distinct count-file URL into ``raw/`` of the store, best effort, one status row per URL."""
    store_root = store_root or new_work_dir(spark, "count-files-store")
    return land_raw_files(spark, table(spark, tables_dir, "source_urls"), store_root)


URL_BASE_NAMES_SQL = "SELECT url, regexp_extract(url, '[^/]*$') AS base_name FROM source_urls"

TRIP_PERIOD_MANIFEST_SQL = r"""
WITH p AS (
    SELECT type,
           CASE WHEN regexp_full_match(trim(year), '\d+(\.0+)?') THEN TRY_CAST(split_part(trim(year), '.', 1) AS INTEGER) END AS year,
           month
    FROM trip_periods
)
SELECT DISTINCT type, year, month,
       type || '_tripdata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') || '.parquet' AS file_name
FROM p WHERE type IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
"""
