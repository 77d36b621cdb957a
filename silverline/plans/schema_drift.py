"""Column types of text files, inferred per file and over all files, to see where a file departs from the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.tables import table

# Types from narrow to wide with what a value must look like; anything is a string.
SHAPES = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def _fits(value: Column, kind: str) -> Column:
    shaped = value.rlike(SHAPES[kind])
    if kind == "double":
        return shaped
    return shaped & value.try_cast("timestamp_ntz" if kind == "timestamp" else kind).isNotNull()


def _narrowest(present: Column, misfits: dict[str, Column]) -> Column:
    kind = F.when(present == 0, F.lit(None).cast("string"))
    for name, count in misfits.items():
        kind = kind.when(count == 0, name)
    return kind.otherwise("string")


def column_types_by_file(text: DataFrame, file_column: str = "source_file") -> DataFrame:
    """A row per file and text column: ``present, file_type, common_type, drifts``.

    Values count without surrounding spaces; null, empty text and ``NA`` are missing. ``file_type`` is the first of
    bigint, double, timestamp and string that all of the file's present values fit, ``common_type`` the same over all
    files; both are null without a present value. ``drifts`` tells that a file's own type isn't the common one.
    """
    columns = [c for c in text.columns if c != file_column]
    cells = (
        text.unpivot([file_column], columns, "column_name", "value").withColumn("value", F.trim("value"))
        .withColumn("value", F.when(~F.col("value").isin("", "NA"), F.col("value")))
    )
    counts = {"present": F.count("value"), **{k: F.count_if(F.col("value").isNotNull() & ~_fits(F.col("value"), k)) for k in SHAPES}}
    files = cells.groupBy(file_column, "column_name").agg(*(c.alias(name) for name, c in counts.items()))
    everywhere = files.groupBy("column_name").agg(*(F.sum(name).alias(name) for name in counts))
    typed = lambda df, name: df.withColumn(name, _narrowest(F.col("present"), {k: F.col(k) for k in SHAPES})).drop(*SHAPES)
    return (
        typed(files, "file_type").join(typed(everywhere, "common_type").drop("present"), "column_name")
        .select(file_column, "column_name", "present", "file_type", "common_type",
                F.coalesce(F.col("file_type") != F.col("common_type"), F.lit(False)).alias("drifts"))
    )


def trip_csv_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred column types of each monthly trip text file beside the types that fit all files."""
    return column_types_by_file(table(spark, tables_dir, "trip_text_rows"))


TRIP_CSV_SCHEMA_DRIFT_SQL = r"""
WITH cells AS (
    UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file)), '') FROM trip_text_rows)
    ON * EXCLUDE (source_file) INTO NAME column_name VALUE raw
), present AS (
    SELECT source_file, column_name, CASE WHEN trim(raw) NOT IN ('', 'NA') THEN trim(raw) END AS v FROM cells
), fits AS (
    SELECT source_file, column_name, v,
           v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS whole,
           v IS NULL OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS number,
           v IS NULL OR (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL) AS moment
    FROM present
), typed AS (
    SELECT source_file, column_name, count(v) AS present,
           CASE WHEN count(v) = 0 THEN NULL WHEN bool_and(whole) THEN 'bigint' WHEN bool_and(number) THEN 'double'
                WHEN bool_and(moment) THEN 'timestamp' ELSE 'string' END AS file_type
    FROM fits GROUP BY ALL
), common AS (
    SELECT column_name,
           CASE WHEN count(v) = 0 THEN NULL WHEN bool_and(whole) THEN 'bigint' WHEN bool_and(number) THEN 'double'
                WHEN bool_and(moment) THEN 'timestamp' ELSE 'string' END AS common_type
    FROM fits GROUP BY ALL
)
SELECT source_file, column_name, present, file_type, common_type, coalesce(file_type <> common_type, false) AS drifts
FROM typed JOIN common USING (column_name)
"""
