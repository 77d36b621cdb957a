"""Cycle counts: raw quarterly CSV files -> bronze Parquet -> enriched, date-partitioned silver, and the
analyses run over them.

Bronze keeps every raw row and column name and parses ``date`` (``dd/MM/yyyy``) to a date.  Silver normalises
column names, keeps positive counts and adds calendar features and a weather category resolved from the
``weather_categories`` listing (the last listing of a label wins, anything else is ``Other``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.dates import clock_hour, day_first_date, file_quarter_label, quarter_label
from silverline.functions.numeric import positive
from silverline.functions.text import char_count, fold_spaces
from silverline.operators.columns import name_mapping, normalise_column_names
from silverline.operators.dedup import drop_exact_repeats, exact_repeats
from silverline.operators.lookup import resolve_last_wins, with_category
from silverline.operators.median import upper_median
from silverline.operators.ranking import preview_per_group, top_n
from silverline.plans.tables import (
    COUNT_COLUMNS,
    SILVER_COLUMNS,
    SILVER_PARTITIONS,
    table,
)
from silverline.sinks.files import append_parquet, write_partitioned
from silverline.sources.files import malformed_csv_records, read_csv_by_header
from silverline.workspace import new_work_dir

# ---------------------------------------------------------------------------------------------------------------
# Zone transforms
# ---------------------------------------------------------------------------------------------------------------


def to_bronze(raw: DataFrame, date_column: str = "date") -> DataFrame:
    """Raw rows with the date column parsed as ``dd/MM/yyyy`` (NULL when it is not a real day); nothing dropped.

    The date column is found without regard to case (``Date`` in raw files) and keeps its name.
    """
    actual = next((c for c in raw.columns if c.lower() == date_column.lower()), date_column)
    return raw.withColumn(actual, day_first_date(F.col(f"`{actual}`")))


def to_silver(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalise names, keep ``count > 0`` and add hour, weekday, month, year, weather category and length.

    ``lookup`` is the raw listing ``(listed_at, category, label)``; it is resolved last-wins here.
    """
    df = normalise_column_names(bronze)
    df = df.where(positive(df, "count"))
    df = df.withColumns(
        {
            "hour": clock_hour("time"),
            "day_of_week": F.dayofweek("date"),
            "month": F.month("date"),
            "year_date": F.year("date"),
            "weather_count_char": char_count("weather"),
        }
    )
    df = with_category(df, resolve_last_wins(lookup), "weather", "weather_category")
    added = ["hour", "day_of_week", "month", "year_date", "weather_category", "weather_count_char"]
    base = [c for c in df.columns if c not in added]
    return df.select(*base, *added)


def as_count_columns(raw: DataFrame) -> DataFrame:
    """The known count columns, found under any spelling that silver would give their name; NULL where ``raw`` lacks one."""
    actual = {normalised: name for _, name, normalised in name_mapping(raw.columns)}
    return raw.select(*((F.col(f"`{actual[c]}`") if c in actual else F.lit(None).cast("string")).alias(c) for c in COUNT_COLUMNS))


def raw_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "count_readings")


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver rows of the count tables, computed lazily (nothing written)."""
    return to_silver(to_bronze(raw_counts(spark, tables_dir)), table(spark, tables_dir, "weather_categories"))


# ---------------------------------------------------------------------------------------------------------------
# Jobs that write zones
# ---------------------------------------------------------------------------------------------------------------


def land_raw_to_bronze(
    spark: SparkSession, raw_prefix: str, bronze_dir: str, date_column: str = "date", quarantine_dir: str | None = None,
    multi_line: bool = False,
) -> None:
    """Read every CSV file under ``raw_prefix`` by its own header and append it to bronze in one write.

    Each row keeps its file name in ``source_file``; ``count`` is read as an integer.  Rows of a file are
    ordered by date (NULLs first) within each output task, which clusters the Parquet row groups without a
    global sort.

    Records whose number of fields isn't their header's go to ``quarantine_dir`` as ``source_file, field_count,
    fields``; without that folder they stop the job before anything is lost.  ``multi_line`` keeps line breaks inside quoted
    text, at the price of reading each file in one task.
    """
    if quarantine_dir:
        append_parquet(malformed_csv_records(spark, raw_prefix, multi_line=multi_line), quarantine_dir)
    raw = read_csv_by_header(spark, raw_prefix, types={"count": "int"}, skip_malformed=bool(quarantine_dir), multi_line=multi_line)
    bronze = to_bronze(raw, date_column)
    actual = next((c for c in bronze.columns if c.lower() == date_column.lower()), date_column)
    append_parquet(bronze.sortWithinPartitions("source_file", F.col(f"`{actual}`").asc_nulls_first()), bronze_dir)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return spark.read.parquet(bronze_dir)


def refine_bronze_to_silver(bronze: DataFrame, lookup: DataFrame, silver_dir: str, mode: str = "append") -> None:
    """Enrich bronze and write silver partitioned by ``year_date, month, date`` (undated rows in the default
    partition).  Appends by default, so a rerun adds the rows again."""
    write_partitioned(to_silver(bronze, lookup), silver_dir, SILVER_PARTITIONS, mode=mode)


def refresh_cycle_counts(
    spark: SparkSession, raw_prefix: str, lookup: DataFrame, bronze_dir: str, silver_dir: str
) -> DataFrame:
    """The whole cycle-count flow: land raw files into bronze, refine bronze into silver, return silver.

    Bronze is read back from storage before refining, so each zone is a durable table and a failed silver
    step can be rerun from bronze alone.  Both zones are appended to.
    """
    land_raw_to_bronze(spark, raw_prefix, bronze_dir)
    refine_bronze_to_silver(read_bronze(spark, bronze_dir), lookup, silver_dir)
    return read_silver(spark, silver_dir)


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Silver read back with ``year_date, month, date`` recovered from the partition folders.

    Columns are those the silver files hold, in silver order; the partition columns are typed as silver
    writes them (undated rows come back with all three NULL).
    """
    df = spark.read.parquet(silver_dir)
    df = df.withColumns(
        {
            "year_date": F.col("year_date").cast("int"),
            "month": F.col("month").cast("int"),
            "date": F.col("date").cast("date"),
        }
    )
    order = [c for c in SILVER_COLUMNS if c in df.columns]
    return df.select(*order, *[c for c in df.columns if c not in order])


def write_silver_from_tables(spark: SparkSession, tables_dir: str) -> str:
    """Refine the count tables into a new silver dataset under the shared work folder; returns its path."""
    silver_dir = new_work_dir(spark, "counts-silver")
    bronze = to_bronze(raw_counts(spark, tables_dir))
    refine_bronze_to_silver(bronze, table(spark, tables_dir, "weather_categories"), silver_dir)
    return silver_dir


# ---------------------------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------------------------


def counts_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written from the count tables and read back from its partition folders."""
    return read_silver(spark, write_silver_from_tables(spark, tables_dir))


def silver_weather_rows(spark: SparkSession, tables_dir: str, label: str = "Rain Dry") -> DataFrame:
    """Silver rows whose raw weather label equals ``label`` exactly, read from the partitioned dataset."""
    silver = read_silver(spark, write_silver_from_tables(spark, tables_dir))
    return silver.where(F.col("weather") == F.lit(label))


def counts_rain_dry_hour_weekday(spark: SparkSession, tables_dir: str, label: str = "Rain Dry") -> DataFrame:
    """Readings, total count and sites per (weekday, hour) among silver rows with weather ``label``."""
    rows = silver_rows(spark, tables_dir).where(F.col("weather") == F.lit(label))
    return rows.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("count").cast("bigint").alias("total_count"),
        F.countDistinct("site_id").alias("sites"),
    )


def counts_silver_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total count and distinct sites per silver date partition, read back from the folders."""
    silver = read_silver(spark, write_silver_from_tables(spark, tables_dir))
    return silver.groupBy("year_date", "month", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("count").cast("bigint").alias("total_count"),
        F.countDistinct("site_id").alias("sites"),
    )


def counts_silver_rerun_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per silver partition after refining the same bronze once and twice: a rerun appends every row again."""
    lookup = table(spark, tables_dir, "weather_categories")
    silver_dir = write_silver_from_tables(spark, tables_dir)
    rows = lambda name: F.count(F.lit(1)).alias(name)
    # A table read before the second run keeps to the files of the first.
    once = read_silver(spark, silver_dir).groupBy(*SILVER_PARTITIONS).agg(rows("rows_once")).alias("once")
    refine_bronze_to_silver(to_bronze(raw_counts(spark, tables_dir)), lookup, silver_dir)
    twice = (read_silver(spark, silver_dir).groupBy(*SILVER_PARTITIONS)
             .agg(rows("rows_twice"), F.sum("count").cast("bigint").alias("total_count")).alias("twice"))
    same = [F.col(f"once.{c}").eqNullSafe(F.col(f"twice.{c}")) for c in SILVER_PARTITIONS]
    return twice.join(once, same, "left").select(
        *(f"twice.{c}" for c in SILVER_PARTITIONS), F.coalesce("rows_once", F.lit(0)).alias("rows_once"), "rows_twice", "total_count")


def counts_site_yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and quarter, the mean count against that of the same quarter a year before, where both have readings."""
    dated = to_bronze(raw_counts(spark, tables_dir)).where("date IS NOT NULL AND count >= 0")
    quarters = (
        dated.groupBy("site_id", F.year("date").alias("year"), F.quarter("date").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("readings"), (F.sum("count") / F.count(F.lit(1))).alias("mean_count"))
    )
    year_before = Window.partitionBy("site_id", "quarter").orderBy("year").rangeBetween(-1, -1)
    return (
        quarters.withColumns({"previous_readings": F.first("readings").over(year_before), "previous_mean": F.first("mean_count").over(year_before)})
        .where("previous_readings IS NOT NULL")
        .withColumn("change", F.when(F.col("previous_mean") != 0, F.col("mean_count") / F.col("previous_mean") - 1))
        .select("site_id", "year", "quarter", "readings", "previous_readings", "mean_count", "previous_mean", "change")
    )


DRY = "Dry"


def weather_effect(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """How much each kind of weather changes the counts, against dry readings of the same site, month, weekday and hour.

    ``readings`` are bronze rows; those without a real date, a clock time or a count of 0 or more are left out. Per weather
    category: ``readings`` that have dry ones to compare with, ``unmatched`` ones, their ``total_count``, the
    ``expected_count`` had each of them been an average dry one, and the ``ratio`` of the two (0.8: a fifth fewer).

    Readings are summed per site, month, weekday, hour and label before anything else, so a busy site weighs no more
    than a quiet one.
    """
    alike = ["site_id", "month", "weekday", "hour"]
    summed = (
        readings.where("date IS NOT NULL AND count >= 0")
        .select("site_id", F.month("date").alias("month"), F.dayofweek("date").alias("weekday"), clock_hour("time").alias("hour"), "weather", "count")
        .where("hour IS NOT NULL")
        .groupBy(*alike, "weather").agg(F.count(F.lit(1)).alias("n"), F.sum("count").alias("total"))
    )
    groups = with_category(summed, resolve_last_wins(lookup), "weather", "weather_category")
    dry = lambda column: F.sum(F.when(F.col("weather_category") == DRY, F.col(column))).over(Window.partitionBy(*alike))
    matched = F.col("dry_n").isNotNull()
    whole = lambda column: F.coalesce(F.sum(F.when(matched, F.col(column))), F.lit(0)).cast("bigint")
    # Multiplied first, so that dry readings expect exactly their own total.
    expected = F.col("n").cast("double") * F.col("dry_total") / F.col("dry_n")
    return (
        groups.withColumns({"dry_n": dry("n"), "dry_total": dry("total")})
        .groupBy("weather_category").agg(
            whole("n").alias("readings"), F.coalesce(F.sum(F.when(~matched, F.col("n"))), F.lit(0)).alias("unmatched"),
            whole("total").alias("total_count"), F.coalesce(F.sum(expected), F.lit(0.0)).alias("expected_count"))
        .withColumn("ratio", F.when(F.col("expected_count") != 0, F.col("total_count") / F.col("expected_count")))
    )


def counts_weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather category, the counts against those of comparable dry readings."""
    return weather_effect(to_bronze(raw_counts(spark, tables_dir)), table(spark, tables_dir, "weather_categories"))


def counts_by_weather_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, total count and distinct raw labels per weather category of silver."""
    return silver_rows(spark, tables_dir).groupBy("weather_category").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("count").cast("bigint").alias("total_count"),
        F.countDistinct("weather").alias("distinct_labels"),
    )


def counts_site_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and date: readings, total count and the first and last hour seen."""
    silver = silver_rows(spark, tables_dir).where(F.col("date").isNotNull())
    return silver.groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("count").cast("bigint").alias("total_count"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def counts_weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, total and mean count per (weekday, hour) of silver rows that have both."""
    silver = silver_rows(spark, tables_dir).where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
    return (
        silver.groupBy("day_of_week", "hour")
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("count").cast("bigint").alias("total_count"))
        .withColumn("mean_count", F.col("total_count") / F.col("readings"))
    )


def counts_mode_direction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per travel mode and direction of silver: readings, total count, sites and days counted."""
    return silver_rows(spark, tables_dir).groupBy("mode", "direction").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("count").cast("bigint").alias("total_count"),
        F.countDistinct("site_id").alias("sites"),
        F.countDistinct("date").alias("days"),
    )


def counts_site_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-median positive count per site."""
    raw = raw_counts(spark, tables_dir)
    pos = raw.where(positive(raw, "count"))
    return upper_median(pos, "count", by=["site_id"], out="median_count").select(
        "site_id", F.col("n").alias("readings"), F.col("median_count").cast("int")
    )


def counts_site_days_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per raw file: exact rows and a HyperLogLog estimate of its distinct (site, date text) pairs."""
    raw = raw_counts(spark, tables_dir)
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(F.struct("site_id", "date"), rsd).cast("double").alias("site_days"),
    )


def counts_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """p50, p90 and p99 of silver counts per weather category (rank error about 1/accuracy)."""
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return (
        silver_rows(spark, tables_dir)
        .groupBy("weather_category")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "weather_category",
            "readings",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def counts_top_sites_per_quarter(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` sites with the largest positive count totals in each calendar quarter."""
    silver = silver_rows(spark, tables_dir).where(F.col("date").isNotNull())
    totals = silver.groupBy(
        F.year("date").alias("year"), F.quarter("date").alias("quarter"), "site_id"
    ).agg(F.sum("count").cast("bigint").alias("total_count"))
    ranked = top_n(totals, ["year", "quarter"], [F.desc("total_count"), F.asc("site_id")], n)
    return ranked.select("year", "quarter", F.col("rank").cast("int"), "site_id", "total_count")


def counts_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: how many rows have each kind of defect the bronze and silver steps meet.

    Whole rows are grouped once (repeats collapse in the map-side combine); the defect rules then run on the
    distinct rows, weighted by their copies, and roll up per file.
    """
    raw = raw_counts(spark, tables_dir)
    labels = table(spark, tables_dir, "weather_categories").select(F.col("label").alias("__label")).distinct()
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    flagged = distinct_rows.join(labels, F.col("weather") == F.col("__label"), "left")
    parsed = day_first_date("date")
    rules = {
        "null_date": F.col("date").isNull(),
        "bad_date": F.col("date").isNotNull() & parsed.isNull(),
        "null_time": F.col("time").isNull(),
        "bad_time": F.col("time").isNotNull() & clock_hour("time").isNull(),
        "null_count": F.col("count").isNull(),
        "zero_count": F.col("count") == 0,
        "negative_count": F.col("count") < 0,
        "null_weather": F.col("weather").isNull(),
        "unlisted_weather": F.col("weather").isNotNull() & F.col("__label").isNull(),
    }
    w = F.col("__copies")
    return flagged.groupBy("source_file").agg(
        F.sum(w).alias("rows"),
        *[F.sum(F.when(F.coalesce(cond, F.lit(False)), w).otherwise(0)).alias(name) for name, cond in rules.items()],
        (F.sum(w) - F.count(F.lit(1))).alias("repeated_rows"),
    )


def counts_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose parsed date lies in another quarter than the one their file is named for."""
    raw = raw_counts(spark, tables_dir)
    parsed = day_first_date("date")
    return (
        raw.withColumn("file_quarter", file_quarter_label("source_file"))
        .withColumn("date_quarter", F.when(parsed.isNotNull(), quarter_label(parsed)))
        .where(F.col("date_quarter").isNotNull() & (F.col("date_quarter") != F.col("file_quarter")))
    )


def counts_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return exact_repeats(raw_counts(spark, tables_dir))


def counts_dedup_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze without exact repeated raw rows (such as a file landed twice)."""
    return to_bronze(drop_exact_repeats(raw_counts(spark, tables_dir)))


def raw_file_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of every raw file, all columns as text, in one pass."""
    raw = raw_counts(spark, tables_dir)
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    return preview_per_group(text, "source_file", n)


def column_name_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw count column name is normalised for silver; fails on a collision, naming both."""
    names = raw_counts(spark, tables_dir).columns
    return spark.createDataFrame(name_mapping(names), "position int, original string, normalised string")


def weather_lookup_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One category per label of the weather listing, the later listing winning."""
    return resolve_last_wins(table(spark, tables_dir, "weather_categories")).select("label", "category", "listings")


def weather_distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw weather labels with their frequency, category and length."""
    labels = raw_counts(spark, tables_dir).groupBy("weather").agg(F.count(F.lit(1)).alias("readings"))
    labelled = with_category(labels, resolve_last_wins(table(spark, tables_dir, "weather_categories")), "weather", "weather_category")
    return labelled.select("weather", "readings", "weather_category", char_count("weather").alias("chars"))


def weather_unmapped_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather labels the listing lacks, and whether a case- and space-folded listed label matches."""
    listing = table(spark, tables_dir, "weather_categories")
    labels = listing.select(F.col("label")).distinct()
    folded = listing.select(fold_spaces("label").alias("__folded")).distinct().withColumn("__hit", F.lit(True))
    raw = raw_counts(spark, tables_dir).where(F.col("weather").isNotNull())
    counted = raw.groupBy("weather").agg(F.count(F.lit(1)).alias("readings"))
    unlisted = counted.join(labels, counted["weather"] == labels["label"], "left_anti")
    matched = unlisted.join(folded, fold_spaces("weather") == F.col("__folded"), "left")
    return matched.select("weather", "readings", F.coalesce("__hit", F.lit(False)).alias("folded_match"))


def counts_raw_to_bronze_from(spark: SparkSession, raw_prefix: str) -> DataFrame:
    """Land the raw files under ``raw_prefix`` into a new bronze dataset and read it back."""
    bronze_dir = new_work_dir(spark, "counts-bronze")
    land_raw_to_bronze(spark, raw_prefix, bronze_dir)
    bronze = read_bronze(spark, bronze_dir)
    return bronze.select(*COUNT_COLUMNS, *[c for c in bronze.columns if c not in COUNT_COLUMNS])


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, over views named like the tables.
# ---------------------------------------------------------------------------------------------------------------

# Silver rows of the count tables: bronze date parse, positive counts, calendar columns and last-wins lookup.
SILVER_ROWS_SQL = r"""
WITH lookup AS (
    SELECT label, arg_max(category, listed_at) AS category FROM weather_categories GROUP BY label
), bronze AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date)
    FROM count_readings
), silver AS (
    SELECT b.*,
        CASE WHEN regexp_full_match(b.time, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
             THEN CAST(split_part(b.time, ':', 1) AS INTEGER) END AS hour,
        CAST(dayofweek(b.date) + 1 AS INTEGER) AS day_of_week,
        CAST(month(b.date) AS INTEGER) AS month,
        CAST(year(b.date) AS INTEGER) AS year_date,
        coalesce(l.category, 'Other') AS weather_category,
        CAST(coalesce(length(b.weather), 0) AS INTEGER) AS weather_count_char
    FROM bronze b LEFT JOIN lookup l ON b.weather = l.label
    WHERE b.count > 0
)
"""

COUNTS_BRONZE_TO_SILVER_SQL = SILVER_ROWS_SQL + "SELECT * FROM silver"

SILVER_WEATHER_ROWS_SQL = SILVER_ROWS_SQL + "SELECT * FROM silver WHERE weather = 'Rain Dry'"

COUNTS_RAIN_DRY_HOUR_WEEKDAY_SQL = SILVER_ROWS_SQL + """
SELECT day_of_week, hour, count(*) AS readings, CAST(sum(count) AS BIGINT) AS total_count,
       count(DISTINCT site_id) AS sites
FROM silver WHERE weather = 'Rain Dry' GROUP BY day_of_week, hour
"""

COUNTS_SILVER_PARTITION_SUMMARY_SQL = SILVER_ROWS_SQL + """
SELECT year_date, month, date, count(*) AS rows, CAST(sum(count) AS BIGINT) AS total_count,
       count(DISTINCT site_id) AS sites
FROM silver GROUP BY year_date, month, date
"""

COUNTS_SILVER_RERUN_APPEND_SQL = SILVER_ROWS_SQL + """
SELECT year_date, month, date, count(*) AS rows_once, 2 * count(*) AS rows_twice, CAST(2 * sum(count) AS BIGINT) AS total_count
FROM silver GROUP BY year_date, month, date
"""

COUNTS_SITE_YEARLY_CHANGE_SQL = r"""
WITH dated AS (
    SELECT site_id, count,
        CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
    FROM count_readings WHERE count >= 0
), quarters AS (
    SELECT site_id, year(d) AS year, quarter(d) AS quarter, count(*) AS readings, sum(count) / count(*) AS mean_count
    FROM dated WHERE d IS NOT NULL GROUP BY ALL
)
SELECT q.site_id, CAST(q.year AS INTEGER) AS year, CAST(q.quarter AS INTEGER) AS quarter, q.readings, p.readings AS previous_readings,
       q.mean_count, p.mean_count AS previous_mean, CASE WHEN p.mean_count <> 0 THEN q.mean_count / p.mean_count - 1 END AS change
FROM quarters q JOIN quarters p ON q.site_id IS NOT DISTINCT FROM p.site_id AND q.quarter = p.quarter AND q.year = p.year + 1
"""

COUNTS_WEATHER_EFFECT_SQL = r"""
WITH lookup AS (
    SELECT label, arg_max(category, listed_at) AS category FROM weather_categories GROUP BY label
), dated AS (
    SELECT r.site_id, r.count, coalesce(l.category, 'Other') AS weather_category,
        CASE WHEN regexp_full_match(r.date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(r.date, '%d/%m/%Y') AS DATE) END AS d,
        CASE WHEN regexp_full_match(r.time, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?') THEN CAST(split_part(r.time, ':', 1) AS INTEGER) END AS hour
    FROM count_readings r LEFT JOIN lookup l ON r.weather = l.label WHERE r.count >= 0
), readings AS (
    SELECT site_id, month(d) AS month, dayofweek(d) AS weekday, hour, weather_category, count FROM dated WHERE d IS NOT NULL AND hour IS NOT NULL
), dry AS (
    SELECT site_id, month, weekday, hour, avg(count) AS mean FROM readings WHERE weather_category = 'Dry' GROUP BY ALL
), compared AS (
    SELECT r.weather_category, r.count, d.mean FROM readings r LEFT JOIN dry d USING (site_id, month, weekday, hour)
)
SELECT weather_category, count(mean) AS readings, count(*) - count(mean) AS unmatched,
       CAST(coalesce(sum(count) FILTER (WHERE mean IS NOT NULL), 0) AS BIGINT) AS total_count, coalesce(sum(mean), 0) AS expected_count,
       CASE WHEN sum(mean) <> 0 THEN sum(count) FILTER (WHERE mean IS NOT NULL) / sum(mean) END AS ratio
FROM compared GROUP BY weather_category
"""

COUNTS_BY_WEATHER_CATEGORY_SQL = SILVER_ROWS_SQL + """
SELECT weather_category, count(*) AS readings, CAST(sum(count) AS BIGINT) AS total_count,
       count(DISTINCT weather) AS distinct_labels
FROM silver GROUP BY weather_category
"""

COUNTS_SITE_DAILY_TOTALS_SQL = SILVER_ROWS_SQL + """
SELECT site_id, date, count(*) AS readings, CAST(sum(count) AS BIGINT) AS total_count,
       min(hour) AS first_hour, max(hour) AS last_hour
FROM silver WHERE date IS NOT NULL GROUP BY site_id, date
"""

COUNTS_WEEKDAY_HOUR_PROFILE_SQL = SILVER_ROWS_SQL + """
SELECT day_of_week, hour, count(*) AS readings, CAST(sum(count) AS BIGINT) AS total_count,
       CAST(sum(count) AS DOUBLE) / count(*) AS mean_count
FROM silver WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY day_of_week, hour
"""

COUNTS_MODE_DIRECTION_TOTALS_SQL = SILVER_ROWS_SQL + """
SELECT mode, direction, count(*) AS readings, CAST(sum(count) AS BIGINT) AS total_count,
       count(DISTINCT site_id) AS sites, count(DISTINCT date) AS days
FROM silver GROUP BY mode, direction
"""

COUNTS_SITE_MEDIAN_SQL = """
SELECT site_id, count(*) AS readings,
       CAST(list_sort(list(count))[count(*) // 2 + 1] AS INTEGER) AS median_count
FROM count_readings WHERE count > 0 GROUP BY site_id
"""

COUNTS_TOP_SITES_PER_QUARTER_SQL = SILVER_ROWS_SQL + """
, totals AS (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, site_id,
           CAST(sum(count) AS BIGINT) AS total_count
    FROM silver WHERE date IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY total_count DESC, site_id ASC) AS INTEGER) AS rank
    FROM totals
)
SELECT year, quarter, rank, site_id, total_count FROM ranked WHERE rank <= 5
"""

COUNTS_QUALITY_REPORT_SQL = r"""
WITH labels AS (SELECT DISTINCT label FROM weather_categories),
flagged AS (
    SELECT c.*, l.label AS listed,
        CASE WHEN regexp_full_match(c.date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(c.date, '%d/%m/%Y') END AS parsed,
        regexp_full_match(c.time, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?') AS good_time
    FROM count_readings c LEFT JOIN labels l ON c.weather = l.label
), per_file AS (
    SELECT source_file, count(*) AS rows,
        count_if(date IS NULL) AS null_date,
        count_if(date IS NOT NULL AND parsed IS NULL) AS bad_date,
        count_if(time IS NULL) AS null_time,
        count_if(time IS NOT NULL AND NOT good_time) AS bad_time,
        count_if(count IS NULL) AS null_count,
        count_if(count = 0) AS zero_count,
        count_if(count < 0) AS negative_count,
        count_if(weather IS NULL) AS null_weather,
        count_if(weather IS NOT NULL AND listed IS NULL) AS unlisted_weather
    FROM flagged GROUP BY source_file
), distinct_rows AS (
    SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM count_readings) GROUP BY source_file
)
SELECT p.*, p.rows - d.n AS repeated_rows FROM per_file p JOIN distinct_rows d USING (source_file)
"""

COUNTS_LATE_ROWS_SQL = r"""
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
    FROM count_readings
)
SELECT source_file, survey_wave, site_id, location, date, weather, time, day, round, direction, path, mode, count,
       substr(source_file, 1, 4) || ' Q' || substr(source_file, 9, 1) AS file_quarter,
       CAST(year(d) AS VARCHAR) || ' Q' || CAST(quarter(d) AS VARCHAR) AS date_quarter
FROM parsed
WHERE d IS NOT NULL
  AND CAST(year(d) AS VARCHAR) || ' Q' || CAST(quarter(d) AS VARCHAR) <> substr(source_file, 1, 4) || ' Q' || substr(source_file, 9, 1)
"""

COUNTS_EXACT_REPEATS_SQL = """
SELECT *, count(*) AS copies FROM count_readings GROUP BY ALL HAVING count(*) >= 2
"""

COUNTS_DEDUP_BRONZE_SQL = r"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date)
FROM (SELECT DISTINCT * FROM count_readings)
"""

WEATHER_LOOKUP_RESOLVE_SQL = """
SELECT label, arg_max(category, listed_at) AS category, CAST(count(*) AS INTEGER) AS listings
FROM weather_categories GROUP BY label
"""

WEATHER_DISTINCT_LABELS_SQL = """
WITH lookup AS (SELECT label, arg_max(category, listed_at) AS category FROM weather_categories GROUP BY label)
SELECT c.weather, count(*) AS readings, coalesce(any_value(l.category), 'Other') AS weather_category,
       CAST(coalesce(length(c.weather), 0) AS INTEGER) AS chars
FROM count_readings c LEFT JOIN lookup l ON c.weather = l.label
GROUP BY c.weather
"""

WEATHER_UNMAPPED_LABELS_SQL = r"""
WITH labels AS (SELECT DISTINCT label FROM weather_categories),
folded AS (SELECT DISTINCT trim(regexp_replace(lower(label), '\s+', ' ', 'g')) AS f FROM weather_categories)
SELECT weather, count(*) AS readings,
       trim(regexp_replace(lower(weather), '\s+', ' ', 'g')) IN (SELECT f FROM folded) AS folded_match
FROM count_readings
WHERE weather IS NOT NULL AND weather NOT IN (SELECT label FROM labels)
GROUP BY weather
"""
