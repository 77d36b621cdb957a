"""Taxi trips: monthly files landed in bronze, cleaned into silver (positive passenger counts only), checked,
and published to Parquet and a database; plus the reports run over the trip files.

A trip file's period lives only in its name, ``{type}_tripdata_{yyyy}-{mm}.parquet``; every job takes the
period from ``source_file`` and never from the pickup time, so late rows stay with their file.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from silverline.functions.numeric import is_present, member_of, nan_to_null, positive
from silverline.operators.columns import ColumnCollisionError
from silverline.operators.dedup import exact_repeats, row_copies
from silverline.operators.median import upper_median
from silverline.operators.quality import expect_none
from silverline.operators.ranking import top_n
from silverline.operators.typing import accepted_rows, rejected_rows, type_text_columns
from silverline.plans.tables import table
from silverline.sinks.files import write_new_parquet, write_partitioned
from silverline.sinks.jdbc import load_once, write_table
from silverline.workspace import new_work_dir, path_exists, scratch_database_url

log = logging.getLogger(__name__)

# Period file names: {type}_tripdata_{yyyy}-{mm}.parquet (or .csv.gz for the text exports).
PERIOD_PATTERN = r"^(.+)_tripdata_(\d{4})-(\d{2})\."

# Declared types of the trip columns, bound by name.
TRIP_TYPES = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Schema of landed and silver trip files (passenger_count as the monthly files store it).
TRIP_FILE_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        *[
            StructField(c, DoubleType())
            for c in [
                "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount", "congestion_surcharge",
            ]
        ],
    ]
)
SILVER_TRIP_SCHEMA = StructType([StructField("source_file", StringType()), *TRIP_FILE_SCHEMA.fields])


# ---------------------------------------------------------------------------------------------------------------
# Period helpers
# ---------------------------------------------------------------------------------------------------------------


def period_file_name(taxi_type: str, year: int, month: int, suffix: str = "parquet") -> str:
    return f"{taxi_type}_tripdata_{int(year):04d}-{int(month):02d}.{suffix}"


def period_type(name: Column | str = "source_file") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.rlike(PERIOD_PATTERN), F.regexp_extract(name, PERIOD_PATTERN, 1))


def period_year(name: Column | str = "source_file") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.rlike(PERIOD_PATTERN), F.regexp_extract(name, PERIOD_PATTERN, 2).cast("int"))


def period_month(name: Column | str = "source_file") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.rlike(PERIOD_PATTERN), F.regexp_extract(name, PERIOD_PATTERN, 3).cast("int"))


def _period_first_day(name: Column | str) -> Column:
    # a month outside 1-12 in a file name gives NULL instead of failing the run
    month = period_month(name)
    return F.when(month.between(1, 12), F.make_date(period_year(name), month, F.lit(1)))


def period_start(name: Column | str = "source_file") -> Column:
    """First instant of the file's month (no zone); NULL when the name holds no valid month."""
    return _period_first_day(name).cast("timestamp_ntz")


def next_period_start(name: Column | str = "source_file") -> Column:
    """First instant of the month after the file's month."""
    return F.add_months(_period_first_day(name), 1).cast("timestamp_ntz")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "trip_records")


# ---------------------------------------------------------------------------------------------------------------
# Cleaning (the monthly job and its backfill)
# ---------------------------------------------------------------------------------------------------------------

ZERO_PASSENGERS = "zero_passenger_rows"


def zero_passenger(df: DataFrame) -> Column:
    """Rows whose passenger count is in ``[0]`` (NULL, NaN and negative values are not counted)."""
    return member_of("passenger_count", [0])


def keep_positive_passengers(df: DataFrame) -> DataFrame:
    """Rows whose passenger count is greater than 0; NULL, NaN, zero and negative counts go."""
    return df.where(positive(df, "passenger_count"))


def check_no_zero_passengers(df: DataFrame) -> None:
    """Fail before any write when a zero-passenger row remains."""
    expect_none(df.select("passenger_count"), {"zero_passenger": zero_passenger(df)})


def as_trip_columns(df: DataFrame) -> DataFrame:
    """The columns of a trip file by name, whatever its case, in their declared types; those that the file lacks are NULL.

    Further columns follow under lower-case names, so that files which spell one differently still share it.
    """
    actual = {c.lower(): c for c in df.columns}
    if len(actual) < len(df.columns):
        raise ColumnCollisionError(f"columns differ in case only: {sorted(df.columns)}")
    declared = [(F.col(f"`{actual[f.name.lower()]}`").try_cast(f.dataType) if f.name.lower() in actual else F.lit(None).cast(f.dataType))
                .alias(f.name) for f in TRIP_FILE_SCHEMA]
    known = {f.name.lower() for f in TRIP_FILE_SCHEMA}
    return df.select(*declared, *(F.col(f"`{c}`").alias(name) for name, c in actual.items() if name not in known))


def clean_period(
    spark: SparkSession,
    bronze_file: str,
    source_file: str,
    silver_dir: str,
    jdbc_url: str,
    jdbc_table: str,
    jdbc_properties: dict[str, str] | None = None,
    run_id: str | None = None,
) -> int:
    """Clean one landed period file and publish it to silver and the database.

    ``source_file`` is the period's file name; it becomes a column of every row.  Columns take their declared types, whatever
    those of this month's file.  The job logs and returns the number of zero-passenger rows seen before filtering, keeps
    positive passenger counts and fails before any write if a zero-passenger row remains.  It then replaces that period's
    object in ``silver_dir`` (the folder ``source_file=<name>``, even when no row is left, so no other period is touched) and
    appends the stored rows to ``jdbc_table``, all at once.  Given a ``run_id``, repeating that run appends nothing more.  A
    period that has no file has no rows.
    """
    landed = path_exists(spark, bronze_file)
    bronze = spark.read.parquet(bronze_file) if landed else spark.createDataFrame([], TRIP_FILE_SCHEMA)
    bronze = as_trip_columns(bronze)
    zeros = bronze.agg(F.count_if(zero_passenger(bronze)).alias("z")).first()["z"]
    log.info("%s: %d zero-passenger rows before filtering", bronze_file, zeros)
    cleaned = keep_positive_passengers(bronze)
    check_no_zero_passengers(cleaned)
    _replace_period(cleaned, silver_dir, source_file)
    load_period(spark, silver_dir, source_file, jdbc_url, jdbc_table, run_id or uuid.uuid4().hex, jdbc_properties)
    return int(zeros)


def _period_folder(silver_dir: str, source_file: str) -> str:
    return f"{silver_dir.rstrip('/')}/source_file={source_file}"


def load_period(
    spark: SparkSession,
    silver_dir: str,
    source_file: str,
    jdbc_url: str,
    jdbc_table: str,
    run_id: str,
    jdbc_properties: dict[str, str] | None = None,
) -> bool:
    """Append one period of silver to ``jdbc_table`` as the run ``run_id``; False if that run has been loaded before."""
    stored = spark.read.parquet(_period_folder(silver_dir, source_file))
    check_no_zero_passengers(stored)
    return load_once(stored.select(F.lit(source_file).alias("source_file"), "*"), jdbc_url, jdbc_table, run_id, jdbc_properties)


def _replace_period(cleaned: DataFrame, silver_dir: str, source_file: str) -> None:
    """Put the rows of one period in place of what its silver folder holds.

    Spark writes them elsewhere first and swaps the folders in the end, so a failed write leaves the old rows there.
    """
    if cleaned.isEmpty():
        cleaned.limit(0).write.mode("overwrite").parquet(_period_folder(silver_dir, source_file))
    else:
        write_partitioned(cleaned.withColumn("source_file", F.lit(source_file)), silver_dir, ["source_file"], mode="overwrite")


def backfill_silver(
    bronze: DataFrame,
    silver_dir: str,
    jdbc_url: str,
    jdbc_properties: dict[str, str] | None = None,
    table_template: str = "silver.{type}_cab_data",
) -> None:
    """Clean every period present in ``bronze`` (which carries ``source_file``) in one job.

    Silver is partitioned by ``source_file``, one folder per period, and written with dynamic partition
    overwrite so a rerun replaces only the periods it covers.  The zero-passenger check runs over the cleaned
    rows before anything is written; each taxi type's rows of these periods are then appended to its database table.
    """
    cleaned = keep_positive_passengers(bronze)
    check_no_zero_passengers(cleaned)
    kept = bronze.groupBy("source_file").agg(F.count_if(positive(bronze, "passenger_count")).alias("n"))
    periods = {r["source_file"]: r["n"] for r in kept.where("source_file IS NOT NULL").collect()}
    write_partitioned(cleaned, silver_dir, ["source_file"], mode="overwrite")
    for emptied in sorted(p for p, n in periods.items() if n == 0):
        _replace_period(cleaned.drop("source_file").limit(0), silver_dir, emptied)
    silver = read_trip_silver(bronze.sparkSession, silver_dir).where(F.col("source_file").isin(sorted(periods)))
    types = [r["t"] for r in silver.select(period_type().alias("t")).distinct().where("t IS NOT NULL").collect()]
    for t in sorted(types):
        rows = silver.where(period_type() == t)
        write_table(rows, jdbc_url, table_template.format(type=t), mode="append", properties=jdbc_properties)


def clean_mixed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read many landed trip files whose passenger count is bigint in some and double in others, recover each
    row's period from its file name, and keep positive passenger counts (as double)."""
    from silverline.sources.files import read_parquet_reconciled

    landed = read_parquet_reconciled(spark, landing_dir, TRIP_FILE_SCHEMA)
    return keep_positive_passengers(landed)


def read_trip_silver(spark: SparkSession, silver_dir: str, more: StructType | None = None) -> DataFrame:
    """Silver trips with ``source_file`` recovered from the period folders.

    ``more`` names further columns that some periods hold; they are NULL in the others.
    """
    schema = StructType([*SILVER_TRIP_SCHEMA.fields, *(more.fields if more else [])])
    return spark.read.schema(schema).parquet(silver_dir).select(*schema.fieldNames())


def trip_silver_backfill(
    spark: SparkSession, tables_dir: str, silver_dir: str | None = None, jdbc_url: str | None = None
) -> DataFrame:
    """Clean all trip periods into silver and the database, then read silver back."""
    silver_dir = silver_dir or new_work_dir(spark, "trips-silver")
    backfill_silver(trips(spark, tables_dir), silver_dir, jdbc_url or scratch_database_url(spark))
    return read_trip_silver(spark, silver_dir)


# ---------------------------------------------------------------------------------------------------------------
# Text exports (gzip CSV): typing, quarantine and the database load
# ---------------------------------------------------------------------------------------------------------------


def type_trip_text(text: DataFrame) -> DataFrame:
    return type_text_columns(text, TRIP_TYPES)


def trip_text_rejects_of(text: DataFrame) -> DataFrame:
    """Text rows with a field that does not fit its declared type, with the first failing column."""
    return rejected_rows(type_trip_text(text), TRIP_TYPES)


def trip_text_rejects(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine the text trip rows whose fields fail their types, and read the quarantine back."""
    quarantine_dir = quarantine_dir or new_work_dir(spark, "trips-quarantine")
    write_new_parquet(trip_text_rejects_of(table(spark, tables_dir, "trip_text_rows")), quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def load_trip_csv(
    spark: SparkSession,
    csv_path: str,
    quarantine_dir: str,
    jdbc_url: str,
    jdbc_table: str = "ny_taxi.yellow_cab_data",
    jdbc_properties: dict[str, str] | None = None,
) -> int:
    """Load typed gzip CSV trips into ``jdbc_table``, replacing it.

    Columns bind by header name and are typed by :data:`TRIP_TYPES`; rows with a field that fails its type go
    to ``quarantine_dir``.  The zero-passenger count is logged before filtering, rows with passenger counts
    that are not positive are dropped, and the load fails before writing if a zero-passenger row remains.
    Returns the zero-passenger count.
    """
    from silverline.sources.files import read_csv_by_header

    text = read_csv_by_header(spark, csv_path, file_column=None)
    for c in TRIP_TYPES:
        if c not in text.columns:
            text = text.withColumn(c, F.lit(None).cast("string"))
    typed = type_trip_text(text.select(*TRIP_TYPES.keys()))
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = accepted_rows(typed, TRIP_TYPES)
        zeros = accepted.agg(F.count_if(zero_passenger(accepted)).alias("z")).first()["z"]
        log.info("%s: %d zero-passenger rows before filtering", csv_path, zeros)
        kept = keep_positive_passengers(accepted)
        check_no_zero_passengers(kept)
        rejected_rows(typed, TRIP_TYPES).write.mode("append").parquet(quarantine_dir)
        write_table(kept, jdbc_url, jdbc_table, mode="overwrite", properties=jdbc_properties)
    finally:
        typed.unpersist()
    return int(zeros)


# ---------------------------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------------------------


def trip_zero_passenger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: rows, zero-passenger rows, rows kept and dropped by the positive rule, and violations."""
    df = trips(spark, tables_dir)
    kept = positive(df, "passenger_count")
    return (
        df.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(zero_passenger(df)).alias("zero_passenger"),
            F.count_if(kept).alias("kept"),
            F.count_if(kept & zero_passenger(df)).alias("violations"),
        )
        .select("source_file", "rows", "zero_passenger", "kept", (F.col("rows") - F.col("kept")).alias("dropped"), "violations")
    )


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: counts of each kind of dirty row a cleaning run meets, and repeated rows.

    Whole rows are grouped once; the rules run on distinct rows weighted by their copies.
    """
    df = trips(spark, tables_dir)
    distinct_rows = row_copies(df, "__copies")
    pc, pickup = F.col("passenger_count"), F.col("tpep_pickup_datetime")
    rules = {
        "missing_vendor": F.col("VendorID").isNull(),
        "null_passenger": pc.isNull(),
        "nan_passenger": F.isnan(pc),
        "negative_passenger": (pc < 0) & ~F.isnan(pc),
        "before_period": pickup < period_start(),
        "after_period": pickup >= next_period_start(),
        "dropoff_before_pickup": F.col("tpep_dropoff_datetime") < pickup,
        "negative_total": (F.col("total_amount") < 0) & ~F.isnan("total_amount"),
    }
    w = F.col("__copies")
    return distinct_rows.groupBy("source_file").agg(
        F.sum(w).alias("rows"),
        *[F.sum(F.when(F.coalesce(c, F.lit(False)), w).otherwise(0)).alias(n) for n, c in rules.items()],
        (F.sum(w) - F.count(F.lit(1))).alias("repeated_rows"),
    )


def trip_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows picked up outside the month their file is named for, with how many months off."""
    df = trips(spark, tables_dir)
    pickup = F.col("tpep_pickup_datetime")
    late = df.where((pickup < period_start()) | (pickup >= next_period_start()))
    return late.withColumns(
        {
            "pickup_month": F.trunc(F.to_date(pickup), "month"),
            "months_off": (
                (F.year(pickup) * 12 + F.month(pickup)) - (period_year() * 12 + period_month())
            ).cast("int"),
        }
    )


def trip_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows that occur more than once (NULL equals NULL, NaN equals NaN), with their copies."""
    return exact_repeats(trips(spark, tables_dir))


def trip_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and exact cent sums of fare, tip and total per taxi type and file month."""
    df = trips(spark, tables_dir)

    def cents(c: str) -> Column:
        return F.sum(F.col(c).try_cast("decimal(36,2)")).cast("decimal(38,2)")

    return df.groupBy(
        period_type().alias("taxi_type"), period_year().alias("year"), period_month().alias("month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        cents("fare_amount").alias("fare_sum"),
        cents("tip_amount").alias("tip_sum"),
        cents("total_amount").alias("total_sum"),
    )


def trip_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment type: trips, exact cent sums of fares and tips, and tips as a share of fares.

    Cents are summed as decimals, so the sums do not depend on the order of addition; refunds take part.
    """
    df = trips(spark, tables_dir)

    def cents(c: str) -> Column:
        return F.sum(F.col(c).try_cast("decimal(36,2)")).cast("decimal(38,2)")

    return (
        df.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), cents("fare_amount").alias("fare_sum"), cents("tip_amount").alias("tip_sum"))
        .withColumn(
            "tip_share",
            F.when(F.col("fare_sum") != 0, (F.col("tip_sum") / F.col("fare_sum")).cast("double")),
        )
    )


def trip_zone_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and the zone's share of all trips.

    The grouping combines map-side, so the hot zone never reaches one reducer as raw rows; the grand total is a
    one-row aggregate attached through a broadcast constant key.
    """
    df = trips(spark, tables_dir)
    per_zone = df.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    total = F.broadcast(df.agg(F.count(F.lit(1)).alias("__all")).withColumn("__one", F.lit(1)))
    return (
        per_zone.withColumn("__one", F.lit(1))
        .join(total, "__one")
        .select("PULocationID", "trips", (F.col("trips") / F.col("__all")).alias("share"))
    )


def trip_zone_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean distance (NULL and NaN left out) per pickup and drop-off zone pair."""
    return trips(spark, tables_dir).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(nan_to_null("trip_distance")).alias("mean_distance")
    )


def trip_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and passengers per pickup date and hour."""
    df = trips(spark, tables_dir)
    pickup = F.col("tpep_pickup_datetime")
    pax = F.when(positive(df, "passenger_count"), F.col("passenger_count"))
    return df.groupBy(F.to_date(pickup).alias("pickup_date"), F.hour(pickup).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum(pax), F.lit(0)).cast("bigint").alias("passengers")
    )


def duration_seconds() -> Column:
    """Seconds from pickup to drop-off by the wall clock, whatever the session's time zone."""
    return F.expr("CAST(CAST(tpep_dropoff_datetime - tpep_pickup_datetime AS INTERVAL SECOND) AS BIGINT)")


def trip_duration_median_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-median trip duration in seconds per pickup zone (negative durations left out)."""
    df = trips(spark, tables_dir)
    dur = df.select(
        "PULocationID",
        duration_seconds().alias("duration_s"),
    ).where(F.col("duration_s") >= 0)
    med = upper_median(dur, "duration_s", by=["PULocationID"], out="median_duration_s")
    return med.select("PULocationID", F.col("n").alias("trips"), "median_duration_s")


def trip_zone_pair_median_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-median trip duration in seconds per pickup and drop-off zone pair (negative durations left out).

    Tens of thousands of pairs under a skewed pickup key: the median's range slices spread the hot pairs.
    """
    df = trips(spark, tables_dir)
    dur = df.select(
        "PULocationID",
        "DOLocationID",
        duration_seconds().alias("duration_s"),
    ).where(F.col("duration_s") >= 0)
    med = upper_median(dur, "duration_s", by=["PULocationID", "DOLocationID"], out="median_duration_s")
    return med.select("PULocationID", "DOLocationID", F.col("n").alias("trips"), "median_duration_s")


def trip_top_zones_per_day(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` pickup zones with the most trips on each pickup date."""
    df = trips(spark, tables_dir)
    per = df.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    ranked = top_n(per, ["pickup_date"], [F.desc("trips"), F.asc("PULocationID")], n)
    return ranked.select("pickup_date", F.col("rank").cast("int"), "PULocationID", "trips")


def trip_fare_median_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, present fares and upper-median fare per vendor (NULL vendor is its own group)."""
    df = trips(spark, tables_dir)
    counts = df.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(is_present(df, "fare_amount")).alias("fares")
    )
    med = upper_median(df, "fare_amount", by=["VendorID"], out="median_fare").withColumnRenamed("VendorID", "__v")
    return counts.join(med, counts["VendorID"].eqNullSafe(med["__v"]), "left").select(
        "VendorID", "trips", "fares", "median_fare"
    )


def trip_pair_distinct_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per trip file: exact rows and a HyperLogLog estimate of distinct (pickup, drop-off) zone pairs."""
    return trips(spark, tables_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("distinct_pairs"),
    )


def trip_fare_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per trip file: present total amounts and their approximate p50, p90 and p99."""
    df = trips(spark, tables_dir)
    amount = nan_to_null("total_amount")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("source_file").agg(F.count(amount).alias("amounts"), q.alias("q")).select(
        "source_file", "amounts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def trip_zone_daily_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone and date: trips and distinct drop-off zones.

    Most groups hold a few zones, where a sketch that is off by one is off by far too much.  Zone codes are few, so
    counting per drop-off zone first keeps the shuffle small and the number exact.
    """
    days = trips(spark, tables_dir).groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_date"), "DOLocationID")
    return days.agg(F.count(F.lit(1)).alias("trips")).groupBy("PULocationID", "pickup_date").agg(
        F.sum("trips").alias("trips"), F.count("DOLocationID").cast("double").alias("dropoff_zones"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------------------------

# Year, month and period bounds taken from each trip file name.
TRIP_PERIODS_SQL = r"""
WITH t AS (
    SELECT *,
        regexp_extract(source_file, '^(.+)_tripdata_(\d{4})-(\d{2})\.', 1) AS taxi_type,
        CAST(regexp_extract(source_file, '^(.+)_tripdata_(\d{4})-(\d{2})\.', 2) AS INTEGER) AS y,
        CAST(regexp_extract(source_file, '^(.+)_tripdata_(\d{4})-(\d{2})\.', 3) AS INTEGER) AS m
    FROM trip_records
), p AS (
    SELECT *, CAST(make_date(y, m, 1) AS TIMESTAMP) AS p_start,
           CAST(make_date(y, m, 1) + INTERVAL 1 MONTH AS TIMESTAMP) AS p_next
    FROM t
)
"""

TRIP_ZERO_PASSENGER_REPORT_SQL = """
SELECT source_file, count(*) AS rows,
       count_if(passenger_count = 0) AS zero_passenger,
       count_if(passenger_count > 0 AND NOT isnan(passenger_count)) AS kept,
       count(*) - count_if(passenger_count > 0 AND NOT isnan(passenger_count)) AS dropped,
       0::BIGINT AS violations
FROM trip_records GROUP BY source_file
"""

TRIP_QUALITY_REPORT_SQL = TRIP_PERIODS_SQL + """
, per_file AS (
    SELECT source_file, count(*) AS rows,
        count_if(VendorID IS NULL) AS missing_vendor,
        count_if(passenger_count IS NULL) AS null_passenger,
        count_if(isnan(passenger_count)) AS nan_passenger,
        count_if(passenger_count < 0 AND NOT isnan(passenger_count)) AS negative_passenger,
        count_if(tpep_pickup_datetime < p_start) AS before_period,
        count_if(tpep_pickup_datetime >= p_next) AS after_period,
        count_if(tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
        count_if(total_amount < 0 AND NOT isnan(total_amount)) AS negative_total
    FROM p GROUP BY source_file
), distinct_rows AS (
    SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM trip_records) GROUP BY source_file
)
SELECT f.*, f.rows - d.n AS repeated_rows FROM per_file f JOIN distinct_rows d USING (source_file)
"""

TRIP_LATE_ROWS_SQL = TRIP_PERIODS_SQL + """
SELECT * EXCLUDE (taxi_type, y, m, p_start, p_next),
       CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       CAST((year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)) - (y * 12 + m) AS INTEGER) AS months_off
FROM p WHERE tpep_pickup_datetime < p_start OR tpep_pickup_datetime >= p_next
"""

TRIP_EXACT_REPEATS_SQL = """
SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) >= 2
"""

TRIP_MONTHLY_REVENUE_SQL = TRIP_PERIODS_SQL + """
SELECT taxi_type, y AS year, m AS month, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS fare_sum,
       CAST(sum(CAST(tip_amount AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS tip_sum,
       CAST(sum(CAST(total_amount AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS total_sum
FROM p GROUP BY taxi_type, y, m
"""

TRIP_PAYMENT_SUMMARY_SQL = """
SELECT payment_type, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS fare_sum,
       CAST(sum(CAST(tip_amount AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS tip_sum,
       CASE WHEN sum(CAST(fare_amount AS DECIMAL(36,2))) <> 0
            THEN CAST(sum(CAST(tip_amount AS DECIMAL(36,2))) AS DOUBLE) / CAST(sum(CAST(fare_amount AS DECIMAL(36,2))) AS DOUBLE) END AS tip_share
FROM trip_records GROUP BY payment_type
"""

TRIP_ZONE_PICKUP_COUNTS_SQL = """
SELECT PULocationID, count(*) AS trips, count(*) / (SELECT count(*) FROM trip_records) AS share
FROM trip_records GROUP BY PULocationID
"""

TRIP_ZONE_PAIR_COUNTS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips,
       avg(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS mean_distance
FROM trip_records GROUP BY PULocationID, DOLocationID
"""

TRIP_HOURLY_DEMAND_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips,
       CAST(coalesce(sum(CASE WHEN passenger_count > 0 AND NOT isnan(passenger_count) THEN passenger_count END), 0) AS BIGINT) AS passengers
FROM trip_records GROUP BY 1, 2
"""

TRIP_DURATION_MEDIAN_BY_ZONE_SQL = """
WITH d AS (
    SELECT PULocationID, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s FROM trip_records
)
SELECT PULocationID, count(*) AS trips, list_sort(list(s))[count(*) // 2 + 1] AS median_duration_s
FROM d WHERE s >= 0 GROUP BY PULocationID
"""

TRIP_ZONE_PAIR_MEDIAN_DURATION_SQL = """
WITH d AS (
    SELECT PULocationID, DOLocationID, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s
    FROM trip_records
)
SELECT PULocationID, DOLocationID, count(*) AS trips, list_sort(list(s))[count(*) // 2 + 1] AS median_duration_s
FROM d WHERE s >= 0 GROUP BY PULocationID, DOLocationID
"""

TRIP_TOP_ZONES_PER_DAY_SQL = """
WITH per AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips
    FROM trip_records GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank FROM per
)
SELECT pickup_date, rank, PULocationID, trips FROM ranked WHERE rank <= 3
"""

TRIP_FARE_MEDIAN_BY_VENDOR_SQL = """
SELECT VendorID, count(*) AS trips,
       count(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END) AS fares,
       list_sort(list(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END))[
           count(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END) // 2 + 1] AS median_fare
FROM trip_records GROUP BY VendorID
"""

# Rows of the text export whose every non-missing field fits its declared type.
TRIP_TEXT_TYPED_SQL = r"""
WITH c AS (
    SELECT *,
        CASE WHEN trim(VendorID, ' ') IN ('', 'NA') THEN NULL ELSE trim(VendorID, ' ') END AS v_vendor,
        CASE WHEN trim(tpep_pickup_datetime, ' ') IN ('', 'NA') THEN NULL ELSE trim(tpep_pickup_datetime, ' ') END AS v_pickup,
        CASE WHEN trim(tpep_dropoff_datetime, ' ') IN ('', 'NA') THEN NULL ELSE trim(tpep_dropoff_datetime, ' ') END AS v_dropoff,
        CASE WHEN trim(passenger_count, ' ') IN ('', 'NA') THEN NULL ELSE trim(passenger_count, ' ') END AS v_pc,
        CASE WHEN trim(trip_distance, ' ') IN ('', 'NA') THEN NULL ELSE trim(trip_distance, ' ') END AS v_dist,
        CASE WHEN trim(RatecodeID, ' ') IN ('', 'NA') THEN NULL ELSE trim(RatecodeID, ' ') END AS v_rate,
        CASE WHEN trim(store_and_fwd_flag, ' ') IN ('', 'NA') THEN NULL ELSE trim(store_and_fwd_flag, ' ') END AS v_flag,
        CASE WHEN trim(PULocationID, ' ') IN ('', 'NA') THEN NULL ELSE trim(PULocationID, ' ') END AS v_pu,
        CASE WHEN trim(DOLocationID, ' ') IN ('', 'NA') THEN NULL ELSE trim(DOLocationID, ' ') END AS v_do,
        CASE WHEN trim(payment_type, ' ') IN ('', 'NA') THEN NULL ELSE trim(payment_type, ' ') END AS v_pay,
        CASE WHEN trim(fare_amount, ' ') IN ('', 'NA') THEN NULL ELSE trim(fare_amount, ' ') END AS v_fare,
        CASE WHEN trim(extra, ' ') IN ('', 'NA') THEN NULL ELSE trim(extra, ' ') END AS v_extra,
        CASE WHEN trim(mta_tax, ' ') IN ('', 'NA') THEN NULL ELSE trim(mta_tax, ' ') END AS v_mta,
        CASE WHEN trim(tip_amount, ' ') IN ('', 'NA') THEN NULL ELSE trim(tip_amount, ' ') END AS v_tip,
        CASE WHEN trim(tolls_amount, ' ') IN ('', 'NA') THEN NULL ELSE trim(tolls_amount, ' ') END AS v_tolls,
        CASE WHEN trim(improvement_surcharge, ' ') IN ('', 'NA') THEN NULL ELSE trim(improvement_surcharge, ' ') END AS v_impr,
        CASE WHEN trim(total_amount, ' ') IN ('', 'NA') THEN NULL ELSE trim(total_amount, ' ') END AS v_total,
        CASE WHEN trim(congestion_surcharge, ' ') IN ('', 'NA') THEN NULL ELSE trim(congestion_surcharge, ' ') END AS v_cong
    FROM trip_text_rows
), t AS (
    SELECT *,
        CASE WHEN regexp_full_match(v_vendor, '[+-]?\d+(\.0+)?') THEN TRY_CAST(split_part(v_vendor, '.', 1) AS BIGINT) END AS t_vendor,
        CASE WHEN regexp_full_match(v_pickup, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(v_pickup AS TIMESTAMP) END AS t_pickup,
        CASE WHEN regexp_full_match(v_dropoff, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(v_dropoff AS TIMESTAMP) END AS t_dropoff,
        CASE WHEN regexp_full_match(v_pc, '[+-]?\d+(\.0+)?') THEN TRY_CAST(split_part(v_pc, '.', 1) AS BIGINT) END AS t_pc,
        CASE WHEN regexp_full_match(v_dist, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_dist AS DOUBLE) END AS t_dist,
        CASE WHEN regexp_full_match(v_rate, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_rate AS DOUBLE) END AS t_rate,
        v_flag AS t_flag,
        CASE WHEN regexp_full_match(v_pu, '[+-]?\d+(\.0+)?') THEN TRY_CAST(split_part(v_pu, '.', 1) AS BIGINT) END AS t_pu,
        CASE WHEN regexp_full_match(v_do, '[+-]?\d+(\.0+)?') THEN TRY_CAST(split_part(v_do, '.', 1) AS BIGINT) END AS t_do,
        CASE WHEN regexp_full_match(v_pay, '[+-]?\d+(\.0+)?') THEN TRY_CAST(split_part(v_pay, '.', 1) AS BIGINT) END AS t_pay,
        CASE WHEN regexp_full_match(v_fare, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_fare AS DOUBLE) END AS t_fare,
        CASE WHEN regexp_full_match(v_extra, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_extra AS DOUBLE) END AS t_extra,
        CASE WHEN regexp_full_match(v_mta, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_mta AS DOUBLE) END AS t_mta,
        CASE WHEN regexp_full_match(v_tip, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tip AS DOUBLE) END AS t_tip,
        CASE WHEN regexp_full_match(v_tolls, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tolls AS DOUBLE) END AS t_tolls,
        CASE WHEN regexp_full_match(v_impr, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_impr AS DOUBLE) END AS t_impr,
        CASE WHEN regexp_full_match(v_total, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_total AS DOUBLE) END AS t_total,
        CASE WHEN regexp_full_match(v_cong, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_cong AS DOUBLE) END AS t_cong
    FROM c
), f AS (
    SELECT *, coalesce(
        CASE WHEN v_vendor IS NOT NULL AND t_vendor IS NULL THEN 'VendorID' END,
        CASE WHEN v_pickup IS NOT NULL AND t_pickup IS NULL THEN 'tpep_pickup_datetime' END,
        CASE WHEN v_dropoff IS NOT NULL AND t_dropoff IS NULL THEN 'tpep_dropoff_datetime' END,
        CASE WHEN v_pc IS NOT NULL AND t_pc IS NULL THEN 'passenger_count' END,
        CASE WHEN v_dist IS NOT NULL AND t_dist IS NULL THEN 'trip_distance' END,
        CASE WHEN v_rate IS NOT NULL AND t_rate IS NULL THEN 'RatecodeID' END,
        CASE WHEN v_pu IS NOT NULL AND t_pu IS NULL THEN 'PULocationID' END,
        CASE WHEN v_do IS NOT NULL AND t_do IS NULL THEN 'DOLocationID' END,
        CASE WHEN v_pay IS NOT NULL AND t_pay IS NULL THEN 'payment_type' END,
        CASE WHEN v_fare IS NOT NULL AND t_fare IS NULL THEN 'fare_amount' END,
        CASE WHEN v_extra IS NOT NULL AND t_extra IS NULL THEN 'extra' END,
        CASE WHEN v_mta IS NOT NULL AND t_mta IS NULL THEN 'mta_tax' END,
        CASE WHEN v_tip IS NOT NULL AND t_tip IS NULL THEN 'tip_amount' END,
        CASE WHEN v_tolls IS NOT NULL AND t_tolls IS NULL THEN 'tolls_amount' END,
        CASE WHEN v_impr IS NOT NULL AND t_impr IS NULL THEN 'improvement_surcharge' END,
        CASE WHEN v_total IS NOT NULL AND t_total IS NULL THEN 'total_amount' END,
        CASE WHEN v_cong IS NOT NULL AND t_cong IS NULL THEN 'congestion_surcharge' END
    ) AS failed_column
    FROM t
)
"""

TRIP_TEXT_REJECTS_SQL = TRIP_TEXT_TYPED_SQL + """
SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, failed_column
FROM f WHERE failed_column IS NOT NULL
"""

TRIP_CSV_TO_TABLE_SQL = TRIP_TEXT_TYPED_SQL + """
SELECT t_vendor AS VendorID, t_pickup AS tpep_pickup_datetime, t_dropoff AS tpep_dropoff_datetime,
       t_pc AS passenger_count, t_dist AS trip_distance, t_rate AS RatecodeID, t_flag AS store_and_fwd_flag,
       t_pu AS PULocationID, t_do AS DOLocationID, t_pay AS payment_type, t_fare AS fare_amount, t_extra AS extra,
       t_mta AS mta_tax, t_tip AS tip_amount, t_tolls AS tolls_amount, t_impr AS improvement_surcharge,
       t_total AS total_amount, t_cong AS congestion_surcharge
FROM f WHERE failed_column IS NULL AND t_pc > 0
"""

TRIP_SILVER_BACKFILL_SQL = """
SELECT * FROM trip_records WHERE passenger_count > 0 AND NOT isnan(passenger_count)
"""
