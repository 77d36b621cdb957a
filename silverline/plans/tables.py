"""Access to the input tables and their column layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Raw cycle-count columns, in file order.
COUNT_COLUMNS = [
    "source_file", "survey_wave", "site_id", "location", "date", "weather", "time",
    "day", "round", "direction", "path", "mode", "count",
]
# Columns that the silver step adds, in order.
SILVER_ADDED = ["hour", "day_of_week", "month", "year_date", "weather_category", "weather_count_char"]
SILVER_COLUMNS = COUNT_COLUMNS + SILVER_ADDED
SILVER_PARTITIONS = ["year_date", "month", "date"]

# Taxi trip columns, in file order (without the source file).
TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge",
]

# The six numeric passenger columns used for imputation, in output order.
PASSENGER_NUMERIC = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]
