"""Rewriting trip periods, and landing files. Trips, bodies and addresses are made up for the test."""

import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from silverline.ingest import landing
from silverline.plans import trips


def period(spark, name, counts):
    rows = spark.createDataFrame([(float(c),) for c in counts], "passenger_count double")
    return rows.select(F.lit(name).alias("source_file"), *(
        F.col(f.name) if f.name == "passenger_count" else F.lit(None).cast(f.dataType).alias(f.name) for f in trips.TRIP_FILE_SCHEMA))


def test_durations_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = lambda h: dt.datetime(2021, 3, 14, h, 30)
        rows = spark.createDataFrame([(day(2), day(3))], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
        assert rows.select(trips.duration_seconds()).first()[0] == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


class Response(io.BytesIO):
    headers = {"Content-Length": "1000"}


def test_cut_off_and_foreign_files_never_pass(monkeypatch, tmp_path):
    monkeypatch.setattr(landing.urllib.request, "urlopen", lambda url, timeout: Response(b"x" * (10 if "short" in url else 1000)))
    with pytest.raises(OSError, match="10 of 1000"):
        landing._store("http://short.example/a.csv", f"{tmp_path}/a.csv", 1, "known")
    assert not list(tmp_path.iterdir())
    assert landing._store("http://one.example/a.csv", f"{tmp_path}/a.csv", 1, "known") == (1000, "fetched")
    assert landing._store("http://one.example/a.csv", f"{tmp_path}/a.csv", 1, "known") == (1000, "kept")
    with pytest.raises(FileExistsError):
        landing._store("http://two.example/a.csv", f"{tmp_path}/a.csv", 1, "known")


def test_a_file_landed_by_another_tool_counts_when_it_is_whole(monkeypatch, tmp_path):
    monkeypatch.setattr(landing.urllib.request, "urlopen", lambda url, timeout: Response(b"x" * 1000))
    (tmp_path / "a.csv").write_bytes(b"y" * 1000)
    (tmp_path / "b.csv").write_bytes(b"y" * 999)
    assert landing._store("http://one.example/a.csv", f"{tmp_path}/a.csv", 1, "known") == (1000, "kept")
    assert landing._store("http://one.example/b.csv", f"{tmp_path}/b.csv", 1, "known") == (1000, "replaced")
    assert (tmp_path / "a.csv").read_bytes() == b"y" * 1000


def test_a_failed_write_leaves_the_old_period(spark, tmp_path):
    name, silver = "yellow_tripdata_2021-03.parquet", f"{tmp_path}/silver"
    rows = period(spark, name, [1, 2]).drop("source_file")
    trips._replace_period(rows, silver, name)
    broken = rows.withColumn("extra", F.when(F.col("passenger_count") < 2, 1.0).otherwise(F.raise_error(F.lit("stopped midway")).cast("double")))
    with pytest.raises(Exception, match="stopped midway"):
        trips._replace_period(broken, silver, name)
    assert trips.read_trip_silver(spark, silver).count() == 2
