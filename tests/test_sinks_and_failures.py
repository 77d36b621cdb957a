"""Writers run twice, failure paths, and the landing job on local file URLs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from silverline.ingest.landing import land, land_raw_files
from silverline.plans import trips
from silverline.sinks.files import append_parquet, write_partitioned
from silverline.sources.files import read_csv_by_header, read_object, read_parquet_reconciled
from silverline.workspace import scratch_database_url


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"silverline-{prefix}-")


def test_append_doubles_and_dynamic_overwrite_replaces_one_partition(spark):
    out = fresh("sink") + "/t"
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    append_parquet(df, out)
    append_parquet(df, out)
    assert spark.read.parquet(out).count() == 6
    part = fresh("part") + "/t"
    write_partitioned(df, part, ["k"], mode="overwrite")
    write_partitioned(spark.createDataFrame([("a", 9)], "k string, v int"), part, ["k"], mode="overwrite")
    got = sorted(tuple(r) for r in spark.read.parquet(part).select("k", "v").collect())
    assert got == [("a", 9), ("b", 3)]


def _trip_rows(spark, counts):
    base = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/trip_records.parquet").limit(len(counts)).drop("passenger_count")
    rows = base.collect()
    data = [tuple(r) + (c,) for r, c in zip(rows, counts)]
    return spark.createDataFrame(data, base.schema.add("passenger_count", "double"))


def test_monthly_clean_counts_zeros_and_publishes_once(spark):
    counts = [1.0, 6.0, 0.0, -1.0, None, float("nan")]
    df = _trip_rows(spark, counts).drop("source_file")
    bronze = fresh("bronze") + "/yellow_tripdata_2021-03.parquet"
    df.write.parquet(bronze)
    silver = fresh("silver") + "/trips"
    other = _trip_rows(spark, [3.0]).withColumn("source_file", F.lit("green_tripdata_2021-03.parquet"))
    write_partitioned(other, silver, ["source_file"], mode="overwrite")
    url = scratch_database_url(spark).replace(";create", "_monthly;create")
    name = "yellow_tripdata_2021-03.parquet"
    zeros = trips.clean_period(spark, bronze, name, silver, url, "silver.yellow_cab_data")
    assert zeros == 1
    trips.clean_period(spark, bronze, name, silver, url, "silver.yellow_cab_data")
    got = sorted((r[0], r[1]) for r in trips.read_trip_silver(spark, silver).select("source_file", "passenger_count").collect())
    assert got == [("green_tripdata_2021-03.parquet", 3.0), (name, 1.0), (name, 6.0)]
    db = spark.read.jdbc(url, "silver.yellow_cab_data")
    assert db.count() == 4  # the database table is appended to on every run


def test_fail_fast_landing_stops_and_keeps_earlier_files(spark):
    src = fresh("remote")
    for name in ("a.bin", "b.bin"):
        with open(f"{src}/{name}", "wb") as f:
            f.write(os.urandom(1000))
    store = fresh("store")
    good = spark.createDataFrame([(f"file://{src}/a.bin", "bronze/a.bin")], "url string, object_name string")
    status = land(spark, good, store, fail_fast=True).collect()
    assert status[0]["status"] == "ok" and status[0]["bytes"] == 1000
    assert open(f"{store}/bronze/a.bin", "rb").read() == open(f"{src}/a.bin", "rb").read()
    missing = spark.createDataFrame([(f"file://{src}/missing.bin", "bronze/missing.bin")], "url string, object_name string")
    with pytest.raises(Exception, match="missing.bin"):
        land(spark, missing, store, fail_fast=True)
    assert os.path.exists(f"{store}/bronze/a.bin")
    assert not any(n.startswith(".landing-") for n in os.listdir(f"{store}/bronze"))


def test_best_effort_landing_records_failures(spark):
    src = fresh("remote")
    # the URL's %20 stands for a space in the served file's name; the object keeps the encoded name
    with open(f"{src}/2014 Q1 (Jan-Mar).csv", "w") as f:
        f.write("a,b\n1,2\n")
    urls = spark.createDataFrame(
        [(f"file://{src}/2014%20Q1%20(Jan-Mar).csv",), (f"file://{src}/2014%20Q1%20(Jan-Mar).csv",),
         (f"file://{src}/gone.csv",), ("https://h.invalid/archive/",)],
        "url string",
    )
    store = fresh("store")
    got = {r["object_name"]: r for r in land_raw_files(spark, urls, store).collect()}
    assert len(got) == 3
    ok = got["raw/2014%20Q1%20(Jan-Mar).csv"]
    assert ok["status"] == "ok" and ok["bytes"] == 8 and ok["error"] is None
    assert got["raw/gone.csv"]["status"] == "failed" and got["raw/gone.csv"]["error"]
    assert got["raw/"]["status"] == "failed"
    assert not os.path.exists(f"{store}/raw/gone.csv")


def test_csv_by_header_binds_by_name(spark):
    root = fresh("raw")
    os.makedirs(f"{root}/nested/deeper")
    with open(f"{root}/2014%20Q1 x+y.csv", "w") as f:
        f.write("a,b\n1,2\n")
    with open(f"{root}/nested/deeper/f2.csv", "w") as f:
        f.write("b,a,c\n3,4,5\n")
    with open(f"{root}/nested/empty.csv", "w") as f:
        f.write("a,b\n")
    got = sorted(tuple(r) for r in read_csv_by_header(spark, root).select("source_file", "a", "b", "c").collect())
    assert got == [("2014%20Q1 x+y.csv", "1", "2", None), ("f2.csv", "4", "3", "5")]


def test_reconciled_parquet_and_object_scan(spark):
    root = fresh("mixed")
    spark.createDataFrame([(1,)], "v long").coalesce(1).write.parquet(f"{root}/a")
    spark.createDataFrame([(2.5,)], "v double").coalesce(1).write.parquet(f"{root}/b")
    from pyspark.sql.types import DoubleType, StructField, StructType

    got = sorted(r["v"] for r in read_parquet_reconciled(spark, root, StructType([StructField("v", DoubleType())])).collect())
    assert got == [1.0, 2.5]
    with open(f"{root}/x.csv", "w") as f:
        f.write("a,b\n1,hello\n")
    assert read_object(spark, root, "x.csv").first()["b"] == "hello"
    with pytest.raises(ValueError):
        read_object(spark, root, "x.json")


def test_reconciled_parquet_is_read_in_many_tasks(spark):
    root = fresh("many")
    spark.range(0, 12, 1, 12).write.mode("append").parquet(root)
    rows = read_parquet_reconciled(spark, root, spark.range(1).schema).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["id"] for r in rows) == list(range(12))
    assert len({r["task"] for r in rows}) > 1


def test_csv_by_header_multi_line_fields(spark):
    root = fresh("raw")
    with open(f"{root}/notes.csv", "w") as f:
        f.write('a,b\n"line one\nline two",2\n"",3\n,4\n')
    got = {r["b"]: r["a"] for r in read_csv_by_header(spark, root, multi_line=True).collect()}
    assert got == {"2": "line one\nline two", "3": "", "4": None}


def test_fail_fast_rerun_replaces_objects(spark):
    src = fresh("remote")
    with open(f"{src}/a.bin", "wb") as f:
        f.write(b"old")
    store = fresh("store")
    manifest = spark.createDataFrame([(f"file://{src}/a.bin", "bronze/a.bin")], "url string, object_name string")
    land(spark, manifest, store, fail_fast=True).collect()
    with open(f"{src}/a.bin", "wb") as f:
        f.write(b"newer")
    assert land(spark, manifest, store, fail_fast=True).first()["bytes"] == 5
    assert open(f"{store}/bronze/a.bin", "rb").read() == b"newer"
    assert sorted(os.listdir(f"{store}/bronze")) == [".a.bin.url", "a.bin"]


def test_cycle_count_flow_from_raw_files(spark):
    from silverline.plans.counts import refresh_cycle_counts

    raw = fresh("raw")
    os.makedirs(f"{raw}/2014")
    # made-up count rows; the second file lists its columns in another order
    with open(f"{raw}/2014/2014%20Q1%20(Jan-Mar)-Hill.csv", "w") as f:
        f.write("Date,Time,Weather,Site ID,Count\n05/01/2014,06:15:00,Dry,A,3\n31/02/2014,0600 - 0615,Wet/dry,A,5\n")
    with open(f"{raw}/2014/2014%20Q1%20(Jan-Mar)-River.csv", "w") as f:
        f.write("Count,Site ID,Weather,Time,Date\n0,B,Wet,08:00:00,05/01/2014\n4,B,dry,07:00:00,05/01/2014\n")
    lookup = spark.createDataFrame(
        [(1, "Dry", "Dry"), (2, "Wet", "Wet/dry"), (3, "Damp", "Wet/dry")], "listed_at int, category string, label string"
    )
    silver = refresh_cycle_counts(spark, raw, lookup, fresh("bronze") + "/b", fresh("silver") + "/s")
    got = sorted(
        (r["site_id"], r["count"], r["hour"], r["day_of_week"], r["weather_category"], r["weather_count_char"])
        for r in silver.collect()
    )
    assert got == [("A", 3, 6, 1, "Dry", 3), ("A", 5, None, None, "Damp", 7), ("B", 4, 7, 1, "Other", 3)]


def test_csv_by_header_reads_gzip_files(spark):
    import gzip

    root = fresh("gz")
    with open(f"{root}/yellow_tripdata_2021-01.csv.gz", "wb") as f:
        f.write(gzip.compress(b"VendorID,passenger_count\n1,2\n2,NA\n"))
    with open(f"{root}/green_tripdata_2021-01.csv.gz", "wb") as f:
        f.write(gzip.compress(b"passenger_count,VendorID\n3,1.0\n"))
    got = sorted(
        (r["source_file"], r["VendorID"], r["passenger_count"]) for r in read_csv_by_header(spark, root).collect()
    )
    assert got == [
        ("green_tripdata_2021-01.csv.gz", "1.0", "3"),
        ("yellow_tripdata_2021-01.csv.gz", "1", "2"),
        ("yellow_tripdata_2021-01.csv.gz", "2", "NA"),
    ]
