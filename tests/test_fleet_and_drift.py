"""Trips under way at once, and column types per text file."""

import datetime as dt

import pytest

from silverline.operators import spread
from silverline.plans import fleet, schema_drift
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", [
    (fleet.trip_fleet_peak_per_day, fleet.TRIP_FLEET_PEAK_PER_DAY_SQL),
    (fleet.trip_zone_taxis_needed, fleet.TRIP_ZONE_TAXIS_NEEDED_SQL),
    (schema_drift.trip_csv_schema_drift, schema_drift.TRIP_CSV_SCHEMA_DRIFT_SQL),
])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)


def test_trips_carried_over_midnight_make_the_peak(spark):
    at = lambda day, hour: dt.datetime(2021, 3, day, hour)
    rides = [(at(1, 22), at(2, 3)), (at(1, 23), at(2, 3)), (at(2, 3), at(2, 4)), (at(2, 5), at(2, 5)), (at(1, 9), None)]
    rows = fleet.peak_per_day(spark.createDataFrame(rides, "a timestamp_ntz, b timestamp_ntz"), "a", "b").collect()
    assert sorted(map(tuple, rows)) == [(dt.date(2021, 3, 1), 2, 2, at(1, 23)), (dt.date(2021, 3, 2), 1, 2, at(2, 0))]


def test_taxis_that_must_stand_ready(spark):
    at = lambda hour, minute=0: dt.datetime(2021, 3, 1, hour, minute)
    rides = [(at(1), at(2), 7, 8), (at(2), at(3), 7, 7), (at(3), at(4), 7, 8), (at(2), at(5), 8, 7), (at(5), at(5), 7, 8),
             (at(23, 30), dt.datetime(2021, 3, 2), 8, 7), (at(6), None, 9, 9)]
    rows = fleet.standing_need(spark.createDataFrame(rides, "a timestamp_ntz, b timestamp_ntz, p long, q long"), "a", "b", "p", "q").collect()
    # The taxi that reaches zone 7 at 3 leaves again at 3, and the one that reaches zone 8 at 2 leaves at 2.
    assert sorted(map(tuple, rows)) == [
        (7, dt.date(2021, 3, 1), 3, 2, 2, at(2), 1), (7, dt.date(2021, 3, 2), 0, 1, 0, None, 1), (8, dt.date(2021, 3, 1), 2, 2, 0, None, 0)]


def test_a_file_departs_from_the_common_type(spark):
    rows = [("a", " 7", "1.0"), ("a", "NA", "2"), ("b", "+8", "x"), ("b", "", None), ("c", None, "")]
    got = schema_drift.column_types_by_file(spark.createDataFrame(rows, "source_file string, n string, t string")).collect()
    assert {tuple(r) for r in got} == {
        ("a", "n", 1, "bigint", "bigint", False), ("b", "n", 1, "bigint", "bigint", False), ("c", "n", 0, None, "bigint", False),
        ("a", "t", 2, "double", "string", True), ("b", "t", 1, "string", "string", False), ("c", "t", 0, None, "string", False)}


def test_zones_are_dealt_to_more_tasks_when_there_are_more_trips(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)
    rides = spark.range(1000).selectExpr(
        "timestamp_ntz'2021-01-01 10:00:00' AS a", "timestamp_ntz'2021-01-01 11:00:00' AS b", "id % 500 AS p", "id % 500 AS q")
    needed = fleet.standing_need(rides, "a", "b", "p", "q")
    assert needed.rdd.getNumPartitions() == 40
    assert {(r["pickups"], r["taxis_needed"], r["left_over"]) for r in needed.collect()} == {(2, 2, 2)}
