"""Forecasts of demand and trip durations: their error on trips they have not seen, and odd rows."""

import datetime as dt
import math
import os

import pytest

from silverline.plans import demand, trips
from tests.conftest import data_root

MONTH = dt.date(2021, 12, 1)


def relative_error(rows):
    """Absolute error of the forecast against that of forecasting everyone the mean."""
    mean = rows.trips.mean()
    return (rows.trips - rows.predicted_trips).abs().sum() / (rows.trips - mean).abs().sum()


def test_forecast_beats_the_mean_by_zone_and_by_hour(spark):
    rows = demand.trip_demand_forecast(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert len(rows) == 744 * rows.PULocationID.nunique() and not rows.duplicated(["PULocationID", "hour_start"]).any()
    assert relative_error(rows.groupby("PULocationID")[["trips", "predicted_trips"]].sum()) <= 0.3
    assert relative_error(rows.groupby("hour_start")[["trips", "predicted_trips"]].sum()) <= 0.6


def trip(zone, at, file_month=None):
    return f"green_tripdata_{file_month or at.strftime('%Y-%m')}.parquet", at, zone


def test_forecast_of_steady_demand_ignores_the_month_itself(spark):
    daily = [trip(1, dt.datetime(2021, m, d, 8)) for m in (10, 11) for d in range(1, 31 + (m == 10))]
    stray = [trip(1, dt.datetime(2009, 1, 1, 8), "2021-11")]  # a clock that was never set
    schema = "source_file string, tpep_pickup_datetime timestamp_ntz, PULocationID long"
    for december in ([trip(2, dt.datetime(2021, 12, 5, 3))], [trip(2, dt.datetime(2021, 12, 5, 3))] * 9 + [trip(1, dt.datetime(2021, 12, 6, 9))] * 50):
        found = demand.forecast_month(spark.createDataFrame(daily + stray + december, schema), MONTH).collect()
        assert len(found) == 2 * 744 and sum(r.trips for r in found) == len(december)
        for r in found:
            assert r.predicted_trips == pytest.approx(1.0 if r.PULocationID == 1 and r.hour_start.hour == 8 else 0.0)


def test_durations_of_unseen_trips_and_odd_rows(spark, mid_dir, tmp_path):
    rows = demand.trip_duration_model(spark, mid_dir, str(tmp_path / "model")).toPandas()
    seen = trips.trips(spark, mid_dir).where("source_file LIKE '%_2020-%'").select(trips.duration_seconds().alias("s")).where("s > 0").toPandas()
    driven = rows[rows.duration_s > 0]
    assert (driven.duration_s - driven.predicted_s).abs().median() <= 0.6 * (driven.duration_s - seen.s.median()).abs().median()
    assert len(rows) == trips.trips(spark, mid_dir).where("source_file LIKE '%_2021-%'").count()

    from pyspark.ml import PipelineModel
    at = dt.datetime(2088, 1, 1)
    odd = [(None,) * 4, (math.nan, math.nan, -5, 10**12), (1e300, -1.0, 0, 0), (math.inf, 1e9, 999999, None), (0.0, 0.0, 1, 1), (-3.0, 2.0, 1, 1)]
    table = spark.createDataFrame([("green_tripdata_2021-01.parquet", at, at, *r) for r in odd],
                                  "source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                  "trip_distance double, passenger_count double, PULocationID long, DOLocationID long")
    saved = PipelineModel.load(str(tmp_path / "model"))
    guesses = [r.predicted_s for r in demand.predict_durations(table, saved).collect()]
    assert len(guesses) == len(odd) and all(0 <= g < 1e6 for g in guesses)
