"""Models learned from past trips: hourly demand per zone in a coming month, and how long a trip will take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.trips import duration_seconds, next_period_start, period_start, period_year, trips
from silverline.workspace import new_work_dir, shared_root

# Trips of a month count half as much as those of the month after it.
MONTHLY_DECAY = 0.5
# A zone's own weekly pattern counts as much as that of all zones once it rests on this many weeks.
PATTERN_WEEKS = 40.0


def _hour_start(at: Column) -> Column:
    return F.to_date(at).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(at))


def pickups_per_hour(trip_rows: DataFrame) -> DataFrame:
    """``source_file, zone, hour_start, trips``: small enough for everything that follows, however many trips there are."""
    return trip_rows.groupBy("source_file", F.col("PULocationID").alias("zone"), _hour_start(F.col("tpep_pickup_datetime")).alias("hour_start")) \
        .agg(F.count("*").alias("trips"))


def weekly_demand(hourly: DataFrame, month: dt.date) -> DataFrame:
    """Expected pickups per zone, weekday and hour in ``month``, from the files of earlier months.

    ``hourly`` comes from :func:`pickups_per_hour`. Returns ``zone, weekday, hour, expected`` for every hour of the week of
    each zone seen in those files. Recent months weigh more. A zone with few trips follows the weekly pattern of all
    zones, a busy one more and more its own. Pickups outside their file's month are left out.
    """
    # A row per file, so that names are taken apart once rather than for every hour.
    files = hourly.select("source_file").distinct().select(
        "source_file", F.to_date(period_start()).alias("first"), F.to_date(next_period_start()).alias("next")) \
        .where(F.col("first") < F.lit(month)).withColumn("weight", F.pow(F.lit(MONTHLY_DECAY), F.months_between(F.lit(month), "first") - 1))
    day = F.to_date("hour_start")
    own = (hourly.join(files, "source_file").where((day >= F.col("first")) & (day < F.col("next")))
           .groupBy("zone", F.weekday("hour_start").alias("weekday"), F.hour("hour_start").alias("hour"))
           .agg(F.sum(F.col("trips") * F.col("weight")).alias("trips")))
    # How often each weekday came, weighted like its trips; a month counts once, whatever the number of its files.
    calendar = (files.select("first", "next", "weight").distinct()
                .select(F.explode(F.sequence("first", F.date_sub("next", 1))).alias("day"), "weight")
                .groupBy(F.weekday("day").alias("weekday")).agg(F.sum("weight").alias("times")))

    rates = own.join(calendar, "weekday").select("zone", "weekday", "hour", "times", (F.col("trips") / F.col("times")).alias("rate"))
    zones = rates.groupBy("zone").agg(F.sum("rate").alias("zone_rate"))
    week = rates.groupBy("weekday", "hour").agg(F.sum("rate").alias("hour_rate"), F.first("times").alias("times")) \
        .agg(F.collect_list(F.struct("weekday", "hour", "hour_rate", "times")).alias("week"), F.sum("hour_rate").alias("all_rate"))
    # ``week`` is a single row that holds the hours of a week, at most 168.
    usual = zones.join(F.broadcast(week), F.lit(True)).select("zone", "zone_rate", "all_rate", F.inline("week"))
    shared = F.col("zone_rate") * F.col("hour_rate") / F.col("all_rate")
    return usual.join(rates.select("zone", "weekday", "hour", "rate"), ["zone", "weekday", "hour"], "left").select(
        "zone", "weekday", "hour",
        ((F.coalesce("rate", F.lit(0.0)) * F.col("times") + shared * PATTERN_WEEKS) / (F.col("times") + PATTERN_WEEKS)).alias("expected"))


def forecast_month(trip_rows: DataFrame, month: dt.date) -> DataFrame:
    """Pickups per zone and clock hour of ``month`` as forecast from all months before, beside those that its files hold.

    Returns ``PULocationID, hour_start, trips, predicted_trips`` for every zone of ``trip_rows`` and hour of the month. A
    zone without earlier trips is forecast 0.
    """
    shared_root(trip_rows.sparkSession)
    hourly = pickups_per_hour(trip_rows).checkpoint()  # read several times below
    first = F.lit(month).cast("timestamp_ntz")
    after = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
    hours = F.sequence(first, after - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    slots = hourly.select("zone").distinct().select("zone", F.explode(hours).alias("hour_start"))
    named = hourly.select("source_file").distinct().where(period_start() == first)
    actual = hourly.join(named, "source_file").groupBy("zone", "hour_start").agg(F.sum("trips").alias("trips"))
    return (
        slots.join(actual, ["zone", "hour_start"], "left")
        .withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
        .join(weekly_demand(hourly, month), ["zone", "weekday", "hour"], "left")
        .select(F.col("zone").alias("PULocationID"), "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"),
                F.coalesce("expected", F.lit(0.0)).alias("predicted_trips"))
    )


def trip_demand_forecast(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2021, 12, 1)) -> DataFrame:
    """Taxi pickups per zone and hour of ``month``, forecast from all months before, beside the actual ones."""
    return forecast_month(trips(spark, tables_dir), month)


# ---------------------------------------------------------------------------------------------------------------
# Durations
# ---------------------------------------------------------------------------------------------------------------

GROUPS = ["start_zone", "end_zone", "hour_of_week", "month"]
FEATURES = ["distance", "distance_squared", "no_distance", "taxi_type", "passengers"]
MAX_DISTANCE = 300.0  # miles; anything beyond is a fault of the meter


def duration_features(trip_rows: DataFrame) -> DataFrame:
    """``trip_rows`` with what is known when a trip is ordered, as numbers; missing and absurd values have one of their own."""
    known = lambda column, most: F.when(F.col(column).between(0, most), F.col(column).cast("double"))
    at, miles = F.col("tpep_pickup_datetime"), F.col("trip_distance")
    usable = (miles > 0) & (miles <= MAX_DISTANCE)  # a distance of 0 says as little as none
    distance = F.when(usable, F.log(miles + 0.3)).otherwise(0.0)
    return trip_rows.withColumns({
        "distance": distance, "distance_squared": distance * distance, "no_distance": F.when(usable, 0.0).otherwise(1.0),
        "taxi_type": F.when(F.col("source_file").startswith("green"), 1.0).otherwise(0.0),
        "passengers": F.coalesce(known("passenger_count", 10), F.lit(1.0)),
        "start_zone": F.coalesce(known("PULocationID", 2**31 - 1), F.lit(0.0)),
        "end_zone": F.coalesce(known("DOLocationID", 2**31 - 1), F.lit(0.0)),
        "hour_of_week": (F.weekday(at) * 24 + F.hour(at)).cast("double"),
        "month": F.month(at).cast("double"),
    })


def fit_duration_model(train: DataFrame, model_dir: str):
    """Learn trip durations from ``train``, save the model as ``model_dir`` and return it.

    Zones and hours of the week enter as the mean duration of their trips. The logarithm of the duration is learnt, so
    being off by a third weighs the same on short and long trips and no prediction is negative. The fit is a
    least-squares one that reads the rows twice, whatever their number.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = duration_features(train.withColumn("log_duration", F.log(duration_seconds()))).where("log_duration IS NOT NULL")
    means = [f"{column}_mean" for column in GROUPS]
    model = Pipeline(stages=[
        TargetEncoder(inputCols=GROUPS, outputCols=means, labelCol="log_duration", targetType="continuous", handleInvalid="keep", smoothing=20.0),
        VectorAssembler(inputCols=[*FEATURES, *means], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_duration", predictionCol="log_predicted", solver="normal", regParam=1e-6),
    ]).fit(rows)
    model.write().save(model_dir)
    return model


def predict_durations(trip_rows: DataFrame, model) -> DataFrame:
    """``trip_rows`` with ``duration_s``, as driven, and ``predicted_s``."""
    scored = model.transform(duration_features(trip_rows))
    return scored.select(*trip_rows.columns, duration_seconds().alias("duration_s"), F.exp("log_predicted").alias("predicted_s"))


def trip_duration_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn from the trips of 2020 how long a trip takes, save the model and predict those of 2021."""
    rows = trips(spark, tables_dir)
    model = fit_duration_model(rows.where((period_year() == 2020) & (duration_seconds() > 0)), model_dir or new_work_dir(spark, "duration-model"))
    return predict_durations(rows.where(period_year() == 2021), model).select(
        "source_file", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "duration_s", "predicted_s")
