"""How many taxis are needed: trips under way at once, and taxis that must stand ready in each zone at midnight.

Both come from summing starts and ends of trips in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.operators.spread import spread_by
from silverline.plans.tables import table


def peak_per_day(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Per date on which a trip begins: ``pickup_date, started, peak_trips, peak_at``.

    A trip is under way from ``start`` to just before ``end``; trips that don't end after their start are left out.
    ``peak_at`` is the earliest moment of the date with ``peak_trips`` under way, those begun on earlier dates included.

    Starts and ends are first summed to a row per moment, so a busy day costs a task no more than its distinct moments.
    """
    event = lambda at, change, started: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(started).alias("started"))
    midnight = F.to_date(start).cast("timestamp_ntz")
    moments = (
        trips.where(F.col(end) > F.col(start))
        # The event at midnight changes nothing; it gives each date a moment for the trips carried over.
        .select(F.inline(F.array(event(F.col(start), 1, 1), event(F.col(end), -1, 0), event(midnight, 0, 0))))
        .groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
        .withColumn("pickup_date", F.to_date("at"))
    )
    # One row per calendar date, so a window over all of them stays small.
    earlier = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("pickup_date").agg(F.sum("change").alias("net"))
               .select("pickup_date", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("pickup_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn("within", F.sum("change").over(so_far)).join(carried, "pickup_date")
        .withColumn("under_way", F.col("within") + F.col("carried"))
        .groupBy("pickup_date").agg(
            F.sum("started").alias("started"), F.max("under_way").alias("peak_trips"),
            F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at"))
        .where("started > 0")
    )


def trip_fleet_peak_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the most taxi trips under way at one moment and when that was, to size the fleet."""
    return peak_per_day(table(spark, tables_dir, "trip_records"), "tpep_pickup_datetime", "tpep_dropoff_datetime")


def standing_need(trips: DataFrame, start: str, end: str, start_zone: str, end_zone: str) -> DataFrame:
    """Per zone and date with a pickup or drop-off, the taxis that must stand there at midnight so that no pickup waits.

    Returns ``zone, event_date, pickups, dropoffs, taxis_needed, short_at, left_over``. A trip takes a taxi out of
    ``start_zone`` at ``start`` and brings it to ``end_zone`` at ``end``, where it can serve a pickup at that very moment.
    ``short_at`` is the earliest moment at which all ``taxis_needed`` are out, null where none is needed, and ``left_over``
    is what stands in the zone at the day's end. Trips that don't end after their start are left out.

    A zone's events of one day go to one task, where they are summed to a row per moment before the running sum. The number
    of tasks follows the number of trips, so the memory of each stays the same.
    """
    event = lambda zone, at, pickups, dropoffs: F.struct(
        F.col(zone).alias("zone"), F.col(at).alias("at"), F.lit(pickups).alias("pickups"), F.lit(dropoffs).alias("dropoffs"))
    events = (
        trips.where(F.col(end) > F.col(start))
        .select(F.inline(F.array(event(start_zone, start, 1, 0), event(end_zone, end, 0, 1))))
        .withColumn("event_date", F.to_date("at"))
    )
    moments = spread_by(events, ["zone", "event_date"], 2 * trips.count()).groupBy("zone", "event_date", "at").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    so_far = Window.partitionBy("zone", "event_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn("out", F.sum(F.col("pickups") - F.col("dropoffs")).over(so_far))
        .groupBy("zone", "event_date").agg(
            F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
            F.greatest(F.max("out"), F.lit(0)).alias("taxis_needed"),
            F.min_by("at", F.struct(-F.col("out"), "at")).alias("short_at"))
        .withColumn("short_at", F.when(F.col("taxis_needed") > 0, F.col("short_at")))
        .withColumn("left_over", F.col("taxis_needed") + F.col("dropoffs") - F.col("pickups"))
    )


def trip_zone_taxis_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and date, the taxis that must stand ready at midnight, and how many stand there a day later."""
    return standing_need(table(spark, tables_dir, "trip_records"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
                         "PULocationID", "DOLocationID")


TRIP_FLEET_PEAK_PER_DAY_SQL = """
WITH ridden AS (
    SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), events AS (
    SELECT a AS moment, 1 AS change, 1 AS started FROM ridden
    UNION ALL SELECT b, -1, 0 FROM ridden
    UNION ALL SELECT CAST(CAST(a AS DATE) AS TIMESTAMP), 0, 0 FROM ridden
), moments AS (
    SELECT moment, sum(change) AS change, sum(started) AS started FROM events GROUP BY moment
), running AS (
    SELECT moment, started, sum(change) OVER (ORDER BY moment) AS under_way FROM moments
)
SELECT CAST(moment AS DATE) AS pickup_date, CAST(sum(started) AS BIGINT) AS started, CAST(max(under_way) AS BIGINT) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM running GROUP BY 1 HAVING sum(started) > 0
"""

# Every event against all earlier and simultaneous ones of its zone and date.
TRIP_ZONE_TAXIS_NEEDED_SQL = """
WITH events AS (
    SELECT PULocationID AS zone, tpep_pickup_datetime AS moment, 1 AS change
    FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    UNION ALL
    SELECT DOLocationID, tpep_dropoff_datetime, -1 FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), running AS (
    SELECT zone, moment, change, CAST(moment AS DATE) AS event_date,
           sum(change) OVER (PARTITION BY zone, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS short
    FROM events
), needs AS (
    SELECT zone, event_date, count_if(change = 1) AS pickups, count_if(change = -1) AS dropoffs, greatest(max(short), 0) AS taxis_needed
    FROM running GROUP BY zone, event_date
)
SELECT n.zone, n.event_date, n.pickups, n.dropoffs, CAST(n.taxis_needed AS BIGINT) AS taxis_needed,
       (SELECT min(r.moment) FROM running r
        WHERE r.zone = n.zone AND r.event_date = n.event_date AND r.short = n.taxis_needed AND n.taxis_needed > 0) AS short_at,
       CAST(n.taxis_needed + n.dropoffs - n.pickups AS BIGINT) AS left_over
FROM needs n
"""
