import pytest

from silverline.plans import trips
from tests.oracle import assert_same, duck

CASES = [
    ("trip_zero_passenger_report", trips.TRIP_ZERO_PASSENGER_REPORT_SQL),
    ("trip_quality_report", trips.TRIP_QUALITY_REPORT_SQL),
    ("trip_late_rows", trips.TRIP_LATE_ROWS_SQL),
    ("trip_exact_repeats", trips.TRIP_EXACT_REPEATS_SQL),
    ("trip_monthly_revenue", trips.TRIP_MONTHLY_REVENUE_SQL),
    ("trip_zone_pickup_counts", trips.TRIP_ZONE_PICKUP_COUNTS_SQL),
    ("trip_zone_pair_counts", trips.TRIP_ZONE_PAIR_COUNTS_SQL),
    ("trip_hourly_demand", trips.TRIP_HOURLY_DEMAND_SQL),
    ("trip_duration_median_by_zone", trips.TRIP_DURATION_MEDIAN_BY_ZONE_SQL),
    ("trip_top_zones_per_day", trips.TRIP_TOP_ZONES_PER_DAY_SQL),
    ("trip_zone_pair_median_duration", trips.TRIP_ZONE_PAIR_MEDIAN_DURATION_SQL),
    ("trip_payment_summary", trips.TRIP_PAYMENT_SUMMARY_SQL),
    ("trip_fare_median_by_vendor", trips.TRIP_FARE_MEDIAN_BY_VENDOR_SQL),
    ("trip_text_rejects", trips.TRIP_TEXT_REJECTS_SQL),
    ("trip_silver_backfill", trips.TRIP_SILVER_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    df = getattr(trips, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)
