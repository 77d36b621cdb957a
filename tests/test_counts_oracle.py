import pytest

from silverline.plans import counts
from tests.oracle import assert_same, duck

CASES = [
    ("counts_by_weather_category", counts.COUNTS_BY_WEATHER_CATEGORY_SQL),
    ("counts_site_daily_totals", counts.COUNTS_SITE_DAILY_TOTALS_SQL),
    ("counts_weekday_hour_profile", counts.COUNTS_WEEKDAY_HOUR_PROFILE_SQL),
    ("counts_site_median", counts.COUNTS_SITE_MEDIAN_SQL),
    ("counts_mode_direction_totals", counts.COUNTS_MODE_DIRECTION_TOTALS_SQL),
    ("counts_top_sites_per_quarter", counts.COUNTS_TOP_SITES_PER_QUARTER_SQL),
    ("counts_rain_dry_hour_weekday", counts.COUNTS_RAIN_DRY_HOUR_WEEKDAY_SQL),
    ("counts_quality_report", counts.COUNTS_QUALITY_REPORT_SQL),
    ("counts_late_rows", counts.COUNTS_LATE_ROWS_SQL),
    ("counts_exact_repeats", counts.COUNTS_EXACT_REPEATS_SQL),
    ("counts_dedup_bronze", counts.COUNTS_DEDUP_BRONZE_SQL),
    ("weather_lookup_resolve", counts.WEATHER_LOOKUP_RESOLVE_SQL),
    ("weather_distinct_labels", counts.WEATHER_DISTINCT_LABELS_SQL),
    ("weather_unmapped_labels", counts.WEATHER_UNMAPPED_LABELS_SQL),
    ("counts_bronze_to_silver", counts.COUNTS_BRONZE_TO_SILVER_SQL),
    ("silver_weather_rows", counts.SILVER_WEATHER_ROWS_SQL),
    ("counts_silver_partition_summary", counts.COUNTS_SILVER_PARTITION_SUMMARY_SQL),
    ("counts_silver_rerun_append", counts.COUNTS_SILVER_RERUN_APPEND_SQL),
    ("counts_site_yearly_change", counts.COUNTS_SITE_YEARLY_CHANGE_SQL),
    ("counts_weather_effect", counts.COUNTS_WEATHER_EFFECT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    df = getattr(counts, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)
