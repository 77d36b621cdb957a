"""Physical plans: filters reach the scan, columns are pruned, no Python evaluation in the hot path, and
top-n filters get a partial group limit before the shuffle."""

from pyspark.sql import functions as F

from silverline.plans import counts, staff, trips


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_query_pushes_the_label_filter_and_runs_no_python(spark, small_dir):
    silver = counts.read_silver(spark, counts.write_silver_from_tables(spark, small_dir))
    p = plan(silver.where("weather = 'Rain Dry'"))
    assert "PushedFilters: [IsNotNull(weather), EqualTo(weather,Rain Dry)]" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_silver_transform_has_no_python_udf(spark, small_dir):
    p = plan(counts.silver_rows(spark, small_dir))
    assert "EvalPython" not in p
    assert "BroadcastHashJoin" in p


def test_partition_filters_on_silver(spark, small_dir):
    silver = counts.read_silver(spark, counts.write_silver_from_tables(spark, small_dir))
    p = plan(silver.where("year_date = 2015 AND month = 3"))
    assert "PartitionFilters: [isnotnull(year_date" in p


def test_column_pruning_on_trip_reports(spark, small_dir):
    p = plan(trips.trip_zone_pickup_counts(spark, small_dir))
    assert "ReadSchema: struct<PULocationID:bigint>" in p


def test_top_n_inserts_partial_group_limit(spark, small_dir):
    p = plan(staff.staff_top_earners_per_department(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_hot_key_counts_combine_before_the_shuffle(spark, small_dir):
    p = plan(trips.trip_zone_pickup_counts(spark, small_dir))
    assert p.index("partial_count") > p.index("Exchange hashpartitioning(PULocationID")


def test_positive_count_filter_reaches_the_scan(spark, small_dir):
    p = plan(counts.silver_rows(spark, small_dir))
    assert "GreaterThan(count,0)" in p
    t = plan(trips.keep_positive_passengers(trips.trips(spark, small_dir)))
    assert "GreaterThan(passenger_count,0.0)" in t


def test_a_rare_label_skips_row_groups(spark, tmp_path):
    """Each row group lists its labels in a dictionary, so a filter on one reads only the groups that hold it."""
    labels = F.when(F.col("id") == 70_000, "Mist").otherwise(F.concat(F.lit("L"), (F.col("id") % 50).cast("string")))
    rows = spark.range(0, 100_000, 1, 1).select(F.col("id"), labels.alias("weather"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    rows.write.option("parquet.block.size", 1 << 20).option("parquet.page.size", 1 << 16).parquet(f"{tmp_path}/silver")

    def rows_scanned(label):
        found = spark.read.parquet(f"{tmp_path}/silver").where(F.col("weather") == label)
        plan = found._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    assert 0 < rows_scanned("Mist") < 40_000
    assert rows_scanned("Lost") == 0
    assert rows_scanned("L7") == 100_000
