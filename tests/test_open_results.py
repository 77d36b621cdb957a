"""Queries whose exact rows are open: checked against brute-force answers within their stated bounds."""

from collections import Counter

import pandas as pd
import pytest

from silverline.plans import counts, passengers, staff, trips
from tests.oracle import duck


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def test_distinct_estimates_within_five_percent(spark, tables):
    con = duck(tables)
    exact = dict(con.sql("SELECT source_file, count(DISTINCT (site_id, date)) FROM count_readings GROUP BY 1").fetchall())
    for r in counts.counts_site_days_approx(spark, tables).collect():
        assert within(r["site_days"], exact[r["source_file"]])
    exact = dict(con.sql("SELECT source_file, count(DISTINCT (PULocationID, DOLocationID)) FROM trip_records GROUP BY 1").fetchall())
    for r in trips.trip_pair_distinct_approx(spark, tables).collect():
        assert within(r["distinct_pairs"], exact[r["source_file"]])
    exact = {
        (a, b): c
        for a, b, c in con.sql(
            "SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE), count(DISTINCT DOLocationID) FROM trip_records GROUP BY 1, 2"
        ).fetchall()
    }
    rows = trips.trip_zone_daily_distinct_approx(spark, tables).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert within(r["dropoff_zones"], exact[(r["PULocationID"], r["pickup_date"])])


def rank_ok(values, answer, q, slack=0.01):
    n = len(values)
    not_greater = sum(1 for v in values if v <= answer)
    smaller = sum(1 for v in values if v < answer)
    return not_greater >= q * n - slack * n and smaller <= q * n + slack * n


def test_quantiles_within_rank_error(spark, tables):
    silver = counts.silver_rows(spark, tables).select("weather_category", "count").toPandas()
    for r in counts.counts_quantiles_approx(spark, tables).collect():
        vals = silver.loc[silver.weather_category == r["weather_category"], "count"].tolist()
        assert r["readings"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, r[col], q)
    trip = pd.read_parquet(f"{tables}/trip_records.parquet", columns=["source_file", "total_amount"])
    trip = trip[trip.total_amount.notna()]
    for r in trips.trip_fare_quantiles_approx(spark, tables).collect():
        vals = trip.loc[trip.source_file == r["source_file"], "total_amount"].tolist()
        assert r["amounts"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, r[col], q)


def test_preview_is_a_sub_multiset_of_each_file(spark, tables):
    raw = pd.read_parquet(f"{tables}/count_readings.parquet").astype(object)
    raw = raw.where(raw.notna(), None)
    raw["count"] = [None if v is None else str(int(v)) for v in raw["count"]]
    files = Counter(tuple(r) for r in raw.itertuples(index=False, name=None))
    per_file = Counter(raw["source_file"])
    got = [tuple(r) for r in counts.raw_file_preview(spark, tables, n=10).collect()]
    assert Counter(r[0] for r in got) == Counter({f: min(10, c) for f, c in per_file.items()})
    for row, k in Counter(got).items():
        assert files[row] >= k


def test_one_row_per_age(spark, tables):
    all_rows = {tuple(r) for r in spark.read.parquet(f"{tables}/staff.parquet").collect()}
    got = staff.staff_one_row_per_age(spark, tables).collect()
    ages = [r["age"] for r in got]
    assert len(ages) == len(set(ages))
    assert set(ages) == {r[9] for r in all_rows}
    assert all(tuple(r) in all_rows for r in got)


def test_missing_profile(spark, tables):
    import pyarrow as pa
    import pyarrow.parquet as pq

    tbl = pq.read_table(f"{tables}/passenger_manifest.parquet")
    got = {r["column_name"]: (r["nulls"], r["nans"], r["present"]) for r in passengers.passenger_missing_profile(spark, tables).collect()}
    assert list(got) == tbl.column_names
    for c in tbl.column_names:
        col = tbl[c]
        nulls = col.null_count
        if pa.types.is_floating(col.type):
            nans = sum(1 for v in col.to_pylist() if v is not None and v != v)
            assert got[c] == (nulls, nans, tbl.num_rows - nulls - nans)
        else:
            assert got[c] == (nulls, None, tbl.num_rows - nulls)


def test_column_name_report(spark, tables):
    got = [tuple(r) for r in counts.column_name_normalise(spark, tables).collect()]
    names = spark.read.parquet(f"{tables}/count_readings.parquet").columns
    assert got == [(i + 1, n, n.lower().replace(" ", "_")) for i, n in enumerate(names)]


def test_survival_model_quality(spark, mid_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    scored = passengers.passenger_survival_model(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/passenger_manifest.parquet").select("PassengerId", "Survived")
    held = scored.where("held_out").join(labels, "PassengerId")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="Survived").evaluate(
        held.withColumn("Survived", F.col("Survived").cast("double"))
    )
    acc = held.select(F.avg((F.col("predicted") == F.col("Survived")).cast("double"))).first()[0]
    assert auc >= 0.75 and acc >= 0.68
    assert scored.count() == labels.count()


def test_saved_model_scores_like_the_fitted_one(spark, small_dir):
    import tempfile

    from pyspark.sql import functions as F

    model_dir = tempfile.mkdtemp(prefix="silverline-model-") + "/m"
    df = spark.read.parquet(f"{small_dir}/passenger_manifest.parquet")
    fills, model = passengers.fit_survival_model(df.where(F.pmod("PassengerId", F.lit(2)) == 0), model_dir)
    again = passengers.load_survival_model(spark, model_dir)
    a = {r["PassengerId"]: r["probability"] for r in passengers.score_passengers(df, fills, model).collect()}
    b = {r["PassengerId"]: r["probability"] for r in passengers.score_passengers(df, *again).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
