"""Aggregating operators against brute-force Python versions, on rows built here."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.operators import spread
from silverline.operators.dedup import exact_repeats
from silverline.operators.lookup import resolve_last_wins, with_category
from silverline.operators.median import column_upper_medians, impute_upper_median, upper_median
from silverline.operators.ranking import preview_per_group, top_n
from silverline.plans.staff import walk_to_top


def brute_upper_median(values):
    present = sorted(v for v in values if v is not None and v == v)
    return present[len(present) // 2] if present else None


def test_upper_median_definition(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    assert upper_median(df, "v").first()["median"] == 3
    df = spark.createDataFrame([(20.0,), (30.0,), (40.0,), (50.0,), (None,), (float("nan"),)], "v double")
    assert upper_median(df, "v").first()["median"] == 40.0


def test_fixture_fill_values(spark):
    rows = [
        (20.0, 5.0, 0, 3, 1, 0),
        (30.0, 70.0, 0, 1, 1, 1),
        (None, 8.0, 0, 3, 0, 1),
        (40.0, float("nan"), 2, 1, None, 1),
        (50.0, None, 1, 2, 0, 0),
    ]
    cols = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]
    df = spark.createDataFrame(rows, "Age double, Fare double, Parch int, Pclass int, SibSp int, Survived int")
    med = column_upper_medians(df, cols).first()
    assert tuple(med) == (40.0, 8.0, 0, 2, 1, 1)
    filled = impute_upper_median(df.withColumn("Name", F.lit("x")), cols)
    assert filled.columns == cols
    got = [tuple(r) for r in filled.collect()]
    assert got[2][0] == 40.0 and got[3][1] == 8.0 and got[4][1] == 8.0 and got[3][4] == 1
    assert [g[:1] for g in got[:2]] == [(20.0,), (30.0,)]


def test_all_missing_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "a double, b int")
    assert tuple(column_upper_medians(df, ["a", "b"]).first()) == (None, 2)
    assert [tuple(r) for r in impute_upper_median(df, ["a", "b"]).collect()] == [(None, 1), (None, 2)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "a double, b int")
    assert impute_upper_median(df, ["a", "b"]).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40))
def test_grouped_upper_median_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: (r["n"], r["median"]) for r in upper_median(df, "v", by=["g"]).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            want[g] = (len(vals), brute_upper_median(vals))
    assert got == want


def test_hot_group_spread_over_many_slices(spark):
    rng = random.Random(3)
    rows = [(0, rng.randint(0, 5000)) for _ in range(3000)] + [(1, v) for v in (5, 1, 9)] + [(None, 2), (None, 4)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: (r["n"], r["median"]) for r in upper_median(df, "v", by=["g"], partitions=7).collect()}
    for g in (0, 1, None):
        vals = [v for gg, v in rows if gg == g]
        assert got[g] == (len(vals), brute_upper_median(vals))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=30))
def test_imputation_never_changes_present_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a double")
    out = [r[0] for r in impute_upper_median(df, ["a"]).collect()]
    fill = brute_upper_median(values)
    assert out == [v if v is not None else fill for v in values]


def test_last_listing_wins(spark):
    listing = spark.createDataFrame(
        [(1, "Rain", "Drizzle"), (2, "Drizzle", "Drizzle"), (3, "Other", "Drizzle"), (4, "Dry", "Dry")],
        "listed_at int, category string, label string",
    )
    resolved = {r["label"]: (r["category"], r["listings"]) for r in resolve_last_wins(listing).collect()}
    assert resolved == {"Drizzle": ("Other", 3), "Dry": ("Dry", 1)}
    data = spark.createDataFrame([("Dry",), ("dry",), (None,), ("Drizzle",)], "w string")
    got = [r["cat"] for r in with_category(data, resolve_last_wins(listing), "w", "cat").collect()]
    assert sorted(got) == ["Dry", "Other", "Other", "Other"]


def test_top_n_and_preview(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), i, rng.randint(0, 5)) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, id int, s int")
    got = {(r["g"], r["rank"]): r["id"] for r in top_n(df, ["g"], [F.desc("s"), F.asc("id")], 3).collect()}
    for g in "abc":
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert [got[(g, k)] for k in range(1, len(want) + 1)] == [r[1] for r in want]
    prev = preview_per_group(df, "g", 4).collect()
    for g in "abc":
        mine = [tuple(r) for r in prev if r["g"] == g]
        assert len(mine) == min(4, sum(1 for r in rows if r[0] == g))
        assert all(m in rows for m in mine)


def test_exact_repeats_treat_null_and_nan_as_equal(spark):
    rows = [(1, None, float("nan")), (1, None, float("nan")), (2, "x", 1.0), (2, "x", 1.0), (2, "x", 1.0), (3, "y", 2.0)]
    got = sorted((r["a"], r["copies"]) for r in exact_repeats(spark.createDataFrame(rows, "a int, b string, c double")).collect())
    assert got == [(1, 2), (2, 3)]


def test_walk_to_top_handles_chains_breaks_and_cycles(spark):
    rows = [
        (1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8),  # a chain of depth 8
        (20, 99),  # names no employee
        (21, 20),
        (30, 31), (31, 30),  # a cycle
        (32, 30),  # leads into the cycle
        (40, 40),  # its own manager
    ]
    df = spark.createDataFrame(rows, "emp_id long, superior_emp_id long")
    got = {r["emp_id"]: (r["top"], r["depth"], r["broken"]) for r in walk_to_top(df).collect()}
    assert got[1] == (1, 0, False)
    assert got[9] == (1, 8, False)
    assert got[20] == (20, 0, True)
    assert got[21] == (20, 1, True)
    for e in (30, 31, 32, 40):
        assert got[e] == (None, None, True)


def test_medians_of_great_whole_numbers_are_exact(spark):
    df = spark.createDataFrame([(9007199254740993, 1.5), (9007199254740993, None), (None, 2.5), (9007199254740992, 2.5)], "a long, b double")
    assert column_upper_medians(df, ["a", "b"]).first()[:] == (9007199254740993, 2.5)


def test_more_rows_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)
    found = exact_repeats(spark.range(2000).selectExpr("id % 1000 AS a"))
    parts = found.rdd.glom().map(len).collect()
    assert sum(parts) == 1000 and len(parts) == 40 and max(parts) < 100


def test_repeats_take_both_zeros_and_all_nans_for_equal(spark):
    rows = spark.sql("SELECT * FROM VALUES (0.0D), (-0.0D), (double('NaN')), (-double('NaN')), (NULL), (NULL), (1.0D) AS t(x)")
    assert sorted((str(r["x"]), r["copies"]) for r in exact_repeats(rows).collect()) == [("0.0", 2), ("None", 2), ("nan", 2)]
