"""Column functions and row-level operators on small rows built here, odd ones included."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from silverline.functions.dates import clock_hour, day_first_date, file_quarter_label, quarter_label
from silverline.functions.numeric import positive
from silverline.functions.text import base_name, char_count, fold_spaces, normalise_name
from silverline.operators.columns import ColumnCollisionError, name_mapping, normalise_column_names
from silverline.plans.staff import integer_key


def test_day_first_date(spark):
    rows = [("29/02/2016",), ("31/02/2015",), ("4/3/2015",), ("2015-03-04",), ("",), (None,), ("01/01/2014",),
            ("01/01/2014\n",), (" 01/01/2014",), ("31/12/2015",)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(day_first_date("d")).collect()]
    assert got == [dt.date(2016, 2, 29), None, None, None, None, None, dt.date(2014, 1, 1), None, None,
                   dt.date(2015, 12, 31)]


def test_clock_hour(spark):
    rows = [("06:15:00",), ("23:45",), ("6:15",), ("0600 - 0615",), ("24:00:00",), ("12:60:00",), (None,),
            ("00:00:00",), ("9:05:59",), ("10:15:00 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(clock_hour("t")).collect()]
    assert got == [6, 23, 6, None, None, None, None, 0, 9, None]


def test_quarters(spark):
    df = spark.createDataFrame([("2015%20Q2%20spring%20(Apr-Jun)-River.csv", dt.date(2015, 3, 31))], "f string, d date")
    row = df.select(file_quarter_label("f").alias("fq"), quarter_label("d").alias("dq")).first()
    assert (row.fq, row.dq) == ("2015 Q2", "2015 Q1")


def test_positive_treats_nan_and_null_as_not_positive(spark):
    df = spark.createDataFrame([(1.0,), (6.0,), (0.0,), (-1.0,), (None,), (float("nan"),)], "p double")
    assert [r[0] for r in df.where(positive(df, "p")).collect()] == [1.0, 6.0]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("https://h/x/2014%20Q1%20(Jan-Mar).csv?v=2",), ("https://h/archive/",), ("plain",), (" https://h/a b ",)],
        "u string",
    )
    assert [r[0] for r in df.select(base_name("u")).collect()] == ["2014%20Q1%20(Jan-Mar).csv?v=2", "", "plain", "a b "]
    w = spark.createDataFrame([("Rain  Dry ",), (None,), ("Drizzle – light",)], "w string")
    assert [r[0] for r in w.select(char_count("w")).collect()] == [10, 0, 15]
    assert [r[0] for r in w.select(fold_spaces("w")).collect()] == ["rain dry", None, "drizzle – light"]


def test_normalise_names_and_collisions(spark):
    assert normalise_name("Site ID") == "site_id"
    assert normalise_name("SiteID") == "siteid"
    assert normalise_name(" A") == "_a"
    assert normalise_name(normalise_name("Site ID")) == "site_id"
    assert name_mapping(["Date", "Site ID"]) == [(1, "Date", "date"), (2, "Site ID", "site_id")]
    with pytest.raises(ColumnCollisionError, match="'A B'.*'a_b'"):
        name_mapping(["A B", "a_b"])
    df = spark.createDataFrame([(1, 2)], "`Site ID` int, `Count` int")
    assert normalise_column_names(df).columns == ["site_id", "count"]


def test_integer_key(spark):
    rows = [(" 20",), ("020",), ("20.0",), ("50a",), ("",), (None,), ("-10",), ("+7",)]
    got = [r[0] for r in spark.createDataFrame(rows, "k string").select(integer_key("k")).collect()]
    assert got == [20, 20, None, None, None, None, -10, 7]


def test_one_row_per_key_with_order(spark):
    from silverline.operators.dedup import one_row_per_key

    df = spark.createDataFrame([(30, 5, "a"), (30, 2, "b"), (None, 9, "c"), (None, 1, "d")], "age int, id int, n string")
    got = sorted((r["age"] is None, r["id"], r["n"]) for r in one_row_per_key(df, ["age"], "id").collect())
    assert got == [(False, 2, "b"), (True, 1, "d")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aB _-Zé", min_size=1, max_size=6), min_size=1, max_size=5, unique=True))
def test_name_normalisation_is_idempotent(names):
    once = [normalise_name(n) for n in names]
    assert [normalise_name(n) for n in once] == once
    try:
        mapped = name_mapping(names)
    except ColumnCollisionError:
        assert len(set(once)) < len(once)
    else:
        assert [m[2] for m in mapped] == once


def test_positive_filter_is_idempotent(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-2.0,), (None,), (float("nan"),), (3.5,)], "p double")
    once = df.where(positive(df, "p"))
    twice = once.where(positive(once, "p"))
    assert sorted(r[0] for r in once.collect()) == sorted(r[0] for r in twice.collect()) == [1.0, 3.5]


def test_period_bounds_from_file_names(spark):
    from silverline.plans.trips import next_period_start, period_start, period_type

    df = spark.createDataFrame(
        [("yellow_tripdata_2021-12.parquet",), ("green_tripdata_2020-13.parquet",), ("notes.txt",)], "source_file string"
    )
    got = [tuple(r) for r in df.select(period_type(), period_start(), next_period_start()).collect()]
    assert got[0] == ("yellow", dt.datetime(2021, 12, 1), dt.datetime(2022, 1, 1))
    assert got[1] == ("green", None, None)
    assert got[2] == (None, None, None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 35), st.integers(0, 14), st.integers(1, 2999)), min_size=1, max_size=60))
def test_day_first_date_matches_the_calendar(spark, parts):
    texts = [f"{d:02d}/{m:02d}/{y:04d}" for d, m, y in parts]

    def expected(d, m, y):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(day_first_date("d")).collect()]
    assert got == [expected(d, m, y) for d, m, y in parts]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 70), st.one_of(st.none(), st.integers(0, 70)), st.booleans()),
        min_size=1,
        max_size=60,
    )
)
def test_clock_hour_matches_a_plain_rule(spark, parts):
    texts = [
        (f"{h}" if short else f"{h:02d}") + f":{m:02d}" + ("" if s is None else f":{s:02d}") for h, m, s, short in parts
    ]

    def expected(h, m, s, short):
        ok = h <= 23 and m <= 59 and (s is None or s <= 59) and (short or h >= 0)
        return h if ok else None

    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(clock_hour("t")).collect()]
    assert got == [expected(*p) for p in parts]
