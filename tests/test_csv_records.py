"""CSV text survives reading, and records that don't fit their header are kept apart. The files are made up for the test."""

import pytest
from pyspark.sql import functions as F

from silverline.operators.columns import ColumnCollisionError
from silverline.plans import counts, passengers
from silverline.sources.files import malformed_csv_records, read_csv_by_header, read_object

ROWS = ['1,"Roe, ""Jo"", Mrs. A",x', '2,"ends in \\",""', '3,"""",', "4,a\\,b"]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/a.csv").write_text("id,name,note\n" + "\n".join(ROWS) + "\n")
    (tmp_path / "in/deep/b%20c.csv").write_text('note,id\nn,5\n6\nn,7,"LOST, ""1"""\nn,8,9,10,11\n,,12\n')
    return str(tmp_path)


def test_quoted_text_comes_back_and_bad_records_are_set_apart(spark, folder):
    rows = read_csv_by_header(spark, f"{folder}/in", skip_malformed=True).select("source_file", "id", "name", "note").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [
        ("a.csv", "1", 'Roe, "Jo", Mrs. A', "x"), ("a.csv", "2", "ends in \\", ""), ("a.csv", "3", '"', None),
        ("a.csv", "4", "a\\", "b"), ("b%20c.csv", "5", None, "n")]
    assert sorted(tuple(r) for r in malformed_csv_records(spark, f"{folder}/in").collect()) == [
        ("b%20c.csv", 1, ["6"]), ("b%20c.csv", 3, ["", "", "12"]), ("b%20c.csv", 3, ["n", "7", 'LOST, "1"']), ("b%20c.csv", 5, ["n", "8", "9", "10", "11"])]


def test_bad_records_stop_a_read_that_does_not_expect_them(spark, folder):
    with pytest.raises(Exception, match="a record has"):
        read_csv_by_header(spark, f"{folder}/in").collect()


def test_landing_writes_each_record_once(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/x.csv").write_text("date,count\n01/02/2015,3\n01/02/2015,3,4\n")
    counts.land_raw_to_bronze(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", quarantine_dir=f"{tmp_path}/bad")
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == spark.read.parquet(f"{tmp_path}/bad").count() == 1


def test_imputation_from_raw_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text('Survived,Pclass,Name,Age,SibSp,Parch,Fare\n1,1,"Roe, ""Jo"", Mrs. A",30,0,0,7\n0,1,"B",,1,0,8\n')
    (tmp_path / "in/2.csv").write_text('Fare,Parch,SibSp,Age,Name,Pclass,Survived\n7.25,0,0,0.5,"C, D",2,1\n')
    passengers.impute_passenger_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    found = spark.read.option("header", "true").schema(passengers.IMPUTED_SCHEMA).csv(f"{tmp_path}/out").select("Age", "Fare", "Survived").collect()
    assert sorted(map(tuple, found)) == [(0.5, 7.25, 1), (30.0, 7.0, 1), (30.0, 8.0, 0)]


def test_line_breaks_in_quoted_text(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/x.csv").write_text('date,location,count\n01/02/2015,"by the\nriver, ""north""",3\n01/02/2015,"a\n\nb",4,5\n,"c\r\nd",6\n')
    counts.land_raw_to_bronze(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", quarantine_dir=f"{tmp_path}/bad", multi_line=True)
    assert sorted(r["location"] for r in spark.read.parquet(f"{tmp_path}/bronze").collect()) == ['by the\nriver, "north"', "c\r\nd"]
    assert [r.fields for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [["01/02/2015", "a\n\nb", "4", "5"]]
    (tmp_path / "people").mkdir()
    (tmp_path / "people/1.csv").write_text('Survived,Pclass,Name,Age,SibSp,Parch,Fare\n1,1,"Roe,\nJo",30,0,0,7\n0,1,B,,1,0,8\n')
    passengers.impute_passenger_files(spark, f"{tmp_path}/people", f"{tmp_path}/out")
    assert spark.read.option("header", "true").csv(f"{tmp_path}/out").count() == 2


def test_headers_in_other_cases_are_one_column(spark, tmp_path):
    for name, header in (("a", "Date,Site ID"), ("b", "SITE ID,date"), ("c", "DATE,more")):
        (tmp_path / f"{name}.csv").write_text(f"{header}\n1,2\n")
    rows = read_csv_by_header(spark, str(tmp_path))
    assert sorted(c.lower() for c in rows.columns) == ["date", "more", "site id", "source_file"]
    assert sorted((r["source_file"], r["date"], r["site id"]) for r in rows.select("source_file", "date", "site id").toDF(
        "source_file", "date", "site id").collect()) == [("a.csv", "1", "2"), ("b.csv", "2", "1"), ("c.csv", "1", None)]
    (tmp_path / "d.csv").write_text("date,Date\n1,2\n")
    with pytest.raises(ColumnCollisionError):
        read_csv_by_header(spark, str(tmp_path))


def test_an_object_reads_back_as_written(spark, tmp_path):
    (tmp_path / "x.csv").write_text('time,code,n,day,note\n06:15:00,007,7,2015-01-02,"a\nb"\n23:00:00,12,8,2015-01-03,\n')
    rows = read_object(spark, str(tmp_path), "x.csv")
    assert rows.dtypes == [("time", "string"), ("code", "string"), ("n", "int"), ("day", "date"), ("note", "string")]
    assert rows.first()[:3] == ("06:15:00", "007", 7)


def test_inferred_files_are_parsed_once_and_dealt_evenly(spark, tmp_path):
    (tmp_path / "large.csv").write_text("n,name\n" + "".join(f'{i},"a\nb"\n' for i in range(900)) + ",\n,\n")
    (tmp_path / "small.csv").write_text('name,n\n"",1.5\nx,\n')
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")  # else so few rows would all be one part
    try:
        rows = read_csv_by_header(spark, str(tmp_path), infer=True, multi_line=True)
    finally:
        spark.conf.unset(adaptive)
    assert "FileScan csv" not in rows._jdf.queryExecution().executedPlan().toString()
    parts = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert len(parts) > 1 and max(parts) < 2 * min(parts)
    odd = [tuple(r) for r in rows.where("n IS NULL OR n = 1.5").select("source_file", "n", "name").collect()]
    assert sorted(odd, key=str) == sorted([("large.csv", None, None)] * 2 + [("small.csv", 1.5, ""), ("small.csv", None, "x")], key=str)
