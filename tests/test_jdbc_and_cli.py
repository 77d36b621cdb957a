"""Database round trips on the embedded in-memory database, and the command-line report runner."""

import os
import tempfile

import pytest

from silverline.__main__ import main, reports


def test_report_runner_lists_and_writes(spark, small_dir, capsys):
    names = reports()
    assert "trip_monthly_revenue" in names and "counts_site_median" in names
    assert "write_silver_from_tables" not in names
    main(["--list"])
    assert "trip_monthly_revenue" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="silverline-cli-") + "/revenue"
    main(["trip_monthly_revenue", "--tables", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == names["trip_monthly_revenue"](spark, small_dir).count()
    with pytest.raises(Exception):
        main(["trip_monthly_revenue", "--tables", small_dir, "--out", out])
    assert os.path.isdir(out)
