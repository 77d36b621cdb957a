import pytest

from silverline.plans import landing
from tests.oracle import assert_same, duck

CASES = [
    ("url_base_names", landing.URL_BASE_NAMES_SQL),
    ("trip_period_manifest", landing.TRIP_PERIOD_MANIFEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    df = getattr(landing, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)


def test_count_files_landing_records_every_url(spark, small_dir):
    status = landing.count_files_landing(spark, small_dir)
    rows = status.collect()
    urls = {r["url"] for r in spark.read.parquet(f"{small_dir}/source_urls.parquet").collect()}
    assert {r["url"] for r in rows} == urls
    assert len(rows) == len(urls)
    for r in rows:
        assert r["object_name"] == "raw/" + r["url"].rsplit("/", 1)[-1]
        if r["status"] == "failed":
            assert r["bytes"] is None and r["error"]
        else:
            assert r["status"] == "ok" and r["bytes"] is not None and r["error"] is None
