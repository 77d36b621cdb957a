import pytest

from silverline.plans import passengers, staff
from tests.oracle import assert_same, duck

CASES = [
    (staff, "staff_department_join", staff.STAFF_DEPARTMENT_JOIN_SQL),
    (staff, "staff_salary_by_department", staff.STAFF_SALARY_BY_DEPARTMENT_SQL),
    (staff, "staff_min_salary_by_department", staff.STAFF_MIN_SALARY_BY_DEPARTMENT_SQL),
    (staff, "staff_distinct_name_age", staff.STAFF_DISTINCT_NAME_AGE_SQL),
    (staff, "staff_name_alias", staff.STAFF_NAME_ALIAS_SQL),
    (staff, "staff_row_count", staff.STAFF_ROW_COUNT_SQL),
    (staff, "staff_sql_view_query", staff.STAFF_SQL_VIEW_QUERY_SQL),
    (staff, "staff_top_earners_per_department", staff.STAFF_TOP_EARNERS_PER_DEPARTMENT_SQL),
    (staff, "staff_reporting_depth", staff.STAFF_REPORTING_DEPTH_SQL),
    (passengers, "passenger_column_medians", passengers.PASSENGER_COLUMN_MEDIANS_SQL),
    (passengers, "passenger_median_impute", passengers.PASSENGER_MEDIAN_IMPUTE_SQL),
    (passengers, "passenger_survival_by_class", passengers.PASSENGER_SURVIVAL_BY_CLASS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, mod, name, sql):
    tables_dir = request.getfixturevalue(which)
    df = getattr(mod, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)
