"""Staff records: department join on a text key, grouped pay figures, SQL over a view, top earners and the
reporting line of every employee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.dedup import one_row_per_key
from silverline.operators.ranking import top_n
from silverline.plans.tables import table
from silverline.workspace import shared_root

# An optional sign followed only by decimal digits (leading zeros allowed), after trimming spaces.
INTEGER_KEY_PATTERN = r"^[+-]?\d+\z"


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staff")


def integer_key(text: Column | str) -> Column:
    """A text key read as a whole number: `` 20`` and ``020`` give 20; ``20.0``, ``50a`` and empty give NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(INTEGER_KEY_PATTERN), t.try_cast("bigint"))


def staff_department_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees joined to their department on the text id read as a number; only matches, both keys kept."""
    emp = staff(spark, tables_dir)
    dept = table(spark, tables_dir, "departments").select("dept_id", "dept_name")
    joined = emp.join(dept, integer_key("emp_dept_id") == F.col("dept_id"), "inner")
    return joined.select(*emp.columns, "dept_id", "dept_name")


def staff_salary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of salaries per department name as written (case and trailing spaces make different groups)."""
    return staff(spark, tables_dir).groupBy("department").agg(F.sum("salary").alias("sum_salary"))


def staff_min_salary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest salary per department name as written."""
    return staff(spark, tables_dir).groupBy("department").agg(F.min("salary").alias("min_salary"))


def staff_distinct_name_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, age) pairs among employees."""
    return staff(spark, tables_dir).select("name", "age").distinct()


def staff_one_row_per_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole employee row per distinct age (NULL age is one group); which row survives is arbitrary."""
    return one_row_per_key(staff(spark, tables_dir), ["age"])


def staff_name_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee names under the column name ``first_name``."""
    return staff(spark, tables_dir).select(F.col("name").alias("first_name"))


def staff_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of employee rows."""
    return staff(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


# Headcount and pay per state over the staff view.
STAFF_VIEW_QUERY = """
SELECT state, count(*) AS headcount, count(salary) AS paid, max(salary) AS max_salary
FROM staff_view GROUP BY state
"""


def staff_sql_view_query(spark: SparkSession, tables_dir: str, view: str = "staff_view") -> DataFrame:
    """Register the staff table as a temporary view and answer :data:`STAFF_VIEW_QUERY` over it."""
    staff(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(STAFF_VIEW_QUERY.replace("staff_view", view))


def staff_top_earners_per_department(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` best-paid employees per department name (ties to the smaller ``emp_id``)."""
    emp = staff(spark, tables_dir).where(F.col("department").isNotNull() & F.col("salary").isNotNull())
    ranked = top_n(emp, ["department"], [F.desc("salary"), F.asc("emp_id")], n)
    return ranked.select("department", F.col("rank").cast("int"), "emp_id", "name", "salary")


def walk_to_top(nodes: DataFrame, node: str = "emp_id", parent: str = "superior_emp_id") -> DataFrame:
    """For each node follow parent links to the top: ``(node, top, depth, broken)``.

    A walk ends at a node without a parent (``broken`` false) or whose parent is no node (``broken`` true). Nodes that
    never finish lie on or lead into a cycle; they get NULL top and depth and ``broken`` true.

    Only nodes that are some node's parent are walked, by pointer jumping: every unfinished one replaces its pointer by
    its pointer's pointer and adds the depths, so a chain of length d takes about log2(d) joins. What has finished is kept
    in tables of its own and not written again. All other nodes, however many share a parent, take one last join.
    """
    shared_root(nodes.sparkSession)
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    named = base.where("parent IS NOT NULL").select(F.col("parent").alias("id")).distinct()
    parents = base.select("id").distinct().join(named, "id").checkpoint()

    links = base.dropDuplicates(["id"]).join(parents, "id").join(parents.withColumnRenamed("id", "ptr"), F.col("parent") == F.col("ptr"), "left")
    is_top = F.col("ptr").isNull()
    state = links.select("id", F.coalesce("ptr", "id").alias("ptr"), F.when(is_top, 0).otherwise(1).cast("long").alias("depth"),
                         is_top.alias("done"), (is_top & F.col("parent").isNotNull()).alias("broken")).checkpoint()
    finished, walking = state.where("done"), state.where("NOT done")
    open_now = walking.count()
    while open_now:
        target = finished.unionByName(walking).select(
            F.col("id").alias("ptr"), F.col("ptr").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"), F.col("broken").alias("breaks"))
        state = walking.join(target, "ptr").select(
            "id", F.col("next").alias("ptr"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"),
            F.col("breaks").alias("broken")).checkpoint()
        finished, walking = finished.unionByName(state.where("done")), state.where("NOT done")
        before, open_now = open_now, walking.count()
        if open_now == before:  # only cycles and what leads into them are left
            break

    ends = finished.unionByName(walking).select(
        F.col("id").alias("parent"), F.col("ptr").alias("top"), F.col("depth").alias("above"), "done", "broken")
    joined = base.join(ends, "parent", "left")
    own = F.col("done").isNull()  # nobody above
    reached = own | F.col("done")
    return joined.select(
        F.col("id").alias(node),
        F.when(own, F.col("id")).when(reached, F.col("top")).alias("top"),
        F.when(own, 0).when(reached, F.col("above") + 1).cast("int").alias("depth"),
        F.when(own, F.col("parent").isNotNull()).when(reached, F.col("broken")).otherwise(True).alias("broken"),
    )


def staff_reporting_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top of the reporting line and the number of links to it for every employee."""
    walked = walk_to_top(staff(spark, tables_dir))
    return walked.select("emp_id", F.col("top").alias("top_emp_id"), "depth", "broken")


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------------------------

STAFF_DEPARTMENT_JOIN_SQL = r"""
SELECT s.*, d.dept_id, d.dept_name
FROM staff s JOIN departments d
  ON CASE WHEN regexp_full_match(trim(s.emp_dept_id, ' '), '[+-]?\d+') THEN TRY_CAST(trim(s.emp_dept_id, ' ') AS BIGINT) END = d.dept_id
"""

STAFF_SALARY_BY_DEPARTMENT_SQL = "SELECT department, sum(salary)::BIGINT AS sum_salary FROM staff GROUP BY department"

STAFF_MIN_SALARY_BY_DEPARTMENT_SQL = "SELECT department, min(salary) AS min_salary FROM staff GROUP BY department"

STAFF_DISTINCT_NAME_AGE_SQL = "SELECT DISTINCT name, age FROM staff"

STAFF_NAME_ALIAS_SQL = "SELECT name AS first_name FROM staff"

STAFF_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM staff"

STAFF_SQL_VIEW_QUERY_SQL = """
SELECT state, count(*) AS headcount, count(salary) AS paid, max(salary) AS max_salary FROM staff GROUP BY state
"""

STAFF_TOP_EARNERS_PER_DEPARTMENT_SQL = """
WITH r AS (
    SELECT department, CAST(row_number() OVER (PARTITION BY department ORDER BY salary DESC, emp_id) AS INTEGER) AS rank,
           emp_id, name, salary
    FROM staff WHERE department IS NOT NULL AND salary IS NOT NULL
)
SELECT * FROM r WHERE rank <= 3
"""

# Reporting lines by recursive walk; cycles are cut by the visited path.
STAFF_REPORTING_DEPTH_SQL = """
WITH RECURSIVE walk(start_id, cur, depth, path) AS (
    SELECT emp_id, emp_id, 0, [emp_id] FROM staff
    UNION ALL
    SELECT w.start_id, s.superior_emp_id, w.depth + 1, list_append(w.path, s.superior_emp_id)
    FROM walk w JOIN staff s ON s.emp_id = w.cur
    WHERE s.superior_emp_id IS NOT NULL
      AND s.superior_emp_id IN (SELECT emp_id FROM staff)
      AND NOT list_contains(w.path, s.superior_emp_id)
), ends AS (
    SELECT w.start_id, w.cur, w.depth, s.superior_emp_id AS sup,
           s.superior_emp_id IS NOT NULL AND s.superior_emp_id IN (SELECT emp_id FROM staff) AS continues,
           s.superior_emp_id IS NOT NULL AND list_contains(w.path, s.superior_emp_id) AS loops
    FROM walk w JOIN staff s ON s.emp_id = w.cur
), last AS (
    SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth,
           arg_max_null(loops, depth) AS loops, arg_max_null(sup, depth) AS sup
    FROM ends GROUP BY start_id
)
SELECT start_id AS emp_id,
       CASE WHEN loops THEN NULL ELSE cur END AS top_emp_id,
       CASE WHEN loops THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
       CASE WHEN loops THEN TRUE ELSE sup IS NOT NULL END AS broken
FROM last
"""
