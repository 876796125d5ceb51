"""Reporting dashboard: department, title and hiring reports (salaried model)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import (
    OPEN_END, as_of_date, contains_ci, exact_mean, is_open, round_half_away, whole_days,
)
from staffline.operators.history import (
    CURRENT_ROSTER_CTE, EMPLOYEE_COLUMNS, current_roster, open_rows, roster_members,
)
from staffline.operators.relational import broadcast_if_small, one_row_per_element
from staffline.plans import DEFAULT_AS_OF

E = list(EMPLOYEE_COLUMNS)


def report_list_all(t, as_of: str = DEFAULT_AS_OF, limit: int | None = 1000) -> DataFrame:
    """The first roster rows by employee number (unique tie-break), with days employed."""
    ranked = (current_roster(t)
              .select(*E, "dept_name", "title", "salary",
                      whole_days(as_of_date(as_of), "hire_date").alias("days_employed"))
              .orderBy("emp_no", "dept_name", "title", "salary"))
    return ranked if limit is None else ranked.limit(int(limit))


REPORT_LIST_ALL_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date, dept_name, title, salary,
       CAST(DATE '2026-03-09' - hire_date AS INTEGER) AS days_employed
FROM cur ORDER BY emp_no, dept_name, title, salary LIMIT 1000
"""


def report_department_salary(t, with_dept_id: bool = False) -> DataFrame:
    """Flagship: per department, distinct current employees, mean open salary
    rounded half away from zero to cents (exact integer arithmetic), salary
    range and distinct current titles; highest mean first.

    Built from per-employee summaries of each history (``roster_members``),
    so the roster's rows are never materialised and a hot employee is one
    row per input; the department step shuffles one small row per group.
    ``with_dept_id`` groups by department number and name and returns the
    number as ``dept_id`` first."""
    department = ("dept_no", "dept_name") if with_dept_id else ("dept_name",)
    ids = [F.col("dept_no").alias("dept_id")] if with_dept_id else []
    once = lambda name: F.sum(F.when(F.col("first"), F.col(name)))
    return (one_row_per_element(roster_members(t, department=department), "titles", "title")
            .groupBy(*department)
            .agg(F.count_if("first").alias("employee_count"),
                 once("salary_sum").alias("_total"), once("salary_count").alias("_n"),
                 F.min("salary_min").alias("min_salary"), F.max("salary_max").alias("max_salary"),
                 F.count_distinct("title").alias("title_count"))
            .select(*ids, "dept_name", "employee_count",
                    exact_mean("_total", "_n", 2).cast("decimal(16,2)").alias("avg_salary"),
                    "min_salary", "max_salary", "title_count")
            .orderBy(F.desc("avg_salary")))


REPORT_DEPARTMENT_SALARY_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT dept_name, count(DISTINCT emp_no) AS employee_count,
       CAST(round(CAST(avg(salary) AS DECIMAL(38,6)), 2) AS DECIMAL(16,2)) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary, count(DISTINCT title) AS title_count
FROM cur GROUP BY dept_name ORDER BY avg_salary DESC
"""


def report_hires_by_month(t, from_year: int = 1985, to_year: int = 1995) -> DataFrame:
    """Per hire year and month: department stints of those hired then (every
    stint counts) and the distinct departments they span.  Stints are counted
    per employee and department before the join."""
    hired = t.employees.filter((F.col("hire_date") >= F.lit(dt.date(from_year, 1, 1)))
                               & (F.col("hire_date") < F.lit(dt.date(to_year + 1, 1, 1))))
    stints = t.dept_emp.groupBy("emp_no", "dept_no").agg(F.count(F.lit(1)).alias("_stints"))
    return (stints.join(hired.select("emp_no", "hire_date"), "emp_no")
            .groupBy(F.year("hire_date").alias("hire_year"), F.month("hire_date").alias("hire_month"))
            .agg(F.sum("_stints").alias("hire_count"), F.count_distinct("dept_no").alias("dept_count"))
            .orderBy("hire_year", "hire_month"))


REPORT_HIRES_BY_MONTH_SQL = """
SELECT CAST(year(e.hire_date) AS INTEGER) AS hire_year, CAST(month(e.hire_date) AS INTEGER) AS hire_month,
       count(*) AS hire_count, count(DISTINCT de.dept_no) AS dept_count
FROM employees e JOIN dept_emp de ON de.emp_no = e.emp_no
WHERE year(e.hire_date) BETWEEN 1985 AND 1995
GROUP BY 1, 2 ORDER BY 1, 2
"""


def report_department_headcount(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per department with current staff: open stints, stints started in the
    report year and closed stints ended in it.  Counted per department key in
    one conditional-count pass (partial aggregation before any shuffle), then
    named through the size-checked department table."""
    year = dt.date.fromisoformat(as_of).year
    start, stop = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year + 1, 1, 1))
    from_in = (F.col("from_date") >= start) & (F.col("from_date") < stop)
    to_in = (F.col("to_date") >= start) & (F.col("to_date") < stop) & (F.col("to_date") != F.lit(OPEN_END))
    per_key = (t.dept_emp.groupBy("dept_no")
               .agg(F.count_if(is_open()).alias("_c"), F.count_if(from_in).alias("_n"),
                    F.count_if(to_in).alias("_d")))
    return (per_key.join(broadcast_if_small(t.departments), "dept_no")
            .groupBy("dept_name")
            .agg(F.sum("_c").alias("current_count"), F.sum("_n").alias("new_hires_this_year"),
                 F.sum("_d").alias("departures_this_year"))
            .filter(F.col("current_count") > 0))


REPORT_DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dept_name,
       count(*) FILTER (WHERE de.to_date = DATE '9999-01-01') AS current_count,
       count(*) FILTER (WHERE year(de.from_date) = 2026) AS new_hires_this_year,
       count(*) FILTER (WHERE year(de.to_date) = 2026 AND de.to_date <> DATE '9999-01-01') AS departures_this_year
FROM dept_emp de JOIN departments d ON d.dept_no = de.dept_no
GROUP BY d.dept_name HAVING count(*) FILTER (WHERE de.to_date = DATE '9999-01-01') > 0
"""


def report_salary_by_title(t) -> DataFrame:
    """Per open title: open title-salary pairs, exact mean to cents, range and
    population standard deviation."""
    pairs = (open_rows(t.titles).select("emp_no", "title")
             .join(open_rows(t.salaries).select("emp_no", "salary"), "emp_no"))
    return (pairs.groupBy("title")
            .agg(F.count(F.lit(1)).alias("employee_count"),
                 F.sum("salary").alias("_total"), F.count("salary").alias("_n"),
                 F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
                 F.stddev_pop("salary").alias("_sd"))
            .select("title", "employee_count",
                    exact_mean("_total", "_n", 2).cast("decimal(16,2)").alias("avg_salary"),
                    "min_salary", "max_salary",
                    round_half_away("_sd", 2).alias("salary_stddev"))
            .orderBy(F.desc("avg_salary")))


REPORT_SALARY_BY_TITLE_SQL = """
SELECT t.title, count(*) AS employee_count,
       CAST(round(CAST(avg(s.salary) AS DECIMAL(38,6)), 2) AS DECIMAL(16,2)) AS avg_salary,
       min(s.salary) AS min_salary, max(s.salary) AS max_salary,
       round(stddev_pop(s.salary), 2) AS salary_stddev
FROM titles t JOIN salaries s ON s.emp_no = t.emp_no
WHERE t.to_date = DATE '9999-01-01' AND s.to_date = DATE '9999-01-01'
GROUP BY t.title ORDER BY avg_salary DESC
"""


def report_long_tenure(t, as_of: str = DEFAULT_AS_OF, min_days: int = 3650,
                       with_personal: bool = False) -> DataFrame:
    """Employees (leavers included) with tenure over ``min_days`` and at least one
    title and stint, with distinct titles and departments ever held.  Each
    history is aggregated per employee before the join (no fan-out).
    ``with_personal`` adds birth_date and gender after the names."""
    tenure = whole_days(as_of_date(as_of), "hire_date")
    personal = ["birth_date", "gender"] if with_personal else []
    people = t.employees.select("emp_no", "first_name", "last_name", *personal, "hire_date",
                                tenure.alias("tenure_days")).filter(F.col("tenure_days") > min_days)
    titles = t.titles.groupBy("emp_no").agg(F.count_distinct("title").alias("number_of_titles"))
    depts = t.dept_emp.groupBy("emp_no").agg(F.count_distinct("dept_no").alias("number_of_departments"))
    return (people.join(titles, "emp_no").join(depts, "emp_no")
            .orderBy(F.desc("tenure_days")))


REPORT_LONG_TENURE_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, e.hire_date,
       CAST(DATE '2026-03-09' - e.hire_date AS INTEGER) AS tenure_days,
       t.n AS number_of_titles, d.n AS number_of_departments
FROM employees e
JOIN (SELECT emp_no, count(DISTINCT title) AS n FROM titles GROUP BY emp_no) t ON t.emp_no = e.emp_no
JOIN (SELECT emp_no, count(DISTINCT dept_no) AS n FROM dept_emp GROUP BY emp_no) d ON d.emp_no = e.emp_no
WHERE DATE '2026-03-09' - e.hire_date > 3650
ORDER BY tenure_days DESC
"""


def report_top_salaries_by_dept(t, k: int = 5) -> DataFrame:
    """Per department, roster rows holding the top ``k`` distinct open salaries
    (ties kept) with their dense rank.  Ranks are computed over the distinct
    (department, salary) values, which a map-side combine has already shrunk,
    and the at most ``k`` per department are joined back by a size-checked
    broadcast, so no department's rows are ever gathered in one task."""
    roster = current_roster(t, titles=False)
    levels = roster.select("dept_name", "salary").distinct()
    w = Window.partitionBy("dept_name").orderBy(F.desc("salary"))
    top = (levels.withColumn("salary_rank_in_dept", F.row_number().over(w))
           .filter(F.col("salary_rank_in_dept") <= k))
    return (roster.join(broadcast_if_small(top, materialize=True), ["dept_name", "salary"])
            .select("dept_name", "first_name", "last_name", "salary",
                    F.col("salary_rank_in_dept").cast("int").alias("salary_rank_in_dept"))
            .orderBy("dept_name", "salary_rank_in_dept"))


REPORT_TOP_SALARIES_BY_DEPT_SQL = """
WITH r AS (
  SELECT d.dept_name, e.first_name, e.last_name, s.salary
  FROM employees e
  JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
  JOIN dept_emp de ON de.emp_no = e.emp_no AND de.to_date = DATE '9999-01-01'
  JOIN departments d ON d.dept_no = de.dept_no)
SELECT * FROM (
  SELECT r.dept_name, r.first_name, r.last_name, r.salary,
         CAST(1 + (SELECT count(DISTINCT r2.salary) FROM r r2
                   WHERE r2.dept_name = r.dept_name AND r2.salary > r.salary) AS INTEGER) AS salary_rank_in_dept
  FROM r) WHERE salary_rank_in_dept <= 5
ORDER BY dept_name, salary_rank_in_dept
"""


def report_hired_between(t, start: str = "1985-01-01", end: str = "1995-12-31") -> DataFrame:
    """Current employees (departments play no part) hired in [start, end]."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return (current_roster(t, departments=False)
            .filter(F.col("hire_date").between(F.lit(lo), F.lit(hi)))
            .select(*E, "salary", "title"))


REPORT_HIRED_BETWEEN_SQL = """
SELECT e.*, s.salary, t.title FROM employees e
JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
JOIN titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '9999-01-01'
WHERE e.hire_date BETWEEN DATE '1985-01-01' AND DATE '1995-12-31'
"""


def report_search_by_salary_range(t, lo: str = "60000", hi: str = "80000") -> DataFrame:
    """Roster rows with open salary between text bounds, by salary descending."""
    return (current_roster(t)
            .filter(F.col("salary").between(int(lo), int(hi)))
            .select("emp_no", "first_name", "last_name", "salary", "title", "dept_name")
            .orderBy(F.desc("salary")))


REPORT_SEARCH_BY_SALARY_RANGE_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, first_name, last_name, salary, title, dept_name FROM cur
WHERE salary BETWEEN 60000 AND 80000 ORDER BY salary DESC
"""


def report_search_by_name(t, first: str = "John", last: str = "Smith") -> DataFrame:
    """Roster rows where either name contains its text, by last then first name
    (the histories are narrowed to the matching people when they are few)."""
    people = t.employees.filter(contains_ci("first_name", first) | contains_ci("last_name", last))
    return (current_roster(t, people=people)
            .select("emp_no", "first_name", "last_name", "title", "dept_name", "salary")
            .orderBy("last_name", "first_name"))


REPORT_SEARCH_BY_NAME_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, first_name, last_name, title, dept_name, salary FROM cur
WHERE contains(lower(first_name), lower('John')) OR contains(lower(last_name), lower('Smith'))
ORDER BY last_name, first_name
"""
