"""Performance review: pay, tenure and title indicators (salaried model).

No review scores exist; "performance" is derived from pay, tenure and titles.
Per-employee indicators are computed as aggregates over each history grouped
by ``emp_no`` (partial aggregation collapses a hot employee map-side) and then
joined to the roster on the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import (
    as_of_date, completed_years, contains_ci, fractional_years, starts_with_ci, whole_days,
)
from staffline.operators.history import (
    CURRENT_ROSTER_CTE, before_open_rows, current_roster, open_rows, roster_members, selected_keys,
)
from staffline.operators.relational import broadcast_if_small, one_row_per_element
from staffline.plans import DEFAULT_AS_OF


def _same(df: DataFrame) -> DataFrame:
    return df


def distinct_titles_held(t, narrow=_same) -> DataFrame:
    """``emp_no, role_changes``: distinct title values over all title rows
    (of the employees ``narrow`` keeps)."""
    return narrow(t.titles).groupBy("emp_no").agg(F.count_distinct("title").alias("role_changes"))


def title_rows_held(t, narrow=_same) -> DataFrame:
    """``emp_no, role_changes``: number of title rows, repeats included (of the
    employees ``narrow`` keeps)."""
    return narrow(t.titles).groupBy("emp_no").agg(F.count(F.lit(1)).alias("role_changes"))


def department_mean_over_members(t) -> DataFrame:
    """``dept_no, dept_avg_salary``: mean open salary over every pair of a stint
    in the department (open or closed, repeats count) and an open salary row of
    the same employee.  Computed from per-employee sums and per-(department,
    employee) stint counts, so the pairs are never materialised."""
    pay = (open_rows(t.salaries).groupBy("emp_no")
           .agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c")))
    stints = t.dept_emp.groupBy("dept_no", "emp_no").agg(F.count(F.lit(1)).alias("_k"))
    return (stints.join(pay, "emp_no")
            .groupBy("dept_no")
            .agg((F.sum(F.col("_k") * F.col("_s")).cast("double")
                  / F.sum(F.col("_k") * F.col("_c")).cast("double")).alias("dept_avg_salary")))


def _years_of_service(as_of) -> F.Column:
    return fractional_years(whole_days(as_of_date(as_of), "hire_date"))


def perf_employee_indicators(t, as_of: str = DEFAULT_AS_OF, years: str = "fractional") -> DataFrame:
    """Roster rows with years of service, distinct titles ever held and the
    all-time salary spread (max minus min, not last minus first).

    ``years="fractional"`` gives days / 365 to 4 places; ``"completed"`` gives
    whole anniversaries passed (as a decimal with 4 places of zeros)."""
    if years == "fractional":
        service = _years_of_service(as_of)
    elif years == "completed":
        service = completed_years(as_of_date(as_of), "hire_date").cast("decimal(10,4)")
    else:
        raise ValueError(f"years must be 'fractional' or 'completed', not {years!r}")
    spread = t.salaries.groupBy("emp_no").agg((F.max("salary") - F.min("salary")).alias("salary_growth"))
    return (current_roster(t)
            .join(distinct_titles_held(t), "emp_no", "left")
            .join(spread, "emp_no", "left")
            .select("emp_no", "first_name", "last_name", "title", "dept_name", "salary",
                    service.alias("years_of_service"),
                    F.coalesce("role_changes", F.lit(0)).cast("long").alias("role_changes"),
                    "salary_growth"))


PERF_EMPLOYEE_INDICATORS_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT c.emp_no, c.first_name, c.last_name, c.title, c.dept_name, c.salary,
       CAST(round((DATE '2026-03-09' - c.hire_date) / 365, 4) AS DECIMAL(10,4)) AS years_of_service,
       (SELECT count(DISTINCT t.title) FROM titles t WHERE t.emp_no = c.emp_no) AS role_changes,
       (SELECT max(s.salary) - min(s.salary) FROM salaries s WHERE s.emp_no = c.emp_no) AS salary_growth
FROM cur c
"""


def perf_career_progression(t) -> DataFrame:
    """Roster rows with the title and salary held just before the open ones:
    the greatest value on the latest earlier date (same-day rows never count).
    Both lookups are windows over one row per (employee, date), gathered for
    the open rows' dates, so every join is on the employee alone."""
    def held_before(values: str, date: str) -> F.Column:
        return F.get(F.filter(values, lambda x: x["date"] == F.col(date)), 0)["value"]

    return (current_roster(t)
            .join(before_open_rows(t.titles, "emp_no", "from_date", "title", "_titles"), "emp_no", "left")
            .join(before_open_rows(t.salaries, "emp_no", "from_date", "salary", "_salaries"), "emp_no", "left")
            .withColumns({"previous_title": held_before("_titles", "title_from_date"),
                          "previous_salary": held_before("_salaries", "salary_from_date")})
            .select("emp_no", "first_name", "last_name", F.col("title").alias("current_title"),
                    F.col("title_from_date").alias("current_title_date"),
                    F.col("salary").alias("current_salary"), "dept_name", "previous_title",
                    "previous_salary"))


PERF_CAREER_PROGRESSION_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT c.emp_no, c.first_name, c.last_name, c.title AS current_title, c.title_from_date AS current_title_date,
       c.salary AS current_salary, c.dept_name,
       (SELECT max(t.title) FROM titles t WHERE t.emp_no = c.emp_no AND t.from_date =
          (SELECT max(t2.from_date) FROM titles t2 WHERE t2.emp_no = c.emp_no AND t2.from_date < c.title_from_date))
         AS previous_title,
       (SELECT max(s.salary) FROM salaries s WHERE s.emp_no = c.emp_no AND s.from_date =
          (SELECT max(s2.from_date) FROM salaries s2 WHERE s2.emp_no = c.emp_no AND s2.from_date < c.salary_from_date))
         AS previous_salary
FROM cur c
"""


def perf_department_metrics(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per department: current headcount, salary stats, distinct current titles,
    mean tenure in days over the roster rows, and current members who ever
    held a senior title; from per-employee summaries."""
    seniors = (t.titles.filter(starts_with_ci("title", "Senior")).select("emp_no").distinct()
               .withColumn("_senior", F.lit(True)))
    days = whole_days(as_of_date(as_of), "hire_date")
    once = lambda value: F.sum(F.when(F.col("first"), value))
    return (one_row_per_element(roster_members(t).join(seniors, "emp_no", "left"), "titles", "title")
            .groupBy("dept_name")
            .agg(F.count_if("first").alias("employee_count"),
                 (once(F.col("salary_sum")) / once(F.col("salary_count"))).cast("double").alias("avg_salary"),
                 F.max("salary_max").alias("max_salary"), F.min("salary_min").alias("min_salary"),
                 F.count_distinct("title").alias("title_diversity"),
                 (once(F.col("rows") * days) / once(F.col("rows"))).cast("double").alias("avg_tenure_days"),
                 F.count_if(F.col("first") & F.col("_senior")).alias("senior_employees")))


PERF_DEPARTMENT_METRICS_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT dept_name, count(DISTINCT emp_no) AS employee_count, avg(salary) AS avg_salary,
       max(salary) AS max_salary, min(salary) AS min_salary, count(DISTINCT title) AS title_diversity,
       avg(DATE '2026-03-09' - hire_date) AS avg_tenure_days,
       count(DISTINCT CASE WHEN emp_no IN (SELECT emp_no FROM titles WHERE lower(title) LIKE 'senior%')
                           THEN emp_no END) AS senior_employees
FROM cur GROUP BY dept_name
"""


def experience_level(days) -> F.Column:
    """Band by whole days of service: Senior from 15 years of 365 days,
    Experienced from 10, Mid-Level from 5, else Junior."""
    return (F.when(days >= 5475, "Senior").when(days >= 3650, "Experienced")
            .when(days >= 1825, "Mid-Level").otherwise("Junior"))


def perf_employee_reviews(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Roster rows with years of service, title rows held and experience band."""
    days = whole_days(as_of_date(as_of), "hire_date")
    return (current_roster(t)
            .join(title_rows_held(t), "emp_no", "left")
            .select("emp_no", "first_name", "last_name", "title", "salary", "dept_name",
                    _years_of_service(as_of).alias("years_of_service"),
                    F.coalesce("role_changes", F.lit(0)).cast("long").alias("role_changes"),
                    experience_level(days).alias("experience_level"))
            .orderBy(F.desc("years_of_service")))


PERF_EMPLOYEE_REVIEWS_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT c.emp_no, c.first_name, c.last_name, c.title, c.salary, c.dept_name,
       CAST(round((DATE '2026-03-09' - c.hire_date) / 365, 4) AS DECIMAL(10,4)) AS years_of_service,
       (SELECT count(*) FROM titles t WHERE t.emp_no = c.emp_no) AS role_changes,
       CASE WHEN DATE '2026-03-09' - c.hire_date >= 5475 THEN 'Senior'
            WHEN DATE '2026-03-09' - c.hire_date >= 3650 THEN 'Experienced'
            WHEN DATE '2026-03-09' - c.hire_date >= 1825 THEN 'Mid-Level' ELSE 'Junior' END AS experience_level
FROM cur c ORDER BY years_of_service DESC
"""


def perf_department_comparison(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per department: headcount, mean salary and service over the roster rows,
    current senior staff, distinct titles ever held by anyone ever in it, and
    the salary range; from per-employee summaries."""
    years = whole_days(as_of_date(as_of), "hire_date") / F.lit(365.0)
    main = (roster_members(t)
            .groupBy("dept_name")
            .agg(F.count(F.lit(1)).alias("employee_count"),
                 (F.sum("salary_sum") / F.sum("salary_count")).cast("double").alias("avg_salary"),
                 (F.sum(F.col("rows") * years) / F.sum("rows")).cast("double").alias("avg_years_of_service"),
                 F.count_if(F.col("senior_rows") > 0).alias("senior_employee_count"),
                 (F.max("salary_max") - F.min("salary_min")).alias("salary_range")))
    people = t.dept_emp.select("emp_no", "dept_no").distinct().join(broadcast_if_small(t.departments), "dept_no")
    held = t.titles.select("emp_no", "title").distinct()
    roles = (people.join(held, "emp_no").select("dept_name", "title").distinct()
             .groupBy("dept_name").agg(F.count("title").alias("unique_roles")))
    return (main.join(roles, "dept_name", "left")
            .select("dept_name", "employee_count", "avg_salary", "avg_years_of_service",
                    "senior_employee_count", F.coalesce("unique_roles", F.lit(0)).cast("long").alias("unique_roles"),
                    "salary_range")
            .orderBy(F.desc("avg_salary")))


PERF_DEPARTMENT_COMPARISON_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT c.dept_name, count(DISTINCT c.emp_no) AS employee_count, avg(c.salary) AS avg_salary,
       avg((DATE '2026-03-09' - c.hire_date) / 365.0) AS avg_years_of_service,
       count(DISTINCT CASE WHEN lower(c.title) LIKE 'senior%' THEN c.emp_no END) AS senior_employee_count,
       (SELECT count(DISTINCT t.title) FROM titles t WHERE t.emp_no IN
          (SELECT de.emp_no FROM dept_emp de JOIN departments d ON d.dept_no = de.dept_no
           WHERE d.dept_name = c.dept_name)) AS unique_roles,
       max(c.salary) - min(c.salary) AS salary_range
FROM cur c GROUP BY c.dept_name ORDER BY avg_salary DESC
"""


def perf_top_performers(t) -> DataFrame:
    """Roster rows paid strictly above their department's mean over past and
    present members' open salaries (a per-department table, materialised and
    broadcast after a size check)."""
    means = broadcast_if_small(department_mean_over_members(t), materialize=True)
    return (current_roster(t).join(means, "dept_no")
            .filter(F.col("salary") > F.col("dept_avg_salary"))
            .select("emp_no", "first_name", "last_name", "title", "salary", "dept_name",
                    (F.col("salary") - F.col("dept_avg_salary")).alias("salary_above_dept_avg"))
            .orderBy(F.desc("salary_above_dept_avg")))


DEPARTMENT_MEAN_OVER_MEMBERS_CTE = """
dm AS (SELECT de.dept_no, avg(s.salary) AS dept_avg_salary
       FROM dept_emp de JOIN salaries s ON s.emp_no = de.emp_no AND s.to_date = DATE '9999-01-01'
       GROUP BY de.dept_no)"""

PERF_TOP_PERFORMERS_SQL = "WITH" + CURRENT_ROSTER_CTE + "," + DEPARTMENT_MEAN_OVER_MEMBERS_CTE + """
SELECT c.emp_no, c.first_name, c.last_name, c.title, c.salary, c.dept_name,
       c.salary - dm.dept_avg_salary AS salary_above_dept_avg
FROM cur c JOIN dm ON dm.dept_no = c.dept_no
WHERE c.salary > dm.dept_avg_salary ORDER BY salary_above_dept_avg DESC
"""


def perf_annual_summary(t) -> DataFrame:
    """Per start year of the open salary and department: headcount, mean salary,
    distinct titles and senior title rows; from per-employee summaries with
    the salary side split by start year."""
    once = lambda name: F.sum(F.when(F.col("first"), F.col(name)))
    return (one_row_per_element(roster_members(t, salary_group=F.year("from_date")), "titles", "title")
            .groupBy(F.col("group").alias("year"), "dept_name")
            .agg(F.count_if("first").alias("total_employees"),
                 (once("salary_sum") / once("salary_count")).cast("double").alias("avg_salary"),
                 F.count_distinct("title").alias("title_count"),
                 once("senior_rows").cast("long").alias("senior_positions"))
            .orderBy(F.desc("year"), "dept_name"))


PERF_ANNUAL_SUMMARY_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT CAST(year(salary_from_date) AS INTEGER) AS year, dept_name, count(DISTINCT emp_no) AS total_employees,
       avg(salary) AS avg_salary, count(DISTINCT title) AS title_count,
       count(*) FILTER (WHERE lower(title) LIKE 'senior%') AS senior_positions
FROM cur GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""


def perf_search_by_name_and_year(t, first: str = "John", last: str = "Smith", year: int = 1990) -> DataFrame:
    """Roster rows hired in ``year`` where either name matches, with distinct
    titles ever held.  The year is a date range pushed to the scan."""
    hired = (F.col("hire_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("hire_date") < F.lit(dt.date(year + 1, 1, 1)))
    people = t.employees.filter(hired & (contains_ci("first_name", first) | contains_ci("last_name", last)))
    narrow = selected_keys(people)
    return (current_roster(t, people=people, narrow=narrow)
            .join(distinct_titles_held(t, narrow), "emp_no", "left")
            .select("emp_no", "first_name", "last_name", "hire_date", "title", "dept_name", "salary",
                    F.year("hire_date").alias("hire_year"),
                    F.coalesce("role_changes", F.lit(0)).cast("long").alias("role_changes")))


PERF_SEARCH_BY_NAME_AND_YEAR_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT c.emp_no, c.first_name, c.last_name, c.hire_date, c.title, c.dept_name, c.salary,
       CAST(year(c.hire_date) AS INTEGER) AS hire_year,
       (SELECT count(DISTINCT t.title) FROM titles t WHERE t.emp_no = c.emp_no) AS role_changes
FROM cur c
WHERE year(c.hire_date) = 1990
  AND (contains(lower(c.first_name), lower('John')) OR contains(lower(c.last_name), lower('Smith')))
"""


def perf_search_by_year(t, year: int = 1990) -> DataFrame:
    """Employees hired in ``year``: one row per distinct open title, with the
    number of distinct salary amounts they ever had."""
    hired = t.employees.filter((F.col("hire_date") >= F.lit(dt.date(year, 1, 1)))
                               & (F.col("hire_date") < F.lit(dt.date(year + 1, 1, 1))))
    narrow = selected_keys(hired)
    titles = open_rows(narrow(t.titles)).select("emp_no", "title").distinct()
    amounts = narrow(t.salaries).groupBy("emp_no").agg(F.count_distinct("salary").alias("salary_changes"))
    return (hired.join(titles, "emp_no").join(amounts, "emp_no")
            .select("emp_no", "first_name", "last_name", "title",
                    F.year("hire_date").alias("hire_year"), "salary_changes"))


PERF_SEARCH_BY_YEAR_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, t.title, CAST(year(e.hire_date) AS INTEGER) AS hire_year,
       s.n AS salary_changes
FROM employees e
JOIN (SELECT DISTINCT emp_no, title FROM titles WHERE to_date = DATE '9999-01-01') t ON t.emp_no = e.emp_no
JOIN (SELECT emp_no, count(DISTINCT salary) AS n FROM salaries GROUP BY emp_no) s ON s.emp_no = e.emp_no
WHERE year(e.hire_date) = 1990
"""
