"""HR portal searches and reports over the salaried model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import as_of_date, contains_ci, fractional_years, is_open, whole_days
from staffline.operators.history import (
    CURRENT_ROSTER_CTE, EMPLOYEE_COLUMNS, current_roster, open_rows, roster_members, selected_keys,
)
from staffline.operators.relational import broadcast_if_small
from staffline.plans import DEFAULT_AS_OF

E = list(EMPLOYEE_COLUMNS)


def hr_search_by_hire_date(t, hire_date: str = "1990-01-15") -> DataFrame:
    """Everyone hired on one day with each combination of open title, open
    salary and open stint; a missing part is a single null (left joins).
    When few people were hired that day, each history is narrowed to them by
    a broadcast semi-join before the joins."""
    day = dt.date.fromisoformat(hire_date)
    hired = t.employees.filter(F.col("hire_date") == F.lit(day))
    narrow = selected_keys(hired)
    titles = open_rows(narrow(t.titles)).select("emp_no", "title")
    salaries = open_rows(narrow(t.salaries)).select("emp_no", "salary")
    stints = (open_rows(narrow(t.dept_emp)).select("emp_no", "dept_no")
              .join(broadcast_if_small(t.departments), "dept_no", "left").select("emp_no", "dept_name"))
    return (hired.join(titles, "emp_no", "left")
            .join(salaries, "emp_no", "left")
            .join(stints, "emp_no", "left")
            .select(*E, "title", "salary", "dept_name"))


HR_SEARCH_BY_HIRE_DATE_SQL = """
SELECT e.*, t.title, s.salary, d.dept_name
FROM employees e
LEFT JOIN titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '9999-01-01'
LEFT JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
LEFT JOIN (SELECT de.emp_no, d.dept_name FROM dept_emp de
           LEFT JOIN departments d ON d.dept_no = de.dept_no
           WHERE de.to_date = DATE '9999-01-01') d ON d.emp_no = e.emp_no
WHERE e.hire_date = DATE '1990-01-15'
"""


def hr_search_name_or_dept(t, first: str = "Geo", last: str = "son", dept: str = "d005",
                           current_only: bool = True) -> DataFrame:
    """Distinct employees with each department they were ever in, where a name
    contains its text or the stint is an open one in ``dept`` (any stint in
    ``dept`` with ``current_only=False``).

    The two ways to match are filtered before any join (name matches on the
    employees scan, open ``dept`` stints on the stint scan), so only matching
    rows reach the joins and the final de-duplication."""
    named = t.employees.filter(contains_ci("first_name", first) | contains_ci("last_name", last))
    by_name = named.join(selected_keys(named)(t.dept_emp).select("emp_no", "dept_no"), "emp_no")
    in_dept = F.col("dept_no") == F.lit(dept)
    current = t.dept_emp.filter(is_open() & in_dept if current_only else in_dept).select("emp_no", "dept_no")
    by_dept = current.join(t.employees, "emp_no")
    return (by_name.unionByName(by_dept)
            .join(broadcast_if_small(t.departments), "dept_no")
            .select(*E, "dept_name").distinct())


HR_SEARCH_NAME_OR_DEPT_SQL = """
SELECT DISTINCT e.*, d.dept_name
FROM dept_emp de JOIN employees e ON e.emp_no = de.emp_no
JOIN departments d ON d.dept_no = de.dept_no
WHERE contains(lower(e.first_name), lower('Geo')) OR contains(lower(e.last_name), lower('son'))
   OR (de.to_date = DATE '9999-01-01' AND de.dept_no = 'd005')
"""


def hr_employee_list(t) -> DataFrame:
    """The current roster, the base of the other current reports."""
    return current_roster(t).select(*E, "dept_no", "dept_name", "title", "salary")


HR_EMPLOYEE_LIST_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date, dept_no, dept_name, title, salary
FROM cur
"""


def hr_employees_by_department(t) -> DataFrame:
    """Per department: distinct current employees and the mean open salary over
    the roster rows (titles play no part), from per-employee summaries."""
    return (roster_members(t, titles=False, department=("dept_no", "dept_name"))
            .groupBy("dept_no", "dept_name")
            .agg(F.count(F.lit(1)).alias("employee_count"),
                 (F.sum("salary_sum") / F.sum("salary_count")).cast("double").alias("avg_salary")))


HR_EMPLOYEES_BY_DEPARTMENT_SQL = """
SELECT d.dept_no, d.dept_name, count(DISTINCT e.emp_no) AS employee_count, avg(s.salary) AS avg_salary
FROM departments d
JOIN dept_emp de ON de.dept_no = d.dept_no AND de.to_date = DATE '9999-01-01'
JOIN employees e ON e.emp_no = de.emp_no
JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
GROUP BY d.dept_no, d.dept_name
"""


def hr_employees_sorted(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current roster by tenure then salary, both descending."""
    return (current_roster(t)
            .select("emp_no", "first_name", "last_name", "hire_date", "title", "salary", "dept_name",
                    whole_days(as_of_date(as_of), "hire_date").alias("days_employed"))
            .orderBy(F.desc("days_employed"), F.desc("salary")))


HR_EMPLOYEES_SORTED_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, first_name, last_name, hire_date, title, salary, dept_name,
       CAST(DATE '2026-03-09' - hire_date AS INTEGER) AS days_employed
FROM cur ORDER BY days_employed DESC, salary DESC
"""


def hr_salary_distribution(t, width: int = 10000) -> DataFrame:
    """Histogram of open salary rows in buckets of ``width`` (empty buckets absent).
    The bucket bound is exact integer arithmetic (floor, also below zero)."""
    salary = F.col("salary")
    return (open_rows(t.salaries).filter(salary.isNotNull())
            .groupBy((salary - F.pmod(salary, F.lit(width))).cast("long").alias("salary_range"))
            .agg(F.count(F.lit(1)).alias("employee_count"))
            .orderBy("salary_range"))


HR_SALARY_DISTRIBUTION_SQL = """
SELECT CAST(floor(salary / 10000) * 10000 AS BIGINT) AS salary_range, count(*) AS employee_count
FROM salaries WHERE to_date = DATE '9999-01-01' AND salary IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def hr_salary_above_average(t) -> DataFrame:
    """Current roster rows paid strictly above the mean of all open salaries.
    The mean is a one-row global aggregate attached by broadcast."""
    mean = open_rows(t.salaries).agg(F.avg("salary").alias("_mean"))
    return (current_roster(t).crossJoin(F.broadcast(mean))
            .filter(F.col("salary") > F.col("_mean"))
            .select("emp_no", "first_name", "last_name", "salary", "title", "dept_name",
                    (F.col("salary") - F.col("_mean")).alias("difference_from_avg"))
            .orderBy(F.desc("salary")))


HR_SALARY_ABOVE_AVERAGE_SQL = "WITH" + CURRENT_ROSTER_CTE + """,
m AS (SELECT avg(salary) AS m FROM salaries WHERE to_date = DATE '9999-01-01')
SELECT emp_no, first_name, last_name, salary, title, dept_name, salary - m.m AS difference_from_avg
FROM cur, m WHERE salary > m.m ORDER BY salary DESC
"""


def hr_employee_performance(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open title and salary of every employee with fractional years employed."""
    return (current_roster(t, departments=False)
            .select("emp_no", "first_name", "last_name", "title", "salary",
                    fractional_years(whole_days(as_of_date(as_of), "hire_date")).alias("years_employed")))


HR_EMPLOYEE_PERFORMANCE_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, t.title, s.salary,
       CAST(round((DATE '2026-03-09' - e.hire_date) / 365, 4) AS DECIMAL(10,4)) AS years_employed
FROM employees e
JOIN titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '9999-01-01'
JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
"""
