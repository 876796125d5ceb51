"""Payroll lookups, ranges and department pay statistics (salaried model)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.history import (
    CURRENT_ROSTER_CTE, EMPLOYEE_COLUMNS, current_roster, open_rows, roster_members,
)

E = list(EMPLOYEE_COLUMNS)


def payroll_salary_by_employee(t, emp_no: int = 10001, all_columns: bool = False) -> DataFrame:
    """One employee's current roster rows with the open salary's validity dates
    (``all_columns`` returns every employee column instead of the name)."""
    person = E if all_columns else ["emp_no", "first_name", "last_name"]
    return (current_roster(t).filter(F.col("emp_no") == F.lit(emp_no))
            .select(*person, "salary",
                    F.col("salary_from_date").alias("from_date"), F.col("salary_to_date").alias("to_date"),
                    "dept_name", "title"))


PAYROLL_SALARY_BY_EMPLOYEE_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, first_name, last_name, salary, salary_from_date AS from_date, salary_to_date AS to_date,
       dept_name, title
FROM cur WHERE emp_no = 10001
"""


def payroll_salary_by_range(t, lo: int = 50000, hi: int = 70000) -> DataFrame:
    """Current employees (titles play no part) with open salary in [lo, hi]."""
    return (current_roster(t, titles=False)
            .filter(F.col("salary").between(int(lo), int(hi)))
            .select(*E, "salary", "dept_name")
            .orderBy(F.desc("salary")))


PAYROLL_SALARY_BY_RANGE_SQL = """
SELECT e.*, s.salary, d.dept_name
FROM employees e
JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
JOIN dept_emp de ON de.emp_no = e.emp_no AND de.to_date = DATE '9999-01-01'
JOIN departments d ON d.dept_no = de.dept_no
WHERE s.salary BETWEEN 50000 AND 70000 ORDER BY s.salary DESC
"""


def payroll_list_by_salary(t) -> DataFrame:
    """Current roster by salary descending."""
    return (current_roster(t)
            .select("emp_no", "first_name", "last_name", "salary", "title", "dept_name")
            .orderBy(F.desc("salary")))


PAYROLL_LIST_BY_SALARY_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, first_name, last_name, salary, title, dept_name FROM cur ORDER BY salary DESC
"""


def payroll_highest_earners(t, limit: int | None = 100) -> DataFrame:
    """The highest-paid roster rows, ordered with a unique tie-break; a limit
    plans as a per-partition top-k merged once (TakeOrderedAndProject)."""
    ranked = (current_roster(t)
              .select(*E, "salary", "dept_name", "title")
              .orderBy(F.desc("salary"), "emp_no", "dept_name", "title"))
    return ranked if limit is None else ranked.limit(int(limit))


PAYROLL_HIGHEST_EARNERS_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date, salary, dept_name, title
FROM cur ORDER BY salary DESC, emp_no, dept_name, title LIMIT 100
"""


def payroll_salary_by_year(t, year: int = 1995) -> DataFrame:
    """Every salary row starting in ``year``.  The year test is a half-open
    date range, so it is pushed into the Parquet scan.  An employee who holds most
    of a year's rows (repeated raises) is split by the adaptive skew join."""
    start, stop = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = t.salaries.filter((F.col("from_date") >= F.lit(start)) & (F.col("from_date") < F.lit(stop)))
    return (rows.join(t.employees, "emp_no")
            .select("emp_no", "first_name", "last_name", "salary", "from_date", "to_date"))


PAYROLL_SALARY_BY_YEAR_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, s.salary, s.from_date, s.to_date
FROM salaries s JOIN employees e ON e.emp_no = s.emp_no WHERE year(s.from_date) = 1995
"""


def payroll_department_avg_salary(t) -> DataFrame:
    """Per department name: distinct current employees and open salary stats
    over the roster rows (titles play no part), from per-employee summaries."""
    return (roster_members(t, titles=False)
            .groupBy("dept_name")
            .agg(F.count(F.lit(1)).alias("emp_count"),
                 (F.sum("salary_sum") / F.sum("salary_count")).cast("double").alias("avg_salary"),
                 F.max("salary_max").alias("max_salary"), F.min("salary_min").alias("min_salary")))


PAYROLL_DEPARTMENT_AVG_SALARY_SQL = """
SELECT d.dept_name, count(DISTINCT e.emp_no) AS emp_count, avg(s.salary) AS avg_salary,
       max(s.salary) AS max_salary, min(s.salary) AS min_salary
FROM employees e
JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
JOIN dept_emp de ON de.emp_no = e.emp_no AND de.to_date = DATE '9999-01-01'
JOIN departments d ON d.dept_no = de.dept_no
GROUP BY d.dept_name
"""


def payroll_search_by_salary(t, lo: str = "70000", hi: str = "90000") -> DataFrame:
    """Open salary between two bounds given as text, compared as whole numbers."""
    return (current_roster(t, departments=False)
            .filter(F.col("salary").between(int(lo), int(hi)))
            .select("emp_no", "first_name", "last_name", "salary", "title"))


PAYROLL_SEARCH_BY_SALARY_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, s.salary, t.title
FROM employees e
JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
JOIN titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '9999-01-01'
WHERE s.salary BETWEEN CAST('70000' AS BIGINT) AND CAST('90000' AS BIGINT)
"""


def payroll_batch_lookup(t, emp_nos: Iterable[int] = range(10001, 10021)) -> DataFrame:
    """Employee columns and open salary for a set of employee numbers.  The
    literal set is pushed into both scans as an IN filter."""
    keys = sorted({int(k) for k in emp_nos})
    people = t.employees.filter(F.col("emp_no").isin(keys))
    pay = open_rows(t.salaries).filter(F.col("emp_no").isin(keys)).select("emp_no", "salary")
    return people.join(pay, "emp_no").select(*E, "salary")


PAYROLL_BATCH_LOOKUP_SQL = """
SELECT e.*, s.salary FROM employees e
JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
WHERE e.emp_no BETWEEN 10001 AND 10020
"""
