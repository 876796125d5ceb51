"""Administration and audit: searches, department details, employee histories,
salary and transfer audits, and the roster export (salaried model)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import OPEN_END, as_of_date, contains_ci, is_open
from staffline.operators.history import (
    CURRENT_ROSTER_CTE, EMPLOYEE_COLUMNS, consecutive_moves, current_roster, open_rows, selected_keys,
)
from staffline.operators.relational import broadcast_if_small, one_row_per_element
from staffline.plans import DEFAULT_AS_OF
from staffline.plans.performance import (
    DEPARTMENT_MEAN_OVER_MEMBERS_CTE, department_mean_over_members, title_rows_held,
)

E = list(EMPLOYEE_COLUMNS)


def admin_employee_search(t, first: str = "ar", last: str = "son", salary_over: int = 60000,
                          hired_after_year: int = 1990) -> DataFrame:
    """Distinct roster rows matching a name fragment, above a salary and hired
    after a year, with title rows held and the all-time top salary."""
    people = t.employees.filter((contains_ci("first_name", first) | contains_ci("last_name", last))
                                & (F.col("hire_date") >= F.lit(dt.date(hired_after_year + 1, 1, 1))))
    narrow = selected_keys(people)
    top = narrow(t.salaries).groupBy("emp_no").agg(F.max("salary").alias("highest_salary"))
    return (current_roster(t, people=people, narrow=narrow).filter(F.col("salary") > F.lit(salary_over))
            .join(title_rows_held(t, narrow), "emp_no", "left")
            .join(top, "emp_no", "left")
            .select("emp_no", "first_name", "last_name", "hire_date", "title", "salary", "dept_name",
                    F.coalesce("role_changes", F.lit(0)).cast("long").alias("role_changes"),
                    "highest_salary")
            .distinct())


ADMIN_EMPLOYEE_SEARCH_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT DISTINCT c.emp_no, c.first_name, c.last_name, c.hire_date, c.title, c.salary, c.dept_name,
       (SELECT count(*) FROM titles t WHERE t.emp_no = c.emp_no) AS role_changes,
       (SELECT max(s.salary) FROM salaries s WHERE s.emp_no = c.emp_no) AS highest_salary
FROM cur c
WHERE (contains(lower(c.first_name), lower('ar')) OR contains(lower(c.last_name), lower('son')))
  AND c.salary > 60000 AND year(c.hire_date) > 1990
"""


def admin_department_details(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every department: current staff, managers ever and the first one's start,
    distinct current titles, mean current salary and closed stints.

    Each history is summarised per employee first and the summaries meet in
    one per-department aggregate (no stint x title x salary fan-out);
    departments without stints or managers give 0 and null."""
    stints = t.dept_emp.groupBy("emp_no", "dept_no").agg(
        F.count_if(is_open()).alias("_open"), F.count_if(F.col("to_date") < as_of_date(as_of)).alias("_past"))
    pay = (open_rows(t.salaries).groupBy("emp_no")
           .agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_paid")))
    held = (open_rows(t.titles).groupBy("emp_no")
            .agg(F.count(F.lit(1)).alias("_held"), F.collect_set("title").alias("_titles")))
    members = stints.join(pay, "emp_no", "left").join(held, "emp_no", "left")
    current = F.col("_open") > 0
    weight = F.when(F.col("first") & current, F.col("_open") * F.coalesce("_held", F.lit(1)))
    staff = (one_row_per_element(members, "_titles", "title").groupBy("dept_no")
             .agg(F.count_if(F.col("first") & current).alias("current_employees"),
                  F.count_distinct(F.when(current, F.col("title"))).alias("unique_titles"),
                  F.try_divide(F.sum(weight * F.col("_sum")).cast("double"),
                               F.sum(weight * F.col("_paid")).cast("double")).alias("avg_salary"),
                  F.sum(F.when(F.col("first"), F.col("_past"))).alias("past_employees")))
    managers = (t.dept_manager.groupBy("dept_no")
                .agg(F.count_distinct("emp_no").alias("total_managers"),
                     F.min("from_date").alias("first_manager_date")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (t.departments.join(staff, "dept_no", "left").join(managers, "dept_no", "left")
            .select("dept_no", "dept_name", count("current_employees"), count("total_managers"),
                    "first_manager_date", count("unique_titles"), "avg_salary", count("past_employees")))


ADMIN_DEPARTMENT_DETAILS_SQL = """
SELECT d.dept_no, d.dept_name,
  (SELECT count(DISTINCT de.emp_no) FROM dept_emp de
    WHERE de.dept_no = d.dept_no AND de.to_date = DATE '9999-01-01') AS current_employees,
  (SELECT count(DISTINCT m.emp_no) FROM dept_manager m WHERE m.dept_no = d.dept_no) AS total_managers,
  (SELECT min(m.from_date) FROM dept_manager m WHERE m.dept_no = d.dept_no) AS first_manager_date,
  (SELECT count(DISTINCT t.title) FROM titles t JOIN dept_emp de ON de.emp_no = t.emp_no
    WHERE de.dept_no = d.dept_no AND de.to_date = DATE '9999-01-01' AND t.to_date = DATE '9999-01-01') AS unique_titles,
  (SELECT avg(s.salary) FROM dept_emp de
     LEFT JOIN titles t ON t.emp_no = de.emp_no AND t.to_date = DATE '9999-01-01'
     JOIN salaries s ON s.emp_no = de.emp_no AND s.to_date = DATE '9999-01-01'
    WHERE de.dept_no = d.dept_no AND de.to_date = DATE '9999-01-01') AS avg_salary,
  (SELECT count(*) FROM dept_emp de WHERE de.dept_no = d.dept_no AND de.to_date < DATE '2026-03-09') AS past_employees
FROM departments d
"""


def _stint_text() -> F.Column:
    until = F.when(F.col("to_date") == F.lit(OPEN_END), F.lit("present")) \
        .otherwise(F.date_format("to_date", "yyyy-MM-dd"))
    return F.concat(F.col("dept_name"), F.lit(": "), F.date_format("from_date", "yyyy-MM-dd"),
                    F.lit(" to "), until)


def employee_histories(t, distinct: bool, emp_no: int | None = None) -> DataFrame:
    """``emp_no, title_history, department_history`` as arrays ordered by
    from_date then value; ``distinct`` keeps only first occurrences, ``emp_no``
    reads one employee's rows only.

    Equal entries are counted per (employee, date, value) with a map-side
    combined aggregate before anything is gathered, so an employee's list is
    built from its distinct entries (expanded back to repeats only in the
    output when repeats are kept)."""
    def ordered(df: DataFrame, value: F.Column, alias: str) -> DataFrame:
        df = df if emp_no is None else df.filter(F.col("emp_no") == F.lit(emp_no))
        entries = df.groupBy("emp_no", "from_date", value.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        if distinct:
            entries = entries.groupBy("emp_no", "v").agg(F.min("from_date").alias("from_date"))
            items = F.array_sort(F.collect_list(F.struct("from_date", "v")))
            return entries.groupBy("emp_no").agg(F.transform(items, lambda x: x["v"]).alias(alias))
        items = F.array_sort(F.collect_list(F.struct("from_date", "v", "n")))
        values = F.flatten(F.transform(items, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
        return entries.groupBy("emp_no").agg(values.alias(alias))
    titles = ordered(t.titles.filter(F.col("title").isNotNull()), F.col("title"), "title_history")
    stints = ordered(t.dept_emp.join(broadcast_if_small(t.departments), "dept_no"), _stint_text(),
                     "department_history")
    return titles.join(stints, "emp_no", "full")


def _history_roster(t, emp_no: int | None, distinct: bool) -> DataFrame:
    roster = current_roster(t)
    hist = employee_histories(t, distinct, emp_no)
    if emp_no is not None:
        roster = roster.filter(F.col("emp_no") == F.lit(emp_no))
    return (roster.join(hist, "emp_no", "left")
            .select("emp_no", "first_name", "last_name", "hire_date",
                    F.col("title").alias("current_title"), F.col("salary").alias("current_salary"),
                    F.col("dept_name").alias("current_department"),
                    F.coalesce("title_history", F.array().cast("array<string>")).alias("title_history"),
                    F.coalesce("department_history", F.array().cast("array<string>")).alias("department_history")))


def admin_employee_history(t, emp_no: int | None = None) -> DataFrame:
    """Roster rows with the whole title history (``, ``-joined, repeats kept) and
    department history (``; ``-joined) as ordered text."""
    df = _history_roster(t, emp_no, distinct=False)
    return df.withColumns({"title_history": F.array_join("title_history", ", "),
                           "department_history": F.array_join("department_history", "; ")})


_HISTORY_SQL = """
th AS (SELECT emp_no, string_agg(title, ', ' ORDER BY from_date, title) AS h,
              list(title ORDER BY from_date, title) AS a
       FROM titles WHERE title IS NOT NULL GROUP BY emp_no),
dh AS (SELECT emp_no, string_agg(x, '; ' ORDER BY from_date, x) AS h, list(x ORDER BY from_date, x) AS a
       FROM (SELECT de.emp_no, de.from_date,
                    d.dept_name || ': ' || strftime(de.from_date, '%Y-%m-%d') || ' to ' ||
                    CASE WHEN de.to_date = DATE '9999-01-01' THEN 'present'
                         ELSE strftime(de.to_date, '%Y-%m-%d') END AS x
             FROM dept_emp de JOIN departments d ON d.dept_no = de.dept_no) GROUP BY emp_no)"""

ADMIN_EMPLOYEE_HISTORY_SQL = "WITH" + CURRENT_ROSTER_CTE + "," + _HISTORY_SQL + """
SELECT c.emp_no, c.first_name, c.last_name, c.hire_date, c.title AS current_title, c.salary AS current_salary,
       c.dept_name AS current_department, coalesce(th.h, '') AS title_history, coalesce(dh.h, '') AS department_history
FROM cur c LEFT JOIN th ON th.emp_no = c.emp_no LEFT JOIN dh ON dh.emp_no = c.emp_no
"""


def admin_employee_history_arrays(t, emp_no: int | None = None) -> DataFrame:
    """As ``admin_employee_history`` with both histories as arrays keeping the
    first occurrence of each element (a returner lists a title once)."""
    return _history_roster(t, emp_no, distinct=True)


ADMIN_EMPLOYEE_HISTORY_ARRAYS_SQL = "WITH" + CURRENT_ROSTER_CTE + "," + _HISTORY_SQL + """
SELECT c.emp_no, c.first_name, c.last_name, c.hire_date, c.title AS current_title, c.salary AS current_salary,
       c.dept_name AS current_department,
       list_filter(coalesce(th.a, []), lambda x, i: list_position(coalesce(th.a, []), x) = i) AS title_history,
       list_filter(coalesce(dh.a, []), lambda x, i: list_position(coalesce(dh.a, []), x) = i) AS department_history
FROM cur c LEFT JOIN th ON th.emp_no = c.emp_no LEFT JOIN dh ON dh.emp_no = c.emp_no
"""


def admin_salary_audit(t) -> DataFrame:
    """Roster rows with the current salary's start, the previous salary (closed
    row with the latest end, greatest among ties) and the department mean over
    past and present members."""
    closed = t.salaries.filter(F.col("to_date").isNotNull() & (F.col("to_date") != F.lit(OPEN_END)))
    previous = (closed.groupBy("emp_no")
                .agg(F.max(F.struct("to_date", "salary"))["salary"].alias("previous_salary")))
    return (current_roster(t)
            .join(previous, "emp_no", "left")
            .join(broadcast_if_small(department_mean_over_members(t), materialize=True), "dept_no", "left")
            .select("emp_no", "first_name", "last_name", F.col("salary").alias("current_salary"),
                    F.col("salary_from_date").alias("current_salary_date"), "previous_salary",
                    "dept_name", "title", "dept_avg_salary"))


ADMIN_SALARY_AUDIT_SQL = "WITH" + CURRENT_ROSTER_CTE + "," + DEPARTMENT_MEAN_OVER_MEMBERS_CTE + """
SELECT c.emp_no, c.first_name, c.last_name, c.salary AS current_salary, c.salary_from_date AS current_salary_date,
       (SELECT max(s.salary) FROM salaries s WHERE s.emp_no = c.emp_no AND s.to_date = (
          SELECT max(s2.to_date) FROM salaries s2 WHERE s2.emp_no = c.emp_no
            AND s2.to_date IS NOT NULL AND s2.to_date <> DATE '9999-01-01')) AS previous_salary,
       c.dept_name, c.title, dm.dept_avg_salary
FROM cur c LEFT JOIN dm ON dm.dept_no = c.dept_no
"""


def admin_transfer_audit(t, min_count: int = 2) -> DataFrame:
    """Moves between consecutive stints per (from, to) department name, with the
    mean days between the two starts; groups seen at least ``min_count`` times."""
    moves = consecutive_moves(t.dept_emp, "emp_no", "from_date", "dept_no")
    departments = broadcast_if_small(t.departments)
    names_a = departments.select(F.col("dept_no").alias("from_group"), F.col("dept_name").alias("from_department"))
    names_b = departments.select(F.col("dept_no").alias("to_group"), F.col("dept_name").alias("to_department"))
    days = F.datediff("to_order", "from_order")
    return (moves.join(names_a, "from_group").join(names_b, "to_group")
            .groupBy("from_department", "to_department")
            .agg(F.sum("moves").alias("transfer_count"),
                 (F.sum(F.col("moves") * days) / F.sum("moves")).cast("double").alias("avg_days_between_transfers"))
            .filter(F.col("transfer_count") >= min_count)
            .orderBy(F.desc("transfer_count")))


ADMIN_TRANSFER_AUDIT_SQL = """
WITH pairs AS (
  SELECT a.dept_no AS da, b.dept_no AS db, b.from_date - a.from_date AS days
  FROM dept_emp a JOIN dept_emp b ON a.emp_no = b.emp_no AND b.from_date > a.from_date
  WHERE NOT EXISTS (SELECT 1 FROM dept_emp c WHERE c.emp_no = a.emp_no
                      AND c.from_date > a.from_date AND c.from_date < b.from_date))
SELECT d1.dept_name AS from_department, d2.dept_name AS to_department, count(*) AS transfer_count,
       avg(days) AS avg_days_between_transfers
FROM pairs JOIN departments d1 ON d1.dept_no = da JOIN departments d2 ON d2.dept_no = db
GROUP BY 1, 2 HAVING count(*) >= 2 ORDER BY transfer_count DESC
"""


def admin_data_export(t, page_size: int = 1000, pages: int | None = None) -> DataFrame:
    """The roster with salary, title and department, ordered by employee number
    (then department, title, salary); ``pages`` keeps the first pages only."""
    rows = (current_roster(t).select(*E, "salary", "title", "dept_name")
            .orderBy("emp_no", "dept_name", "title", "salary"))
    return rows if pages is None else rows.limit(int(pages) * int(page_size))


ADMIN_DATA_EXPORT_SQL = "WITH" + CURRENT_ROSTER_CTE + """
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date, salary, title, dept_name
FROM cur ORDER BY emp_no, dept_name, title, salary
"""
