"""Point-in-time and change-over-time views of the salaried histories.

These read the histories as timelines rather than only their open rows: the
roster valid on any past day, monthly joiners, leavers and headcount per
department, and every salary change with the amount it replaced.  A null end
date counts as unbounded here (the row never closed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import OPEN_END, exact_ratio
from staffline.operators.relational import broadcast_if_small


def valid_on(day: dt.date, start: str = "from_date", end: str = "to_date") -> Column:
    """Rows whose [start, end) contains ``day``; both bounds reach the scan."""
    return (F.col(start) <= F.lit(day)) & (F.col(end).isNull() | (F.col(end) > F.lit(day)))


def roster_as_of(t, on: str = "2000-01-01") -> DataFrame:
    """The roster valid on ``on``: every combination of the title, salary and
    stint rows in force that day, with the stint's department."""
    day = dt.date.fromisoformat(on)
    salaries = t.salaries.filter(valid_on(day)).select("emp_no", "salary")
    titles = t.titles.filter(valid_on(day)).select("emp_no", "title")
    stints = t.dept_emp.filter(valid_on(day)).select("emp_no", "dept_no")
    return (t.employees.join(salaries, "emp_no").join(titles, "emp_no").join(stints, "emp_no")
            .join(broadcast_if_small(t.departments), "dept_no")
            .select("emp_no", "first_name", "last_name", "hire_date", "dept_no", "dept_name", "title", "salary",
                    F.lit(day).alias("as_of")))


ROSTER_AS_OF_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, e.hire_date, de.dept_no, d.dept_name, t.title, s.salary,
       DATE '2000-01-01' AS as_of
FROM employees e
JOIN salaries s ON s.emp_no = e.emp_no AND s.from_date <= DATE '2000-01-01'
     AND (s.to_date IS NULL OR s.to_date > DATE '2000-01-01')
JOIN titles t ON t.emp_no = e.emp_no AND t.from_date <= DATE '2000-01-01'
     AND (t.to_date IS NULL OR t.to_date > DATE '2000-01-01')
JOIN dept_emp de ON de.emp_no = e.emp_no AND de.from_date <= DATE '2000-01-01'
     AND (de.to_date IS NULL OR de.to_date > DATE '2000-01-01')
JOIN departments d ON d.dept_no = de.dept_no
"""


def department_turnover(t) -> DataFrame:
    """Per department and month with any stint starting or ending: stints
    started (joiners), stints ended (leavers) and stints in force on the
    month's last day (headcount), repeats counted.

    Each stint is two events, +1 in its start month and -1 in its end month
    (open and null-ended stints never end); events are summed per
    (department, month) first and the headcount is a running sum over those
    monthly rows, so no stint is compared with any month it does not touch."""
    ends = F.col("to_date").isNotNull() & (F.col("to_date") != F.lit(OPEN_END))
    events = F.explode(F.array(
        F.struct(F.trunc("from_date", "month").alias("month"), F.lit(1).alias("joined"), F.lit(0).alias("left")),
        F.struct(F.when(ends, F.trunc("to_date", "month")).alias("month"), F.lit(0).alias("joined"),
                 F.lit(1).alias("left"))))
    monthly = (t.dept_emp.select("dept_no", events.alias("ev")).filter(F.col("ev.month").isNotNull())
               .groupBy("dept_no", F.col("ev.month").alias("month"))
               .agg(F.sum("ev.joined").cast("long").alias("joiners"), F.sum("ev.left").cast("long").alias("leavers")))
    upto = Window.partitionBy("dept_no").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.withColumn("headcount", (F.sum("joiners").over(upto) - F.sum("leavers").over(upto)).cast("long"))
            .join(broadcast_if_small(t.departments), "dept_no")
            .select("dept_name", "month", "joiners", "leavers", "headcount")
            .orderBy("dept_name", "month"))


DEPARTMENT_TURNOVER_SQL = """
WITH ev AS (
  SELECT dept_no, date_trunc('month', from_date) AS month, 1 AS joined, 0 AS left_ FROM dept_emp
  UNION ALL
  SELECT dept_no, date_trunc('month', to_date), 0, 1 FROM dept_emp
  WHERE to_date IS NOT NULL AND to_date <> DATE '9999-01-01'),
m AS (SELECT dept_no, CAST(month AS DATE) AS month, sum(joined) AS joiners, sum(left_) AS leavers
      FROM ev GROUP BY 1, 2)
SELECT d.dept_name, m.month, m.joiners, m.leavers,
       (SELECT count(*) FROM dept_emp s WHERE s.dept_no = m.dept_no
          AND s.from_date <= last_day(m.month)
          AND (s.to_date IS NULL OR s.to_date > last_day(m.month))) AS headcount
FROM m JOIN departments d ON d.dept_no = m.dept_no
ORDER BY 1, 2
"""


def salary_change_log(t) -> DataFrame:
    """Every day an employee's salary changed: the new salary (greatest row
    starting that day), the one it replaced (greatest on the latest earlier
    day), the difference and the change in percent (2 places, null without a
    previous non-zero salary).  Rows are reduced to one per (employee, day)
    before the window, so an employee with very many rows stays cheap."""
    daily = t.salaries.groupBy("emp_no", "from_date").agg(F.max("salary").alias("new_salary"))
    earlier = Window.partitionBy("emp_no").orderBy("from_date")
    return (daily.withColumn("previous_salary", F.lag("new_salary").over(earlier))
            .select("emp_no", F.col("from_date").alias("change_date"), "previous_salary", "new_salary",
                    (F.col("new_salary") - F.col("previous_salary")).alias("change_amount"),
                    exact_ratio((F.col("new_salary") - F.col("previous_salary")) * 100, "previous_salary", 2)
                    .cast("decimal(38,2)").alias("change_pct")))


SALARY_CHANGE_LOG_SQL = """
WITH d AS (SELECT emp_no, from_date, max(salary) AS new_salary FROM salaries GROUP BY 1, 2)
SELECT emp_no, from_date AS change_date, previous_salary, new_salary, new_salary - previous_salary AS change_amount,
       CAST(round(CAST(new_salary - previous_salary AS DECIMAL(38,6)) * 100 / nullif(previous_salary, 0), 2)
            AS DECIMAL(38,2)) AS change_pct
FROM (SELECT d.*, (SELECT d2.new_salary FROM d d2 WHERE d2.emp_no = d.emp_no AND d2.from_date < d.from_date
                   ORDER BY d2.from_date DESC LIMIT 1) AS previous_salary FROM d)
"""


def rate_change_log(h) -> DataFrame:
    """Every day an hourly employee's rate changed: the newest rate that day
    (greatest among same-day rows), the rate it replaced (greatest on the
    latest earlier change day), and the change in percent (2 places, null
    without a previous non-zero rate).  Rows are reduced to one per
    (employee, day) before the window."""
    daily = (h.pay_history.groupBy("business_entity_id", F.to_date("rate_change_date").alias("change_date"))
             .agg(F.max("rate").alias("new_rate")))
    earlier = Window.partitionBy("business_entity_id").orderBy("change_date")
    change = F.col("new_rate") - F.col("previous_rate")
    return (daily.withColumn("previous_rate", F.lag("new_rate").over(earlier))
            .select("business_entity_id", "change_date", "previous_rate", "new_rate",
                    change.alias("change_amount"),
                    exact_ratio(change * F.lit(1000000), F.col("previous_rate") * F.lit(10000), 2)
                    .cast("decimal(38,2)").alias("change_pct")))


RATE_CHANGE_LOG_SQL = """
WITH d AS (SELECT business_entity_id, CAST(rate_change_date AS DATE) AS change_date, max(rate) AS new_rate
           FROM pay_history GROUP BY 1, 2)
SELECT business_entity_id, change_date, previous_rate, new_rate, new_rate - previous_rate AS change_amount,
       CAST(round((new_rate - previous_rate) * 100 / nullif(previous_rate, 0), 2) AS DECIMAL(38,2)) AS change_pct
FROM (SELECT d.*, (SELECT d2.new_rate FROM d d2 WHERE d2.business_entity_id = d.business_entity_id
                   AND d2.change_date < d.change_date ORDER BY d2.change_date DESC LIMIT 1) AS previous_rate FROM d)
"""
