"""Reports on any period: one timeline per employee, labour cost by month and
a month's payslips.  All count days on which a value is in force, so raises
and moves within a month are charged by day and nobody is charged twice."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import OPEN_END, as_of_date, exact_ratio
from staffline.operators.in_force import periods, value_steps
from staffline.operators.relational import parts_for

#: Days that a yearly salary pays for, in leap years too.
DAYS_PAID_A_YEAR = 365


def employment_timeline(t) -> DataFrame:
    """One row per employee and longest period with the same department, title
    and salary.  An employee's periods never overlap."""
    parts = parts_for(t.dept_emp, t.titles, t.salaries)
    return periods(value_steps(t.dept_emp, "dept_no", parts), value_steps(t.titles, "title", parts),
                   value_steps(t.salaries, "salary", parts), parts=parts)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def labour_cost_by_month(t, as_of: str = "2026-03-09") -> DataFrame:
    """Per department and month before ``as_of``: employees, days on which they
    had both a department and a salary, and what these days cost.

    A period counts its employee only in months that the one before in the same
    department has not reached, so no row per employee and month is kept."""
    before = Window.partitionBy("emp_no", "dept_no").orderBy("from_date")
    parts = parts_for(t.dept_emp, t.salaries)
    staffed = (periods(value_steps(t.dept_emp, "dept_no", parts), value_steps(t.salaries, "salary", parts), parts=parts)
               .withColumn("to_date", F.least("to_date", as_of_date(as_of)))
               .filter("from_date < to_date AND dept_no IS NOT NULL AND salary IS NOT NULL")
               .withColumn("last", _month_number(F.date_sub("to_date", 1)))
               .withColumn("counted", F.coalesce(F.lag("last").over(before), F.lit(-1))))
    days = F.datediff(F.least("to_date", F.add_months("month", 1)), F.greatest("from_date", "month"))
    return (staffed.select("*", F.explode(F.sequence(_month_number(F.col("from_date")), F.col("last"))).alias("number"))
            .withColumn("month", F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)))
            .groupBy("dept_no", "month")
            .agg(F.count_if(F.col("number") > F.col("counted")).alias("employees"), F.sum(days).alias("staff_days"),
                 F.sum((F.col("salary") * days).cast("decimal(20,0)")).alias("pay"))
            .select("dept_no", "month", "employees", "staff_days",
                    exact_ratio("pay", F.lit(Decimal(DAYS_PAID_A_YEAR)), 2).alias("cost")))


def payslips(t, month: str = "2026-03") -> DataFrame:
    """One payslip per employee with a salary in force on any day of the month."""
    first = F.to_date(F.lit(f"{month}-01"))
    after = F.add_months(first, 1)
    in_month = t.salaries.filter((F.col("from_date") < after) & (F.coalesce("to_date", F.lit(OPEN_END)) > first))
    days = F.datediff(F.least("to_date", after), F.greatest("from_date", first))
    parts = parts_for(in_month)
    return (periods(value_steps(in_month, "salary", parts), parts=parts).filter((F.col("from_date") < after) & (F.col("to_date") > first))
            .groupBy("emp_no").agg(F.sum(days).cast("int").alias("days_paid"), F.sum(F.col("salary") * days).alias("pay"))
            .select("emp_no", first.alias("pay_month"), "days_paid",
                    exact_ratio("pay", F.lit(Decimal(DAYS_PAID_A_YEAR)), 2).cast("decimal(20,2)").alias("gross_pay")))


def _steps_cte(name: str, table: str, value: str) -> str:
    return f"""
{name} AS (SELECT d.emp_no, d.day, arg_max(h.{value}, struct_pack(f := h.from_date, v := h.{value})) AS {value}
  FROM days d LEFT JOIN {table} h ON h.emp_no = d.emp_no AND h.from_date <= d.day
   AND d.day < coalesce(h.to_date, DATE '9999-01-01') GROUP BY d.emp_no, d.day)"""


EMPLOYMENT_TIMELINE_SQL = """
WITH days AS (
  SELECT emp_no, unnest([from_date, coalesce(to_date, DATE '9999-01-01')]) AS day FROM dept_emp
  UNION SELECT emp_no, unnest([from_date, coalesce(to_date, DATE '9999-01-01')]) FROM titles
  UNION SELECT emp_no, unnest([from_date, coalesce(to_date, DATE '9999-01-01')]) FROM salaries),""" + ",".join(
    _steps_cte(*s) for s in (("d", "dept_emp", "dept_no"), ("i", "titles", "title"), ("s", "salaries", "salary"))) + """,
v AS (SELECT emp_no, day, dept_no, title, salary, struct_pack(dept_no, title, salary) AS now
      FROM d JOIN i USING (emp_no, day) JOIN s USING (emp_no, day)),
c AS (SELECT * FROM v WINDOW w AS (PARTITION BY emp_no ORDER BY day)
      QUALIFY row_number() OVER w = 1 OR now IS DISTINCT FROM lag(now) OVER w),
e AS (SELECT emp_no, day AS from_date, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS to_date, dept_no, title, salary FROM c)
SELECT * FROM e WHERE (dept_no IS NOT NULL OR title IS NOT NULL OR salary IS NOT NULL) AND from_date < DATE '9999-01-01'
"""

LABOUR_COST_BY_MONTH_SQL = """
WITH worked AS (
  SELECT emp_no, day, arg_max(dept_no, struct_pack(f := from_date, v := dept_no)) AS dept_no
  FROM (SELECT *, unnest(range(from_date, least(to_date, DATE '2026-03-09'), INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT * FROM dept_emp)) GROUP BY ALL),
paid AS (
  SELECT emp_no, day, arg_max(salary, struct_pack(f := from_date, v := salary)) AS salary
  FROM (SELECT *, unnest(range(from_date, least(to_date, DATE '2026-03-09'), INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT * FROM salaries)) GROUP BY ALL)
SELECT dept_no, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT emp_no) AS employees, count(*) AS staff_days,
       CAST(((sum(salary) * 200 + 365) // 730) AS DECIMAL(38,2)) / 100 AS cost
FROM worked JOIN paid USING (emp_no, day) GROUP BY 1, 2
"""

PAYSLIPS_SQL = """
WITH paid AS (
  SELECT emp_no, day, max(struct_pack(f := from_date, v := salary)).v AS salary
  FROM salaries JOIN (SELECT unnest(range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY)) AS day)
    ON from_date <= day AND day < to_date GROUP BY ALL)
SELECT emp_no, DATE '2026-03-01' AS pay_month, count(*) AS days_paid,
       CAST(((sum(salary) * 200 + 365) // 730) AS DECIMAL(38,2)) / 100 AS gross_pay
FROM paid GROUP BY emp_no
"""
