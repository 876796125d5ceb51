"""Workforce overviews: pay equity, management span and one register of all
staff across the salaried and the hourly model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions import as_of_date
from staffline.operators.history import open_rows
from staffline.operators.relational import broadcast_if_small
from staffline.plans import DEFAULT_AS_OF

ID = "business_entity_id"


def pay_equity_by_title(t) -> DataFrame:
    """Per current title and department: people, salary quartiles, and the gap
    between the mean pay of men and women in percent of the men's.

    Everyone counts once per title and department with their greatest open
    salary.  Quartiles interpolate linearly; their state grows with distinct
    salaries, not with people."""
    pay = open_rows(t.salaries).groupBy("emp_no").agg(F.max("salary").alias("salary"))
    titles = open_rows(t.titles).select("emp_no", "title").distinct()
    stints = open_rows(t.dept_emp).select("emp_no", "dept_no").distinct()
    people = t.employees.select("emp_no", "gender").join(pay, "emp_no").join(titles, "emp_no").join(stints, "emp_no")
    salary = F.col("salary").cast("double")
    quartile = lambda share: F.percentile(salary, F.lit(share))
    is_man, is_woman = F.col("gender") == "M", F.col("gender") == "F"
    gap = F.try_divide(100 * (F.col("mean_men") - F.col("mean_women")), "mean_men")
    return (people.join(broadcast_if_small(t.departments), "dept_no")
            .groupBy("title", "dept_no", "dept_name")
            .agg(F.count(F.lit(1)).alias("employees"), quartile(0.25).alias("q1_salary"),
                 quartile(0.5).alias("median_salary"), quartile(0.75).alias("q3_salary"),
                 F.count_if(is_man).alias("men"), F.count_if(is_woman).alias("women"),
                 F.avg(F.when(is_man, salary)).alias("mean_men"), F.avg(F.when(is_woman, salary)).alias("mean_women"))
            .withColumn("gap_percent", gap))


PAY_EQUITY_BY_TITLE_SQL = """
WITH people AS (
  SELECT DISTINCT e.emp_no, e.gender, t.title, d.dept_no, d.dept_name,
         (SELECT max(s.salary) FROM salaries s WHERE s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01') AS salary
  FROM employees e
  JOIN titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '9999-01-01'
  JOIN dept_emp de ON de.emp_no = e.emp_no AND de.to_date = DATE '9999-01-01'
  JOIN departments d ON d.dept_no = de.dept_no),
g AS (
  SELECT title, dept_no, dept_name, count(*) AS employees,
         quantile_cont(CAST(salary AS DOUBLE), 0.25) AS q1_salary, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS median_salary,
         quantile_cont(CAST(salary AS DOUBLE), 0.75) AS q3_salary,
         count(*) FILTER (WHERE gender = 'M') AS men, count(*) FILTER (WHERE gender = 'F') AS women,
         avg(salary) FILTER (WHERE gender = 'M') AS mean_men, avg(salary) FILTER (WHERE gender = 'F') AS mean_women
  FROM people WHERE salary IS NOT NULL GROUP BY ALL)
SELECT *, 100 * (mean_men - mean_women) / nullif(mean_men, 0) AS gap_percent FROM g
"""


def adjusted_pay_gap(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per department, the pay gap between women and men in percent: as it is, and
    at equal title and years of service.

    The second is the coefficient of a least-squares fit of log pay on title, service and
    gender.  Titles drop out when everything is measured from its mean within
    the title, so sums per title are enough and no task sees a department's people."""
    latest = lambda df, value: open_rows(df).groupBy("emp_no").agg(F.max(F.struct("from_date", value))[value].alias(value))
    pay, woman, service = F.ln("salary"), (F.col("gender") == "F").cast("double"), F.datediff(as_of_date(as_of), "hire_date") / 365
    people = (t.employees.filter(F.col("gender").isin("M", "F")).join(latest(t.dept_emp, "dept_no"), "emp_no")
              .join(latest(t.titles, "title"), "emp_no").join(latest(t.salaries, "salary"), "emp_no").filter("salary > 0")
              .select("dept_no", F.lower(F.trim("title")).alias("title"), pay.alias("pay"), woman.alias("woman"), service.alias("service")))
    n = F.count(F.lit(1))
    within = lambda a, b: F.covar_pop(a, b) * n
    titles = people.groupBy("dept_no", "title").agg(
        n.alias("people"), F.sum("woman").alias("women"), F.sum(F.col("pay") * F.col("woman")).alias("pay_women"), F.sum("pay").alias("pay"),
        within("woman", "woman").alias("ww"), within("service", "service").alias("ss"), within("woman", "service").alias("ws"),
        within("woman", "pay").alias("wp"), within("service", "pay").alias("sp"))
    total = titles.groupBy("dept_no").agg(*(F.sum(c).alias(c) for c in titles.columns[2:]))
    ww, ss, ws, wp, sp = map(F.col, ("ww", "ss", "ws", "wp", "sp"))
    men, free = F.col("people") - F.col("women"), ww * ss - ws * ws
    # Gender and service that vary together only differ by rounding from a fit without an answer.
    effect = F.when(ss == 0, F.try_divide(wp, ww)).when(free > 1e-10 * ww * ss, (wp * ss - sp * ws) / free)
    raw = F.try_divide("pay_women", "women") - F.try_divide(F.col("pay") - F.col("pay_women"), men)
    return total.select("dept_no", men.cast("long").alias("men"), F.col("women").cast("long").alias("women"),
                        (100 * (1 - F.exp(raw))).alias("raw_gap"), (100 * (1 - F.exp(effect))).alias("adjusted_gap"))


ADJUSTED_PAY_GAP_SQL = """
WITH d AS (SELECT emp_no, max(struct_pack(f := from_date, v := dept_no)).v AS dept_no FROM dept_emp WHERE to_date = DATE '9999-01-01' GROUP BY 1),
t AS (SELECT emp_no, max(struct_pack(f := from_date, v := title)).v AS title FROM titles WHERE to_date = DATE '9999-01-01' GROUP BY 1),
s AS (SELECT emp_no, max(struct_pack(f := from_date, v := salary)).v AS salary FROM salaries WHERE to_date = DATE '9999-01-01' GROUP BY 1),
p AS (SELECT dept_no, lower(trim(title)) AS title, gender, ln(salary) AS y, CAST(gender = 'F' AS INT) AS g, (DATE '2026-03-09' - hire_date) / 365 AS x
      FROM employees JOIN d USING (emp_no) JOIN t USING (emp_no) JOIN (FROM s WHERE salary > 0) USING (emp_no) WHERE gender IN ('M', 'F')),
c AS (SELECT *, y - avg(y) OVER w AS cy, g - avg(g) OVER w AS cg, x - avg(x) OVER w AS cx FROM p WINDOW w AS (PARTITION BY dept_no, title)),
b AS (SELECT dept_no, CASE WHEN sum(cx * cx) > 1e-12 THEN sum(cg * cx) / sum(cx * cx) ELSE 0 END AS slope FROM c GROUP BY 1),
e AS (SELECT c.*, cg - slope * cx AS rest FROM c JOIN b USING (dept_no))
SELECT dept_no, count(*) FILTER (WHERE g = 0), count(*) FILTER (WHERE g = 1),
       100 * (1 - exp(avg(y) FILTER (WHERE g = 1) - avg(y) FILTER (WHERE g = 0))),
       CASE WHEN sum(rest * rest) > 1e-10 * sum(cg * cg) THEN 100 * (1 - exp(sum(rest * cy) / sum(rest * rest))) END
FROM e GROUP BY dept_no
"""


def manager_span(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every department with its managers on a date and the members they
    oversee together.  Rows are valid from their start up to, not including,
    their end."""
    day = as_of_date(as_of)
    valid = (F.col("from_date") <= day) & (day < F.col("to_date"))
    managers = t.dept_manager.filter(valid).groupBy("dept_no").agg(
        F.sort_array(F.collect_set("emp_no")).alias("manager_emp_nos"))
    members = (t.dept_emp.filter(valid).groupBy("dept_no").agg(F.count_distinct("emp_no").alias("members")))
    return (t.departments.join(managers, "dept_no", "left").join(members, "dept_no", "left")
            .withColumn("manager_emp_nos", F.coalesce("manager_emp_nos", F.array().cast("array<bigint>")))
            .withColumn("managers", F.size("manager_emp_nos").cast("long"))
            .withColumn("members", F.coalesce("members", F.lit(0).cast("long")))
            .select("dept_no", "dept_name", "managers", "manager_emp_nos", "members",
                    F.try_divide("members", "managers").alias("members_per_manager")))


MANAGER_SPAN_SQL = """
WITH m AS (SELECT dept_no, list(DISTINCT emp_no ORDER BY emp_no) AS emp_nos FROM dept_manager
           WHERE from_date <= DATE '2026-03-09' AND to_date > DATE '2026-03-09' GROUP BY dept_no),
e AS (SELECT dept_no, count(DISTINCT emp_no) AS n FROM dept_emp
      WHERE from_date <= DATE '2026-03-09' AND to_date > DATE '2026-03-09' GROUP BY dept_no)
SELECT d.dept_no, d.dept_name, coalesce(len(m.emp_nos), 0) AS managers, coalesce(m.emp_nos, []) AS manager_emp_nos,
       coalesce(e.n, 0) AS members, e.n / nullif(len(m.emp_nos), 0)::DOUBLE AS members_per_manager
FROM departments d LEFT JOIN m ON m.dept_no = d.dept_no LEFT JOIN e ON e.dept_no = d.dept_no
"""


def _latest(rows: DataFrame, key: str, order: str, value: str, alias: str) -> DataFrame:
    """(key, alias): the value of each key's row with the greatest (order, value)."""
    return rows.groupBy(key).agg(F.max(F.struct(order, value))[value].alias(alias))


def combined_workforce(t, h, hours: int = 2080) -> DataFrame:
    """All staff of both models in one layout, with current title, department
    and yearly pay (an hourly rate counts ``hours`` times).

    The newest open row of each history decides; what is missing is null, and
    nobody drops out.  Equal numbers in the two models are different people."""
    pay = lambda value: value.cast("decimal(24,4)").alias("annual_pay")

    def register(source: str, people: DataFrame, key: str, title: Column, department: Column, annual: Column) -> DataFrame:
        return people.select(F.lit(source).alias("source"), F.col(key).alias("person_id"), "first_name", "last_name",
                             "hire_date", title.alias("title"), department.alias("department"), pay(annual))

    salaried = (t.employees.select("emp_no", "first_name", "last_name", "hire_date").distinct()
                .join(_latest(open_rows(t.titles), "emp_no", "from_date", "title", "title"), "emp_no", "left")
                .join(_latest(open_rows(t.salaries), "emp_no", "from_date", "salary", "salary"), "emp_no", "left")
                .join(_latest(open_rows(t.dept_emp), "emp_no", "from_date", "dept_no", "dept_no"), "emp_no", "left")
                .join(broadcast_if_small(t.departments), "dept_no", "left"))
    stints = open_rows(h.department_history, "end_date", None)
    hourly = (h.employee.select(ID, "job_title", "hire_date").distinct()
              .join(h.person.select(ID, "first_name", "last_name").distinct(), ID, "left")
              .join(_latest(stints, ID, "start_date", "department_id", "department_id"), ID, "left")
              .join(_latest(h.pay_history, ID, "rate_change_date", "rate", "rate"), ID, "left")
              .join(broadcast_if_small(h.department), "department_id", "left"))
    return register("salaried", salaried, "emp_no", F.col("title"), F.col("dept_name"), F.col("salary")).unionByName(
        register("hourly", hourly, ID, F.col("job_title"), F.col("name"), F.col("rate") * F.lit(hours)))


COMBINED_WORKFORCE_SQL = """
WITH t AS (SELECT emp_no, arg_max(title, (from_date, title)) AS title FROM titles
           WHERE to_date = DATE '9999-01-01' GROUP BY emp_no),
s AS (SELECT emp_no, arg_max(salary, (from_date, salary)) AS salary FROM salaries
      WHERE to_date = DATE '9999-01-01' GROUP BY emp_no),
de AS (SELECT emp_no, arg_max(dept_no, (from_date, dept_no)) AS dept_no FROM dept_emp
       WHERE to_date = DATE '9999-01-01' GROUP BY emp_no),
dh AS (SELECT business_entity_id AS id, arg_max(department_id, (start_date, department_id)) AS department_id
       FROM department_history WHERE end_date IS NULL GROUP BY id),
ph AS (SELECT business_entity_id AS id, arg_max(rate, (rate_change_date, rate)) AS rate FROM pay_history GROUP BY id)
SELECT DISTINCT 'salaried' AS source, e.emp_no AS person_id, e.first_name, e.last_name, e.hire_date, t.title,
       d.dept_name AS department, CAST(s.salary AS DECIMAL(24,4)) AS annual_pay
FROM employees e LEFT JOIN t ON t.emp_no = e.emp_no LEFT JOIN s ON s.emp_no = e.emp_no
LEFT JOIN de ON de.emp_no = e.emp_no LEFT JOIN departments d ON d.dept_no = de.dept_no
UNION ALL
SELECT DISTINCT 'hourly', e.business_entity_id, p.first_name, p.last_name, e.hire_date, e.job_title, d.name,
       CAST(ph.rate * 2080 AS DECIMAL(24,4))
FROM employee e LEFT JOIN person p ON p.business_entity_id = e.business_entity_id
LEFT JOIN dh ON dh.id = e.business_entity_id LEFT JOIN department d ON d.department_id = dh.department_id
LEFT JOIN ph ON ph.id = e.business_entity_id
"""
