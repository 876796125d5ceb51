"""Personnel work: the directory of all staff, audit samples and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import as_of_date, completed_years, is_open
from staffline.operators.ranked import RankedTable, write_ranked
from staffline.operators.relational import broadcast_if_small
from staffline.plans import DEFAULT_AS_OF


def staff_directory(t, h) -> RankedTable:
    """All staff of both employee systems in alphabetical order, stored so that any page can be opened directly.

    Names are kept as they are and compared in lower case without blanks at
    their ends; missing ones sort as empty.  People of equal name follow each
    other by system and number."""
    hourly = h.employee.select("business_entity_id").join(h.person, "business_entity_id", "left")
    entries = (t.employees.select(F.lit("salaried").alias("source"), F.col("emp_no").alias("person_id"), "last_name", "first_name")
               .unionByName(hourly.select(F.lit("hourly").alias("source"), F.col("business_entity_id").alias("person_id"), "last_name", "first_name")))
    name = lambda c: F.lower(F.trim(F.coalesce(c, F.lit(""))))
    return write_ranked(entries, [name("last_name"), name("first_name"), F.col("source"), F.col("person_id")], "staff-directory")


STAFF_DIRECTORY_SQL = """
WITH e AS (
  SELECT 'salaried' AS source, emp_no AS person_id, last_name, first_name FROM employees
  UNION ALL
  SELECT 'hourly', s.business_entity_id, p.last_name, p.first_name
  FROM employee s LEFT JOIN person p ON p.business_entity_id = s.business_entity_id),
r AS (SELECT *, row_number() OVER (ORDER BY lower(trim(coalesce(last_name, ''))), lower(trim(coalesce(first_name, ''))),
                                   source, person_id) AS position FROM e)
SELECT *, CAST(ceil(position / 20) AS BIGINT) AS page FROM r
"""


def payroll_audit_sample(t, size: int = 25, seed: int = 0) -> DataFrame:
    """``size`` current members of every department, drawn at random, with their greatest open salary.

    Who is drawn depends on the seed and the employee number alone, so a
    sample can be drawn again however the tables are ordered or divided.  Every task
    keeps its ``size`` first members of a department before they meet."""
    members = t.dept_emp.filter(is_open()).select("dept_no", "emp_no").distinct()
    chance = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("emp_no").cast("string"))), 1, 8)
    place = F.row_number().over(Window.partitionBy("dept_no").orderBy(chance, "emp_no"))
    drawn = members.withColumn("draw", place).filter(F.col("draw") <= size)
    pay = (t.salaries.filter(is_open()).join(broadcast_if_small(drawn.select("emp_no").distinct(), materialize=True), "emp_no", "left_semi")
           .groupBy("emp_no").agg(F.max("salary").alias("salary")))
    return drawn.join(pay, "emp_no", "left").select("dept_no", "draw", "emp_no", "salary")


PAYROLL_AUDIT_SAMPLE_SQL = """
WITH m AS (SELECT DISTINCT dept_no, emp_no FROM dept_emp WHERE to_date = DATE '9999-01-01'),
d AS (SELECT dept_no, emp_no, row_number() OVER (PARTITION BY dept_no ORDER BY substr(md5('0:' || emp_no), 1, 8), emp_no) AS draw FROM m)
SELECT dept_no, CAST(draw AS INTEGER) AS draw, emp_no,
       (SELECT max(salary) FROM salaries s WHERE s.emp_no = d.emp_no AND s.to_date = DATE '9999-01-01') AS salary
FROM d WHERE draw <= 25
"""


def retention_by_hire_year(t, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per hire year, the share of staff that stays beyond each year of service.

    A product-limit estimate: current staff count as at risk up to the year of
    service that they have reached, and never as leavers.  Employees without a
    department stint are left out."""
    today = as_of_date(as_of)
    last = t.dept_emp.groupBy("emp_no").agg(F.max("to_date").alias("last_day"))
    service = F.greatest(completed_years(F.least("last_day", today), "hire_date"), F.lit(0))
    people = t.employees.filter(F.col("hire_date") <= today).join(last, "emp_no")
    ended = (people.groupBy(F.year("hire_date").alias("hire_year"), service.alias("service_year"))
             .agg(F.count("*").alias("people"), F.count_if(F.col("last_day") <= today).alias("leavers")))
    years = ended.groupBy("hire_year").agg(F.explode(F.sequence(F.lit(0), F.max("service_year"))).alias("service_year"))
    by_year = Window.partitionBy("hire_year").orderBy("service_year")
    onwards = by_year.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (years.join(ended, ["hire_year", "service_year"], "left").na.fill(0, ["people", "leavers"])
            .withColumn("at_risk", F.sum("people").over(onwards))
            .withColumn("retained", F.product(1 - F.col("leavers") / F.col("at_risk")).over(by_year))
            .select("hire_year", "service_year", "at_risk", "leavers", "retained"))


RETENTION_BY_HIRE_YEAR_SQL = """
WITH p AS (
  SELECT year(e.hire_date) AS hire_year, e.hire_date, max(d.to_date) AS last_day FROM employees e JOIN dept_emp d USING (emp_no)
  WHERE e.hire_date <= DATE '2026-03-09' GROUP BY e.emp_no, e.hire_date),
s AS (
  SELECT hire_year, last_day <= DATE '2026-03-09' AS has_left, least(last_day, DATE '2026-03-09') AS seen,
         greatest(year(seen) - hire_year - CASE WHEN strftime(seen, '%m%d') < strftime(hire_date, '%m%d') THEN 1 ELSE 0 END, 0) AS service
  FROM p),
k AS (SELECT hire_year, unnest(range(max(service) + 1)) AS service_year FROM s GROUP BY hire_year),
c AS (SELECT k.hire_year, service_year, count(*) FILTER (WHERE service >= service_year) AS at_risk,
             count(*) FILTER (WHERE service = service_year AND has_left) AS leavers
      FROM k JOIN s USING (hire_year) GROUP BY ALL)
SELECT CAST(hire_year AS INTEGER), CAST(service_year AS INTEGER), at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY hire_year ORDER BY service_year) AS retained FROM c
"""
