"""Hourly-rate model: staff search, department costs and metrics, org summary.

Open department stints have a null ``end_date``; pay rates are append-only and
the newest ``rate_change_date`` is the current rate.  With ``rates="all"``
every pay row of an employee joins (someone with three rates counts three
times, as the services' SQL did); ``rates="latest"`` keeps each employee's
newest rate only.

Department reports aggregate the stint-employee-rate facts per
``department_id`` first (partial aggregation absorbs a department holding a
large share of staff) and only then left-join the small department table, so
departments without staff still appear.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions import (
    as_of_date, calendar_years, contains_ci, exact_ratio, round_half_away, truncated_quotient,
)
from staffline.operators.history import attach_total, open_rows
from staffline.operators.ranked import write_ranked
from staffline.operators.relational import broadcast_if_small
from staffline.plans import DEFAULT_AS_OF

ID = "business_entity_id"
# Rows before a page up to which one task may sort out the page.
NEAR_ROWS = 10_000


def chosen_rates(pay_history: DataFrame, rates: str = "all") -> DataFrame:
    """``business_entity_id, rate``: every pay row, or one per employee at its
    newest rate_change_date (the greatest rate among ties)."""
    if rates == "all":
        return pay_history.select(ID, "rate")
    if rates == "latest":
        return (pay_history.groupBy(ID)
                .agg(F.max(F.struct("rate_change_date", "rate"))["rate"].alias("rate")))
    raise ValueError(f"rates must be 'all' or 'latest', not {rates!r}")


def _open_stints(h) -> DataFrame:
    return open_rows(h.department_history, end="end_date", open_end=None)


def _staff_directory(h) -> DataFrame:
    """employee ⋈ person, left-joined to open stints and their department."""
    return (h.employee.join(h.person, ID)
            .join(_open_stints(h).select(ID, "department_id"), ID, "left")
            .join(broadcast_if_small(h.department.select("department_id", F.col("name").alias("department_name"))),
                  "department_id", "left"))


def org_employee_search(h, name: str | None = None, department: str | None = None,
                        page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of staff filtered by optional name and department text, with
    the total match count and page count.  The total is a global count
    attached as a one-row broadcast; a page near the start is a bounded top-k.
    For a page far down all matches are stored in order, and its own range is read."""
    rows = _staff_directory(h)
    if name:
        rows = rows.filter(contains_ci("first_name", name) | contains_ci("last_name", name))
    if department:
        rows = rows.filter(contains_ci("department_name", department))
    rows = attach_total(rows.select(ID, "first_name", "last_name", "job_title",
                                    F.col("department_name").alias("department")))
    rows = rows.withColumn("total_pages", F.ceil(F.col("total_count") / F.lit(page_size)).cast("long"))
    order, before = ["last_name", "first_name", ID, "department"], page_size * (page - 1)
    if before > NEAR_ROWS:
        return write_ranked(rows, order, "staff-search").page(page, page_size).drop("position")
    return rows.orderBy(*order).offset(before).limit(page_size)


ORG_EMPLOYEE_SEARCH_SQL = """
WITH m AS (
  SELECT e.business_entity_id, p.first_name, p.last_name, e.job_title, d.name AS department
  FROM employee e JOIN person p ON p.business_entity_id = e.business_entity_id
  LEFT JOIN department_history h ON h.business_entity_id = e.business_entity_id AND h.end_date IS NULL
  LEFT JOIN department d ON d.department_id = h.department_id)
SELECT *, count(*) OVER () AS total_count, CAST(ceil(count(*) OVER () / 20) AS BIGINT) AS total_pages
FROM m ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, business_entity_id, department NULLS FIRST
LIMIT 20
"""


def _department_facts(h, rates: str | None) -> DataFrame:
    """Open stints ⟕ employee (``e_id``), one row per stint, with the chosen
    pay rows of the employee summarised: ``_pn`` rows (at least 1, as a left
    join yields one row without rates), ``_rn`` rates, ``_rs`` their sum,
    ``_rlo``/``_rhi`` their range.  A report over the stint x rate
    combinations is then a sum over stints weighted by ``_pn``; the
    combinations themselves are never built."""
    staff = h.employee.withColumnRenamed(ID, "e_id")
    facts = _open_stints(h).select(ID, "department_id").join(
        staff, F.col(ID) == F.col("e_id"), "left")
    if rates is None:
        return facts.withColumn("_pn", F.lit(1).cast("long"))
    pay = (chosen_rates(h.pay_history, rates).groupBy(F.col(ID).alias("p_id"))
           .agg(F.count(F.lit(1)).alias("_pc"), F.count("rate").alias("_rn"), F.sum("rate").alias("_rs"),
                F.min("rate").alias("_rlo"), F.max("rate").alias("_rhi")))
    return (facts.join(pay, F.col("e_id") == F.col("p_id"), "left")
            .withColumn("_pn", F.greatest(F.coalesce("_pc", F.lit(0)), F.lit(1)).cast("long")))


def _weighted(col: str) -> tuple[Column, Column]:
    """Sum and count of ``col`` over the stint x rate combinations."""
    present = F.col(col).isNotNull()
    return (F.sum(F.when(present, F.col(col) * F.col("_pn"))),
            F.sum(F.when(present, F.col("_pn"))))


def _every_department(h, per_department: DataFrame) -> DataFrame:
    return (h.department.select("department_id", F.col("name").alias("department_name"))
            .join(per_department, "department_id", "left"))


def org_department_costs(h, hours: int = 2080, rates: str = "all") -> DataFrame:
    """Every department with employee rows and annualised sum, mean, min and max
    of ``rate * hours``, from per-employee rate summaries."""
    hours_d = F.lit(Decimal(hours))
    per = (_department_facts(h, rates).groupBy("department_id")
           .agg(F.sum(F.when(F.col("e_id").isNotNull(), F.col("_pn"))).alias("employee_count"),
                F.sum(F.col("_rs")).alias("_sum"), F.sum("_rn").alias("_n"),
                F.min("_rlo").alias("_lo"), F.max("_rhi").alias("_hi")))
    return (_every_department(h, per)
            .select("department_id", "department_name",
                    F.coalesce("employee_count", F.lit(0)).cast("long").alias("employee_count"),
                    (F.col("_sum") * hours_d).cast("decimal(38,4)").alias("annual_payroll"),
                    ((F.col("_sum") * hours_d).cast("double") / F.col("_n")).alias("average_annual_salary"),
                    (F.col("_lo") * hours_d).cast("decimal(38,4)").alias("min_annual_salary"),
                    (F.col("_hi") * hours_d).cast("decimal(38,4)").alias("max_annual_salary"))
            .orderBy("department_name"))


ORG_DEPARTMENT_COSTS_SQL = """
SELECT d.department_id, d.name AS department_name, count(e.business_entity_id) AS employee_count,
       CAST(sum(p.rate * 2080) AS DECIMAL(38,4)) AS annual_payroll,
       CAST(avg(p.rate * 2080) AS DOUBLE) AS average_annual_salary,
       CAST(min(p.rate * 2080) AS DECIMAL(38,4)) AS min_annual_salary,
       CAST(max(p.rate * 2080) AS DECIMAL(38,4)) AS max_annual_salary
FROM department d
LEFT JOIN department_history h ON h.department_id = d.department_id AND h.end_date IS NULL
LEFT JOIN employee e ON e.business_entity_id = h.business_entity_id
LEFT JOIN pay_history p ON p.business_entity_id = e.business_entity_id
GROUP BY d.department_id, d.name ORDER BY d.name
"""


def org_employee_analysis(h, as_of: str = DEFAULT_AS_OF, department_id: int | None = None,
                          rates: str = "all") -> DataFrame:
    """Staff with current department, calendar years employed, leave hours and
    pay rate (each chosen rate is a row)."""
    rows = _staff_directory(h)
    if department_id is not None:
        rows = rows.filter(F.col("department_id") == F.lit(department_id))
    rows = rows.join(chosen_rates(h.pay_history, rates), ID, "left")
    return (rows.select(ID, "first_name", "last_name", "job_title", "department_name",
                        calendar_years(as_of_date(as_of), "hire_date").alias("years_employed"),
                        "sick_leave_hours", "vacation_hours", F.col("rate").alias("current_rate"))
            .orderBy("last_name", "first_name"))


ORG_EMPLOYEE_ANALYSIS_SQL = """
SELECT e.business_entity_id, p.first_name, p.last_name, e.job_title, d.name AS department_name,
       CAST(2026 - year(e.hire_date) AS INTEGER) AS years_employed, e.sick_leave_hours, e.vacation_hours,
       ph.rate AS current_rate
FROM employee e JOIN person p ON p.business_entity_id = e.business_entity_id
LEFT JOIN department_history h ON h.business_entity_id = e.business_entity_id AND h.end_date IS NULL
LEFT JOIN department d ON d.department_id = h.department_id
LEFT JOIN pay_history ph ON ph.business_entity_id = e.business_entity_id
ORDER BY p.last_name, p.first_name
"""


def org_department_metrics(h, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every department: current headcount rows, mean leave hours, the truncated
    mean of calendar years employed, and the range of hire dates."""
    years = calendar_years(as_of_date(as_of), "hire_date")
    per = (_department_facts(h, None).groupBy("department_id")
           .agg(F.count("e_id").alias("employee_count"),
                F.avg("sick_leave_hours").alias("avg_sick_leave_hours"),
                F.avg("vacation_hours").alias("avg_vacation_hours"),
                F.sum(years).alias("_years"), F.count(years).alias("_n"),
                F.min("hire_date").alias("longest_tenured_hire_date"),
                F.max("hire_date").alias("newest_hire_date")))
    return (_every_department(h, per)
            .select("department_id", "department_name",
                    F.coalesce("employee_count", F.lit(0)).cast("long").alias("employee_count"),
                    F.col("avg_sick_leave_hours").cast("double").alias("avg_sick_leave_hours"),
                    F.col("avg_vacation_hours").cast("double").alias("avg_vacation_hours"),
                    truncated_quotient("_years", "_n").cast("int").alias("avg_years_employed"),
                    "longest_tenured_hire_date", "newest_hire_date")
            .orderBy("department_name"))


ORG_DEPARTMENT_METRICS_SQL = """
SELECT d.department_id, d.name AS department_name, count(e.business_entity_id) AS employee_count,
       avg(e.sick_leave_hours) AS avg_sick_leave_hours, avg(e.vacation_hours) AS avg_vacation_hours,
       CAST(trunc(sum(2026 - year(e.hire_date)) / count(e.hire_date)) AS INTEGER) AS avg_years_employed,
       min(e.hire_date) AS longest_tenured_hire_date, max(e.hire_date) AS newest_hire_date
FROM department d
LEFT JOIN department_history h ON h.department_id = d.department_id AND h.end_date IS NULL
LEFT JOIN employee e ON e.business_entity_id = h.business_entity_id
GROUP BY d.department_id, d.name ORDER BY d.name
"""


def org_hierarchy(h, hours: int = 2080, rates: str = "all") -> DataFrame:
    """Every department with labour cost, hourly rate statistics, leave means,
    cost per head and rate spread; largest headcount first.  Built from
    per-employee rate summaries; ratios are rounded half away from zero from
    exact integers and are null on a zero divisor."""
    sick_sum, sick_n = _weighted("sick_leave_hours")
    vac_sum, vac_n = _weighted("vacation_hours")
    per = (_department_facts(h, rates).groupBy("department_id")
           .agg(F.sum(F.when(F.col("e_id").isNotNull(), F.col("_pn"))).alias("employee_count"),
                F.sum("_rs").alias("_sum"), F.sum("_rn").alias("_n"),
                F.min("_rlo").alias("min_salary"), F.max("_rhi").alias("max_salary"),
                (sick_sum / sick_n).alias("avg_sick_leave"), (vac_sum / vac_n).alias("avg_vacation")))
    labour = F.col("_sum") * F.lit(Decimal(hours))
    units = F.lit(Decimal(10000))
    spread_units = (F.col("max_salary") - F.col("min_salary")) * units * F.lit(Decimal(100))
    return (_every_department(h, per)
            .select("department_id", "department_name",
                    F.coalesce("employee_count", F.lit(0)).cast("long").alias("employee_count"),
                    labour.cast("decimal(38,4)").alias("annual_labour_cost"),
                    (F.col("_sum").cast("double") / F.col("_n")).alias("average_salary"),
                    F.col("min_salary").cast("decimal(19,4)").alias("min_salary"),
                    F.col("max_salary").cast("decimal(19,4)").alias("max_salary"),
                    F.col("avg_sick_leave").cast("double").alias("avg_sick_leave"),
                    F.col("avg_vacation").cast("double").alias("avg_vacation"),
                    exact_ratio(labour * units, F.col("employee_count") * units, 2)
                    .cast("decimal(38,2)").alias("cost_per_employee"),
                    exact_ratio(spread_units, F.col("min_salary") * units, 2)
                    .cast("decimal(38,2)").alias("salary_spread_percent"),
                    round_half_away(F.col("avg_sick_leave").cast("double"), 1).alias("average_sick_leave_hours"),
                    round_half_away(F.col("avg_vacation").cast("double"), 1).alias("average_vacation_hours"))
            .orderBy(F.desc("employee_count")))
