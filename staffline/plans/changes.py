"""History-preserving bulk changes.

Each function is pure: it derives its change set from the unchanged input and
returns the whole new table (closed rows, newly opened rows and every other
row as it was).  Saving it is a separate step (``sources.sinks``), always to a
new location, so a retry or rerun from the same input gives the same table.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import as_of_midnight, is_open, uniform
from staffline.operators.history import open_rows, scd2_apply, update_matching
from staffline.plans import DEFAULT_AS_OF

ID = "business_entity_id"


class InvalidChange(ValueError):
    """A change request that must be rejected before anything is written."""


def transfer_employees(t, as_of: str = DEFAULT_AS_OF, src: str = "d005", dst: str = "d001",
                       limit: int | None = 100, only_source: bool = False) -> DataFrame:
    """Move the ``limit`` lowest-numbered current members of ``src`` without an
    open stint in ``dst``: all their open stints close, a ``dst`` stint opens
    (also for returners).  With ``only_source`` just their ``src`` stints close
    and other open stints stay.  Returns the whole new dept_emp table."""
    stints = open_rows(t.dept_emp)
    movers = (stints.filter(F.col("dept_no") == F.lit(src)).select("emp_no").distinct()
              .join(stints.filter(F.col("dept_no") == F.lit(dst)).select("emp_no"), "emp_no", "left_anti"))
    if limit is not None:
        movers = movers.orderBy("emp_no").limit(int(limit))
    left = movers.withColumn("dept_no", F.lit(src)) if only_source else None
    return scd2_apply(t.dept_emp, movers.withColumn("dept_no", F.lit(dst)), "emp_no", as_of, match=left)


def update_salary(t, as_of: str = DEFAULT_AS_OF, changes=None, seed: int = 0) -> DataFrame:
    """Set new salaries from ``(emp_no, salary)`` rows (a DataFrame or pairs).

    A missing salary becomes ``floor(old * (1 + 0.2 u))`` with ``old`` the
    greatest open salary and ``u`` the repeatable uniform number of the key.
    With no changes, the employee with an open row minimising ``(u, emp_no)``
    is picked.  Employees without an open row are not changed."""
    spark = t.salaries.sparkSession
    current = open_rows(t.salaries).groupBy("emp_no").agg(F.max("salary").alias("_old"))
    if changes is None:
        changes = (current.select("emp_no")
                   .orderBy(uniform("emp_no", seed), "emp_no").limit(1)
                   .withColumn("salary", F.lit(None).cast("long")))
    elif not isinstance(changes, DataFrame):
        changes = spark.createDataFrame([(int(k), None if v is None else int(v)) for k, v in changes],
                                        "emp_no long, salary long")
    raised = F.floor(F.col("_old") * (F.lit(1.0) + F.lit(0.2) * uniform("emp_no", seed))).cast("long")
    new = (changes.dropDuplicates(["emp_no"]).join(current, "emp_no")
           .select("emp_no", F.coalesce(F.col("salary"), raised).alias("salary")))
    return scd2_apply(t.salaries, new, "emp_no", as_of)


def adjust_department_salaries(t, as_of: str = DEFAULT_AS_OF, dept: str = "d005",
                               factor: Decimal | str = Decimal("1.1")) -> DataFrame:
    """Raise the open salary of everyone ever in ``dept`` by ``factor``, from
    their greatest open salary, rounding half away from zero in exact decimal
    arithmetic (50005 x 1.1 = 55006).  Running it twice raises twice."""
    factor = F.lit(Decimal(str(factor)))
    members = t.dept_emp.filter(F.col("dept_no") == F.lit(dept)).select("emp_no").distinct()
    new = (open_rows(t.salaries).join(members, "emp_no", "left_semi")
           .groupBy("emp_no").agg(F.max("salary").alias("_old"))
           .select("emp_no", F.round(F.col("_old").cast("decimal(20,0)") * factor, 0)
                   .cast("long").alias("salary")))
    return scd2_apply(t.salaries, new, "emp_no", as_of)


def promote_titles(t, as_of: str = DEFAULT_AS_OF, dept: str = "d005", old: str = "Engineer",
                   new: str = "Senior Engineer") -> DataFrame:
    """Retitle current members of ``dept`` whose open title equals ``old``
    exactly: those open rows close and one ``new`` row opens per person (never
    with a null end).  Other open titles stay open."""
    members = open_rows(t.dept_emp).filter(F.col("dept_no") == F.lit(dept)).select("emp_no").distinct()
    holders = (open_rows(t.titles).filter(F.col("title") == F.lit(old)).select("emp_no").distinct()
               .join(members, "emp_no", "left_semi"))
    return scd2_apply(t.titles, holders.withColumn("title", F.lit(new)), "emp_no", as_of,
                      match=holders.withColumn("title", F.lit(old)))


def append_name_suffix(t, suffix: str = "-updated", limit: int = 100) -> DataFrame:
    """Append ``suffix`` to the last name of the ``limit`` lowest-numbered
    employees (even if already there); no history is kept."""
    hit = (t.employees.select("emp_no").orderBy("emp_no").limit(int(limit))
           .withColumn("_hit", F.lit(True)))
    return (t.employees.join(hit, "emp_no", "left")
            .withColumn("last_name", F.when(F.col("_hit"), F.concat("last_name", F.lit(suffix)))
                        .otherwise(F.col("last_name")))
            .select(*t.employees.columns))


def update_from_join(t, as_of: str = DEFAULT_AS_OF, dept: str = "d005") -> DataFrame:
    """Close (to_date = as_of) every open salary row of anyone with a stint in
    ``dept``, once per row however many stints match; no row added or dropped."""
    as_of = dt.date.fromisoformat(as_of)
    source = t.dept_emp.filter(F.col("dept_no") == F.lit(dept))
    return update_matching(t.salaries, source, ["emp_no"], is_open(), {"to_date": F.lit(as_of)})


def _check_department_request(h, src, dst) -> None:
    if src is None or dst is None:
        raise InvalidChange("source and target departments are required")
    if src == dst:
        raise InvalidChange("source and target departments must differ")
    known = h.department.agg(F.count_if(F.col("department_id") == F.lit(src)).alias("s"),
                             F.count_if(F.col("department_id") == F.lit(dst)).alias("d"))
    staffed = open_rows(h.department_history, "end_date", None) \
        .agg(F.count_if(F.col("department_id") == F.lit(src)).alias("o"))
    check = known.crossJoin(staffed).first()
    if not check["s"] or not check["d"]:
        raise InvalidChange(f"unknown department in {src} -> {dst}")
    if not check["o"]:
        raise InvalidChange(f"department {src} has no current members")


def bulk_department_transfer(h, src: int | None, dst: int | None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Move every current member of department ``src`` to ``dst``, keeping the
    greatest shift of their ``src`` rows.  Invalid requests raise
    ``InvalidChange`` (one small validating aggregate) before any plan runs."""
    _check_department_request(h, src, dst)
    stamp = as_of_midnight(as_of)
    moving = open_rows(h.department_history, "end_date", None).filter(F.col("department_id") == F.lit(src))
    changes = (moving.groupBy(ID).agg(F.max("shift_id").alias("shift_id"))
               .withColumn("department_id", F.lit(dst)).withColumn("modified_date", stamp))
    return scd2_apply(h.department_history, changes, ID, as_of,
                      match=moving.select(ID, "department_id").distinct(),
                      start="start_date", end="end_date", open_end=None,
                      close_updates={"modified_date": stamp})


def adjusted_rates(h, department_id: int, percent, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One new rate per current member of a department: the newest rate times
    (1 + percent / 100), rounded half away from zero to 4 places, pay frequency
    1, dated ``as_of``.  An unstaffed department raises ``InvalidChange``."""
    members = (open_rows(h.department_history, "end_date", None)
               .filter(F.col("department_id") == F.lit(department_id)).select(ID).distinct())
    if members.isEmpty():
        raise InvalidChange(f"department {department_id} has no current members")
    factor = F.lit(Decimal(1) + Decimal(str(percent)) / Decimal(100))
    stamp = as_of_midnight(as_of)
    newest = (h.pay_history.join(members, ID, "left_semi").groupBy(ID)
              .agg(F.max(F.struct("rate_change_date", "rate"))["rate"].alias("_rate")))
    return newest.select(
        ID, stamp.alias("rate_change_date"),
        F.round(F.col("_rate") * factor, 4).cast("decimal(19,4)").alias("rate"),
        F.lit(1).alias("pay_frequency"), stamp.alias("modified_date"))


def bulk_rate_adjustment(h, department_id: int, percent, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The pay history with the rates of ``adjusted_rates`` appended."""
    return h.pay_history.unionByName(adjusted_rates(h, department_id, percent, as_of))


TRANSFER_EMPLOYEES_SQL = """
WITH movers AS (
  SELECT DISTINCT emp_no FROM dept_emp WHERE to_date = DATE '9999-01-01' AND dept_no = 'd005'
    AND emp_no NOT IN (SELECT emp_no FROM dept_emp WHERE to_date = DATE '9999-01-01' AND dept_no = 'd001')
  ORDER BY emp_no LIMIT 100)
SELECT emp_no, dept_no, from_date,
       CASE WHEN to_date = DATE '9999-01-01' AND emp_no IN (SELECT emp_no FROM movers)
            THEN DATE '2026-03-09' ELSE to_date END AS to_date
FROM dept_emp
UNION ALL
SELECT emp_no, 'd001', DATE '2026-03-09', DATE '9999-01-01' FROM movers
"""

UPDATE_SALARY_SQL = """
WITH cur AS (SELECT emp_no, max(salary) AS old FROM salaries WHERE to_date = DATE '9999-01-01' GROUP BY emp_no),
u AS (SELECT emp_no, old, CAST(('0x' || substr(md5('0:' || CAST(emp_no AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
      FROM cur),
pick AS (SELECT emp_no, CAST(floor(old * (1 + 0.2 * u)) AS BIGINT) AS salary FROM u ORDER BY u, emp_no LIMIT 1)
SELECT s.emp_no, s.salary, s.from_date,
       CASE WHEN s.to_date = DATE '9999-01-01' AND s.emp_no IN (SELECT emp_no FROM pick)
            THEN DATE '2026-03-09' ELSE s.to_date END AS to_date
FROM salaries s
UNION ALL
SELECT emp_no, salary, DATE '2026-03-09', DATE '9999-01-01' FROM pick
"""

ADJUST_DEPARTMENT_SALARIES_SQL = """
WITH hit AS (
  SELECT emp_no, max(salary) AS old FROM salaries
  WHERE to_date = DATE '9999-01-01' AND emp_no IN (SELECT emp_no FROM dept_emp WHERE dept_no = 'd005')
  GROUP BY emp_no)
SELECT s.emp_no, s.salary, s.from_date,
       CASE WHEN s.to_date = DATE '9999-01-01' AND s.emp_no IN (SELECT emp_no FROM hit)
            THEN DATE '2026-03-09' ELSE s.to_date END AS to_date
FROM salaries s
UNION ALL
SELECT emp_no, CAST(round(CAST(old AS DECIMAL(20,0)) * CAST('1.1' AS DECIMAL(2,1)), 0) AS BIGINT),
       DATE '2026-03-09', DATE '9999-01-01' FROM hit
"""

PROMOTE_TITLES_SQL = """
WITH hit AS (
  SELECT DISTINCT emp_no FROM titles
  WHERE to_date = DATE '9999-01-01' AND title = 'Engineer'
    AND emp_no IN (SELECT emp_no FROM dept_emp WHERE to_date = DATE '9999-01-01' AND dept_no = 'd005'))
SELECT t.emp_no, t.title, t.from_date,
       CASE WHEN t.to_date = DATE '9999-01-01' AND t.title = 'Engineer' AND t.emp_no IN (SELECT emp_no FROM hit)
            THEN DATE '2026-03-09' ELSE t.to_date END AS to_date
FROM titles t
UNION ALL
SELECT emp_no, 'Senior Engineer', DATE '2026-03-09', DATE '9999-01-01' FROM hit
"""

APPEND_NAME_SUFFIX_SQL = """
SELECT emp_no, birth_date, first_name,
       CASE WHEN emp_no IN (SELECT emp_no FROM employees ORDER BY emp_no LIMIT 100)
            THEN last_name || '-updated' ELSE last_name END AS last_name, gender, hire_date
FROM employees
"""

UPDATE_FROM_JOIN_SQL = """
SELECT emp_no, salary, from_date,
       CASE WHEN to_date = DATE '9999-01-01' AND emp_no IN (SELECT emp_no FROM dept_emp WHERE dept_no = 'd005')
            THEN DATE '2026-03-09' ELSE to_date END AS to_date
FROM salaries
"""

BULK_DEPARTMENT_TRANSFER_SQL = """
WITH mv AS (SELECT business_entity_id, max(shift_id) AS shift_id FROM department_history
            WHERE end_date IS NULL AND department_id = 7 GROUP BY business_entity_id)
SELECT business_entity_id, department_id, shift_id, start_date,
       CASE WHEN end_date IS NULL AND department_id = 7 THEN DATE '2026-03-09' ELSE end_date END AS end_date,
       CASE WHEN end_date IS NULL AND department_id = 7 THEN TIMESTAMP '2026-03-09 00:00:00'
            ELSE modified_date END AS modified_date
FROM department_history
UNION ALL
SELECT business_entity_id, 1, shift_id, DATE '2026-03-09', NULL, TIMESTAMP '2026-03-09 00:00:00' FROM mv
"""

BULK_RATE_ADJUSTMENT_SQL = """
WITH m AS (SELECT DISTINCT business_entity_id FROM department_history WHERE end_date IS NULL AND department_id = 7),
n AS (SELECT business_entity_id, arg_max(rate, struct_pack(d := rate_change_date, r := rate)) AS rate
      FROM pay_history WHERE business_entity_id IN (SELECT business_entity_id FROM m) GROUP BY business_entity_id)
SELECT * FROM pay_history
UNION ALL
SELECT business_entity_id, TIMESTAMP '2026-03-09 00:00:00', CAST(round(rate * 1.05, 4) AS DECIMAL(19,4)), 1,
       TIMESTAMP '2026-03-09 00:00:00' FROM n
"""
