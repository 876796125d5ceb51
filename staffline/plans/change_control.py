"""Salary changes beside the requests that should have caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.relational import broadcast_if_small
from staffline.plans.logs import REQUEST_ROWS_CTE, request_rows, route_path
from staffline.sources.sinks import write_snapshot

OWN_PATH = "/hr/employees/update_salary"
DEPARTMENT_PATH = "/payroll/salaries/adjust"


def salary_change_control(t, log: DataFrame, dept_no: str = "d005") -> DataFrame:
    """Every salary change of the logged days, and whether a request explains it.

    A successful request changes either the employee that its url names or
    everybody who was ever in ``dept_no``.  Requests are counted by day first, so the
    log is read once and the salaries are read for its days only."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    changed = (F.col("method") == "PUT") & (F.col("status") == 200)
    named = F.regexp_extract("url", r"\A[^?]*\?(?:.*&)?emp_no=([0-9]+)(?:&|\z)", 1).try_cast("long")
    counts = (request_rows(log)
              .select(day.alias("from_date"), F.when(changed & route_path().isin(OWN_PATH, DEPARTMENT_PATH), route_path()).alias("path"),
                      F.when(changed & (route_path() == OWN_PATH), named).alias("emp_no"))
              .groupBy("from_date", "path", "emp_no").agg(F.count("*").alias("requests")))
    counts = write_snapshot(log.sparkSession, counts, "salary-requests")
    first, last = counts.agg(F.min("from_date"), F.max("from_date")).first()
    own = counts.filter((F.col("path") == OWN_PATH) & F.col("emp_no").isNotNull()).select("emp_no", "from_date", F.col("requests").alias("own_requests"))
    shared = counts.filter(F.col("path") == DEPARTMENT_PATH).select("from_date", F.col("requests").alias("department_requests"))
    members = t.dept_emp.filter(F.col("dept_no") == dept_no).select("emp_no").distinct().withColumn("member", F.lit(True))
    changes = t.salaries.filter(F.col("from_date").between(F.lit(first), F.lit(last))).distinct().groupBy("emp_no", "from_date").agg(F.count("*").alias("new_rows"))
    return (changes.join(own, ["emp_no", "from_date"], "left").join(members, "emp_no", "left")
            .join(broadcast_if_small(shared), "from_date", "left")
            .select("emp_no", "from_date", "new_rows", F.coalesce("own_requests", F.lit(0)).alias("own_requests"),
                    F.when(F.col("member"), F.coalesce("department_requests", F.lit(0))).otherwise(0).alias("department_requests"))
            .withColumn("explained", (F.col("own_requests") > 0) | (F.col("department_requests") > 0)))


SALARY_CHANGE_CONTROL_SQL = "WITH" + REQUEST_ROWS_CTE + r""",
days AS (SELECT min(CAST(ts AS DATE)) AS a, max(CAST(ts AS DATE)) AS b FROM r),
p AS (SELECT CAST(ts AS DATE) AS day, split_part(url, '?', 1) AS path,
             TRY_CAST(regexp_extract(url, '[?&]emp_no=([0-9]+)(&|$)', 1) AS BIGINT) AS emp_no
      FROM r WHERE method = 'PUT' AND status = 200),
o AS (SELECT emp_no, day, count(*) AS n FROM p WHERE path = '/hr/employees/update_salary' GROUP BY ALL),
d AS (SELECT day, count(*) AS n FROM p WHERE path = '/payroll/salaries/adjust' GROUP BY ALL),
c AS (SELECT emp_no, from_date, count(*) AS new_rows FROM (SELECT DISTINCT * FROM salaries), days WHERE from_date BETWEEN a AND b GROUP BY ALL),
f AS (SELECT c.emp_no, from_date, new_rows, coalesce(o.n, 0) AS own,
             CASE WHEN c.emp_no IN (SELECT emp_no FROM dept_emp WHERE dept_no = 'd005') THEN coalesce(d.n, 0) ELSE 0 END AS shared
      FROM c LEFT JOIN o ON o.emp_no = c.emp_no AND o.day = from_date LEFT JOIN d ON d.day = from_date)
SELECT *, own + shared > 0 FROM f
"""
