"""Integrity audit of the salaried model's effective-dated histories.

Per table and employee: exact duplicate rows, several open rows, zero-length
rows and overlapping intervals.  Overlaps are counted, not listed: among n
distinct positive-length rows of an employee, the pairs that do *not*
intersect are those where one ends on or before the other starts, so

    overlapping = n (n - 1) / 2 - sum over starts d of (ends on or before d)

which a running sum over one row per (employee, date) gives.  No pair of rows
is ever materialised, and an employee with a large share of all rows is
reduced to its distinct dates before the window sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import OPEN_END
from staffline.operators.relational import dealt, parts_for

AUDITED = ("dept_emp", "titles", "salaries")


def audit_history(history: DataFrame, table_name: str, key: str = "emp_no", start: str = "from_date",
                  end: str = "to_date", open_end=OPEN_END) -> DataFrame:
    """``table_name, <key>, duplicate_rows, open_rows, zero_length_rows,
    overlapping_pairs`` for every key with a finding.  A null end counts as
    unbounded for overlaps; it is open only when ``open_end`` is None (the
    hourly model), otherwise open rows end on ``open_end``."""
    parts = parts_for(history)
    distinct_rows = dealt(history, parts, key, start).groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    positive = F.col(end).isNull() | (F.col(end) > F.col(start))
    is_open = F.col(end).isNull() if open_end is None else F.col(end) == F.lit(open_end)
    counted = {"duplicate_rows": F.col("_copies") - 1, "open_rows": flag(is_open),
               "zero_length_rows": flag(F.col(start) == F.col(end)), "_starts": flag(positive)}
    edges = F.explode(F.array(
        F.struct(F.col(start).alias("_day"), *[c.alias(n) for n, c in counted.items()], F.lit(0).cast("long").alias("_ends")),
        F.struct(F.col(end).alias("_day"), *[F.lit(0).cast("long").alias(n) for n in counted],
                 flag(positive & F.col(end).isNotNull()).alias("_ends"))))
    days = (dealt(distinct_rows.select(key, edges.alias("_edge")).select(key, "_edge.*"), parts, key, "_day").groupBy(key, "_day")
            .agg(*[F.sum(n).alias(n) for n in (*counted, "_ends")]))
    upto = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (dealt(days, parts, key).withColumn("_disjoint", F.col("_starts") * F.sum("_ends").over(upto)).groupBy(key)
             .agg(*[F.sum(n).alias(n) for n in (*counted, "_disjoint")]))
    pairs = F.shiftright(F.col("_starts") * (F.col("_starts") - 1), 1)
    return (found.select(F.lit(table_name).alias("table_name"), key, "duplicate_rows", "open_rows", "zero_length_rows",
                         (pairs - F.col("_disjoint")).alias("overlapping_pairs"))
            .filter("duplicate_rows > 0 OR open_rows > 1 OR zero_length_rows > 0 OR overlapping_pairs > 0"))


def history_integrity_check(t) -> DataFrame:
    """The audit over dept_emp, titles and salaries."""
    found = [audit_history(getattr(t, name), name) for name in AUDITED]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _audit_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.emp_no, c.duplicate_rows, c.open_rows, c.zero_length_rows,
       coalesce(o.overlapping_pairs, 0) AS overlapping_pairs
FROM (SELECT emp_no, count(*) - count(DISTINCT x) AS duplicate_rows,
             count(DISTINCT x) FILTER (WHERE to_date = DATE '9999-01-01') AS open_rows,
             count(DISTINCT x) FILTER (WHERE from_date = to_date) AS zero_length_rows
      FROM (SELECT *, {table} AS x FROM {table}) GROUP BY emp_no) c
LEFT JOIN (SELECT a.emp_no, count(*) AS overlapping_pairs
           FROM (SELECT DISTINCT * FROM {table}) a JOIN (SELECT DISTINCT * FROM {table}) b
             ON a.emp_no = b.emp_no AND a < b
           WHERE (a.to_date IS NULL OR a.to_date > a.from_date) AND (b.to_date IS NULL OR b.to_date > b.from_date)
             AND a.from_date < coalesce(b.to_date, DATE '9999-12-31')
             AND b.from_date < coalesce(a.to_date, DATE '9999-12-31')
           GROUP BY a.emp_no) o ON o.emp_no = c.emp_no
WHERE c.duplicate_rows > 0 OR c.open_rows > 1 OR c.zero_length_rows > 0 OR coalesce(o.overlapping_pairs, 0) > 0"""


HISTORY_INTEGRITY_CHECK_SQL = " UNION ALL ".join(_audit_sql(t) for t in AUDITED)


def hourly_integrity_check(h) -> DataFrame:
    """The same audit over the hourly model's department stints, where open
    rows have a null end date."""
    return audit_history(h.department_history, "department_history", key="business_entity_id",
                         start="start_date", end="end_date", open_end=None)


HOURLY_INTEGRITY_CHECK_SQL = """
SELECT 'department_history' AS table_name, c.business_entity_id, c.duplicate_rows, c.open_rows, c.zero_length_rows,
       coalesce(o.overlapping_pairs, 0) AS overlapping_pairs
FROM (SELECT business_entity_id, count(*) - count(DISTINCT x) AS duplicate_rows,
             count(DISTINCT x) FILTER (WHERE end_date IS NULL) AS open_rows,
             count(DISTINCT x) FILTER (WHERE start_date = end_date) AS zero_length_rows
      FROM (SELECT *, department_history AS x FROM department_history) GROUP BY business_entity_id) c
LEFT JOIN (SELECT a.business_entity_id, count(*) AS overlapping_pairs
           FROM (SELECT DISTINCT * FROM department_history) a
           JOIN (SELECT DISTINCT * FROM department_history) b ON a.business_entity_id = b.business_entity_id AND a < b
           WHERE (a.end_date IS NULL OR a.end_date > a.start_date) AND (b.end_date IS NULL OR b.end_date > b.start_date)
             AND a.start_date < coalesce(b.end_date, DATE '9999-12-31')
             AND b.start_date < coalesce(a.end_date, DATE '9999-12-31')
           GROUP BY a.business_entity_id) o ON o.business_entity_id = c.business_entity_id
WHERE c.duplicate_rows > 0 OR c.open_rows > 1 OR c.zero_length_rows > 0 OR coalesce(o.overlapping_pairs, 0) > 0
"""
