"""Operators over effective-dated (type-2) histories.

A history row is valid over [from, to).  In the salaried model the open row
ends on 9999-01-01; in the hourly model its end is null.  Everything here is a
DataFrame plan: joins on the employee key, aggregates with map-side combine,
and windows only over data already reduced to one row per key and date, so a
key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import OPEN_END, is_open
from staffline.operators.relational import broadcast_if_small, narrow_to_keys, small_or_none

# The current roster (every combination of an employee's open title, salary and
# stint, with the stint's department) as reference SQL over the raw tables.
CURRENT_ROSTER_CTE = """
cur AS (
  SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date,
         t.title, t.from_date AS title_from_date,
         s.salary, s.from_date AS salary_from_date, s.to_date AS salary_to_date,
         de.dept_no, d.dept_name
  FROM employees e
  JOIN titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '9999-01-01'
  JOIN salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '9999-01-01'
  JOIN dept_emp de ON de.emp_no = e.emp_no AND de.to_date = DATE '9999-01-01'
  JOIN departments d ON d.dept_no = de.dept_no
)"""

EMPLOYEE_COLUMNS = ("emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date")


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def open_condition(end: str = "to_date", open_end=OPEN_END) -> Column:
    return F.col(end).isNull() if open_end is None else F.col(end) == F.lit(open_end)


def open_rows(history: DataFrame, end: str = "to_date", open_end=OPEN_END) -> DataFrame:
    """Keep the open rows; the predicate reaches the Parquet scan."""
    return history.filter(open_condition(end, open_end))


def selected_keys(people: DataFrame):
    """For a selected subset of employees: a function narrowing any table to
    their ``emp_no`` by a broadcast semi-join when the subset passes the size
    check (identity otherwise)."""
    return narrow_to_keys(small_or_none(people.select("emp_no").distinct(), materialize=True))


def current_roster(t, titles: bool = True, salaries: bool = True,
                   departments: bool = True, people: DataFrame | None = None,
                   narrow=None) -> DataFrame:
    """Employees joined to the open rows of the chosen histories.

    Each join is an inner join on ``emp_no``, so someone lacking an open row in
    a chosen history drops out, and several open rows give one row each.  All
    joins share the key, so each input is shuffled once and the joins run in
    the same stage; the department table is broadcast after a row-count
    check, so the roster keeps its ``emp_no`` partitioning (a shuffle on the
    dozen department keys would funnel it into a dozen tasks).

    ``people`` (a filtered ``employees``) limits the roster to those
    employees; when they are few, each history is narrowed to them first
    (``narrow`` passes an existing ``selected_keys`` result to reuse).

    Columns: the six employee columns, then ``salary, salary_from_date,
    salary_to_date``, ``title, title_from_date`` and ``dept_no,
    dept_from_date, dept_name`` as chosen.
    """
    roster = t.employees if people is None else people
    if narrow is None:
        narrow = (lambda df: df) if people is None else selected_keys(people)
    if salaries:
        roster = roster.join(
            open_rows(narrow(t.salaries)).select(
                "emp_no", "salary", F.col("from_date").alias("salary_from_date"),
                F.col("to_date").alias("salary_to_date")),
            "emp_no")
    if titles:
        roster = roster.join(
            open_rows(narrow(t.titles)).select("emp_no", "title", F.col("from_date").alias("title_from_date")),
            "emp_no")
    if departments:
        roster = (roster
                  .join(open_rows(narrow(t.dept_emp)).select(
                      "emp_no", "dept_no", F.col("from_date").alias("dept_from_date")), "emp_no")
                  .join(broadcast_if_small(t.departments), "dept_no"))
    return roster


def roster_members(t, titles: bool = True, salary_group: Column | None = None,
                   department: tuple[str, ...] = ("dept_name",)) -> DataFrame:
    """The current roster summarised per (department name, employee[, group]),
    without materialising its rows.

    Each history is first aggregated per employee (open salaries: count, sum,
    min, max; open titles: count, distinct titles, senior-title count; open
    stints: count per department), so a key holding a large share of the
    rows collapses map-side and every input shuffles at most one row per
    employee (and department).  A roster row is one combination of an open
    salary, title and stint, so per department and employee the roster has
    ``salaries x titles x stints`` rows and a salary total of
    ``salary_sum x titles x stints``.  ``salary_group`` splits the salary
    side by a column expression (such as the year an open salary started).

    Columns: the ``department`` columns, emp_no, hire_date, [group], rows,
    salary_sum, salary_count, salary_min, salary_max and, with titles,
    titles (distinct open titles) and senior_rows (roster rows whose title
    starts with "Senior").
    """
    keys = ["emp_no"] + ([salary_group.alias("group")] if salary_group is not None else [])
    pay = (open_rows(t.salaries).groupBy(*keys)
           .agg(F.count("salary").alias("_sn"), F.count(F.lit(1)).alias("_sr"), F.sum("salary").alias("_ss"),
                F.min("salary").alias("_lo"), F.max("salary").alias("_hi")))
    stints = open_rows(t.dept_emp).groupBy("emp_no", "dept_no").agg(F.count(F.lit(1)).alias("_dn"))
    members = t.employees.select("emp_no", "hire_date").join(pay, "emp_no").join(stints, "emp_no")
    fan = F.col("_dn")
    extra = []
    if titles:
        held = (open_rows(t.titles).groupBy("emp_no")
                .agg(F.count(F.lit(1)).alias("_tn"), F.collect_set("title").alias("_titles"),
                     F.count_if(F.lower(F.col("title")).startswith("senior")).alias("_ts")))
        members = members.join(held, "emp_no")
        fan = fan * F.col("_tn")
        extra = [F.first("_titles").alias("titles"),
                 F.sum(F.col("_sr") * F.col("_dn") * F.col("_ts")).alias("senior_rows")]
    group = ["group"] if salary_group is not None else []
    return (members.join(broadcast_if_small(t.departments), "dept_no")
            .groupBy(*department, "emp_no", "hire_date", *group)
            .agg(F.sum(F.col("_sr") * fan).alias("rows"),
                 F.sum(F.col("_ss") * fan).alias("salary_sum"),
                 F.sum(F.col("_sn") * fan).alias("salary_count"),
                 F.min("_lo").alias("salary_min"), F.max("_hi").alias("salary_max"), *extra))


def latest_before(history: DataFrame, key: str, order: str, value: str,
                  alias: str) -> DataFrame:
    """For each (key, order) present in ``history``: the value held just before.

    ``alias`` is the greatest ``value`` among the rows of the latest ``order``
    strictly earlier than this one (rows on the same date never count), or
    null.  The history is first reduced to one row per key and date with a
    map-side combined aggregate, so the window only sees distinct dates.
    """
    daily = history.groupBy(key, order).agg(F.max(value).alias("_day_value"))
    w = Window.partitionBy(key).orderBy(order)
    return daily.select(key, order, F.lag("_day_value").over(w).alias(alias))


def before_open_rows(history: DataFrame, key: str, order: str, value: str, alias: str) -> DataFrame:
    """(key, alias): what ``latest_before`` gives for the dates on which open rows start.

    ``alias`` is an array of (date, value), one entry per such date, so the
    result joins on the key alone and keeps the partitioning of a roster."""
    daily = history.groupBy(key, order).agg(F.max(value).alias("_day_value"), F.max(is_open()).alias("_open"))
    w = Window.partitionBy(key).orderBy(order)
    return (daily.select(key, F.col(order).alias("date"), "_open", F.lag("_day_value").over(w).alias("value"))
            .filter("_open").groupBy(key).agg(F.collect_list(F.struct("date", "value")).alias(alias)))


def consecutive_moves(stints: DataFrame, key: str, order: str, group: str) -> DataFrame:
    """Pairs of consecutive rows per key as counted groups.

    Row a is followed by b when b's ``order`` is the next later value of the
    key; rows sharing a date pair with every row at the neighbouring date.
    Returns ``key, from_order, to_order, from_group, to_group, moves`` where
    ``moves`` counts row pairs, without materialising the pairs themselves.
    """
    counted = stints.groupBy(key, order, group).agg(F.count(F.lit(1)).alias("_n"))
    dates = stints.select(key, order).distinct()
    w = Window.partitionBy(key).orderBy(order)
    steps = dates.select(key, order, F.lead(order).over(w).alias("_next")).filter(F.col("_next").isNotNull())
    a = counted.select(key, F.col(order).alias("from_order"), F.col(group).alias("from_group"),
                       F.col("_n").alias("_na"))
    b = counted.select(key, F.col(order).alias("to_order"), F.col(group).alias("to_group"),
                       F.col("_n").alias("_nb"))
    return (steps.select(key, F.col(order).alias("from_order"), F.col("_next").alias("to_order"))
            .join(a, [key, "from_order"])
            .join(b, [key, "to_order"])
            .select(key, "from_order", "to_order", "from_group", "to_group",
                    (F.col("_na") * F.col("_nb")).alias("moves")))


def scd2_apply(history: DataFrame, changes: DataFrame, key, as_of: dt.date | str,
               match: DataFrame | None = None, start: str = "from_date", end: str = "to_date",
               open_end=OPEN_END, close_updates: dict[str, Column] | None = None) -> DataFrame:
    """Apply new values to a type-2 history and return the whole new table.

    Open rows whose ``match`` columns (default: the key of ``changes``) appear
    in ``match`` get ``end = as_of`` (plus ``close_updates``); every row of
    ``changes`` becomes a new open row starting ``as_of``.  Columns of the
    history missing from ``changes`` are null in new rows.  Closed rows pass
    through without a shuffle; only open rows are joined to the changed keys.
    A second change on the same day leaves a zero-length closed row.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    match = changes.select(*_keys(key)) if match is None else match
    match_cols = match.columns
    opened = open_condition(end, open_end)
    untouched = history.filter(~F.coalesce(opened, F.lit(False)))
    marked = (history.filter(opened)
              .join(match.distinct().withColumn("_hit", F.lit(True)), match_cols, "left"))
    updates = {end: F.when(F.col("_hit"), F.lit(as_of)).otherwise(F.col(end))}
    for name, value in (close_updates or {}).items():
        updates[name] = F.when(F.col("_hit"), value).otherwise(F.col(name))
    closed = marked.withColumns(updates).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in history.schema.fields])
    new_rows = (changes.withColumn(start, F.lit(as_of))
                .withColumn(end, F.lit(open_end).cast(history.schema[end].dataType)))
    new_rows = new_rows.select(*[
        (F.col(f.name) if f.name in new_rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in history.schema.fields])
    return untouched.unionByName(closed).unionByName(new_rows)


def update_matching(target: DataFrame, source_keys: DataFrame, on: Sequence[str],
                    condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... FROM: rows meeting ``condition`` whose ``on`` columns appear in
    ``source_keys`` get ``assignments``, once however many source rows match.
    Row count never changes: the source is reduced to distinct keys first."""
    hits = source_keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    candidates = target.filter(condition)
    rest = target.filter(~F.coalesce(condition, F.lit(False)))
    joined = candidates.join(hits, list(on), "left")
    updated = joined.withColumns({
        name: F.when(F.col("_hit"), value).otherwise(F.col(name)) for name, value in assignments.items()
    }).select(*target.columns)
    return rest.unionByName(updated)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """INSERT ... ON CONFLICT DO NOTHING: one candidate per key, only keys not
    already present in ``target``."""
    key = list(key)
    fresh = (rows.dropDuplicates(key)
             .join(target.select(*key).distinct(), key, "left_anti"))
    return target.unionByName(fresh.select(*target.columns))


def row_counts(end: str = "to_date", open_end=OPEN_END, prefix: str = "") -> tuple[Column, Column]:
    """Aggregates ``rows`` and ``closed``: all rows and closed rows of a history."""
    closed = F.col(end).isNotNull()
    if open_end is not None:
        closed = closed & (F.col(end) != F.lit(open_end))
    return F.count(F.lit(1)).alias(f"{prefix}rows"), F.count_if(closed).alias(f"{prefix}closed")


def change_summary(before: DataFrame, after: DataFrame, end: str = "to_date",
                   open_end=OPEN_END) -> DataFrame:
    """Rows a change closed and opened: the growth in closed rows and the growth
    in all rows between two versions of a history (one aggregate per side)."""
    both = before.agg(*row_counts(end, open_end, "b_")).crossJoin(
        F.broadcast(after.agg(*row_counts(end, open_end, "a_"))))
    return both.select(
        (F.col("a_closed") - F.col("b_closed")).cast("long").alias("closed_rows"),
        (F.col("a_rows") - F.col("b_rows")).cast("long").alias("opened_rows"))


def attach_total(df: DataFrame, name: str = "total_count") -> DataFrame:
    """``COUNT(*) OVER ()`` without moving every row to one partition: a global
    count (partial counts per task) joined back as a one-row broadcast."""
    total = df.agg(F.count(F.lit(1)).alias(name))
    return df.crossJoin(F.broadcast(total))


__all__ = [
    "CURRENT_ROSTER_CTE", "EMPLOYEE_COLUMNS", "attach_total", "before_open_rows", "change_summary", "consecutive_moves",
    "current_roster", "insert_if_absent", "roster_members", "selected_keys", "is_open", "latest_before", "open_condition",
    "open_rows", "row_counts", "scd2_apply", "update_matching",
]
