"""Hand-built edge cases for the history operators, rounding and the reports
that depend on them (same-day changes, gaps, ties, missing open rows)."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import D, OPEN, hourly, person, salaried
from staffline.functions import exact_mean, exact_ratio, fractional_years, truncated_quotient, uniform
from staffline.operators.history import (
    change_summary, consecutive_moves, current_roster, insert_if_absent, latest_before, scd2_apply,
)
from staffline.plans import admin, changes, hr, org, performance, reports


def test_latest_before_takes_greatest_on_latest_earlier_date(spark):
    rows = spark.createDataFrame(
        [(1, D(2000, 1, 1), 100), (1, D(2000, 1, 1), 200), (1, D(2001, 1, 1), 300),
         (1, D(2002, 1, 1), 50), (1, D(2002, 1, 1), 60)], "k long, d date, v long")
    got = {r["d"]: r["prev"] for r in latest_before(rows, "k", "d", "v", "prev").collect()}
    assert got == {D(2000, 1, 1): None, D(2001, 1, 1): 200, D(2002, 1, 1): 300}


def test_consecutive_moves_pair_every_row_at_neighbouring_dates(spark):
    rows = spark.createDataFrame(
        [(1, D(2000, 1, 1), "A"), (1, D(2000, 1, 1), "A"), (1, D(2001, 1, 1), "B"),
         (1, D(2001, 1, 1), "C"), (1, D(2003, 1, 1), "A"), (2, D(2000, 1, 1), "A")],
        "k long, d date, g string")
    got = {(r["from_group"], r["to_group"]): r["moves"] for r in consecutive_moves(rows, "k", "d", "g").collect()}
    assert got == {("A", "B"): 2, ("A", "C"): 2, ("B", "A"): 1, ("C", "A"): 1}


def test_transfer_audit_with_same_day_stints(spark):
    t = salaried(spark, dept_emp=[(1, "d001", D(2000, 1, 1), D(2001, 1, 1)), (1, "d002", D(2001, 1, 1), OPEN),
                                  (1, "d005", D(2001, 1, 1), OPEN), (2, "d001", D(2000, 1, 1), D(2000, 1, 11)),
                                  (2, "d002", D(2000, 1, 11), OPEN)])
    got = {(r[0], r[1]): (r[2], r[3]) for r in admin.admin_transfer_audit(t, min_count=1).collect()}
    assert got == {("Alpha", "Beta"): (2, (366 + 10) / 2), ("Alpha", "Gamma"): (1, 366.0)}


def test_scd2_apply_closes_open_rows_and_opens_one(spark):
    history = spark.createDataFrame(
        [(1, 100, D(2000, 1, 1), D(2001, 1, 1)), (1, 110, D(2001, 1, 1), OPEN), (1, 110, D(2001, 1, 1), OPEN),
         (2, 200, D(2000, 1, 1), OPEN), (3, 300, D(2026, 3, 9), OPEN), (4, 400, D(2000, 1, 1), None)],
        "emp_no long, salary long, from_date date, to_date date")
    change = spark.createDataFrame([(1, 120), (3, 310), (5, 500)], "emp_no long, salary long")
    after = scd2_apply(history, change, "emp_no", "2026-03-09")
    rows = sorted(after.collect())
    untouched = [r for r in rows if r["emp_no"] in (2, 4)]
    assert untouched == sorted(r for r in history.collect() if r["emp_no"] in (2, 4))
    for k in (1, 3, 5):
        opened = [r for r in rows if r["emp_no"] == k and r["to_date"] == OPEN]
        assert len(opened) == 1 and opened[0]["from_date"] == D(2026, 3, 9)
    assert [r for r in rows if r["emp_no"] == 3 and r["salary"] == 300][0]["to_date"] == D(2026, 3, 9)
    summary = change_summary(history, after).first()
    assert (summary["closed_rows"], summary["opened_rows"]) == (3, 3)
    assert tuple(change_summary(history, history).first()) == (0, 0)


def test_insert_if_absent_keeps_existing_keys(spark):
    target = spark.createDataFrame([(1, "d001", D(2000, 1, 1), D(2001, 1, 1)), (2, "d005", D(2000, 1, 1), OPEN)],
                                   "emp_no long, dept_no string, from_date date, to_date date")
    rows = spark.createDataFrame([(1, "d001", D(2026, 3, 9), OPEN), (2, "d001", D(2026, 3, 9), OPEN),
                                  (2, "d001", D(2026, 3, 9), OPEN)], target.schema)
    out = insert_if_absent(target, rows, ["emp_no", "dept_no"]).collect()
    assert len(out) == 3 and sum(1 for r in out if r["emp_no"] == 2 and r["dept_no"] == "d001") == 1


def test_exact_rounding_helpers(spark):
    df = spark.createDataFrame([(3, 2), (-3, 2), (1, 8), (-7, 2), (7, 0), (200010, 4)], "a long, b long")
    got = df.select(exact_ratio("a", "b", 0).alias("r0"), exact_ratio("a", "b", 2).alias("r2"),
                    truncated_quotient("a", "b").alias("q"), exact_mean("a", "b", 2).alias("m")).collect()
    assert [r["r0"] for r in got] == [Decimal(2), Decimal(-2), Decimal(0), Decimal(-4), None, Decimal(50003)]
    assert [r["r2"] for r in got][2] == Decimal("0.13")
    assert [r["q"] for r in got] == [1, -1, 0, -3, None, 50002]
    days = spark.createDataFrame([(3650,), (1,), (-1,)], "d int").select(fractional_years("d").alias("y"))
    assert [r["y"] for r in days.collect()] == [Decimal("10.0000"), Decimal("0.0027"), Decimal("-0.0027")]


def test_uniform_is_md5_prefix_over_2_pow_32(spark):
    got = spark.createDataFrame([(10001,), (42,)], "k long").select(uniform("k", 7).alias("u")).collect()
    for k, row in zip((10001, 42), got):
        want = int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert row["u"] == pytest.approx(want) and 0 <= row["u"] < 1


def test_raise_rounds_half_away_from_zero(spark):
    t = salaried(spark, salaries=[(1, 50005, D(2020, 1, 1), OPEN)], dept_emp=[(1, "d005", D(2020, 1, 1), OPEN)])
    new = [r for r in changes.adjust_department_salaries(t).collect() if r["to_date"] == OPEN]
    assert [r["salary"] for r in new] == [55006]


def test_missing_open_rows_drop_from_roster_but_not_from_hire_search(spark):
    t = salaried(spark, employees=[person(1, hired=D(1990, 1, 15)), person(2, hired=D(1990, 1, 15))],
                 salaries=[(1, 50000, D(2020, 1, 1), OPEN), (2, 60000, D(2020, 1, 1), OPEN)],
                 titles=[(2, "Staff", D(2020, 1, 1), OPEN)],
                 dept_emp=[(2, "d001", D(2020, 1, 1), OPEN), (2, "d002", D(2021, 1, 1), OPEN)])
    assert {r["emp_no"] for r in hr.hr_employee_list(t).collect()} == {2}
    found = hr.hr_search_by_hire_date(t).collect()
    assert sorted((r["emp_no"], r["title"], r["dept_name"]) for r in found if r["emp_no"] == 1) == [(1, None, None)]
    assert len([r for r in found if r["emp_no"] == 2]) == 2
    by_dept = {r["dept_no"]: r["employee_count"] for r in hr.hr_employees_by_department(t).collect()}
    assert by_dept == {"d001": 1, "d002": 1}


def test_previous_values_with_gaps_and_same_day_rows(spark):
    t = salaried(spark, employees=[person(1)],
                 salaries=[(1, 100, D(2000, 1, 1), D(2000, 6, 1)), (1, 90, D(2000, 3, 1), D(2001, 1, 1)),
                           (1, 120, D(2002, 1, 1), D(2002, 1, 1)), (1, 130, D(2002, 1, 1), OPEN)],
                 titles=[(1, "Staff", D(2000, 1, 1), D(2002, 1, 1)), (1, "Senior Staff", D(2002, 1, 1), OPEN)],
                 dept_emp=[(1, "d001", D(2000, 1, 1), OPEN)])
    row = performance.perf_career_progression(t).first()
    assert (row["previous_title"], row["previous_salary"]) == ("Staff", 90)
    audit = admin.admin_salary_audit(t).first()
    assert audit["previous_salary"] == 120  # the closed row with the latest end date


def test_top_salaries_keep_ties_at_rank_k(spark):
    emps = [person(i) for i in range(1, 8)]
    pay = [(i, s, D(2020, 1, 1), OPEN) for i, s in zip(range(1, 8), [90, 80, 80, 70, 60, 60, 50])]
    stints = [(i, "d001", D(2020, 1, 1), OPEN) for i in range(1, 8)]
    t = salaried(spark, employees=emps, salaries=pay, dept_emp=stints)
    ranks = sorted(r["salary_rank_in_dept"] for r in reports.report_top_salaries_by_dept(t, k=4).collect())
    assert ranks == [1, 2, 2, 3, 4, 4]


def test_single_title_holder_has_zero_deviation(spark):
    t = salaried(spark, titles=[(1, "Manager", D(2020, 1, 1), OPEN)], salaries=[(1, 70000, D(2020, 1, 1), OPEN)])
    row = reports.report_salary_by_title(t).first()
    assert (row["employee_count"], row["salary_stddev"], row["avg_salary"]) == (1, 0.0, Decimal("70000.00"))


def test_long_tenure_boundary_and_leavers(spark):
    as_of = dt.date(2026, 3, 9)
    exactly = as_of - dt.timedelta(days=3650)
    t = salaried(spark, employees=[person(1, hired=exactly), person(2, hired=exactly - dt.timedelta(days=1))],
                 titles=[(1, "Staff", exactly, OPEN), (2, "Staff", exactly, D(2020, 1, 1))],
                 dept_emp=[(1, "d001", exactly, OPEN), (2, "d001", exactly, D(2020, 1, 1))])
    assert [r["emp_no"] for r in reports.report_long_tenure(t).collect()] == [2]


def test_stint_closed_on_report_date_is_not_past(spark):
    t = salaried(spark, dept_emp=[(1, "d001", D(2020, 1, 1), D(2026, 3, 9)), (2, "d001", D(2020, 1, 1), D(2026, 3, 8))])
    got = {r["dept_no"]: r["past_employees"] for r in admin.admin_department_details(t).collect()}
    assert got == {"d001": 1, "d002": 0, "d005": 0}


def test_zero_minimum_rate_gives_null_spread(spark):
    h = hourly(spark, department=[(1, "Assembly"), (2, "Empty")],
               person=[(1, "A", "B"), (2, "C", "D")],
               employee=[(1, "Fitter", D(2010, 2, 28), 10, 20), (2, "Fitter", D(2012, 2, 29), 30, 40)],
               department_history=[(1, 1, 1, D(2010, 2, 28), None, dt.datetime(2010, 2, 28)),
                                   (2, 1, 1, D(2012, 2, 29), None, dt.datetime(2012, 2, 29))],
               pay_history=[(1, dt.datetime(2010, 2, 28), Decimal("0.0000"), 1, dt.datetime(2010, 2, 28)),
                            (2, dt.datetime(2012, 2, 29), Decimal("20.5000"), 1, dt.datetime(2012, 2, 29))])
    rows = {r["department_id"]: r for r in org.org_hierarchy(h).collect()}
    assert rows[1]["salary_spread_percent"] is None and rows[1]["cost_per_employee"] == Decimal("21320.00")
    assert rows[2]["employee_count"] == 0 and rows[2]["cost_per_employee"] is None
    metrics = {r["department_id"]: r for r in org.org_department_metrics(h).collect()}
    assert metrics[1]["avg_years_employed"] == 15  # (16 + 14) / 2, calendar years
    assert metrics[2]["avg_sick_leave_hours"] is None


def test_invalid_department_requests_are_rejected(spark):
    h = hourly(spark, department=[(1, "A"), (2, "B"), (3, "C")], employee=[(1, "X", D(2010, 1, 1), 1, 1)],
               department_history=[(1, 1, 2, D(2010, 1, 1), None, dt.datetime(2010, 1, 1))])
    for src, dst in ((None, 2), (1, 1), (1, 9), (3, 1)):
        with pytest.raises(changes.InvalidChange):
            changes.bulk_department_transfer(h, src, dst)
    with pytest.raises(changes.InvalidChange):
        changes.bulk_rate_adjustment(h, 2, 5)
    moved = changes.bulk_department_transfer(h, 1, 2).collect()
    opened = [r for r in moved if r["end_date"] is None]
    assert [(r["department_id"], r["shift_id"]) for r in opened] == [(2, 2)]


def test_roster_columns_and_join_keys(spark):
    t = salaried(spark, employees=[person(1)], salaries=[(1, 5, D(2020, 1, 1), OPEN)],
                 titles=[(1, "Staff", D(2020, 1, 1), OPEN)], dept_emp=[(1, "d009", D(2020, 1, 1), OPEN)])
    assert current_roster(t).count() == 0  # unknown department drops out
    assert current_roster(t, departments=False).select(F.col("salary")).first()[0] == 5


def test_completed_and_calendar_years_around_leap_day(spark):
    from staffline.functions import calendar_years, completed_years
    df = spark.createDataFrame([(D(2012, 2, 29), D(2013, 2, 28)), (D(2012, 2, 29), D(2013, 3, 1)),
                                (D(2010, 12, 31), D(2011, 1, 1))], "start date, finish date")
    got = df.select(completed_years("finish", "start").alias("c"), calendar_years("finish", "start").alias("y")).collect()
    assert [(r["c"], r["y"]) for r in got] == [(0, 1), (1, 1), (0, 1)]


def test_name_or_department_search_with_closed_stints(spark):
    t = salaried(spark, employees=[person(1, first="Zed", last="Quill"), person(2, first="Zed", last="Quill")],
                 dept_emp=[(1, "d005", D(2000, 1, 1), D(2001, 1, 1)), (1, "d001", D(2001, 1, 1), OPEN),
                           (2, "d005", D(2000, 1, 1), OPEN)])
    now = {(r["emp_no"], r["dept_name"]) for r in hr.hr_search_name_or_dept(t).collect()}
    ever = {(r["emp_no"], r["dept_name"]) for r in hr.hr_search_name_or_dept(t, current_only=False).collect()}
    assert now == {(2, "Gamma")} and ever == {(1, "Gamma"), (2, "Gamma")}


def test_staff_search_filters_and_pages(spark):
    ts = dt.datetime(2020, 1, 1)
    people = [(i, f"Ann{i}", "Lee" if i % 2 else "Ray") for i in range(1, 8)]
    staff = [(i, "Fitter", D(2010, 1, 1), 1, 1) for i in range(1, 8)]
    stints = [(i, 1 if i < 5 else 2, 1, D(2010, 1, 1), None, ts) for i in range(1, 8)]
    h = hourly(spark, person=people, employee=staff, department=[(1, "Assembly"), (2, "Tooling")],
               department_history=stints)
    page = org.org_employee_search(h, name="lee", department="ASSEM", page=2, page_size=1).collect()
    assert [(r["business_entity_id"], r["total_count"], r["total_pages"]) for r in page] == [(3, 2, 2)]
    everyone = org.org_employee_search(h, page=1, page_size=20).collect()
    assert len(everyone) == 7 and {r["total_pages"] for r in everyone} == {1}
    assert org.org_employee_search(h, name="zzz").collect() == []
    only = org.org_employee_analysis(h, department_id=2).collect()
    assert sorted(r["business_entity_id"] for r in only) == [5, 6, 7]


def test_dialect_variants_add_columns_only(spark, data_dir):
    from staffline.sources.tables import salaried_tables
    t = salaried_tables(spark, f"{data_dir}/sf0.001")
    base = reports.report_department_salary(t)
    with_id = reports.report_department_salary(t, with_dept_id=True)
    assert with_id.columns == ["dept_id"] + base.columns
    assert sorted(tuple(r)[1:] for r in with_id.collect()) == sorted(tuple(r) for r in base.collect())
    wide = reports.report_long_tenure(t, with_personal=True)
    assert wide.drop("birth_date", "gender").columns == reports.report_long_tenure(t).columns
    assert wide.count() == reports.report_long_tenure(t).count()
    from staffline.plans import payroll
    assert payroll.payroll_salary_by_employee(t, all_columns=True).columns[:6] == [
        "emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]


def test_transfer_can_leave_other_departments_open(spark):
    t = salaried(spark, dept_emp=[(1, "d005", D(2000, 1, 1), OPEN), (1, "d002", D(2001, 1, 1), OPEN),
                                  (2, "d005", D(2002, 1, 1), OPEN)])
    day = D(2026, 3, 9)
    moved = [(1, "d001", day, OPEN), (2, "d001", day, OPEN), (1, "d005", D(2000, 1, 1), day), (2, "d005", D(2002, 1, 1), day)]
    got = [tuple(r) for r in changes.transfer_employees(t, only_source=True).collect()]
    assert sorted(got) == sorted([*moved, (1, "d002", D(2001, 1, 1), OPEN)])
    got = [tuple(r) for r in changes.transfer_employees(t, limit=1).collect()]
    assert sorted(got) == sorted([(1, "d001", day, OPEN), (1, "d005", D(2000, 1, 1), day), (1, "d002", D(2001, 1, 1), day),
                                  (2, "d005", D(2002, 1, 1), OPEN)])


def test_change_jobs_print_what_they_did(spark, data_dir, capsys):
    from staffline import jobs
    base = f"{data_dir}/sf0.001"
    after = jobs.transfer_employees(spark, base, src="d005", dst="d002", limit=5)
    assert "opened 5 rows" in capsys.readouterr().out
    assert after.filter((F.col("from_date") == D(2026, 3, 9)) & (F.col("dept_no") == "d002")).count() == 5
    before = spark.read.parquet(f"{base}/pay_history.parquet").count()
    after = jobs.bulk_rate_adjustment(spark, base, department_id=7, percent="5")
    assert f"appended {after.count() - before} rows" in capsys.readouterr().out


def test_pay_equity_by_hand(spark):
    from staffline.plans import workforce
    people = [(n, D(1970, 1, 1), "A", "B", g, D(2000, 1, 1)) for n, g in ((1, "M"), (2, "F"), (3, None))]
    t = salaried(spark, employees=people, titles=[(n, "Engineer", D(2000, 1, 1), OPEN) for n in (1, 2, 3)],
                 dept_emp=[(n, "d001", D(2000, 1, 1), OPEN) for n in (1, 2, 3)],
                 salaries=[(1, 100, D(2000, 1, 1), OPEN), (1, 90, D(2000, 1, 1), OPEN), (2, 80, D(2000, 1, 1), OPEN),
                           (3, 60, D(2000, 1, 1), OPEN)])
    assert [tuple(r) for r in workforce.pay_equity_by_title(t).select(
        "title", "dept_no", "dept_name", "employees", "q1_salary", "median_salary", "q3_salary", "men", "women",
        "mean_men", "mean_women", "gap_percent").collect()] == [
        ("Engineer", "d001", "Alpha", 3, 70.0, 80.0, 90.0, 1, 1, 100.0, 80.0, 20.0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_roster_members_equal_the_materialised_roster(spark, data_dir, folder):
    import os

    import oracle
    from staffline.operators.history import roster_members
    from staffline.sources.tables import salaried_tables
    if not os.path.isdir(f"{data_dir}/{folder}"):
        pytest.skip(f"no {folder} tables")
    t = salaried_tables(spark, f"{data_dir}/{folder}")
    brute = (current_roster(t).groupBy("dept_name", "emp_no", "hire_date")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("salary").alias("salary_sum"),
                  F.count("salary").alias("salary_count"), F.min("salary").alias("salary_min"),
                  F.max("salary").alias("salary_max"),
                  F.array_sort(F.collect_set("title")).alias("titles"),
                  F.count_if(F.lower("title").startswith("senior")).alias("senior_rows")))
    summarised = roster_members(t).withColumn("titles", F.array_sort("titles"))
    assert oracle.diff(oracle.rows_of_spark(summarised.select(*brute.columns)),
                       oracle.rows_of_spark(brute)) == ""
