"""Periods, monthly costs, payslips and pool pressure on hand-worked rows."""

import datetime as dt
from decimal import Decimal

from helpers import OPEN, D, frame, salaried
from staffline import jobs
from staffline.plans import pay_periods
from staffline.plans.incidents import connection_pool_pressure


def test_timeline_by_hand(spark):
    t = salaried(
        spark,
        dept_emp=[(1, "d001", D(2020, 1, 1), D(2020, 3, 1)), (1, "d001", D(2020, 1, 1), D(2020, 3, 1)), (1, "d005", D(2020, 3, 1), OPEN)],
        # The short title ends before the one that it interrupts, which then counts again.
        titles=[(1, "Staff", D(2020, 1, 1), None), (1, "Deputy", D(2020, 2, 1), D(2020, 2, 10)), (2, "Staff", D(2020, 1, 1), D(2020, 1, 1))],
        salaries=[(1, 100, D(2020, 1, 1), D(2020, 4, 1)), (1, 120, D(2020, 1, 1), D(2020, 4, 1))])
    assert sorted(map(tuple, pay_periods.employment_timeline(t).collect())) == [
        (1, D(2020, 1, 1), D(2020, 2, 1), "d001", "Staff", 120),
        (1, D(2020, 2, 1), D(2020, 2, 10), "d001", "Deputy", 120),
        (1, D(2020, 2, 10), D(2020, 3, 1), "d001", "Staff", 120),
        (1, D(2020, 3, 1), D(2020, 4, 1), "d005", "Staff", 120),
        (1, D(2020, 4, 1), OPEN, "d005", "Staff", None)]


def test_labour_cost_by_hand(spark):
    t = salaried(
        spark, dept_emp=[(1, "d001", D(2026, 1, 31), D(2026, 2, 3)), (1, "d005", D(2026, 2, 3), OPEN), (2, "d001", D(2026, 1, 1), OPEN)],
        salaries=[(1, 36500, D(2026, 1, 1), OPEN), (2, 365, D(2026, 2, 28), D(2026, 3, 1))])
    assert sorted(map(tuple, pay_periods.labour_cost_by_month(t, as_of="2026-03-02").collect())) == [
        ("d001", D(2026, 1, 1), 1, 1, Decimal("100.00")), ("d001", D(2026, 2, 1), 2, 3, Decimal("201.00")),
        ("d005", D(2026, 2, 1), 1, 26, Decimal("2600.00")), ("d005", D(2026, 3, 1), 1, 1, Decimal("100.00"))]


def test_repeated_payroll_pays_once(spark, data_dir, tmp_path):
    tables, ledger = f"{data_dir}/sf0.001", str(tmp_path / "ledger")
    february = jobs.payroll_run(spark, tables, "2026-02", ledger).collect()
    march = jobs.payroll_run(spark, tables, "2026-03", ledger).collect()
    assert march and sorted(jobs.payroll_run(spark, tables, "2026-03", ledger).collect()) == sorted(march)
    assert spark.read.parquet(ledger).count() == len(february) + len(march)
    assert {r["pay_month"] for r in february} == {D(2026, 2, 1)}


def test_payslip_pays_raises_by_day(spark):
    t = salaried(spark, salaries=[(1, 365, D(2020, 1, 1), D(2026, 3, 11)), (1, 730, D(2026, 3, 11), OPEN), (2, 99, D(2026, 4, 1), OPEN)])
    assert [tuple(r) for r in pay_periods.payslips(t).collect()] == [(1, D(2026, 3, 1), 31, Decimal("52.00"))]


def test_pool_pressure_by_hand(spark):
    # made-up log lines: two statements side by side, one of them over three hours
    rows = [("2026-03-02 12:00:00.000", "7200500.000"), ("2026-03-02 11:00:00.000", "1000.000"), ("2026-03-02 11:00:01.000", "1000.000")]
    log = frame(spark, "app_log", [
        (dt.datetime(2026, 3, 2, 13), "db-1", i, f"{at} UTC [4] app@base LOG:  duration: {ms} ms  statement: SELECT 1") for i, (at, ms) in enumerate(rows)])
    got = connection_pool_pressure(log, pool=2).orderBy("hour_start").drop("hour_start").collect()
    assert [tuple(r) for r in got] == [("app", 1, 500.0, 0.0), ("app", 2, 3601000.0, 1000.0), ("app", 2, 3601000.0, 1000.0)]
