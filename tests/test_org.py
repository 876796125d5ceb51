"""Hourly-model reports on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import hourly

from staffline.plans import org

T = dt.datetime(2020, 1, 1)


def test_department_means_keep_their_precision(spark):
    people = [1, 2, 3]
    h = hourly(
        spark, department=[(7, "Make"), (16, "Empty")], person=[(i, "A", "B") for i in people],
        employee=[(i, "Fitter", dt.date(2010, 1, 1), 10 * i, 20) for i in people],
        department_history=[(i, 7, 1, dt.date(2010, 1, 1), None, T) for i in people],
        pay_history=[(i, T, Decimal(r), 1, T) for i, r in zip(people, ("10.0000", "10.0000", "20.0001"))])
    full, empty = org.org_hierarchy(h).collect()
    assert (full["employee_count"], empty["employee_count"]) == (3, 0)
    assert full["average_salary"] == pytest.approx(40.0001 / 3, rel=1e-12)
    assert full["annual_labour_cost"] == Decimal("83200.2080")
    assert (full["min_salary"], full["max_salary"]) == (Decimal("10.0000"), Decimal("20.0001"))
    assert full["cost_per_employee"] == Decimal("27733.40")
    assert full["salary_spread_percent"] == Decimal("100.00")
    assert full["average_sick_leave_hours"] == 20 and empty["average_salary"] is None
    costs = {r["department_id"]: r for r in org.org_department_costs(h).collect()}
    assert costs[7]["average_annual_salary"] == pytest.approx(40.0001 * 2080 / 3, rel=1e-12)
