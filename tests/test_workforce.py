"""Pay gaps and salary changes on rows worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from helpers import OPEN, D, frame, salaried
from staffline.plans.change_control import salary_change_control
from staffline.plans.workforce import adjusted_pay_gap

START = D(2020, 1, 1)


def staffed(spark, people):
    """Tables of (gender, department, title, hire date, salary)."""
    rows = list(enumerate(people))
    return salaried(spark, employees=[(i, D(1970, 1, 1), "Ann", "Lee", p[0], p[3]) for i, p in rows], dept_emp=[(i, p[1], START, OPEN) for i, p in rows],
                    titles=[(i, p[2], START, OPEN) for i, p in rows], salaries=[(i, p[4], START, OPEN) for i, p in rows])


def test_pay_gap_equals_a_full_fit_and_is_null_where_open(spark):
    rng = np.random.default_rng(4)
    people = [("MF"[rng.integers(2)], "d001", ["Engineer", " engineer", "Clerk"][rng.integers(3)], D(int(rng.integers(1990, 2020)), 5, 1),
               int(rng.integers(40_000, 90_000))) for _ in range(60)]
    odd = [("M", "d002", "A", START, 100), ("F", "d002", "B", START, 80),  # never in the same title
           ("M", "d003", "A", START, 100), ("F", "d003", "A", START, 80),  # equal service
           ("M", "d004", "A", START, 100), ("F", "d004", "A", D(2010, 1, 1), 80),  # service or gender
           ("M", "d005", "A", START, 100), ("F", "d005", "A", START, 0)]
    got = {r["dept_no"]: tuple(r)[1:] for r in adjusted_pay_gap(staffed(spark, people + odd)).collect()}
    x = np.array([[t.strip().lower() == "clerk", t.strip().lower() != "clerk", (D(2026, 3, 9) - h).days / 365, g == "F"] for g, _, t, h, _ in people], float)
    fitted = np.linalg.lstsq(x, np.log([p[4] for p in people]), rcond=None)[0][3]
    assert got["d001"][3] == pytest.approx(100 * (1 - math.exp(fitted)))
    gap = pytest.approx(20.0)
    assert {d: got[d] for d in ("d002", "d003", "d004", "d005")} == {
        "d002": (1, 1, gap, None), "d003": (1, 1, gap, gap), "d004": (1, 1, gap, None), "d005": (1, 0, None, None)}


def test_changes_are_explained_by_requests_of_their_day(spark):
    # Log lines made up for the test.
    line = lambda n, day, request, status=200: (dt.datetime(2026, 3, day, 23, 59), "hr", n, f"HR | {request} | Status: {status} | 5ms")
    update = "PUT /hr/employees/update_salary?x=1&emp_no="
    log = frame(spark, "app_log", [line(1, 2, update + "1"), line(1, 2, update + "1"), line(2, 2, update + "12"), line(3, 3, update + "2", 500),
                                   line(4, 4, "PUT /payroll/salaries/adjust?factor=2"), line(5, 5, "GET /"), line(6, 3, "GET" + update[3:] + "2")])
    pay = lambda emp_no, day, salary=10: (emp_no, salary, D(2026, 3, day), OPEN)
    t = salaried(spark, dept_emp=[(3, "d005", START, START), (3, "d005", START, OPEN), (4, "d001", START, OPEN)],
                 salaries=[pay(1, 1), pay(1, 2), pay(1, 2), pay(1, 2, 11), pay(2, 3), pay(3, 4), pay(4, 4), pay(3, 5), pay(3, 6)])
    got = sorted((r["emp_no"], r["from_date"].day, *tuple(r)[2:]) for r in salary_change_control(t, log).collect())
    assert got == [(1, 2, 2, 1, 0, True), (2, 3, 1, 0, 0, False), (3, 4, 1, 0, 1, True), (3, 5, 1, 0, 0, False), (4, 4, 1, 0, 0, False)]
    assert salary_change_control(t, log.limit(0)).count() == 0
