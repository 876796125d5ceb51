"""The staff directory and pages far down in a search."""

import datetime as dt

import pytest

import oracle
from helpers import D, person, salaried
from staffline import jobs
from staffline.operators.ranked import write_ranked
from staffline.plans import org, staff
from staffline.sources.tables import hourly_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_directory_matches_reference_sql(spark, data_dir, folder):
    got = oracle.rows_of_spark(jobs.staff_directory(spark, f"{data_dir}/{folder}"))
    assert oracle.diff(got, oracle.rows_of_duck(oracle.duck(f"{data_dir}/{folder}"), staff.STAFF_DIRECTORY_SQL)) == ""


def test_pages_equal_slices(spark):
    rows = [(i % 7 if i % 5 else None, i) for i in range(200)]
    table = write_ranked(spark.createDataFrame(rows, "k int, i int").repartition(5), ["k", "i"], "pages")
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for number in (1, 2, 17, 29, 30):
        got = [tuple(r) for r in table.page(number, 7).collect()]
        assert got == [(*order[at], at + 1) for at in range(7 * number - 7, min(7 * number, 200))]
    assert write_ranked(spark.createDataFrame([], "k int"), ["k"], "pages").page(1, 5).count() == 0


def test_far_pages_of_a_search_equal_near_ones(spark, data_dir, monkeypatch):
    tables = hourly_tables(spark, f"{data_dir}/sf0.001")
    near = [org.org_employee_search(tables, page=page, page_size=7).collect() for page in (2, 3)]
    monkeypatch.setattr(org, "NEAR_ROWS", 0)
    assert [org.org_employee_search(tables, page=page, page_size=7).collect() for page in (2, 3)] == near


def test_retention_counts_current_staff_as_undecided(spark):
    stint = lambda emp_no, end: (emp_no, "d001", D(2020, 2, 29), end)
    t = salaried(spark, employees=[person(i, hired=D(2020, 2, 29)) for i in range(1, 5)],
                 dept_emp=[stint(1, D(2021, 2, 28)), stint(2, D(2021, 3, 1)), stint(3, dt.date(9999, 1, 1)), stint(3, dt.date(9999, 1, 1))])
    got = [tuple(r) for r in staff.retention_by_hire_year(t, as_of="2022-03-01").orderBy("service_year").collect()]
    assert got == [(2020, 0, 3, 1, pytest.approx(2 / 3)), (2020, 1, 2, 1, pytest.approx(1 / 3)), (2020, 2, 1, 0, pytest.approx(1 / 3))]
