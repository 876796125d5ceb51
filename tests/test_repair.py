"""Repaired histories and people registered twice."""

import datetime as dt

import pytest

from helpers import D, hourly, person, salaried
from staffline import jobs
from staffline.plans.same_person import double_registered_staff
from staffline.sources.tables import scan_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairing_repaired_tables_changes_nothing(spark, data_dir, tmp_path, folder):
    outcomes = jobs.repair_histories(spark, f"{data_dir}/{folder}", str(tmp_path / "out"))
    dropped = spark.read.parquet(str(tmp_path / "out" / "dropped_rows.parquet"))
    assert dropped.count() == outcomes.filter("outcome IN ('empty', 'hidden')").count() > 0
    for name in ("employees", "departments", "dept_manager"):
        scan_table(spark, f"{data_dir}/{folder}", name).write.parquet(str(tmp_path / "out" / f"{name}.parquet"))
    again = jobs.repair_histories(spark, str(tmp_path / "out"), str(tmp_path / "again"))
    assert {r[0] for r in again.select("outcome").distinct().collect()} == {"kept"}
    once, twice = (scan_table(spark, str(tmp_path / d), "salaries") for d in ("out", "again"))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


def test_people_registered_twice(spark):
    day = lambda n: D(2020, 1, 1) + dt.timedelta(days=n)
    # Names made up for the test.
    staff = {1: ("José", "Núñez", 0), 2: ("Jos", "Nunez", 9), 3: ("Ann", "Lee", 5), 4: (" ", "Lee", 1), 5: ("Bo", "Li", None), 6: ("Zoe", "Ash", 3)}
    t = salaried(spark, employees=[
        person(10, "JOSE", "Nunez-updated-updated", day(50)), person(11, "jose", "nunez ", day(3)), person(12, "Jose", "Nune", day(0)),
        person(13, "Ann", "Leigh", day(5)), person(14, "Anne", "Lee", day(8)), person(15, "Ann", "Lea", day(2)), person(16, "", "Lee", day(1)),
        person(17, "Bo", "Li", day(1)), person(18, "Bo", "Li", None), person(19, "Zeo", "Ash", day(3))])
    h = hourly(spark, person=[(i, first, last) for i, (first, last, _) in staff.items()],
               employee=[(i, "Clerk", None if n is None else day(n), 0, 0) for i, (_, _, n) in staff.items()])
    got = {tuple(r) for r in double_registered_staff(t, h).collect()}
    assert got == {(1, 3, 11, 0, 3), (2, 2, 11, 1, 6), (3, 2, 14, 1, 3), (5, 2, 17, 0, None)}
