"""Small hand-built tables for edge cases."""

import datetime as dt

from staffline.sources.schemas import SCHEMAS
from staffline.sources.tables import HourlyTables, SalariedTables

D = dt.date
OPEN = D(9999, 1, 1)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def salaried(spark, **tables):
    empty = {n: [] for n in SalariedTables.__dataclass_fields__}
    empty.update(tables)
    if not empty["departments"]:
        empty["departments"] = [("d001", "Alpha"), ("d002", "Beta"), ("d005", "Gamma")]
    return SalariedTables(**{n: frame(spark, n, rows) for n, rows in empty.items()})


def hourly(spark, **tables):
    empty = {n: [] for n in HourlyTables.__dataclass_fields__}
    empty.update(tables)
    return HourlyTables(**{n: frame(spark, n, rows) for n, rows in empty.items()})


def person(emp_no, first="Ann", last="Lee", hired=D(2000, 1, 1)):
    return (emp_no, D(1970, 1, 1), first, last, "F", hired)
