"""A storage layout for repeated reporting: the salaried tables as catalog
tables bucketed by ``emp_no``.

Every roster and per-employee plan joins on ``emp_no``; with all inputs in the
same number of buckets those joins read co-located buckets and need no
shuffle at all.  Histories are sorted by ``to_date`` inside each bucket, so
the open rows (the greatest end date) sit together at the end of each file
and Parquet row-group statistics let the open-row filter skip the closed
history.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from staffline.sources.tables import HourlyTables, SalariedTables

BUCKETED = ("employees", "dept_emp", "dept_manager", "titles", "salaries")


def store_salaried(spark: SparkSession, t: SalariedTables, location: str, buckets: int,
                   prefix: str = "hr") -> SalariedTables:
    """Write ``t`` as tables ``<prefix>_<name>`` stored under ``location`` (which
    must not exist yet) and return the bundle read back from the catalog."""
    for name in SalariedTables.__dataclass_fields__:
        writer = getattr(t, name).write.mode("errorifexists").option("path", f"{location.rstrip('/')}/{name}")
        if name in BUCKETED:
            order = "emp_no" if name == "employees" else "to_date"
            writer = writer.bucketBy(buckets, "emp_no").sortBy(order)
        writer.saveAsTable(f"{prefix}_{name}")
    return stored_salaried(spark, prefix)


def stored_salaried(spark: SparkSession, prefix: str = "hr") -> SalariedTables:
    """The salaried bundle from tables written by ``store_salaried``."""
    return SalariedTables(**{name: spark.table(f"{prefix}_{name}") for name in SalariedTables.__dataclass_fields__})


HOURLY_BUCKETED = {"person": "business_entity_id", "employee": "business_entity_id",
                   "department_history": "end_date", "pay_history": "rate_change_date"}


def store_hourly(spark: SparkSession, h: HourlyTables, location: str, buckets: int,
                 prefix: str = "staff") -> HourlyTables:
    """The hourly model stored the same way, bucketed by ``business_entity_id``
    (stints sorted by end date, rates by change date inside each bucket)."""
    for name in HourlyTables.__dataclass_fields__:
        writer = getattr(h, name).write.mode("errorifexists").option("path", f"{location.rstrip('/')}/{name}")
        if name in HOURLY_BUCKETED:
            writer = writer.bucketBy(buckets, "business_entity_id").sortBy(HOURLY_BUCKETED[name])
        writer.saveAsTable(f"{prefix}_{name}")
    return stored_hourly(spark, prefix)


def stored_hourly(spark: SparkSession, prefix: str = "staff") -> HourlyTables:
    """The hourly bundle from tables written by ``store_hourly``."""
    return HourlyTables(**{name: spark.table(f"{prefix}_{name}") for name in HourlyTables.__dataclass_fields__})
