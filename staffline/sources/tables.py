"""Scans of the input tables with their declared schemas (one Parquet file or
folder per table below a base path) and the per-model table bundles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staffline.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its fixed schema; filters and projections reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class SalariedTables:
    """The salaried model: employees and their effective-dated histories."""
    employees: DataFrame
    departments: DataFrame
    dept_emp: DataFrame
    dept_manager: DataFrame
    titles: DataFrame
    salaries: DataFrame


@dataclass(frozen=True)
class HourlyTables:
    """The hourly-rate model: people, staff, departments, stints and pay rates."""
    person: DataFrame
    employee: DataFrame
    department: DataFrame
    department_history: DataFrame
    pay_history: DataFrame


def salaried_tables(spark: SparkSession, base: str) -> SalariedTables:
    return SalariedTables(**{f: scan_table(spark, base, f) for f in SalariedTables.__dataclass_fields__})


def hourly_tables(spark: SparkSession, base: str) -> HourlyTables:
    return HourlyTables(**{f: scan_table(spark, base, f) for f in HourlyTables.__dataclass_fields__})


def app_log(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "app_log")
