"""Source layouts: each database dialect's table and column names mapped to
the canonical tables, and a partitioned JDBC reader for live databases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sources.loaders import MissingColumn
from staffline.sources.schemas import SCHEMAS

_SAME = {name: (name, {f.name: f.name for f in SCHEMAS[name].fields})
         for name in ("employees", "departments", "dept_emp", "dept_manager", "titles", "salaries")}

# canonical table -> (table name in the source, {canonical column: source column})
LAYOUTS: dict[str, dict[str, tuple[str, dict[str, str]]]] = {
    "mysql": _SAME,
    "postgresql": {
        "employees": ("employee", {"emp_no": "id", "birth_date": "birth_date", "first_name": "first_name",
                                   "last_name": "last_name", "gender": "gender", "hire_date": "hire_date"}),
        "departments": ("department", {"dept_no": "id", "dept_name": "dept_name"}),
        "dept_emp": ("department_employee", {"emp_no": "employee_id", "dept_no": "department_id",
                                             "from_date": "from_date", "to_date": "to_date"}),
        "dept_manager": ("department_manager", {"emp_no": "employee_id", "dept_no": "department_id",
                                                "from_date": "from_date", "to_date": "to_date"}),
        "titles": ("title", {"emp_no": "employee_id", "title": "title", "from_date": "from_date",
                             "to_date": "to_date"}),
        "salaries": ("salary", {"emp_no": "employee_id", "salary": "amount", "from_date": "from_date",
                                "to_date": "to_date"}),
    },
    "sqlserver": {
        "person": ("Person.Person", {"business_entity_id": "BusinessEntityID", "first_name": "FirstName",
                                     "last_name": "LastName"}),
        "employee": ("HumanResources.Employee", {"business_entity_id": "BusinessEntityID", "job_title": "JobTitle",
                                                 "hire_date": "HireDate", "sick_leave_hours": "SickLeaveHours",
                                                 "vacation_hours": "VacationHours"}),
        "department": ("HumanResources.Department", {"department_id": "DepartmentID", "name": "Name"}),
        "department_history": ("HumanResources.EmployeeDepartmentHistory", {
            "business_entity_id": "BusinessEntityID", "department_id": "DepartmentID", "shift_id": "ShiftID",
            "start_date": "StartDate", "end_date": "EndDate", "modified_date": "ModifiedDate"}),
        "pay_history": ("HumanResources.EmployeePayHistory", {
            "business_entity_id": "BusinessEntityID", "rate_change_date": "RateChangeDate", "rate": "Rate",
            "pay_frequency": "PayFrequency", "modified_date": "ModifiedDate"}),
    },
}


def conform_table(df: DataFrame, dialect: str, table: str) -> DataFrame:
    """One source table renamed and cast to its canonical layout; a missing
    column raises ``MissingColumn``."""
    source, mapping = LAYOUTS[dialect][table]
    missing = [src for src in mapping.values() if src not in df.columns]
    if missing:
        raise MissingColumn(f"{dialect} {source}: missing column(s) {', '.join(missing)}")
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    return df.select(*[F.col(src).cast(types[canon]).alias(canon) for canon, src in mapping.items()])


def conform_schema(tables: dict[str, DataFrame], dialect: str) -> dict[str, DataFrame]:
    """Source tables keyed by their source names -> canonical tables keyed by
    canonical names (tables absent from ``tables`` are skipped)."""
    out = {}
    for canonical, (source, _) in LAYOUTS[dialect].items():
        if source in tables:
            out[canonical] = conform_table(tables[source], dialect, canonical)
    return out


def column_profile(tables: dict[str, DataFrame], dialect: str) -> DataFrame:
    """What each canonical column holds after the mapping: one row per column of
    the given source tables with its source name, its number of values and the
    smallest and greatest of them as text.  Each table is read once."""
    profiles = []
    for canonical, df in conform_schema(tables, dialect).items():
        source, mapping = LAYOUTS[dialect][canonical]
        columns = F.array(*[F.struct(
            F.lit(name).alias("column_name"), F.lit(origin).alias("source_column"), F.count(name).alias("n_values"),
            F.min(name).cast("string").alias("smallest"), F.max(name).cast("string").alias("greatest"))
            for name, origin in mapping.items()])
        profiles.append(df.agg(columns.alias("columns")).select(
            F.lit(dialect).alias("dialect"), F.lit(canonical).alias("table_name"), F.lit(source).alias("source_table"),
            F.inline("columns")))
    return reduce(DataFrame.unionByName, profiles)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
              properties: dict[str, str] | None = None, lower: int | None = None,
              upper: int | None = None) -> DataFrame:
    """Read a table over JDBC in ``num_partitions`` parallel range scans of an
    integer key.  Without bounds, one ``MIN``/``MAX`` query finds them; rows
    outside the bounds still land in the first or last partition."""
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props).first()
        lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=max(upper, lower + 1),
                           numPartitions=num_partitions, properties=props)


def jdbc_tables(spark: SparkSession, url: str, dialect: str, tables: list[str], num_partitions: int,
                properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read canonical tables from a live database of ``dialect``, each split by
    its employee key into parallel range partitions, and conform them."""
    out = {}
    for canonical in tables:
        source, mapping = LAYOUTS[dialect][canonical]
        key = mapping.get("emp_no") or mapping.get("business_entity_id") or mapping.get("department_id") \
            or next(iter(mapping.values()))
        df = scan_jdbc(spark, url, source, key, num_partitions, properties)
        out[canonical] = conform_table(df, dialect, canonical)
    return out
