"""Declared schemas of every input table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_NTZ, _TS = T.TimestampNTZType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_STINT = (("emp_no", _L), ("dept_no", _S), ("from_date", _D), ("to_date", _D))

SCHEMAS: dict[str, T.StructType] = {
    # salaried model: open rows end on 9999-01-01
    "employees": _schema(("emp_no", _L), ("birth_date", _D), ("first_name", _S),
                         ("last_name", _S), ("gender", _S), ("hire_date", _D)),
    "departments": _schema(("dept_no", _S), ("dept_name", _S)),
    "dept_emp": _schema(*_STINT),
    "dept_manager": _schema(*_STINT),
    "titles": _schema(("emp_no", _L), ("title", _S), ("from_date", _D), ("to_date", _D)),
    "salaries": _schema(("emp_no", _L), ("salary", _L), ("from_date", _D), ("to_date", _D)),
    # hourly model: open rows have a null end_date, pay rates are append-only
    "person": _schema(("business_entity_id", _L), ("first_name", _S), ("last_name", _S)),
    "employee": _schema(("business_entity_id", _L), ("job_title", _S), ("hire_date", _D),
                        ("sick_leave_hours", _I), ("vacation_hours", _I)),
    "department": _schema(("department_id", _I), ("name", _S)),
    "department_history": _schema(("business_entity_id", _L), ("department_id", _I),
                                  ("shift_id", _I), ("start_date", _D), ("end_date", _D),
                                  ("modified_date", _NTZ)),
    "pay_history": _schema(("business_entity_id", _L), ("rate_change_date", _NTZ),
                           ("rate", T.DecimalType(19, 4)), ("pay_frequency", _I),
                           ("modified_date", _NTZ)),
    # container log, one row per collected line
    "app_log": _schema(("ts", _TS), ("container", _S), ("log_offset", _L), ("line", _S)),
}

SALARIED_TABLES = ("employees", "departments", "dept_emp", "dept_manager", "titles", "salaries")
HOURLY_TABLES = ("person", "employee", "department", "department_history", "pay_history")
