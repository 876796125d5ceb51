"""Run a reference SQL statement in DuckDB over the same Parquet tables and
compare its rows with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("employees", "departments", "dept_emp", "dept_manager", "titles", "salaries",
          "person", "employee", "department", "department_history", "pay_history", "app_log")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row: tuple) -> tuple:
    return tuple((0, "") if x is None else (1, round(x, 2)) if isinstance(x, float) else (2, repr(x))
                 for x in row)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when both are equal as multisets (floats within 1e-9 relative)."""
    a, b = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return ""
    only_s, only_d = Counter(a) - Counter(b), Counter(b) - Counter(a)
    return (f"spark={len(a)} duck={len(b)}\n only spark: {list(only_s.items())[:limit]}"
            f"\n only duck: {list(only_d.items())[:limit]}")
