"""Loaders (validation, quarantine, versions), layouts and sinks."""

import datetime as dt
import os

import pytest

from helpers import  frame, person
from staffline.sources.sinks import sink_json, sink_snapshot


def _write_extracts(spark, folder, tables):
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_json_export_is_bounded_and_round_trips(spark, tmp_path):
    rows = frame(spark, "employees", [person(i) for i in range(1, 26)] + [(99, None, None, None, None, None)])
    folder = sink_json(rows.coalesce(1), str(tmp_path / "export"), rows_per_file=10)
    files = [f for f in os.listdir(folder) if f.endswith(".json")]
    assert len(files) == 3
    back = spark.read.schema(rows.schema).json(folder)
    assert sorted(back.collect()) == sorted(rows.collect())
    text = open(os.path.join(folder, sorted(files)[0])).read()
    assert '"birth_date":"1970-01-01"' in text or '"birth_date":null' in text
    with pytest.raises(Exception):
        sink_json(rows, folder)


def test_snapshot_never_overwrites(spark, tmp_path):
    df = frame(spark, "departments", [("d001", "A")])
    path = sink_snapshot(df, str(tmp_path / "snap"))
    with pytest.raises(Exception):
        sink_snapshot(df, path)


def test_column_profile_counts_mapped_values(spark):
    from staffline.sources.layouts import column_profile
    pay = spark.createDataFrame([(1, 100, None, None), (2, None, None, None)],
                                "employee_id long, amount long, from_date date, to_date date")
    got = {r["column_name"]: (r["source_column"], r["n_values"], r["smallest"], r["greatest"])
           for r in column_profile({"salary": pay}, "postgresql").collect()}
    assert got == {"emp_no": ("employee_id", 2, "1", "2"), "salary": ("amount", 1, "100", "100"),
                   "from_date": ("from_date", 0, None, None), "to_date": ("to_date", 0, None, None)}
