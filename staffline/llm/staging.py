"""Intermediate tables in the shared folder, so that lost executors cost no recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staffline.session import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and go on from the files."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
