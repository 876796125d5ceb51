"""Sinks: snapshots of changed tables, appends, and bounded JSON exports.

Nothing here overwrites a path a plan reads: a changed table is written once
to a new folder and read back from there, which also cuts its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.session import new_location


def sink_snapshot(df: DataFrame, path: str) -> str:
    """Write a whole table to a path that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and return the
    written table, read back with the same schema."""
    path = sink_snapshot(df, new_location(spark, name))
    return spark.read.schema(df.schema).parquet(path)


def sink_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """``INSERT``: append rows to a Parquet table (created if missing)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_json(df: DataFrame, path: str, rows_per_file: int = 1000) -> str:
    """Write rows as JSON lines, at most ``rows_per_file`` per file, nulls as
    explicit nulls and dates as ISO text, into a folder that must not exist."""
    (df.write.mode("errorifexists")
     .option("maxRecordsPerFile", int(rows_per_file))
     .option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd")
     .json(path))
    return path
