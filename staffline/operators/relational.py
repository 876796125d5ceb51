"""Relational helpers: size-checked broadcasts and rows per array element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.session import work_root

# Largest side table (rows) ever hinted for broadcast; beyond it the join is
# left to a shuffle.  Department-level tables have a few dozen rows.
BROADCAST_ROWS = 100_000

# Rows that one task sorts or groups at a time, so that larger tables take more tasks and not more memory.
ROWS_A_PART = 1_000_000


def small_or_none(df: DataFrame, max_rows: int = BROADCAST_ROWS, materialize: bool = False) -> DataFrame | None:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows, else None.

    ``materialize`` writes it with ``checkpoint()`` once it has passed the
    check, so only small tables are ever written."""
    if df.limit(max_rows + 1).count() > max_rows:
        return None
    if materialize:
        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df)


def narrow_to_keys(keys: DataFrame | None):
    """A function restricting a table to the rows whose key columns appear in
    ``keys`` (a small, already broadcast table from ``small_or_none``) by a
    broadcast semi-join, so a selective search never shuffles whole tables;
    with no small key set it returns tables unchanged."""
    if keys is None:
        return lambda df: df
    return lambda df: df.join(keys, keys.columns, "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows``
    rows; otherwise return it unchanged so Spark plans a shuffle join.

    ``materialize`` first writes a derived table with ``checkpoint()`` (to the
    shared checkpoint folder), so the size check and the join read the same
    stored rows instead of computing them twice.  The check stops counting at
    ``max_rows + 1``.
    """
    if materialize:
        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    small = small_or_none(df, max_rows)
    return df if small is None else small


def one_row_per_element(df: DataFrame, elements: str, element: str) -> DataFrame:
    """Rows repeated for every element of an array column, as ``element``.

    ``first`` is true on one row each, so a later aggregate can count distinct
    elements and still add every original row once.  Rows with an empty array
    stay, with a null element."""
    return (df.select("*", F.posexplode_outer(elements).alias("_at", element))
            .withColumn("first", F.coalesce(F.col("_at") == 0, F.lit(True))).drop("_at", elements))


def parts_for(*tables: DataFrame) -> int | None:
    """How many parts keep a grouping or sort of these rows at ROWS_A_PART each; None if the session's number does."""
    parts = -(-sum(df.count() for df in tables) // ROWS_A_PART)
    return parts if parts > int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """Rows with equal keys in one part, for groupings and windows by these and further columns."""
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)
