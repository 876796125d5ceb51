"""Joins of rows that share time, by buckets instead of comparisons of all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The narrowest bucket is 2**20 microseconds (about a second) wide; every level is 16 times as wide.
FIRST_BITS, LEVEL_BITS, LEVELS = 20, 4, 11


def _level() -> Column:
    """The first level whose buckets are as wide as the row is long, so that it touches two of them at most."""
    bits = F.length(F.bin(F.col("end") - F.col("start")))
    return F.greatest(F.lit(0), F.ceil((bits - FIRST_BITS) / LEVEL_BITS).cast("int"))


def _bucket(micros: Column, level: Column) -> Column:
    return F.call_function("shiftright", micros, (FIRST_BITS + LEVEL_BITS * level).cast("int"))


def join_overlapping(few: DataFrame, many: DataFrame, keys: list[str]) -> DataFrame:
    """Every pair of a row of ``few`` and a row of ``many`` with equal keys that share time.

    Both tables have ``start`` and ``end`` in microseconds; rows without a
    length share no time.  The result has the columns of both, with the shared time
    as ``start`` and ``end``.

    Two rows meet at the level of the longer one, in the bucket where their
    shared time starts.  So one very long row costs a few wide buckets, not
    millions of narrow ones.  Rows of ``few`` are laid out at every level from
    their own; those of ``many`` only at their own and at levels that ``few`` has.
    """
    few, many = (df.filter("end > start").withColumn("_own", _level()) for df in (few, many))
    used = F.array(*(F.lit(r["_own"]) for r in few.select("_own").distinct().collect())).cast("array<int>")

    def laid_out(df: DataFrame, levels: Column) -> DataFrame:
        places = df.select("*", F.explode(levels).alias("_level"))
        first, last = _bucket(F.col("start"), F.col("_level")), _bucket(F.col("end") - 1, F.col("_level"))
        return places.select("*", F.explode(F.sequence(first, last)).alias("_bucket"))

    own = F.col("_own")
    left = laid_out(few, F.sequence(own, F.lit(LEVELS - 1)))
    right = laid_out(many, F.array_union(F.array(own), F.filter(used, lambda level: level > own)))
    right = right.withColumnsRenamed({"start": "_start", "end": "_end", "_own": "_other"})
    start = F.greatest("start", "_start")
    return (left.join(right, [*keys, "_level", "_bucket"])
            .filter((F.col("_level") == F.greatest("_own", "_other")) & (F.col("_bucket") == _bucket(start, F.col("_level"))))
            .withColumns({"start": start, "end": F.least("end", "_end")}).filter("end > start")
            .drop("_level", "_bucket", "_own", "_other", "_start", "_end"))
