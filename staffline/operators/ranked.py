"""Tables stored in a fixed order, so that rows are found by their place.

Rows are range-partitioned by the order and numbered within their partition.
With the row count of every partition, a place names one partition and one
number there: any page is read without the pages before it, and no task ever
holds more than its own range.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.operators.relational import broadcast_if_small
from staffline.session import new_location

_RANK_BITS = 33  # monotonically_increasing_id() keeps the row number in these


@dataclass(frozen=True)
class RankedTable:
    """A stored table with the place of its rows, from 1 without holes, as ``position``."""
    spark: SparkSession
    path: str
    schema: StructType

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")

    def _ranges(self) -> DataFrame:
        return self.spark.read.schema("_part long, _before long, _rows long").parquet(f"{self.path}/ranges")

    def rows(self) -> DataFrame:
        """All rows with their place."""
        placed = self._stored().join(broadcast_if_small(self._ranges()), "_part")
        return placed.withColumn("position", F.col("_before") + F.col("_rank")).drop("_part", "_rank", "_before", "_rows")

    def page(self, number: int, size: int) -> DataFrame:
        """Page ``number`` (from 1) of ``size`` rows in order; pages beyond the end are empty."""
        first, last = size * (number - 1) + 1, size * number
        hit = self._ranges().filter((F.col("_before") < last) & (F.col("_before") + F.col("_rows") >= first)).collect()
        wanted, position = F.lit(False), F.lit(None).cast("long")
        for r in hit:
            here = F.col("_part") == r["_part"]
            wanted = wanted | (here & F.col("_rank").between(first - r["_before"], last - r["_before"]))
            position = F.when(here, F.col("_rank") + r["_before"]).otherwise(position)
        return self._stored().filter(wanted).withColumn("position", position).drop("_part", "_rank").orderBy("position")


def write_ranked(df: DataFrame, order: list, name: str) -> RankedTable:
    """Store ``df`` in ascending ``order``, which should tell all rows apart, nulls first."""
    spark, path = df.sparkSession, new_location(df.sparkSession, name)
    number = F.monotonically_increasing_id()
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_number", number)
              .withColumn("_part", F.shiftright("_number", _RANK_BITS)).withColumn("_rank", F.col("_number") % (1 << _RANK_BITS) + 1)
              .drop("_number"))
    placed.sortWithinPartitions("_part", "_rank").write.partitionBy("_part").parquet(f"{path}/rows")
    schema = StructType([*(f for f in placed.schema if f.name != "_part"), placed.schema["_part"]])
    # One row per partition of the shuffle.
    counts = sorted(map(tuple, spark.read.schema(schema).parquet(f"{path}/rows").groupBy("_part").count().collect()))
    before = accumulate((n for _, n in counts), initial=0)
    spark.createDataFrame([(part, b, n) for (part, n), b in zip(counts, before)], "_part long, _before long, _rows long").write.parquet(f"{path}/ranges")
    return RankedTable(spark, path, schema)
