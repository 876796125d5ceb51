"""Row-wise Python steps that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows of one output batch, so that long values never pile up in a worker.
BATCH_ROWS = 256


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Pack tuples into record batches of at most `size` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def rows_of(arrived: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, read in slices so that few are Python objects at once."""
    for batch in arrived:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, BATCH_ROWS).columns))


def map_rows(df: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], schema: StructType,
             size: int = BATCH_ROWS) -> DataFrame:
    """Apply `step` to the rows of every partition as one stream of tuples.

    `step` gets an iterator over the partition's rows and yields result rows;
    memory stays bounded by what `step` itself keeps.
    """
    arrow = to_arrow_schema(schema)

    def run(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(step(rows_of(arrived)), arrow, size)

    return df.mapInArrow(run, schema)
