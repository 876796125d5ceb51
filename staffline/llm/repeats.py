"""Long byte strings that occur more than once, by a distributed suffix array.

Sorting all suffixes of a corpus costs far more than its repeats are worth, so
only chosen suffixes are sorted.  Of every run of `min_bytes` bytes, the
position whose next `seed_bytes` bytes have the smallest hash is an anchor;
equal strings choose equal anchors.  All suffixes that start with the same
seed form one bucket of the suffix array:

1. Anchors are counted by seed.  Seeds that occur once end here.
2. Occurrences with the same bytes around them collapse into one entry that
   knows how many there are.
3. Each bucket's entries are sorted by what follows the anchor, which gives a
   piece of the suffix array with the common-prefix lengths of neighbours.  A
   stack scan walks its tree of common-prefix intervals.  In each interval the
   bytes before the anchors are compared: where they differ the repeat is
   maximal, and where enough of them agree it is long enough.  Every member
   learns how far its repeat reaches, not just neighbours.

Buckets of more entries than `bucket_entries` are cut by comparing hashes of
whole windows instead, which needs no bucket in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)

from staffline.llm.arrow import map_rows
from staffline.llm.staging import stored
from staffline.llm.windows import prefix_sums, substring_hashes

SEED_BYTES = 200
BUCKET_ENTRIES = 50_000
_BACK = 1 << 24


def anchors(sums: np.ndarray, min_bytes: int, seed_bytes: int) -> np.ndarray:
    """Positions of the smallest seed hash in every run of `min_bytes` bytes, the first where hashes tie."""
    n_seeds, width = len(sums) - seed_bytes, min_bytes - seed_bytes + 1
    if n_seeds < width:
        return np.empty(0, np.int64)
    found = []
    for start in range(0, n_seeds - width + 1, _BACK - width):
        at = np.arange(start, min(n_seeds, start + _BACK))
        ranked = (substring_hashes(sums, at, at + seed_bytes) & ~np.uint64(_BACK - 1)) | (at - start).astype(np.uint64)
        whole = -(-len(at) // width) * width
        grid = np.full(whole, ~np.uint64(0))
        grid[:len(at)] = ranked
        grid = grid.reshape(-1, width)
        before = np.minimum.accumulate(grid, axis=1).ravel()
        after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(at) - width + 1
        least = np.minimum(after[:n], before[width - 1:width - 1 + n])
        found.append(start + (least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] & np.uint64(_BACK - 1)).astype(np.int64))
    return np.unique(np.concatenate(found))


def common_prefix(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def repeat_reach(entries: list[tuple[bytes, bytes, int]], min_bytes: int) -> list[tuple[int, int]]:
    """How far each entry's repeats of `min_bytes` or more reach before and after the anchor.

    Entries are (reversed bytes before the anchor, bytes from it on, number of
    occurrences); (0, 0) means that no such repeat holds the anchor's seed.
    """
    n = len(entries)
    reach = [(len(b), len(a)) if many > 1 and len(b) + len(a) >= min_bytes else (0, 0) for b, a, many in entries]
    order = sorted(range(n), key=lambda i: entries[i][1])
    by_left = {i: rank for rank, i in enumerate(sorted(range(n), key=lambda i: entries[i][0]))}

    def interval(members: list[int], after: int) -> None:
        """Test the left extensions of one interval; those that agree far enough repeat."""
        members = sorted(members, key=by_left.__getitem__)
        shared = [common_prefix(entries[i][0], entries[j][0]) for i, j in zip(members, members[1:])]
        for i, before in zip(members, map(max, [0, *shared], [*shared, 0])):
            if before + after >= min_bytes:
                reach[i] = max(reach[i][0], before), max(reach[i][1], after)

    open_: list[tuple[int, int]] = []
    for at in range(1, n + 1):
        shared = common_prefix(entries[order[at - 1]][1], entries[order[at]][1]) if at < n else -1
        start = at - 1
        while open_ and open_[-1][0] > shared:
            length, start = open_.pop()
            interval(order[start:at], length)
        if shared >= 0 and (not open_ or open_[-1][0] < shared):
            open_.append((shared, start))
    return reach


def _seeds(df: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    """(row_key, size, seed, context, at) for every anchor; context is a hash of the bytes around it."""
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text in rows:
            sums = prefix_sums(np.frombuffer(text, np.uint8))
            at = anchors(sums, min_bytes, seed_bytes)
            if len(at):
                low, high = np.maximum(at - (min_bytes - seed_bytes), 0), np.minimum(at + min_bytes, len(text))
                around = substring_hashes(sums, low, high) ^ (at - low).astype(np.uint64)
                yield key, len(text), substring_hashes(sums, at, at + seed_bytes).view(np.int64), around.view(np.int64), at.astype(np.int32)

    schema = StructType([StructField("row_key", LongType()), StructField("size", IntegerType()),
                         StructField("seed", ArrayType(LongType())),
                         StructField("context", ArrayType(LongType())), StructField("at", ArrayType(IntegerType()))])
    return map_rows(df, step, schema).select(
        "row_key", "size", F.inline(F.arrays_zip("seed", "context", "at")))


def repeated_spans(texts: DataFrame, min_bytes: int = 400, seed_bytes: int = SEED_BYTES,
                   bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """(row_key, repeat, start, stop): the occurrences of maximal repeats of `min_bytes` bytes or more.

    `texts` has (row_key, data); rows may share a key only if they are equal.
    `repeat` names the bucket, so rows with the same value are occurrences
    around the same seed.
    """
    found = stored(_seeds(texts.where(F.octet_length("data") >= min_bytes), min_bytes, seed_bytes), "anchors")
    back = min_bytes - seed_bytes
    repeated = found.groupBy("seed").agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high")).where("n > 1")
    repeated = stored(repeated.select("seed", (F.col("low") != F.col("high")).alias("mixed")), "repeated-seeds")
    spots = stored(found.join(repeated, "seed"), "repeated-anchors")
    entries = spots.where("mixed").groupBy("seed", "context").agg(
        F.count("*").alias("many"), F.min(F.struct("row_key", "at")).alias("first")).select("seed", "context", "many", "first.*")
    # The pieces are cut on the JVM: shipping whole texts to Python for them takes more memory than all else here.
    pieces = stored(texts.join(entries, "row_key").select(
        "seed", "context", "many", F.expr(f"substring(data, greatest(at - {back}, 0) + 1, least(at, {back}))").alias("before"),
        F.expr(f"substring(data, at + 1, {min_bytes})").alias("after")), "anchor-contexts")
    large = pieces.groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") > bucket_entries).select("seed")

    def scan(rows: Iterator[tuple]) -> Iterable[tuple]:
        for seed, bucket in groupby(rows, key=lambda r: r[0]):
            bucket = list({entry[1]: entry for entry in bucket}.values())
            for (_, context, *_), (before, after) in zip(bucket, repeat_reach([(b[::-1], a, m) for _, _, m, b, a in bucket], min_bytes)):
                if after:
                    yield seed, context, before, after

    reached = StructType([StructField("seed", LongType()), StructField("context", LongType()),
                          StructField("before", IntegerType()), StructField("after", IntegerType())])
    small = pieces.join(F.broadcast(large), "seed", "left_anti").repartition("seed").sortWithinPartitions("seed")
    reach = map_rows(small.select("seed", "context", "many", "before", "after"), scan, reached)
    reach = reach.unionByName(_window_reach(pieces.join(F.broadcast(large), "seed", "left_semi"), min_bytes))
    same = spots.where("NOT mixed").select("row_key", "seed", F.greatest(F.lit(0), F.col("at") - back).alias("start"),
                                           F.least("size", F.col("at") + min_bytes).alias("stop"))
    differing = spots.where("mixed").join(reach, ["seed", "context"]).select(
        "row_key", "seed", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("stop"))
    return same.where(F.col("stop") - F.col("start") >= min_bytes).union(differing).toDF("row_key", "repeat", "start", "stop")


def _window_reach(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """The reach of entries in very large buckets: every window of `min_bytes` around the anchor is counted by its hash."""
    before = F.octet_length("before")
    windows = pieces.withColumn("whole", F.concat(F.hex("before"), F.hex("after"))).select(
        "seed", "context", "many", "whole", before.alias("held"), F.explode(F.sequence(F.lit(0), before)).alias("left"))
    start = 2 * (F.col("held") - F.col("left"))
    windows = windows.select("seed", "context", "many", "left", F.substring("whole", start + 1, F.lit(2 * min_bytes)).alias("window")).where(
        F.length("window") == 2 * min_bytes).withColumn("window", F.xxhash64("window"))
    common = windows.groupBy("seed", "left", "window").agg(F.sum("many").alias("n")).where("n > 1").drop("n")
    return windows.join(common, ["seed", "left", "window"]).groupBy("seed", "context").agg(
        F.max("left").cast("int").alias("before"), (min_bytes - F.min("left")).cast("int").alias("after"))


def without_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_bytes: int = 400,
                    bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Per row the text's UTF-8 bytes without repeated strings: (id, n_bytes, n_removed, n_spans, kept).

    A byte goes if any string of `min_bytes` bytes around it starts at a
    second place too, in whatever row; overlapping places count, and nothing is
    judged on what earlier removals left.  So texts that occur twice vanish if
    they are long enough.  Null texts are empty; shorter texts stay as they are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = df.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("row_key"), F.encode(text, "UTF-8").alias("data"))
    spans = repeated_spans(rows.select("row_key", "data"), min_bytes, bucket_entries=bucket_entries)
    gone = spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    marked = rows.join(gone, "row_key", "left")

    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        for key, data, spans in found:
            merged: list[list[int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield key, len(data), len(data) - len(kept), len(merged), kept

    return map_rows(marked.select("id", "data", "spans"), step, StructType([
        StructField(id_column, df.schema[id_column].dataType), StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
        StructField("n_spans", LongType()), StructField("kept", BinaryType())]))
