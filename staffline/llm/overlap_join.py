"""Groups of texts whose word shingles overlap, by T-occurrence search.

Two sets link when their Jaccard similarity reaches a threshold, so they must
share T shingles.  The search runs on blocks of sets:

1. Every set lists its shingles of smallest hash, up to a fixed number.  Sets that link
   have much of this sample in common, by the laws of chance; sets that share
   too little of it with others are left out, with a chance below 1e-12 to
   lose a link.
2. Of all its shingles that occur in several of the sets left, each set leaves out its
   T - 1 most frequent ones.  Sets that link still have one in common
   (pigeonhole), and passages that many texts quote bring nobody together.
3. All sets that keep a shingle go to the block of its smallest set, so
   linked sets meet in a block.  Blocks above a bound are cut into parts
   that meet pairwise.
4. In a block, DivideSkip finds the sets that occur T times in the inverted
   lists of a set's shingles: the short lists are merged, the long ones are
   only probed by binary search for what the merge has found.

Equal sets count as one from the start, and sets that hang together with the
most typical one of their block are not looked up; both keep large groups of copies
cheap without losing a link between groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from math import log, log2

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from staffline.llm.arrow import map_rows
from staffline.llm.components import components
from staffline.llm.staging import stored
from staffline.llm.windows import mix, shingle_hashes

#: Sets of a part of a block; a task compares two parts at a time.
BLOCK_SETS = 4_000
#: Inverted lists that are merged at once, and sets from which a list is long enough to be probed instead.
MERGED_LISTS = 128
LONG_LIST = 256
#: Shingles of smallest hash that tell whether a set may link with any other.
SAMPLE = 64
#: Bitmaps of 32,768 bits each that tell which rows a join may need.
BITMAPS = 1_024
#: Exponent of the chance to lose a link in the sample: exp(-28) is below 1e-12.
CERTAINTY = 28.0


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set it links with."""
    return -(-percent * size // 100)


@cache
def least_shared(size: int, percent: int) -> int:
    """Sampled shingles that a set of this size has in common with any set it links with, but for CERTAINTY.

    The smallest hashes of two sets' union are a random sample of it, and those that both sets
    have are in both samples.  Chernoff's bound says how few of them may be shared ones.
    """
    expected = min(percent / 100, 0.99)
    shared = 0
    while shared < SAMPLE * expected:
        share = shared / SAMPLE
        distance = (share * log(share / expected) if share else 0.0) + (1 - share) * log((1 - share) / (1 - expected))
        if SAMPLE * distance < CERTAINTY:
            break
        shared += 1
    # Where the sample holds the whole union, the overlap is known.
    return max(min(shared, least_overlap(size, percent)), 1)


def set_key(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(mix(np.array([mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)])).view(np.int64)[0])


class BlockSearch:
    """T-occurrence search among all sets of one block."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.size = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        self.start = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        self.length = np.diff(np.append(self.start, len(shingles)))
        #: The inverted lists one after the other; each has its sets in ascending order.
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.size)[order]
        lists = np.empty(len(shingles), np.int32)
        lists[order] = np.repeat(np.arange(len(self.start), dtype=np.int32), self.length)
        self.lists = np.split(lists, np.cumsum(self.size)[:-1])
        #: Every set's group, named after one of its members.
        self.group = np.arange(len(sets))

    def merged(self, lists: np.ndarray) -> np.ndarray:
        """The sets in the given inverted lists, one list after the other."""
        length = self.length[lists]
        return self.holders[np.arange(length.sum()) + np.repeat(self.start[lists] - np.cumsum(length) + length, length)]

    def linked(self, at: int) -> np.ndarray:
        """The sets of other groups that a set links with (DivideSkip)."""
        times = least_overlap(int(self.size[at]), self.percent)
        lists = self.lists[at][self.length[self.lists[at]] > 1]
        if len(lists) < times:
            return np.empty(0, np.int32)
        lists = lists[np.argsort(self.length[lists])]
        n_long = min(int(times / (1 + log2(self.length[lists[-1]]))), int((self.length[lists] >= LONG_LIST).sum()))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        shared = np.zeros(len(self.size), np.int64)
        for first in range(0, len(short), MERGED_LISTS):
            shared += np.bincount(self.merged(short[first:first + MERGED_LISTS]), minlength=len(shared))
        found = np.flatnonzero((shared >= times - n_long) & (self.group != self.group[at])).astype(np.int32)
        shared = shared[found]
        for one in long if len(found) else ():
            held = self.holders[self.start[one]:self.start[one] + self.length[one]]
            shared += held[np.minimum(np.searchsorted(held, found), len(held) - 1)] == found
        return found[100 * shared >= self.percent * (self.size[found] + self.size[at] - shared)]

    def groups(self) -> np.ndarray:
        """For every set a member of its group, the same one for the whole group.

        The set with the commonest shingles comes first.  What hangs together
        with it need not be looked up: a link has an end outside, or joins
        sets of one group.
        """
        centre = int(np.argmax([self.length[lists].mean() for lists in self.lists]))
        for at in (centre, *range(len(self.size))):
            if at == centre or self.group[at] != self.group[centre]:
                found = self.linked(at)
                if len(found):
                    self.group[np.isin(self.group, self.group[found])] = self.group[at]
        return self.group


def described_sets(df: DataFrame, id_column: str, text_column: str, width: int, percent: int) -> DataFrame:
    """Per row its set's key and size, the listed shingles and how many must be shared."""
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        for row_id, text_hash, text in rows:
            shingles = shingle_hashes(text, width)
            n = len(shingles)
            yield (row_id, text_hash, set_key(shingles) if n else None, n, shingles[:SAMPLE].view(np.int64),
                   least_shared(min(n, SAMPLE), percent) if n else None)

    schema = StructType([StructField("id", df.schema[id_column].dataType), StructField("text_hash", LongType()),
                         StructField("key", LongType()), StructField("n_shingles", LongType()),
                         StructField("listed", ArrayType(LongType())), StructField("least_shared", IntegerType())])
    return map_rows(df.select(id_column, F.xxhash64(text_column), text_column), step, schema)


def sets_that_may_link(described: DataFrame) -> DataFrame:
    """(key) of the sets that share enough of their listed shingles with others."""
    each = described.where("key IS NOT NULL").groupBy("key").agg(F.first("least_shared").alias("least_shared"), F.first("listed").alias("listed"))
    listed = each.select("key", "least_shared", F.explode("listed").alias("shingle"))
    repeated = listed.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    return repeated.groupBy("key", "least_shared").agg(F.count("*").alias("shared")).where("shared >= least_shared").select("key")


def narrowed(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The rows whose key may be among the wanted ones, so that a join need not shuffle most others.

    Bitmaps of fixed size say which hashes are wanted; a few rows pass by mistake.
    """
    chunk, bit = (lambda column: F.floor(F.pmod(F.xxhash64(column), F.lit(BITMAPS << 15)) / (1 << 15))), (lambda column: F.pmod(F.xxhash64(column), F.lit(1 << 15)))
    marks = (wanted.select(chunk(wanted_key).alias("_chunk"), bit(wanted_key).alias("_bit")).repartition("_chunk")
             .groupBy("_chunk").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit(key) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumn("_chunk", chunk(key)).join(F.broadcast(marks), "_chunk")
            .where(F.getbit(byte, (bit(key) % 8).cast("int")) == 1).select(df.columns))


def whole_sets(df: DataFrame, able: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """(key, shingles): all shingles of the given sets, from one text each."""
    texts = df.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    texts = narrowed(texts, "text_hash", able, "first_text").join(able, (F.col("text_hash") == F.col("first_text")) & F.col("id").eqNullSafe(F.col("first_id")))

    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text in rows:
            yield key, shingle_hashes(text, width).view(np.int64)

    schema = StructType([StructField("key", LongType()), StructField("shingles", ArrayType(LongType()))])
    # Rows equal in id and text are one set.
    return map_rows(texts.select("key", "text"), step, schema).dropDuplicates(["key"])


def block_members(sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """(block, part, other part, key) for all sets that may link."""
    least = F.ceil(F.size("shingles") * percent / 100).cast("int")
    each = sets.select("key", least.alias("least"), F.explode("shingles").alias("shingle"))
    repeated = each.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    frequent_first = F.sort_array(F.collect_list(F.struct("sets", "shingle")), asc=False)
    kept = (repeated.groupBy("key", "least").agg(frequent_first.alias("shared")).where(F.size("shared") >= F.col("least"))
            .select("key", F.explode(F.slice("shared", F.col("least"), F.size("shared"))["shingle"]).alias("shingle")))
    together = Window.partitionBy("shingle")
    members = stored(kept.select("key", F.min("key").over(together).alias("block"), F.max("key").over(together).alias("high"))
                     .where("block <> high").select("block", "key").distinct(), "block-members")
    parts = members.groupBy("block").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("parts"))
    return members.join(parts, "block").withColumn("own", F.pmod("key", "parts").cast("int")).select(
        "block", "key", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("met")).select(
        "block", F.least("own", "met").alias("part"), F.greatest("own", "met").alias("other_part"), "key")


def overlap_links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(a, b): keys of sets that hang together, found block by block."""
    def search(rows: Iterator[tuple]) -> Iterable[tuple]:
        for _, block in groupby(rows, key=lambda r: r[:3]):
            keys, sets = zip(*((key, np.array(shingles, np.int64)) for *_, key, shingles in block))
            groups = BlockSearch(sets, percent).groups().tolist()
            yield from ((key, keys[member]) for key, member in zip(keys, groups) if key != keys[member])

    order = ["block", "part", "other_part"]
    met = members.join(narrowed(sets, "key", members, "key"), "key").select(*order, "key", "shingles")
    return map_rows(met.repartition(*order).sortWithinPartitions(*order, "key"), search,
                    StructType([StructField("a", LongType()), StructField("b", LongType())]))


def overlap_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                   percent: int = 80, block_sets: int = BLOCK_SETS) -> DataFrame:
    """(id, n_shingles, component_id, group, text_hash) for every row.

    Two rows link when 100 * shared >= percent * united over their sets of
    distinct `width`-word shingles; the component is the smallest id that links
    reach.  Texts without words, null ones included, link with nothing; texts
    of fewer words are one shingle; equal texts always link; null ids keep a
    null component unless they link with a row that has an id.  `group` names
    the component where ids may be null; it is null for texts without words.
    """
    described = stored(described_sets(df, id_column, text_column, width, percent), "described-sets")
    classes = stored(described.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("smallest_id"),
        F.min(F.struct("id", "text_hash")).alias("first")).select(
        "key", "smallest_id", F.col("first.text_hash").alias("first_text"), F.col("first.id").alias("first_id")),
        "set-classes")
    able = stored(classes.join(sets_that_may_link(described), "key"), "able-classes")
    sets = stored(whole_sets(df, able, id_column, text_column, width), "sets-that-may-link")
    links = overlap_links(sets, block_members(sets, percent, block_sets), percent)
    grouped = classes.join(components(links).withColumnRenamed("node", "key"), "key", "left").select(
        "key", "smallest_id", F.coalesce("component", "key").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("smallest_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("key", "component", "component_id")
    return described.join(named, "key", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("component").alias("group"), "text_hash")


def one_of_each_group(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """The rows left when each group of `overlap_groups` keeps its smallest id.

    All columns stay.  Texts without words are in no group and stay; rows equal
    in id and text count as one.
    """
    groups = overlap_groups(df, id_column, text_column, **how)
    row = F.struct(F.col(id_column).alias("kept_id"), F.col("text_hash").alias("kept_text"))
    kept = groups.where("group IS NOT NULL").groupBy("group").agg(F.min(row).alias("row")).select("row.*").unionByName(
        groups.where("group IS NULL").select(row.alias("row")).select("row.*").distinct())
    text_hash = F.xxhash64(text_column)
    same = F.col(id_column).eqNullSafe(F.col("kept_id")) & (text_hash == F.col("kept_text"))
    return df.join(kept, same, "left_semi").withColumn("_text_hash", text_hash).dropDuplicates([id_column, "_text_hash"]).drop("_text_hash")
