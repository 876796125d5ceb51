"""How the word use of every source differs from its language and from other sources.

Only terms that enough documents of a language use are compared.  They are
found by iceberg refinement of byte prefixes: prefixes of two bytes are
counted first, those in too few documents go with all terms below them, and the
rest is extended to twice the length, until complete terms remain.

A document must count once for a prefix, however many of its terms share it.
So each document reports its distinct terms in byte order, each with the first
level at which it parts from the term before it.  A prefix of that level or a
longer one is new in the document; at lower levels the term before has already
been counted.  With this, tallies per term are enough to count documents at
all levels.

Most distinct terms are rare, so occurrences are counted only once the common
terms are known: a second pass over the texts drops other terms by a bitmap of
fixed size, and what it lets through by mistake goes in an exact join.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, groupby, islice
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.llm.arrow import map_rows
from staffline.llm.staging import stored
from staffline.operators.relational import broadcast_if_small

#: Bytes of the first prefixes; every level doubles them.
FIRST_BYTES = 2
#: Tallies that a task holds before it hands them on.
HELD_TALLIES = 600_000
#: Size of the bitmap of common terms that every task gets.
BITMAP_BYTES = 1 << 21
#: Bytes of neighbouring terms that are compared at once; beyond them, term by term.
COMPARED_BYTES = 16
#: Terms whose shares are compared between all sources at a time.
TERMS_AT_A_TIME = 1_024
#: Shares are whole parts of this.
UNIT = 1_000_000_000
#: Added to every count, so that unseen terms have a share too.
SMOOTHING = 5

#: Lowers A-Z and blanks everything else below 128 that is no letter.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: The first level whose prefixes reach a byte.
_LEVEL = np.array([next(level for level in range(9) if FIRST_BYTES << level > at) for at in range(COMPARED_BYTES)])


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, lowered, and other characters from U+0080 on, among empty ones."""
    return text.translate(_LETTERS).split(b" ")


def parting_levels(ordered: list[bytes]) -> list[int]:
    """For each of a row of different terms, the first level whose prefixes tell it from the one before."""
    heads = np.array(ordered, f"S{COMPARED_BYTES}").view(np.uint8).reshape(-1, COMPARED_BYTES)
    differ = heads[1:] != heads[:-1]
    levels = [0, *_LEVEL[differ.argmax(axis=1)].tolist()]
    for at in (np.flatnonzero(~differ.any(axis=1)) + 1).tolist():
        level = int(_LEVEL[-1]) + 1
        while ordered[at - 1][:FIRST_BYTES << level] == ordered[at][:FIRST_BYTES << level]:
            level += 1
        levels[at] = level
    return levels


def _totals(df: DataFrame, count: Callable[[dict, tuple], int], schema: str, wanted: Callable[[bytes], bool] | None = None) -> DataFrame:
    """Add up what `count` adds to the counters of a task, given (lang, source, text).

    Counters have the first columns of the schema as key, and count terms.  `count` returns how many terms it
    added.  Terms that are not `wanted` are dropped when the counters are full, and at the end."""
    *keys, _, _ = names = StructType.fromDDL(schema).names

    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        held: defaultdict[tuple, Counter] = defaultdict(Counter)

        def drop_unwanted() -> int:
            if wanted:
                for key, counts in held.items():
                    held[key] = Counter({term: n for term, n in counts.items() if wanted(term)})
            return sum(map(len, held.values()))

        n_read = 0
        for row in rows:
            n_read += count(held, row)
            if n_read > HELD_TALLIES and sum(map(len, held.values())) > HELD_TALLIES:
                if drop_unwanted() > HELD_TALLIES // 2:
                    yield from ((*key, term, n) for key, counts in held.items() for term, n in counts.items())
                    held.clear()
                n_read = 0
        if drop_unwanted():
            yield from ((*key, term, n) for key, counts in held.items() for term, n in counts.items())

    return map_rows(df, step, StructType.fromDDL(schema), 8_192).groupBy(*keys, "term").agg(F.sum("n").alias("n")).select(names)


def document_tallies(df: DataFrame) -> DataFrame:
    """(lang, level, term, n): in how many documents of a language a term is new from a level on."""
    def count(held: dict, row: tuple) -> int:
        ordered = sorted(set(terms(row[2])) - {b""})
        if ordered:
            levels = np.array(parting_levels(ordered))
            for level in np.unique(levels).tolist():
                held[row[0], level].update(compress(ordered, (levels == level).tolist()))
        return len(ordered)

    return _totals(df, count, "lang string, level int, term binary, n long")


def term_bits(kept: DataFrame) -> bytes:
    """A bitmap of fixed size in which every term of `kept` has its bit."""
    bit = F.crc32("term") % (8 * BITMAP_BYTES)
    found = kept.groupBy(F.floor(bit / 8).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))).alias("bits")).collect()
    bits = bytearray(BITMAP_BYTES)
    for at, byte in found:
        bits[at] = byte
    return bytes(bits)


def source_counts(df: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, term, n): how often the kept terms of a language occur in each source."""
    shared = df.sparkSession.sparkContext.broadcast(term_bits(kept))

    def count(held: dict, row: tuple) -> int:
        found = terms(row[2])
        held[row[:2]].update(found)
        return len(found)

    def wanted(term: bytes) -> bool:
        at = crc32(term) % (8 * BITMAP_BYTES)
        return shared.value[at >> 3] >> (at & 7) & 1 == 1

    return _totals(df, count, "lang string, source string, term binary, n long", wanted).join(kept, ["lang", "term"], "left_semi")


def frequent_terms(tallies: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term) for the terms in at least so many documents of their language."""
    left = tallies
    level, length = 0, FIRST_BYTES
    while True:
        prefix = F.substring("term", 1, length).alias("prefix")
        common = (left.groupBy("lang", prefix).agg(F.sum(F.when(F.col("level") <= level, F.col("n"))).alias("documents"))
                  .where(F.col("documents") >= least_documents).select("lang", "prefix"))
        left = stored(left.withColumn("prefix", prefix).join(common, ["lang", "prefix"], "left_semi").drop("prefix"), "term-prefixes")
        if (left.agg(F.max(F.octet_length("term"))).first()[0] or 0) <= length:
            return left.select("lang", "term").distinct()
        level, length = level + 1, 2 * length


def _share(count, total, kept):
    """A term's smoothed share in parts of UNIT; decimals keep it exact at any size."""
    exact = lambda x: (F.col(x) if isinstance(x, str) else x).cast("decimal(20,0)")
    counted, whole = exact(count) + SMOOTHING, exact(total) + SMOOTHING * exact(kept)
    return F.call_function("div", (counted * UNIT).cast("decimal(38,0)"), whole.cast("decimal(38,0)")) + 1


def _pair_sums(vectors: DataFrame) -> DataFrame:
    """(lang, at, sums): per source, the summed differences from every source of its language.

    `vectors` has (lang, zero, at, share): the shares of an unseen term by
    source, and the places of a term's sources with its shares there.
    """
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        for lang, found in groupby(rows, key=lambda r: r[0]):
            while block := list(islice(found, TERMS_AT_A_TIME)):
                shares = np.array([zero for _, zero, _, _ in block], np.int64)
                for row, (_, _, at, share) in zip(shares, block):
                    row[at] = share
                for at in range(shares.shape[1]):
                    yield lang, at, np.abs(shares - shares[:, at:at + 1]).sum(axis=0)

    schema = StructType.fromDDL("lang string, at int, sums array<long>")
    return map_rows(vectors.sortWithinPartitions("lang"), step, schema)


def source_divergence(df: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text",
                      least_documents: int = 30, ranks: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair` compares with each other source of the language: the summed
    differences between both sources' shares of all kept terms.  Part `term`
    lists up to `ranks` kept terms that the source uses more than its language does,
    by the difference of shares.  Shares are whole billionths.

    Every row is a document, repeated ones too.  Null languages, sources and
    texts count as empty; a source whose texts have no terms is compared like
    the others; a language without kept terms has differences of 0; ties rank
    by item.
    """
    known = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                        for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text")))).withColumn("text", F.col("text").cast("binary"))
    kept = stored(frequent_terms(stored(document_tallies(known), "term-tallies"), least_documents), "kept-terms")
    # From here on, a term is one row with all of its sources.
    counts = stored(source_counts(known, kept).groupBy("lang", "term")
                    .agg(F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("seen")), "term-counts")

    langs = counts.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = counts.select("lang", F.inline("seen")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = stored(known.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0, ["total", "kept", "lang_total"]).withColumn("at", F.row_number().over(by_source) - 1), "sources")
    few = broadcast_if_small(groups)

    in_order = F.sort_array(F.collect_list(F.struct("at", "source", "total", _share(F.lit(0), "total", "kept").alias("zero"))))
    sources = groups.where("kept > 0").groupBy("lang", "kept", "lang_total").agg(in_order.alias("sources"))
    sources = sources.select("lang", "kept", "lang_total", F.col("sources.zero").alias("zero"),
                             F.map_from_arrays("sources.source", "sources").alias("known"))

    def share_of(seen):
        source = F.element_at("known", seen["source"])
        return F.struct(seen["source"].alias("source"), source["at"].alias("at"), _share(seen["n"], source["total"], "kept").alias("share"))

    shares = counts.join(broadcast_if_small(sources), "lang").withColumn("seen", F.transform("seen", share_of))
    sums = (_pair_sums(shares.select("lang", "zero", "seen.at", "seen.share")).select("lang", "at", F.posexplode("sums").alias("other_at", "value"))
            .groupBy("lang", "at", "other_at").agg(F.sum("value").alias("value")))
    others = few.select("lang", F.col("source").alias("item"), F.col("at").alias("other_at"))
    pairs = (groups.select("lang", "source", "at").join(others, "lang").where("at <> other_at")
             .join(sums, ["lang", "at", "other_at"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    over = (shares.select("lang", "term", _share("lang_n", "lang_total", "kept").alias("usual"), F.inline("seen"))
            .withColumn("value", F.col("share") - F.col("usual")).where("value > 0")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(over.withColumn("rank", place).where(F.col("rank") <= ranks))
