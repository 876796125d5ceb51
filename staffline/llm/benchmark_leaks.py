"""Benchmark items that occur inside documents.

Items are short and documents long, so their similarity says nothing; what
counts is how much of an item a document contains.  Items are partitioned by
size, and each partition has a MinHash signature of its own length: the
smallest shingle hashes of an item, one more than it may lack at the threshold.
A document that contains the item holds at least one of them, so the search
for signature hashes among a document's shingles finds every leak.  What it
finds is then verified on all shingles.

Everything is DataFrame work; shingles stay in the row of their document
until they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.staging import stored

#: Shingles of all items up to which they go to every executor; 8 bytes each.
BROADCAST_SHINGLES = 5_000_000


#: Characters of scripts without blanks between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $0 "), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(hashed: Column, width: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(hashed) - (width - 1)),
                       lambda at: F.xxhash64(*(F.element_at(hashed, at + i) for i in range(width))))


def _with_hashes(text: Column, made) -> Column:
    # A lambda's variable is computed once; a plain reference would hash all words again for every run.
    return F.element_at(F.transform(F.array(F.transform(words(text), lambda w: F.xxhash64(w))), made), 1)


def shingles(text: Column, widths: list[int]) -> Column:
    """Hashes of all runs of as many words as each of `widths` says."""
    none = F.array().cast("array<bigint>")
    return _with_hashes(text, lambda hashed: F.concat(*(F.when(F.size(hashed) >= n, _runs(hashed, n)).otherwise(none) for n in widths)))


def item_shingles(text: Column, width: int) -> Column:
    """Hashes of all runs of `width` words; a shorter item is one run of its own length."""
    return _with_hashes(text, lambda hashed: F.coalesce(*(F.when(F.size(hashed) >= n, _runs(hashed, n)) for n in range(width, 0, -1))))


def signatures(items: DataFrame, containment: float) -> DataFrame:
    """(item_id, hash): per size partition, as many smallest hashes as the threshold needs.

    Partitions double in size; one is served by the signature of its largest
    items, which is long enough for its smaller ones too.
    """
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    length = F.least(F.size("shingles"), F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    return items.select("item_id", F.explode(F.slice(F.array_sort("shingles"), 1, length)).alias("hash"))


def leaked_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", width: int = 5,
                 containment: float = 0.8) -> DataFrame:
    """(id, item_id, containment) for every document that holds `containment` or more of an item's shingles.

    Case and punctuation don't count.  Items of fewer than `width` words are
    found as a whole; the shortest of them may be common.  Null texts match nothing.  Repeated
    rows give one result; rows with a null id are reported under that id.
    """
    items = stored(benchmark.select(F.col(item_column).alias("item_id"), F.array_distinct(item_shingles(F.col(item_text_column), width)).alias("shingles"),
                                    F.least(F.size(words(F.col(item_text_column))), F.lit(width)).alias("width"))
                   .where("shingles IS NOT NULL").distinct(), "benchmark-shingles")
    widths = sorted({width, *(r["width"] for r in items.select("width").distinct().collect())})
    few = (items.agg(F.sum(F.size("shingles") + 4)).first()[0] or 0) <= BROADCAST_SHINGLES
    near = F.broadcast if few else (lambda df: df)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    candidates = stored(
        texts.select("id", F.explode(shingles(F.col("text"), widths)).alias("hash"))
        .join(near(signatures(items, containment)), "hash").select("id", "item_id").distinct(), "leak-candidates")
    wanted = candidates.groupBy("id").agg(F.collect_set("item_id").alias("items")).withColumnRenamed("id", "found_id")
    held = texts.join(wanted, F.col("id").eqNullSafe(F.col("found_id"))).select(
        "id", "items", F.array_distinct(shingles(F.col("text"), widths)).alias("held"))
    shared = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    return (held.select("id", "held", F.explode("items").alias("item_id")).join(near(items), "item_id")
            .select(F.col("id").alias(id_column), "item_id", shared.alias("containment"))
            .groupBy(id_column, "item_id").agg(F.max("containment").alias("containment"))
            .where(F.col("containment") >= containment))
