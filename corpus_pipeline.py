"""From raw documents to token ids, in stages that each read what the last one kept.

Every stage takes (spark, documents, folder of tables) and returns a
DataFrame; `run` writes each result as Parquet and reads it again for the next
stage, so a lost executor never costs more than the stage at hand.

Documents need the columns doc_id, text, source and n_chars; others may have any
name and stay as they are.  Null and empty texts fail the quality rules; a later stage
that gets them keeps them.  Rows equal in id and text count as one from the second
stage on.  Null ids and sources are values like others.  An empty table gives an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import benchmark_leaks, byte_pairs, line_quality, overlap_join, secret_scan
from staffline.llm.queries import RANK_FILE
from staffline.llm.staging import stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage that returns the columns it gets; those it doesn't use can't clash with its own."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "source", "n_chars") else f"other_{at}" for at, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

    return renamed


@keeps_columns
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without their failing lines; documents that the rules reject go."""
    carried = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cleaned = line_quality.clean_lines(docs, carried=carried).where("kept")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeps_columns
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose five-word shingles overlap by 0.8 or more."""
    return overlap_join.one_of_each_group(docs)


@keeps_columns
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; items of one or two words are too common to remove documents for."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(benchmark_leaks.words(F.col("text"))) > 2)
    found = benchmark_leaks.leaked_items(docs, items)
    leaked = stored(found.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked-documents")
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti")


@keeps_columns
def secrets_redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of every secret."""
    redacted = secret_scan.redact(docs, stored(secret_scan.scan_secrets(docs), "secrets"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): every text as little-endian unsigned 32-bit token ids."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_pairs.encode_texts(docs, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets_redacted),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
