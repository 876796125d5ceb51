"""Each operator over its whole table, with production parameters.

Every function takes (spark, folder of tables) and returns the full result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import benchmark_leaks as leaks
from staffline.llm import byte_pairs, kd_shards, line_quality, main_text, overlap_join, pseudonyms, repeats, secret_scan, subword_lattice
from staffline.llm.source_divergence import source_divergence

#: Session setting that holds the pseudonym key in hexadecimal digits.
PSEUDONYM_KEY = "spark.staffline.pseudonymKey"
#: Vocabulary file in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"
#: The same for texts in many languages.
MANY_LANGUAGES_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with format-preserving pseudonyms in place of personal values.

    The key comes from the session; without one, a new key links values
    within this result only.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    return pseudonyms.pseudonymize(table(spark, sf_dir, "documents"), bytes.fromhex(key) if key else secrets.token_bytes(32))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page, without menus, notices and comments."""
    texts = main_text.extract_main_text(table(spark, sf_dir, "pages"), carried=("url",))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes with similar metadata."""
    placed = kd_shards.kd_shards(table(spark, sf_dir, "documents"), SHARDS, ["source", "n_chars", "lang"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_pairs.token_digests(byte_pairs.encode_texts(table(spark, sf_dir, "documents"), ranks))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What line-first cleaning counts in every document and whether it keeps it."""
    return line_quality.clean_lines(table(spark, sf_dir, "documents")).drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return overlap_join.overlap_groups(table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    left = repeats.without_repeats(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return leaks.leaked_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets with the forest's score; values are hashed, so that the report leaks none."""
    found = secret_scan.scan_secrets(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("n_chars"), "n_found", "score")


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far every source's word use is from that of other sources, and the terms that set it apart."""
    return source_divergence(table(spark, sf_dir, "documents"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a subword model learned from six sevenths of them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MANY_LANGUAGES_FILE), "rb") as file:
        vocabulary = file.read()
    return subword_lattice.lattice_scores(table(spark, sf_dir, "documents"), vocabulary, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
