"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Every value that could be a credential becomes a candidate with its place,
the words around it and numbers that describe it: its length, how its
characters alternate, how much of it a dictionary covers, what the path of
its text says, and what its neighbouring words say.  A random forest trained
on labelled findings tells secrets from identifiers, numbers and long words.

Everything is DataFrame work on the JVM.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.staging import stored
from staffline.session import new_location

#: A value and what stands before it on its line; possessive, so time stays linear.
CANDIDATE = r"""(?:[\w.-]{1,40}+["']?+\s{0,3}+[=:]\s{0,3}+["']?+)?+(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}+"""
VALUE = r"""([A-Za-z0-9+/_-]{16,}+={0,2}+)$"""
#: Names that announce a credential.
CREDENTIAL_NAME = (r"(?i)(?:token(?!i[sz])|secret(?!ar)|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!ors?\b|ority|ored)"
                   r"|bearer|credential)")
#: Every such name has one of these in it, in small or capital letters; looking for them is much cheaper.
NAME_PARTS = ["token", "secret", "passw", "pwd", "key", "auth", "bearer", "credential"]
#: What every long value begins with.
LONG_VALUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16}"
#: A credential's name up to the value that it is given, and such a value: of any characters, from four on.
GIVEN = CREDENTIAL_NAME + r"""[\w.-]{0,40}+["']?+\s{0,3}+(?:=>|:=|[=:])\s{0,3}+(?:["']?+(?:bearer|basic)\s++)?+"""
NAMED = GIVEN + r"""(?:"[^\s"]{4,}+(?=")|'[^\s']{4,}+(?=')|["']?+(?:[^\s"'`&;,<>()\[\]{}|\#.:!?]|[.:!?](?=[^\s"'`&;,<>()\[\]{}|\#.:!?])){4,}+(?![(\[{]))"""
#: Given to credentials' names in code and prose, but no credentials: variables, addresses, constants.
PLACEHOLDER = r"(?i)^(?:[$%].*|.*://.*|[*x.]+|null|none|nil|true|false|undefined|required|optional|string|enabled|disabled|self\..*|os\..*|process\..*)$"
#: Names that announce a harmless identifier.
HARMLESS_NAME = r"(?i)\b(?:commit|sha\d*|md5|checksum|digest|etag|uuid|guid|hash|revision|example|order|invoice|isbn)\b"
#: Prefixes that issuers put before their keys.
ISSUED = r"^(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|AIza|npm_|pypi-)"
CODE_PATH = r"(?i)\.(?:env|ya?ml|json|ini|cfg|conf|properties|tf|py|js|ts|go|rb|sh)\b"
FEATURES = ["length", "digit_share", "upper_share", "changes", "distinct_share", "dictionary_share", "longest_letters", "code_path",
            "credential_name", "harmless_name", "issued", "quoted"]
#: Labelled findings that a forest is fitted on at most, and words of the dictionary.
TRAINING_ROWS = 50_000
DICTIONARY_WORDS = 5_000


def dictionary(text_column: str, df: DataFrame, words: int = DICTIONARY_WORDS) -> DataFrame:
    """The commonest words of 3 to 8 letters, counted over all texts; letters beside digits are no words."""
    found = df.select(F.explode(F.split(F.lower(text_column), r"[^\p{L}\p{N}]+")).alias("word")).where(
        F.length("word").between(3, 8) & ~F.col("word").rlike(r"\P{L}"))
    return found.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(words).select("word")


def candidates(df: DataFrame, id_column: str, text_column: str, path_column: str) -> DataFrame:
    """(id, value, n_found, before, path), one row per distinct value and context of a text."""
    every = lambda text, pattern, named: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                                     lambda match: F.struct(match.alias("match"), F.lit(named).alias("named")))
    # What a credential's name is given is a candidate in any form; elsewhere only long values with a digit are.
    # Most texts have neither; they are not searched with the slow patterns.
    has_name = reduce(or_, (F.contains("lowered", F.lit(part)) for part in NAME_PARTS))
    texts = (df.select(F.col(id_column).alias("id"), F.col(path_column).cast("string").alias("path"), F.col(text_column).alias("text"),
                       F.lower(text_column).alias("lowered"))
             .select("id", "path", "text", has_name.alias("has_name"))
             .select("id", "path", F.when(F.col("has_name"), F.col("text")).otherwise("").alias("with_name"),
                     F.when(F.col("has_name"), F.regexp_replace("text", NAMED, "\n")).otherwise(F.col("text")).alias("others")))
    with_value = F.when(F.col("others").rlike(LONG_VALUE), F.col("others")).otherwise("")
    found = texts.select("id", "path", F.inline(F.concat(every(F.col("with_name"), NAMED, True), every(with_value, CANDIDATE, False))))
    value = F.when(F.col("named"), F.regexp_replace("match", "^" + GIVEN + "[\"']?+", "")).otherwise(F.regexp_extract("match", VALUE, 1))
    return (found.withColumn("value", value).where(F.col("named") | F.col("value").rlike(r"\d"))
            .withColumn("before", F.expr("left(match, length(match) - length(value))"))
            .groupBy("id", "path", "value", "before").agg(F.count("*").alias("n_found")))


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with the numbers in FEATURES; `words` has DICTIONARY_WORDS rows at most."""
    value, size = F.col("value"), F.length("value")
    count = lambda pattern: size - F.length(F.regexp_replace(value, pattern, ""))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    runs = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0))
    covered = (found.select("value").distinct().select("value", F.explode(runs).alias("word")).join(F.broadcast(words), "word")
               .groupBy("value").agg(F.sum(F.length("word")).alias("covered")))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return found.join(covered, "value", "left").select(
        "id", "path", "value", "before", "n_found", size.cast("double").alias("length"),
        (count("[0-9]") / size).alias("digit_share"), (count("[A-Z]") / size).alias("upper_share"),
        (F.length(classes) / size).alias("changes"), (F.size(F.array_distinct(F.split(value, ""))) / size).alias("distinct_share"),
        (F.coalesce("covered", F.lit(0)) / size).alias("dictionary_share"),
        F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)).cast("double").alias("longest_letters"),
        flag(F.col("path").rlike(CODE_PATH)).alias("code_path"), flag(F.col("before").rlike(CREDENTIAL_NAME)).alias("credential_name"),
        flag(F.col("before").rlike(HARMLESS_NAME)).alias("harmless_name"), flag(value.rlike(ISSUED)).alias("issued"),
        flag(F.col("before").rlike("[\"']$")).alias("quoted"))


def labelled_by_rules(found: DataFrame) -> DataFrame:
    """Findings whose label is certain, for corpora that nobody has labelled.

    Random characters given to a credential's name, anything but common
    words assigned to it, and issued keys are secrets; plain numbers, placeholders,
    harmless names and values made of words are not.  The rest has no label
    and is left out.
    """
    assigned = (F.col("credential_name") > 0) & F.col("before").rlike("=\\s*[\"']?$|[\"']$|:$") & (F.col("digit_share") < 1) & (F.col("dictionary_share") < 0.3)
    placeholder = F.col("value").rlike(PLACEHOLDER)
    random = (F.col("changes") > 0.25) & (F.col("dictionary_share") < 0.3)
    secret = (random & ((F.col("credential_name") > 0) | (F.col("issued") > 0)) | assigned) & (F.col("harmless_name") == 0) & ~placeholder
    harmless = placeholder | (F.col("digit_share") == 1) | (F.col("harmless_name") > 0) | (F.col("changes") < 0.15) | (F.col("dictionary_share") > 0.6)
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label IS NOT NULL")


def fit_forest(labelled: DataFrame, rows: int = TRAINING_ROWS, trees: int = 30, seed: int = 7) -> PipelineModel | None:
    """A random forest from findings with FEATURES and `label`, on at most `rows` of them.

    Rows are chosen by hash, alike for both labels; without both labels there
    is nothing to learn and no forest.
    """
    chosen = None
    for label in (0.0, 1.0):
        part = labelled.where(F.col("label") == label).select(*FEATURES, "label", F.xxhash64("value", "before").alias("h")).orderBy("h", *FEATURES).limit(rows // 2)
        chosen = part if chosen is None else chosen.union(part)
    if chosen.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, featureSubsetStrategy="onethird")
    # A fitted forest holds its training summary and with it the session, which can't go to tasks; a loaded one has none.
    path = new_location(labelled.sparkSession, "secret-forest")
    PipelineModel([assembler, forest.fit(assembler.transform(chosen))]).save(path)
    return PipelineModel.load(path)


def scan_secrets(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source",
                 labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """(id, value, n_found, score): every distinct secret of every text.

    `labelled` holds findings as `described` gives them with a `label` of 0 or
    1; without it, rules label those that are certain.  If they all have one
    label, they alone decide.  Null and empty texts have no secrets; equal rows
    count together in `n_found`; null ids and paths are values like others.
    """
    found = stored(candidates(df, id_column, text_column, path_column), "secret-candidates")
    found = stored(described(found, stored(dictionary(text_column, df), "dictionary")), "described-candidates")
    labelled = labelled_by_rules(found) if labelled is None else labelled
    forest = fit_forest(labelled)
    if forest is None:
        scored = labelled_by_rules(found).withColumn("score", F.col("label"))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.groupBy(F.col("id").alias(id_column), "value").agg(
        F.sum("n_found").alias("n_found"), F.max("score").alias("score")).where((F.col("score") >= threshold) & ~F.col("value").rlike(PLACEHOLDER))


def redact(df: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The table with every found value of a row's text replaced by a mark; other columns stay.

    Values under 16 characters are replaced where they stand alone, not inside
    longer words.
    """
    values = found.groupBy(F.col(id_column).alias("_found_in")).agg(F.sort_array(F.collect_set("value"), asc=False).alias("_values"))
    text = F.aggregate("_values", F.col(text_column), lambda text, value: F.when(F.length(value) >= 16, F.replace(text, value, F.lit(mark))).otherwise(
        F.regexp_replace(text, F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])")),
                         F.lit(re.sub(r"([\\$])", r"\\\1", mark)))))
    return (df.join(values, F.col(id_column).eqNullSafe(F.col("_found_in")), "left")
            .withColumn(text_column, F.coalesce(text, F.col(text_column))).select(*df.columns))
