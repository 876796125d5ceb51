"""Probability of whole texts under a subword lattice.

A word can be split into pieces of an existing vocabulary in many ways.  Each
piece has a score, its logarithmic share of all pieces when the vocabulary's own
tokenizer splits the training texts.  A forward recursion adds up all splits
of a word in log space, so the result is the probability of the word, not that of
its best split.  Pieces hold white space only at their start; so words part the
lattice of a text, and every distinct word is scored once.

A word seen in training is one more unit beside its splits, weighted by how
often it came.  How much weight splits get follows from how many words came only
once.  Whole words have shares per style (the languages with most training
documents); a text's probability is the mean over the styles it may have.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from staffline.llm.arrow import map_rows
from staffline.llm.byte_pairs import SPLIT_PATTERN
from staffline.llm.staging import stored

#: Values of the style column with shares of their own; the rest have theirs together.
STYLES = 4
#: Most frequent words, which tasks look up without a shuffle.
FREQUENT_WORDS = 100_000
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 300_000
#: Bytes of words whose lattices are computed together.
LATTICE_BYTES = 200_000
#: Bytes that the tokenizer splits at once when pieces are counted.
LONGEST_RUN = 1_000

_WHITE = set(b"\t\n\v\f\r")


class Pieces:
    """A vocabulary (the lines of a .tiktoken file) without pieces that no lowered word can hold."""

    def __init__(self, lines: bytes):
        self.lines = lines
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines())}
        self.usable = [p for p in self.ranks if b" " not in p[1:] and not _WHITE & set(p) and p == p.lower()]
        self.automaton = ahocorasick.Automaton()
        for at, piece in enumerate(self.usable):
            self.automaton.add_word(piece.decode("latin-1"), at)
        self.automaton.make_automaton()
        self.length = np.array([len(p) for p in self.usable])

    def counts(self, words: Iterable[tuple[bytes, int]]) -> Counter:
        """How often each usable piece comes when the tokenizer splits the words, each after a blank."""
        split = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        found: Counter = Counter()
        for word, n in words:
            text = " " + word.decode("utf-8", "replace")
            for start in range(0, len(text), LONGEST_RUN):
                for rank in split(text[start:start + LONGEST_RUN]):
                    found[rank] += n
        at = {self.ranks[p]: i for i, p in enumerate(self.usable)}
        return Counter({at[rank]: n for rank, n in found.items() if rank in at})

    def log_probabilities(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """The natural logarithm of every word's probability, over all its splits."""
        text = " " + " ".join(w.decode("latin-1") for w in words)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        lengths = np.array([len(w) + 1 for w in words])
        firsts = np.cumsum(lengths) - lengths
        to, piece = found[:, 0] + 1, found[:, 1]
        start = to - self.length[piece]
        # Every word has a place after its end, so that it never touches the next word's first.
        word = np.searchsorted(firsts, start, "right") - 1
        reached = to - firsts[word]
        order = np.lexsort((to, reached))
        start, to, reached, weight = (start + word)[order], (to + word)[order], reached[order], scores[piece[order]]
        ways = np.flatnonzero(np.diff(to, prepend=-1))
        steps = np.append(np.flatnonzero(np.diff(reached[ways], prepend=-1)), len(ways))
        edges = np.append(ways, len(to))
        total = np.full(len(text) + len(words) + 1, -np.inf)
        total[firsts + np.arange(len(words))] = 0
        for a, b in zip(steps, steps[1:]):
            first, end = edges[a], edges[b]
            total[to[ways[a:b]]] = np.logaddexp.reduceat(total[start[first:end]] + weight[first:end], ways[a:b] - first)
        return total[firsts + lengths + np.arange(len(words))]


@lru_cache(maxsize=1)
def pieces_of(lines: bytes) -> Pieces:
    """A vocabulary, built once per worker."""
    return Pieces(lines)


def word_counts(texts: DataFrame, n_styles: int) -> DataFrame:
    """(word, seen): every distinct word of (style, text) with its count in each style; rows without a style add words alone."""
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        held: dict[int | None, Counter] = {}
        for style, text in rows:
            held.setdefault(style, Counter()).update(text.encode("utf-8", "surrogatepass").lower().split())
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from ((style, *found) for style, counts in held.items() for found in counts.items())
                held = {}
        yield from ((style, *found) for style, counts in held.items() for found in counts.items())

    counted = map_rows(texts, step, StructType.fromDDL("style int, word binary, n long"), 8_192)
    return counted.groupBy("word").agg(*(F.coalesce(F.sum(F.when(F.col("style") == i, F.col("n"))), F.lit(0)).alias(f"seen_{i}") for i in range(n_styles)))


def piece_scores(words: DataFrame, pieces: Pieces) -> np.ndarray:
    """Every usable piece's logarithmic share in (word, n); unseen ones count as seen once."""
    lines = pieces.lines

    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        return pieces_of(lines).counts(rows).items()

    found = map_rows(words, step, StructType.fromDDL("piece int, n long"), 8_192).groupBy("piece").agg(F.sum("n")).collect()
    counts = np.ones(len(pieces.usable))
    for at, n in found:
        counts[at] += n
    return np.log(counts / counts.sum())


def split_probabilities(words: DataFrame, pieces: Pieces, scores: np.ndarray) -> DataFrame:
    """The words with `split`, the decimal logarithm of the probability of all their splits."""
    lines, schema = pieces.lines, StructType([*words.schema, *StructType.fromDDL("split double")])

    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        known, held, size = pieces_of(lines), [], 0

        def scored() -> Iterator[tuple]:
            found = known.log_probabilities([r[0] for r in held], scores) / math.log(10)
            return ((*row, value) for row, value in zip(held, found.tolist()))

        for row in rows:
            held.append(row)
            size += len(row[0]) + 1
            if size > LATTICE_BYTES:
                yield from scored()
                held, size = [], 0
        if held:
            yield from scored()

    return map_rows(words, step, schema, 8_192)


class Styles:
    """What training texts say about each style: documents, words, and words that came once."""

    def __init__(self, documents: list[int], words: list[int], once: list[int]):
        documents = np.array(documents, float)
        ends = (documents + 1) / (documents + words + 2)
        new = (np.array(once) + 1) / (np.array(words) + 2)
        #: Per text: the style itself and the end of the text.
        self.text = np.log10((documents + 1) / (documents + 1).sum()) + np.log10(ends)
        #: Per word: the share of one occurrence, and the weight of splits.
        self.once = (1 - ends) * (1 - new) / np.maximum(words, 1)
        self.split = np.log10((1 - ends) * new)

    def scores(self, seen: np.ndarray, split: np.ndarray) -> np.ndarray:
        """The decimal logarithm of each word's probability in every style."""
        with np.errstate(divide="ignore"):
            whole = np.log10(seen * self.once)
        splits = split[:, None] + self.split
        high = np.maximum(whole, splits)
        return high + np.log10(1 + 10 ** (np.minimum(whole, splits) - high))

    def column(self, at: int) -> Column:
        """The same for one style, from the columns seen_<at> and split."""
        splits = F.col("split") + float(self.split[at])
        whole = F.log10(F.col(f"seen_{at}") * float(self.once[at]))
        high = F.greatest(whole, splits)
        return F.when(F.col(f"seen_{at}") == 0, splits).otherwise(high + F.log10(1 + F.pow(F.lit(10.0), F.least(whole, splits) - high)))


def lattice_scores(df: DataFrame, vocabulary: bytes, training: Column, id_column: str = "doc_id", text_column: str = "text",
                   style_column: str = "lang", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Tokens are words between ASCII white space, with A-Z lowered, and one end
    per text.  The model learns from the rows for which `training` holds, and
    scores all.  `score` is the decimal logarithm of the text's probability;
    `base_score` is that of a plain unigram model with one added to every
    count, for comparison.

    Null and empty texts have only the end.  Null styles are a style; equal
    rows count and are scored each.  Without training rows all pieces are alike.
    `vocabulary` is the content of a .tiktoken file that holds all single bytes.
    """
    pieces = Pieces(vocabulary)
    given = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                      F.coalesce(F.col(style_column).cast("string"), F.lit("")).alias("style"), F.coalesce(training, F.lit(False)).alias("trained"))
    largest = given.where("trained").groupBy("style").count().orderBy(F.desc("count"), "style").limit(STYLES).collect()
    known, n_trained = [r["style"] for r in largest], given.where("trained").count()
    documents = [r["count"] for r in largest] + [n_trained - sum(r["count"] for r in largest)]
    style = F.coalesce(*(F.when(F.col("style") == s, i) for i, s in enumerate(known)), F.lit(len(known)))
    n_styles = len(documents)
    seen = [f"seen_{i}" for i in range(n_styles)]

    counted = stored(word_counts(given.select(F.when(F.col("trained"), style).alias("style"), "text"), n_styles), "word-counts")
    n = sum(map(F.col, seen))
    totals = counted.agg(F.count_if(n > 0), *(F.sum(s) for s in seen), *(F.count_if(F.col(s) == 1) for s in seen)).first()
    totals = [x or 0 for x in totals]
    styles = Styles(documents, totals[1:n_styles + 1], totals[n_styles + 1:])
    train_tokens = sum(totals[1:n_styles + 1]) + n_trained
    base_total = train_tokens + totals[0] + (n_trained > 0) + 1

    scores = piece_scores(counted.where(n > 0).select("word", n.alias("n")), pieces)
    words = stored(split_probabilities(counted, pieces, scores), "scored-words")
    frequent = words.where(n > 0).orderBy(F.desc(n), "word").limit(frequent_words).collect()
    place = {bytes(r["word"]): at for at, r in enumerate(frequent)}
    counts = np.array([[r[s] for s in seen] for r in frequent], float).reshape(-1, n_styles)
    table = np.column_stack([np.log10((counts.sum(axis=1) + 1) / base_total), styles.scores(counts, np.array([r["split"] for r in frequent]))])

    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        first = TaskContext.get().partitionId() << 33
        for at, (row_id, held_out, text) in enumerate(rows):
            found = Counter(text.encode("utf-8", "surrogatepass").lower().split())
            places = np.fromiter((place.get(w, -1) for w in found), np.int64, len(found))
            times = np.fromiter(found.values(), np.int64, len(found))
            common = places >= 0
            base, *by_style = times[common] @ table[places[common]]
            rare = [{"word": w, "times": n} for w, n in found.items() if w not in place]
            yield first + at, row_id, held_out, int(times.sum()) + 1, int(times[common].sum()), float(base), list(map(float, by_style)), rare

    schema = StructType([*StructType.fromDDL("row long"), StructField("id", given.schema["id"].dataType), *StructType.fromDDL(
        "held_out boolean, n_tokens long, n_known long, base double, styles array<double>, rare array<struct<word: binary, times: long>>")])
    texts = stored(map_rows(given.select("id", ~F.col("trained"), "text"), step, schema), "scored-texts")
    # Counts compress better than scores, so these are computed after the shuffle.
    rare = texts.select("row", F.inline("rare")).join(words, "word").select("row", "times", "split", *seen).repartition("row")
    times = F.col("times")
    rare = rare.groupBy("row").agg(F.sum(F.when(n > 0, times)).alias("rare_known"), F.sum(times * F.log10((n + 1) / float(base_total))).alias("rare_base"),
                                   *(F.sum(times * styles.column(i)).alias(f"rare_{i}") for i in range(n_styles)))
    or_none = lambda c: F.coalesce(F.col(c), F.lit(0))
    of_style = F.array(*(F.col("styles")[i] + or_none(f"rare_{i}") + float(styles.text[i]) for i in range(n_styles)))
    best = F.array_max("of_style")
    return texts.drop("rare").join(rare, "row", "left").withColumn("of_style", of_style).select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + or_none("rare_known") + int(n_trained > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + or_none("rare_base") + math.log10((n_trained + 1) / base_total)).alias("base_score"),
        (best + F.log10(F.aggregate("of_style", F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - best)))).alias("score"))
