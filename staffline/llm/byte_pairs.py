"""Byte-level BPE encoding and decoding with a given rank table.

A piece of text is encoded without running its merges.  An Aho-Corasick
automaton over the vocabulary (bytes mapped to Latin-1 characters) finds the
longest token starting at every byte.  The encoder takes the longest token,
falls back to shorter ones, and steps back where none fits.  Two tokens fit
when merging their joined bytes gives exactly these two again; a row of tokens
whose neighbours all fit is the one that the merges would produce, so the
result is exact.  Dead ends are remembered, hence no byte is tried twice with
the same token and the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from staffline.llm.arrow import map_rows

#: The split pattern that belongs to the rank files; merges never cross its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries that a worker keeps of each memo before it starts afresh.
MEMO_ENTRIES = 1_000_000
#: Characters from which a word is too rare to be worth keeping.
LONG_WORD = 64


class Memo(dict):
    """A dictionary that computes missing values and empties itself when full."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES):
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        value = self.compute(key)
        if not isinstance(key, str) or len(key) < LONG_WORD:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


class BytePairCodec:
    """Encodes and decodes texts by `ranks`, the lines of a .tiktoken file."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.rank = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.bytes_of = {r: t for t, r in self.rank.items()}
        self.split = regex.compile(pattern).findall
        self.packed = {r: r.to_bytes(4, "little") for r in self.bytes_of}
        self.fits = Memo(self._fits)
        self.halves = Memo(self._halves)
        self.shorter = Memo(self._shorter)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.word = Memo(self._pack)
        self.spaced_word = Memo(lambda w: self._pack(" " + w))
        self.newline = self._pack("\n")

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        text = self.bytes_of[token]
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 2:
            _, at = min((self.rank.get(a + b, 1 << 32), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.rank[parts[0]], self.rank[parts[1]]) if len(parts) == 2 else None

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves these neighbours as they are.

        Undoes the merges beside their border, latest first.  Had the two
        parts that then touch merged before the merge just undone, the
        neighbours could not have arisen.  Equal merges go from left to right.
        """
        left, right = pair
        before = 1 << 32
        while True:
            if self.rank.get(self.bytes_of[left] + self.bytes_of[right], 1 << 32) < before:
                return False
            in_left, in_right = self.halves[left], self.halves[right]
            if in_left and (not in_right or left > right):
                before, left = left, in_left[1]
            elif in_right:
                before, right = right + 1, in_right[0]
            else:
                return True

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        text = self.bytes_of[token]
        return next((self.rank[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.rank), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if piece in self.rank:
            return [self.rank[piece]]
        text = piece.decode("latin-1")
        tokens = [token for _, (_, token) in self.automaton.iter_long(text)]
        fits, bytes_of = self.fits, self.bytes_of
        good = 1
        while good < len(tokens) and fits[tokens[good - 1], tokens[good]]:
            good += 1
        if good == len(tokens):
            return tokens
        token = tokens[good]
        del tokens[good:]
        at = sum([len(bytes_of[t]) for t in tokens])
        longest = [0] * (len(piece) + 1)
        for end, (length, found) in self.automaton.iter(text):
            start = end - length + 1
            if not (known := longest[start]) or length > len(bytes_of[known]):
                longest[start] = found
        dead = bytearray(len(piece) + 1)
        while at < len(piece):
            end = at + len(bytes_of[token])
            if not dead[end] and (not tokens or fits[tokens[-1], token]):
                tokens.append(token)
                at, token = end, longest[end]
            elif (less := self.shorter[token]) is not None:
                token = less
            else:
                dead[at] = 1
                token = tokens.pop()
                at -= len(bytes_of[token])
        return tokens

    def _pack(self, text: str) -> bytes:
        return b"".join(self.packed[t] for p in self.split(text) for t in self.encode_piece(p.encode()))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        Where single blanks and line ends are the only white space, no match
        of the split pattern spans two words, so each word is looked up whole.
        """
        words = text.split()
        gaps = text.count(" ") + text.count("\n")
        if len(words) != gaps + 1 or sum(map(len, words)) + gaps != len(text):
            return b"".join(map(self.word.__getitem__, self.split(text)))
        out = []
        for line in text.split("\n"):
            first, *others = line.split(" ")
            out.append(self.word[first] + b"".join(map(self.spaced_word.__getitem__, others)))
        return self.newline.join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec_of(ranks: bytes) -> BytePairCodec:
    """One codec per worker process and rank table."""
    return BytePairCodec(ranks)


def read_ranks(path: str) -> bytes:
    """The content of a rank file; the session ships it to the workers."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids and the bytes decoded from them, per row: (id, ids, decoded).

    `ids` holds little-endian unsigned 32-bit integers.  Texts are encoded
    whole; a null or empty text gives no ids.  Repeated rows and null keys
    are kept as they come, and an empty table gives an empty result.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        codec = codec_of(shared.value)
        for key, text in rows:
            ids = codec.encode(text or "")
            yield key, ids, codec.decode(ids)

    schema = StructType([StructField(id_column, df.schema[id_column].dataType), StructField("ids", BinaryType()),
                         StructField("decoded", BinaryType())])
    return map_rows(df.select(id_column, text_column), step, schema)


def token_digests(encoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row the number of tokens and the SHA-256 of ids and decoded bytes."""
    return encoded.select(
        id_column,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
