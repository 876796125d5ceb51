"""Chat turns as training text.

A visitor walks the typed parts of a turn (text, image, audio, document) and
flattens them into one string with ordered placeholders, noting which file
each stands for and how many tokens the model will put in its place.  Control
strings inside texts get a backslash after their `<`, one more if they have
some already, so they never act as control strings and can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType)

from staffline.llm.arrow import map_rows

TURN_END = "</turn>\n"
#: A turn as a reader of the running text finds it.
_TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)</turn>\n?", re.DOTALL)
_PLAIN = re.compile(r"<(\\*)(/?turn|image|audio|document)\b")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn|image|audio|document)\b")

#: One part of a turn's content; sizes are pixels, seconds or pages by kind.
PART = StructType([StructField("type", StringType()), StructField("text", StringType()), StructField("ref", StringType()),
                   StructField("width", IntegerType()), StructField("height", IntegerType()),
                   StructField("seconds", IntegerType()), StructField("pages", IntegerType())])
ATTACHMENT = StructType([StructField("position", IntegerType()), StructField("type", StringType()),
                         StructField("ref", StringType()), StructField("tokens", LongType())])


def escape(text: str) -> str:
    """The text with its control strings disarmed."""
    return _PLAIN.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    """What `escape` was given."""
    return _ESCAPED.sub(r"<\1\2", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn in order.

    Neighbouring text parts are escaped as one, so no control string can be put
    together from several.
    """

    patch: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1500
    flat: list[str] = field(default_factory=list)
    said: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        """Dispatch on the part's type; an unknown type is an error."""
        visit = getattr(self, f"visit_{part['type'] or 'text'}", None)
        if visit is None:
            raise ValueError(f"unknown type of content part: {part['type']!r}")
        visit(part)

    def visit_text(self, part: dict) -> None:
        self.said.append(part["text"] or "")

    def body(self) -> str:
        """The turn so far."""
        self.flat.append(escape("".join(self.said)))
        self.said.clear()
        return "".join(self.flat)

    def visit_image(self, part: dict) -> None:
        self._attach(part, -(-(part["width"] or 0) // self.patch) * -(-(part["height"] or 0) // self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, (part["seconds"] or 0) * self.tokens_per_second)

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        position = len(self.attachments)
        self.flat += escape("".join(self.said)), f"<{part['type']} {position}>"
        self.said.clear()
        self.attachments.append({"position": position, "type": part["type"], "ref": part["ref"], "tokens": tokens})


def text_part(text: Column) -> Column:
    """A content column of one text part, for turns that hold nothing else."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), F.lit(None).cast("string").alias("ref"),
                            *(F.lit(None).cast("int").alias(n) for n in ("width", "height", "seconds", "pages"))))


def format_turns(df: DataFrame, content: str = "content", conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", trained_role: str = "assistant") -> DataFrame:
    """One formatted segment per turn; a conversation's text is its segments in turn order.

    `loss_start` and `loss_end` bound the characters of the segment that count
    in training; they are equal for turns of other roles.  A null role or text
    counts as empty, repeated turns stay, and keys may be null.
    """
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        for conv, at, who, parts in rows:
            visitor = PartVisitor()
            for part in parts or []:
                visitor.visit(part)
            head = f"<turn {(who or '').encode('unicode_escape').decode()}>\n"
            body = visitor.body()
            end = len(head) + len(body)
            yield conv, at, head + body + TURN_END, len(head) if who == trained_role else end, end, visitor.attachments

    schema = StructType([StructField("conv_id", df.schema[conversation].dataType), StructField("turn", df.schema[turn].dataType),
                         StructField("segment", StringType()), StructField("loss_start", LongType()),
                         StructField("loss_end", LongType()), StructField("attachments", ArrayType(ATTACHMENT))])
    return map_rows(df.select(conversation, turn, role, F.col(content).cast(ArrayType(PART)).alias("parts")), step, schema)


def read_turns(segments: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, str, str]]:
    """The role, the text and the trained part of the text of every turn in one conversation.

    Segments come in turn order as (segment, loss_start, loss_end).  Turns are
    found by their marks in the running text, never by the segments' limits;
    only text without an end mark so far is kept.
    """
    text, masks = "", []
    for segment, start, end in segments:
        masks.append((len(text) + start, len(text) + end))
        text += segment
        while turn := _TURN.search(text):
            first, last = turn.span(2)
            trained = "".join(unescape(text[max(a, first):min(b, last)]) for a, b in masks if max(a, first) < min(b, last))
            yield turn[1].encode().decode("unicode_escape"), unescape(turn[2]), trained
            text = text[turn.end():]
            masks = [(max(a - turn.end(), 0), b - turn.end()) for a, b in masks if b > turn.end()]


def in_turn_order(segments: DataFrame) -> DataFrame:
    """Whole conversations per partition, turns in order, for one streaming pass.

    Rows of one conversation follow each other but are never gathered, so a
    conversation of any length takes no more memory than its longest turn.
    """
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")


