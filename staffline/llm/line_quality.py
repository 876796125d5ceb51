"""Line-first cleaning of texts.

Every line is judged by itself: punctuation rules find lines of symbols and
shouting, navigation rules find menu and link rows, boilerplate rules find
notices and repeated lines.  Failing lines are removed; a document that loses
too much of its text this way is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from staffline.llm.arrow import map_rows

#: Characters that prose rarely needs.
SYMBOLS = "#*$%&|<>"
#: Notices that sites repeat on every page.
BOILERPLATE = re.compile(
    r"all rights reserved|privacy policy|cookie (?:policy|settings)|we use cookies|accept (?:all )?cookies|terms of (?:use|service)"
    r"|enable javascript|subscribe to our newsletter|lorem ipsum|licensed under|copyright (?:\(c\)|©)|©\s*\d{4}", re.IGNORECASE)
#: Whole lines that only steer a reader through a site.
NAVIGATION = re.compile(
    r"(?:(?:home|about(?: us)?|contact(?: us)?|menu|log ?in|log ?out|sign (?:in|up)|register|search|next|previous|back(?: to top)?"
    r"|read more|share|print|skip to content|site ?map|faq|help)[\s|>»/·•,-]*)+", re.IGNORECASE)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules; shares are of a line's words or a text's characters."""

    symbols_per_word: float = 0.3
    shouts_per_word: float = 0.3
    separators_per_word: float = 0.5
    repeats_allowed: int = 0
    lost_share: float = 0.5
    least_words: int = 50
    repeated_word_percent: int = 50


def line_fails(line: str, n_words: int, rules: LineRules) -> bool:
    """Whether a line breaks a punctuation, navigation or boilerplate rule."""
    if sum(map(line.count, SYMBOLS)) > rules.symbols_per_word * n_words:
        return True
    if line.count("!!") + line.count("??") > rules.shouts_per_word * n_words:
        return True
    if sum(map(line.count, "»·•→")) > rules.separators_per_word * n_words:
        return True
    return bool(n_words <= 40 and (NAVIGATION.fullmatch(line.strip()) or BOILERPLATE.search(line)))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, reach = 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + 3 - max(at, reach)
            reach = at + 3
    return covered


def judge(text: str | None, rules: LineRules) -> tuple:
    """The cleaned text and what was counted, in the order of the result's columns."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words, n_repeat = len(words), repeated_words(words)
    seen: Counter[str] = Counter()
    kept_lines, lost, whole, n_dup = [], 0, 0, 0
    for line in text.split("\n"):
        in_line = len(line.encode("utf-8", "surrogatepass").split())
        if not in_line:
            kept_lines.append(line)
            continue
        seen[line] += 1
        n_dup += seen[line] > 1
        whole += len(line)
        if seen[line] > 1 + rules.repeats_allowed or line_fails(line, in_line, rules):
            lost += len(line)
        else:
            kept_lines.append(line)
    base_failed = n_words < rules.least_words or 100 * n_repeat > rules.repeated_word_percent * n_words
    return ("\n".join(kept_lines), n_words, len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            n_dup, n_repeat, base_failed, not base_failed and lost <= rules.lost_share * whole)


def clean_lines(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: tuple[str, ...] = (),
                rules: LineRules = LineRules()) -> DataFrame:
    """One row per input row: id, carried columns, cleaned text, its counts and the verdict.

    `kept` is false for texts of fewer than `least_words` words (null and
    empty ones too), for texts made mostly of repeated three-word windows, and
    for texts whose failing lines hold more than `lost_share` of them.
    Repeated rows are judged each, texts are read whole.
    """
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        for *kept, text in rows:
            yield *kept, *judge(text, rules)

    schema = StructType([StructField(n, df.schema[n].dataType) for n in (id_column, *carried)] + [StructField("text", StringType())]
                        + [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                        + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])
    return map_rows(df.select(id_column, *carried, text_column), step, schema)
