"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A keyed Feistel network permutes all values of one format.  The same value
gets the same pseudonym in every document, different values stay different,
and the result is again valid in its format: card numbers keep a right check
digit, dates stay dates, separators stay in place.  Numbers that fail their
format's validation are not personal data and are left alone.

Numbers often stand side by side with only a blank between them.  A value ends
where the next one begins: phones at the length their country uses or before
another valid value, cards at the run of digit groups that fits a card best.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staffline.llm.arrow import map_rows

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
#: One alternative per format; the group's name selects the permutation.
PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+%-])[\w+%-][\w.+%-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d))
  | (?P<date>(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\d))
  | (?P<phone>(?<![\d+])\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})(?:[ -]?\d{2,4}){2,4}(?!\d))
  | (?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
""", re.VERBOSE)
DIGITS = re.compile(r"\d+")
#: After a group of digits: it belongs to a decimal, a date, a time or an address.
GOES_ON = re.compile(r"[.,/:]\d").match
#: Digit groups that are long enough to hold a card number, with whatever numbers stand beside it.
CARD_RUN = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,}+")
CARD_LENGTHS = range(13, 20)
#: Prefixes and lengths of the large card issuers.
ISSUER = re.compile(r"""
    4(?:\d{12}|\d{15}|\d{18}) | (?:5[1-5]\d\d|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720|35\d\d)\d{12}
  | 3[47]\d{13} | 3(?:0[0-5]|[689]\d)\d{11} | (?:6011|64[4-9]\d|65\d\d|62\d\d)\d{12,15}
""", re.VERBOSE)
#: How card numbers are grouped in print.
CARD_GROUPS = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 4, 5), (4, 3, 3, 3)}
#: Digits after the country code, where a country has one length only.
PHONE_DIGITS = {"+1": 10, "+7": 10, "+30": 10, "+31": 9, "+33": 9, "+34": 9, "+41": 9, "+45": 8, "+47": 8, "+48": 9, "+61": 9, "+91": 10, "+351": 9}
KINDS = ("email", "ip", "date", "phone", "ssn", "card")


def luhn_digit(digits: str) -> str:
    """The check digit that completes these digits."""
    total = sum(d if i % 2 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


class Pseudonymizer:
    """Replaces personal values in texts under one secret key."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, kind: str, value: int, size: int) -> int:
        """A keyed permutation of 0 .. size-1: Feistel rounds on a near-square grid, repeated while outside the range."""
        rows = isqrt(size - 1) + 1
        columns = -(-size // rows)
        while True:
            left, right = divmod(value, columns)
            for step in range(ROUNDS):
                if step % 2:
                    right = (right + self._mix(kind, size, step, left)) % columns
                else:
                    left = (left + self._mix(kind, size, step, right)) % rows
            value = left * columns + right
            if value < size:
                return value

    def _mix(self, kind: str, size: int, step: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind}/{size}/{step}/{half}".encode(), key=self.key).digest(), "big")

    def _digits(self, kind: str, digits: str) -> str:
        return str(self.permute(kind, int(digits), 10 ** len(digits))).zfill(len(digits))

    def card(self, found: str) -> str | None:
        digits = re.sub(r"\D", "", found)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        body = self._digits("card", digits[:-1])
        return refill(found, body + luhn_digit(body))

    def ssn(self, found: str) -> str | None:
        digits = found.replace("-", "")
        area, group, serial = digits[:3], digits[3:5], digits[5:]
        if area in ("000", "666") or area > "899" or "00" == group or "0000" == serial:
            return None
        areas = [a for a in range(1, 900) if a != 666]
        at = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
        rest, serial_at = divmod(self.permute("ssn", at, len(areas) * 99 * 9999), 9999)
        return f"{areas[rest // 99]:03}-{rest % 99 + 1:02}-{serial_at + 1:04}"

    def phone(self, found: str) -> str | None:
        code = country_code(found)
        digits = re.sub(r"\D", "", found[len(code):])
        return code + refill(found[len(code):], self._digits("phone", digits)) if 7 <= len(digits) <= 14 else None

    def ip(self, found: str) -> str | None:
        parts = list(map(int, found.split(".")))
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute("ip", int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))

    def date(self, found: str) -> str | None:
        form = "%Y-%m-%d" if found[4] == "-" else f"%d{found[2]}%m{found[5]}%Y"
        try:
            day = dt.datetime.strptime(found, form).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        moved = dt.date.fromordinal(FIRST_DAY + self.permute("date", day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1))
        return moved.strftime(form)

    def email(self, found: str) -> str:
        """ASCII letters become letters and digits digits; the rest and the domain stay."""
        name, _, domain = found.partition("@")
        value, size = 0, 1
        bases = [1 if not c.isascii() else 10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
        for char, base in zip(name, bases):
            value, size = value * base + {10: ord(char) - 48, 26: ord(char.lower()) - 97, 1: 0}[base], size * base
        value = self.permute(f"email/{re.sub('[^a-z]', '', domain.lower())}", value, size) if size > 1 else 0
        out = []
        for char, base in zip(reversed(name), reversed(bases)):
            value, at = divmod(value, base)
            out.append({10: str(at), 26: chr((65 if char.isupper() else 97) + at), 1: char}[base])
        return "".join(reversed(out)) + "@" + domain

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms and how many values of each kind it had."""
        found = dict.fromkeys(KINDS, 0)

        if not HINT(text):
            return text, found
        out, done = [], 0
        for kind, start, end, new in self._values(text):
            found[kind] += 1
            out += text[done:start], new
            done = end
        return "".join(out) + text[done:], found

    def _values(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        """(kind, start, end, pseudonym) of every value in order; cards are what the other formats leave."""
        at = free = 0
        while match := PATTERN.search(text, at):
            kind, (start, end) = match.lastgroup, match.span()
            if kind == "phone":
                end = self._phone_end(text, start, end)
            new = getattr(self, kind)(text[start:end])
            if new is None:
                # Another value may begin at any later group of digits.
                at = DIGITS.search(text, start).end()
                continue
            yield from self._cards(text, free, start)
            yield kind, start, end, new
            at = free = end
        yield from self._cards(text, free, len(text))

    def _phone_end(self, text: str, start: int, end: int) -> int:
        """Where the phone number ends in a match that may go on into the numbers after it."""
        code = country_code(text[start:end])
        ends, n = [], 0
        for group in DIGITS.finditer(text, start + len(code), end):
            if n >= 7 and (GOES_ON(text, group.end()) or self._begins(text, group.start())):
                break
            n += len(group[0])
            if 7 <= n <= 14:
                ends.append((n, group.end()))
        return dict(ends).get(PHONE_DIGITS.get(code), ends[-1][1] if ends else end)

    def _begins(self, text: str, at: int) -> bool:
        """Whether a valid value of another format begins here."""
        match = PATTERN.match(text, at)
        if match and getattr(self, match.lastgroup)(match[0]) is not None:
            return True
        run = CARD_RUN.match(text, at)
        return bool(run) and any(start == at for start, _ in card_spans(text, at, min(run.end(), at + 60)))

    def _cards(self, text: str, start: int, end: int) -> Iterator[tuple[str, int, int, str]]:
        for run in CARD_RUN.finditer(text, start, end):
            for first, last in card_spans(text, *run.span()):
                yield "card", first, last, self.card(text[first:last])


def country_code(phone: str) -> str:
    """The plus sign and the digits before the first separator, or one digit if there is none."""
    return re.match(r"\+\d{1,3}(?=[ (-])|\+\d", phone)[0]


def card_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Where card numbers stand in a run of digit groups.

    All groups together may be a card in any grouping.  Beside other numbers, a
    card has an issuer's prefix and length or is grouped like one, and rows of
    four-digit numbers, such as years, are no cards of unknown issuers.
    """
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    sizes = [b - a for a, b in groups]
    fits = []
    for i, (first, _) in enumerate(groups):
        digits = ""
        for j in range(i, len(groups)):
            digits += text[slice(*groups[j])]
            if len(digits) >= CARD_LENGTHS.stop:
                break
            if len(digits) not in CARD_LENGTHS or luhn_digit(digits[:-1]) != digits[-1] or i == 0 and text[max(first - 1, 0)] == "-":
                continue
            known, usual = bool(ISSUER.fullmatch(digits)), i == j or tuple(sizes[i:j + 1]) in CARD_GROUPS
            beside = sizes[max(i - 1, 0):i] + sizes[j + 1:j + 2]
            if known or not beside or usual and 4 not in beside:
                fits.append((not known, not usual, abs(len(digits) - 16), i, j))
    taken, out = set(), []
    for *_, i, j in sorted(fits):
        if taken.isdisjoint(range(i, j + 1)):
            taken.update(range(i, j + 1))
            out.append((groups[i][0], groups[j][1]))
    return sorted(out)


#: Texts without a digit or an at sign hold none of the formats.
HINT: Callable[[str], object] = re.compile(r"[\d@]").search


def refill(template: str, digits: str) -> str:
    """The template with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), template)


def pseudonymize(df: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts with pseudonyms, one row per input row: (id, text, n_<kind> for every kind).

    `key` selects the permutations; keep it secret and use it again to keep
    values linked between runs.  A null text stays null with zero counts,
    repeated rows stay repeated, texts are read whole.
    """
    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        worker = Pseudonymizer(key)
        for row_key, text in rows:
            new, found = worker.replace(text or "")
            yield row_key, None if text is None else new, *found.values()

    schema = StructType([StructField(id_column, df.schema[id_column].dataType), StructField("text", StringType()),
                         *(StructField(f"n_{k}", LongType()) for k in KINDS)])
    return map_rows(df.select(id_column, text_column), step, schema)
