"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# End date of an open row in the salaried model's histories.
OPEN_END = dt.date(9999, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of) -> Column:
    """The report date that stands in for the database clock; None means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def as_of_midnight(as_of) -> Column:
    """The report date at 00:00 as a timestamp without time zone (independent
    of the session time zone)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def is_open(end="to_date") -> Column:
    """An open row of a salaried-model history; a null end date is not open."""
    return _col(end) == F.lit(OPEN_END)


def contains_ci(c, text: str) -> Column:
    """Case-insensitive substring match on the raw text (blanks and accents count)."""
    return F.lower(_col(c)).contains(F.lower(F.lit(text)))


def starts_with_ci(c, prefix: str) -> Column:
    return F.lower(_col(c)).startswith(F.lower(F.lit(prefix)))


def whole_days(end, start) -> Column:
    """Whole days from start to end; negative when start is later."""
    return F.datediff(_col(end), _col(start))


def fractional_years(days) -> Column:
    """Days / 365 (leap days ignored), rounded half away from zero to 4 places."""
    return F.round(_col(days).cast("decimal(10,0)") / F.lit(365), 4).cast("decimal(10,4)")


def completed_years(end, start) -> Column:
    """Anniversaries passed between two dates (someone hired on 29 February
    completes a year on 28 February of a common year only after it ends)."""
    return F.timestamp_diff("YEAR", _col(start), _col(end)).cast("int")


def calendar_years(end, start) -> Column:
    """Year boundaries crossed between two dates."""
    return F.year(_col(end)) - F.year(_col(start))


def round_half_away(c, places: int) -> Column:
    """Round half away from zero (Spark's ``round``; ``bround`` would round to even)."""
    return F.round(_col(c), places)


def exact_ratio(numerator, denominator, places: int) -> Column:
    """numerator / denominator of whole numbers, rounded half away from zero to
    ``places``, in exact integer arithmetic: no intermediate rounding can move
    a value across a tie.  Null when the denominator is 0 or null."""
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    scale = 10 ** places
    top = F.abs(num) * F.lit(Decimal(2 * scale)) + F.abs(den)
    bottom = F.abs(den) * F.lit(Decimal(2))
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    units = F.when(den != 0, F.when(negative, -magnitude).otherwise(magnitude))
    return (units / F.lit(Decimal(scale))).cast(f"decimal(38,{places})")


def exact_mean(total, count, places: int) -> Column:
    """Mean of whole numbers from their sum and count, rounded half away from
    zero to ``places`` exactly; null when the count is 0."""
    return exact_ratio(total, count, places)


def truncated_quotient(numerator, denominator) -> Column:
    """Whole-number quotient truncated toward zero (integer ``AVG`` semantics);
    null when the denominator is 0."""
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    magnitude = ((F.abs(num) - F.pmod(F.abs(num), F.abs(den))) / F.abs(den)).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative, -magnitude).otherwise(magnitude))


def uniform(key, seed: int = 0) -> Column:
    """A number in [0, 1) fixed by (seed, key): the first 8 hex digits of
    md5("<seed>:<key>") read as an integer over 2^32.  Retries and reruns see
    the same value, unlike ``rand()``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
