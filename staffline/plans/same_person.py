"""People on the payroll of both employee systems, found by their names."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """All letters with accents, and the same letters without."""
    bare = lambda c: "".join(x for x in unicodedata.normalize("NFD", c) if unicodedata.category(x) != "Mn")
    pairs = [(c, bare(c)) for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.decomposition(c)]
    pairs = [(c, b) for c, b in pairs if b != c and len(b) == 1]
    return "".join(c for c, _ in pairs), "".join(b for _, b in pairs)


def plain_letters(name: Column) -> Column:
    """A name in lower case without accents; a Korean syllable stays one letter."""
    return F.lower(F.regexp_replace(F.translate(name, *_accented()), r"\p{Mn}+", ""))


def _by_names(people: DataFrame, number: str) -> DataFrame:
    """(number, names, days): whose first and last name are known, with all names and hire dates on record."""
    first, last = F.trim("first_name"), F.trim("last_name")
    named = people.filter((first != "") & (last != ""))
    name = plain_letters(F.regexp_replace(F.concat_ws(" ", first, last), r"(?:-updated)+\z", ""))
    return (named.select(number, name.alias("name"), "hire_date").groupBy(number)
            .agg(F.sort_array(F.collect_set("name")).alias("names"), F.collect_set("hire_date").alias("days")))


def _near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(names, other, edits) for rows of names that are equal (0) or one character apart (1).

    Two names that are one character apart become equal when one character is
    taken out of the longer one, or of both.  So names meet in the hashes of
    themselves and of all that is left after taking out one character."""
    name = F.col("name")
    without = lambda at: F.xxhash64(F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))
    keys = F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.transform(F.sequence(F.lit(1), F.length(name)), without)))
    laid_out = lambda df: df.select("names", F.explode("names").alias("name")).select("names", "name", F.explode(keys).alias("key"))
    other = laid_out(right).withColumnsRenamed({"names": "other", "name": "other_name"})
    return (laid_out(left).join(other, "key").withColumn("edits", F.levenshtein("name", "other_name", 1)).filter("edits >= 0")
            .groupBy("names", "other").agg(F.min("edits").alias("edits")))


def double_registered_staff(t, h) -> DataFrame:
    """Hourly staff whose name is that of salaried employees, or one character apart.

    ``candidates`` counts these employees; ``emp_no`` is the likeliest: fewest
    edits, then hired closest to the same day, then the lowest number.  Names
    are compared without accents, case, outer blanks and ``-updated`` suffixes.  Whoever
    lacks a first or last name matches nobody; unknown hire dates come last.

    People of one name are never compared one by one: for each name and
    day of hiring only the lowest number matters, so a name has as many rows as
    the calendar has days."""
    salaried = _by_names(t.employees, "emp_no")
    hourly = _by_names(h.employee.join(h.person, "business_entity_id"), "business_entity_id")
    near = _near_names(hourly.select("names").distinct(), salaried.select("names").distinct())
    people = salaried.groupBy(F.col("names").alias("other")).agg(F.count("*").alias("people"))
    near = near.join(people, "other").withColumns({
        "candidates": F.sum("people").over(Window.partitionBy("names")), "fewest": F.min("edits").over(Window.partitionBy("names"))})
    likely = near.filter("edits = fewest").select("names", "other", "candidates", "edits")

    hired = salaried.select(F.col("names").alias("other"), "emp_no", F.explode_outer("days").alias("day"))
    hired = hired.groupBy("other", "day").agg(F.min("emp_no").alias("emp_no"))
    offers = likely.join(hired, "other").groupBy("names", "candidates", "edits", "day").agg(F.min("emp_no").alias("emp_no"))
    asked = hourly.select("business_entity_id", "names", F.explode_outer("days").alias("day"))
    days = (offers.unionByName(asked.select("names", "day").distinct(), allowMissingColumns=True)
            .groupBy("names", "day").agg(*(F.max(c).alias(c) for c in ("candidates", "edits", "emp_no"))))
    everyone = Window.partitionBy("names")
    offer = F.when(F.col("emp_no").isNotNull() & F.col("day").isNotNull(), F.struct("day", "emp_no"))
    until, since = everyone.orderBy("day"), everyone.orderBy(F.desc("day"))
    apart = lambda found: F.when(found.isNotNull() & F.col("day").isNotNull(), F.struct(
        F.abs(F.datediff(found["day"], "day")).alias("days_apart"), found["emp_no"].alias("emp_no")))
    undated = F.struct(F.lit(None).cast("int").alias("days_apart"), F.min("emp_no").over(everyone).alias("emp_no"))
    closest = days.select(
        F.col("names").alias("of"), F.col("day").alias("on"), F.max("candidates").over(everyone).alias("candidates"), F.max("edits").over(everyone).alias("edits"),
        F.coalesce(F.least(apart(F.last(offer, True).over(until)), apart(F.last(offer, True).over(since))), undated).alias("match"))
    return (asked.join(closest, (F.col("names") == F.col("of")) & F.col("day").eqNullSafe(F.col("on"))).filter("candidates > 0")
            .groupBy("business_entity_id").agg(F.min(F.struct("edits", "match", "candidates")).alias("best"))
            .select("business_entity_id", "best.candidates", "best.match.emp_no", "best.edits", "best.match.days_apart"))


DOUBLE_REGISTERED_STAFF_SQL = r"""
WITH a AS (SELECT business_entity_id, hire_date, first_name, last_name FROM employee JOIN person USING (business_entity_id)),
x AS (SELECT *, lower(strip_accents(regexp_replace(trim(first_name) || ' ' || trim(last_name), '(-updated)+$', ''))) AS name
      FROM a WHERE trim(first_name) <> '' AND trim(last_name) <> ''),
y AS (SELECT *, lower(strip_accents(regexp_replace(trim(first_name) || ' ' || trim(last_name), '(-updated)+$', ''))) AS name
      FROM employees WHERE trim(first_name) <> '' AND trim(last_name) <> ''),
m AS (SELECT business_entity_id, emp_no, CAST(levenshtein(x.name, y.name) AS INTEGER) AS edits, CAST(abs(x.hire_date - y.hire_date) AS INTEGER) AS days_apart
      FROM x JOIN y ON abs(length(x.name) - length(y.name)) <= 1 AND levenshtein(x.name, y.name) <= 1)
SELECT business_entity_id, count(DISTINCT emp_no) AS candidates, arg_min(emp_no, struct_pack(e := edits, d := days_apart, n := emp_no)) AS emp_no,
       min(edits) AS edits, arg_min(days_apart, struct_pack(e := edits, d := days_apart, n := emp_no)) AS days_apart
FROM m GROUP BY business_entity_id
"""
