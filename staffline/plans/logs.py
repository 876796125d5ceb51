"""Log analytics over the container log (``app_log``: ts, container,
log_offset, line), batch or streaming.

Two line kinds carry measurements:

* service request lines
  ``<service> | <METHOD> <url> | Status: <status> | <n>ms[ | Error: <message>]``
* database duration lines
  ``<YYYY-MM-DD HH:MM:SS.mmm> UTC [<pid>] <application>@<database> LOG:  duration:
  <ms> ms  statement|execute <unnamed>: <sql>``

Parsing is pure column expressions (``rlike`` / ``regexp_extract``), so the
same code serves batch and streaming plans.  Each report is a function of
typed request or statement rows (``check_rates(requests)`` and so on), so it
runs as well over the tables the ingest stream writes, without parsing the
text again; the ``log_*`` functions apply it to raw lines.  A collector restart can ship a
line twice (same container and offset); every report counts such copies once
by de-duplicating on ``(container, log_offset)`` after the cheap line filter,
which is a shuffle on a near-unique key and therefore balanced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# service request line: service (up to the first separator), method, url (up to
# the first status), status, duration, error marker, error
REQUEST_PATTERN = (r"(?s)^((?:(?! \| ).)*+) \| ([A-Z]+) ((?:(?! \| Status: ).)*+) \| Status: ([0-9]+) "
                   r"\| ([0-9]+)ms(?:( \| Error: )(.*))?\z")
# database duration line: time, pid, application, database, milliseconds, verb, sql;
# both names may hold blanks, but no label of a message (``ERROR:  ``)
STATEMENT_PATTERN = (r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) UTC "
                     r"\[([0-9]+)\] ((?:(?![A-Z]+:  )[^@\n])*+)@((?:(?! ?[A-Z]+:  )[^\n])*+) LOG:  duration: ([0-9]+(?:\.[0-9]+)?) ms  "
                     r"(statement|execute <unnamed>): (.*)\z")
# SQL literals: a quoted text (doubled quotes stay inside) and a number not
# preceded by a letter, digit, underscore or dot
QUOTED_TEXT = r"'(?:[^']|'')*+'"
NUMBER = r"(?<![\p{L}\p{N}_.])[0-9]+(?:\.[0-9]+)?"


def _group(pattern: str, index: int) -> Column:
    return F.regexp_extract("line", pattern, index)


def request_fields() -> dict[str, Column]:
    """Typed fields of a request line (meaningful only where ``is_request_line``)."""
    p = REQUEST_PATTERN
    return {"service": _group(p, 1), "method": _group(p, 2), "url": _group(p, 3),
            "status": _group(p, 4).try_cast("int"), "duration_ms": _group(p, 5).try_cast("long"),
            "error": F.when(_group(p, 6) != "", _group(p, 7))}


def statement_fields() -> dict[str, Column]:
    """Typed fields of a duration line (meaningful only where ``is_statement_line``)."""
    p = STATEMENT_PATTERN
    stamp = F.concat(_group(p, 1), F.lit(" +0000"))
    return {"logged_at": F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSS Z")),
            "pid": _group(p, 2).try_cast("int"), "application": _group(p, 3),
            "database": _group(p, 4), "duration_ms": _group(p, 5).try_cast("double"),
            "statement": _group(p, 7)}


def is_request_line() -> Column:
    """A request line; the literal marker test rejects most other lines before
    the regular expression runs."""
    return F.col("line").contains(" | Status: ") & F.col("line").rlike(REQUEST_PATTERN)


def is_statement_line() -> Column:
    """A duration line whose leading time is a real UTC time."""
    return (F.col("line").contains(" LOG:  duration: ") & F.col("line").rlike(STATEMENT_PATTERN)
            & statement_fields()["logged_at"].isNotNull())


def line_kind() -> Column:
    return (F.when(is_request_line(), F.lit("request"))
            .when(is_statement_line(), F.lit("statement")).otherwise(F.lit("other")))


def request_records(log: DataFrame) -> DataFrame:
    """Request records ``container, log_offset, ts, service, method, url,
    status, duration_ms, error``; every other line is skipped.  Copies of a
    line are not merged here (streams merge them with state)."""
    fields = request_fields()
    return (log.filter(is_request_line())
            .select("container", "log_offset", "ts", *[c.alias(n) for n, c in fields.items()]))


def statement_records(log: DataFrame) -> DataFrame:
    """Statement records ``container, log_offset, ts, logged_at, pid,
    application, database, duration_ms, statement``; ``logged_at`` is the
    line's own time read as UTC.  Copies of a line are not merged here."""
    fields = statement_fields()
    return (log.filter(F.col("line").contains(" LOG:  duration: ") & F.col("line").rlike(STATEMENT_PATTERN))
            .select("container", "log_offset", "ts", *[c.alias(n) for n, c in fields.items()])
            .filter(F.col("logged_at").isNotNull()))


def one_per_line(rows: DataFrame) -> DataFrame:
    """Count a re-shipped line once: one row per (container, log_offset)."""
    return rows.dropDuplicates(["container", "log_offset"])


def parse_request_lines(log: DataFrame) -> DataFrame:
    """Typed request records, one per (container, log_offset)."""
    return one_per_line(request_records(log))


def parse_statement_lines(log: DataFrame) -> DataFrame:
    """Typed statement records, one per (container, log_offset)."""
    return one_per_line(statement_records(log))


request_rows = parse_request_lines
statement_rows = parse_statement_lines


def route_path(url="url") -> Column:
    """The url up to, not including, its first ``?`` (ids in the path stay)."""
    return F.substring_index(F.col(url) if isinstance(url, str) else url, "?", 1)


def normalize_sql(sql="statement") -> Column:
    """Replace each quoted text and each standalone number by ``?``; case,
    white space and signs are kept, so ``IN (1, 2)`` becomes ``IN (?, ?)``."""
    col = F.col(sql) if isinstance(sql, str) else sql
    return F.regexp_replace(F.regexp_replace(col, QUOTED_TEXT, "?"), NUMBER, "?")


def check_rates(requests: DataFrame) -> DataFrame:
    """Requests, passes (status 200), failures and pass rate per service and path."""
    return (requests
            .groupBy("service", route_path().alias("path"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 200).alias("passes"))
            .select("service", "path", "requests", "passes",
                    (F.col("requests") - F.col("passes")).alias("failures"),
                    (F.col("passes") / F.col("requests")).cast("double").alias("pass_rate")))


def latency_thresholds(requests: DataFrame, limits: dict[str, int] | None = None,
                       default_limit: int = 8000) -> DataFrame:
    """Exact 95th-percentile latency (linear interpolation) per service and
    over all requests (service ``ALL``), and whether it is under its limit.
    Spark's exact ``percentile`` keeps a value-to-count map per group, so its
    state grows with distinct latencies, not with rows."""
    limits = dict(limits or {})
    grouped = (requests.rollup("service")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.percentile(F.col("duration_ms").cast("double"), F.lit(0.95)).alias("p95_ms"),
                    F.grouping_id().alias("_total")))
    service = F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("service"))
    limit = F.lit(limits.get("ALL", default_limit)).cast("long")
    for name, ms in limits.items():
        if name != "ALL":
            limit = F.when((F.col("_total") == 0) & (F.col("service") == F.lit(name)), F.lit(ms).cast("long")) \
                .otherwise(limit)
    return (grouped.select(service.alias("service"), "requests", "p95_ms",
                           limit.alias("limit_ms"))
            .withColumn("passed", F.col("p95_ms") < F.col("limit_ms")))


def latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per service and path
    with Spark's ``percentile_approx`` (a mergeable quantile summary).  Each
    value is taken from the group and its rank error is at most
    ``1 / accuracy`` of the group size (0.0001 by default)."""
    qs = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (requests
            .groupBy("service", route_path().alias("path"))
            .agg(F.count(F.lit(1)).alias("requests"), qs.alias("_q"))
            .select("service", "path", "requests",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def error_summary(requests: DataFrame) -> DataFrame:
    """Failed requests per service, status and error text (null is its own
    group), with first and last time seen."""
    return (requests.filter(F.col("status") != 200)
            .groupBy("service", "status", "error")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def slow_requests(requests: DataFrame, min_ms: int = 500) -> DataFrame:
    """Per service and path with requests at or above ``min_ms``: their count,
    share of all the group's requests, worst latency and when it first
    happened (one aggregation pass over all request rows)."""
    slow = F.col("duration_ms") >= F.lit(min_ms)
    worst = F.min(F.when(slow, F.struct((-F.col("duration_ms")).alias("d"), F.col("ts").alias("ts"))))
    return (requests
            .groupBy("service", route_path().alias("path"))
            .agg(F.count(F.lit(1)).alias("_all"), F.count_if(slow).alias("slow_requests"),
                 F.max(F.when(slow, F.col("duration_ms"))).alias("max_ms"), worst.alias("_worst"))
            .filter(F.col("slow_requests") > 0)
            .select("service", "path", "slow_requests",
                    (F.col("slow_requests") / F.col("_all")).cast("double").alias("share_of_requests"),
                    "max_ms", F.col("_worst")["ts"].alias("worst_ts")))


def slow_statements(statements: DataFrame, min_ms: float = 1000, samples: int = 10) -> DataFrame:
    """The ``samples`` slowest statements per application taking at least
    ``min_ms``.  The rank filter plans as a per-partition group limit before
    the shuffle, so at most ``samples`` rows per application move."""
    w = Window.partitionBy("application").orderBy(
        F.desc("duration_ms"), "logged_at", "container", "log_offset")
    return (statements.filter(F.col("duration_ms") >= F.lit(float(min_ms)))
            .withColumn("sample_rank", F.row_number().over(w))
            .filter(F.col("sample_rank") <= samples)
            .select("application", F.col("sample_rank").cast("int").alias("sample_rank"), "duration_ms",
                    "logged_at", "container", "log_offset", "statement"))


def _statement_stats(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("calls"), F.sum("duration_ms").alias("total_ms"),
                       F.avg("duration_ms").alias("mean_ms"), F.min("duration_ms").alias("min_ms"),
                       F.max("duration_ms").alias("max_ms"))


def statement_stats(statements: DataFrame) -> DataFrame:
    """Calls and total, mean, min and max time per normalised SQL text."""
    return _statement_stats(statements.groupBy(normalize_sql().alias("normalized")))


def interval_stats(statements: DataFrame, as_of: str = "2026-03-09 00:00:00", interval: str = "60 minutes",
                   retain_days: int = 30) -> DataFrame:
    """``statement_stats`` per tumbling interval (aligned to the epoch, UTC)
    of the line's own time, within ``retain_days`` before ``as_of``.  The
    retention bounds are literal timestamps, so they filter before the
    aggregation."""
    end = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    start = end - dt.timedelta(days=retain_days)
    rows = statements.filter(
        (F.col("logged_at") >= F.lit(start.isoformat()).cast("timestamp"))
        & (F.col("logged_at") < F.lit(end.isoformat()).cast("timestamp")))
    stats = _statement_stats(rows.groupBy(F.window("logged_at", interval).alias("w"),
                                          normalize_sql().alias("normalized")))
    return stats.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "normalized", "calls", "total_ms", "mean_ms", "min_ms", "max_ms")


def log_check_rates(log: DataFrame) -> DataFrame:
    """``check_rates`` over the raw log lines (each shipped line counted once)."""
    return check_rates(request_rows(log))


def log_latency_thresholds(log: DataFrame, limits: dict[str, int] | None = None,
                           default_limit: int = 8000) -> DataFrame:
    """``latency_thresholds`` over the raw log lines."""
    return latency_thresholds(request_rows(log), limits, default_limit)


def latency_percentile_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``latency_percentiles`` over the raw log lines."""
    return latency_percentiles(request_rows(log), accuracy)


def log_error_summary(log: DataFrame) -> DataFrame:
    """``error_summary`` over the raw log lines."""
    return error_summary(request_rows(log))


def log_slow_requests(log: DataFrame, min_ms: int = 500) -> DataFrame:
    """``slow_requests`` over the raw log lines."""
    return slow_requests(request_rows(log), min_ms)


def log_slow_statements(log: DataFrame, min_ms: float = 1000, samples: int = 10) -> DataFrame:
    """``slow_statements`` over the raw log lines."""
    return slow_statements(statement_rows(log), min_ms, samples)


def log_statement_stats(log: DataFrame) -> DataFrame:
    """``statement_stats`` over the raw log lines."""
    return statement_stats(statement_rows(log))


def log_interval_stats(log: DataFrame, as_of: str = "2026-03-09 00:00:00", interval: str = "60 minutes",
                       retain_days: int = 30) -> DataFrame:
    """``interval_stats`` over the raw log lines."""
    return interval_stats(statement_rows(log), as_of, interval, retain_days)


# Reference SQL (DuckDB dialect).  The request and statement rows as views:
REQUEST_ROWS_CTE = r"""
req AS (
  SELECT container, log_offset, any_value(ts) AS ts, any_value(line) AS line FROM app_log
  WHERE regexp_matches(line, '^(.*?) \| ([A-Z]+) (.*?) \| Status: ([0-9]+) \| ([0-9]+)ms( \| Error: (.*))?$', 's')
  GROUP BY container, log_offset),
r AS (
  SELECT container, log_offset, ts,
         regexp_extract(line, '^(.*?) \| ', 1, 's') AS service,
         regexp_extract(line, '^.*? \| ([A-Z]+) ', 1, 's') AS method,
         regexp_extract(line, '^.*? \| [A-Z]+ (.*?) \| Status: ', 1, 's') AS url,
         CAST(regexp_extract(line, '^.*? \| [A-Z]+ .*? \| Status: ([0-9]+) \| ', 1, 's') AS INTEGER) AS status,
         CAST(regexp_extract(line, '^.*? \| [A-Z]+ .*? \| Status: [0-9]+ \| ([0-9]+)ms', 1, 's') AS BIGINT) AS duration_ms,
         CASE WHEN regexp_matches(line, '^.*? \| [A-Z]+ .*? \| Status: [0-9]+ \| [0-9]+ms \| Error: ', 's')
              THEN regexp_extract(line, '^.*? \| [A-Z]+ .*? \| Status: [0-9]+ \| [0-9]+ms \| Error: (.*)$', 1, 's') END AS error
  FROM req)"""

STATEMENT_ROWS_CTE = r"""
stm AS (
  SELECT container, log_offset, any_value(ts) AS ts, any_value(line) AS line FROM app_log
  WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} UTC \[[0-9]+\] [^@]*@.*? LOG:  duration: [0-9]+(\.[0-9]+)? ms  (statement|execute <unnamed>): ', 's')
  GROUP BY container, log_offset),
s AS (
  SELECT container, log_offset, ts,
         CAST(strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS logged_at,
         CAST(regexp_extract(line, ' UTC \[([0-9]+)\] ', 1) AS INTEGER) AS pid,
         regexp_extract(line, ' UTC \[[0-9]+\] ([^@]*)@', 1) AS application,
         regexp_extract(line, ' UTC \[[0-9]+\] [^@]*@(.*?) LOG:  duration: ', 1, 's') AS database,
         CAST(regexp_extract(line, ' LOG:  duration: ([0-9]+(\.[0-9]+)?) ms  ', 1, 's') AS DOUBLE) AS duration_ms,
         regexp_extract(line, ' LOG:  duration: [0-9]+(\.[0-9]+)? ms  (statement|execute <unnamed>): (.*)$', 3, 's') AS statement
  FROM stm),
n AS (
  SELECT *, regexp_replace(regexp_replace(statement, '''(?:[^'']+|'''')*''', '?', 'g'),
                           '(^|[^\pL\pN_.])[0-9]+(\.[0-9]+)?', '\1?', 'g') AS normalized
  FROM s)"""

PARSE_REQUEST_LINES_SQL = "WITH" + REQUEST_ROWS_CTE + "\nSELECT * FROM r"

PARSE_STATEMENT_LINES_SQL = "WITH" + STATEMENT_ROWS_CTE + """
SELECT container, log_offset, ts, logged_at, pid, application, database, duration_ms, statement FROM s
"""

LOG_CHECK_RATES_SQL = "WITH" + REQUEST_ROWS_CTE + """
SELECT service, split_part(url, '?', 1) AS path, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS passes, count(*) FILTER (WHERE status <> 200) AS failures,
       CAST(count(*) FILTER (WHERE status = 200) AS DOUBLE) / count(*) AS pass_rate
FROM r GROUP BY 1, 2
"""

LOG_LATENCY_THRESHOLDS_SQL = "WITH" + REQUEST_ROWS_CTE + """
SELECT service, count(*) AS requests, quantile_cont(duration_ms, 0.95) AS p95_ms, 8000 AS limit_ms,
       quantile_cont(duration_ms, 0.95) < 8000 AS passed FROM r GROUP BY service
UNION ALL
SELECT 'ALL', count(*), quantile_cont(duration_ms, 0.95), 8000, quantile_cont(duration_ms, 0.95) < 8000 FROM r
"""

LOG_ERROR_SUMMARY_SQL = "WITH" + REQUEST_ROWS_CTE + """
SELECT service, status, error, count(*) AS failures, min(ts) AS first_seen, max(ts) AS last_seen
FROM r WHERE status <> 200 GROUP BY 1, 2, 3
"""

LOG_SLOW_REQUESTS_SQL = "WITH" + REQUEST_ROWS_CTE + """
SELECT service, split_part(url, '?', 1) AS path, count(*) FILTER (WHERE duration_ms >= 500) AS slow_requests,
       CAST(count(*) FILTER (WHERE duration_ms >= 500) AS DOUBLE) / count(*) AS share_of_requests,
       max(duration_ms) FILTER (WHERE duration_ms >= 500) AS max_ms,
       arg_min(ts, struct_pack(d := -duration_ms, t := ts)) FILTER (WHERE duration_ms >= 500) AS worst_ts
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE duration_ms >= 500) > 0
"""

LOG_SLOW_STATEMENTS_SQL = "WITH" + STATEMENT_ROWS_CTE + """
SELECT application, CAST(sample_rank AS INTEGER), duration_ms, logged_at, container, log_offset, statement FROM (
  SELECT *, row_number() OVER (PARTITION BY application
                               ORDER BY duration_ms DESC, logged_at, container, log_offset) AS sample_rank
  FROM s WHERE duration_ms >= 1000) WHERE sample_rank <= 10
"""

LOG_STATEMENT_STATS_SQL = "WITH" + STATEMENT_ROWS_CTE + """
SELECT normalized, count(*) AS calls, sum(duration_ms) AS total_ms, avg(duration_ms) AS mean_ms,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms
FROM n GROUP BY normalized
"""

LOG_INTERVAL_STATS_SQL = "WITH" + STATEMENT_ROWS_CTE + """
SELECT time_bucket(INTERVAL 60 MINUTE, logged_at) AS window_start,
       time_bucket(INTERVAL 60 MINUTE, logged_at) + INTERVAL 60 MINUTE AS window_end,
       normalized, count(*) AS calls, sum(duration_ms) AS total_ms, avg(duration_ms) AS mean_ms,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms
FROM n WHERE logged_at >= TIMESTAMP '2026-02-07 00:00:00' AND logged_at < TIMESTAMP '2026-03-09 00:00:00'
GROUP BY 1, 3
"""


def log_shipping_quality(log: DataFrame) -> DataFrame:
    """Per container: lines stored, distinct lines (by offset), re-shipped
    copies, the offset range, and offsets missing inside it (lines the
    collector never delivered).  Distinct offsets are counted from a
    map-side combined (container, offset) aggregate."""
    per_line = log.groupBy("container", "log_offset").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_line.groupBy("container")
            .agg(F.sum("_copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
                 F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"))
            .select("container", "lines", "distinct_lines",
                    (F.col("lines") - F.col("distinct_lines")).alias("reshipped_copies"),
                    "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_lines"))
                    .alias("missing_offsets")))


LOG_SHIPPING_QUALITY_SQL = """
SELECT container, count(*) AS lines, count(DISTINCT log_offset) AS distinct_lines,
       count(*) - count(DISTINCT log_offset) AS reshipped_copies,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets
FROM app_log GROUP BY container
"""


def service_hourly_load(log: DataFrame) -> DataFrame:
    """``hourly_load`` over the raw log lines."""
    return hourly_load(request_rows(log), statement_rows(log))


def hourly_load(requests: DataFrame, statements: DataFrame) -> DataFrame:
    """Per service and hour: requests, failures and mean request latency from
    the service's request lines, with the statements its database connection
    ran and their total time.  The service is named as the database names its
    application (the service name in lower case); hours are UTC, aligned to
    the epoch.  Each side is aggregated per (service, hour) before the join,
    which keeps every hour seen on either side."""
    requests = (requests
                .groupBy(F.lower("service").alias("service"), F.window("ts", "1 hour").start.alias("hour"))
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.count_if(F.col("status") != 200).alias("failures"),
                     F.avg("duration_ms").alias("mean_request_ms")))
    statements = (statements
                  .groupBy(F.col("application").alias("service"),
                           F.window("logged_at", "1 hour").start.alias("hour"))
                  .agg(F.count(F.lit(1)).alias("statements"), F.sum("duration_ms").alias("statement_ms")))
    return (requests.join(statements, ["service", "hour"], "full")
            .select("service", "hour",
                    F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures"), "mean_request_ms",
                    F.coalesce("statements", F.lit(0)).cast("long").alias("statements"),
                    F.coalesce("statement_ms", F.lit(0.0)).alias("statement_ms")))


SERVICE_HOURLY_LOAD_SQL = "WITH" + REQUEST_ROWS_CTE + "," + STATEMENT_ROWS_CTE + """,
rq AS (SELECT lower(service) AS service, CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour, count(*) AS requests,
              count(*) FILTER (WHERE status <> 200) AS failures, avg(duration_ms) AS mean_request_ms
       FROM r GROUP BY 1, 2),
st AS (SELECT application AS service, date_trunc('hour', logged_at) AS hour, count(*) AS statements,
              sum(duration_ms) AS statement_ms
       FROM s GROUP BY 1, 2)
SELECT coalesce(rq.service, st.service) AS service, coalesce(rq.hour, st.hour) AS hour,
       coalesce(requests, 0) AS requests, coalesce(failures, 0) AS failures, mean_request_ms,
       coalesce(statements, 0) AS statements, coalesce(statement_ms, 0.0) AS statement_ms
FROM rq FULL JOIN st ON rq.service = st.service AND rq.hour = st.hour
"""
