"""Why and since when requests are slow: the database statements behind them,
and the periods of steady latency of every route."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.overlaps import join_overlapping
from staffline.plans.logs import REQUEST_ROWS_CTE, STATEMENT_ROWS_CTE, request_rows, route_path, statement_rows
from staffline.sources.sinks import write_snapshot

# Longer durations (30 years) are misprints; cut down, they can't overflow.
LONGEST_MS = 10 ** 12


def _span(end: str) -> tuple[Column, Column]:
    """Start and end in microseconds of something logged at its end with its duration."""
    end = F.unix_micros(end)
    return (end - F.round(F.least("duration_ms", F.lit(LONGEST_MS)) * 1000).cast("long")).alias("start"), end.alias("end")


def slow_request_statements(log: DataFrame, min_ms: int = 500) -> DataFrame:
    """Every request of ``min_ms`` or more to a service on PostgreSQL, with the
    statements that its service ran meanwhile.

    ``database_ms`` is the time within the request during which at least one of
    them ran, and ``main_statement`` the one that ran beside it longest.  A database
    container serves the containers that carry its number; its log names the
    application as the service in lower case.  Requests without statements stay."""
    slow = request_rows(log).filter(F.col("container").contains("-pg-") & (F.col("duration_ms") >= min_ms))
    slow = write_snapshot(log.sparkSession, slow.select("container", "log_offset", "ts", "service", "url", "duration_ms"), "slow-requests")
    waits = slow.select("container", "log_offset", F.regexp_extract("container", "-pg-(..)", 1).alias("database"),
                        F.lower("service").alias("application"), *_span("ts"))
    statements = statement_rows(log).filter(F.col("container").rlike(r"\Apostgres-db-..\z")).select(
        F.substring("container", -2, 2).alias("database"), "application", *_span("logged_at"),
        F.col("log_offset").alias("statement_offset"), "statement")
    shared = join_overlapping(waits, statements, ["database", "application"])
    before = Window.partitionBy("container", "log_offset").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(before)))
    longest = F.max(F.struct((F.col("end") - F.col("start")).alias("time"), "statement_offset", "statement"))
    explained = (shared.withColumn("fresh", fresh).groupBy("container", "log_offset")
                 .agg(F.count("*").alias("statements"), (F.sum("fresh") / 1000).alias("database_ms"), longest["statement"].alias("main_statement")))
    return (slow.join(explained, ["container", "log_offset"], "left").na.fill(0, ["statements", "database_ms"])
            .select("container", "log_offset", "service", "url", "duration_ms", "statements", "database_ms", "main_statement"))


SLOW_REQUEST_STATEMENTS_SQL = "WITH" + REQUEST_ROWS_CTE + "," + STATEMENT_ROWS_CTE + """,
q AS (SELECT container, log_offset, service, url, duration_ms, epoch_us(ts) AS b, b - duration_ms * 1000 AS a
      FROM r WHERE container LIKE '%-pg-%' AND duration_ms >= 500),
m AS (SELECT container AS db, log_offset AS line_no, application, statement, epoch_us(logged_at) AS b,
             b - CAST(round(duration_ms * 1000) AS BIGINT) AS a FROM s),
p AS (SELECT q.container, q.log_offset, line_no, statement, greatest(q.a, m.a) AS a, least(q.b, m.b) AS b
      FROM q JOIN m ON application = lower(service) AND db LIKE 'postgres-db-__' AND contains(container, '-pg-' || right(db, 2))
                       AND q.a < m.b AND m.a < q.b AND m.a < m.b),
f AS (SELECT *, greatest(0, b - greatest(a, max(b) OVER (PARTITION BY container, log_offset ORDER BY a, line_no
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS fresh FROM p),
g AS (SELECT container, log_offset, count(*) AS n, sum(fresh) / 1000 AS ms,
             arg_max(statement, struct_pack(t := b - a, o := line_no)) AS main_statement FROM f GROUP BY ALL)
SELECT container, log_offset, service, url, duration_ms, coalesce(n, 0), CAST(coalesce(ms, 0) AS DOUBLE), main_statement
FROM q LEFT JOIN g USING (container, log_offset)
"""


def steady_periods(hours: pd.DataFrame, penalty: float) -> Iterator[tuple[int, int]]:
    """Cut rows of hourly sums, in order, where the mean of ``x`` shifts most, until no cut is worth the penalty."""
    n, x, squares = (hours[c].to_numpy(float) for c in ("requests", "x", "squares"))
    low, high = hours["low"].to_numpy(), hours["high"].to_numpy()
    open_periods = [(0, len(hours))]
    while open_periods:
        a, b = open_periods.pop()
        # Equal durations have no variance; rounding must not give them one.
        if b - a > 1 and low[a:b].min() < high[a:b].max():
            count, total = n[a:b].cumsum(), x[a:b].cumsum()
            before, after = count[:-1], count[-1] - count[:-1]
            gain = before * after / count[-1] * (total[:-1] / before - (total[-1] - total[:-1]) / after) ** 2
            at = int(np.argmax(gain >= gain.max() * (1 - 1e-12)))
            if gain[at] > penalty * (squares[a:b].sum() / count[-1] - (total[-1] / count[-1]) ** 2):
                open_periods += [(a, a + at + 1), (a + at + 1, b)]
                continue
        yield a, b


def latency_periods(log: DataFrame, penalty: float = 12) -> DataFrame:
    """Periods of steady latency per service and route, cut at full hours where it shifted for good.

    Shifts are sought in the logarithm of the duration, so a few very slow
    requests don't count as one.  A higher penalty gives fewer periods.
    Requests are summed up by the hour first; so a task holds one row for each
    hour of a route, however many requests it had.  Numbers at the end of a path belong to no route."""
    x = F.log1p("duration_ms")
    hours = (request_rows(log)
             .groupBy("service", F.regexp_replace(route_path(), r"/[0-9]+\z", "").alias("path"),
                      F.floor(F.unix_seconds("ts") / 3600).alias("hour"))
             .agg(F.count("*").alias("requests"), F.sum("duration_ms").cast("double").alias("total"), F.sum(x).alias("x"),
                  F.sum(x * x).alias("squares"), F.min("duration_ms").alias("low"), F.max("duration_ms").alias("high")))

    def cut(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values("hour", ignore_index=True)
        found = [route.iloc[a:b] for a, b in steady_periods(route, penalty)]
        return pd.DataFrame([(p["service"].iloc[0], p["path"].iloc[0], p["hour"].iloc[0], p["requests"].sum(),
                              p["total"].sum() / p["requests"].sum()) for p in found],
                            columns=["service", "path", "hour", "requests", "mean_ms"])

    periods = hours.groupBy("service", "path").applyInPandas(cut, "service string, path string, hour long, requests long, mean_ms double")
    return periods.select("service", "path", F.timestamp_seconds(F.col("hour") * 3600).alias("first_hour"), "requests", "mean_ms")
