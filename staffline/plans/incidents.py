"""Incidents in the container log: outages of service instances and SQL
statements that became slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.plans.logs import (
    REQUEST_ROWS_CTE, STATEMENT_ROWS_CTE, normalize_sql, request_rows, statement_rows,
)

#: Log lines of a container whose requests are put in order by one task.
BLOCK_LINES = 100_000


def service_outages(log: DataFrame, min_failures: int = 3, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Unbroken runs of at least ``min_failures`` failed requests per container,
    with the time of the success that ended them (null if none followed).

    Runs are found in blocks of ``block_lines`` lines; only the first and last
    run of a block can go on in the next, so a busy container sends two rows a
    block to the step that joins them."""
    requests = request_rows(log).select("container", "log_offset", "ts", (F.col("status") != 200).alias("failed"),
                                        F.floor(F.col("log_offset") / block_lines).alias("block"))
    in_block = Window.partitionBy("container", "block").orderBy("log_offset")
    turned = F.coalesce(F.col("failed") != F.lag("failed").over(in_block), F.lit(True))
    runs = (requests.withColumn("turned", turned.cast("int")).withColumn("run", F.sum("turned").over(in_block))
            .groupBy("container", "block", "run")
            .agg(F.first("failed").alias("failed"), F.min("log_offset").alias("first_offset"), F.min_by("ts", "log_offset").alias("started_at"),
                 F.max_by("ts", "log_offset").alias("last_failure_at"), F.count(F.lit(1)).alias("failures")))
    of_block = Window.partitionBy("container", "block").orderBy("run")
    runs = runs.withColumn("recovered_at", F.lead("started_at").over(of_block)).withColumn(
        "edge", (F.col("run") == 1) | F.lead("run").over(of_block).isNull())

    along = Window.partitionBy("container").orderBy("first_offset")
    goes_on = (F.lag("failed").over(along) == F.col("failed")) & (F.lag("block").over(along) != F.col("block"))
    edges = (runs.filter("edge")
             .withColumn("next_at", F.coalesce("recovered_at", F.lead("started_at").over(along)))
             .withColumn("starts", F.when(goes_on, 0).otherwise(1))
             .withColumn("outage", F.sum("starts").over(along)).filter("failed")
             .groupBy("container", "outage")
             .agg(F.min("first_offset").alias("first_offset"), F.min_by("started_at", "first_offset").alias("started_at"),
                  F.max_by("last_failure_at", "first_offset").alias("last_failure_at"),
                  F.max_by("next_at", "first_offset").alias("recovered_at"), F.sum("failures").alias("failures")))
    columns = ["container", "first_offset", "started_at", "last_failure_at", "recovered_at", "failures"]
    return (runs.filter("NOT edge AND failed").select(columns).unionByName(edges.select(columns))
            .filter(F.col("failures") >= min_failures))


SERVICE_OUTAGES_SQL = "WITH" + REQUEST_ROWS_CTE + """,
o AS (SELECT container, log_offset, ts, status <> 200 AS failed,
             count(*) FILTER (WHERE status = 200) OVER (PARTITION BY container ORDER BY log_offset) AS successes FROM r)
SELECT container, min(log_offset) FILTER (WHERE failed) AS first_offset, arg_min(ts, log_offset) FILTER (WHERE failed) AS started_at,
       arg_max(ts, log_offset) FILTER (WHERE failed) AS last_failure_at,
       (SELECT any_value(n.ts) FROM o n WHERE n.container = o.container AND n.successes = o.successes + 1 AND NOT n.failed)
         AS recovered_at,
       count(*) FILTER (WHERE failed) AS failures
FROM o GROUP BY container, successes HAVING count(*) FILTER (WHERE failed) >= 3
"""


def statement_regressions(log: DataFrame, factor: float = 2.0) -> DataFrame:
    """Hours in which a normalised statement took over ``factor`` times its mean
    of the 24 hours before.  Calls are added up per statement and hour first,
    so the look back reads one row per hour."""
    hour = F.floor(F.unix_timestamp("logged_at") / 3600)
    hourly = (statement_rows(log).groupBy(normalize_sql().alias("normalized"), hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("calls"), F.sum(F.col("duration_ms").cast("decimal(18,3)")).alias("ms")))
    day_before = Window.partitionBy("normalized").orderBy("hour").rangeBetween(-24, -1)
    return (hourly.withColumns({"baseline_calls": F.sum("calls").over(day_before), "baseline": F.sum("ms").over(day_before)})
            .filter("baseline_calls > 0")
            .select("normalized", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "calls",
                    (F.col("ms").cast("double") / F.col("calls")).alias("mean_ms"), "baseline_calls",
                    (F.col("baseline").cast("double") / F.col("baseline_calls")).alias("baseline_ms"))
            .filter(F.col("mean_ms") > F.lit(float(factor)) * F.col("baseline_ms")))


STATEMENT_REGRESSIONS_SQL = "WITH" + STATEMENT_ROWS_CTE + """,
h AS (SELECT normalized, date_trunc('hour', logged_at) AS hour_start, count(*) AS calls,
             sum(CAST(duration_ms AS DECIMAL(18,3))) AS ms FROM n GROUP BY 1, 2),
b AS (SELECT h.normalized, h.hour_start, h.calls, CAST(h.ms AS DOUBLE) / h.calls AS mean_ms,
             CAST(sum(p.calls) AS BIGINT) AS baseline_calls, CAST(sum(p.ms) AS DOUBLE) / sum(p.calls) AS baseline_ms
      FROM h JOIN h p ON p.normalized = h.normalized AND p.hour_start < h.hour_start
        AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
      GROUP BY h.normalized, h.hour_start, h.calls, h.ms)
SELECT * FROM b WHERE mean_ms > 2 * baseline_ms
"""


#: Microseconds that one task puts in order per application, and in an hour.
SLICE, HOUR = 1_000_000, 3_600_000_000


def connection_pool_pressure(log: DataFrame, pool: int = 10) -> DataFrame:
    """Per application and hour: the most statements running at once, their
    running time, and how long at least ``pool`` of them ran.

    Starts and ends are first added up per microsecond.  Each second is then
    put in order by itself, from the number of statements that were running
    when it began, so a busy application is spread over many tasks."""
    ends = F.unix_micros("logged_at")
    lasted = F.round(F.col("duration_ms") * 1000).cast("long")
    edges = F.explode(F.array(F.struct((ends - lasted).alias("at"), F.lit(1).alias("more")), F.struct(ends.alias("at"), F.lit(-1).alias("more"))))
    changes = (statement_rows(log).filter(lasted > 0).select("application", edges.alias("edge"))
               .groupBy("application", "edge.at").agg(F.sum("edge.more").alias("more"))
               .withColumn("slice", F.floor(F.col("at") / SLICE)))
    along = Window.partitionBy("application").orderBy("slice")
    slices = (changes.groupBy("application", "slice").agg(F.sum("more").alias("net"), F.min("at").alias("first_at"))
              .select("application", "slice", (F.sum("net").over(along) - F.col("net")).alias("carried"),
                      F.lead("first_at").over(along).alias("next_slice_at")))
    in_slice = Window.partitionBy("application", "slice").orderBy("at")
    levels = (changes.join(slices, ["application", "slice"])
              .select("application", "at", (F.col("carried") + F.sum("more").over(in_slice)).alias("running"),
                      F.coalesce(F.lead("at").over(in_slice), "next_slice_at").alias("until")).filter("running > 0"))
    part = F.least("until", (F.col("hour") + 1) * HOUR) - F.greatest("at", F.col("hour") * HOUR)
    return (levels.select("*", F.explode(F.sequence(F.floor(F.col("at") / HOUR), F.floor((F.col("until") - 1) / HOUR))).alias("hour"))
            .groupBy("application", "hour")
            .agg(F.max("running").alias("peak_running"), F.sum(F.col("running") * part).alias("ran"),
                 F.sum(F.when(F.col("running") >= pool, part).otherwise(0)).alias("full"))
            .select("application", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "peak_running",
                    (F.col("ran") / 1000).alias("running_ms"), (F.col("full") / 1000).alias("full_ms")))


CONNECTION_POOL_PRESSURE_SQL = "WITH" + STATEMENT_ROWS_CTE + """,
i AS (SELECT application, epoch_us(logged_at) - CAST(round(duration_ms * 1000) AS BIGINT) AS a, epoch_us(logged_at) AS b
      FROM s WHERE duration_ms > 0),
h AS (SELECT application, a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS hour FROM i),
c AS (SELECT application, hour, greatest(a, hour * 3600000000) AS a, least(b, (hour + 1) * 3600000000) AS b FROM h),
e AS (SELECT application, hour, moment, sum(change) AS change
      FROM (SELECT application, hour, a AS moment, 1 AS change FROM c UNION ALL SELECT application, hour, b, -1 FROM c) GROUP BY ALL),
l AS (SELECT application, hour, sum(change) OVER w AS running, lead(moment) OVER w - moment AS lasted
      FROM e WINDOW w AS (PARTITION BY application, hour ORDER BY moment))
SELECT application, make_timestamp(hour * 3600000000) AS hour_start, max(running) AS peak_running,
       sum(running * lasted) / 1000 AS running_ms, coalesce(sum(lasted) FILTER (WHERE running >= 10), 0) / 1000 AS full_ms
FROM l GROUP BY application, hour
"""
