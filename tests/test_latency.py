"""Overlap joins and latency periods, against brute-force versions."""

import datetime as dt
import math
import random
from statistics import fmean, pvariance

import pytest

from helpers import frame
from staffline.operators.overlaps import join_overlapping
from staffline.plans.latency import latency_periods, slow_request_statements


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(5)
    length = lambda: rng.choice([0, 1, rng.randrange(10 ** 6), rng.randrange(10 ** 8), 10 ** rng.randrange(1, 17)])
    row = lambda i: (i, rng.choice("ab"), start := rng.randrange(-10 ** 9, 10 ** 9), start + length())
    left, right = [row(i) for i in range(120)], [row(i) for i in range(150)]
    want = sorted((i, j, max(a, c), min(b, d)) for i, k, a, b in left for j, m, c, d in right if k == m and max(a, c) < min(b, d))
    got = join_overlapping(spark.createDataFrame(left, "i int, k string, start long, end long"),
                           spark.createDataFrame(right, "j int, k string, start long, end long"), ["k"])
    assert sorted(tuple(r) for r in got.select("i", "j", "start", "end").collect()) == want


def test_statements_of_a_slow_request(spark):
    # Log lines made up for the test.
    at = lambda ms: dt.datetime(2026, 3, 2, 12) + dt.timedelta(milliseconds=ms)
    request = lambda n, ms, end: (at(end), "hr-portal-pg-001", n, f"HR-Portal | GET /staff | Status: 200 | {ms}ms")
    statement = lambda n, ms, end, sql, app="hr-portal": (
        at(end + 5_000), "postgres-db-00", n, f"{at(end):%Y-%m-%d %H:%M:%S}.{end % 1000:03d} UTC [7] {app}@hr LOG:  duration: {ms} ms  statement: {sql}")
    log = frame(spark, "app_log", [
        request(1, 1000, 10_000), request(2, 800, 50_000), request(3, 499, 10_000), request(1, 1000, 10_000),
        statement(1, 400, 9_300, "a"), statement(2, 300, 9_400, "b"), statement(3, 300, 9_900, "c"), statement(4, 0, 9_500, "none"),
        statement(5, 100, 9_000, "before"), statement(6, 900, 10_000, "other", "payroll-system")])
    got = {r["log_offset"]: (r["statements"], r["database_ms"], r["main_statement"]) for r in slow_request_statements(log).collect()}
    assert got == {1: (3, 700.0, "c"), 2: (0, 0.0, None)}


def cut(rows: list[tuple[int, int]], penalty: float) -> list[tuple[int, int, float]]:
    """Periods of (hour, milliseconds), each split computed anew."""
    x = lambda part: [math.log1p(ms) for _, ms in part]
    gains = []
    for hour in sorted({h for h, _ in rows})[1:]:
        a, b = [r for r in rows if r[0] < hour], [r for r in rows if r[0] >= hour]
        gains.append((len(a) * len(b) / len(rows) * (fmean(x(a)) - fmean(x(b))) ** 2, -hour, a, b))
    best = max(gains, default=None)
    if best and len({ms for _, ms in rows}) > 1 and best[0] > penalty * pvariance(x(rows)):
        return cut(best[2], penalty) + cut(best[3], penalty)
    return [(min(rows)[0], len(rows), fmean(ms for _, ms in rows))]


def test_periods_equal_brute_force(spark):
    rng = random.Random(3)
    start, rows, lines = dt.datetime(2026, 3, 2), {}, []
    for route, levels in {"/a": (100, 400, 90), "/b": (50,), "/c": (30, 31, 300, 900)}.items():
        for i in range(300):
            hour = rng.randrange(60)
            ms = int(levels[hour * len(levels) // 60] * rng.uniform(0.7, 1.4))
            rows.setdefault(route, []).append((hour, ms))
            lines.append((start + dt.timedelta(hours=hour, seconds=rng.randrange(3600)), "hr", len(lines), f"HR | GET {route}/{i}?x=/1 | Status: 200 | {ms}ms"))
    lines += [(start + dt.timedelta(hours=i), "hr", 10_000 + i, "HR | GET /same | Status: 200 | 77ms") for i in range(20)]
    got = {}
    for r in latency_periods(frame(spark, "app_log", lines)).orderBy("path", "first_hour").collect():
        got.setdefault(r["path"], []).append((int((r["first_hour"] - start).total_seconds() // 3600), r["requests"], pytest.approx(r["mean_ms"])))
    assert got == {**{route: cut(own, 12) for route, own in rows.items()}, "/same": [(0, 20, 77.0)]}
    assert len(got["/a"]) == 3
