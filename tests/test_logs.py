"""Log line parsing, SQL normalisation, approximate percentiles and the
streaming jobs (copies across micro-batches, late lines, restart)."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import oracle
from staffline.plans import logs
from staffline.sources.schemas import SCHEMAS
from staffline.sources.tables import app_log

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)

# Made-up log lines for the test (request, database and other kinds).
LINES = [
    ("svc-1", 1, "HR-Portal | GET /hr/employees/search?first_name=Geo | Status: 200 | 41ms"),
    ("svc-1", 2, "HR-Portal | PUT /hr/x | Status: 503 | 99ms | Error: row lock not granted | retry the change"),
    ("svc-1", 3, "HR-Portal service listening on port 3000"),
    ("svc-1", 4, ""),
    ("svc-1", 5, '{"level":"info","route":"/x","ms":3}'),
    ("svc-1", 6, "hr | get /x | Status: 200 | 5ms"),
    ("svc-1", 7, "HR-Portal | GET /a b | Status: 200 | 7ms trailing"),
    ("db-1", 1, "2026-03-02 11:59:59.125 UTC [42] hr-portal@workforce LOG:  duration: 12.500 ms  statement: "
                "SELECT a FROM t WHERE id IN (1, 22) AND name = 'O''Hara' AND t1.x = -5 AND v = 1.25"),
    ("db-1", 2, "2026-03-02 12:00:01.000 UTC [43] payroll-system@workforce LOG:  duration: 3 ms  "
                "execute <unnamed>: UPDATE s SET to_date = CURRENT_DATE WHERE dept_no = 'd005'"),
    ("db-1", 3, "2026-03-02 12:00:02.000 UTC [44] hr-portal@workforce ERROR:  statement stopped"),
    ("db-1", 4, "2026-03-02 12:00:03.000 UTC [45] hr-portal@workforce LOG:  connection authorized: user=a"),
]


@pytest.fixture(scope="module")
def made_up_log(spark):
    rows = [(T0 + dt.timedelta(seconds=i), c, o, line) for i, (c, o, line) in enumerate(LINES)]
    rows.append((T0, "svc-1", 1, LINES[0][2]))  # a re-shipped copy
    return spark.createDataFrame(rows, SCHEMAS["app_log"])


def test_request_lines(made_up_log):
    got = {r["log_offset"]: r for r in logs.parse_request_lines(made_up_log).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1]["service"], got[1]["method"], got[1]["url"], got[1]["status"], got[1]["duration_ms"],
            got[1]["error"]) == ("HR-Portal", "GET", "/hr/employees/search?first_name=Geo", 200, 41, None)
    assert got[2]["error"] == "row lock not granted | retry the change"


def test_statement_lines_and_normalisation(made_up_log):
    got = {r["log_offset"]: r for r in logs.parse_statement_lines(made_up_log).collect()}
    assert sorted(got) == [1, 2]
    first = got[1]
    assert first["logged_at"] == dt.datetime(2026, 3, 2, 11, 59, 59, 125000)
    assert (first["pid"], first["application"], first["database"], first["duration_ms"]) == \
        (42, "hr-portal", "workforce", 12.5)
    stats = {r["normalized"] for r in logs.log_statement_stats(made_up_log).collect()}
    assert stats == {"SELECT a FROM t WHERE id IN (?, ?) AND name = ? AND t1.x = -? AND v = ?",
                     "UPDATE s SET to_date = CURRENT_DATE WHERE dept_no = ?"}


def test_check_rates_and_errors(made_up_log):
    rates = {r["path"]: r for r in logs.log_check_rates(made_up_log).collect()}
    assert rates["/hr/employees/search"]["requests"] == 1 and rates["/hr/x"]["failures"] == 1
    errors = logs.log_error_summary(made_up_log).collect()
    assert [(r["status"], r["failures"]) for r in errors] == [(503, 1)]


def test_latency_thresholds_overall_row_and_limits(made_up_log):
    got = {r["service"]: r for r in logs.log_latency_thresholds(made_up_log, limits={"HR-Portal": 60}).collect()}
    assert got["ALL"]["requests"] == 2
    assert got["HR-Portal"]["p95_ms"] == pytest.approx(41 + 0.95 * (99 - 41))
    assert got["HR-Portal"]["limit_ms"] == 60 and got["HR-Portal"]["passed"] is False


def test_approximate_percentiles_meet_the_rank_bound(spark, data_dir):
    log = app_log(spark, f"{data_dir}/sf0.01")
    approx = {(r["service"], r["path"]): r for r in logs.latency_percentile_approx(log).collect()}
    values = {}
    for r in logs.parse_request_lines(log).select("service", logs.route_path().alias("path"),
                                                  "duration_ms").collect():
        values.setdefault((r["service"], r["path"]), []).append(r["duration_ms"])
    assert set(approx) == set(values)
    for key, vals in values.items():
        n = len(vals)
        assert approx[key]["requests"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = approx[key][col]
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def _split_log(source: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(source)
    n, names = table.num_rows, []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), name)
        os.utime(name, (1000 + i, 1000 + i))
        names.append(name)
    return names


def test_names_in_duration_lines_may_hold_blanks(spark):
    # made-up line
    line = "2026-03-02 10:00:00.000 UTC [7] payroll service@hr archive LOG:  duration: 1.5 ms  statement: SELECT 'a@b LOG:  duration: 2 ms  '"
    row, = logs.parse_statement_lines(spark.createDataFrame([(T0, "c", 1, line)], SCHEMAS["app_log"])).collect()
    assert (row["application"], row["database"], row["duration_ms"]) == ("payroll service", "hr archive", 1.5)


def test_lines_that_only_resemble_measurements_are_skipped(spark):
    # made-up lines: a separator too many, a status that is no number, an ERROR line that quotes a LOG line
    lines = ["HR | cache | GET /a | Status: 200 | 5ms", "HR | GET /a | Status: pending | Status: 200 | 5ms",
             "2026-03-02 10:00:00.000 UTC [7] hr@wf ERROR:  x LOG:  duration: 1 ms  statement: SELECT 1",
             "2026-03-02 10:00:00.000 UTC [7] LOG:  received a@b LOG:  duration: 1 ms  statement: SELECT 1"]
    log = spark.createDataFrame([(T0, "c", i, x) for i, x in enumerate(lines)], SCHEMAS["app_log"])
    assert logs.parse_request_lines(log).count() == logs.parse_statement_lines(log).count() == 0


def test_very_long_quoted_text_is_normalised(spark):
    text = "''" * 500_000
    row = spark.createDataFrame([(f"SELECT '{text}', 5",)], "statement string").select(logs.normalize_sql().alias("n")).first()
    assert row["n"] == "SELECT ?, ?"


def test_outages_do_not_depend_on_the_block_size(spark, data_dir):
    from staffline.plans.incidents import service_outages
    log = spark.createDataFrame(  # made up: status per request of one container, an odd line between
        [(dt.datetime(2026, 3, 2, 0, 0, i), "a", i, f"S | GET /x | Status: {status} | 1ms" if status else "other")
         for i, status in enumerate([500, 500, 0, 500, 200, 500, 200, 500, 500, 500, 500])],
        "ts timestamp, container string, log_offset long, line string")
    want = {(0, 3, 4), (7, 4, None)}
    for lines in (1, 2, 3, 100):
        found = service_outages(log, block_lines=lines).collect()
        assert {(r["first_offset"], r["failures"], r["recovered_at"] and r["recovered_at"].second) for r in found} == want
