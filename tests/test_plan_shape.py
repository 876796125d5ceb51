"""Physical-plan checks: no Python UDFs, no Cartesian products, filters and
column pruning reach the Parquet scans, limits plan as bounded top-k."""

import pytest

from staffline.plans import admin, hr, integrity, logs, org, payroll, performance, reports
from staffline.sources.tables import app_log, hourly_tables, salaried_tables

SALARIED = [hr.hr_employee_list, hr.hr_salary_above_average, reports.report_department_salary,
            reports.report_top_salaries_by_dept, performance.perf_career_progression,
            performance.perf_top_performers, admin.admin_department_details, admin.admin_transfer_audit,
            admin.admin_employee_history, payroll.payroll_highest_earners, integrity.history_integrity_check]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    return salaried_tables(spark, base), hourly_tables(spark, base), app_log(spark, base)


@pytest.mark.parametrize("plan", SALARIED, ids=[p.__name__ for p in SALARIED])
def test_no_python_and_no_cartesian(tables, plan):
    text = _plan(plan(tables[0]))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_open_row_filter_and_pruning_reach_the_scan(tables):
    df = hr.hr_employee_list(tables[0])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(to_date), EqualTo(to_date,9999-01-01)" in text
    assert "ReadSchema: struct<emp_no:bigint,salary:bigint,to_date:date>" in text


def test_year_filter_is_a_pushed_range(tables):
    text = _plan(payroll.payroll_salary_by_year(tables[0]))
    assert "GreaterThanOrEqual(from_date,1995-01-01)" in text and "LessThan(from_date,1996-01-01)" in text


def test_limits_plan_as_bounded_top_k(tables):
    assert "TakeOrderedAndProject" in _plan(payroll.payroll_highest_earners(tables[0]))
    assert "TakeOrderedAndProject" in _plan(reports.report_list_all(tables[0]))


def test_ranked_samples_use_group_limit(tables):
    assert "WindowGroupLimit" in _plan(logs.log_slow_statements(tables[2]))


def test_hourly_and_logs_have_no_python(tables):
    for df in (org.org_hierarchy(tables[1]), org.org_employee_search(tables[1], name="a"),
               logs.log_statement_stats(tables[2]), logs.latency_percentile_approx(tables[2])):
        text = _plan(df)
        assert "EvalPython" not in text and "CartesianProduct" not in text


@pytest.fixture()
def shuffle_joins(spark):
    """Plan as at scale: no automatic broadcasts, only size-checked hints."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("\n== ")[0]


def test_department_rollup_reuses_employee_partitioning(tables, shuffle_joins):
    lines = _plan(reports.report_department_salary(tables[0])).split("\n")
    exchanges = [line for line in lines if "Exchange hashpartitioning" in line]
    assert any("hashpartitioning(emp_no" in line for line in exchanges)
    assert not any("hashpartitioning(dept_no" in line for line in exchanges)  # departments are broadcast
    member_agg = next(i for i, line in enumerate(lines)
                      if "Aggregate(" in line and "dept_name" in line and "emp_no" in line)
    below = next(line for line in lines[member_agg + 1:] if "Aggregate" not in line and "Sort [" not in line)
    assert "Exchange" not in below  # the per-employee step needs no shuffle of its own
    dept_agg = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(dept_name" in line)
    assert "partial_" in lines[dept_agg + 1]  # only partial per-department results move


def test_no_department_key_shuffle_of_raw_rows(tables, shuffle_joins):
    """Rows may move by department key only after a map-side partial aggregate."""
    for df in (hr.hr_search_by_hire_date(tables[0]), reports.report_department_headcount(tables[0]),
               org.org_employee_analysis(tables[1])):
        lines = _plan(df).split("\n")
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning(dept_no" in line or "Exchange hashpartitioning(department_id" in line:
                child = next(x for x in lines[i + 1:] if x.strip())
                assert "partial_" in child, f"raw rows shuffled on a department key: {line.strip()}"


def test_bucketed_storage_makes_roster_joins_shuffle_free(spark, tables, shuffle_joins, tmp_path):
    import uuid

    import oracle
    from staffline.sources.storage import store_salaried
    prefix = "t" + uuid.uuid4().hex[:8]
    stored = store_salaried(spark, tables[0], str(tmp_path / "stored"), buckets=4, prefix=prefix)
    df = reports.report_department_salary(stored)
    assert "Exchange hashpartitioning(emp_no" not in _plan(df)
    assert oracle.diff(oracle.rows_of_spark(df),
                       oracle.rows_of_spark(reports.report_department_salary(tables[0]))) == ""


def test_broadcast_hint_only_within_the_row_bound(spark, tables, shuffle_joins):
    from staffline.operators.relational import broadcast_if_small
    salaries, employees = tables[0].salaries, tables[0].employees
    beyond = salaries.join(broadcast_if_small(employees, max_rows=10), "emp_no")
    assert "BroadcastExchange" not in _plan(beyond)  # more rows than the bound: shuffle join
    within = salaries.join(broadcast_if_small(employees, max_rows=10_000_000), "emp_no")
    assert "BroadcastExchange" in _plan(within)
    per_dept = broadcast_if_small(tables[0].dept_emp.groupBy("dept_no").count(), materialize=True)
    assert "BroadcastExchange" in _plan(tables[0].dept_emp.join(per_dept, "dept_no"))


def test_bucketed_hourly_storage_gives_the_same_results(spark, tables, tmp_path):
    import uuid

    import oracle
    from staffline.sources.storage import store_hourly
    stored = store_hourly(spark, tables[1], str(tmp_path / "hourly"), buckets=4, prefix="h" + uuid.uuid4().hex[:8])
    for plan in (org.org_hierarchy, org.org_employee_analysis):
        assert oracle.diff(oracle.rows_of_spark(plan(stored)), oracle.rows_of_spark(plan(tables[1]))) == ""


def test_selective_searches_narrow_histories_before_shuffling(tables, shuffle_joins):
    for df in (hr.hr_search_by_hire_date(tables[0]), reports.report_search_by_name(tables[0]),
               performance.perf_search_by_year(tables[0])):
        lines = _plan(df).split("\n")
        semi = [i for i, line in enumerate(lines) if "BroadcastHashJoin" in line and "LeftSemi" in line]
        assert semi, "histories are not narrowed to the selected employees"
        # each narrowing happens below (before) the exchange that feeds the join on emp_no
        assert all(any("Exchange hashpartitioning(emp_no" in x for x in lines[max(0, i - 6):i]) for i in semi)


def _shuffles(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def test_reports_shuffle_each_history_few_times(tables, shuffle_joins):
    assert _shuffles(performance.perf_career_progression(tables[0])) <= 8
    assert _shuffles(admin.admin_department_details(tables[0])) <= 10


def test_one_employee_s_history_is_filtered_in_every_scan(tables, shuffle_joins):
    text = _plan(admin.admin_employee_history(tables[0], emp_no=10001))
    scans = [line for line in text.split("\n") if "FileScan" in line and "emp_no" in line.split("ReadSchema")[-1]]
    assert scans and all("EqualTo(emp_no,10001)" in line for line in scans)
