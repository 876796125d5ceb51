"""Entry points: each takes a SparkSession and the folder holding the input
tables, loads what it reads with the declared schemas, runs one plan (with
its default parameters unless keyword arguments override them) and returns
the result DataFrame.

Jobs whose plan changes a table write the whole new table to a fresh folder
under the shared work folder (never over their input), log the rows closed
and opened, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staffline.functions import OPEN_END
from staffline.operators.history import row_counts
from staffline.plans import (
    admin, change_control, changes, hr, incidents, integrity, latency, logs, org, pay_periods, payroll, performance,
    repair, reports, same_person, staff, timeline, workforce,
)
from staffline.session import new_location
from staffline.sources import loaders
from staffline.sources.sinks import sink_append, sink_json, sink_snapshot, write_snapshot
from staffline.sources.tables import app_log, hourly_tables, salaried_tables, table_path
from staffline.streaming import logs as streams


def _salaried(plan):
    def job(spark: SparkSession, path: str, **params) -> DataFrame:
        return plan(salaried_tables(spark, path), **params)
    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


def _hourly(plan):
    def job(spark: SparkSession, path: str, **params) -> DataFrame:
        return plan(hourly_tables(spark, path), **params)
    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


def save_change(spark: SparkSession, before: DataFrame, after: DataFrame, name: str,
                end: str = "to_date", open_end=OPEN_END, opened_means: str = "rows") -> DataFrame:
    """Write a changed table to a new folder, print the rows closed and opened, and
    return the written table.  The new version is counted while it is written."""
    seen = Observation(name)
    written = write_snapshot(spark, after.observe(seen, *row_counts(end, open_end)), name)
    old, new = before.agg(*row_counts(end, open_end)).first(), seen.get
    print(f"{name}: closed {new['closed'] - old['closed']} rows, opened {new['rows'] - old['rows']} {opened_means}")
    return written


# HR portal
hr_search_by_hire_date = _salaried(hr.hr_search_by_hire_date)
hr_search_name_or_dept = _salaried(hr.hr_search_name_or_dept)
hr_employees_by_department = _salaried(hr.hr_employees_by_department)
hr_employees_sorted = _salaried(hr.hr_employees_sorted)
hr_salary_distribution = _salaried(hr.hr_salary_distribution)
hr_salary_above_average = _salaried(hr.hr_salary_above_average)
hr_employee_performance = _salaried(hr.hr_employee_performance)


def hr_employee_list(spark: SparkSession, path: str) -> DataFrame:
    """The current roster, written as a snapshot table and read back."""
    return write_snapshot(spark, hr.hr_employee_list(salaried_tables(spark, path)), "roster")


# payroll
payroll_salary_by_employee = _salaried(payroll.payroll_salary_by_employee)
payroll_salary_by_range = _salaried(payroll.payroll_salary_by_range)
payroll_list_by_salary = _salaried(payroll.payroll_list_by_salary)
payroll_highest_earners = _salaried(payroll.payroll_highest_earners)
payroll_salary_by_year = _salaried(payroll.payroll_salary_by_year)
payroll_department_avg_salary = _salaried(payroll.payroll_department_avg_salary)
payroll_search_by_salary = _salaried(payroll.payroll_search_by_salary)
payroll_batch_lookup = _salaried(payroll.payroll_batch_lookup)

# reporting dashboard
report_list_all = _salaried(reports.report_list_all)
report_department_salary = _salaried(reports.report_department_salary)
report_hires_by_month = _salaried(reports.report_hires_by_month)
report_department_headcount = _salaried(reports.report_department_headcount)
report_salary_by_title = _salaried(reports.report_salary_by_title)
report_long_tenure = _salaried(reports.report_long_tenure)
report_top_salaries_by_dept = _salaried(reports.report_top_salaries_by_dept)
report_hired_between = _salaried(reports.report_hired_between)
report_search_by_salary_range = _salaried(reports.report_search_by_salary_range)
report_search_by_name = _salaried(reports.report_search_by_name)

# performance review
perf_employee_indicators = _salaried(performance.perf_employee_indicators)
perf_career_progression = _salaried(performance.perf_career_progression)
perf_department_metrics = _salaried(performance.perf_department_metrics)
perf_employee_reviews = _salaried(performance.perf_employee_reviews)
perf_department_comparison = _salaried(performance.perf_department_comparison)
perf_top_performers = _salaried(performance.perf_top_performers)
perf_annual_summary = _salaried(performance.perf_annual_summary)
perf_search_by_name_and_year = _salaried(performance.perf_search_by_name_and_year)
perf_search_by_year = _salaried(performance.perf_search_by_year)

# administration
admin_employee_search = _salaried(admin.admin_employee_search)
admin_department_details = _salaried(admin.admin_department_details)
admin_employee_history = _salaried(admin.admin_employee_history)
admin_employee_history_arrays = _salaried(admin.admin_employee_history_arrays)
admin_salary_audit = _salaried(admin.admin_salary_audit)
admin_transfer_audit = _salaried(admin.admin_transfer_audit)


def admin_data_export(spark: SparkSession, path: str, page_size: int = 1000,
                      pages: int | None = None) -> DataFrame:
    """Export the roster as JSON files of at most ``page_size`` rows each into a
    new folder; returns the exported rows as read back from the files."""
    rows = admin.admin_data_export(salaried_tables(spark, path), page_size, pages)
    folder = sink_json(rows, new_location(spark, "roster-export"), rows_per_file=page_size)
    return spark.read.schema(rows.schema).option("dateFormat", "yyyy-MM-dd").json(folder).orderBy(
        "emp_no", "dept_name", "title", "salary")


# hourly model
org_employee_search = _hourly(org.org_employee_search)
org_department_costs = _hourly(org.org_department_costs)
org_employee_analysis = _hourly(org.org_employee_analysis)
org_department_metrics = _hourly(org.org_department_metrics)
org_hierarchy = _hourly(org.org_hierarchy)


# history-preserving changes
def transfer_employees(spark: SparkSession, path: str, **params) -> DataFrame:
    """Move up to 100 current d005 members to d001; writes the new dept_emp table."""
    t = salaried_tables(spark, path)
    return save_change(spark, t.dept_emp, changes.transfer_employees(t, **params), "dept_emp")


def update_salary(spark: SparkSession, path: str, **params) -> DataFrame:
    """Raise one repeatably picked employee; writes the new salaries table."""
    t = salaried_tables(spark, path)
    return save_change(spark, t.salaries, changes.update_salary(t, **params), "salaries")


def adjust_department_salaries(spark: SparkSession, path: str, **params) -> DataFrame:
    """Raise everyone ever in d005 by 10%; writes the new salaries table."""
    t = salaried_tables(spark, path)
    return save_change(spark, t.salaries, changes.adjust_department_salaries(t, **params), "salaries")


def promote_titles(spark: SparkSession, path: str, **params) -> DataFrame:
    """Promote d005 Engineers to Senior Engineer; writes the new titles table."""
    t = salaried_tables(spark, path)
    return save_change(spark, t.titles, changes.promote_titles(t, **params), "titles")


def append_name_suffix(spark: SparkSession, path: str, **params) -> DataFrame:
    """Suffix the last names of the 100 lowest-numbered employees; writes the new table."""
    t = salaried_tables(spark, path)
    return write_snapshot(spark, changes.append_name_suffix(t, **params), "employees")


def update_from_join(spark: SparkSession, path: str, **params) -> DataFrame:
    """Close the open salaries of everyone ever in d005; writes the new salaries table."""
    t = salaried_tables(spark, path)
    return save_change(spark, t.salaries, changes.update_from_join(t, **params), "salaries")


def bulk_department_transfer(spark: SparkSession, path: str, src: int = 7, dst: int = 1, **params) -> DataFrame:
    """Move department 7 (the largest) into department 1 unless told otherwise;
    writes the new department_history table (opened rows = people moved)."""
    h = hourly_tables(spark, path)
    after = changes.bulk_department_transfer(h, src, dst, **params)
    return save_change(spark, h.department_history, after, "department_history",
                       end="end_date", open_end=None, opened_means="rows (people moved)")


def bulk_rate_adjustment(spark: SparkSession, path: str, department_id: int = 7,
                         percent: str = "5", **params) -> DataFrame:
    """A +5% rate adjustment for department 7 unless told otherwise; writes the
    new pay_history table."""
    h = hourly_tables(spark, path)
    rates = changes.adjusted_rates(h, department_id, percent, **params)
    path = sink_snapshot(h.pay_history, new_location(spark, "pay_history"))
    seen = Observation("pay_history")
    sink_append(rates.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    print(f"pay_history: appended {seen.get['rows']} rows")
    return spark.read.schema(h.pay_history.schema).parquet(path)


# container log, batch
def _logged(plan):
    def job(spark: SparkSession, path: str, **params) -> DataFrame:
        return plan(app_log(spark, path), **params)
    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


parse_request_lines = _logged(logs.parse_request_lines)
parse_statement_lines = _logged(logs.parse_statement_lines)
log_check_rates = _logged(logs.log_check_rates)
log_latency_thresholds = _logged(logs.log_latency_thresholds)
latency_percentile_approx = _logged(logs.latency_percentile_approx)
log_error_summary = _logged(logs.log_error_summary)
log_slow_requests = _logged(logs.log_slow_requests)
log_slow_statements = _logged(logs.log_slow_statements)
log_statement_stats = _logged(logs.log_statement_stats)
log_interval_stats = _logged(logs.log_interval_stats)
log_shipping_quality = _logged(logs.log_shipping_quality)
service_hourly_load = _logged(logs.service_hourly_load)
service_outages = _logged(incidents.service_outages)
statement_regressions = _logged(incidents.statement_regressions)
connection_pool_pressure = _logged(incidents.connection_pool_pressure)
slow_request_statements = _logged(latency.slow_request_statements)
latency_periods = _logged(latency.latency_periods)


# container log, streaming (each call runs the stream to the end of the
# available input with a fresh checkpoint; pass a folder to resume one)
def ingest_log_stream(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Ingest the log stream into request, statement and quarantine tables and
    return the ingested measurements."""
    store = streams.BatchStore(spark, root or new_location(spark, "log-ingest"))
    streams.run_to_end(streams.start_ingest(streams.read_log_stream(spark, path, "app_log.parquet"), store))
    return streams.ingested_measurements(store)


def _windowed(spark, path, windows, name, root):
    store = streams.BatchStore(spark, root or new_location(spark, name))
    streams.run_to_end(streams.start_windowed(streams.read_log_stream(spark, path, "app_log.parquet"), store, windows))
    return streams.current_windows(store, windows)


def stream_interval_stats(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Per-interval statement statistics kept current from the log stream."""
    return _windowed(spark, path, streams.STATEMENT_WINDOWS, "interval-stats", root)


def stream_request_checks(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Per-minute request checks per service kept current from the log stream."""
    return _windowed(spark, path, streams.REQUEST_WINDOWS, "request-checks", root)


# integrity audit and validating loads
history_integrity_check = _salaried(integrity.history_integrity_check)


def load_hr_tables(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Validate and load the salaried extracts into a new version under
    ``out_root`` (a fresh folder by default); returns the per-table counts."""
    return loaders.load_hr_tables(spark, path, out_root or new_location(spark, "hr-load"))


def load_hourly_tables(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Validate and load the hourly extracts; returns the per-table counts."""
    return loaders.load_hourly_tables(spark, path, out_root or new_location(spark, "hourly-load"))


# timelines
roster_as_of = _salaried(timeline.roster_as_of)
department_turnover = _salaried(timeline.department_turnover)
salary_change_log = _salaried(timeline.salary_change_log)
hourly_integrity_check = _hourly(integrity.hourly_integrity_check)
rate_change_log = _hourly(timeline.rate_change_log)

# workforce overviews
pay_equity_by_title = _salaried(workforce.pay_equity_by_title)
adjusted_pay_gap = _salaried(workforce.adjusted_pay_gap)
manager_span = _salaried(workforce.manager_span)


def combined_workforce(spark: SparkSession, path: str, **params) -> DataFrame:
    """All staff of both employee models in one layout."""
    return workforce.combined_workforce(salaried_tables(spark, path), hourly_tables(spark, path), **params)


# personnel work
payroll_audit_sample = _salaried(staff.payroll_audit_sample)
retention_by_hire_year = _salaried(staff.retention_by_hire_year)


def double_registered_staff(spark: SparkSession, path: str) -> DataFrame:
    """Hourly staff who may also be on the salaried payroll, with the likeliest match."""
    return same_person.double_registered_staff(salaried_tables(spark, path), hourly_tables(spark, path))


def salary_change_control(spark: SparkSession, path: str, **params) -> DataFrame:
    """Salary changes of the logged days, and whether a request explains them."""
    return change_control.salary_change_control(salaried_tables(spark, path), app_log(spark, path), **params)


def repair_histories(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Write overlap-free versions of the three salaried-model histories below
    ``out_root`` (a fresh folder by default), with the rows that were dropped and
    why as ``dropped_rows``; returns what became of every row."""
    t, out_root = salaried_tables(spark, path), out_root or new_location(spark, "repaired")
    outcomes = write_snapshot(spark, repair.repair_histories(t), "history-repair")
    for name in repair.HISTORIES:
        sink_snapshot(repair.repaired_table(outcomes, getattr(t, name), name), table_path(out_root, name))
    dropped = outcomes.filter(F.col("new_from").isNull()).drop("new_from", "new_to").withColumnRenamed("outcome", "reason")
    sink_snapshot(dropped, table_path(out_root, "dropped_rows"))
    print(f"repair_histories: repaired tables in {out_root}")
    return outcomes


def staff_directory(spark: SparkSession, path: str, page_size: int = 20) -> DataFrame:
    """The alphabetical directory of all staff with the page that everybody stands on."""
    directory = staff.staff_directory(salaried_tables(spark, path), hourly_tables(spark, path))
    return directory.rows().withColumn("page", F.ceil(F.col("position") / page_size)).select(
        "source", "person_id", "last_name", "first_name", "position", "page")


# periods
employment_timeline = _salaried(pay_periods.employment_timeline)
labour_cost_by_month = _salaried(pay_periods.labour_cost_by_month)


def payroll_run(spark: SparkSession, path: str, month: str = "2026-03", ledger: str | None = None) -> DataFrame:
    """Append a month's payslips to the ledger (a new one by default) and return
    all payslips that it holds for the month.

    Whoever already has a payslip for the month keeps it, so a run can be
    repeated, also after it was cut short.  Run one month at a time."""
    ledger = ledger or new_location(spark, "payslip-ledger")
    due = pay_periods.payslips(salaried_tables(spark, path), month)
    sink_append(due.limit(0), ledger, ["pay_month"])
    held = spark.read.schema(due.schema).parquet(ledger).filter(F.col("pay_month") == F.to_date(F.lit(f"{month}-01")))
    sink_append(due.join(held, "emp_no", "left_anti"), ledger, ["pay_month"])
    held = spark.read.schema(due.schema).parquet(ledger).filter(F.col("pay_month") == F.to_date(F.lit(f"{month}-01")))
    return held.select(due.columns)
