"""The command-line runner lists jobs and writes a job's result to a new folder."""

import pytest

from staffline.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"report_department_salary", "ingest_log_stream", "load_hr_tables"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, data_dir, tmp_path):
    out = tmp_path / "result"
    assert main(["report_department_salary", f"{data_dir}/sf0.001", "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
    with pytest.raises(Exception):
        main(["report_department_salary", f"{data_dir}/sf0.001", "--output", str(out)])


def test_passes_plan_parameters(spark, data_dir, tmp_path):
    out = tmp_path / "top"
    assert main(["report_top_salaries_by_dept", f"{data_dir}/sf0.001", "--param", "k=1",
                 "--output", str(out)]) == 0
    assert {r["salary_rank_in_dept"] for r in spark.read.parquet(str(out)).collect()} == {1}
