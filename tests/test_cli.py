"""The command line runs a job by name and writes its result."""

import os

from rosterflow.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("run_employee_etl", "merge_employees", "count_by_salary_bracket", "stream_employees_merge"):
        assert name in jobs
    assert all(not name.startswith("_") for name in jobs)


def test_job_output_written(spark, sf0001, scratch):
    out = os.path.join(scratch, "brackets")
    main(["count_by_salary_bracket", sf0001, "--output", out])
    rows = {r["salary_bracket"]: r["employee_count"] for r in spark.read.parquet(out).collect()}
    assert set(rows) <= {"Entry", "Mid", "Senior"} and sum(rows.values()) > 0
