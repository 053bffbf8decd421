"""Every job with a plain-SQL statement agrees with DuckDB over the same tables."""

import os

import pytest

from rosterflow.jobs import columns, companies, employees, loads, models, quality, reports, runs, storage, streams
from tests.oracle import diff, duckdb_over, rows_of_spark, rows_of_sql

CASES = {
    "age_category": (columns.age_category, columns.AGE_CATEGORY_SQL),
    "salary_bracket": (columns.salary_bracket, columns.SALARY_BRACKET_SQL),
    "company_size": (columns.company_size, columns.COMPANY_SIZE_SQL),
    "revenue_category": (columns.revenue_category, columns.REVENUE_CATEGORY_SQL),
    "full_name": (columns.full_name, columns.FULL_NAME_SQL),
    "email_domain": (columns.email_domain, columns.EMAIL_DOMAIN_SQL),
    "industry_clean": (columns.industry_clean, columns.INDUSTRY_CLEAN_SQL),
    "company_age": (columns.company_age, columns.COMPANY_AGE_SQL),
    "industry_from_phrase": (columns.industry_from_phrase, columns.INDUSTRY_FROM_PHRASE_SQL),
    "contact_email": (columns.contact_email, columns.CONTACT_EMAIL_SQL),
    "merge_employees": (employees.merged_employees, employees.MERGE_EMPLOYEES_SQL),
    "merge_employees_with_export": (employees.merge_employees, employees.MERGE_EMPLOYEES_SQL),
    "enrich_persons": (employees.enrich_persons, employees.ENRICH_PERSONS_SQL),
    "enrich_companies": (employees.enrich_companies, employees.ENRICH_COMPANIES_SQL),
    "stored_table_scan": (employees.stored_table_scan, employees.MERGE_EMPLOYEES_SQL),
    "positional_join": (employees.positional_join, employees.POSITIONAL_JOIN_SQL),
    "dense_row_id": (employees.dense_row_id, employees.DENSE_ROW_ID_SQL),
    "preview_rows": (employees.preview_rows, employees.PREVIEW_ROWS_SQL),
    "conform_employee_schema": (employees.conform_employee_schema, employees.MERGE_EMPLOYEES_SQL),
    "load_employees": (employees.load_employees, employees.MERGE_EMPLOYEES_SQL),
    "analyze_employees": (employees.analyze_employees, reports.ANALYZE_EMPLOYEES_SQL),
    "run_employee_etl": (employees.run_employee_etl, reports.ANALYZE_EMPLOYEES_SQL),
    "row_counts": (employees.row_counts, employees.ROW_COUNTS_SQL),
    "daily_employee_load": (employees.daily_employee_load, employees.DAILY_EMPLOYEE_LOAD_SQL),
    "employees_per_batch_date": (employees.employees_per_batch_date, employees.EMPLOYEES_PER_BATCH_DATE_SQL),
    "count_by_salary_bracket": (reports.count_by_salary_bracket, reports.COUNT_BY_SALARY_BRACKET_SQL),
    "count_by_company_size": (reports.count_by_company_size, reports.COUNT_BY_COMPANY_SIZE_SQL),
    "count_by_age_category": (reports.count_by_age_category, reports.COUNT_BY_AGE_CATEGORY_SQL),
    "count_by_revenue_category": (reports.count_by_revenue_category, reports.COUNT_BY_REVENUE_CATEGORY_SQL),
    "count_by_email_domain": (reports.count_by_email_domain, reports.COUNT_BY_EMAIL_DOMAIN_SQL),
    "count_by_industry": (reports.count_by_industry, reports.COUNT_BY_INDUSTRY_SQL),
    "count_by_country": (reports.count_by_country, reports.COUNT_BY_COUNTRY_SQL),
    "employees_per_company_name": (reports.employees_per_company_name, reports.EMPLOYEES_PER_COMPANY_NAME_SQL),
    "salary_bracket_by_company_size": (
        reports.salary_bracket_by_company_size, reports.SALARY_BRACKET_BY_COMPANY_SIZE_SQL),
    "age_category_by_salary_bracket": (
        reports.age_category_by_salary_bracket, reports.AGE_CATEGORY_BY_SALARY_BRACKET_SQL),
    "age_histogram": (reports.age_histogram, reports.AGE_HISTOGRAM_SQL),
    "salary_histogram": (reports.salary_histogram, reports.SALARY_HISTOGRAM_SQL),
    "salary_histogram_by_company_size": (
        reports.salary_histogram_by_company_size, reports.SALARY_HISTOGRAM_BY_COMPANY_SIZE_SQL),
    "salary_summary_by_company_size": (
        reports.salary_summary_by_company_size, reports.SALARY_SUMMARY_BY_COMPANY_SIZE_SQL),
    "duplicate_person_rows": (quality.duplicate_person_rows, quality.DUPLICATE_PERSON_ROWS_SQL),
    "duplicate_company_rows": (quality.duplicate_company_rows, quality.DUPLICATE_COMPANY_ROWS_SQL),
    "distinct_persons": (quality.distinct_persons, quality.DISTINCT_PERSONS_SQL),
    "column_null_counts": (quality.column_null_counts, quality.COLUMN_NULL_COUNTS_SQL),
    "range_violations": (quality.range_violations, quality.RANGE_VIOLATIONS_SQL),
    "persons_without_email_domain": (quality.persons_without_email_domain, quality.PERSONS_WITHOUT_EMAIL_DOMAIN_SQL),
    "late_rows_per_batch": (quality.late_rows_per_batch, quality.LATE_ROWS_PER_BATCH_SQL),
    "run_wall_time": (runs.run_wall_time, runs.RUN_WALL_TIME_SQL),
    "task_duration_stats": (runs.task_duration_stats, runs.TASK_DURATION_STATS_SQL),
    "retried_attempts": (runs.retried_attempts, runs.RETRIED_ATTEMPTS_SQL),
    "runs_needing_rerun": (runs.runs_needing_rerun, runs.RUNS_NEEDING_RERUN_SQL),
    "latest_successful_load_per_day": (runs.latest_successful_load_per_day, runs.LATEST_SUCCESSFUL_LOAD_PER_DAY_SQL),
    "run_row_conservation": (runs.run_row_conservation, runs.RUN_ROW_CONSERVATION_SQL),
    "salary_age_linear_fit": (models.salary_age_linear_fit, models.SALARY_AGE_LINEAR_FIT_SQL),
    "csv_roundtrip_ordered": (storage.csv_roundtrip_ordered, storage.CSV_ROUNDTRIP_ORDERED_SQL),
    "csv_sink_parallel": (storage.csv_sink_parallel, storage.CSV_SINK_PARALLEL_SQL),
    "csv_sink_single_file": (storage.csv_sink_single_file, storage.CSV_SINK_SINGLE_FILE_SQL),
    "stream_enrich_persons": (streams.stream_enrich_persons, employees.ENRICH_PERSONS_SQL),
    "stream_enrich_companies": (streams.stream_enrich_companies, employees.ENRICH_COMPANIES_SQL),
    "stream_salary_bracket_counts": (streams.stream_salary_bracket_counts, streams.STREAM_SALARY_BRACKET_COUNTS_SQL),
    "stream_landing_counts_per_batch": (
        streams.stream_landing_counts_per_batch, streams.STREAM_LANDING_COUNTS_PER_BATCH_SQL),
    "stream_employees_merge": (streams.stream_employees_merge, employees.MERGE_EMPLOYEES_SQL),
    "salary_bracket_share_by_company_size": (
        reports.salary_bracket_share_by_company_size, reports.SALARY_BRACKET_SHARE_BY_COMPANY_SIZE_SQL),
    "rows_landed_after_load": (quality.rows_landed_after_load, quality.ROWS_LANDED_AFTER_LOAD_SQL),
    "company_relanding_intervals": (quality.company_relanding_intervals, quality.COMPANY_RELANDING_INTERVALS_SQL),
    "stream_daily_employee_load": (streams.stream_daily_employee_load, employees.DAILY_EMPLOYEE_LOAD_SQL),
    "employee_report_per_batch_date": (
        reports.employee_report_per_batch_date, reports.EMPLOYEE_REPORT_PER_BATCH_DATE_SQL),
    "backfill_missed_days": (employees.backfill_missed_days, employees.BACKFILL_MISSED_DAYS_SQL),
    "load_valid_employees": (loads.load_valid_employees, loads.LOAD_VALID_EMPLOYEES_SQL),
    "split_employee_table": (loads.split_employee_table, loads.SPLIT_EMPLOYEE_TABLE_SQL),
    "category_shift_per_day": (quality.category_shift_per_day, quality.CATEGORY_SHIFT_PER_DAY_SQL),
    "pay_within_industry": (reports.pay_within_industry, reports.PAY_WITHIN_INDUSTRY_SQL),
    "company_history": (companies.company_history, companies.COMPANY_HISTORY_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_over(os.path.join(data_root, f)) for f in FOLDERS if os.path.isdir(os.path.join(data_root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    df = job(spark, os.path.join(data_root, folder))
    cols = df.columns
    problem = diff(rows_of_spark(df, cols), rows_of_sql(connections[folder], sql, cols))
    assert not problem, problem
