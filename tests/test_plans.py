"""Physical plans: no Python in the hot path, no single-task step over raw rows,
ranks partitioned by the whole (group, bucket) cell, pruned and pushed-down scans."""

import pytest

from rosterflow.jobs import columns, employees, quality, reports


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def _plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _single_partition_inputs(lines):
    """The operator directly below every SinglePartition exchange."""
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_merge_plan(spark, sf0001, static_plans):
    lines = _plan_lines(employees.merged_employees(spark, sf0001))
    text = "\n".join(lines)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Only the per-bucket count tables (one row per bucket) are gathered in one task.
    below = _single_partition_inputs(lines)
    assert len(below) == 2
    assert all("HashAggregate" in line for line in below)


@pytest.mark.parametrize("name", [
    "count_by_salary_bracket", "count_by_company_size", "count_by_email_domain", "count_by_industry",
])
def test_one_sided_counts_do_not_pair(spark, sf0001, static_plans, name):
    assert "Join" not in "\n".join(_plan_lines(getattr(reports, name)(spark, sf0001)))


def test_daily_report_pairs_once(spark, sf0001, static_plans):
    lines = _plan_lines(reports.employee_report_per_batch_date(spark, sf0001))
    # Each side is read to rank its rows and to count them per cell.
    assert sum("FileScan" in line for line in lines) <= 4


def test_distinct_rows_without_sort_based_aggregates(spark, sf0001, static_plans):
    assert "SortAggregate" not in "\n".join(_plan_lines(quality.distinct_persons(spark, sf0001)))


def test_group_rank_is_partitioned_by_whole_cell(spark, sf0001, static_plans):
    lines = _plan_lines(quality.duplicate_person_rows(spark, sf0001))
    for i, line in enumerate(lines):
        if "row_number()" in line:
            window_input = "\n".join(lines[i + 1:i + 4])
            assert "Exchange hashpartitioning(_ord_cell" in window_input
            break
    else:
        pytest.fail("no row_number window in the plan")


def test_band_job_prunes_columns(spark, sf0001):
    text = "\n".join(_plan_lines(columns.age_category(spark, sf0001)))
    assert "ReadSchema: struct<src_pos:bigint,age:int>" in text


def test_count_uses_partial_aggregation(spark, sf0001):
    text = "\n".join(_plan_lines(reports.count_by_email_domain(spark, sf0001)))
    assert "partial_count" in text


PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")
