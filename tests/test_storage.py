"""CSV round trips, single-file export and the stored table's full refresh."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.plans.employees import conform
from rosterflow.jobs.employees import enrich_companies
from rosterflow.sources.tables import read_table, read_table_in_ranges, replace_partitions, replace_table

# Made-up rows with awkward text: quotes, commas, padding, NULL-like words, newlines.
TRICKY = [
    (1, 'x, "y" z', " pad ", "NA", "0123456789"),
    (2, None, "", "null", "N/A"),
    (3, "line1\nline2", "None", "straße", "  "),
    (4, "\\", "'quoted'", "a;b", "tab\there"),
    (5, "", None, None, "0"),
]
SCHEMA = "k long, a string, b string, c string, d string"


def _employees(spark, n, salary=1000):
    rows = [(i, f"f{i}", "l", "f l", "e@x", "x", 30, "Young", salary, "Entry", "c", "k", "co", "info@co", "IND", "Small", 5, "Low") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, schemas.EMPLOYEES)


def test_replace_table_twice_keeps_one_copy(spark, scratch):
    table = "testing_ns.employees_twice"
    assert replace_table(_employees(spark, 5), table, scratch) == 5
    assert replace_table(_employees(spark, 3), table, scratch) == 3
    assert sorted(r["employee_id"] for r in read_table(spark, table).collect()) == [1, 2, 3]


def test_failed_load_keeps_previous_table(spark, scratch):
    table = "testing_ns.employees_failed"
    replace_table(_employees(spark, 3), table, scratch)
    wide = _employees(spark, 4).withColumn("salary", F.col("salary").cast("bigint") + F.lit(2147483647))
    with pytest.raises(Exception):
        replace_table(conform(wide), table, scratch)
    assert read_table(spark, table).count() == 3
    versions = os.listdir(os.path.join(scratch, table))
    assert len(versions) == 1


def test_conform_rejects_values_that_do_not_fit(spark):
    wide = _employees(spark, 2).withColumn("salary", F.lit(2147483648).cast("bigint"))
    with pytest.raises(Exception):
        conform(wide).collect()
    text = _employees(spark, 2).withColumn("age", F.lit("forty"))
    with pytest.raises(Exception):
        conform(text).collect()
    ok = _employees(spark, 2).withColumn("age", F.lit(None).cast("bigint"))
    assert [r["age"] for r in conform(ok).collect()] == [None, None]


def test_replace_partitions_only_touches_given_days(spark, scratch):
    table = "testing_ns.daily"
    location = os.path.join(scratch, "daily")
    base = _employees(spark, 4).withColumn("batch_date", F.when(F.col("employee_id") <= 2, F.lit("2025-10-01")).otherwise(F.lit("2025-10-02")).cast("date"))
    replace_partitions(base, table, "batch_date", location)
    again = _employees(spark, 1).withColumn("batch_date", F.lit("2025-10-02").cast("date"))
    replace_partitions(again, table, "batch_date", location)
    replace_partitions(again, table, "batch_date", location)
    got = sorted((str(r["batch_date"]), r["employee_id"]) for r in read_table(spark, table).collect())
    assert got == [("2025-10-01", 1), ("2025-10-01", 2), ("2025-10-02", 1)]


def test_reader_of_previous_version_is_unaffected(spark, scratch):
    table = "testing_ns.employees_readers"
    replace_table(_employees(spark, 4), table, scratch)
    before = read_table(spark, table)
    replace_table(_employees(spark, 2), table, scratch)
    assert before.count() == 4
    assert read_table(spark, table).count() == 2


@pytest.mark.parametrize("ranges", [1, 3, 7, 40])
def test_range_reads_return_every_row_once(spark, scratch, ranges):
    table = f"testing_ns.employees_ranges_{ranges}"
    rows = _employees(spark, 25).withColumn(
        "employee_id", F.when(F.col("employee_id") % 6 == 0, F.lit(None)).otherwise(F.col("employee_id") * 3).cast("int")
    )
    replace_table(rows, table, scratch, sort_within="employee_id")
    got = sorted((r["employee_id"] is None, r["employee_id"] or 0, r["firstname"]) for r in read_table_in_ranges(spark, table, "employee_id", ranges).collect())
    want = sorted((r["employee_id"] is None, r["employee_id"] or 0, r["firstname"]) for r in rows.collect())
    assert got == want


def test_load_with_a_changed_column(spark, scratch):
    table = "workforce.changing_columns"
    replace_table(spark.createDataFrame([(1, "x")], "employee_id int, a string"), table, scratch)
    replace_table(spark.createDataFrame([(1, "y")], "employee_id int, b string"), table, scratch)
    assert [tuple(r) for r in read_table(spark, table).select("employee_id", "b").collect()] == [(1, "y")]


def test_failed_switch_of_columns_keeps_the_old_table(spark, scratch, monkeypatch):
    table = "testing_ns.failed_switch"
    replace_table(spark.createDataFrame([(1, "x")], "employee_id int, a string"), table, scratch)
    run = type(spark).sql

    def stopped(self, statement, *args, **kwargs):
        if "VIEW" in statement:
            raise RuntimeError("stopped")
        return run(self, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopped)
    with pytest.raises(RuntimeError):
        replace_table(spark.createDataFrame([(2, 3)], "employee_id int, b int"), table, scratch)
    monkeypatch.undo()
    assert [r.asDict() for r in read_table(spark, table).collect()] == [{"employee_id": 1, "a": "x"}]
    assert len(os.listdir(os.path.join(scratch, table))) == 1


def test_readers_never_miss_a_table_whose_columns_change(spark, scratch):
    table = "testing_ns.read_while_switched"
    replace_table(spark.createDataFrame([(0, 0)], "employee_id int, c0 int"), table, scratch)
    done, seen = threading.Event(), []

    def read():
        while not done.is_set():
            seen.append(tuple(read_table(spark, table).first().asDict().items()))

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(read)
        for k in range(1, 9):
            replace_table(spark.createDataFrame([(k, k)], f"employee_id int, c{k} int"), table, scratch)
        done.set()
        reader.result()
    assert seen and all(row == (("employee_id", k), (f"c{k}", k)) for row in seen for k in [row[0][1]])


def test_default_loads_share_one_table(spark, sf0001):
    from rosterflow.jobs.employees import EMPLOYEE_TABLE, load_employees

    rows = load_employees(spark, sf0001).count()
    tables = spark.sql("SHOW TABLES IN workforce").count()
    assert load_employees(spark, sf0001).count() == rows == spark.table(EMPLOYEE_TABLE).count()
    assert spark.sql("SHOW TABLES IN workforce").count() == tables
