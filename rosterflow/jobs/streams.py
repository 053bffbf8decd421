"""Streaming jobs over a landing folder: each drains what has landed and returns the result.

Output, state and progress live in ``work_dir``.  A job called again with the
same folder goes on where it stopped; without one it starts anew in a fresh
folder below the session's shared folder.  The returned DataFrame reads the
output after the query finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterflow import schemas
from rosterflow.functions.dates import current_year
from rosterflow.plans.enrich import enrich_companies, enrich_persons
from rosterflow.session import fresh_name, fresh_path
from rosterflow.sources.tables import read_table
from rosterflow.streaming import jobs as SJ
from rosterflow.streaming.daily import DailyPairing, daily_input
from rosterflow.streaming.merge import PositionalMerge, merge_input, read_merged
from rosterflow.streaming.sources import landing_stream

AS_OF_YEAR = 2025

STREAM_SALARY_BRACKET_COUNTS_SQL = """
SELECT CASE WHEN salary < 70000 THEN 'Entry' WHEN salary < 110000 THEN 'Mid' ELSE 'Senior' END AS salary_bracket,
       count(*) AS person_count
FROM persons GROUP BY 1
"""
STREAM_LANDING_COUNTS_PER_BATCH_SQL = """
SELECT 'persons' AS table_name, batch_date, count(*) AS row_count FROM persons GROUP BY batch_date
UNION ALL SELECT 'companies', batch_date, count(*) FROM companies GROUP BY batch_date
"""


def _stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    return landing_stream(spark, folder, schemas.LANDING[table], f"{table}*.parquet", max_files)


def _paths(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or fresh_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def stream_enrich_persons(spark: SparkSession, landing_dir: str, max_files: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Persons enriched as they land, appended to an output folder; returns the folder's rows."""
    output, checkpoint = _paths(spark, "stream_enrich_persons", work_dir)
    SJ.append_enriched(_stream(spark, landing_dir, "persons", max_files), "persons", output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def stream_enrich_companies(
    spark: SparkSession, landing_dir: str, as_of_year: int = AS_OF_YEAR, max_files: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Companies enriched as they land, with one as-of year for the whole stream."""
    output, checkpoint = _paths(spark, "stream_enrich_companies", work_dir)
    query = SJ.append_enriched(
        _stream(spark, landing_dir, "companies", max_files), "companies", output, checkpoint, as_of_year
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def stream_salary_bracket_counts(spark: SparkSession, landing_dir: str, max_files: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Running persons per salary bracket."""
    output, checkpoint = _paths(spark, "stream_salary_bracket_counts", work_dir)
    counts = SJ.salary_bracket_counts(_stream(spark, landing_dir, "persons", max_files))
    SJ.running_counts(counts, output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def stream_landing_counts_per_batch(spark: SparkSession, landing_dir: str, max_files: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Running rows per table and logical day, late rows included."""
    output, checkpoint = _paths(spark, "stream_landing_counts", work_dir)
    counts = SJ.landing_counts(
        _stream(spark, landing_dir, "persons", max_files), _stream(spark, landing_dir, "companies", max_files)
    )
    SJ.running_counts(counts, output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def stream_windowed_counts_with_watermark(
    spark: SparkSession, landing_dir: str, window: str = "1 hour", lateness: str = "6 hours",
    max_files: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Persons per hour of landing; rows too late for their window's watermark are dropped."""
    output, checkpoint = _paths(spark, "stream_windowed_counts", work_dir)
    SJ.windowed_counts(
        _stream(spark, landing_dir, "persons", max_files), output, checkpoint, window, lateness
    ).awaitTermination()
    return spark.read.parquet(output)


def stream_employees_merge(
    spark: SparkSession, landing_dir: str, as_of_year: int = AS_OF_YEAR, max_files: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Employees paired by landing position as both streams arrive."""
    base = work_dir or fresh_path(spark, "stream_employees_merge")
    year = as_of_year if as_of_year is not None else current_year()
    both = merge_input(
        _stream(spark, landing_dir, "persons", max_files),
        enrich_companies(_stream(spark, landing_dir, "companies", max_files), year),
    )
    step = PositionalMerge(f"{base}/state", f"{base}/output")
    query = both.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(step)
    query.trigger(availableNow=True).start().awaitTermination()
    return read_merged(spark, f"{base}/output")


def stream_daily_employee_load(
    spark: SparkSession, landing_dir: str, as_of_year: int = AS_OF_YEAR, max_files: int | None = None, work_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """The day-partitioned employee table kept current as rows land; late rows re-pair their day."""
    base = work_dir or fresh_path(spark, "stream_daily_employee_load")
    if work_dir and not table:
        raise ValueError("a stream that can resume needs the name of its table")
    name = table or f"workforce.{fresh_name('daily_employees_stream')}"
    both = daily_input(
        enrich_persons(_stream(spark, landing_dir, "persons", max_files)),
        enrich_companies(_stream(spark, landing_dir, "companies", max_files), as_of_year),
    )
    step = DailyPairing(f"{base}/state", name, f"{base}/table")
    query = both.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(step)
    query.trigger(availableNow=True).start().awaitTermination()
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], T.StructType([T.StructField("batch_date", T.DateType())] + schemas.EMPLOYEES.fields))
    return read_table(spark, name).select("batch_date", *schemas.EMPLOYEE_COLUMNS)
