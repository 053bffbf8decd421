"""Loading single logical days into the day-partitioned employee table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.operators.runs import days_covered
from rosterflow.plans.employees import build_daily_employees, days_of_one_side
from rosterflow.plans.enrich import enrich_companies, enrich_persons
from rosterflow.session import table_root
from rosterflow.sources.tables import read_table, replace_partitions

log = logging.getLogger(__name__)


def load_days(
    persons: DataFrame, companies: DataFrame, table: str, as_of_year: int, days: list[date] | None = None
) -> DataFrame:
    """Pair the given logical days (all landed ones if None) anew and store them; returns their stored rows."""
    spark = persons.sparkSession
    if days is not None:
        persons, companies = (rows.where(F.col("batch_date").isin(days)) for rows in (persons, companies))
    employees = build_daily_employees(enrich_persons(persons), enrich_companies(companies, as_of_year))
    emptied = days_of_one_side(persons, companies)
    rows = replace_partitions(employees, table, "batch_date", f"{table_root(spark)}/{table}", emptied)
    log.info("loaded %d rows into %s", rows, table)
    stored = read_table(spark, table).select("batch_date", *schemas.EMPLOYEE_COLUMNS)
    return stored if days is None else stored.where(F.col("batch_date").isin(days))


def days_by_coverage(persons: DataFrame, companies: DataFrame, task_runs: DataFrame) -> tuple[list[date], list[date]]:
    """The landed logical days that a completed run covers, and those that none does."""
    landed = persons.select("batch_date").union(companies.select("batch_date")).distinct()
    covered = days_covered(task_runs).select(F.col("logical_date").alias("batch_date"), F.lit(True).alias("covered"))
    rows = landed.join(covered, "batch_date", "left").orderBy("batch_date").collect()
    return [day for day, covered in rows if covered], [day for day, covered in rows if not covered]
