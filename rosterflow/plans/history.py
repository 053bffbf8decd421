"""The stored history of companies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.history import daily_states, merge_states, periods
from rosterflow.session import table_root
from rosterflow.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

DETAILS = ["email", "phone", "country", "website", "industry", "catch_phrase", "employees_count", "founded_year", "revenue"]


def update_company_history(spark: SparkSession, companies: DataFrame, table: str) -> DataFrame:
    """Bring the stored history ``table`` up to date with newly landed rows; returns it.

    ``<table>_days`` keeps each company's state per day.  Only rows that landed
    after the last one seen are read.  They can belong to any day, and the
    history is then the same as if it were built anew.  Without new rows nothing
    changes.
    """
    days = f"{table}_days"
    named = companies.where("name <> ''")
    known = read_table(spark, days) if spark.catalog.tableExists(days) else None
    if known is not None:
        last = known.agg(F.max("last_position")).first()[0]
        named = named.where(F.col("src_pos") > (-1 if last is None else last))
    states = daily_states(named, "name", "batch_date", "src_pos", DETAILS)
    if known is not None:
        states = merge_states(known, states, "name", "batch_date")
    log.info("%d days of companies stored", replace_table(states, days, table_root(spark)))
    replace_table(periods(read_table(spark, days), "name", "batch_date"), table, table_root(spark))
    return read_table(spark, table)
