"""Companies over time, and companies that may be the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.jobs.employees import NAMESPACE
from rosterflow.operators.similar import one_error_apart, plain_name
from rosterflow.plans.history import DETAILS, update_company_history
from rosterflow.session import fresh_name
from rosterflow.sources.landing import read_companies

_DETAILS = ", ".join(DETAILS)
COMPANY_HISTORY_SQL = f"""
WITH days AS (
  SELECT name, batch_date, arg_max(row({_DETAILS}), src_pos) AS state, count(*) AS landings
  FROM companies WHERE name <> '' GROUP BY name, batch_date
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND state IS NOT DISTINCT FROM lag(state) OVER w THEN 0 ELSE 1 END AS begins
  FROM days WINDOW w AS (PARTITION BY name ORDER BY batch_date)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY name ORDER BY batch_date) AS period FROM marked
), joined AS (
  SELECT name, min(batch_date) AS valid_from, arg_min(state, batch_date) AS state, sum(landings)::BIGINT AS landings
  FROM numbered GROUP BY name, period
)
SELECT name, valid_from, lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from) AS valid_to,
       {", ".join(f"state[{i}] AS {c}" for i, c in enumerate(DETAILS, 1))}, landings
FROM joined
"""


def company_history(spark: SparkSession, landing_dir: str, table: str | None = None) -> DataFrame:
    """Which details each company had from which day until which, from a stored history."""
    return update_company_history(spark, read_companies(spark, landing_dir), table or f"{NAMESPACE}.{fresh_name('company_history')}")


def similar_company_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairs of company names that are one typing error apart, with the number of rows that have each."""
    names = read_companies(spark, landing_dir).select(plain_name(F.col("name")).alias("name")).where("name <> ''").groupBy("name").count()
    rows = lambda x: names.select(F.col("name").alias(f"name_{x}"), F.col("count").alias(f"rows_{x}")).hint("merge")
    pairs = one_error_apart(names.select("name"), "name")
    return pairs.join(rows("a"), "name_a").join(rows("b"), "name_b").select("name_a", "name_b", "rows_a", "rows_b")
