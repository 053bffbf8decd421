"""Other ways to fill the stored tables: from CSV files, from valid rows only, or split in two."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow import schemas
from rosterflow.jobs import sql as S
from rosterflow.jobs.employees import AS_OF_YEAR, EMPLOYEE_TABLE, MERGE_EMPLOYEES_SQL, NAMESPACE
from rosterflow.jobs.quality import COMPANY_RANGES, PERSON_RANGES
from rosterflow.operators.ordinal import KeyRange, among_first, key_ranges
from rosterflow.operators.positional import zip_join
from rosterflow.operators.profile import with_failed_columns
from rosterflow.plans.employees import PERSON_PART, build_employees
from rosterflow.plans.enrich import COMPANY_DERIVED, PERSON_DERIVED, enrich_companies, enrich_persons
from rosterflow.plans.pipeline import run_pipeline
from rosterflow.session import table_root
from rosterflow.sources.csv import read_csv, read_csv_with_position
from rosterflow.sources.landing import read_companies, read_persons
from rosterflow.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


def _within_sql(ranges: dict[str, tuple[int, int]]) -> str:
    return " AND ".join(f"{c} BETWEEN {lo} AND {hi}" for c, (lo, hi) in ranges.items())


LOAD_VALID_EMPLOYEES_SQL = MERGE_EMPLOYEES_SQL.replace(
    "FROM persons\n", f"FROM persons WHERE {_within_sql(PERSON_RANGES)}\n"
).replace("FROM companies\n", f"FROM companies WHERE {_within_sql(COMPANY_RANGES)}\n")

_COMPANY = ", ".join(schemas.COMPANY_FIELDS)
SPLIT_EMPLOYEE_TABLE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY src_pos) <= (SELECT count(*) FROM persons) AS paired
  FROM ({S.ENRICHED_COMPANIES_SQL})
)
SELECT min(src_pos) AS company_id, {_COMPANY}, {", ".join(COMPANY_DERIVED)}, count(*) AS landings,
       count(*) FILTER (WHERE paired) AS employee_count
FROM ranked GROUP BY {_COMPANY}, {", ".join(COMPANY_DERIVED)}
"""


def run_employee_etl_from_csv(
    spark: SparkSession, landing_dir: str, table: str | None = None, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """The daily job over the folders ``persons.csv`` and ``companies.csv``; returns the stored table.

    The files hold the sources' own columns; rows pair by their position in
    the files.  A number that doesn't fit its column stops the run and leaves
    the previous table whole.
    """
    sides, uncounted = [], []
    for side, fields in (("persons", schemas.PERSON_FIELDS), ("companies", schemas.COMPANY_FIELDS)):
        schema = T.StructType([schemas.LANDING[side][c] for c in fields])
        path = f"{landing_dir.rstrip('/')}/{side}.csv"
        sides.append(read_csv_with_position(spark, path, schema, name="src_pos", mode="FAILFAST"))
        uncounted.append((read_csv(spark, path, schema).select(F.monotonically_increasing_id().alias("id")), "id"))
    # Positions in the files run from 1 without gaps, so the number of rows gives their range.
    keys = tuple(KeyRange(1, found.rows, found.rows, dense=True) for found in key_ranges(uncounted))
    name = table or EMPLOYEE_TABLE
    result = run_pipeline(spark, *sides, name, table_root(spark), as_of_year=as_of_year, keys=keys)
    for row in result.report.collect():
        log.info("report: %s", row.asDict())
    return read_table(spark, name)


def load_valid_employees(spark: SparkSession, landing_dir: str, table: str | None = None) -> DataFrame:
    """Replace the employee table with pairs of valid rows only; returns what is stored.

    A row with a number outside its source's range, or without one, goes to
    the table ``<table>_invalid_persons`` or ``<table>_invalid_companies``
    with the names of the failing columns.
    """
    name = table or EMPLOYEE_TABLE
    valid = {}
    for side, rows, ranges in (
        ("persons", read_persons(spark, landing_dir), PERSON_RANGES),
        ("companies", read_companies(spark, landing_dir), COMPANY_RANGES),
    ):
        checked = with_failed_columns(rows, ranges)
        valid[side] = checked.where(F.size("failed_columns") == 0).drop("failed_columns")
        aside = replace_table(checked.where(F.size("failed_columns") > 0), f"{name}_invalid_{side}", table_root(spark))
        log.info("%s: %d rows set aside", side, aside)
    counts: dict = {}
    employees = build_employees(
        enrich_persons(valid["persons"]), enrich_companies(valid["companies"], AS_OF_YEAR), counts=counts
    )
    log.info("valid: %d persons, %d companies", counts["enriched_persons"], counts["enriched_companies"])
    replace_table(employees, name, table_root(spark), sort_within="employee_id")
    return read_table(spark, name)


def _content_key(columns: list[str]) -> Column:
    """32 bytes that stand for a row's content: the SHA-256 of all values, each behind its length, or a dash for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    values = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*values), 256))


def split_employee_table(spark: SparkSession, landing_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store each company once, and employees that refer to it; returns the companies.

    Writes the tables ``company`` and ``company_employee``.  A company is one
    content of its ten columns; its id is the position where it first landed,
    which later landings don't change.
    """
    persons, landed = read_persons(spark, landing_dir), read_companies(spark, landing_dir)
    person_keys, company_keys = key_ranges([(persons, "src_pos"), (landed, "src_pos")])
    paired = among_first(landed, "src_pos", min(person_keys.rows, company_keys.rows), company_keys)
    companies = landed.groupBy(*schemas.COMPANY_FIELDS).agg(
        F.min("src_pos").alias("company_id"),
        F.count(F.lit(1)).alias("landings"),
        F.count_if(paired).alias("employee_count"),
    )
    companies = enrich_companies(companies, AS_OF_YEAR).select(
        "company_id", *schemas.COMPANY_FIELDS, *COMPANY_DERIVED, "landings", "employee_count"
    )
    replace_table(companies, f"{namespace}.company", table_root(spark))
    stored = read_table(spark, f"{namespace}.company")

    # Rows find their company by a short key, so that its texts aren't shuffled again.
    content = _content_key(schemas.COMPANY_FIELDS).alias("content")
    ids = landed.select("src_pos", content).join(stored.select("company_id", content), "content")
    # Derived columns are added after the pairing; until then they would only travel along.
    people = persons.select(F.col("src_pos").alias("person_pos"), *[c for c in PERSON_PART if c not in PERSON_DERIVED])
    employees = zip_join(
        people, ids.select("src_pos", "company_id"), "person_pos", "src_pos", name="employee_id", keys=(person_keys, company_keys)
    )
    employees = enrich_persons(employees).select(F.col("employee_id").cast("int"), *PERSON_PART, "company_id")
    rows = replace_table(employees, f"{namespace}.company_employee", table_root(spark), sort_within="employee_id")
    log.info("stored %d employees of %d companies", rows, stored.count())
    return stored
