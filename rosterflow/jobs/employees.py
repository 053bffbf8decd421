"""Jobs of the daily employee flow: enrich, pair, conform, store, read back, report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.jobs import sql as S
from rosterflow.operators.counts import row_counts as stage_row_counts
from rosterflow.operators.ordinal import with_ordinal
from rosterflow.operators.positional import zip_join
from rosterflow.plans.daily import days_by_coverage, load_days
from rosterflow.plans.employees import build_daily_employees, build_employees, conform
from rosterflow.plans.enrich import enrich_companies as enrich_companies_df
from rosterflow.plans.enrich import enrich_persons as enrich_persons_df
from rosterflow.plans.pipeline import run_pipeline
from rosterflow.plans.report import employee_report
from rosterflow.session import fresh_name, fresh_path, table_root
from rosterflow.sources.csv import write_single_csv
from rosterflow.sources.landing import read_companies, read_persons, read_task_runs
from rosterflow.sources.tables import read_table, read_table_in_ranges, replace_table

log = logging.getLogger(__name__)

AS_OF_YEAR = 2025
NAMESPACE = "workforce"
#: Every load replaces this table unless the caller names another.
EMPLOYEE_TABLE = f"{NAMESPACE}.employees"

ENRICH_PERSONS_SQL = S.ENRICHED_PERSONS_SQL
ENRICH_COMPANIES_SQL = S.ENRICHED_COMPANIES_SQL
MERGE_EMPLOYEES_SQL = S.EMPLOYEES_SQL
POSITIONAL_JOIN_SQL = """
WITH p AS (SELECT src_pos, row_number() OVER (ORDER BY src_pos) AS pos FROM persons),
     c AS (SELECT src_pos, row_number() OVER (ORDER BY src_pos) AS pos FROM companies)
SELECT p.pos, p.src_pos AS person_src_pos, c.src_pos AS company_src_pos FROM p JOIN c ON p.pos = c.pos
"""
DENSE_ROW_ID_SQL = "SELECT src_pos, row_number() OVER (ORDER BY src_pos) AS pos FROM persons"
PREVIEW_ROWS_SQL = (
    f"SELECT * EXCLUDE (batch_date, landed_at) FROM ({S.ENRICHED_PERSONS_SQL}) ORDER BY src_pos LIMIT 5"
)
ROW_COUNTS_SQL = """
SELECT 'persons' AS stage, count(*) AS row_count FROM persons
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'enriched_persons', count(*) FROM persons
UNION ALL SELECT 'enriched_companies', count(*) FROM companies
UNION ALL SELECT 'employees', least((SELECT count(*) FROM persons), (SELECT count(*) FROM companies))
UNION ALL SELECT 'loaded', least((SELECT count(*) FROM persons), (SELECT count(*) FROM companies))
"""
EMPLOYEES_PER_BATCH_DATE_SQL = """
WITH p AS (SELECT batch_date, count(*) AS n FROM persons GROUP BY batch_date),
     c AS (SELECT batch_date, count(*) AS n FROM companies GROUP BY batch_date),
     d AS (SELECT coalesce(p.batch_date, c.batch_date) AS batch_date, coalesce(p.n, 0) AS persons,
                  coalesce(c.n, 0) AS companies
           FROM p FULL OUTER JOIN c ON p.batch_date = c.batch_date)
SELECT batch_date, persons, companies, least(persons, companies) AS employees,
       greatest(persons, companies) - least(persons, companies) AS unpaired,
       CASE WHEN persons > companies THEN 'persons' WHEN companies > persons THEN 'companies' END AS unpaired_side
FROM d
"""
DAILY_EMPLOYEE_LOAD_SQL = f"""
WITH ep AS ({S.ENRICHED_PERSONS_SQL}),
ec AS ({S.ENRICHED_COMPANIES_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY src_pos) AS pos FROM ep),
c AS (SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY src_pos) AS pos FROM ec)
SELECT p.batch_date, CAST(p.pos AS INTEGER) AS employee_id, p.firstname, p.lastname, p.fullname, p.email,
       p.email_domain, p.age, p.age_category, p.salary, p.salary_bracket, p.city, p.country,
       c.name AS company_name, c.email AS company_email, c.industry_clean AS industry,
       c.company_size, c.company_age, c.revenue_category
FROM p JOIN c ON p.batch_date = c.batch_date AND p.pos = c.pos
"""


BACKFILL_MISSED_DAYS_SQL = f"""
SELECT * FROM ({DAILY_EMPLOYEE_LOAD_SQL}) WHERE batch_date NOT IN (
  SELECT logical_date FROM task_runs
  WHERE lower(state) = 'success' AND task_id IN ('generate_persons', 'generate_companies', 'enrich_persons',
                                                'enrich_companies', 'merge', 'load', 'analyze', 'cleanup')
  GROUP BY logical_date, run_id HAVING count(DISTINCT task_id) = 8
)
"""


def merged_employees(spark: SparkSession, landing_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The 18-column employee rows: the i-th person paired with the i-th company."""
    persons = enrich_persons_df(read_persons(spark, landing_dir))
    companies = enrich_companies_df(read_companies(spark, landing_dir), as_of_year)
    return build_employees(persons, companies)


def _preview(df: DataFrame, order_by: str, what: str, n: int = 5) -> None:
    for row in df.orderBy(order_by).limit(n).collect():
        log.info("preview %s: %s", what, row.asDict())


def enrich_persons(spark: SparkSession, landing_dir: str, export_path: str | None = None) -> DataFrame:
    """Landed persons plus fullname, email_domain, age_category and salary_bracket.

    Reads with the declared schema, logs the input row count and the first
    five enriched rows, and exports the enriched rows to one CSV file in
    src_pos order (to ``export_path``, or a fresh file in the shared folder).
    """
    persons = read_persons(spark, landing_dir)
    enriched = enrich_persons_df(persons)
    _preview(enriched, "src_pos", "persons")
    rows = write_single_csv(enriched, export_path or fresh_path(spark, "persons_enriched") + ".csv", "src_pos")
    log.info("loaded and enriched %d persons", rows)
    return enriched


def enrich_companies(
    spark: SparkSession, landing_dir: str, as_of_year: int = AS_OF_YEAR, export_path: str | None = None
) -> DataFrame:
    """Landed companies plus company_size, company_age, revenue_category and industry_clean."""
    companies = read_companies(spark, landing_dir)
    enriched = enrich_companies_df(companies, as_of_year)
    _preview(enriched, "src_pos", "companies")
    rows = write_single_csv(enriched, export_path or fresh_path(spark, "companies_enriched") + ".csv", "src_pos")
    log.info("loaded and enriched %d companies", rows)
    return enriched


def merge_employees(spark: SparkSession, landing_dir: str, export_path: str | None = None) -> DataFrame:
    """Pair enriched persons with enriched companies by position; export and count the rows."""
    counts: dict = {}
    persons = enrich_persons_df(read_persons(spark, landing_dir))
    companies = enrich_companies_df(read_companies(spark, landing_dir), AS_OF_YEAR)
    employees = build_employees(persons, companies, counts=counts)
    log.info("pairing %d persons with %d companies", counts["enriched_persons"], counts["enriched_companies"])
    target = export_path or fresh_path(spark, "employees_merged") + ".csv"
    rows = write_single_csv(employees, target, "employee_id", expected=min(counts.values()))
    log.info("merged %d rows", rows)
    return employees


def positional_join(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The i-th person (by src_pos) next to the i-th company (by src_pos)."""
    p = read_persons(spark, landing_dir).select(F.col("src_pos").alias("person_src_pos"))
    c = read_companies(spark, landing_dir).select(F.col("src_pos").alias("company_src_pos"))
    return zip_join(p, c, "person_src_pos", "company_src_pos", name="pos").select(
        "pos", "person_src_pos", "company_src_pos"
    )


def dense_row_id(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Persons numbered 1..n without gaps in src_pos order."""
    p = read_persons(spark, landing_dir).select("src_pos")
    return with_ordinal(p, "src_pos", name="pos").select("src_pos", "pos")


def conform_employee_schema(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merged rows coerced by name to the stored columns and types, failing on misfits."""
    return conform(merged_employees(spark, landing_dir), schemas.EMPLOYEES)


def preview_rows(spark: SparkSession, landing_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` enriched persons in landing order."""
    enriched = enrich_persons_df(read_persons(spark, landing_dir)).drop("batch_date", "landed_at")
    return enriched.orderBy("src_pos").limit(n)


def _store(spark: SparkSession, landing_dir: str, table: str | None = None) -> tuple[str, int]:
    name = table or EMPLOYEE_TABLE
    rows = replace_table(merged_employees(spark, landing_dir), name, table_root(spark), sort_within="employee_id")
    return name, rows


def load_employees(spark: SparkSession, landing_dir: str, table: str | None = None) -> DataFrame:
    """Replace the stored employee table with the merged rows and return what is stored."""
    name, rows = _store(spark, landing_dir, table)
    log.info("loaded %d rows into %s", rows, name)
    return read_table(spark, name)


def stored_table_scan(spark: SparkSession, landing_dir: str, table: str | None = None, ranges: int = 4) -> DataFrame:
    """The stored employee table read back whole as parallel employee_id ranges."""
    name, _ = _store(spark, landing_dir, table)
    return read_table_in_ranges(spark, name, "employee_id", ranges)


def analyze_employees(spark: SparkSession, landing_dir: str, table: str | None = None, bins: int = 15) -> DataFrame:
    """The four-panel report computed from the stored employee table."""
    name, _ = _store(spark, landing_dir, table)
    stored = read_table(spark, name)
    log.info("read %d rows from %s", stored.count(), name)
    return employee_report(stored, bins)


def run_employee_etl(
    spark: SparkSession, landing_dir: str, table: str | None = None, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """The whole daily job; returns the report built from the table this run stored."""
    name = table or EMPLOYEE_TABLE
    result = run_pipeline(
        spark,
        read_persons(spark, landing_dir),
        read_companies(spark, landing_dir),
        name,
        table_root(spark),
        as_of_year=as_of_year,
    )
    return result.report


def row_counts(spark: SparkSession, landing_dir: str, table: str | None = None) -> DataFrame:
    """Rows at each stage of the daily job, from a real run of it."""
    name = table or EMPLOYEE_TABLE
    result = run_pipeline(
        spark,
        read_persons(spark, landing_dir),
        read_companies(spark, landing_dir),
        name,
        table_root(spark),
        as_of_year=AS_OF_YEAR,
    )
    return stage_row_counts(spark, result.stage_counts)


def daily_employees(spark: SparkSession, landing_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Employee rows paired within each logical day (batch_date)."""
    persons = enrich_persons_df(read_persons(spark, landing_dir))
    companies = enrich_companies_df(read_companies(spark, landing_dir), as_of_year)
    return build_daily_employees(persons, companies)


def daily_employee_load(spark: SparkSession, landing_dir: str, table: str | None = None) -> DataFrame:
    """Pair persons and companies per logical day into a table partitioned by day."""
    name = table or f"{NAMESPACE}.{fresh_name('daily_employees')}"
    return load_days(read_persons(spark, landing_dir), read_companies(spark, landing_dir), name, AS_OF_YEAR)


def backfill_missed_days(spark: SparkSession, landing_dir: str, table: str | None = None) -> DataFrame:
    """Load the logical days that no completed run covers into the day-partitioned table; returns their rows.

    Each missed day replaces its own partition, so a backfill can be repeated
    or started again after a stop.  Other days aren't read or written.
    """
    persons, companies = read_persons(spark, landing_dir), read_companies(spark, landing_dir)
    _, missed = days_by_coverage(persons, companies, read_task_runs(spark, landing_dir))
    added = load_days(persons, companies, table or f"{NAMESPACE}.{fresh_name('daily_employees')}", AS_OF_YEAR, missed)
    rows = dict(added.groupBy("batch_date").count().collect())
    for day in missed:
        log.info("backfilled %s: %d rows", day, rows.get(day, 0))
    return added


def employees_per_batch_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per logical day: persons, companies, paired employees and the unpaired surplus."""
    p = read_persons(spark, landing_dir).groupBy("batch_date").agg(F.count(F.lit(1)).alias("persons"))
    c = read_companies(spark, landing_dir).groupBy("batch_date").agg(F.count(F.lit(1)).alias("companies"))
    d = p.join(c, "batch_date", "full_outer").select(
        "batch_date",
        F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
        F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
    )
    return d.select(
        "batch_date", "persons", "companies",
        F.least("persons", "companies").alias("employees"),
        (F.greatest("persons", "companies") - F.least("persons", "companies")).alias("unpaired"),
        F.when(F.col("persons") > F.col("companies"), "persons")
        .when(F.col("companies") > F.col("persons"), "companies")
        .alias("unpaired_side"),
    )
