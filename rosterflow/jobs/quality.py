"""Data-quality jobs on the landed tables: repeats, missing values, ranges, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import functions as RF
from rosterflow.jobs import sql as S
from rosterflow.operators.duplicates import duplicate_rows, first_copies, relanding_intervals
from rosterflow.operators.profile import late_rows, null_counts, range_violations as out_of_range
from rosterflow.operators.runs import latest_loads
from rosterflow.operators.shifts import mix_shifts
from rosterflow.plans.enrich import enrich_companies, enrich_persons
from rosterflow.schemas import COMPANIES, COMPANY_FIELDS, PERSON_FIELDS, PERSONS
from rosterflow.sources.landing import read_companies, read_persons, read_task_runs

# Columns whose mix of values a change at a source would move.
WATCHED = {
    "persons": ["country", "email_domain", "age_category", "salary_bracket"],
    "companies": ["country", "industry_clean", "company_size", "revenue_category"],
}

# Ranges (both ends included) that the daily job's sources promise.
PERSON_RANGES = {"age": (22, 65), "salary": (40000, 150000)}
COMPANY_RANGES = {"employees_count": (10, 5000), "founded_year": (1950, 2023), "revenue": (100000, 10000000)}


def _dup_sql(table: str, fields: list[str]) -> str:
    cols = ", ".join(fields)
    return f"""
SELECT src_pos, first_src_pos, copy_no FROM (
  SELECT src_pos,
         min(src_pos) OVER (PARTITION BY {cols}) AS first_src_pos,
         row_number() OVER (PARTITION BY {cols} ORDER BY src_pos) AS copy_no
  FROM {table}) WHERE copy_no >= 2
"""


DUPLICATE_PERSON_ROWS_SQL = _dup_sql("persons", PERSON_FIELDS)
DUPLICATE_COMPANY_ROWS_SQL = _dup_sql("companies", COMPANY_FIELDS)
COMPANY_RELANDING_INTERVALS_SQL = f"""
WITH d AS (
  SELECT {", ".join(COMPANY_FIELDS)}, batch_date, count(*) AS copies, min(src_pos) AS first_on_day
  FROM companies GROUP BY ALL),
w AS (
  SELECT batch_date, copies,
         min(first_on_day) OVER c AS first_src_pos,
         sum(copies) OVER c AS total,
         row_number() OVER (c ORDER BY batch_date) AS landing_no,
         lag(batch_date) OVER (c ORDER BY batch_date) AS prev_batch_date
  FROM d WINDOW c AS (PARTITION BY {", ".join(COMPANY_FIELDS)}))
SELECT first_src_pos, batch_date, landing_no, copies, prev_batch_date,
       CAST(batch_date - prev_batch_date AS INTEGER) AS days_since_prev
FROM w WHERE total >= 2
"""
DISTINCT_PERSONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(PERSON_FIELDS)} ORDER BY src_pos) AS rn FROM persons
) WHERE rn = 1
"""
PERSONS_WITHOUT_EMAIL_DOMAIN_SQL = """
SELECT src_pos, email,
       CASE WHEN email IS NULL THEN 'null_email' WHEN strpos(email, '@') = 0 THEN 'no_at' ELSE 'empty_domain' END
       AS reason
FROM persons WHERE email IS NULL OR strpos(email, '@') = 0 OR split_part(email, '@', 2) = ''
"""


def _null_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        empty = f"count(*) FILTER (WHERE {f.name} = '')" if f.dataType.simpleString() == "string" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, CAST({empty} AS BIGINT) AS empty_count, "
            f"count(*) AS row_count FROM {table}"
        )
    return " UNION ALL ".join(parts)


COLUMN_NULL_COUNTS_SQL = _null_sql("persons", PERSONS) + " UNION ALL " + _null_sql("companies", COMPANIES)


def _late_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, batch_date, count(*) AS row_count,
       CAST(sum(CASE WHEN landed_at >= CAST(batch_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC' THEN 1 ELSE 0 END)
            AS BIGINT) AS late_count,
       max(landed_at) AS max_landed_at
FROM {table} GROUP BY batch_date
"""


LATE_ROWS_PER_BATCH_SQL = _late_sql("persons") + " UNION ALL " + _late_sql("companies")


def _range_sql(table: str, ranges: dict) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, src_pos, '{c}' AS column_name, CAST({c} AS BIGINT) AS value "
        f"FROM {table} WHERE {c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi})"
        for c, (lo, hi) in ranges.items()
    ]
    return " UNION ALL ".join(parts)


RANGE_VIOLATIONS_SQL = _range_sql("persons", PERSON_RANGES) + " UNION ALL " + _range_sql("companies", COMPANY_RANGES)


def _after_load_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, t.batch_date, l.loaded_at,
       count(*) FILTER (WHERE l.loaded_at IS NULL OR t.landed_at > l.loaded_at) AS rows_after_load
FROM {table} t LEFT JOIN loads l ON l.logical_date = t.batch_date
GROUP BY t.batch_date, l.loaded_at
"""


ROWS_LANDED_AFTER_LOAD_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM task_runs), loads AS ("
    "SELECT logical_date, max(ended_at) AS loaded_at FROM r "
    "WHERE task_id = 'load' AND lower(state) = 'success' AND ended_at IS NOT NULL GROUP BY logical_date)"
    + _after_load_sql("persons") + " UNION ALL " + _after_load_sql("companies")
)


def _shift_sql(table: str, column: str, enriched: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, d.batch_date, d.previous_date, d.row_count,
       CASE WHEN d.previous_date IS NOT NULL THEN round((
         SELECT sum(abs(s)) / 2 FROM (
           SELECT sum(CASE WHEN e.batch_date = d.batch_date THEN 1.0 / d.row_count ELSE -1.0 / d.previous_count END) AS s
           FROM (SELECT batch_date, {column} AS v FROM ({enriched})) e
           WHERE e.batch_date IN (d.batch_date, d.previous_date) GROUP BY e.v)
       ), 9) END AS shift
FROM (SELECT batch_date, count(*) AS row_count, lag(batch_date) OVER (ORDER BY batch_date) AS previous_date,
             lag(count(*)) OVER (ORDER BY batch_date) AS previous_count
      FROM {table} GROUP BY batch_date) d
"""


CATEGORY_SHIFT_PER_DAY_SQL = " UNION ALL ".join(
    _shift_sql(table, column, {"persons": S.ENRICHED_PERSONS_SQL, "companies": S.ENRICHED_COMPANIES_SQL}[table])
    for table, columns in WATCHED.items() for column in columns
)


def category_shift_per_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per watched column and logical day, how far the mix of values moved since the day before.

    A jump tells that a source changed what it sends.
    """
    persons = mix_shifts(enrich_persons(read_persons(spark, landing_dir)), WATCHED["persons"])
    companies = mix_shifts(enrich_companies(read_companies(spark, landing_dir)), WATCHED["companies"])
    return persons.select(F.lit("persons").alias("table_name"), "*").unionByName(
        companies.select(F.lit("companies").alias("table_name"), "*")
    )


def duplicate_person_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Person rows repeating an earlier row's nine content columns."""
    return duplicate_rows(read_persons(spark, landing_dir), PERSON_FIELDS)


def duplicate_company_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Company rows repeating an earlier row's ten content columns."""
    return duplicate_rows(read_companies(spark, landing_dir), COMPANY_FIELDS)


def company_relanding_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each repeated company content's landing days and the days between consecutive landings.

    A company record that lands again days later points at an upstream
    source re-sending old records; the gaps show how far back it reaches.
    """
    return relanding_intervals(read_companies(spark, landing_dir), COMPANY_FIELDS)


def distinct_persons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first landed copy of each person content, all columns unchanged."""
    return first_copies(read_persons(spark, landing_dir), PERSON_FIELDS)


def column_null_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULL and '' counts per column of persons and companies."""
    return null_counts(read_persons(spark, landing_dir), "persons").unionByName(
        null_counts(read_companies(spark, landing_dir), "companies")
    )


def range_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Non-null numbers outside the promised ranges, per row and column."""
    return out_of_range(read_persons(spark, landing_dir), "persons", PERSON_RANGES).unionByName(
        out_of_range(read_companies(spark, landing_dir), "companies", COMPANY_RANGES)
    )


def persons_without_email_domain(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Persons whose address yields no usable domain, with the reason."""
    p = read_persons(spark, landing_dir).select("src_pos", "email", RF.email_domain("email").alias("_d"))
    reason = (
        F.when(F.col("email").isNull(), "null_email")
        .when(F.col("_d").isNull(), "no_at")
        .otherwise("empty_domain")
    )
    return p.where(F.col("_d").isNull() | (F.col("_d") == "")).select("src_pos", "email", reason.alias("reason"))


def late_rows_per_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per table and logical day: rows, rows that landed late, latest landing time."""
    return late_rows(read_persons(spark, landing_dir), "persons").unionByName(
        late_rows(read_companies(spark, landing_dir), "companies")
    )


def _after_load(rows: DataFrame, loads: DataFrame, table_name: str) -> DataFrame:
    joined = rows.select("batch_date", "landed_at").join(
        loads.select(F.col("logical_date").alias("batch_date"), "loaded_at"), "batch_date", "left"
    )
    return joined.groupBy("batch_date", "loaded_at").agg(
        F.sum(F.when(F.col("loaded_at").isNull() | (F.col("landed_at") > F.col("loaded_at")), 1).otherwise(0)).cast("bigint").alias("rows_after_load")
    ).select(F.lit(table_name).alias("table_name"), "batch_date", "loaded_at", "rows_after_load")


def rows_landed_after_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per table and logical day: rows that landed after that day's last successful load.

    Those rows are missing from the stored table until the day is reloaded.  A
    day that was never loaded misses all its rows; its ``loaded_at`` is null.
    The load table has one row per logical day; the planner (and AQE, from
    the measured size at run time) decides whether to broadcast it.
    """
    loads = latest_loads(read_task_runs(spark, landing_dir))
    return _after_load(read_persons(spark, landing_dir), loads, "persons").unionByName(
        _after_load(read_companies(spark, landing_dir), loads, "companies")
    )
