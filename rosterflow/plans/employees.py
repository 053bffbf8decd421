"""The employee table: enriched persons paired with enriched companies by position."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow import schemas
from rosterflow.operators.ordinal import KeyRange, dealt, key_ranges, rank_within
from rosterflow.operators.positional import zip_join

PERSON_PART = [
    "firstname", "lastname", "fullname", "email", "email_domain", "age", "age_category",
    "salary", "salary_bracket", "city", "country",
]


def _person_side(persons_enriched: DataFrame, order_by: str, *extra: str) -> DataFrame:
    return persons_enriched.select(*extra, F.col(order_by).alias("_p_order"), *PERSON_PART)


def _company_side(companies_enriched: DataFrame, order_by: str, *extra: str) -> DataFrame:
    return companies_enriched.select(
        *extra,
        F.col(order_by).alias("_c_order"),
        F.col("name").alias("company_name"),
        F.col("email").alias("company_email"),
        F.col("industry_clean").alias("industry"),
        "company_size",
        "company_age",
        "revenue_category",
    )


def conform(df: DataFrame, schema: T.StructType = schemas.EMPLOYEES) -> DataFrame:
    """Bind columns by name to ``schema``: its names, order and types.

    A non-NULL value that does not fit its type (an integer beyond 32 bits, a
    text that is not a number) raises an error when the rows are computed, so
    a write of the result fails instead of storing wrapped or NULL values.
    This holds whether or not the session runs in ANSI mode.
    """
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            out.append(c.alias(field.name))
            continue
        converted = c.try_cast(field.dataType)
        message = F.concat(
            F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "),
            c.cast("string"),
        )
        out.append(
            F.when(c.isNotNull() & converted.isNull(), F.raise_error(message).cast(field.dataType))
            .otherwise(converted)
            .alias(field.name)
        )
    return df.select(*out)


def project_employee(zipped: DataFrame, id_col: str = "pos") -> DataFrame:
    """The 18 stored columns from a positionally paired row, in stored order."""
    return conform(zipped.withColumnRenamed(id_col, "employee_id").select(*schemas.EMPLOYEE_COLUMNS))


def build_employees(
    persons_enriched: DataFrame,
    companies_enriched: DataFrame,
    order_by: str = "src_pos",
    buckets: int | None = None,
    counts: dict | None = None,
    keys: tuple[KeyRange, KeyRange] | None = None,
) -> DataFrame:
    """Pair the i-th person with the i-th company (both in ``order_by`` order).

    employee_id = i from 1; surplus rows of the longer side are dropped; the
    person keeps its own email and country, the company contributes its name,
    email, cleaned industry and bands.  With ``counts`` the enriched input
    row counts are stored under "enriched_persons" and "enriched_companies".
    ``keys`` passes the key ranges of persons and companies if they are known.
    """
    seen: dict = {}
    zipped = zip_join(
        _person_side(persons_enriched, order_by),
        _company_side(companies_enriched, order_by),
        "_p_order",
        "_c_order",
        name="pos",
        buckets=buckets,
        counts=seen,
        keys=keys,
    )
    if counts is not None:
        counts["enriched_persons"], counts["enriched_companies"] = seen["left"], seen["right"]
    return project_employee(zipped)


def days_of_one_side(persons: DataFrame, companies: DataFrame, day_col: str = "batch_date") -> list[date]:
    """The logical days that pair nothing, since only persons or only companies have them."""
    sides = persons.select(day_col, F.lit(1).alias("side")).unionAll(companies.select(day_col, F.lit(2).alias("side")))
    days = sides.groupBy(day_col).agg(F.min("side").alias("a"), F.max("side").alias("b")).where("a = b")
    return [row[0] for row in days.select(day_col).collect()]


def build_daily_employees(
    persons_enriched: DataFrame,
    companies_enriched: DataFrame,
    day_col: str = "batch_date",
    order_by: str = "src_pos",
    buckets: int | None = None,
) -> DataFrame:
    """Per logical day, pair the day's i-th person with the day's i-th company.

    employee_id restarts at 1 each day; a day present on one side only gives
    no rows.  Ranking splits each day by key range, so one very large day is
    still spread over many tasks.
    """
    person_side = _person_side(persons_enriched, order_by, day_col)
    company_side = _company_side(companies_enriched, order_by, day_col)
    p_keys, c_keys = key_ranges([(person_side, "_p_order"), (company_side, "_c_order")])
    p = rank_within(person_side, "_p_order", by=[day_col], name="pos", buckets=buckets, keys=p_keys)
    c = rank_within(company_side, "_c_order", by=[day_col], name="pos", buckets=buckets, keys=c_keys)
    rows = max(p_keys.rows, c_keys.rows)
    zipped = dealt(p, rows, day_col, "pos").join(dealt(c, rows, day_col, "pos"), [day_col, "pos"], "inner")
    return conform(
        zipped.withColumnRenamed("pos", "employee_id").select(day_col, *schemas.EMPLOYEE_COLUMNS),
        T.StructType([T.StructField(day_col, T.DateType(), True)] + schemas.EMPLOYEES.fields),
    )
