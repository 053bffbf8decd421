"""Declared schemas of the landing tables and of the stored employee table.

Readers always pass these schemas, so no job depends on type inference.
"""

from pyspark.sql import types as T

PERSON_FIELDS = [
    "firstname", "lastname", "email", "phone", "address", "city", "country", "age", "salary",
]

COMPANY_FIELDS = [
    "name", "email", "phone", "country", "website", "industry", "catch_phrase",
    "employees_count", "founded_year", "revenue",
]

_INT_COLUMNS = {"age", "salary", "employees_count", "founded_year", "revenue"}


def _content_fields(names):
    return [
        T.StructField(n, T.IntegerType() if n in _INT_COLUMNS else T.StringType(), True)
        for n in names
    ]


_LANDING_TAIL = [
    T.StructField("batch_date", T.DateType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
]

PERSONS = T.StructType(
    [T.StructField("src_pos", T.LongType(), True)] + _content_fields(PERSON_FIELDS) + _LANDING_TAIL
)

COMPANIES = T.StructType(
    [T.StructField("src_pos", T.LongType(), True)] + _content_fields(COMPANY_FIELDS) + _LANDING_TAIL
)

TASK_RUNS = T.StructType([
    T.StructField("attempt_id", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("run_type", T.StringType(), True),
    T.StructField("logical_date", T.DateType(), True),
    T.StructField("task_id", T.StringType(), True),
    T.StructField("try_number", T.IntegerType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("ended_at", T.TimestampType(), True),
    T.StructField("rows_out", T.LongType(), True),
])

# The stored employee table: column names, order and types.
EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.IntegerType(), True),
    T.StructField("firstname", T.StringType(), True),
    T.StructField("lastname", T.StringType(), True),
    T.StructField("fullname", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("email_domain", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
    T.StructField("age_category", T.StringType(), True),
    T.StructField("salary", T.IntegerType(), True),
    T.StructField("salary_bracket", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("company_name", T.StringType(), True),
    T.StructField("company_email", T.StringType(), True),
    T.StructField("industry", T.StringType(), True),
    T.StructField("company_size", T.StringType(), True),
    T.StructField("company_age", T.IntegerType(), True),
    T.StructField("revenue_category", T.StringType(), True),
])

EMPLOYEE_COLUMNS = EMPLOYEES.fieldNames()

LANDING = {"persons": PERSONS, "companies": COMPANIES, "task_runs": TASK_RUNS}
