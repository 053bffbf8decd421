"""CSV exports and their exact read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterflow import schemas
from rosterflow.jobs import sql as S
from rosterflow.plans.enrich import COMPANY_DERIVED, PERSON_DERIVED, enrich_companies, enrich_persons
from rosterflow.session import fresh_path
from rosterflow.sources.csv import one_record_per_line, read_csv, read_csv_with_position, write_csv, write_single_csv
from rosterflow.sources.landing import read_companies, read_persons

AS_OF_YEAR = 2025

PERSON_CSV_COLUMNS = ["src_pos", *schemas.PERSON_FIELDS]
ENRICHED_PERSON_CSV_COLUMNS = PERSON_CSV_COLUMNS + PERSON_DERIVED
ENRICHED_COMPANY_CSV_COLUMNS = ["src_pos", *schemas.COMPANY_FIELDS, *COMPANY_DERIVED]

CSV_ROUNDTRIP_ORDERED_SQL = (
    "SELECT row_number() OVER (ORDER BY src_pos) AS file_pos, "
    + ", ".join(PERSON_CSV_COLUMNS)
    + " FROM persons"
)
CSV_SINK_PARALLEL_SQL = f"SELECT {', '.join(ENRICHED_PERSON_CSV_COLUMNS)} FROM ({S.ENRICHED_PERSONS_SQL})"
CSV_SINK_SINGLE_FILE_SQL = (
    f"SELECT row_number() OVER (ORDER BY src_pos) AS line_no, {', '.join(ENRICHED_COMPANY_CSV_COLUMNS)} "
    f"FROM ({S.ENRICHED_COMPANIES_SQL})"
)


def _schema_of(df: DataFrame, columns: list[str]) -> T.StructType:
    return T.StructType([df.schema[c] for c in columns])


def csv_roundtrip_ordered(spark: SparkSession, landing_dir: str, path: str | None = None) -> DataFrame:
    """Persons written to headed CSV in src_pos order and read back with their file position."""
    persons = read_persons(spark, landing_dir).select(*PERSON_CSV_COLUMNS)
    target = path or fresh_path(spark, "persons_csv")
    write_csv(persons, target, order_by="src_pos")
    return read_csv_with_position(spark, target, _schema_of(persons, PERSON_CSV_COLUMNS), name="file_pos")


def csv_sink_parallel(spark: SparkSession, landing_dir: str, path: str | None = None) -> DataFrame:
    """Enriched persons written to a CSV folder in parallel, read back with the declared types."""
    enriched = enrich_persons(read_persons(spark, landing_dir)).select(*ENRICHED_PERSON_CSV_COLUMNS)
    target = path or fresh_path(spark, "persons_enriched_csv")
    write_csv(enriched, target)
    return read_csv(spark, target, _schema_of(enriched, ENRICHED_PERSON_CSV_COLUMNS))


def csv_sink_single_file(spark: SparkSession, landing_dir: str, path: str | None = None) -> DataFrame:
    """Enriched companies exported as one named CSV file in src_pos order, read back with line numbers."""
    enriched = enrich_companies(read_companies(spark, landing_dir), AS_OF_YEAR).select(*ENRICHED_COMPANY_CSV_COLUMNS)
    target = path or fresh_path(spark, "companies_enriched") + ".csv"
    write_single_csv(enriched, target, "src_pos")
    schema = _schema_of(enriched, ENRICHED_COMPANY_CSV_COLUMNS)
    return read_csv_with_position(spark, target, schema, name="line_no", multiline=not one_record_per_line(spark, target))


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV read with column types inferred from the values."""
    return read_csv(spark, path)
