"""The daily employee job as one Spark application.

Enrich both inputs, pair them by position, replace the stored table, read
it back and build the report.  The stored table is the only durable write;
nothing is staged in intermediate files.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.dates import current_year
from rosterflow.operators.ordinal import KeyRange
from rosterflow.plans.employees import build_employees
from rosterflow.plans.enrich import enrich_companies, enrich_persons
from rosterflow.plans.report import employee_report
from rosterflow.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


@dataclass
class PipelineResult:
    """What one run produced: the report, the stored table and per-stage row counts."""

    report: DataFrame
    table: str
    stage_counts: dict[str, int] = field(default_factory=dict)


def run_pipeline(
    spark: SparkSession,
    persons: DataFrame,
    companies: DataFrame,
    table: str,
    location_root: str,
    as_of_year: int | None = None,
    bins: int = 15,
    keys: tuple[KeyRange, KeyRange] | None = None,
) -> PipelineResult:
    """Run the whole job; a rerun on the same inputs stores the same table.

    ``as_of_year`` is resolved once here, so all rows of a run share it.  A
    failure before the table switch leaves the previous table whole.  ``keys``
    passes the ranges and row counts of both inputs' src_pos if they are known,
    so that inputs that are slow to read aren't read just to count them.
    """
    year = current_year() if as_of_year is None else as_of_year
    persons_enriched = enrich_persons(persons)
    companies_enriched = enrich_companies(companies, year)
    landed = [side.rows for side in keys] if keys else [persons.count(), companies.count()]
    counts = dict(zip(("persons", "companies"), landed))
    employees = build_employees(persons_enriched, companies_enriched, counts=counts, keys=keys)
    counts["employees"] = replace_table(employees, table, location_root, sort_within="employee_id")
    stored = read_table(spark, table)
    counts["loaded"] = stored.count()
    for stage, n in counts.items():
        log.info("stage %s: %d rows", stage, n)
    return PipelineResult(report=employee_report(stored, bins), table=table, stage_counts=counts)
