"""Command line: run one job over a landing folder and print or save its result.

    spark-submit -m rosterflow run_employee_etl /data/landing
    python -m rosterflow count_by_salary_bracket /data/landing --output /shared/reports/brackets

Without ``--output`` the rows are shown on the console (at most ``--show``
rows); with it the result is written as Parquet, in parallel.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from rosterflow.jobs import columns, companies, employees, estimates, loads, models, quality, reports, runs, sharing, storage, streams

MODULES = [columns, companies, employees, estimates, loads, models, quality, reports, runs, sharing, storage, streams]


def available_jobs() -> dict:
    """Every public job function of (spark, landing_dir), by name."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="rosterflow", description="Run a workforce ETL or report job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("landing_dir", help="folder holding persons.parquet, companies.parquet and task_runs.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--table", help="catalog table to store the result in, for jobs that load one")
    parser.add_argument("--year", type=int, dest="as_of_year", help="year in which company ages are measured")
    parser.add_argument("--show", type=int, default=50, help="rows to show on the console")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"rosterflow-{args.job}").getOrCreate()
    options = {k: v for k, v in (("table", args.table), ("as_of_year", args.as_of_year)) if v is not None}
    if unknown := set(options) - set(inspect.signature(jobs[args.job]).parameters):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = jobs[args.job](spark, args.landing_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
