"""Analysis of the job's own run log: one record per attempt of a task in a run.

Exact duplicate records are dropped first.  A run is complete when each of
the job's tasks has a successful record.  The log is small and does not grow
with the data, but every step is still a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight tasks of the daily job, in the order they run.
TASKS = [
    "generate_persons", "generate_companies", "enrich_persons", "enrich_companies",
    "merge", "load", "analyze", "cleanup",
]


def succeeded(state: str = "state") -> Column:
    return F.lower(F.col(state)) == F.lit("success")


def seconds_between(start: str, end: str) -> Column:
    """``end - start`` in seconds as a double, to the microsecond; NULL if either is NULL."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))).cast("double") / F.lit(1e6)


def clean_records(task_runs: DataFrame) -> DataFrame:
    return task_runs.dropDuplicates()


def _complete_flag() -> Column:
    done = F.when(succeeded() & F.col("task_id").isin(TASKS), F.col("task_id"))
    return F.count_distinct(done) == F.lit(len(TASKS))


def run_summary(task_runs: DataFrame) -> DataFrame:
    """Per run: type, day, first start, last end, wall seconds, attempts, completeness."""
    runs = clean_records(task_runs).groupBy("run_id").agg(
        F.min("run_type").alias("run_type"),
        F.min("logical_date").alias("logical_date"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count_distinct("attempt_id").alias("attempts"),
        _complete_flag().alias("complete"),
    )
    return runs.select(
        "run_id", "run_type", "logical_date", "started_at", "ended_at",
        seconds_between("started_at", "ended_at").alias("wall_seconds"),
        "attempts", "complete",
    )


def days_covered(task_runs: DataFrame) -> DataFrame:
    """Logical days for which at least one run completed."""
    runs = task_runs.groupBy("logical_date", "run_id").agg(_complete_flag().alias("complete"))
    return runs.where("complete").select("logical_date").distinct()


def task_durations(task_runs: DataFrame) -> DataFrame:
    """Per task: successful attempts with both times, and their min, max, mean and median seconds."""
    ok = clean_records(task_runs).where(succeeded() & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    d = ok.select("task_id", seconds_between("started_at", "ended_at").alias("s"))
    return d.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("s").alias("min_seconds"),
        F.max("s").alias("max_seconds"),
        F.avg("s").alias("avg_seconds"),
        F.median("s").alias("median_seconds"),
    )


def retries(task_runs: DataFrame) -> DataFrame:
    """(run, task) pairs with two or more distinct tries, the last try and how it ended."""
    r = clean_records(task_runs)
    tried = F.when(F.col("try_number") >= 1, F.col("try_number"))
    g = r.groupBy("run_id", "task_id").agg(
        F.count_distinct(tried).alias("_tries"),
        F.max("try_number").alias("tries"),
        F.max_by(F.lower(F.col("state")), F.struct("try_number", "attempt_id")).alias("final_state"),
    )
    return g.where(F.col("_tries") >= 2).select("run_id", "task_id", F.col("tries").cast("int"), "final_state")


def days_needing_rerun(task_runs: DataFrame) -> DataFrame:
    """Logical days with records but no complete run, with the run count and the latest-started run."""
    runs = clean_records(task_runs).groupBy("logical_date", "run_id").agg(
        F.min("started_at").alias("first_start"), _complete_flag().alias("complete")
    )
    latest = F.when(F.col("first_start").isNotNull(), F.struct("first_start", "run_id"))
    days = runs.groupBy("logical_date").agg(
        F.count_distinct("run_id").alias("runs"),
        F.max(F.col("complete").cast("int")).alias("_any_complete"),
        F.max(latest).alias("_last"),
    )
    return days.where(F.col("_any_complete") == 0).select(
        "logical_date", "runs", F.col("_last.run_id").alias("last_run_id")
    )


def latest_loads(task_runs: DataFrame) -> DataFrame:
    """Per logical day, the successful load that ended last (ties: larger run_id) and its rows."""
    loads = clean_records(task_runs).where(
        (F.col("task_id") == "load") & succeeded() & F.col("ended_at").isNotNull()
    )
    best = loads.groupBy("logical_date").agg(
        F.max(F.struct("ended_at", "run_id", F.struct("rows_out").alias("r"))).alias("_b")
    )
    return best.select(
        "logical_date",
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.ended_at").alias("loaded_at"),
        F.col("_b.r.rows_out").alias("rows_loaded"),
    )


def row_conservation(task_runs: DataFrame) -> DataFrame:
    """Per run with a successful merge: rows made, merged and loaded, and whether they agree."""
    ok = clean_records(task_runs).where(succeeded())

    def made(task: str) -> Column:
        pick = F.when(F.col("task_id") == task, F.struct("attempt_id", F.struct("rows_out").alias("r")))
        return F.max(pick)

    g = ok.groupBy("run_id").agg(
        made("generate_persons").alias("_p"),
        made("generate_companies").alias("_c"),
        made("merge").alias("_m"),
        made("load").alias("_l"),
    ).where(F.col("_m").isNotNull())
    out = g.select(
        "run_id",
        F.col("_p.r.rows_out").alias("persons_made"),
        F.col("_c.r.rows_out").alias("companies_made"),
        F.col("_m.r.rows_out").alias("merged"),
        F.col("_l.r.rows_out").alias("loaded"),
    )
    known = F.col("persons_made").isNotNull() & F.col("companies_made").isNotNull() & F.col("merged").isNotNull()
    agree = (F.col("merged") == F.least("persons_made", "companies_made")) & (
        F.col("loaded").isNull() | (F.col("loaded") == F.col("merged"))
    )
    return out.withColumn("conserved", F.when(known, agree))
