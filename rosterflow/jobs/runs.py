"""Jobs over the daily job's run log (task_runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import runs as R
from rosterflow.sources.landing import read_task_runs

_TASK_LIST = ", ".join(f"'{t}'" for t in R.TASKS)
_CLEAN = "WITH r AS (SELECT DISTINCT * FROM task_runs)"
_COMPLETE = (
    f"count(DISTINCT CASE WHEN lower(state) = 'success' AND task_id IN ({_TASK_LIST}) THEN task_id END) = {len(R.TASKS)}"
)

RUN_WALL_TIME_SQL = f"""{_CLEAN}
SELECT run_id, min(run_type) AS run_type, min(logical_date) AS logical_date,
       min(started_at) AS started_at, max(ended_at) AS ended_at,
       (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS wall_seconds,
       count(DISTINCT attempt_id) AS attempts, {_COMPLETE} AS complete
FROM r GROUP BY run_id
"""
TASK_DURATION_STATS_SQL = f"""{_CLEAN}, d AS (
  SELECT task_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS s FROM r
  WHERE lower(state) = 'success' AND started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT task_id, count(*) AS attempts, min(s) AS min_seconds, max(s) AS max_seconds, avg(s) AS avg_seconds,
       quantile_cont(s, 0.5) AS median_seconds
FROM d GROUP BY task_id
"""
RETRIED_ATTEMPTS_SQL = f"""{_CLEAN}
SELECT run_id, task_id, CAST(max(try_number) AS INTEGER) AS tries,
       lower(arg_max(state, struct_pack(t := try_number, a := attempt_id))) AS final_state
FROM r GROUP BY run_id, task_id
HAVING count(DISTINCT CASE WHEN try_number >= 1 THEN try_number END) >= 2
"""
RUNS_NEEDING_RERUN_SQL = f"""{_CLEAN}, runs AS (
  SELECT logical_date, run_id, min(started_at) AS first_start, {_COMPLETE} AS complete
  FROM r GROUP BY logical_date, run_id)
SELECT logical_date, count(DISTINCT run_id) AS runs,
       max(CASE WHEN first_start IS NOT NULL THEN struct_pack(s := first_start, r := run_id) END).r AS last_run_id
FROM runs GROUP BY logical_date HAVING NOT bool_or(complete)
"""
LATEST_SUCCESSFUL_LOAD_PER_DAY_SQL = f"""{_CLEAN}, l AS (
  SELECT * FROM r WHERE task_id = 'load' AND lower(state) = 'success' AND ended_at IS NOT NULL),
best AS (SELECT logical_date, max(struct_pack(ended_at := ended_at, run_id := run_id)) AS k FROM l GROUP BY logical_date)
SELECT best.logical_date, best.k.run_id AS run_id, best.k.ended_at AS loaded_at, max(l.rows_out) AS rows_loaded
FROM best JOIN l ON l.logical_date = best.logical_date AND l.ended_at = best.k.ended_at AND l.run_id = best.k.run_id
GROUP BY ALL
"""
RUN_ROW_CONSERVATION_SQL = f"""{_CLEAN}, s AS (SELECT * FROM r WHERE lower(state) = 'success'),
g AS (
  SELECT run_id,
         arg_max(rows_out, attempt_id) FILTER (WHERE task_id = 'generate_persons') AS persons_made,
         arg_max(rows_out, attempt_id) FILTER (WHERE task_id = 'generate_companies') AS companies_made,
         arg_max(rows_out, attempt_id) FILTER (WHERE task_id = 'merge') AS merged,
         arg_max(rows_out, attempt_id) FILTER (WHERE task_id = 'load') AS loaded,
         count(*) FILTER (WHERE task_id = 'merge') AS merges
  FROM s GROUP BY run_id)
SELECT run_id, persons_made, companies_made, merged, loaded,
       CASE WHEN persons_made IS NULL OR companies_made IS NULL OR merged IS NULL THEN NULL
            ELSE merged = least(persons_made, companies_made) AND (loaded IS NULL OR loaded = merged) END AS conserved
FROM g WHERE merges > 0
"""


def run_wall_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each run's first start, last end, wall seconds, attempts and completeness."""
    return R.run_summary(read_task_runs(spark, landing_dir))


def task_duration_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Duration statistics of successful attempts per task."""
    return R.task_durations(read_task_runs(spark, landing_dir))


def retried_attempts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tasks that needed a retry in a run, with the last try and its state."""
    return R.retries(read_task_runs(spark, landing_dir))


def runs_needing_rerun(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Logical days with no complete run."""
    return R.days_needing_rerun(read_task_runs(spark, landing_dir))


def latest_successful_load_per_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The run whose load last replaced the stored table, per logical day."""
    return R.latest_loads(read_task_runs(spark, landing_dir))


def run_row_conservation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per run: whether merge kept min(persons, companies) rows and load stored them all."""
    return R.row_conservation(read_task_runs(spark, landing_dir))
