"""Positional pairing of two landing streams.

Both inputs arrive in landing order (ascending src_pos).  One streaming query
reads the union of the two streams, and for every micro-batch:

1. keeps the batch's keys on disk while it is worked on, since every pass over
   the batch itself reads and converts all columns of both sides anew;
2. ranks each side's new rows and adds the number of rows that side had
   before, giving each row its final position; positioned rows are kept in a
   state folder per side and batch;
3. emits the employees for positions that both sides have now reached and
   that were not emitted before, by joining the two sides on position; only
   then are names, domains and bands derived from a person's columns;
4. records the cumulative counts for the batch.

Every write is keyed by the batch id and overwrites, so a batch replayed
after a restart produces the same files: no employee is lost, repeated, or
paired with a partner other than its final one.  A row that lands out of
order (src_pos not above everything seen on its side) stops the query
instead of being mis-paired.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.ordinal import KeyRange, with_ordinal
from rosterflow.plans.employees import PERSON_PART, project_employee
from rosterflow.plans.enrich import PERSON_DERIVED, enrich_persons
from rosterflow.schemas import EMPLOYEE_COLUMNS, EMPLOYEES
from rosterflow.session import path_exists

PERSON_SOURCE = [c for c in PERSON_PART if c not in PERSON_DERIVED]
COMPANY_PART = ["company_name", "company_email", "industry", "company_size", "company_age", "revenue_category"]
SIDES = ("persons", "companies")


def merge_input(persons: DataFrame, companies_enriched: DataFrame) -> DataFrame:
    """One stream of both sides: side tag, src_pos, and the side's columns as a struct."""
    p = persons.select(F.lit("persons").alias("side"), "src_pos", F.struct(*PERSON_SOURCE).alias("p"))
    c = companies_enriched.select(
        F.lit("companies").alias("side"),
        "src_pos",
        F.struct(
            F.col("name").alias("company_name"),
            F.col("email").alias("company_email"),
            F.col("industry_clean").alias("industry"),
            "company_size", "company_age", "revenue_category",
        ).alias("c"),
    )
    p = p.withColumn("c", F.lit(None).cast(c.schema["c"].dataType))
    c = c.withColumn("p", F.lit(None).cast(p.schema["p"].dataType))
    return p.unionByName(c)


class PositionalMerge:
    """The per-batch step of the streaming merge, used with ``foreachBatch``."""

    def __init__(self, state_dir: str, output: str):
        self.state_dir = state_dir.rstrip("/")
        self.output = output.rstrip("/")

    def _previous(self, spark: SparkSession, batch_id: int) -> dict:
        zero = {"persons": 0, "companies": 0, "paired": 0, "persons_max": None, "companies_max": None}
        if not path_exists(spark, f"{self.state_dir}/progress"):
            return zero
        progress = spark.read.parquet(f"{self.state_dir}/progress")
        last = progress.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return last[0].asDict() if last else zero

    def _side_ranges(self, positions: DataFrame) -> dict[str, KeyRange]:
        """Per side in one pass: smallest and largest src_pos and the row count."""
        rows = positions.groupBy("side").agg(F.min("src_pos"), F.max("src_pos"), F.count(F.lit(1))).collect()
        return {side: KeyRange(lo, hi, n) for side, lo, hi, n in rows}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        positions = batch.select("side", "src_pos").persist(StorageLevel.DISK_ONLY)
        try:
            self._merge(batch, positions, batch_id)
        finally:
            positions.unpersist()

    def _merge(self, batch: DataFrame, positions: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self._previous(spark, batch_id)
        ranges = self._side_ranges(positions)
        now = dict(prev)
        positioned = []
        for side in SIDES:
            keys = ranges.get(side, KeyRange(None, None, 0))
            if keys.rows and prev[f"{side}_max"] is not None and keys.lo <= prev[f"{side}_max"]:
                raise RuntimeError(f"{side} landed out of order: src_pos {keys.lo} after {prev[side + '_max']}")
            own = F.col("side") == side
            ranked = with_ordinal(batch.where(own), "src_pos", name="_rank", keys=keys, counted=positions.where(own))
            positioned.append(ranked.withColumn("pos", F.col("_rank") + F.lit(prev[side])).select("side", "pos", "p", "c"))
            now[side] = prev[side] + keys.rows
            if keys.rows:
                now[f"{side}_max"] = keys.hi
        # Both sides' positioned rows in one write, keyed by batch so a replay overwrites.
        positioned[0].unionByName(positioned[1]).write.mode("overwrite").partitionBy("side").parquet(
            f"{self.state_dir}/positioned/batch_id={batch_id}"
        )
        now["paired"] = min(now["persons"], now["companies"])
        if now["paired"] > prev["paired"]:
            state = spark.read.parquet(f"{self.state_dir}/positioned")
            window = F.col("pos").between(prev["paired"] + 1, now["paired"])
            p = state.where((F.col("side") == "persons") & window).select("pos", *[f"p.{c}" for c in PERSON_SOURCE])
            c = state.where((F.col("side") == "companies") & window).select("pos", "c.*")
            project_employee(enrich_persons(p.join(c, "pos"))).write.mode("overwrite").parquet(f"{self.output}/batch_id={batch_id}")
        record = spark.createDataFrame(
            [(now["persons"], now["companies"], now["paired"], now["persons_max"], now["companies_max"])],
            "persons long, companies long, paired long, persons_max long, companies_max long",
        )
        record.write.mode("overwrite").parquet(f"{self.state_dir}/progress/batch_id={batch_id}")


def read_merged(spark: SparkSession, output: str) -> DataFrame:
    """All employees emitted so far (none yet: an empty table of the stored schema)."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], EMPLOYEES)
    return spark.read.parquet(output).select(*EMPLOYEE_COLUMNS)
