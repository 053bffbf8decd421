"""Per-day positional pairing kept current as rows land.

A late row changes the ranks of its whole logical day, so every micro-batch
re-pairs exactly the days it touched: the batch's rows are kept in a state
folder (keyed by batch id and partitioned by side and day), the touched days
are selected from that state with a semi-join (pruned to those day
partitions at run time), paired as in the batch job, and written into the
day-partitioned table with dynamic partition overwrite.  A replayed batch
rewrites the same files and the same days, so a restart neither loses nor
doubles a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.plans.employees import PERSON_PART, build_daily_employees, days_of_one_side
from rosterflow.sources.tables import replace_partitions

COMPANY_FIELDS_KEPT = ["name", "email", "industry_clean", "company_size", "company_age", "revenue_category"]


def daily_input(persons_enriched: DataFrame, companies_enriched: DataFrame, day_col: str = "batch_date") -> DataFrame:
    """One stream of both sides: side tag, day, src_pos and the side's columns as a struct."""
    p = persons_enriched.select(F.lit("persons").alias("side"), day_col, "src_pos", F.struct(*PERSON_PART).alias("p"))
    c = companies_enriched.select(
        F.lit("companies").alias("side"), day_col, "src_pos", F.struct(*COMPANY_FIELDS_KEPT).alias("c")
    )
    p = p.withColumn("c", F.lit(None).cast(c.schema["c"].dataType))
    c = c.withColumn("p", F.lit(None).cast(p.schema["p"].dataType))
    return p.unionByName(c)


class DailyPairing:
    """The per-batch step of the streaming per-day pairing, used with ``foreachBatch``."""

    def __init__(self, state_dir: str, table: str, location: str, day_col: str = "batch_date"):
        self.state_dir = state_dir.rstrip("/")
        self.table = table
        self.location = location
        self.day_col = day_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = self.day_col
        batch.write.mode("overwrite").partitionBy("side", day).parquet(f"{self.state_dir}/landed/batch_id={batch_id}")
        touched = batch.select(day).distinct()
        state = spark.read.parquet(f"{self.state_dir}/landed").where(F.col("batch_id") <= batch_id)
        # There are few days, so rows needn't be shuffled by day, where a large day would fall to one task.
        state = state.join(F.broadcast(touched), day, "left_semi")
        persons = state.where(F.col("side") == "persons").select(day, "src_pos", "p.*")
        companies = state.where(F.col("side") == "companies").select(day, "src_pos", "c.*")
        employees = build_daily_employees(persons, companies, day_col=day)
        replace_partitions(employees, self.table, day, self.location, days_of_one_side(persons, companies, day))
