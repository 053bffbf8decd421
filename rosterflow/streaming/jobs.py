"""Streaming queries: continuous enrichment, running counts, windowed counts and the merge.

Each function starts a query and returns it; callers wait for it or let it
run.  ``available_now`` processes everything that has landed and stops,
which is how a scheduled run drains its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow import functions as RF
from rosterflow.plans.enrich import enrich_companies, enrich_persons


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_enriched(
    stream: DataFrame, kind: str, output: str, checkpoint: str, as_of_year: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Enrich each landed row and append it to Parquet files in ``output`` (exactly once)."""
    enriched = enrich_persons(stream) if kind == "persons" else enrich_companies(stream, as_of_year)
    writer = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def _overwrite_each_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return write


def running_counts(
    counts: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a running aggregate; after every batch ``output`` holds the whole current result.

    Rewriting the whole (small) result per batch makes a replayed batch
    harmless, so a restart never double counts.
    """
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(output))
    )
    return _start(writer, available_now)


def salary_bracket_counts(persons: DataFrame) -> DataFrame:
    return persons.groupBy(RF.salary_bracket("salary").alias("salary_bracket")).agg(
        F.count(F.lit(1)).alias("person_count")
    )


def landing_counts(persons: DataFrame, companies: DataFrame) -> DataFrame:
    """Running rows per (table, logical day); late rows update their day's count."""
    both = persons.select(F.lit("persons").alias("table_name"), "batch_date").unionByName(
        companies.select(F.lit("companies").alias("table_name"), "batch_date")
    )
    return both.groupBy("table_name", "batch_date").agg(F.count(F.lit(1)).alias("row_count"))


def windowed_counts(
    persons: DataFrame, output: str, checkpoint: str, window: str = "1 hour", lateness: str = "6 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Persons per landing-time window; rows later than ``lateness`` behind the newest are dropped.

    Windows are appended once the watermark passes their end.
    """
    counted = (
        persons.withWatermark("landed_at", lateness)
        .groupBy(F.window("landed_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("person_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "person_count")
    )
    writer = (
        counted.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)
