"""Periods without change, from states that are observed day by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_states(rows: DataFrame, key: str, day: str, position: str, columns: Sequence[str]) -> DataFrame:
    """One row per key and day: ``state`` of the row with the last ``position``, ``last_position`` and ``landings``."""
    state = F.struct(*columns)
    return rows.groupBy(key, day).agg(
        F.max_by(state, position).alias("state"), F.max(position).alias("last_position"), F.count("*").alias("landings")
    )


def merge_states(known: DataFrame, new: DataFrame, key: str, day: str) -> DataFrame:
    """Daily states of both tables' rows together; no row may be in both."""
    return (
        known.unionByName(new)
        .groupBy(key, day)
        .agg(F.max_by("state", "last_position").alias("state"), F.max("last_position").alias("last_position"), F.sum("landings").alias("landings"))
    )


def periods(states: DataFrame, key: str, day: str) -> DataFrame:
    """One row per key and period in which its state stayed the same.

    ``valid_to`` is the day on which the next period begins, null for the last
    one.  Windows hold one row per day of a key, however often it landed.
    """
    in_time = Window.partitionBy(key).orderBy(day)
    first = F.row_number().over(in_time) == 1
    begins = first | ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    return (
        states.withColumn("begins", begins.cast("int"))
        .withColumn("period", F.sum("begins").over(in_time))
        .groupBy(key, "period")
        .agg(F.min(day).alias("valid_from"), F.min_by("state", day).alias("state"), F.sum("landings").alias("landings"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
        .select(key, "valid_from", "valid_to", "state.*", "landings")
    )
