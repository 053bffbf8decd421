"""How far the mix of a column's values moves from one day to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mix_shifts(df: DataFrame, columns: Sequence[str], day: str = "batch_date") -> DataFrame:
    """Per column and day, half the summed difference of all values' shares from the day before in ``df``.

    0 means an equal mix, 1 no value in common; NULL counts as a value, and
    the first day has no shift.  Columns: column_name, ``day``, previous_date,
    row_count, shift.

    The rows are counted once per day, column and value.  Each count then adds
    its share to its own day and takes it from the next, so no day is joined
    with another.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counted = df.select(day, F.inline(values)).groupBy(day, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per logical day.
    in_order = Window.orderBy(day)
    days = df.groupBy(day).agg(F.count(F.lit(1)).alias("row_count")).select(
        day, "row_count", F.lag(day).over(in_order).alias("previous_date"), F.lead(day).over(in_order).alias("next_date")
    )
    share = F.col("n") / F.col("row_count")
    moves = F.array(
        F.struct(F.col(day).alias("to_day"), share.alias("move")), F.struct(F.col("next_date").alias("to_day"), (-share).alias("move"))
    )
    moved = counted.join(days, day).select("column_name", "value", F.inline(moves)).where("to_day IS NOT NULL")
    per_value = moved.groupBy("to_day", "column_name", "value").agg(F.abs(F.sum("move")).alias("move"))
    per_day = per_value.groupBy(F.col("to_day").alias(day), "column_name").agg(F.round(F.sum("move") / 2, 9).alias("shift"))
    return per_day.join(days, day).select(
        "column_name", day, "previous_date", "row_count", F.when(F.col("previous_date").isNotNull(), F.col("shift")).alias("shift")
    )
