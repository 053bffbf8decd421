"""Grouped row counts.

``groupBy().agg(count)`` runs as a partial aggregate before the shuffle, so a
key that holds a large share of the rows is combined map-side and never
lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "employee_count") -> DataFrame:
    """One row per distinct key value present (NULL is its own group) with its row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_ranked(df: DataFrame, label: str, name: str = "employee_count", rank_name: str = "position") -> DataFrame:
    """Counts per label plus the label's 1-based rank in ascending binary text order.

    Meant for labels with few values (bands): the rank is a window over the
    already aggregated rows, one per label.
    """
    counted = count_by(df, label, name)
    ranked = counted.withColumn(rank_name, F.row_number().over(Window.orderBy(F.col(label).asc_nulls_first())).cast("int"))
    return ranked.select(label, name, rank_name)


def row_counts(spark: SparkSession, stages: dict[str, int | DataFrame]) -> DataFrame:
    """A (stage, row_count) table, one row per stage, for a report of row conservation.

    A stage is given either as a count already observed during a write or
    scan, or as a DataFrame, which is then counted.
    """
    rows = [(stage, int(n if isinstance(n, int) else n.count())) for stage, n in stages.items()]
    return spark.createDataFrame(rows, "stage string, row_count bigint")
