"""Data-quality profiles: missing values, out-of-range numbers, late landings.

Each profile is one scan of its table; per-column results are produced by
unpivoting a single aggregate row or by exploding a small per-row array, so
no table is read once per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULLs, exact '' values (text columns only) and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.sum(F.when(c == F.lit(""), 1).otherwise(0)).alias(f"_e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_e{i}"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce(F.col(f"_e{i}"), F.lit(0)).cast("bigint").alias("empty_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return one.select(F.lit(table_name).alias("table_name"), F.inline(entries), F.col("_rows").cast("bigint").alias("row_count"))


def range_violations(
    df: DataFrame, table_name: str, ranges: Mapping[str, tuple[int, int]], key: str = "src_pos"
) -> DataFrame:
    """One row per (row, column) whose non-NULL value lies outside ``ranges[column]`` (ends included)."""
    checks = F.array(*[
        F.when(
            F.col(c).isNotNull() & ((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))),
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")),
        )
        for c, (lo, hi) in ranges.items()
    ])
    found = df.select(key, F.filter(checks, lambda x: x.isNotNull()).alias("_v")).where(F.size("_v") > 0)
    return found.select(F.lit(table_name).alias("table_name"), key, F.inline("_v"))


def with_failed_columns(
    df: DataFrame, ranges: Mapping[str, tuple[int, int]], name: str = "failed_columns"
) -> DataFrame:
    """Add the names of all columns that are NULL or outside ``ranges[column]`` (ends included)."""
    failed = [F.when(~F.coalesce(F.col(c).between(lo, hi), F.lit(False)), F.lit(c)) for c, (lo, hi) in ranges.items()]
    return df.withColumn(name, F.array_compact(F.array(*failed)))


def late_rows(df: DataFrame, table_name: str, day: str = "batch_date", ts: str = "landed_at") -> DataFrame:
    """Per logical day: rows, rows landed at or after 00:00 UTC two days later, latest landing."""
    cutoff_us = (F.unix_date(F.col(day)).cast("bigint") + 2) * F.lit(86400 * 1000000)
    late = F.unix_micros(F.col(ts)) >= cutoff_us
    return df.groupBy(day).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_count"),
        F.max(ts).alias("max_landed_at"),
    ).select(F.lit(table_name).alias("table_name"), day, "row_count", "late_count", "max_landed_at")
