"""The employee report: the numbers behind the four panels of the analysis chart.

Panels 'salary_bracket' and 'company_size' hold counts per label with the
label's rank; panels 'age' and 'salary' hold 15-bin histograms.  All four
are unioned into one long table so a single result carries the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.histogram import bin_index, bin_within, histogram_ranges, widened

REPORT_COLUMNS = ["panel", "position", "label", "bin_start", "bin_end", "employee_count"]


def employee_report(employees: DataFrame, bins: int = 15) -> DataFrame:
    """Counts by salary bracket and by company size, and histograms of age and salary.

    Two passes over the table: one for both histogram ranges, then one in
    which every row emits its four (panel, label or bin) entries and a single
    partial aggregate counts them all.  Ranking labels and filling empty bins
    then work on the aggregated rows only (a few per panel), so the table is
    scanned once for the counts.
    """
    ranges = histogram_ranges(employees, ["age", "salary"])
    null_label = F.lit(None).cast("string")
    null_bin = F.lit(None).cast("int")
    entries = F.array(
        F.struct(F.lit("salary_bracket").alias("panel"), F.col("salary_bracket").alias("label"), null_bin.alias("bin")),
        F.struct(F.lit("company_size").alias("panel"), F.col("company_size").alias("label"), null_bin.alias("bin")),
        F.struct(F.lit("age").alias("panel"), null_label.alias("label"), bin_index(F.col("age"), *ranges["age"], bins).alias("bin")),
        F.struct(
            F.lit("salary").alias("panel"), null_label.alias("label"),
            bin_index(F.col("salary"), *ranges["salary"], bins).alias("bin"),
        ),
    )
    is_hist = F.col("panel").isin("age", "salary")
    counted = (
        employees.select(F.inline(entries))
        .where(~(is_hist & F.col("bin").isNull()))
        .groupBy("panel", "label", "bin")
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )
    spark = employees.sparkSession
    grids = []
    for panel in ("age", "salary"):
        lo, hi = ranges[panel]
        width = (hi - lo) / bins
        b = F.col("id").cast("int")
        grids.append(spark.range(bins).select(
            F.lit(panel).alias("panel"),
            b.alias("bin"),
            (F.lit(lo) + b.cast("double") * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + (b + 1).cast("double") * F.lit(width)).alias("bin_end"),
        ))
    grid = grids[0].unionByName(grids[1])
    # Label rows have no bin and find no grid row; empty bins come from the grid alone.
    merged = counted.join(grid, ["panel", "bin"], "full_outer")
    label_rank = F.row_number().over(Window.partitionBy("panel").orderBy(F.col("label").asc_nulls_first()))
    return merged.select(
        "panel",
        F.when(is_hist, F.col("bin") + 1).otherwise(label_rank).cast("int").alias("position"),
        "label",
        "bin_start",
        "bin_end",
        F.coalesce(F.col("employee_count"), F.lit(0)).cast("bigint").alias("employee_count"),
    )


def employee_report_per_group(employees: DataFrame, by: str, bins: int = 15) -> DataFrame:
    """The four-panel report computed separately for every value of ``by``.

    Label ranks are within each group; each group's histograms span that
    group's own observed range.  One pass counts the rows per group, panel and
    distinct label or number; everything after it works on those counts.
    """
    no_label, no_value = F.lit(None).cast("string"), F.lit(None).cast("double")
    entries = [
        F.struct(F.lit(c).alias("panel"), F.col(c).alias("label"), no_value.alias("value"))
        for c in ("salary_bracket", "company_size")
    ] + [
        F.struct(F.lit(c).alias("panel"), no_label.alias("label"), F.col(c).cast("double").alias("value"))
        for c in ("age", "salary")
    ]
    is_hist = F.col("panel").isin("age", "salary")
    counted = employees.select(by, F.inline(F.array(*entries))).groupBy(by, "panel", "label", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    panel = Window.partitionBy(by, "panel")
    lo, hi = widened(F.min("value").over(panel), F.max("value").over(panel))
    binned = counted.withColumns({"lo": lo, "hi": hi})
    binned = binned.withColumn("bin", F.when(is_hist, bin_within(F.col("value"), F.col("lo"), F.col("hi"), bins)))
    per_bin = binned.groupBy(by, "panel", "label", "lo", "hi", "bin").agg(F.sum("n").alias("n"))
    in_bin = F.when(F.col("bin").isNotNull(), F.struct("bin", "n"))
    whole = per_bin.groupBy(by, "panel", "label", "lo", "hi").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(in_bin)).alias("in_bins")
    )
    every_bin = F.when(is_hist, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(None).cast("int")))
    filled = whole.withColumn("bin", F.explode(every_bin))
    b, width = F.col("bin"), (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    label_rank = F.row_number().over(panel.orderBy(F.col("label").asc_nulls_first()))
    return filled.select(
        by,
        "panel",
        F.when(is_hist, b + 1).otherwise(label_rank).cast("int").alias("position"),
        "label",
        (F.col("lo") + b.cast("double") * width).alias("bin_start"),
        (F.col("lo") + (b + 1).cast("double") * width).alias("bin_end"),
        F.when(is_hist, F.coalesce(F.element_at("in_bins", b), F.lit(0))).otherwise(F.col("n")).cast("bigint").alias("employee_count"),
    )
