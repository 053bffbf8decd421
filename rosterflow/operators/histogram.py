"""Equal-width histograms over the observed range, as a table of counts.

Edges follow NumPy's ``histogram(x, bins=n)``: edge i is ``lo + i * w`` with
``w = (hi - lo) / n``; a bin holds ``start <= x < end`` and the last bin also
holds ``hi``.  A constant column widens to ``lo - 0.5 .. hi + 0.5`` and an
empty one uses ``0 .. 1``.  NULL and NaN are ignored; empty bins count 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram_ranges(df: DataFrame, values: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(lo, hi) of the non-null values of each column, widened as NumPy does.

    One aggregate pass for all columns; two numbers per column reach the driver.
    """
    aggs = []
    for i, value in enumerate(values):
        v = F.col(value).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [F.min(F.when(ok, v)).alias(f"lo{i}"), F.max(F.when(ok, v)).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, value in enumerate(values):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            out[value] = (0.0, 1.0)
        elif lo == hi:
            out[value] = (lo - 0.5, hi + 0.5)
        else:
            out[value] = (float(lo), float(hi))
    return out


def histogram_range(df: DataFrame, value: str) -> tuple[float, float]:
    """(lo, hi) of the non-null values of one column, widened as NumPy does."""
    return histogram_ranges(df, [value])[value]


def bin_index(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin of ``value`` (0..bins-1), exact against the computed edges; NULL outside the range."""
    width = (hi - lo) / bins
    x = value.cast("double")
    guess = F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    start = F.lit(lo) + guess.cast("double") * F.lit(width)
    end = F.lit(lo) + (guess + 1).cast("double") * F.lit(width)
    fixed = (
        F.when(x < start, guess - 1)
        .when((x >= end) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    inside = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(lo)) & (x <= F.lit(hi))
    return F.when(inside, fixed)


def _bins_frame(df: DataFrame, lo: float, hi: float, bins: int) -> DataFrame:
    width = (hi - lo) / bins
    b = F.col("id").cast("int")
    return df.sparkSession.range(bins).select(
        b.alias("bin"),
        (F.lit(lo) + b.cast("double") * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + (b + 1).cast("double") * F.lit(width)).alias("bin_end"),
    )


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 15,
    by: Sequence[str] = (),
    value_range: tuple[float, float] | None = None,
    name: str = "employee_count",
) -> DataFrame:
    """Counts per bin: columns ``*by, bin, bin_start, bin_end, name``.

    With ``by``, every group present gets all ``bins`` rows on one shared set
    of edges.  The counting is a partial aggregate to at most
    (groups x (bins + 1)) rows, after one range pass; zero bins are filled from
    the bin table (no ``by``) or from each group's map of at most ``bins``
    counts (with ``by``).
    """
    lo, hi = value_range if value_range is not None else histogram_range(df, value)
    by = list(by)
    binned = df.select(*by, bin_index(F.col(value), lo, hi, bins).alias("bin"))
    if by:
        # One pass: counts per (group, bin), NULL bins kept so that groups whose
        # values are all NULL still appear; then per group a map of at most
        # ``bins`` entries, exploded over every bin.
        counted = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("_n"))
        entry = F.when(F.col("bin").isNotNull(), F.struct(F.col("bin"), F.col("_n")))
        per_group = counted.groupBy(*by).agg(F.map_from_entries(F.collect_list(entry)).alias("_m"))
        width = (hi - lo) / bins
        b = F.col("bin")
        return per_group.select(*by, "_m", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).select(
            *by,
            b,
            (F.lit(lo) + b.cast("double") * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + (b + 1).cast("double") * F.lit(width)).alias("bin_end"),
            F.coalesce(F.element_at(F.col("_m"), b), F.lit(0)).cast("bigint").alias(name),
        )
    counted = binned.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias(name))
    frame = _bins_frame(df, lo, hi, bins)
    # At most ``bins`` rows on each side.
    return frame.join(F.broadcast(counted), "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    """NumPy's range rules on columns: empty gives 0..1, constant widens by 0.5."""
    new_lo = F.when(lo.isNull(), F.lit(0.0)).when(lo == hi, lo - F.lit(0.5)).otherwise(lo)
    new_hi = F.when(lo.isNull(), F.lit(1.0)).when(lo == hi, hi + F.lit(0.5)).otherwise(hi)
    return new_lo, new_hi


def bin_within(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """``bin_index`` with per-row edges given as columns."""
    width = (hi - lo) / F.lit(float(bins))
    guess = F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    start = lo + guess.cast("double") * width
    end = lo + (guess + 1).cast("double") * width
    fixed = F.when(x < start, guess - 1).when((x >= end) & (guess < bins - 1), guess + 1).otherwise(guess)
    return F.when(x.isNotNull() & ~F.isnan(x) & (x >= lo) & (x <= hi), fixed)
