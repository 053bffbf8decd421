"""Repeated content: which rows copy an earlier row, and the first copy of each content.

Rows are compared on a set of content columns, exactly, with two NULLs
equal.  Grouping by content runs as a partial aggregate, and the copy number
inside a group is a rank split by key range, so a content group holding a
large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.ordinal import rank_within


def duplicate_rows(df: DataFrame, content: Sequence[str], order_by: str = "src_pos") -> DataFrame:
    """Rows whose content equals that of a row earlier in ``order_by``.

    Columns: ``order_by``, ``first_<order_by>`` (the earliest row with that
    content) and ``copy_no`` (1-based rank in the content group, at least 2).

    Only rows whose content hash occurs more than once are ranked, so most
    rows send nothing but a hash over the network.  The ranking compares the
    content itself: two contents with one hash stay apart.
    """
    first = f"first_{order_by}"
    hashed = df.select(order_by, *content, F.xxhash64(*content).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    candidates = hashed.join(repeated, "_hash", "left_semi").drop("_hash")
    ranked = rank_within(candidates, order_by, by=list(content), name="copy_no", first_name=first)
    return ranked.where(F.col("copy_no") >= 2).select(order_by, first, "copy_no")


def first_copies(df: DataFrame, content: Sequence[str], order_by: str = "src_pos") -> DataFrame:
    """One row per distinct content: the row with the smallest ``order_by``, all columns.

    ``min_by`` picks that row's other columns in one partial aggregate, so no
    group is ever gathered whole.
    """
    rest = [c for c in df.columns if c not in content]
    if order_by not in rest:
        raise ValueError("order_by must not be a content column")
    others = [F.min_by(c, order_by).alias(c) for c in rest if c != order_by]
    return df.groupBy(*content).agg(F.min(order_by).alias(order_by), *others).select(*df.columns)


def relanding_intervals(
    df: DataFrame, content: Sequence[str], day: str = "batch_date", order_by: str = "src_pos"
) -> DataFrame:
    """Every landing day of each content that landed more than once, with the gap to its previous day.

    Columns: ``first_<order_by>`` (the earliest row with the content, which
    names it), ``day``, ``landing_no`` (1-based among the content's days),
    ``copies`` (its rows on that day), ``prev_<day>`` and ``days_since_prev``
    (both NULL on the first day).  Contents with a single row are left out;
    a content repeated only within one day gives one row with ``copies`` >= 2.

    Rows are first counted per (content, day) in a partial aggregate, so a
    content holding a large share of all rows is combined map-side.  The
    window that follows sees at most one row per logical day for each
    content, a group size bounded by the calendar, not by the data.
    """
    first = f"first_{order_by}"
    prev = f"prev_{day}"
    per_day = df.groupBy(*content, day).agg(
        F.count(F.lit(1)).alias("copies"), F.min(order_by).alias("_first_on_day")
    )
    # One partition and order for every window function, so they share a sort.
    ordered = Window.partitionBy(*content).orderBy(day)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = per_day.select(
        F.min("_first_on_day").over(whole).alias(first),
        F.sum("copies").over(whole).alias("_total"),
        F.col(day),
        F.row_number().over(ordered).cast("bigint").alias("landing_no"),
        "copies",
        F.lag(day).over(ordered).alias(prev),
    )
    return marked.where(F.col("_total") >= 2).select(
        first, day, "landing_no", "copies", prev, F.datediff(F.col(day), F.col(prev)).alias("days_since_prev")
    )
