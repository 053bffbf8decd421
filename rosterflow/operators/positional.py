"""Pairing two tables by row position, with no key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterflow.operators.ordinal import KeyRange, dealt, key_ranges, with_ordinal


def zip_join(
    left: DataFrame,
    right: DataFrame,
    left_order: str,
    right_order: str,
    name: str = "pos",
    buckets: int | None = None,
    counts: dict | None = None,
    keys: tuple[KeyRange, KeyRange] | None = None,
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Each side is ranked by its own order column; the result has one row per
    rank present on both sides, so surplus rows of the longer side are
    dropped.  Column names other than the order columns must not clash.
    The equi-join on the dense rank lets the planner (and AQE at run time)
    choose between a sort-merge and a broadcast join.  With ``counts`` the
    two input row counts are stored under "left" and "right".  ``keys`` passes
    both sides' key ranges if they are known, which saves a pass over each side.
    """
    left_keys, right_keys = keys or key_ranges([(left, left_order), (right, right_order)])
    ranked_left = with_ordinal(left, left_order, name=name, buckets=buckets, keys=left_keys)
    ranked_right = with_ordinal(right, right_order, name=name, buckets=buckets, keys=right_keys)
    if counts is not None:
        counts["left"], counts["right"] = left_keys.rows, right_keys.rows
    rows = max(left_keys.rows, right_keys.rows)
    return dealt(ranked_left, rows, name).join(dealt(ranked_right, rows, name), name, "inner")
