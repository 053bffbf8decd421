"""Gap-free 1-based row numbers in key order, without a single-task window.

A global ``row_number().over(Window.orderBy(key))`` moves every row into one
task.  Instead the key range is cut by a fixed grid: a bucket holds the keys
that agree in all but their last ``bits`` bits.  Keys are unique, so no bucket
can hold more than 2^bits rows, however many rows there are in all.  Rows are
ranked inside each (group, bucket) cell and counted per cell; a running sum
over those counts gives each cell's offset.  A group that holds a large share
of all rows is therefore still spread over many tasks, and a recomputed task
sees the same cells, since a cell depends on the key alone.

The running sum sees one row per cell.  Keys should be landing positions or
the like: on keys with gaps of millions every cell holds few rows, and there
are about as many cells as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CELL = "_ord_cell"
_COUNT = "_ord_count"
_OFFSET = "_ord_offset"
_FIRST = "_ord_first"
_IN_CELL = "_ord_in_cell"

# One task sorts a cell, and no runtime re-plan splits it: at most 2^20 rows.
MAX_BITS = 20

#: Rows of a large table that one task gets when whole rows are shuffled, about.
TASK_ROWS = 500_000


class KeyRange(NamedTuple):
    """Smallest and largest key (None without rows) and the number of rows.

    ``dense`` says that every whole number from lo to hi is the key of exactly one row.
    """

    lo: int | None
    hi: int | None
    rows: int
    dense: bool = False


def default_buckets(df: DataFrame) -> int:
    """At least one bucket per shuffle partition, the parallelism the session is sized for."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """Shuffle a table of ``rows`` rows by ``by`` if the session's partitions would each get over ``TASK_ROWS`` of them."""
    parts = -(-rows // TASK_ROWS)
    return df.repartition(parts, *by) if parts > default_buckets(df) else df


def key_ranges(frames: Sequence[tuple[DataFrame, str]]) -> list[KeyRange]:
    """The key range and row count of each (frame, key), all in one job.

    Every task sends three numbers per frame, whatever the number of rows.
    """
    tagged = [
        df.select(F.lit(i).alias("side"), F.col(key).cast("bigint").alias("key")) for i, (df, key) in enumerate(frames)
    ]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    found = union.groupBy("side").agg(F.min("key"), F.max("key"), F.count(F.lit(1))).collect()
    by_side = {side: KeyRange(lo, hi, rows) for side, lo, hi, rows in found}
    return [by_side.get(i, KeyRange(None, None, 0)) for i in range(len(frames))]


def bucket_bits(keys: KeyRange, buckets: int, max_bits: int = MAX_BITS) -> int:
    """The widest grid with about ``buckets`` buckets or more, and at most 2^max_bits keys in each."""
    if not keys.rows:
        return 0
    return min(max_bits, max(0, ((keys.hi - keys.lo) // buckets).bit_length() - 1))


def bucket_of(key: str, bits: int) -> Column:
    """The bucket of ``key``; buckets ascend with the keys, negative ones too."""
    return F.shiftright(F.col(key).cast("bigint"), bits)


def rank_within(
    df: DataFrame,
    order_by: str,
    by: Sequence[str] = (),
    name: str = "pos",
    first_name: str | None = None,
    buckets: int | None = None,
    keys: KeyRange | None = None,
    max_bits: int = MAX_BITS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based rank of ``order_by`` within each group of ``by``.

    ``order_by`` must be a whole number, unique within a group and never NULL.
    Groups compare NULLs as equal.  With ``first_name`` the group's smallest
    ``order_by`` is added too.  The rank is a BIGINT.  ``keys`` passes a key
    range found beforehand (for example for two tables in one job).  Dense keys
    are ranks already, but for where they start, so no row is moved for them.
    Rows are counted in ``counted`` if that is given: a frame with the same keys
    and groups that is cheaper to read than ``df``.
    """
    if not isinstance(df.schema[order_by].dataType, T.IntegralType):
        raise TypeError(f"{order_by} must be a whole number")
    keys = keys or key_ranges([(df, order_by)])[0]
    if keys.dense and not by and not first_name:
        return df.withColumn(name, F.col(order_by).cast("bigint") - F.lit(keys.lo - 1))
    # Four cells or so for each task even out their sizes.
    buckets = buckets or max(default_buckets(df), 4 * keys.rows // TASK_ROWS)
    bucket = bucket_of(order_by, bucket_bits(keys, buckets, max_bits))
    # One cell column = (group, bucket).  Partitioning by the whole cell, never
    # by the group alone, keeps a hot group spread over its buckets.
    group = [F.struct(*[F.col(b) for b in by]).alias("g")] if by else []
    cell = F.struct(*group, bucket.alias("b"))
    keyed = df.withColumn(_CELL, cell)

    aggs = [F.count(F.lit(1)).alias(_COUNT)]
    if first_name:
        aggs.append(F.min(order_by).alias(_FIRST))
    per_cell = (keyed if counted is None else counted.withColumn(_CELL, cell)).groupBy(_CELL).agg(*aggs)
    group_of = [F.col(f"{_CELL}.g")] if by else []
    before = Window.partitionBy(*group_of).orderBy(F.col(f"{_CELL}.b")).rowsBetween(Window.unboundedPreceding, -1)
    cols = [_CELL, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET)]
    if first_name:
        cols.append(F.min(_FIRST).over(Window.partitionBy(*group_of)).alias(first_name))
    offsets = per_cell.select(*cols)

    # Ranking first leaves the rows partitioned and sorted by cell, as a merge join needs them.
    ranked = dealt(keyed, keys.rows, _CELL).withColumn(_IN_CELL, F.row_number().over(Window.partitionBy(_CELL).orderBy(order_by)))
    out = ranked.join(offsets, _CELL).withColumn(name, (F.col(_IN_CELL) + F.col(_OFFSET)).cast("bigint"))
    return out.drop(_CELL, _OFFSET, _IN_CELL)


def with_ordinal(
    df: DataFrame,
    order_by: str,
    name: str = "pos",
    buckets: int | None = None,
    keys: KeyRange | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Number all rows 1..n without gaps in ascending ``order_by``."""
    return rank_within(df, order_by, (), name=name, buckets=buckets, keys=keys, counted=counted)


def among_first(df: DataFrame, order_by: str, n: int, keys: KeyRange | None = None) -> Column:
    """Whether a row is one of the ``n`` with the smallest ``order_by``, as a bound on that column.

    The n-th key is found from counts per bucket and then inside its bucket,
    so no rows are sorted or moved but those of one bucket's key column.
    """
    keys = keys or key_ranges([(df, order_by)])[0]
    if n >= keys.rows or n <= 0:
        return F.lit(n > 0)
    bucket = bucket_of(order_by, bucket_bits(keys, default_buckets(df)))
    counted = df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c"))
    upto = counted.select("b", "c", F.sum("c").over(Window.orderBy("b")).alias("upto"))
    b, c, last = upto.where(F.col("upto") >= n).orderBy("b").first()
    left = n - (last - c)
    cut = df.where(bucket == b).select(order_by).orderBy(order_by).limit(left).agg(F.max(order_by)).first()[0]
    return F.col(order_by) <= cut


def first_in_order(df: DataFrame, order_by: str, n: int, keys: KeyRange | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``; no row is sorted or moved."""
    return df.where(among_first(df, order_by, n, keys))
