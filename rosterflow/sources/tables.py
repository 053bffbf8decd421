"""Stored tables: atomic full refresh, per-day refresh, and parallel reads.

A full refresh writes the new rows to a fresh version folder and then points
the table's name at it.  The name is a view in the catalog, so one replacement
switches rows and columns together.  Readers see the old version or the new
one, never a mix or an empty table; a load that fails at any point leaves the
table untouched.  Older version folders are kept (the job
never deletes data it did not write in the same run) and can be expired by
the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    return (".".join(parts[:-1]) or None, parts[-1])


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a version folder this call created, after its write failed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def replace_table(df: DataFrame, table: str, location_root: str, sort_within: str | None = None) -> int:
    """Replace the stored table ``table`` with the rows and columns of ``df``; return the row count.

    The namespace is created if missing.  The rows are written to a new folder
    under ``location_root``; only after the write has committed is the name
    switched to it.  Loading twice leaves one copy.  With ``sort_within`` each
    file is sorted by that column (no shuffle), so Parquet row-group
    statistics let range filters on it skip most of the data.  A catalog table
    of this name that isn't a view is replaced by one, which takes two steps.
    """
    spark = df.sparkSession
    namespace, _ = _split_name(table)
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    version = f"{location_root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    seen = Observation("rows_written")
    out = df.sortWithinPartitions(sort_within) if sort_within else df
    try:
        out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(version)
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{version.replace('`', '``')}`")
    except Exception:
        _remove_own_folder(spark, version)
        raise
    return int(seen.get["rows"])


def table_location(spark: SparkSession, table: str) -> str:
    """The storage folder the catalog records for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"{table} has no location")
    return rows[0]["data_type"]


def replace_partitions(
    df: DataFrame, table: str, partition_col: str, location: str, emptied: Iterable[date] = ()
) -> int:
    """Overwrite only the ``partition_col`` values present in ``df``, and those in ``emptied``; other days stay.

    The table is created partitioned by ``partition_col`` at ``location`` on
    first use.  Rows are written with dynamic partition overwrite, then the
    catalog picks up new partitions.  Rerunning a day replaces that day's
    rows, so a restart neither loses nor doubles a day.  ``emptied`` names
    reloaded days that have no rows any more.
    """
    spark = df.sparkSession
    namespace, _ = _split_name(table)
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    data_cols = [c for c in df.columns if c != partition_col]
    ordered = df.select(*data_cols, partition_col)
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({_ddl(ordered.schema)}) USING parquet "
            f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
        )
    seen = Observation("rows_written")
    (
        ordered.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_location(spark, table))
    )
    no_rows = spark.createDataFrame([], df.schema).select(*data_cols)
    for day in emptied:
        no_rows.write.mode("overwrite").parquet(f"{table_location(spark, table)}/{partition_col}={day}")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")
    return int(seen.get["rows"])


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored table; the scan is split across tasks by file and row group."""
    return spark.table(table)


def read_table_in_ranges(spark: SparkSession, table: str, column: str, ranges: int) -> DataFrame:
    """Read a stored table as ``ranges`` scans over consecutive ranges of ``column``.

    The bounds come from one aggregate over the column.  Each scan filters its
    range (pushed down to the Parquet reader); rows whose ``column`` is NULL
    go with the first range, so every row is read exactly once whatever the
    number of ranges.
    """
    base = spark.table(table)
    bounds = base.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or ranges <= 1:
        return base
    step = (hi - lo + 1) / ranges
    edges = [lo + int(i * step) for i in range(ranges)] + [hi + 1]
    parts = []
    for i in range(ranges):
        cond = (F.col(column) >= F.lit(edges[i])) & (F.col(column) < F.lit(edges[i + 1]))
        if i == 0:
            cond = cond | F.col(column).isNull()
        parts.append(base.where(cond))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
