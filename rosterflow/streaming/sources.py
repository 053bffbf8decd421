"""Landed files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet tables in ``folder`` whose names match ``file_glob``, oldest first.

    A table may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")
