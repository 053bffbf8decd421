"""Reading the landed person, company and task-run tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow import schemas


def landing_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read one landed table as Parquet with its declared schema (no inference)."""
    return spark.read.schema(schemas.LANDING[table]).parquet(landing_path(landing_dir, table))


def read_persons(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "persons")


def read_companies(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "companies")


def read_task_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "task_runs")
