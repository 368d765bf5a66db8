"""Shared plumbing for jobs: input tables, warehouse folders and the documented totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userpulse.operators import summary
from userpulse.session import fresh_dir
from userpulse.sources.tables import read_raw_tables


def warehouse_dir(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse.rstrip("/") if warehouse else fresh_dir(spark, "warehouse")


def raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, tables_dir)


def totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented per-user totals computed from the raw tables in `tables_dir`."""
    return summary.user_activity_totals(**raw(spark, tables_dir))
