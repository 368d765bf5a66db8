"""Jobs over the landing folder's line log: line verdicts, file verdicts, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.operators import landing
from userpulse.plans.common import warehouse_dir
from userpulse.plans.ingest import catalog
from userpulse.sources.tables import read_table, replace_table


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def landed_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landed_line_parse(landed_lines(spark, tables_dir), catalog(spark, tables_dir))


def landed_file_validation(spark: SparkSession, tables_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Judge every landing and quarantine the lines of rejected files; return the verdicts."""
    lines = landed_lines(spark, tables_dir)
    verdicts = landing.landed_file_validation(lines, catalog(spark, tables_dir))
    path = replace_table(verdicts, f"{warehouse_dir(spark, warehouse)}/landed_file_verdicts")
    saved = spark.read.parquet(path)
    rejected = saved.where(F.col("verdict") == "rejected").select("path", "landed_at", "verdict",
                                                                  "first_problem")
    replace_table(lines.join(rejected, ["path", "landed_at"]),
                  f"{warehouse_dir(spark, warehouse)}/quarantine_landed_lines")
    return saved


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.late_landing_report(landed_lines(spark, tables_dir))
