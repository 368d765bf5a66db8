"""Every version of each fetched record, with the time for which it held.

One table per entity keeps all occurrences of its records. Versions are read from them, so pages
can be merged in any order: a late one may split a version or begin an earlier one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.operators import records, responses
from userpulse.plans import ingest
from userpulse.plans.common import warehouse_dir
from userpulse.session import ensure_checkpoint_dir
from userpulse.sources.warehouse import Warehouse

PREFIX = "history_"
OCCURRENCE = "entity string, id bigint, requested_at timestamp, batch_id bigint, pos int, record string"


def merge_history(wh: Warehouse, judged: DataFrame, entities: list[str]) -> None:
    """Add the 'ok' pages of `judged` that the history tables don't hold yet. Each table gets its
    pages at once, so a merge that stopped is finished by another one."""
    ensure_checkpoint_dir(wh.spark)
    found = responses.ok_records(judged).select(
        "entity", "id", "requested_at", "batch_id", F.col("pos").cast("int").alias("pos"), F.to_json("value").alias("record")).checkpoint()
    for entity in entities:
        rows, table = found.where(F.col("entity") == entity), PREFIX + entity
        if wh.exists(table):
            rows = rows.join(wh.read(table).select("batch_id").distinct(), "batch_id", "left_anti").select(*found.columns)
        if not rows.isEmpty():
            wh.append(table, entity, rows, "history")


def record_versions(wh: Warehouse, entities: list[str]) -> DataFrame:
    """One row per version: entity, id, version (from 1), record, valid_from and valid_to (null for the last)."""
    tables = [wh.read(PREFIX + e) for e in entities if wh.exists(PREFIX + e)]
    empty = wh.spark.createDataFrame([], OCCURRENCE)
    return records.versions(reduce(DataFrame.union, tables, empty))


def record_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every good page of the attempt log into the history tables; return all versions."""
    wh = Warehouse(spark, warehouse_dir(spark, warehouse))
    entities = sorted(ingest.RAW_TABLES)
    merge_history(wh, ingest.judged(spark, tables_dir), entities)
    return record_versions(wh, entities)
