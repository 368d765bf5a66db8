"""Good records out of pages that were rejected for a bad one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions import json_values as J
from userpulse.model import ENTITIES, RAW_TABLES
from userpulse.operators import records, responses
from userpulse.plans import elt, ingest
from userpulse.plans.common import warehouse_dir
from userpulse.session import ensure_checkpoint_dir
from userpulse.sources.tables import current_table, replace_table
from userpulse.sources.warehouse import Warehouse

OUTPUT = ("entity", "run_date", "batch_id", "pos", "verdict", "id", "record", "appended")


def judged_elements(judged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every element of the pages rejected for a record, with a verdict of its own: entity, run_date,
    batch_id, requested_at, pos, verdict, id (null if missing) and record."""
    pages = judged.where(F.col("verdict").isin("missing_id", "bad_type", "extra_field"))
    elements = pages.select("entity", "run_date", "batch_id", "requested_at", F.posexplode("records").alias("pos", "value"))
    record = J.as_object(F.col("value"))
    columns = F.coalesce(F.col("columns"), F.create_map().cast("map<string,string>"))
    return elements.join(F.broadcast(catalog), "entity", "left").select(
        "entity", "run_date", "batch_id", "requested_at", "pos",
        F.coalesce(J.record_problem(record, columns), F.lit("ok")).alias("verdict"), J.integer_id(record).alias("id"),
        F.coalesce(F.to_json("value"), F.lit("null")).alias("record"))


def choose_missing(elements: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """`elements` with `appended`: true for the latest good version of each id that its table lacks."""
    good = elements.where((F.col("verdict") == "ok") & F.col("entity").isin(list(tables)))
    latest = records.without_present(good, tables).groupBy("entity", "id").agg(F.max(records.version_order()).alias("latest"))
    chosen = latest.select("latest.batch_id", "latest.pos", F.lit(True).alias("chosen"))
    return elements.join(chosen, ["batch_id", "pos"], "left").withColumn("appended", F.col("chosen").isNotNull())


def salvage(wh: Warehouse, judged: DataFrame, catalog: DataFrame, run_id: str | None = None) -> DataFrame:
    """Append the good records of rejected pages that the raw tables lack, and keep the bad ones in
    the table `quarantine_records`. Returns every element with its verdict and whether it was appended.

    What to append is decided and written down first. So a run that stopped at any point is finished
    by another one with its `run_id`, which appends nothing twice and returns the same rows.
    The summaries take the records in when they are next rebuilt.
    """
    run_id = run_id or uuid.uuid4().hex
    ensure_checkpoint_dir(wh.spark)
    plan = wh.path(f"salvaged/{run_id}")
    decided = current_table(wh.spark, plan)
    if decided is None:
        elements = judged_elements(judged, catalog).checkpoint()
        replace_table(choose_missing(elements, {e: wh.read(RAW_TABLES[e]) for e in ENTITIES}).select(*OUTPUT), plan)
        decided = current_table(wh.spark, plan)
    replace_table(decided.where("verdict <> 'ok'").drop("appended"), wh.path("quarantine_records"))
    wanted = {r.entity for r in decided.where("appended").select("entity").distinct().collect()}  # the entities: a handful
    finished = {r.entity for r in wh.committed_runs(run_id).select("entity").distinct().collect()}
    for entity in sorted(wanted - finished):
        schema = wh.read(RAW_TABLES[entity]).schema
        rows = decided.where(F.col("appended") & (F.col("entity") == entity)).withColumn("value", F.parse_json("record"))
        elt.append_records(wh, RAW_TABLES[entity], entity, rows.withColumn("whole", records.kept_by_table({entity: schema})), schema, run_id)
    return decided


def rejected_record_salvage(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """Recover what is good in the rejected pages of the attempt log in `tables_dir`."""
    wh = Warehouse(spark, warehouse_dir(spark, warehouse))
    elt.adopt_raw_tables(wh, tables_dir)
    return salvage(wh, ingest.judged(spark, tables_dir), ingest.catalog(spark, tables_dir), run_id)
