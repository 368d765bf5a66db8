"""Loading staged NDJSON into raw tables whose columns are found in the data.

Every load is written with the types that its own records need, and its column profile beside it.
Reading puts the loads together: a column has the type that all records need, and is null
in loads that didn't have it. So nothing is rewritten when a column appears or widens.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.operators import inference
from userpulse.plans import ingest
from userpulse.plans.common import warehouse_dir
from userpulse.session import ensure_checkpoint_dir
from userpulse.sources.staging import read_staged
from userpulse.sources.warehouse import Warehouse

PREFIX = "inferred_"


def load_staged(wh: Warehouse, staging: str, run_id: str | None = None) -> None:
    """Append the staged runs under `staging` that are not loaded yet to one table per entity,
    `inferred_<entity>`. Repeats stay. A stopped call is repeated under its `run_id`."""
    run_id = run_id or uuid.uuid4().hex
    ensure_checkpoint_dir(wh.spark)
    done = wh.beside("sources").where(F.col("path") == staging).select("entity", "run_date")
    lines = read_staged(wh.spark, staging).join(F.broadcast(done), ["entity", "run_date"], "left_anti")
    records = lines.select("entity", "run_date", F.parse_json("line").alias("value"))
    profile = inference.column_profile(records).checkpoint()
    runs = records.groupBy("entity", "run_date").agg(F.count(F.lit(1)).alias("records")).checkpoint()
    columns: dict[str, dict[str, str]] = {r.entity: {} for r in runs.select("entity").distinct().collect()}
    for column in profile.orderBy("entity", "column_name").collect():
        columns[column.entity][column.column_name] = inference.column_type(column)
    for entity, types in sorted(columns.items()):
        mine = F.col("entity") == entity
        rows = records.where(mine).withColumn("fields", F.try_variant_get("value", "$", "map<string,variant>"))
        rows = rows.select(*[inference.column_value(name, kind) for name, kind in types.items()], F.col("run_date").alias("_run_date"))
        wh.append(PREFIX + entity, entity, rows, run_id, beside={
            "columns": profile.where(mine), "sources": runs.where(mine).withColumn("path", F.lit(staging))})


def read_inferred(wh: Warehouse, entity: str) -> DataFrame:
    """The table of an entity, with every column that any load had, in name order."""
    profiles = wh.beside("columns").where(F.col("entity") == entity).checkpoint()
    types = {c.column_name: inference.column_type(c) for c in inference.merged_profile(profiles).collect()}
    loads: dict[str, dict[str, str]] = {path: {} for path in wh.load_paths(PREFIX + entity)}
    for c in profiles.collect():  # one row per load and column
        loads[c.load][c.column_name] = inference.column_type(c)
    alike: dict[tuple, list[str]] = {}  # loads with the same columns are read together
    for path, own in loads.items():
        alike.setdefault(tuple(sorted(own.items())), []).append(path)
    parts = []
    for own, paths in alike.items():
        had = dict(own)
        parts.append(wh.spark.read.parquet(*paths).select(*[
            inference.widened(name, had[name], kind) if name in had else F.lit(None).cast(kind).alias(name)
            for name, kind in sorted(types.items())]))
    return reduce(DataFrame.union, parts)


def inferred_columns(wh: Warehouse) -> DataFrame:
    """Per entity and column of the inferred tables: kind, the table's rows, and how many hold a value."""
    rows = wh.beside("sources").join(wh.loads().where(F.col("raw_table").startswith(PREFIX)).select(F.col("path").alias("load")), "load").groupBy(
        "entity").agg(F.sum("records").alias("rows"))
    profile = inference.merged_profile(wh.beside("columns"))
    return profile.join(rows, "entity").select(
        "entity", "column_name", inference.column_kind().alias("kind"), "rows", sum(F.col(k) for k in inference.KINDS).alias("non_null"))


def inferred_raw_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage the good pages of the attempt log, load them without declared columns, and tell what was found."""
    wh = Warehouse(spark, warehouse_dir(spark, warehouse))
    staging = wh.path("staging")
    ingest.ndjson_staging(spark, tables_dir, staging)
    load_staged(wh, staging)
    return inferred_columns(wh)
