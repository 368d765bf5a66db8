"""The daily ELT job: validate every response page, quarantine rejects, stage good
pages as NDJSON, append their records to the raw tables, save cursors and rebuild
both per-user summaries.

Two modes:
  * as coded (`incremental=False`): every record of every good page is appended,
    even when its id is already in the table, so reruns grow the tables.
  * incremental: only ids absent from the raw table before the run are appended,
    each in its latest version, so a rerun appends nothing.

Of a record holding a value that its raw table has to round or drop (1.239 for a column with
two decimals), the original is kept beside the load too, whole, as JSON text
(`Warehouse.beside("originals")`).

Appends go through `sources.warehouse.Warehouse`, one load per entity and run. A
run has a `run_id`; starting it again with the same id skips the entities whose
load already committed, and a load that was written but not committed is never
read. So a stopped run can be restarted with nothing appended twice and nothing
lost. Once its pages are judged and staged, they are kept in the warehouse under the given
`run_id`, and a restart over the same attempts goes on from them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userpulse.model import ENTITIES, RAW_TABLES
from userpulse.operators import config, cursors, insights, records, responses, summary
from userpulse.plans.common import warehouse_dir
from userpulse.session import ensure_checkpoint_dir, fresh_dir, spread_for_cpu
from userpulse.sources import rest, staging
from userpulse.sources.tables import current_table, name_table, read_table, replace_table, stored, table_path
from userpulse.sources.warehouse import Warehouse


class StopRequested(Exception):
    """Raised by a step hook to stop a run part way (used to exercise restarts)."""


def bootstrap(spark: SparkSession, wh: Warehouse, sources: DataFrame) -> DataFrame:
    """Create every enabled entity's raw table that does not exist yet, with the
    columns of its `record_ddl`. Existing tables are never dropped or truncated.
    Returns the declared columns."""
    for row in sources.where(F.col("enabled")).select("entity", "raw_table", "record_ddl").collect():
        wh.create(row.raw_table, row.entity, spark.createDataFrame([], row.record_ddl).schema)
    return config.declared_columns(sources)


def raw_table_bootstrap(spark: SparkSession, tables_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    wh = Warehouse(spark, warehouse_dir(spark, warehouse))
    return bootstrap(spark, wh, read_table(spark, tables_dir, "entity_sources"))


def _enabled(sources: DataFrame) -> list[tuple[str, str]]:
    """(entity, raw_table) of enabled entities; configuration, a handful of rows."""
    rows = sources.where(F.col("enabled")).select("entity", "raw_table").collect()
    return sorted((r.entity, r.raw_table) for r in rows)


def run_elt(spark: SparkSession, wh: Warehouse, api_responses: DataFrame, sources: DataFrame,
            incremental: bool = False, run_id: str | None = None,
            on_step: Callable[[str], None] | None = None, dataset: str | None = None) -> DataFrame:
    """Run the ELT once over `api_responses`; returns one row per enabled entity. With `dataset`,
    both summaries can be queried there by name afterwards."""
    with wh.pinned():
        return _run_elt(spark, wh, api_responses, sources, incremental, run_id, on_step, dataset)


def _run_elt(spark: SparkSession, wh: Warehouse, api_responses: DataFrame, sources: DataFrame,
             incremental: bool, run_id: str | None,
             on_step: Callable[[str], None] | None, dataset: str | None) -> DataFrame:
    step = on_step or (lambda name: None)
    restartable, run_id = run_id is not None, run_id or uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    bootstrap(spark, wh, sources)
    enabled = _enabled(sources)
    schemas = {e: wh.read(t).schema for e, t in enabled}
    kept = wh.path(f"judged/{run_id}/{_input_mark(api_responses, schemas)}") if restartable else None
    before = current_table(spark, kept) if kept else None
    # A checkpoint keeps the pages spread as they were judged; a small table read back would
    # put them in one task, and their records cost more to check than their size tells.
    if before is None:
        catalog = responses.entity_columns(spark, schemas)
        judged = responses.still_needed(responses.judged_batches(api_responses, catalog, schemas=schemas)).checkpoint()
    else:
        judged = spread_for_cpu(before).checkpoint()
    step("validated")
    replace_table(responses.rejected_responses(judged), wh.path("quarantine_responses"))
    step("quarantined")
    pages = judged.where(F.col("entity").isin(list(schemas))).drop("body")
    if before is None:
        # Whole pages are moved to their places, which are fewer rows than their records.
        staging.stage_records(responses.ok_records(pages.repartitionByRange("entity", "run_date", "batch_id")),
                              wh.path("staging"), in_ranges=True)
        if kept:
            replace_table(judged, kept)
    step("staged")
    scratch = fresh_dir(spark, "elt-run")
    # Read back from there, an entity's pages lie in few partitions, so that its load has few files.
    pages = stored(pages.where(F.col("verdict") == "ok"), f"{scratch}/pages", "entity")
    good = responses.ok_records(pages, carried=("whole",)).withColumn(
        "whole", F.when(F.col("whole"), True).otherwise(records.kept_by_table(schemas)))
    finished = {r.entity for r in wh.committed_runs(run_id).select("entity").distinct().collect()}
    # One row per entity: which entities have an 'ok' page to load.
    loadable = {r.entity: r.odd for r in good.groupBy("entity")
                .agg(F.count_if(~F.col("whole")).alias("odd")).collect()}
    for entity, raw_table in enabled:
        if entity in finished or entity not in loadable:
            continue
        recs = good.where(F.col("entity") == entity)
        if incremental:
            fresh = records.without_present(recs, {entity: wh.read(raw_table)})
            recs = stored(records.latest_versions(fresh, carried=("whole",)).select("entity", "latest.*"), f"{scratch}/new-{entity}")
        append_records(wh, raw_table, entity, recs, schemas[entity], run_id, odd=loadable[entity] > 0,
                       before_commit=lambda e=entity: step(f"written:{e}"))
        step(f"appended:{entity}")
    cur = cursors.entity_cursors(judged).checkpoint()
    save_cursors(wh, cursors.run_cursors(judged), run_id)
    step("cursors")
    rebuild_summaries(spark, wh, dataset)
    step("summaries")
    return run_report(spark, wh, judged, run_id, enabled, cur).checkpoint()


def _input_mark(api_responses: DataFrame, schemas: dict[str, T.StructType]) -> str:
    """A name for what pages are judged by: all attempts, in any order, and the raw tables' columns."""
    row = F.xxhash64(*api_responses.columns).cast("decimal(38,0)")
    log = api_responses.agg(F.count(F.lit(1)), F.sum(row)).first()
    return hashlib.sha256(repr((*map(str, log), sorted((e, s.json()) for e, s in schemas.items()))).encode()).hexdigest()[:32]


def append_records(wh: Warehouse, raw_table: str, entity: str, recs: DataFrame, schema: T.StructType, run_id: str,
                   odd: bool = True, before_commit: Callable[[], None] | None = None) -> None:
    """Append records (entity, run_date, batch_id, pos, VARIANT `value`) to a raw table, with their pages
    beside them, and the originals of those that the table can't keep `whole`, if there are `odd` ones."""
    beside = {"pages": recs.groupBy("entity", "run_date", "batch_id").agg(F.count(F.lit(1)).alias("records"))}
    if odd:
        beside["originals"] = recs.where(~F.col("whole")).select(
            "entity", "run_date", F.col("batch_id").cast("string").alias("source"),
            F.col("pos").cast("int").alias("pos"), F.to_json("value").alias("record"))
    wh.append(raw_table, entity, records.as_table_rows(recs, schema), run_id, beside=beside, before_commit=before_commit)


def raw_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {e: wh.read(RAW_TABLES[e]) for e in ENTITIES}


def save_cursors(wh: Warehouse, found: DataFrame, run_id: str) -> None:
    """Add a run's cursors to the history of all runs, and rebuild the table of current ones."""
    history = wh.path("cursor_history")
    found.select(F.lit(run_id).alias("run_id"), F.lit(datetime.now(timezone.utc)).alias("saved_at"), "entity", "run_date",
                 "requested_at", "batch_id", "last_id", "max_id").write.mode("append").parquet(history)
    replace_table(cursors.saved_cursors(wh.spark.read.parquet(history)), wh.path("entity_cursors"))


def rebuild_summaries(spark: SparkSession, wh: Warehouse, dataset: str | None = None) -> None:
    """Replace both summary tables from the current raw tables.

    Both summaries derive from the same per-user rollups, so those are computed once
    (one row per user identity) and checkpointed; each summary is then one projection.
    """
    rollups = summary.joined_rollups(**raw_tables(wh)).checkpoint()
    key = ["user_id", "firstName", "lastName"]
    for name, measures in (("user_activity_summary", summary.summary_measures()),
                           ("user_activity_totals", summary.totals_measures())):
        version = replace_table(rollups.select(*key, *measures), wh.path(name))
        if dataset:
            name_table(spark, version, dataset, name)


def run_report(spark: SparkSession, wh: Warehouse, judged: DataFrame, run_id: str,
               enabled: list[tuple[str, str]], run_cursors: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(e,) for e, _ in enabled], "entity string")
    pages = judged.groupBy("entity").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("verdict") == "ok").alias("ok_batches"))
    appended = wh.committed_runs(run_id).groupBy("entity").agg(
        F.sum("records").alias("records_appended"))
    cur = run_cursors.select("entity", "last_id", "max_id")
    return (names.join(pages, "entity", "left").join(appended, "entity", "left")
            .join(cur, "entity", "left")
            .select("entity",
                    F.coalesce("batches", F.lit(0)).alias("batches"),
                    F.coalesce("ok_batches", F.lit(0)).alias("ok_batches"),
                    (F.coalesce("batches", F.lit(0)) - F.coalesce("ok_batches", F.lit(0)))
                    .alias("rejected_batches"),
                    F.coalesce("records_appended", F.lit(0)).cast("bigint").alias("records_appended"),
                    "last_id", "max_id"))


def adopt_raw_tables(wh: Warehouse, tables_dir: str) -> None:
    """Make the raw tables stored in `tables_dir` the starting content of the
    warehouse's raw tables, without copying them."""
    for entity in ENTITIES:
        if not wh.exists(RAW_TABLES[entity]):
            wh.adopt(RAW_TABLES[entity], entity, table_path(tables_dir, RAW_TABLES[entity]))


def _prepared(spark: SparkSession, tables_dir: str, warehouse: str | None) -> Warehouse:
    wh = Warehouse(spark, warehouse_dir(spark, warehouse))
    adopt_raw_tables(wh, tables_dir)
    return wh


def daily_elt_run(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """The as-coded daily run over the attempt log in `tables_dir`."""
    wh = _prepared(spark, tables_dir, warehouse)
    return run_elt(spark, wh, read_table(spark, tables_dir, "api_responses"),
                   read_table(spark, tables_dir, "entity_sources"), incremental=False,
                   run_id=run_id)


def incremental_elt_run(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """The documented daily run: only ids new to each raw table are appended."""
    wh = _prepared(spark, tables_dir, warehouse)
    return run_elt(spark, wh, read_table(spark, tables_dir, "api_responses"),
                   read_table(spark, tables_dir, "entity_sources"), incremental=True,
                   run_id=run_id)


def elt_restart_after_stop(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                           stop_at: str = "written:posts") -> DataFrame:
    """Stop an incremental run at `stop_at` (a step name) and restart it to completion.

    The default stops after the posts load is written but before it is committed,
    after the carts load has committed. Returns the restarted run's report, which
    counts what both attempts appended.
    """
    wh = _prepared(spark, tables_dir, warehouse)
    run_id = uuid.uuid4().hex
    api = read_table(spark, tables_dir, "api_responses")
    sources = read_table(spark, tables_dir, "entity_sources")

    def stop(name: str) -> None:
        if name == stop_at:
            raise StopRequested(name)

    try:
        run_elt(spark, wh, api, sources, incremental=True, run_id=run_id, on_step=stop)
    except StopRequested:
        pass
    return run_elt(spark, wh, api, sources, incremental=True, run_id=run_id)


def totals_change_report(spark: SparkSession, tables_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Day-over-day view: run the incremental daily load over the attempt log, then
    compare the documented totals of the raw tables before and after it, per user."""
    wh = _prepared(spark, tables_dir, warehouse)
    before = summary.user_activity_totals(**raw_tables(wh)).checkpoint()
    run_elt(spark, wh, read_table(spark, tables_dir, "api_responses"),
            read_table(spark, tables_dir, "entity_sources"), incremental=True)
    after = current_table(spark, wh.path("user_activity_totals"))
    return insights.totals_changes(before, after)


def take_back(spark: SparkSession, wh: Warehouse, sources: DataFrame, run_date: date | None = None,
              run_id: str | None = None) -> DataFrame:
    """Remove what the loads appended for `run_date` (by default the last one that appended
    anything) from all raw tables, and restore cursors and summaries as if it had never run.

    Returns per enabled entity: run_date, rows_before, removed and rows_after. Rows leave all
    tables at once. A call that stopped part way is finished by another one with its `run_id`,
    which reports what both removed.
    """
    ensure_checkpoint_dir(spark)
    run_id = run_id or uuid.uuid4().hex
    mine = lambda: wh.loads().where((F.col("run_id") == run_id) & (F.col("kind") == "withdraw"))
    begun = mine().agg(F.max("run_date")).first()[0]
    loaded = wh.beside("pages").where("records > 0").select("run_date").union(
        wh.beside("sources").where("records > 0").select("run_date"))
    run_date = begun or run_date or loaded.agg(F.max("run_date")).first()[0]
    if run_date and not begun:
        wh.withdraw(run_date, run_id)
    history = wh.path("cursor_history")
    if run_date and wh._fs_exists(history) and spark.read.parquet(history).where(F.col("run_id") == run_id).isEmpty():
        save_cursors(wh, spark.createDataFrame([(None, run_date, None, None, None, None)],
                                               "entity string, run_date date, requested_at timestamp, batch_id bigint, "
                                               "last_id bigint, max_id bigint"), run_id)
    elif run_date and wh._fs_exists(history):
        replace_table(cursors.saved_cursors(spark.read.parquet(history)), wh.path("entity_cursors"))
    rebuild_summaries(spark, wh)
    removed = {r.entity: -r.n for r in mine().groupBy("entity").agg(F.sum("records").alias("n")).collect()}
    rows = []
    for entity, raw_table in _enabled(sources):
        after, gone = wh.read(raw_table).count(), removed.get(entity, 0)
        rows.append((entity, run_date, after + gone, gone, after))
    return spark.createDataFrame(rows, "entity string, run_date date, rows_before bigint, removed bigint, rows_after bigint")


def run_rollback(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The daily run over the attempt log in `tables_dir`, and then its last run date taken back."""
    wh = _prepared(spark, tables_dir, warehouse)
    sources = read_table(spark, tables_dir, "entity_sources")
    run_elt(spark, wh, read_table(spark, tables_dir, "api_responses"), sources)
    return take_back(spark, wh, sources)


def fetch_to_summary(spark: SparkSession, wh: Warehouse, sources: DataFrame, base_url: str, run_date: str,
                     run_id: str | None = None, dataset: str | None = None, incremental: bool = False,
                     fetch: rest.Fetch | None = None, **fetch_options) -> DataFrame:
    """The whole daily job: fetch every page of every enabled entity from the API at `base_url`,
    judge and load them, and return the new user activity summary in dashboard order.

    An entity whose pages fail doesn't keep the others from loading. Pages never obtained are
    written to the table `missing_pages`. A run that stopped at any point goes on under its
    `run_id`: it asks only for pages that it still lacks, and appends nothing twice.
    """
    run_id = run_id or uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    log, pages = rest.extract_pages(spark, sources, base_url, run_date, wh.path(f"attempts/{run_id}"), fetch, **fetch_options)
    replace_table(rest.missing_pages(sources, pages).select(
        F.lit(run_id).alias("run_id"), F.to_date(F.lit(run_date)).alias("run_date"), "*"), wh.path("missing_pages"))
    run_elt(spark, wh, log, sources, incremental, run_id, dataset=dataset)
    return current_table(spark, wh.path("user_activity_summary")).orderBy(*summary.summary_order())


def fetch_to_summary_run(spark: SparkSession, tables_dir: str, base_url: str, run_date: str,
                         warehouse: str | None = None, run_id: str | None = None, dataset: str = "userpulse") -> DataFrame:
    """`fetch_to_summary` for the entities configured in `tables_dir`; both summaries can be queried in `dataset`."""
    wh = Warehouse(spark, warehouse_dir(spark, warehouse))
    return fetch_to_summary(spark, wh, read_table(spark, tables_dir, "entity_sources"), base_url, run_date, run_id, dataset)


def compact_tables(wh: Warehouse, sources: DataFrame) -> DataFrame:
    """Merge the small files of every enabled entity's raw table, without changing a row: table_name,
    rows, and the data files before and after.

    A table's few new files keep only few cores busy, so all tables are merged at the same time.
    """
    enabled, rows = _enabled(sources), []
    with ThreadPoolExecutor(max(1, len(enabled))) as pool:
        running = [pool.submit(inheritable_thread_target(wh.spark)(Warehouse(wh.spark, wh.root).merge_files), t) for _, t in enabled]
    for (entity, raw_table), merged in zip(enabled, running):
        before = wh.data_files(raw_table)
        wh.use_merged(raw_table, entity, merged.result())
        rows.append((raw_table, wh.read(raw_table).count(), before, wh.data_files(raw_table)))
    return wh.spark.createDataFrame(rows, "table_name string, rows bigint, files_before bigint, files_after bigint")


def warehouse_compaction(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The daily run over the attempt log in `tables_dir`, and then its raw tables compacted."""
    wh = _prepared(spark, tables_dir, warehouse)
    sources = read_table(spark, tables_dir, "entity_sources")
    run_elt(spark, wh, read_table(spark, tables_dir, "api_responses"), sources)
    return compact_tables(wh, sources)
