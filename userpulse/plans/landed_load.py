"""Loading landed NDJSON files into the raw tables: a recurring file stream and a
batch backfill of the whole landing folder.

A file loads whole or not at all: every non-blank line must be 'ok' (see
`operators.landing`), otherwise nothing of it is appended. Of records with a value that a raw
table has to round or drop, the originals are kept beside the load too. Loads are committed in
the warehouse together with the paths they came from. Stream and backfill both leave
out what either has taken before, so no file is appended twice, in whatever order they run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions import json_values as J
from userpulse.model import RAW_TABLES
from userpulse.operators import landing, records
from userpulse.operators.responses import entity_columns
from userpulse.session import ensure_checkpoint_dir
from userpulse.sources.landing_files import read_landing_lines, stream_landing_lines
from userpulse.sources.warehouse import Warehouse
from userpulse.streaming.changelog import run_available_now

REPORT_SCHEMA = ("entity string, path string, line_no int, id bigint, userId bigint, "
                 "firstName string, lastName string, totalProducts bigint, totalQuantity bigint, "
                 "total decimal(18,2), reactions bigint, completed boolean")


def _catalog(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return entity_columns(spark, {e: wh.read(t).schema for e, t in RAW_TABLES.items()})


def judged_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """All lines with entity, `blank`, verdict and parsed `value`. They are parsed once and
    kept, as values only: files are judged by them before any line is taken."""
    ensure_checkpoint_dir(lines.sparkSession)
    return landing.parsed_lines(lines, catalog, keep_blank=True, spread=False).select(
        "entity", "path", "line_no", "blank", "verdict", "value").checkpoint()


def accepted_lines(judged: DataFrame) -> DataFrame:
    """Non-blank lines of files whose every non-blank line is 'ok' (and that have one)."""
    files = judged.groupBy("path").agg(
        F.count_if(~F.col("blank")).alias("_lines"),
        F.count_if(~F.col("blank") & (F.col("verdict") != "ok")).alias("_bad"))
    good = files.where((F.col("_lines") > 0) & (F.col("_bad") == 0)).select("path")
    return judged.where(~F.col("blank")).join(good, "path", "left_semi")


def load_accepted(spark: SparkSession, wh: Warehouse, accepted: DataFrame, run_id: str,
                  report_dir: str) -> None:
    """Append accepted lines to their raw tables (one committed load per entity) and
    write the report rows. Entities already committed under `run_id` are skipped."""
    # Materialise before any append: the inputs may be defined against the load log,
    # which the appends below change.
    ensure_checkpoint_dir(spark)
    schemas = {e: wh.read(t).schema for e, t in RAW_TABLES.items()}
    accepted = accepted.withColumns({"whole": records.kept_by_table(schemas),
                                     "run_date": landing.path_run_date(F.col("path"))}).checkpoint()
    done = {r.entity for r in wh.committed_runs(run_id).select("entity").distinct().collect()}
    for entity, table in sorted(RAW_TABLES.items()):
        if entity in done:
            continue
        rows = accepted.where(F.col("entity") == entity)
        if rows.isEmpty():
            continue
        files = rows.groupBy("entity", "run_date", "path").agg(F.count(F.lit(1)).alias("records"))
        originals = rows.where(~F.col("whole")).select(
            "entity", "run_date", F.col("path").alias("source"), F.col("line_no").alias("pos"), F.to_json("value").alias("record"))
        wh.append(table, entity, records.as_table_rows(rows, schemas[entity]), run_id,
                  beside={"sources": files, "originals": originals})
    report = accepted.withColumn("record", J.as_object(F.col("value"))).select(
        "entity", "path", "line_no", *landing.landed_record_columns(F.col("record")))
    report.write.mode("overwrite").parquet(f"{report_dir}/{run_id}")


def load_new_files(spark: SparkSession, wh: Warehouse, lines: DataFrame, catalog: DataFrame,
                   run_id: str, report_dir: str) -> None:
    """Load those files of `lines` whose path no other run has loaded or judged.

    A run that stopped part way is repeated under its `run_id`: its own files count as new,
    and the entities that it has committed are skipped.
    """
    seen = wh.beside("sources", except_run=run_id).select("path")
    judged_log = f"{wh.root}/_landing_judged"
    if _exists(spark, judged_log):
        judged = spark.read.schema("path string, run_id string").parquet(judged_log)
        seen = seen.unionByName(judged.where(~F.col("run_id").eqNullSafe(F.lit(run_id))).select("path"))
    # Kept before any append, as what was seen is read from the load log.
    judged = judged_lines(lines.join(seen, "path", "left_anti"), catalog)
    load_accepted(spark, wh, accepted_lines(judged), run_id, report_dir)
    judged.select("path", F.lit(run_id).alias("run_id")).distinct().write.mode("append").parquet(judged_log)


def landing_stream_once(spark: SparkSession, landing_root: str, wh: Warehouse,
                        checkpoint: str, report_dir: str) -> None:
    """One available-now run of the landing stream: load every file that appeared
    since the last run, then stop. Restarting resumes from `checkpoint`."""
    catalog = _catalog(spark, wh)
    query_tag = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]

    def on_batch(lines: DataFrame, epoch_id: int) -> None:
        load_new_files(spark, wh, lines, catalog, f"landing-stream-{query_tag}-{epoch_id}", report_dir)

    run_available_now(stream_landing_lines(spark, landing_root), checkpoint, "append", on_batch)


def backfill_once(spark: SparkSession, landing_root: str, wh: Warehouse,
                  report_dir: str, run_id: str | None = None) -> DataFrame:
    """Load every file of the landing folder whose path was never processed.

    Paths already loaded (committed with their load) or already judged unloadable
    are skipped, so a path landed twice is only ever taken from its first landing.
    Returns the rows appended by this run.
    """
    run_id = run_id or uuid.uuid4().hex
    lines = read_landing_lines(spark, landing_root)
    load_new_files(spark, wh, lines, _catalog(spark, wh), run_id, report_dir)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{report_dir}/{run_id}")


def entity_load_history(wh: Warehouse) -> DataFrame:
    """Per entity and run date, what is committed to the raw tables: records, and the pages
    and landed files that they came in. Tables adopted as they were don't count."""
    pages = wh.beside("pages").select("entity", "run_date", "records", F.lit(1).alias("pages"), F.lit(0).alias("files"))
    files = wh.beside("sources").select("entity", "run_date", "records", F.lit(0).alias("pages"), F.lit(1).alias("files"))
    return pages.union(files).groupBy("entity", "run_date").agg(
        *[F.sum(c).alias(c) for c in ("records", "pages", "files")])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def appended_rows(spark: SparkSession, report_dir: str) -> DataFrame:
    """All rows appended by the landing loads that reported into `report_dir`."""
    if not _exists(spark, report_dir):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).option("recursiveFileLookup", "true").parquet(report_dir)
