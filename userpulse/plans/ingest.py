"""Jobs over the REST attempt log: validation, quarantine, availability, gates,
unnesting, NDJSON staging, cursors, new records, current state and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.model import ENTITIES, RAW_TABLES
from userpulse.operators import audits, cursors, landing, records, responses, trend
from userpulse.plans.common import raw, warehouse_dir
from userpulse.plans.state import CurrentStateStore
from userpulse.sources import staging
from userpulse.session import ensure_checkpoint_dir
from userpulse.sources.tables import read_table, replace_table


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column kinds of each entity's raw table, read from the tables' schemas."""
    schemas = {e: read_table(spark, tables_dir, RAW_TABLES[e]).schema for e in ENTITIES}
    return responses.entity_columns(spark, schemas)


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch judged on its highest attempt."""
    return responses.judged_batches(attempts(spark, tables_dir), catalog(spark, tables_dir))


def response_validation(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Verdict of every page. With `strict`, raise `RejectedPages` if any page was rejected
    (bad status, malformed, missing collection or id, bad type or unknown field)."""
    j = judged(spark, tables_dir)
    if strict:
        responses.require_no_rejects(j)
    return responses.response_validation(j)


def rejected_responses(spark: SparkSession, tables_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Write the quarantine table of rejected pages and return it."""
    path = replace_table(responses.rejected_responses(judged(spark, tables_dir)),
                         f"{warehouse_dir(spark, warehouse)}/quarantine_responses")
    return spark.read.parquet(path)


def source_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.source_availability(attempts(spark, tables_dir))


def entity_run_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.entity_run_gate(attempts(spark, tables_dir), judged(spark, tables_dir),
                                     read_table(spark, tables_dir, "entity_sources"))


def envelope_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.envelope_unnest(judged(spark, tables_dir))


def ndjson_staging(spark: SparkSession, tables_dir: str,
                   staging_dir: str | None = None) -> DataFrame:
    """Stage every 'ok' page's records as NDJSON, one output per entity and run date."""
    ensure_checkpoint_dir(spark)
    root = staging_dir or f"{warehouse_dir(spark, None)}/staging"
    return staging.stage_records(responses.ok_records(judged(spark, tables_dir)), root)


def entity_cursors(spark: SparkSession, tables_dir: str,
                   warehouse: str | None = None) -> DataFrame:
    """Compute and save the per-entity cursors as a table; return them."""
    path = replace_table(cursors.entity_cursors(judged(spark, tables_dir)),
                         f"{warehouse_dir(spark, warehouse)}/entity_cursors")
    return spark.read.parquet(path)


def cursor_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursors.cursor_replay(attempts(spark, tables_dir), judged(spark, tables_dir))


def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.new_records(responses.ok_records(judged(spark, tables_dir)),
                               raw(spark, tables_dir))


def current_state_upsert(spark: SparkSession, tables_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Merge every 'ok' page into the keyed current-state table; return its contents."""
    store = CurrentStateStore(spark, f"{warehouse_dir(spark, warehouse)}/current_state")
    store.merge(judged(spark, tables_dir))
    return store.view()


def load_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit per entity and run. The page summary is materialised once (checkpoint) and
    feeds every branch of the report."""
    ensure_checkpoint_dir(spark)
    pages = responses.page_summary(judged(spark, tables_dir)).checkpoint()
    return audits.load_audit_report(pages, raw(spark, tables_dir))


def page_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each collection, as announced by its pages, every run received."""
    pages = responses.judged_batches(attempts(spark, tables_dir), catalog(spark, tables_dir), ("total", "skip"))
    return audits.page_coverage(pages)


def daily_activity_trend(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the dashboard's day-by-day trend table from the attempt log and return it."""
    path = replace_table(trend.daily_activity_trend(attempts(spark, tables_dir), judged(spark, tables_dir)),
                         f"{warehouse_dir(spark, warehouse)}/daily_activity_trend")
    return spark.read.parquet(path)


def freshness_sla_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.freshness_sla_report(judged(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field profile of response records and landed lines against the raw tables."""
    final = responses.final_attempts(attempts(spark, tables_dir))
    lines = landing.parsed_lines(read_table(spark, tables_dir, "landed_lines"))
    elements = responses_elements_union(final, lines)
    return audits.field_profile(elements, catalog(spark, tables_dir))


def responses_elements_union(final: DataFrame, lines: DataFrame) -> DataFrame:
    landed = lines.where(F.col("record").isNotNull()).select("entity", "value")
    return audits.response_elements(final).unionByName(landed)
