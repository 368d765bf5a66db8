"""Judging logged REST responses: final attempts, page verdicts, availability,
load gates and the unnesting of good pages into records.

`api_responses` holds one row per HTTP attempt: entity, run_date, batch_id (one page
request), attempt (retries count up from 1), url, requested_at, status, body, error.
An attempt may be logged twice; such rows are identical.

`n_records` is the array length when a page with status 200 holds the array, else null
(a page with a bad status is not looked into).

A page is judged on its highest attempt. Verdicts, first that applies:
  bad_status          status is not exactly 200 (null, for a timeout, included)
  malformed           body is null or not one JSON object
  missing_collection  the key named like the entity is absent, null or not an array
  empty               the array has no element
  missing_id          an element is not an object, or its id is absent, null or not an integer
  bad_type            a field named like a column of the entity's raw table holds a value
                      that column cannot hold (see `functions.json_values.fits`)
  extra_field         a field that is no column of the entity's raw table
  ok
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userpulse.functions import json_values as J
from userpulse.model import column_kinds

VERDICT_ORDER = ["bad_status", "malformed", "missing_collection", "empty", "missing_id",
                 "bad_type", "extra_field", "ok"]


def entity_columns(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per entity with `columns`, a map of raw-table column name to column kind, and
    `fitting`, the pattern of record types that fit them.

    Built from table schemas (metadata only); its size is bounded by the number of
    entities and columns, so it is always safe to broadcast.
    """
    kinds = {entity: column_kinds(schema) for entity, schema in schemas.items()}
    rows = [(entity, columns, J.fitting_types(columns)) for entity, columns in kinds.items()]
    schema = "entity string, columns map<string,string>, fitting string"
    return spark.createDataFrame(rows, schema)


def by_batch(responses: DataFrame) -> DataFrame:
    """Attempts dealt by batch_id over the configured number of shuffle partitions.

    Everything per batch, from the choice of the last attempt to parsing its body, then
    runs on this one shuffle. The number is given, so that adaptive execution doesn't merge
    partitions that are small in bytes but slow to parse.
    """
    n = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return responses.repartition(n, "batch_id")


def final_attempts(responses: DataFrame) -> DataFrame:
    """The highest attempt of every batch (one row per batch_id).

    Over `by_batch`, it needs no further shuffle.
    """
    cols = [c for c in responses.columns if c != "batch_id"]
    best = F.max_by(F.struct(*cols), "attempt")
    return responses.groupBy("batch_id").agg(best.alias("_a")).select("batch_id", "_a.*")


def judge_pages(pages: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = (),
                schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Add `verdict`, `n_records`, `records` (the page's array as array<variant>) and the
    page's own keys named in `keep` (as variants). With the `schemas` of the entities' raw tables,
    add `whole` too: true if those surely store all records of the page unchanged.

    Row-level only: the catalog is one row per entity and is broadcast, and every
    check is a higher-order function over the parsed array, so nothing is exploded.
    Records are checked one by one only on pages where their common type leaves a doubt.
    """
    columns = F.coalesce(F.col("columns"), F.create_map().cast("map<string,string>"))
    envelope = J.parse_object(F.col("body"))
    with_catalog = pages.join(F.broadcast(catalog), "entity", "left")
    parsed = with_catalog.withColumn("_env", envelope).withColumn(
        "_all", F.try_element_at(F.col("_env"), F.col("entity"))).withColumn("records", J.as_array(F.col("_all")))
    one_by_one = F.transform(F.transform(F.col("records"), J.as_object), lambda rec: J.record_problem(rec, columns))
    parsed = parsed.withColumn("_problems", F.when(
        ~J.surely_fit(F.col("_all"), F.col("records"), columns, J.fitting_of(catalog)), one_by_one))
    problems = F.col("_problems")
    verdict = (F.when(F.col("status").isNull() | (F.col("status") != 200), "bad_status")
               .when(F.col("_env").isNull(), "malformed")
               .when(F.col("records").isNull(), "missing_collection")
               .when(F.size("records") == 0, "empty")
               .when(F.array_contains(problems, "missing_id"), "missing_id")
               .when(F.array_contains(problems, "bad_type"), "bad_type")
               .when(F.array_contains(problems, "extra_field"), "extra_field")
               .otherwise("ok"))
    whole = F.lit(False)
    for entity, schema in (schemas or {}).items():
        whole = F.when(F.col("entity") == entity, J.surely_kept(schema, F.col("_all"), F.col("records"))).otherwise(whole)
    return parsed.select(
        *pages.columns, verdict.alias("verdict"),
        F.when((F.col("status") == 200) & F.col("records").isNotNull(), F.size("records"))
        .cast("int").alias("n_records"),
        "records", *[F.try_element_at("_env", F.lit(k)).alias(k) for k in keep], *([whole.alias("whole")] if schemas else []))


def judged_batches(responses: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = (),
                   schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Every batch judged on its highest attempt (all columns of that attempt kept)."""
    return judge_pages(final_attempts(by_batch(responses)), catalog, keep, schemas)


def still_needed(judged: DataFrame) -> DataFrame:
    """Judged pages with the parts that a load uses: records of 'ok' pages, bodies of rejected ones."""
    return judged.withColumns({"body": F.when(~F.col("verdict").isin("ok", "empty"), F.col("body")),
                               "records": F.when(F.col("verdict") == "ok", F.col("records"))})


def response_validation(judged: DataFrame) -> DataFrame:
    return judged.select("entity", "run_date", "batch_id", "attempt", "status", "verdict",
                         "n_records")


class RejectedPages(ValueError):
    """Raised by strict validation when some pages were rejected."""


def require_no_rejects(judged: DataFrame) -> None:
    """Strict mode: fail when any page's verdict is neither 'ok' nor 'empty', naming the
    verdicts and how many pages had each (one small aggregate)."""
    counts = (judged.where(~F.col("verdict").isin("ok", "empty"))
              .groupBy("verdict").count().collect())
    if counts:
        detail = ", ".join(f"{r.verdict}: {r['count']}" for r in sorted(counts, key=lambda r: r.verdict))
        raise RejectedPages(f"rejected pages ({detail})")


def rejected_responses(judged: DataFrame) -> DataFrame:
    """Batches whose verdict is neither 'ok' nor 'empty', with the raw body and error."""
    return judged.where(~F.col("verdict").isin("ok", "empty")).select(
        "entity", "run_date", "batch_id", "attempt", "status", "verdict", "body", "error")


def unique_attempts(responses: DataFrame) -> DataFrame:
    """One row per (batch_id, attempt): an attempt logged twice counts once."""
    return (responses.groupBy("entity", "run_date", "batch_id", "attempt")
            .agg(F.any_value("status").alias("status"),
                 F.any_value("requested_at").alias("requested_at")))


def source_availability(responses: DataFrame) -> DataFrame:
    """Per entity and run_date: attempts, successes, failures and the last status.

    The last attempt is the latest by requested_at, then higher batch_id, then higher
    attempt; `available` is true only when its status is 200.
    """
    latest = F.struct("requested_at", "batch_id", "attempt")
    out = unique_attempts(responses).groupBy("entity", "run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 200).alias("ok_attempts"),
        F.max_by("status", latest).alias("last_status"))
    return out.select(
        "entity", "run_date", "attempts", "ok_attempts",
        (F.col("attempts") - F.col("ok_attempts")).alias("failed_attempts"),
        "last_status",
        F.coalesce(F.col("last_status") == 200, F.lit(False)).alias("available"))


def entity_run_gate(responses: DataFrame, judged: DataFrame, sources: DataFrame) -> DataFrame:
    """Per enabled entity and run: proceed when at least one page of the run is 'ok'.

    Each entity is decided on its own pages, so one failing entity never blocks another.
    """
    enabled = sources.where(F.col("enabled")).select("entity").distinct()
    ok = judged.where(F.col("verdict") == "ok").groupBy("entity", "run_date").agg(
        F.count(F.lit(1)).alias("ok_batches"), F.sum("n_records").alias("records"))
    avail = source_availability(responses).select("entity", "run_date", "available")
    return (avail.join(F.broadcast(enabled), "entity")
            .join(ok, ["entity", "run_date"], "left")
            .select("entity", "run_date", "available",
                    F.coalesce("ok_batches", F.lit(0)).alias("ok_batches"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    (F.coalesce("ok_batches", F.lit(0)) > 0).alias("proceed")))


def page_summary(judged: DataFrame) -> DataFrame:
    """Compact per-page result: entity, run_date, batch_id, requested_at, status, verdict,
    n_records and `ids` (the record ids of an 'ok' page, in array order). No bodies,
    so it is cheap to materialise once and reuse for several reports."""
    ids = F.transform(F.col("records"), J.checked_id)
    return judged.select("entity", "run_date", "batch_id", "requested_at", "status", "verdict",
                         "n_records", F.when(F.col("verdict") == "ok", ids).alias("ids"))


def ok_records(judged: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of every 'ok' page: entity, run_date, batch_id, requested_at, the page's
    columns `carried`, pos (0-based), id and the element as VARIANT (`value`)."""
    return (judged.where(F.col("verdict") == "ok")
            .select("entity", "run_date", "batch_id", "requested_at", *carried,
                    F.posexplode("records").alias("pos", "value"))
            .withColumn("id", J.checked_id(F.col("value"))))


def envelope_unnest(judged: DataFrame) -> DataFrame:
    """Records of every 'ok' page, each element kept whole as JSON text."""
    return ok_records(judged).select(
        "entity", "run_date", "batch_id", F.col("pos").cast("int").alias("pos"), "id",
        F.to_json("value").alias("record"))
