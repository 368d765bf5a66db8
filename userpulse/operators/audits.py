"""Operational reports over the attempt log: per-run load audit, freshness against the
dashboard deadline, and the field profile of what actually arrives (schema drift)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions import json_values as J
from userpulse.operators.records import without_present

# The dashboard meeting is at 08:00 WIB (UTC+7), i.e. 01:00 UTC on the day after a run.
DEADLINE_HOUR_UTC = 1


def deadline_micros(run_date: Column) -> Column:
    """Microseconds since the epoch of 01:00 UTC on the day after `run_date`,
    independent of the session time zone."""
    day_after = F.unix_date(F.date_add(run_date, 1)).cast("bigint")
    return (day_after * 86_400 + DEADLINE_HOUR_UTC * 3_600) * 1_000_000


def load_audit_report(pages_summary: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per entity and run: pages by verdict, records, distinct ids and ids new to the raw table.

    Reads the compact page summary (`responses.page_summary`), not the bodies.
    """
    records = pages_summary.select("entity", "run_date", F.explode("ids").alias("id"))
    pages = pages_summary.groupBy("entity", "run_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("verdict") == "ok").alias("ok_batches"),
        F.count_if(F.col("verdict") == "empty").alias("empty_batches"))
    # One per-id aggregate feeds the record counts, the distinct ids and the new ids, so
    # the records are exploded once and the aggregate's shuffle is reused.
    ids = records.groupBy("entity", "run_date", "id").agg(F.count(F.lit(1)).alias("_n"))
    rec = ids.groupBy("entity", "run_date").agg(F.sum("_n").alias("records"),
                                                 F.count(F.lit(1)).alias("distinct_ids"))
    newc = without_present(ids, tables).groupBy(
        "entity", "run_date").agg(F.count(F.lit(1)).alias("new_ids"))
    key = ["entity", "run_date"]
    return (pages.join(rec, key, "left").join(newc, key, "left")
            .select(*key, "batches", "ok_batches", "empty_batches",
                    (F.col("batches") - F.col("ok_batches") - F.col("empty_batches"))
                    .alias("rejected_batches"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "distinct_ids", "new_ids")]))


def freshness_sla_report(judged: DataFrame) -> DataFrame:
    """Per entity and run: whether every page's final attempt was requested before the
    deadline with an 'ok' or 'empty' verdict, and how late the last one was."""
    deadline = deadline_micros(F.col("run_date"))
    before = F.unix_micros("requested_at") < deadline
    out = judged.withColumn("_before", before).groupBy("entity", "run_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.max("requested_at").alias("last_attempt_at"),
        F.count_if((F.col("verdict") == "ok") & F.col("_before")).alias("ok_by_deadline"),
        F.bool_and(F.col("verdict").isin("ok", "empty") & F.col("_before")).alias("on_time"))
    late_us = F.unix_micros("last_attempt_at") - deadline
    return out.select(
        "entity", "run_date", "batches", "last_attempt_at", "ok_by_deadline",
        F.coalesce("on_time", F.lit(False)).alias("on_time"),
        F.when(late_us > 0, F.floor(late_us / 60_000_000)).otherwise(0).cast("bigint")
        .alias("lateness_minutes"))


def field_profile(elements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per entity and top-level field: how many records hold it, the JSON types seen,
    whether the raw table has such a column and how many values it cannot hold.

    `elements` has `entity` and `value` (one JSON record as VARIANT). The explode is
    per field of each record and feeds a partial aggregation.
    """
    fields = (elements.select("entity", F.explode(J.as_object(F.col("value"))).alias("field", "v"))
              .join(F.broadcast(catalog), "entity", "left")
              .select("entity", "field", J.json_kind(F.col("v")).alias("kind"),
                      F.try_element_at(F.col("columns"), F.col("field")).alias("col_kind"),
                      "v"))
    return fields.groupBy("entity", "field").agg(
        F.bool_or(F.col("col_kind").isNotNull()).alias("in_table"),
        F.count(F.lit(1)).alias("records"),
        F.sort_array(F.collect_set("kind")).alias("json_types"),
        F.count_if(F.col("col_kind").isNotNull() & ~J.fits(F.col("col_kind"), F.col("v")))
        .alias("mismatched"))


def response_elements(responses_final: DataFrame) -> DataFrame:
    """Every element of the entity's array in final attempts with status 200 whose body
    parses and holds that array (whatever the page's verdict)."""
    env = J.parse_object(F.col("body"))
    arr = J.as_array(F.try_element_at(env, F.col("entity")))
    return (responses_final.where(F.col("status") == 200)
            .select("entity", F.explode(arr).alias("value")))


def page_coverage(judged: DataFrame) -> DataFrame:
    """Per entity and run: records that the API announced, and how many were received.

    `judged` has the pages' own `total` and `skip`. The latest 'ok' or 'empty' page with a
    usable total announces the size; 'ok' pages cover positions from their skip on (0 when
    unusable), and a position covered twice counts once. Counts are null without an
    announcement.
    """
    def count(name: str) -> Column:
        value = F.when(J.json_kind(F.col(name)) == "integer", F.try_variant_get(F.col(name), "$", "bigint"))
        return F.when(value >= 0, value)

    good = F.col("verdict").isin("ok", "empty")
    pages = judged.select("entity", "run_date", "batch_id", "requested_at", "verdict", "n_records",
                          F.when(good, count("total")).alias("total"), F.coalesce(count("skip"), F.lit(0)).alias("skip"))
    runs = pages.groupBy("entity", "run_date").agg(F.max_by(
        "total", F.when(F.col("total").isNotNull(), F.struct("requested_at", "batch_id"))).alias("announced"))
    # Overlaps are found from the pages' first and last positions, in order: each page adds
    # what lies beyond the farthest position covered before it.
    covered = pages.where("verdict = 'ok'").join(runs, ["entity", "run_date"]).where("skip < announced").select(
        "entity", "run_date", "batch_id", "skip",
        F.least(F.col("announced") - F.col("skip"), F.col("n_records").cast("long")).alias("n"))
    end = F.col("skip") + F.col("n")
    before = Window.partitionBy("entity", "run_date").orderBy("skip", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(end - F.greatest("skip", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    received = covered.withColumn("added", added).groupBy("entity", "run_date").agg(F.sum("added").alias("_received"))
    got = F.when(F.col("announced").isNotNull(), F.coalesce("_received", F.lit(0)))
    return runs.join(received, ["entity", "run_date"], "left").select(
        "entity", "run_date", "announced", got.alias("received"), (F.col("announced") - got).alias("missing"),
        F.coalesce(F.col("announced") == got, F.lit(False)).alias("complete"))
