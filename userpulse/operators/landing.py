"""Judging NDJSON files in the landing folder, line by line and file by file.

Landed files live at `landing/<entity>/dt=<run date>/<name>.json`. A line is cleaned
(leading byte-order mark and trailing white space, carriage returns included,
removed); an empty cleaned line is blank and ignored. A non-blank line is judged:
'malformed' unless it is one JSON object, then 'missing_id', 'bad_type',
'extra_field' against the entity's raw table exactly as response pages are, else 'ok'.
A landing (path, landed_at) loads only when it is the path's first landing and every
non-blank line is 'ok'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions import json_values as J
from userpulse.model import LANDED_RECORD_FIELDS
from userpulse.operators.audits import deadline_micros
from userpulse.session import spread_for_cpu


def path_entity(path: Column) -> Column:
    """The folder name after 'landing/'."""
    return F.regexp_extract(path, r"landing/([^/]+)/", 1)


def path_run_date(path: Column) -> Column:
    """The date after 'dt=' in the path."""
    return F.to_date(F.regexp_extract(path, r"dt=(\d{4}-\d{2}-\d{2})", 1))


def clean_line(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\s+$", "")


def parsed_lines(lines: DataFrame, catalog: DataFrame | None = None,
                 keep_blank: bool = False, spread: bool = True) -> DataFrame:
    """Non-blank lines with entity, the parsed `value` (VARIANT), `record` (the object's
    fields, null unless one JSON object) and, given a catalog, `verdict`.

    With `keep_blank`, blank lines stay too, flagged by `blank` (their verdict is null). Without `spread`,
    lines are parsed in the partitions that they come in."""
    cleaned = (spread_for_cpu(lines) if spread and not lines.isStreaming else lines).withColumn(
        "_text", clean_line(F.col("line")))
    cleaned = (cleaned.withColumn("blank", F.col("_text") == "") if keep_blank
               else cleaned.where(F.col("_text") != ""))
    out = (cleaned.withColumn("entity", path_entity(F.col("path")))
           .withColumn("value", J.parse_whole(F.col("_text")))
           .withColumn("record", J.as_object(F.col("value"))))
    if catalog is None:
        return out.drop("_text")
    columns = F.coalesce(F.col("columns"), F.create_map().cast("map<string,string>"))
    verdict = (F.when(F.col("_text") == "", F.lit(None).cast("string"))
               .when(F.col("record").isNull(), "malformed")
               .when(J.surely_fit(F.col("value"), F.array("value"), columns, J.fitting_of(catalog)), "ok")
               .otherwise(F.coalesce(J.record_problem(F.col("record"), columns), F.lit("ok"))))
    return (out.join(F.broadcast(catalog), "entity", "left")
            .withColumn("verdict", verdict).drop("_text", "columns", "fitting"))


def landed_line_parse(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per non-blank landed line with its verdict, id and (when ok) userId."""
    p = parsed_lines(lines, catalog)
    has_id = ~F.col("verdict").isin("malformed", "missing_id")
    user_id = F.try_variant_get(F.try_element_at(F.col("record"), F.lit("userId")), "$", "bigint")
    return p.select("entity", "path", "landed_at", "line_no", "verdict",
                    F.when(has_id, J.integer_id(F.col("record"))).alias("id"),
                    F.when(F.col("verdict") == "ok", user_id).alias("userId"))


def landed_file_validation(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per landing (path, landed_at): line counts and the file's verdict.

    Verdicts, first that applies: 'duplicate' (the path landed earlier), 'empty' (no
    non-blank line), 'rejected' (a bad line), 'ok'. first_problem is the verdict of
    the lowest-numbered bad line.
    """
    judged = parsed_lines(lines, catalog, keep_blank=True)
    bad = ~F.col("blank") & (F.col("verdict") != "ok")
    per_landing = judged.groupBy("path", "landed_at").agg(
        F.count_if(~F.col("blank")).alias("lines"),
        F.count_if(bad).alias("bad_lines"),
        F.min(F.when(bad, F.struct("line_no", "verdict"))).alias("first"))
    return file_verdicts(per_landing)


def file_verdicts(per_landing: DataFrame) -> DataFrame:
    """Verdicts from per-landing counts (path, landed_at, lines, bad_lines, first).

    The window is per path over landings (one row each), never over lines.
    """
    earlier = F.min("landed_at").over(Window.partitionBy("path"))
    verdict = (F.when(F.col("landed_at") > F.col("_first_landing"), "duplicate")
               .when(F.col("lines") == 0, "empty")
               .when(F.col("bad_lines") > 0, "rejected")
               .otherwise("ok"))
    return per_landing.withColumn("_first_landing", earlier).select(
        path_entity(F.col("path")).alias("entity"), "path", "landed_at",
        path_run_date(F.col("path")).alias("run_date"),
        "lines", "bad_lines", verdict.alias("verdict"),
        F.col("first.verdict").alias("first_problem"))


def late_landing_report(lines: DataFrame) -> DataFrame:
    """Landings that arrived after 01:00 UTC on the day after their run date."""
    landings = lines.select("path", "landed_at").distinct()
    deadline = deadline_micros(path_run_date(F.col("path")))
    late_us = F.unix_micros("landed_at") - deadline
    first = F.min("landed_at").over(Window.partitionBy("path"))
    return (landings.withColumn("_first", first).where(late_us > 0)
            .select(path_entity(F.col("path")).alias("entity"), "path",
                    path_run_date(F.col("path")).alias("run_date"), "landed_at",
                    (late_us / 3_600_000_000).cast("double").alias("late_hours"),
                    (F.col("landed_at") > F.col("_first")).alias("duplicate")))


def landed_record_columns(record: Column) -> list[Column]:
    """The reported columns of one landed record; null where absent or foreign."""
    return [F.try_variant_get(F.try_element_at(record, F.lit(name)), "$", dtype).alias(name)
            for name, dtype in LANDED_RECORD_FIELDS]
