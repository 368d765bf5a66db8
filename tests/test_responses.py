"""Page verdicts, unnesting and cursors checked against a brute-force Python judge."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.brute_json import page_verdict, spark_kind
from tests.conftest import data_dir
from userpulse.model import RAW_TABLES
from userpulse.operators import responses
from userpulse.plans import ingest


def _columns(spark, folder):
    out = {}
    for entity, table in RAW_TABLES.items():
        schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
        out[entity] = {f.name: spark_kind(f.dataType.simpleString()) for f in schema.fields}
    return out


def _final_attempts(spark, folder):
    rows = spark.read.parquet(f"{folder}/api_responses.parquet").collect()
    best = {}
    for r in rows:
        if r.batch_id not in best or r.attempt > best[r.batch_id].attempt:
            best[r.batch_id] = r
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verdicts_match_brute_force(spark, scale):
    folder = data_dir(scale)
    cols = _columns(spark, folder)
    expected = {b: page_verdict(r.entity, r.status, r.body, cols.get(r.entity, {}))
                for b, r in _final_attempts(spark, folder).items()}
    got = {r.batch_id: (r.verdict, r.n_records)
           for r in ingest.response_validation(spark, folder).collect()}
    assert got == expected


# Made-up response bodies for the test: one page per verdict.
EDGE_PAGES = [
    (1, 200, '{"carts":[{"id":12,"userId":1,"note":null},{"id":11}],"extra":2}', "ok"),
    (18, 200, '{"carts":[{"id":12,"tags":["a"]}]}', "extra_field"),
    (2, 200, '{"carts":[{"id":12,"userId":1},{"id":11,"total":1.10}],"total":2}', "ok"),
    (3, 200, '{"carts":[]}', "empty"),
    (4, 503, '{"carts":[{"id":1}]}', "bad_status"),
    (5, None, None, "bad_status"),
    (6, 200, '{"carts":[{"id":1},', "malformed"),
    (7, 200, '{"message":"x"}', "missing_collection"),
    (8, 200, '{"carts":null}', "missing_collection"),
    (9, 200, '{"carts":[{"userId":1}]}', "missing_id"),
    (10, 200, '{"carts":[{"id":"7"}]}', "missing_id"),
    (11, 200, '{"carts":[{"id":1,"totalQuantity":2.5}]}', "bad_type"),
    (12, 200, '{"carts":[{"id":1,"userId":"3"}]}', "bad_type"),
    (13, 200, '{"carts":[{"id":1,"products":{"a":1}}]}', "bad_type"),
    (14, 200, '<html>502</html>', "malformed"),
    (15, 200, '[{"id":1}]', "malformed"),
    (16, 200, '{"carts":[1, {"id":2}]}', "missing_id"),
    (17, 200, '{"carts":[{"id":1,"totalQuantity":3.0}]}', "ok"),
]


def test_edge_pages(spark):
    schema = ("entity string, run_date date, batch_id bigint, attempt int, url string, "
              "requested_at timestamp, status int, body string, error string")
    import datetime as dt
    t = dt.datetime(2024, 5, 17, 23, 0, 0)
    rows = [("carts", dt.date(2024, 5, 17), b, 1, "u", t, s, body, None)
            for b, s, body, _ in EDGE_PAGES]
    rows.append(("carts", dt.date(2024, 5, 17), 2, 1, "u", t, 500, "oops", None))  # earlier retry
    rows = [r[:3] + (2,) + r[4:] if r[2] == 2 and r[6] == 200 else r for r in rows]
    df = spark.createDataFrame(rows, schema)
    from pyspark.sql import types as T
    carts_schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("userId", T.LongType()),
        T.StructField("total", T.DecimalType(18, 2)), T.StructField("totalQuantity", T.LongType()),
        T.StructField("products", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
        T.StructField("note", T.StringType())])
    catalog = responses.entity_columns(spark, {"carts": carts_schema})
    judged = responses.judged_batches(df, catalog)
    got = {r.batch_id: r.verdict for r in responses.response_validation(judged).collect()}
    assert got == {b: v for b, _, _, v in EDGE_PAGES}
    recs = {(r.batch_id, r.pos): json.loads(r.record, parse_float=Decimal)
            for r in responses.envelope_unnest(judged).collect()}
    assert recs[(2, 1)] == {"id": 11, "total": Decimal("1.1")}
    assert recs[(2, 0)] == {"id": 12, "userId": 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_lines_and_files_match_brute_force(spark, scale):
    from tests.brute_json import line_verdict
    from userpulse.plans import landing as L
    folder = data_dir(scale)
    cols = _columns(spark, folder)
    rows = spark.read.parquet(f"{folder}/landed_lines.parquet").collect()
    expected_lines, files = {}, defaultdict(list)
    for r in rows:
        entity = r.path.split("landing/")[1].split("/")[0]
        v = line_verdict(r.line, cols.get(entity, {}))
        files[(r.path, r.landed_at)].append((r.line_no, v))
        if v is not None:
            expected_lines[(r.path, r.landed_at, r.line_no)] = v
    got = {(r.path, r.landed_at, r.line_no): r.verdict
           for r in L.landed_line_parse(spark, folder).collect()}
    assert got == expected_lines
    first = {}
    for (path, at) in files:
        first[path] = min(first.get(path, at), at)
    expected_files = {}
    for (path, at), lines in files.items():
        judged = sorted((n, v) for n, v in lines if v is not None)
        bad = [(n, v) for n, v in judged if v != "ok"]
        verdict = ("duplicate" if at > first[path] else "empty" if not judged
                   else "rejected" if bad else "ok")
        expected_files[(path, at)] = (len(judged), len(bad), verdict, bad[0][1] if bad else None)
    got_files = {(r.path, r.landed_at): (r.lines, r.bad_lines, r.verdict, r.first_problem)
                 for r in L.landed_file_validation(spark, folder).collect()}
    assert got_files == expected_files


def test_strict_validation_raises_on_rejects(spark):
    with pytest.raises(responses.RejectedPages, match="bad_status"):
        ingest.response_validation(spark, data_dir("sf0.01"), strict=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_line_ids(spark, scale):
    from tests.brute_json import line_verdict, parse
    from userpulse.plans import landing as L
    folder = data_dir(scale)
    cols = _columns(spark, folder)
    expected = {}
    for r in spark.read.parquet(f"{folder}/landed_lines.parquet").collect():
        entity = r.path.split("landing/")[1].split("/")[0]
        v = line_verdict(r.line, cols.get(entity, {}))
        if v is None:
            continue
        rec, _ = parse(r.line.lstrip("﻿").rstrip(" \t\n\r\x0b\x0c"))
        rid = int(rec["id"]) if v not in ("malformed", "missing_id") else None
        uid = rec.get("userId") if v == "ok" else None
        expected[(r.path, r.landed_at, r.line_no)] = (rid, None if uid is None else int(uid))
    got = {(r.path, r.landed_at, r.line_no): (r.id, r.userId)
           for r in L.landed_line_parse(spark, folder).collect()}
    assert got == expected


# Made-up records for the test: whether their types alone tell that they have no problem.
TYPED_RECORDS = [
    ('{"id":1,"name":"a","age":30,"paid":1.25,"tags":["x",null],"home":{"city":"b"}}', True),
    ('{"id":1,"name":null,"age":null}', True),
    ('{"id":1,"paid":1.239}', True),
    ('{"id":1,"tags":[1]}', True),
    ('{"id":1,"age":3000000000}', False),
    ('{"id":1,"age":"30"}', False),
    ('{"id":null,"name":"a"}', False),
    ('{"id":"1"}', False),
    ('{"id":12345678901234567890}', False),
    ('{"id":1,"more":2}', False),
    ('{"id":1,"tags":["x"],"a>, name: STRING, b<":[1]}', False),
    ('{"name":"a","home":{"id":1}}', False),
    ('[{"id":1}]', False),
]


def test_types_of_records_spare_a_look_at_their_values(spark):
    from pyspark.sql import functions as F

    from userpulse.functions import json_values as J
    schema = spark.createDataFrame([], "id long, name string, age int, paid decimal(18,2), tags array<string>, home struct<city: string>").schema
    catalog = responses.entity_columns(spark, {"people": schema})
    value, record = F.col("value"), J.as_object(F.col("value"))
    told = spark.createDataFrame([(t,) for t, _ in TYPED_RECORDS], "text string").withColumn("value", F.parse_json("text")).join(catalog)
    rows = {r.text: r for r in told.select(
        "text", J.surely_fit(value, F.array("value"), F.col("columns"), F.col("fitting")).alias("fit"),
        J.record_problem(record, F.col("columns")).alias("problem"),
        J.keeps_record(schema, value).alias("kept"), J.keeps(schema, value).alias("looked_at")).collect()}
    for text, fits in TYPED_RECORDS:
        assert rows[text].fit == fits, text
        assert not fits or rows[text].problem is None, text
        assert rows[text].kept == rows[text].looked_at, text
