"""Availability, run gates, freshness and late landings against plain-Python versions."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.brute_json import page_verdict
from tests.conftest import data_dir
from tests.test_responses import _columns, _final_attempts
from userpulse.plans import ingest, landing


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts


def _deadline(run_date):
    return datetime(run_date.year, run_date.month, run_date.day, 1, tzinfo=timezone.utc) + \
        timedelta(days=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_availability_and_gate(spark, scale):
    folder = data_dir(scale)
    rows = spark.read.parquet(f"{folder}/api_responses.parquet").collect()
    attempts = {}
    for r in rows:
        attempts[(r.batch_id, r.attempt)] = r
    runs = defaultdict(list)
    for r in attempts.values():
        runs[(r.entity, r.run_date)].append(r)
    expected = {}
    for key, rs in runs.items():
        last = max(rs, key=lambda r: (r.requested_at, r.batch_id, r.attempt))
        ok = sum(r.status == 200 for r in rs)
        expected[key] = (len(rs), ok, len(rs) - ok, last.status, last.status == 200)
    got = {(r.entity, r.run_date): (r.attempts, r.ok_attempts, r.failed_attempts, r.last_status,
                                    r.available)
           for r in ingest.source_availability(spark, folder).collect()}
    assert got == expected
    cols = _columns(spark, folder)
    ok_pages = defaultdict(lambda: [0, 0])
    for b, r in _final_attempts(spark, folder).items():
        verdict, n = page_verdict(r.entity, r.status, r.body, cols.get(r.entity, {}))
        if verdict == "ok":
            ok_pages[(r.entity, r.run_date)][0] += 1
            ok_pages[(r.entity, r.run_date)][1] += n
    enabled = {r.entity for r in spark.read.parquet(f"{folder}/entity_sources.parquet").collect()
               if r.enabled}
    gate = {(r.entity, r.run_date): (r.available, r.ok_batches, r.records, r.proceed)
            for r in ingest.entity_run_gate(spark, folder).collect()}
    assert gate == {k: (v[4], ok_pages[k][0], ok_pages[k][1], ok_pages[k][0] > 0)
                    for k, v in expected.items() if k[0] in enabled}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_freshness(spark, scale):
    folder = data_dir(scale)
    cols = _columns(spark, folder)
    runs = defaultdict(list)
    for b, r in _final_attempts(spark, folder).items():
        verdict, _ = page_verdict(r.entity, r.status, r.body, cols.get(r.entity, {}))
        runs[(r.entity, r.run_date)].append((_utc(r.requested_at), verdict))
    expected = {}
    for (entity, run_date), pages in runs.items():
        deadline = _deadline(run_date)
        last = max(t for t, _ in pages)
        late = (last - deadline).total_seconds()
        expected[(entity, run_date)] = (
            len(pages), last, sum(v == "ok" and t < deadline for t, v in pages),
            all(v in ("ok", "empty") and t < deadline for t, v in pages),
            math.floor(late / 60) if late > 0 else 0)
    got = {(r.entity, r.run_date): (r.batches, _utc(r.last_attempt_at), r.ok_by_deadline,
                                    r.on_time, r.lateness_minutes)
           for r in ingest.freshness_sla_report(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_landings(spark, scale):
    folder = data_dir(scale)
    landings = {(r.path, _utc(r.landed_at)) for r in
                spark.read.parquet(f"{folder}/landed_lines.parquet").collect()}
    first = {}
    for path, at in landings:
        first[path] = min(first.get(path, at), at)
    expected = {}
    for path, at in landings:
        day = datetime.strptime(path.split("dt=")[1][:10], "%Y-%m-%d").date()
        late = (at - _deadline(day)).total_seconds()
        if late > 0:
            expected[(path, at)] = (day, round(late / 3600, 9), at > first[path])
    got = {(r.path, _utc(r.landed_at)): (r.run_date, round(r.late_hours, 9), r.duplicate)
           for r in landing.late_landing_report(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_audit(spark, scale):
    import json
    folder = data_dir(scale)
    cols = _columns(spark, folder)
    raw_ids = {e: {r.id for r in spark.read.parquet(f"{folder}/raw_{e}.parquet").select("id").collect()}
               for e in ("users", "carts", "posts", "todos")}
    runs = defaultdict(lambda: {"batches": 0, "ok": 0, "empty": 0, "records": 0, "ids": set()})
    for b, r in _final_attempts(spark, folder).items():
        verdict, n = page_verdict(r.entity, r.status, r.body, cols.get(r.entity, {}))
        run = runs[(r.entity, r.run_date)]
        run["batches"] += 1
        run["ok"] += verdict == "ok"
        run["empty"] += verdict == "empty"
        if verdict == "ok":
            ids = [int(x["id"]) for x in json.loads(r.body)[r.entity]]
            run["records"] += len(ids)
            run["ids"].update(ids)
    expected = {k: (v["batches"], v["ok"], v["empty"], v["batches"] - v["ok"] - v["empty"],
                    v["records"], len(v["ids"]), len(v["ids"] - raw_ids.get(k[0], set())))
                for k, v in runs.items()}
    got = {(r.entity, r.run_date): tuple(r)[2:] for r in ingest.load_audit_report(spark, folder).collect()}
    assert got == expected
