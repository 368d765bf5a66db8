"""NDJSON staging reads back exactly and replaces per entity and run date; the cursor
replay matches a plain-Python replay of the runs."""

import json

from pyspark.sql import functions as F

from tests.conftest import data_dir
from userpulse.plans import ingest


def test_cursor_replay_matches_python_replay(spark):
    folder = data_dir("sf0.01")
    judged = ingest.judged(spark, folder)
    pages = judged.where(F.col("verdict") == "ok").select(
        "entity", "run_date", "batch_id", "requested_at", "records").collect()
    runs = sorted({(r.entity, r.run_date) for r in
                   spark.read.parquet(f"{folder}/api_responses.parquet").collect()})
    by_run = {}
    for p in pages:
        ids = [int(json.loads(str(v))["id"]) for v in p.records]
        by_run.setdefault((p.entity, p.run_date), []).append((p.requested_at, p.batch_id, ids))
    expected, state = {}, {}
    for entity, run_date in runs:
        last, top = state.get(entity, (0, 0))
        loaded = (entity, run_date) in by_run
        if loaded:
            ordered = sorted(by_run[(entity, run_date)])
            last = ordered[-1][2][-1]
            top = max(top, max(max(ids) for _, _, ids in ordered))
        state[entity] = (last, top)
        expected[(entity, run_date)] = (loaded, last, top)
    got = {(r.entity, r.run_date): (r.loaded, r.last_id, r.max_id)
           for r in ingest.cursor_replay(spark, folder).collect()}
    assert got == expected
