"""The day-by-day trend against states rebuilt day by day, and good records out of rejected pages."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from userpulse.operators import responses, trend

ATTEMPTS = "entity string, run_date date, batch_id bigint, attempt int, url string, requested_at timestamp, status int, body string, error string"
COLUMNS = {"users": {"id": "bigint"}, "carts": {"id": "bigint", "total": "fractional"},
           "posts": {"id": "bigint", "reactions": "bigint"}, "todos": {"id": "bigint", "completed": "boolean"}}


def test_trend_equals_states_rebuilt_for_every_day(spark):
    rng, log, pages = random.Random(4), [], []  # made-up pages; some are logged late, some days load nothing
    value = {"users": lambda: {}, "carts": lambda: {"total": rng.choice([None, 5, 0.005, 7.239, 1e3])},
             "posts": lambda: {"reactions": rng.choice([None, 0, 3, 8])}, "todos": lambda: {"completed": rng.choice([None, True, False])}}
    for batch in range(80):
        entity, day = rng.choice(list(value)), 1 + batch // 8
        when = datetime(2024, 1, day) - timedelta(hours=rng.choice([0, 0, 50]))
        found = [{"id": rng.randrange(12), **value[entity]()} for _ in range(3)]
        status = 500 if day in (1, 5) else 200
        log.append((entity, date(2024, 1, day), batch, 1, "", when, status, json.dumps({entity: found}), None))
        if status == 200:
            pages += [(day, entity, (when, batch, pos), r) for pos, r in enumerate(found)]
    attempts = spark.createDataFrame([*log, log[20]], ATTEMPTS)
    catalog = spark.createDataFrame(list(COLUMNS.items()), "entity string, columns map<string,string>")
    got = sorted(trend.daily_activity_trend(attempts, responses.judged_batches(attempts, catalog)).collect())
    expected, done = [], set()
    for day in range(1, 11):
        state = {}
        for _, entity, order, r in (p for p in pages if p[0] <= day):
            state[entity, r["id"]] = max(state.get((entity, r["id"]), (order, r)), (order, r), key=lambda v: v[0])
        of = lambda entity: {i: r for (e, i), (_, r) in state.items() if e == entity}
        totals = [Decimal(str(r["total"])) for r in of("carts").values() if r["total"] is not None]
        reactions = [r["reactions"] for r in of("posts").values() if r["reactions"] is not None]
        now = {i for i, r in of("todos").items() if r["completed"]}
        expected.append((date(2024, 1, day), len(of("users")), len(of("carts")),
                         sum(totals).quantize(Decimal("0.01"), ROUND_HALF_UP) if totals else None, len(of("posts")),
                         sum(reactions) if reactions else None, len(of("todos")), len(now), len(now - done),
                         len(now) / len(of("todos")) if of("todos") else None))
        done = now
    assert [tuple(r) for r in got] == expected
