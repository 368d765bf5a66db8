"""Loads append every record, keep the originals of those that a column changed, and say what they appended."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from userpulse.functions.json_values import keeps
from userpulse.operators import audits, models, responses
from userpulse.plans.state import CurrentStateStore

# Made-up records for the test: the second to fourth hold values that the columns would change.
CARTS = ['{"id":1,"total":1.20,"products":[{"id":5,"quantity":2.0}]}', '{"id":2,"total":1.239}',
         '{"id":3,"total":123456789012345678901.5}', '{"id":4,"total":1,"products":[{"id":"x7","quantity":2.5}]}',
         '{"id":5,"total":null,"products":[]}', '{"id":6}', '{"id":7,"total":15e-1}']
DDL = "id bigint, total decimal(18,2), products array<struct<id: bigint, quantity: bigint>>"
ATTEMPTS = "entity string, run_date date, batch_id bigint, attempt int, url string, requested_at timestamp, status int, body string, error string"


def page(batch, records, day=1, **keys):
    body = '{"carts":[%s]%s}' % (",".join(records), "".join(f',"{k}":{json.dumps(v)}' for k, v in keys.items()))
    return "carts", date(2024, 1, day), batch, 1, "", datetime(2024, 1, day, 1, batch), 200, body, None


def test_only_unchanged_values_are_kept(spark):
    schema = spark.createDataFrame([], DDL).schema
    df = spark.createDataFrame([(c,) for c in CARTS], "c string").select(keeps(schema, F.parse_json("c")))
    assert [r[0] for r in df.collect()] == [True, False, False, False, True, True, True]


def test_stopped_merge_is_repeated_whole(spark, scratch):
    catalog = responses.entity_columns(spark, {"carts": spark.createDataFrame([], DDL).schema})
    judged = lambda *pages: responses.judged_batches(spark.createDataFrame(list(pages), ATTEMPTS), catalog)
    store = CurrentStateStore(spark, scratch)
    store.merge(judged(page(1, CARTS[:1])))
    spark.range(1).select(F.lit(2).alias("batch_id")).write.parquet(f"{scratch}/v=2/merged")  # stopped before its rows
    for _ in range(2):
        store.merge(judged(page(1, CARTS[:1]), page(2, CARTS[:1], day=2)))
        assert [(r.id, r.versions, r.first_seen, r.last_seen) for r in store.view().collect()] == [
            (1, 2, date(2024, 1, 1), date(2024, 1, 2))]


def test_page_coverage_counts_positions_once(spark):
    catalog = responses.entity_columns(spark, {"carts": spark.createDataFrame([], DDL).schema})
    ids = lambda n: ['{"id":%d}' % i for i in range(n)]
    log = spark.createDataFrame([
        page(1, ids(4), total=9, skip=0), page(2, ids(1), total=9, skip=1), page(3, ids(4), total=10, skip=3),
        page(4, ids(5), day=2, total=3, skip="a"), page(5, ids(2), day=3), page(6, [], day=4, total=0, skip=0),
        page(7, ids(2), day=5, total=-1)], ATTEMPTS)
    got = audits.page_coverage(responses.judged_batches(log, catalog, ("total", "skip"))).orderBy("run_date").collect()
    assert [tuple(r)[2:] for r in got] == [(10, 7, 3, False), (3, 3, 0, True), (None, None, None, False),
                                           (0, 0, 0, True), (None, None, None, False)]


def test_clusters_hold_rows_where_rows_differ(spark):
    rows = [(i, "a", "b", float(x)) for i, x in enumerate([0] * 50 + [1, 2, 900])]
    features = "user_id long, firstName string, lastName string, f0 double"
    found, centroids = models.activity_clusters(spark.createDataFrame(rows, features))
    assert centroids == [[0.0], [1.0], [2.0], [900.0]]
    assert {r.f0: r.cluster for r in found.collect()} == {0.0: 0, 1.0: 1, 2.0: 2, 900.0: 3}
    found, centroids = models.activity_clusters(spark.createDataFrame(rows[:51], features))
    assert centroids == [[0.0], [1.0]] and found.count() == 51
