"""Sketch estimates stay within their stated error; the current-state merge is
idempotent and independent of batch order."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from userpulse.operators import responses
from userpulse.plans import ingest, summaries
from userpulse.plans.common import totals
from userpulse.plans.state import CurrentStateStore
from userpulse.sources.tables import current_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, scale):
    folder = data_dir(scale)
    users = {r.table_name: r for r in summaries.approx_distinct_users(spark, folder).collect()}
    ids = {r.table_name: r for r in summaries.approx_distinct_ids(spark, folder).collect()}
    for name in ("raw_users", "raw_carts", "raw_posts", "raw_todos"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        assert ids[name].rows == df.count()
        exact = df.select(F.count_distinct("id")).first()[0]
        assert abs(ids[name].approx_ids - exact) <= 0.03 * exact
        if name != "raw_users":
            exact_users = df.select(F.count_distinct("userId")).first()[0]
            assert abs(users[name].approx_users - exact_users) <= 0.05 * exact_users


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spend_percentiles_rank_error(spark, scale):
    folder = data_dir(scale)
    amounts = sorted(float(r[0]) for r in totals(spark, folder)
                     .where(F.col("total_amount").isNotNull()).select("total_amount").collect())
    n = len(amounts)
    for r in summaries.approx_spend_percentiles(spark, folder).collect():
        below = sum(a < r.amount for a in amounts)
        at_most = sum(a <= r.amount for a in amounts)
        target = r.p * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_current_state_merge_is_idempotent_and_order_free(spark, tmp_path):
    folder = data_dir("sf0.01")
    judged = ingest.judged(spark, folder).checkpoint()
    whole = CurrentStateStore(spark, str(tmp_path / "whole"))
    whole.merge(judged)
    expected = sorted(map(tuple, whole.view().collect()))
    whole.merge(judged)
    assert sorted(map(tuple, whole.view().collect())) == expected
    split = CurrentStateStore(spark, str(tmp_path / "split"))
    late = F.col("batch_id") % 3 == 0
    split.merge(judged.where(~late))
    split.merge(judged.where(late))
    assert sorted(map(tuple, split.view().collect())) == expected
    versions = responses.ok_records(judged).groupBy("entity", "id").count()
    got = {(r.entity, r.id): r.versions for r in whole.view().collect()}
    assert got == {(r.entity, r.id): r["count"] for r in versions.collect()}


def test_exact_dedup_copy_is_compact_and_complete(spark, tmp_path):
    from userpulse.operators import quality
    folder = data_dir("odd")
    out = str(tmp_path / "wh")
    report = {r.table_name: (r.rows_before, r.rows_after)
              for r in summaries.raw_exact_dedup(spark, folder, out).collect()}
    for name, (before, after) in report.items():
        source = spark.read.parquet(f"{folder}/{name}.parquet")
        copy = current_table(spark, f"{out}/{name}_dedup")
        assert before == source.count() and after == copy.count()
        assert quality.exact_dedup(copy).count() == after
        assert copy.exceptAll(source.distinct()).isEmpty()
        assert source.distinct().exceptAll(copy).isEmpty()
