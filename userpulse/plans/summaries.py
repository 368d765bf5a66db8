"""Jobs for the per-user summaries, their rollups and the analyses built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.model import RAW_TABLES
from userpulse.operators import approx, insights, products, quality, summary
from userpulse.plans.common import raw, totals, warehouse_dir
from userpulse.sources.tables import replace_table


def user_activity_summary(spark: SparkSession, tables_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Rebuild the as-coded summary table (fan-out included) and return it in dashboard order."""
    path = replace_table(summary.user_activity_summary(**raw(spark, tables_dir)),
                         f"{warehouse_dir(spark, warehouse)}/user_activity_summary")
    return spark.read.parquet(path).orderBy(*summary.summary_order())


def user_activity_totals(spark: SparkSession, tables_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Rebuild the documented totals table and return it in dashboard order."""
    path = replace_table(totals(spark, tables_dir),
                         f"{warehouse_dir(spark, warehouse)}/user_activity_totals")
    return spark.read.parquet(path).orderBy(*summary.summary_order())


def user_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.user_cart_totals(raw(spark, tables_dir)["carts"])


def user_post_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.user_post_totals(raw(spark, tables_dir)["posts"])


def user_todo_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.user_todo_totals(raw(spark, tables_dir)["todos"])


def fanout_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.fanout_inflation(**raw(spark, tables_dir))


def orphan_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_activity(**raw(spark, tables_dir))


def user_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.user_identity_conflicts(raw(spark, tables_dir)["users"])


def cart_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cart_consistency_check(raw(spark, tables_dir)["carts"])


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.user_profiles(totals(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return insights.top_customers(totals(spark, tables_dir), k)


def top_influencers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return insights.top_influencers(totals(spark, tables_dir), k)


def shopping_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.shopping_segments(totals(spark, tables_dir))


def task_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.task_efficiency(totals(spark, tables_dir))


def activity_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.activity_segments(totals(spark, tables_dir))


def campaign_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.campaign_audiences(totals(spark, tables_dir))


def dashboard_metrics(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Rebuild the one-row dashboard metrics table and return it."""
    path = replace_table(insights.dashboard_metrics(totals(spark, tables_dir)),
                         f"{warehouse_dir(spark, warehouse)}/dashboard_metrics")
    return spark.read.parquet(path)


def product_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_sales(raw(spark, tables_dir)["carts"])


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.bought_together(raw(spark, tables_dir)["carts"])


def _named_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {RAW_TABLES[e]: df for e, df in raw(spark, tables_dir).items()}


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_load_report(_named_raw(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_null_profile(_named_raw(spark, tables_dir))


def raw_exact_dedup(spark: SparkSession, tables_dir: str,
                    warehouse: str | None = None) -> DataFrame:
    """Write a compacted copy of each raw table without whole-row repeats.

    Returns per table the source row count and the row count read back from the copy.
    """
    root = warehouse_dir(spark, warehouse)
    parts = []
    for name, df in _named_raw(spark, tables_dir).items():
        path = replace_table(quality.exact_dedup(df), f"{root}/{name}_dedup")
        rows_before = df.select(F.count(F.lit(1))).scalar()
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after"))
                     .select(F.lit(name).alias("table_name"), rows_before.alias("rows_before"),
                             "rows_after"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _named_raw(spark, tables_dir)
    return approx.approx_distinct_users({n: r[n] for n in ("raw_carts", "raw_posts", "raw_todos")})


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_ids(_named_raw(spark, tables_dir))


def approx_spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_percentiles(totals(spark, tables_dir), "total_amount", [0.5, 0.9, 0.99])


def heavy_todo_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users holding at least 1% of all todo rows (exact counts, map-side combined)."""
    return approx.heavy_hitters(raw(spark, tables_dir)["todos"], "userId", 0.01)
