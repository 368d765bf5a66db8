"""Data-quality reports over the raw tables: orphans, identity conflicts, cart
consistency, reload duplication, exact de-duplication and null profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userpulse.model import RAW_TABLES


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_activity(users: DataFrame, carts: DataFrame, posts: DataFrame,
                    todos: DataFrame) -> DataFrame:
    """Child rows both summaries drop: userId null ('null_user') or not a user id
    ('unknown_user'), per child table, with row and distinct child-id counts.

    Semi-join reduction: the distinct child userIds (deduplicated map-side, one row
    per user and task) are anti-joined with the user ids, which gives the small set
    of unknown userIds. Child rows are then semi-joined to that set, a join adaptive
    execution broadcasts when it is small. So the large child tables are not shuffled
    whole just to find a few orphans.
    """
    user_ids = users.select(F.col("id").alias("_uid")).where(F.col("_uid").isNotNull())
    parts = []
    for entity, child in (("carts", carts), ("posts", posts), ("todos", todos)):
        rows = child.select("id", "userId")
        unknown = (rows.where(F.col("userId").isNotNull()).select("userId").distinct()
                   .join(user_ids, F.col("userId") == F.col("_uid"), "left_anti"))
        dropped = rows.where(F.col("userId").isNull()).unionByName(
            rows.join(unknown.select(F.col("userId").alias("_orphan")),
                      F.col("userId") == F.col("_orphan"), "left_semi"))
        parts.append(
            dropped.groupBy(F.when(F.col("userId").isNull(), "null_user")
                            .otherwise("unknown_user").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
            .select(F.lit(RAW_TABLES[entity]).alias("table_name"), "reason", "rows",
                    "distinct_ids"))
    return _union_all(parts)


def user_identity_conflicts(users: DataFrame) -> DataFrame:
    """Ids seen with two or more distinct (firstName, lastName) pairs, one row per pair."""
    pairs = users.groupBy(F.col("id").alias("user_id"), "firstName", "lastName").agg(
        F.count(F.lit(1)).alias("rows"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return (pairs.where(F.col("user_id").isNotNull())
            .withColumn("versions", versions)
            .where(F.col("versions") >= 2))


def cart_consistency_check(carts: DataFrame) -> DataFrame:
    """Distinct carts whose header counts or totals disagree with their product lines.

    Element sums use exact decimals; a flag is false when the header value or any
    element value it is compared with is null. A null or empty list counts 0, sums 0.
    """
    products = F.coalesce(F.col("products"), F.array())
    line_count = F.size(products)
    qty_sum = F.aggregate(products, F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"])
    total_sum = F.aggregate(products, F.lit(0).cast("decimal(38,2)"),
                            lambda acc, x: (acc + x["total"]).cast("decimal(38,2)"))
    qty_null = F.exists(products, lambda x: x.isNull() | x["quantity"].isNull())
    total_null = F.exists(products, lambda x: x.isNull() | x["total"].isNull())
    flagged = carts.select(
        "*",
        F.coalesce(F.col("totalProducts") != line_count, F.lit(False)).alias("products_mismatch"),
        F.coalesce((F.col("totalQuantity") != qty_sum) & ~qty_null, F.lit(False))
        .alias("quantity_mismatch"),
        F.coalesce((F.col("total") != total_sum) & ~total_null, F.lit(False))
        .alias("total_mismatch"),
    ).where(F.col("products_mismatch") | F.col("quantity_mismatch") | F.col("total_mismatch"))
    # Flag first, so only the few mismatching rows are shuffled to collapse repeats.
    return flagged.dropDuplicates(carts.columns).select(
        "id", "userId", "products_mismatch", "quantity_mismatch", "total_mismatch")


def duplicate_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct ids, distinct whole rows, repeats and ids whose
    whole rows differ (conflicting versions). Whole rows compare nested values exactly."""
    parts = []
    for name, df in tables.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = distinct_rows.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"),
                                                  F.sum("_n").alias("_rows"))
        parts.append(per_id.agg(
            F.sum("_rows").alias("rows"),
            F.count("id").alias("distinct_ids"),
            F.sum("_versions").alias("distinct_rows"),
            F.count_if(F.col("id").isNotNull() & (F.col("_versions") >= 2)).alias("conflicting_ids"),
        ).select(F.lit(name).alias("table_name"),
                 F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                 "distinct_ids",
                 F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                 (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
                 .cast("bigint").alias("repeated_rows"),
                 "conflicting_ids"))
    return _union_all(parts)


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (nested values and nulls compared exactly)."""
    return df.dropDuplicates()


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Null count and share per top-level column of one table, from a single scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
    long = counts.select("_rows", F.expr(f"stack({len(df.columns)}, {pairs}) AS (column_name, nulls)"))
    return long.select(
        F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"), "nulls",
        F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).cast("double").alias("null_share"))


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([null_profile(name, df) for name, df in tables.items()])
