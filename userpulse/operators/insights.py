"""Analyses over the documented per-user totals: profiles, rankings, segments,
campaign audiences and the dashboard's headline row.

Every function takes the output of `summary.user_activity_totals` (one row per
user identity), because the as-coded summary's inflated measures would mis-rank users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.thresholds import high, high_flags
from userpulse.model import MONEY, SUMMARY_KEY



def _key_asc() -> list[Column]:
    return [F.col("user_id").asc_nulls_first(), F.col("firstName").asc_nulls_first(),
            F.col("lastName").asc_nulls_first()]


def _stripped(name: str) -> Column:
    """Name part with surrounding white space removed; empty becomes null."""
    value = F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", "")
    return F.when(value != "", value)


def user_profiles(totals: DataFrame) -> DataFrame:
    """Display name plus whether the user shops, posts and keeps todos."""
    full_name = F.concat_ws(" ", _stripped("firstName"), _stripped("lastName"))
    return totals.select(
        *SUMMARY_KEY,
        F.when(full_name != "", full_name).alias("full_name"),
        (F.col("total_products").isNotNull() | F.col("total_quantity").isNotNull()
         | F.col("total_amount").isNotNull()).alias("shops"),
        (F.col("post_count") > 0).alias("posts"),
        (F.col("total_todos") > 0).alias("keeps_todos"),
    )


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top k rows by `order` with a 1-based rank.

    orderBy().limit(k) plans as a per-partition top-k merged into one task, so only
    k rows per partition move; the rank window then runs over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-spending users with their share of all spending (null if that is 0)."""
    buyers = totals.where(F.col("total_amount").isNotNull())
    grand_total = buyers.select(F.sum("total_amount")).scalar()
    ranked = _ranked_top(buyers, [F.col("total_amount").desc(), *_key_asc()], k)
    return ranked.select(
        "rank", *SUMMARY_KEY, "total_amount",
        F.when(grand_total != 0, F.col("total_amount").cast("double") / grand_total.cast("double")).alias("share"),
    ).orderBy("rank")


def top_influencers(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k users whose posts drew the most reactions, with reactions per post."""
    posters = totals.where(F.col("total_reactions").isNotNull())
    ranked = _ranked_top(posters, [F.col("total_reactions").desc(), F.col("post_count").desc(),
                                   *_key_asc()], k)
    return ranked.select(
        "rank", *SUMMARY_KEY, "post_count", "total_reactions",
        F.when(F.col("post_count") != 0,
               F.col("total_reactions").cast("double") / F.col("post_count").cast("double")
               ).alias("reactions_per_post"),
    ).orderBy("rank")


def shopping_segments(totals: DataFrame) -> DataFrame:
    """Purchase volume x purchase value, high or low against the buyers' mean, plus non-buyers."""
    no_amount = F.col("total_amount").isNull() | (F.col("total_amount") == 0)
    no_quantity = F.col("total_quantity").isNull() | (F.col("total_quantity") == 0)
    flags = high_flags(totals, ["total_quantity", "total_amount"])
    volume = F.when(flags["total_quantity"], "high").otherwise("low")
    value = F.when(flags["total_amount"], "high").otherwise("low")
    segment = (F.when(no_amount & no_quantity, F.lit("non_buyer"))
               .otherwise(F.concat(volume, F.lit("_volume_"), value, F.lit("_value"))))
    return totals.select(*SUMMARY_KEY, "total_quantity", "total_amount", segment.alias("segment"))


def task_efficiency(totals: DataFrame) -> DataFrame:
    """Todo completion rate per user and a reminder flag for high pending counts."""
    return totals.select(
        *SUMMARY_KEY, "total_todos", "completed_todos", "pending_todos",
        F.when(F.col("total_todos") != 0,
               F.col("completed_todos").cast("double") / F.col("total_todos").cast("double")
               ).alias("completion_rate"),
        high(totals, "pending_todos").alias("needs_reminder"),
    )


def _activity_flags(totals: DataFrame) -> DataFrame:
    flags = high_flags(totals, ["total_amount", "total_reactions", "completed_todos"])
    return totals.select(
        *SUMMARY_KEY, "total_amount",
        flags["total_amount"].alias("high_amount"),
        flags["total_reactions"].alias("high_reactions"),
        flags["completed_todos"].alias("high_completed"),
    )


def activity_segments(totals: DataFrame) -> DataFrame:
    """Users and spend for each occurring combination of high spend, reactions and completions."""
    return (_activity_flags(totals)
            .groupBy("high_amount", "high_reactions", "high_completed")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("total_amount").cast(MONEY).alias("spend")))


def campaign_audiences(totals: DataFrame) -> DataFrame:
    """One row per user and campaign: discount (high spend), influencer (high reactions),
    loyalty (both)."""
    flags = _activity_flags(totals)
    campaigns = F.array_compact(F.array(
        F.when(F.col("high_amount"), F.lit("discount")),
        F.when(F.col("high_reactions"), F.lit("influencer")),
        F.when(F.col("high_amount") & F.col("high_reactions"), F.lit("loyalty")),
    ))
    return flags.select(*SUMMARY_KEY, F.explode(campaigns).alias("campaign"))


def dashboard_metrics(totals: DataFrame) -> DataFrame:
    """One headline row: user counts, the eight measure totals and overall completion."""
    return totals.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count("total_amount").alias("buyers"),
        F.count_if(F.col("post_count") > 0).alias("posters"),
        F.count_if(F.col("total_todos") > 0).alias("todo_keepers"),
        F.sum("total_products").alias("total_products"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.sum("post_count").alias("post_count"),
        F.sum("total_reactions").alias("total_reactions"),
        F.sum("total_todos").alias("total_todos"),
        F.sum("completed_todos").alias("completed_todos"),
        F.sum("pending_todos").alias("pending_todos"),
    ).withColumn(
        "completion_rate",
        F.when(F.col("total_todos") != 0,
               F.col("completed_todos").cast("double") / F.col("total_todos").cast("double")),
    )


def totals_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per user identity present in either snapshot of the documented totals: the
    measures before and after and their change, for identities whose measures changed
    or that appeared or disappeared. Keys compare null-safely."""
    measures = ["total_amount", "post_count", "total_todos", "completed_todos"]
    b = before.select(*SUMMARY_KEY, *[F.col(m).alias(f"{m}_before") for m in measures],
                      F.lit(True).alias("_in_before"))
    a = after.select(*[F.col(k).alias(f"_{k}") for k in SUMMARY_KEY],
                     *[F.col(m).alias(f"{m}_after") for m in measures],
                     F.lit(True).alias("_in_after"))
    cond = [b[k].eqNullSafe(a[f"_{k}"]) for k in SUMMARY_KEY]
    joined = b.join(a, cond, "full")
    changed = F.lit(False)
    for m in measures:
        changed = changed | ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    status = (F.when(F.col("_in_before").isNull(), "new")
              .when(F.col("_in_after").isNull(), "gone")
              .otherwise("changed"))
    return joined.where(F.col("_in_before").isNull() | F.col("_in_after").isNull() | changed) \
        .select(*[F.coalesce(F.col(k), F.col(f"_{k}")).alias(k) for k in SUMMARY_KEY],
                status.alias("status"),
                *[c for m in measures for c in (
                    F.col(f"{m}_before"), F.col(f"{m}_after"),
                    (F.coalesce(F.col(f"{m}_after"), F.lit(0))
                     - F.coalesce(F.col(f"{m}_before"), F.lit(0))).alias(f"{m}_change"))])
