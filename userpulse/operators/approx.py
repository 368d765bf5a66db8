"""Sketch-based estimates for dashboards over very large tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(tables: dict[str, DataFrame], column: str, out_name: str,
                    rsd: float) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of `column` per table.

    approx_count_distinct merges fixed-size sketches, so the shuffle is one sketch per
    task regardless of data size. Nulls are never counted.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows"),
                    F.approx_count_distinct(column, rsd).cast("double").alias(out_name))
             .select(F.lit(name).alias("table_name"), "rows", out_name)
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def approx_distinct_users(children: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null userId estimate per child table (target: within 5%)."""
    return approx_distinct(children, "userId", "approx_users", rsd=0.01)


def approx_distinct_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct id estimate per raw table (target: within 3%)."""
    return approx_distinct(tables, "id", "approx_ids", rsd=0.01)


def approx_percentiles(df: DataFrame, column: str, probabilities: list[float],
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a column: one row per p with the value as a double.

    percentile_approx keeps a mergeable Greenwald-Khanna summary per task; the rank
    error is at most 1/accuracy of the row count.
    """
    values = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column).cast("double"), probabilities, accuracy).alias("_q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return values.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("_q").alias("amount")))
                         .alias("z")).select(F.col("z.p").alias("p"),
                                             F.col("z.amount").alias("amount"))


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of `column` holding at least `min_share` of all rows, with their row counts.

    The per-value counts are a hash aggregate with map-side combine, so even a value
    holding a third of the table contributes one partial row per task; the threshold
    is a scalar subquery over the exact row count. Nulls are never returned.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= total * F.lit(min_share)).select(
        column, F.col("_rows").cast("double").alias("approx_rows"))
