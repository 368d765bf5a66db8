"""The "high" flag used by the segment, campaign and reminder reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_flags(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """For each column, true when its value is above its mean among the rows of `df`
    where it is positive.

    Evaluated exactly as x * n > s, with n and s the count and sum of the positive
    values, so no division rounds. All counts and sums come from one scalar subquery
    (a one-row global aggregate with map-side partial sums), not from an unpartitioned
    window or a cross join. Null is never high.
    """
    def wide(c: str) -> Column:  # whole numbers as decimals: products of large ones exceed BIGINT
        whole = df.schema[c].dataType.typeName() in ("byte", "short", "integer", "long")
        return F.col(c).cast("decimal(19,0)") if whole else F.col(c)

    stats = df.agg(*[F.struct(F.count_if(F.col(c) > 0).cast("decimal(19,0)").alias("n"),
                              F.sum(F.when(F.col(c) > 0, wide(c))).alias("s")).alias(c)
                     for c in columns])
    row = stats.select(F.struct(*columns).alias("_stats")).scalar()
    flags = {}
    for c in columns:
        n, s = row[c]["n"], row[c]["s"]
        flags[c] = F.coalesce(F.col(c).isNotNull() & (wide(c) * n > s), F.lit(False))
    return flags


def high(df: DataFrame, column: str) -> Column:
    """`high_flags` for a single column."""
    return high_flags(df, [column])[column]
