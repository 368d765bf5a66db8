"""How the fetched collections grew and changed from run to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.model import ENTITIES, MONEY
from userpulse.operators import responses

AMOUNT = "decimal(37,18)"  # of one cart: its difference to another one is exact, too


def _daily_versions(judged: DataFrame) -> DataFrame:
    """Per entity, id and run date on which it was fetched: the version known after that run
    (`now`) and the one known before it (`before`, null for a new id).

    An id keeps one row per run date, however often it was fetched, so the window over an id
    is as long as the list of runs at most.
    """
    get = lambda name, as_type: F.try_variant_get("value", f"$.{name}", as_type).alias(name)
    version = F.struct("requested_at", "batch_id", "pos", get("total", AMOUNT), get("reactions", "bigint"), get("completed", "boolean"))
    latest = responses.ok_records(judged).groupBy("entity", "id", "run_date").agg(F.max(version).alias("latest"))
    runs = Window.partitionBy("entity", "id").orderBy("run_date")
    known = latest.withColumn("now", F.max("latest").over(runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return known.withColumn("before", F.lag("now").over(runs))


def daily_activity_trend(attempts: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per run date of the attempt log: what was known of all users, carts, posts and
    todos after that run, each record in its latest version.

    Every run only adds what it changed, and the changes are summed over time. So the work grows
    with the records fetched, not with the state times the number of runs.
    """
    def change(entity: str, value: Column, before: Column) -> Column:
        none = F.lit(0).cast(AMOUNT if entity == "carts" else "bigint")
        return F.sum(F.when(F.col("entity") == entity, F.coalesce(value, none) - F.coalesce(before, none)))

    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("bigint")
    done, done_before = flag(F.col("now.completed")), flag(F.col("before.completed"))
    changes = _daily_versions(judged).groupBy("run_date").agg(
        *[F.count_if((F.col("entity") == e) & F.col("before").isNull()).alias(e) for e in ENTITIES],
        change("carts", F.col("now.total"), F.col("before.total")).alias("amount"),
        change("posts", F.col("now.reactions"), F.col("before.reactions")).alias("reactions"),
        change("todos", done, done_before).alias("completed"),
        *[F.sum(F.when(F.col("entity") == e, flag(F.col(f"now.{c}").isNotNull()) - flag(F.col(f"before.{c}").isNotNull()))).alias(f"{c}_known")
          for e, c in (("carts", "total"), ("posts", "reactions"))],
        F.count_if((F.col("entity") == "todos") & (done == 1) & (done_before == 0)).alias("newly_completed"))
    # One row per run date, so this window in one task holds as many rows as there were runs.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    trend = attempts.select("run_date").distinct().join(changes, "run_date", "left").select(
        "run_date", *[total(e).alias(e) for e in ENTITIES],
        F.when(total("total_known") > 0, total("amount").cast(MONEY)).alias("total_amount"),
        F.when(total("reactions_known") > 0, total("reactions")).alias("total_reactions"),
        total("completed").alias("completed_todos"), F.coalesce("newly_completed", F.lit(0)).cast("bigint").alias("newly_completed"))
    rate = F.when(F.col("todos") > 0, F.col("completed_todos").cast("double") / F.col("todos")).alias("completion_rate")
    return trend.select("run_date", "users", "carts", "total_amount", "posts", "total_reactions", "todos", "completed_todos",
                        "newly_completed", rate)
