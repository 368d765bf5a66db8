"""Per-user activity summaries and the per-table rollups they are built from.

Two summaries share one output shape (see `userpulse.model.SUMMARY_COLUMNS`):

* `user_activity_summary` is the summary as the daily job's SQL is written: users
  left-joined to carts, then posts, then todos, and grouped by (id, firstName, lastName).
  Chained one-to-many joins multiply the measures ("fan-out"), and a user without todos
  still gets one pending todo from the join padding. Those results are kept on purpose.
* `user_activity_totals` is the summary as documented: every child row counted once.

Neither summary materialises the joined rows. Each child table is aggregated per
userId first (partial aggregation happens map-side, so a user who owns a third of
all todos costs one partial row per task, not a hot shuffle partition). The small
rollups are then joined to the user identities. For the as-coded summary, the
fan-out is restored arithmetically: in the chained join, a user identity with U
user rows and C carts, P posts and T todo rows (each read as 1 when 0) yields
U*C*P*T joined rows. So every cart value is repeated U*P*T times, every post
value U*C*T times and every todo value U*C*P times. This is the eager-aggregation
rewrite (Yan and Larson, VLDB 1995). It is exact for integers and decimals, and
with ANSI mode on, an overflow raises an error instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.model import MONEY


def cart_rollup(carts: DataFrame) -> DataFrame:
    """Per non-null userId: cart rows, non-null cart ids and the summed header measures."""
    return (carts.where(F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("carts"),
                 F.count("id").alias("cart_ids"),
                 F.sum("totalProducts").alias("total_products"),
                 F.sum("totalQuantity").alias("total_quantity"),
                 F.sum("total").cast(MONEY).alias("total_amount")))


def post_rollup(posts: DataFrame) -> DataFrame:
    """Per non-null userId: post rows, non-null post ids and summed reactions."""
    return (posts.where(F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count("id").alias("post_ids"),
                 F.sum("reactions").alias("total_reactions")))


def todo_rollup(todos: DataFrame) -> DataFrame:
    """Per non-null userId: todo rows, non-null todo ids and rows with completed true."""
    return (todos.where(F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("todos"),
                 F.count("id").alias("todo_ids"),
                 F.count_if(F.col("completed")).alias("completed")))


def user_identities(users: DataFrame) -> DataFrame:
    """One row per distinct (id, firstName, lastName) with its raw row count.

    Nulls form their own group and names compare exactly, so an id seen with two
    spellings of a name gives two identities.
    """
    return (users.groupBy(F.col("id").alias("user_id"), "firstName", "lastName")
            .agg(F.count(F.lit(1)).alias("user_rows")))


def user_cart_totals(carts: DataFrame) -> DataFrame:
    """Purchase rollup per userId of the carts table, every cart row counted once."""
    return cart_rollup(carts).select("userId", "carts", "total_products", "total_quantity",
                                     "total_amount")


def user_post_totals(posts: DataFrame) -> DataFrame:
    """Social rollup per userId of the posts table: posts and reactions received."""
    return post_rollup(posts).select("userId", "posts", "total_reactions")


def user_todo_totals(todos: DataFrame) -> DataFrame:
    """Task rollup per userId of the todos table: todos, completed, pending (false or null)."""
    return todo_rollup(todos).select(
        "userId", "todos", "completed", (F.col("todos") - F.col("completed")).alias("pending"))


def joined_rollups(users: DataFrame, carts: DataFrame, posts: DataFrame,
                    todos: DataFrame) -> DataFrame:
    """User identities left-joined to the three per-user rollups (one row per identity)."""
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("userId", "user_id")

    return (user_identities(users)
            .join(keyed(cart_rollup(carts)), "user_id", "left")
            .join(keyed(post_rollup(posts)), "user_id", "left")
            .join(keyed(todo_rollup(todos)), "user_id", "left"))


def summary_order() -> list[Column]:
    """Dashboard order: spend (nulls last), posts, todos; then the key as a stable tie-break."""
    return [F.col("total_amount").desc_nulls_last(), F.col("post_count").desc(),
            F.col("total_todos").desc(), F.col("user_id").asc_nulls_first(),
            F.col("firstName").asc_nulls_first(), F.col("lastName").asc_nulls_first()]


def user_activity_totals(users: DataFrame, carts: DataFrame, posts: DataFrame,
                         todos: DataFrame) -> DataFrame:
    """The documented per-user summary: each cart, post and todo row counts once.

    Sums over no value are null, counts are 0, and a user without todos has 0
    pending, so completed plus pending always equals total_todos.
    """
    j = joined_rollups(users, carts, posts, todos)
    return j.select("user_id", "firstName", "lastName", *totals_measures())


def totals_measures() -> list[Column]:
    """The eight documented measures over a row of `joined_rollups`."""
    total_todos = F.coalesce(F.col("todos"), F.lit(0))
    completed = F.coalesce(F.col("completed"), F.lit(0))
    return [
        F.col("total_products").alias("total_products"),
        F.col("total_quantity").alias("total_quantity"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.coalesce(F.col("posts"), F.lit(0)).alias("post_count"),
        F.col("total_reactions").alias("total_reactions"),
        total_todos.alias("total_todos"),
        completed.alias("completed_todos"),
        (total_todos - completed).alias("pending_todos"),
    ]


def user_activity_summary(users: DataFrame, carts: DataFrame, posts: DataFrame,
                          todos: DataFrame) -> DataFrame:
    """The per-user summary exactly as the chained-left-join SQL computes it, fan-out included.

    Equal to grouping users LEFT JOIN carts LEFT JOIN posts LEFT JOIN todos (each on
    id = userId) by (id, firstName, lastName), computed without building the joined rows.
    """
    j = joined_rollups(users, carts, posts, todos)
    return j.select("user_id", "firstName", "lastName", *summary_measures())


def summary_measures() -> list[Column]:
    """The eight as-coded measures over a row of `joined_rollups`, fan-out restored."""
    def at_least_one(name: str) -> Column:
        return F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(1))

    u = F.col("user_rows")
    c, p, t = at_least_one("carts"), at_least_one("posts"), at_least_one("todos")
    per_cart, per_post, per_todo = u * p * t, u * c * t, u * c * p
    completed = F.coalesce(F.col("completed"), F.lit(0))
    return [
        (F.col("total_products") * per_cart).alias("total_products"),
        (F.col("total_quantity") * per_cart).alias("total_quantity"),
        (F.col("total_amount") * per_cart).cast(MONEY).alias("total_amount"),
        (F.coalesce(F.col("post_ids"), F.lit(0)) * per_post).alias("post_count"),
        (F.col("total_reactions") * per_post).alias("total_reactions"),
        (F.coalesce(F.col("todo_ids"), F.lit(0)) * per_todo).alias("total_todos"),
        (completed * per_todo).alias("completed_todos"),
        ((t - completed) * per_todo).alias("pending_todos"),
    ]


def fanout_inflation(users: DataFrame, carts: DataFrame, posts: DataFrame,
                     todos: DataFrame) -> DataFrame:
    """Per summary row: the row counts that multiply the as-coded measures, and whether
    the as-coded row differs from the documented one (nulls compare equal)."""
    j = joined_rollups(users, carts, posts, todos)
    coded = [m.alias(f"coded_{i}") for i, m in enumerate(summary_measures())]
    documented = [m.alias(f"doc_{i}") for i, m in enumerate(totals_measures())]
    flat = j.select("user_id", "firstName", "lastName", "user_rows", "carts", "posts", "todos",
                    *coded, *documented)
    differs = [~F.col(f"coded_{i}").eqNullSafe(F.col(f"doc_{i}")) for i in range(len(coded))]
    inflated = differs[0]
    for d in differs[1:]:
        inflated = inflated | d
    return flat.select(
        "user_id", "firstName", "lastName",
        F.col("user_rows"),
        F.coalesce(F.col("carts"), F.lit(0)).alias("cart_rows"),
        F.coalesce(F.col("posts"), F.lit(0)).alias("post_rows"),
        F.coalesce(F.col("todos"), F.lit(0)).alias("todo_rows"),
        inflated.alias("inflated"),
    )

