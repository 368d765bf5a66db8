"""Shopping insights per product, from the product lines of carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_sales(carts: DataFrame) -> DataFrame:
    """Carts, buyers, quantity and revenue of every product.

    Repeated rows count once, so loading all carts again changes nothing. Each product line
    counts, also when a cart lists a product twice. A sum is null when none of its values is
    known.
    """
    lines = carts.distinct().select(F.col("id").alias("cart"), "userId", F.explode("products").alias("p"))
    return lines.where("p.id is not null").groupBy(F.col("p.id").alias("product_id")).agg(
        F.count_distinct("cart").alias("carts"), F.count_distinct("userId").alias("buyers"),
        F.sum("p.quantity").alias("quantity"),
        F.sum("p.total").cast("decimal(38,2)").alias("revenue"),
        F.sum("p.discountedTotal").cast("decimal(38,2)").alias("discounted_revenue"))


def bought_together(carts: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the `k` others that share the most carts with it; ties go to the
    smaller id.

    A cart holds what any row with its id lists, each product once. Pairs are counted in one
    direction and mirrored after they have been added up.
    """
    held = carts.select(F.col("id").alias("cart"), F.explode("products.id").alias("product_id")).dropna().distinct()
    other = held.select("cart", F.col("product_id").alias("other_id"))
    pairs = (held.join(other, "cart").where("product_id < other_id")
             .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("carts")))
    both = pairs.select("product_id", "other_id", "carts").union(pairs.select("other_id", "product_id", "carts"))
    best = Window.partitionBy("product_id").orderBy(F.desc("carts"), "other_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_all"))
    return top.join(per_product, "product_id").select(
        "product_id", "rank", "other_id", "carts", (F.col("carts").cast("double") / F.col("_all")).alias("share"))
