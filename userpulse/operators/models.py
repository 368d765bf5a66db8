"""Learned segmentations and predictions over the activity tables, with Spark ML.

* `activity_clusters`: k-means over log-scaled, standardised activity features of
  the documented totals, finished with Lloyd steps until the assignment is a fixed
  point (each centroid the mean of its members, each row nearest its centroid).
* `todo_completion_model`: logistic regression on hashed todo words and the owner's
  id, predicting whether a todo gets completed.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.model import SUMMARY_KEY

CLUSTER_FEATURES = ["total_amount", "post_count", "total_reactions", "total_todos",
                    "completed_todos"]


def cluster_features(totals: DataFrame) -> DataFrame:
    """ln(1 + x) of each activity measure (null read as 0), standardised to mean 0 and
    standard deviation 1 over all rows; a constant feature becomes 0.

    Means and deviations are scalar subqueries (one global aggregate each), so the
    rows are never gathered in one task.
    """
    logged = totals.select(*SUMMARY_KEY, *[
        F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_l{i}")
        for i, c in enumerate(CLUSTER_FEATURES)])
    stats = logged.agg(*[F.avg(f"_l{i}").alias(f"m{i}") for i in range(len(CLUSTER_FEATURES))],
                       *[F.stddev_pop(f"_l{i}").alias(f"s{i}") for i in range(len(CLUSTER_FEATURES))])
    row = stats.select(F.struct(*stats.columns).alias("_stats")).scalar()
    out = []
    for i in range(len(CLUSTER_FEATURES)):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out.append(F.when(s > 0, (F.col(f"_l{i}") - m) / s).otherwise(F.lit(0.0)).alias(f"f{i}"))
    return logged.select(*SUMMARY_KEY, *out)


def _nearest(centroids: dict[int, list[float]]) -> Column:
    """Nearest centroid by squared Euclidean distance, as a struct (d, j); ties: lower number."""
    dists = [F.struct(sum((F.col(f"f{i}") - F.lit(x)) ** 2 for i, x in enumerate(c)).alias("d"), F.lit(j).alias("j"))
             for j, c in sorted(centroids.items())]
    return F.array_min(F.array(*dists))


def activity_clusters(features: DataFrame, k: int = 4, seed: int = 7,
                      max_refinements: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """Assign every row of `features` (columns f0, f1, ...) to one of k clusters.

    Spark ML's k-means provides the start; Lloyd steps then run until no row changes
    cluster, each a single aggregate over the rows. A cluster left without rows starts anew
    at the row farthest from its own centroid, so all k hold rows unless there are fewer
    distinct ones. Clusters are numbered by ascending first coordinate of their centroid.
    Returns the assignment and the centroids. Raises RuntimeError when rows still move after
    `max_refinements` steps.
    """
    dims = [f"f{i}" for i in range(len([c for c in features.columns if re.fullmatch(r"f\d+", c)]))]
    feats = features.checkpoint()
    if feats.isEmpty():
        return feats.withColumn("cluster", F.lit(None).cast("int")), []
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(
        VectorAssembler(inputCols=dims, outputCol="features").transform(feats))
    centroids = {j: [float(x) for x in c] for j, c in enumerate(model.clusterCenters())}
    before: dict[int, list[float]] = {}
    for _ in range(max_refinements):
        moved = _nearest(before)["j"] != F.col("near.j") if before else F.lit(True)
        found = (feats.withColumn("near", _nearest(centroids)).groupBy("near.j").agg(
            F.count_if(moved).alias("moved"), F.array(*[F.avg(c) for c in dims]).alias("mean"),
            F.max(F.struct("near.d", F.array(*dims).alias("at"))).alias("far")).collect())
        means = {r.j: list(r.mean) for r in found}
        farthest = max(r.far for r in found)
        if len(means) < k and farthest.d > 0:
            means[min(set(range(k)) - set(means))] = list(farthest["at"])
        elif not any(r.moved for r in found):
            break
        before, centroids = centroids, means
    else:
        raise RuntimeError(f"rows still change cluster after {max_refinements} refinements")
    order = sorted(means, key=lambda j: (means[j][0], j))
    number = F.create_map(*[F.lit(x) for new, old in enumerate(order) for x in (old, new)])
    assigned = feats.withColumn("cluster", number[_nearest(centroids)["j"]].cast("int"))
    return assigned, [means[j] for j in order]


def todo_training_rows(todos: DataFrame) -> DataFrame:
    """Distinct todo rows with a known label whose id is not held out (id % 5 <> 0)."""
    return (todos.select("id", "userId", "todo", "completed").distinct()
            .where(F.col("completed").isNotNull() & (F.col("id") % 5 != 0)))


def _todo_tokens(df: DataFrame) -> DataFrame:
    words = F.split(F.lower(F.coalesce(F.col("todo"), F.lit(""))), r"[^\p{L}\p{N}]+")
    owner = F.array(F.concat(F.lit("user="), F.coalesce(F.col("userId").cast("string"),
                                                        F.lit("none"))))
    return df.withColumn("tokens", F.array_compact(F.concat(
        F.filter(words, lambda w: w != ""), owner)))


def todo_completion_model(training: DataFrame) -> PipelineModel:
    """Fit hashed bag-of-words plus owner features and a logistic regression."""
    data = _todo_tokens(training).withColumn("label", F.col("completed").cast("double"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=50),
    ])
    return pipeline.fit(data)


def todo_completion_scores(model: PipelineModel, todos: DataFrame) -> DataFrame:
    """One row per distinct id of `todos` with the predicted completion probability.
    An id with several differing rows is scored on one of them."""
    one_per_id = todos.groupBy("id").agg(F.min(F.struct("userId", "todo")).alias("_r")) \
        .select("id", "_r.userId", "_r.todo")
    scored = model.transform(_todo_tokens(one_per_id))
    return scored.select("id", "userId",
                         F.get(vector_to_array("probability"), 1).alias("p_completed"))
