"""Clusters form a k-means fixed point; the completion model ranks held-out todos."""

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from userpulse.operators import models
from userpulse.plans import models as jobs
from userpulse.plans.common import totals


def test_clusters_are_a_fixed_point(spark, scratch):
    folder = data_dir("sf0.01")
    got = jobs.user_activity_clusters(spark, folder, scratch)
    feats = models.cluster_features(totals(spark, folder))
    key = ["user_id", "firstName", "lastName"]
    rows = feats.join(got, [feats[c].eqNullSafe(got[c]) for c in key]).select(
        *[f"f{i}" for i in range(5)], "cluster").collect()
    x = np.array([[r[f"f{i}"] for i in range(5)] for r in rows])
    labels = np.array([r.cluster for r in rows])
    assert len(rows) == totals(spark, folder).count()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centroids = np.array([x[labels == j].mean(axis=0) for j in range(4)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    d = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    saved = spark.read.parquet(f"{scratch}/user_activity_clusters/centroids").orderBy("cluster")
    assert np.allclose(np.array([r.centroid for r in saved.collect()]), centroids)


def test_completion_model_ranks_held_out_todos(spark, scratch):
    folder = data_dir("sf0.01")
    scores = jobs.todo_completion_classifier(spark, folder, scratch)
    todos = spark.read.parquet(f"{folder}/raw_todos.parquet")
    assert scores.count() == todos.select("id").distinct().count()
    assert scores.where((F.col("p_completed") < 0) | (F.col("p_completed") > 1)).isEmpty()
    held = (todos.select("id", "completed").distinct()
            .where(F.col("completed").isNotNull() & (F.col("id") % 5 == 0))
            .join(scores, "id").withColumn("label", F.col("completed").cast("double")))
    assert held.count() >= 1000
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_completed", labelCol="label").evaluate(held)
    assert auc >= 0.65


def test_training_never_sees_held_out_labels(spark):
    # Made-up todos for the test: the held-out row (id 10) has a label that must not train.
    todos = spark.createDataFrame(
        [(1, 7, "pay rent", True), (2, 7, "pay rent", True), (10, 7, "pay rent", False),
         (3, 8, "walk dog", None), (4, 8, "walk dog", False), (4, 8, "walk dog", False)],
        "id bigint, userId bigint, todo string, completed boolean")
    rows = models.todo_training_rows(todos).collect()
    assert sorted(r.id for r in rows) == [1, 2, 4]
