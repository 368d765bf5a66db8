"""Jobs that fit and apply the activity clustering and the todo completion model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.model import SUMMARY_KEY
from userpulse.operators import models
from userpulse.plans.common import raw, totals, warehouse_dir
from userpulse.session import ensure_checkpoint_dir
from userpulse.sources.tables import replace_table


def user_activity_clusters(spark: SparkSession, tables_dir: str,
                           warehouse: str | None = None, k: int = 4) -> DataFrame:
    """Cluster users into k behaviour groups; the centroids are saved with the model."""
    ensure_checkpoint_dir(spark)
    root = f"{warehouse_dir(spark, warehouse)}/user_activity_clusters"
    assigned, centroids = models.activity_clusters(
        models.cluster_features(totals(spark, tables_dir)), k=k)
    rows = [(j, models.CLUSTER_FEATURES, c) for j, c in enumerate(centroids)]
    spark.createDataFrame(rows, "cluster int, features array<string>, centroid array<double>") \
        .write.mode("overwrite").parquet(f"{root}/centroids")
    path = replace_table(assigned, f"{root}/assignments")
    return spark.read.parquet(path).select(*SUMMARY_KEY, "cluster")


def todo_completion_classifier(spark: SparkSession, tables_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Train on labelled, non-held-out todos; save the model; score every todo id."""
    todos = raw(spark, tables_dir)["todos"]
    model = models.todo_completion_model(models.todo_training_rows(todos))
    root = f"{warehouse_dir(spark, warehouse)}/todo_completion_model"
    model.write().overwrite().save(root)
    return models.todo_completion_scores(model, todos).select(
        "id", "userId", F.col("p_completed").cast("double").alias("p_completed"))
