"""Shared-folder tables and other plumbing for jobs of several steps."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`; a new temporary one if local and unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


ROWS_AT_ONCE = 1000  # whole texts in one batch for Python


def long_texts(spark: SparkSession) -> SparkSession:
    """The session, set to hand Python tasks at most ROWS_AT_ONCE rows at once: texts can be
    long, and a batch is held by the executor and by its Python worker."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_AT_ONCE:
        spark.conf.set(name, ROWS_AT_ONCE)
    return spark


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A new shared folder for tables that nothing needs after the block; it is removed then."""
    folder = os.path.join(shared_folder(spark), f"scratch-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """`df` as a table in the shared folder, or in `folder`: computed once, and safe from lost executors."""
    path = os.path.join(folder or shared_folder(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(spark: SparkSession) -> int:
    """How many fragments a corpus is cut into: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slot_of(key: Column | str, bits: int) -> Column:
    """A key's slot in a bit filter, from 0."""
    return F.pmod(F.xxhash64(key), F.lit(bits)).cast("long")


def filter_bits(slots: Column, of: DataFrame, bits: int) -> np.ndarray:
    """A bit filter with the given slots of the rows in `of` set; its size doesn't grow with them."""
    slots = of.select((slots + 1).alias("slot"))  # bucket 1 starts at slot 1
    rows = (slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect())
    found = np.zeros(bits // 8 + 4096, np.uint8)
    for r in rows:
        found[(r.bucket - 1) * 4096:r.bucket * 4096] = np.frombuffer(bytes(r.bits), np.uint8)
    return found


def has_slot(found: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which slots are set; false means that no key has it."""
    return (found[slots >> 3] >> (slots & 7)) & 1 == 1


def connected(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """(node, label): the smallest node that each node of `edges` (a, b) can reach.

    Each pass takes the smallest label among neighbours, then that label's own label, so
    passes grow with the logarithm of the longest path.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges", folder)
    labels = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")), "labels", folder)
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        step = written(step.join(jump, "via").select("node", "old", F.col("further").alias("label")), "labels", folder)
        labels = step.select("node", "label")
        if step.where("old <> label").isEmpty():
            return labels
