"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are sorted into lists around centroids. A query probes its nearest lists in
blocks. Inside a block all vectors are rotated at random, which spreads a distance evenly
over the dimensions, and read in blocks of columns. After each block of columns a
hypothesis test tells which candidates can hardly be among the nearest any more, and only
the others are read on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.storage import written

LISTS = 64
PROBES = 46  # of LISTS; finds 0.95 or more of the true neighbours even where vectors have no clusters
SAMPLE = 4096  # vectors that centroids and first distance bounds come from
BLOCK = 4096  # vectors, or queries, that a task compares at once
COLUMNS = 8  # read between two tests
EPSILON = 2.1  # how sure the test is before it abandons a candidate


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def _centroids(sample: np.ndarray, lists: int, steps: int = 10) -> np.ndarray:
    """k-means over the sample; a centroid that loses all its vectors stays where it is."""
    found = sample[:lists].copy()
    for _ in range(steps):
        own = _squared(sample, found).argmin(1)
        for k in np.unique(own):
            found[k] = sample[own == k].mean(0)
    return found


def scan(query: np.ndarray, turned: np.ndarray, bound: float, k: int) -> np.ndarray:
    """The rows of `turned` that pass every test against the distance `bound` (squared) to `query`.

    `bound` shrinks to the k-th smallest distance of the rows read in full first.
    """
    if len(turned) > 4 * k:
        first = ((turned[:4 * k] - query)**2).sum(1)
        bound = min(bound, np.partition(first, k - 1)[k - 1])
    left, partial, n = np.arange(len(turned)), np.zeros(len(turned)), turned.shape[1]
    for a in range(0, n, COLUMNS):
        z = min(a + COLUMNS, n)
        partial += ((turned[left, a:z] - query[a:z])**2).sum(1)
        far = bound * z / n * (1 + EPSILON / np.sqrt(z))**2 if z < n else bound
        keep = partial <= far * (1 + 1e-9) + 1e-12
        left, partial = left[keep], partial[keep]
    return left


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, lists: int = LISTS, probes: int = PROBES) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance): each query's k nearest.

    `vectors` and `queries` have vec_id (long) and embedding (numbers); a query is no
    candidate of its own. Ties go to the smaller vec_id. Rows whose vec_id or embedding is
    null, whose embedding is all zero or holds a null or non-finite number, or has another
    length than most, take no part. Equal vectors are searched for and compared once,
    however many rows have them. Repeated rows count once.
    """
    spark = vectors.sparkSession
    sound = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
             " and exists(embedding, x -> x <> 0)")
    tidy = lambda df: df.where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors, queries = tidy(vectors), tidy(queries)
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if usual is None:
        return empty
    vectors, queries = (df.where(F.size("embedding") == usual.n) for df in (vectors, queries))

    # Of equal vectors, the k + 1 smallest ids are all that any query can need.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = vectors.dropDuplicates().withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = written(points, "points")
    asked = written(queries.groupBy("embedding").agg(F.min("vec_id").alias("query")), "queries")

    sample = points.orderBy(F.xxhash64("embedding")).limit(SAMPLE).toArrow()
    sample, sample_ids = _matrix(sample["embedding"]), sample["ids"].combine_chunks()
    centroids = _centroids(sample, min(lists, len(sample)))
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(usual.n, usual.n)))[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = _squared(_matrix(b.column(0)), centroids).argmin(1) if b.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own, pa.int32())], ["embedding", "ids", "list"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(a, 1000) for b in batches for a in range(0, b.num_rows, 1000)):
            own = _matrix(b.column(0))
            near = np.argsort(_squared(own, centroids), axis=1)[:, :probes]
            known = _squared(own, sample)  # the query itself may be among them, so one more
            bound = np.partition(known, k, axis=1)[:, k] if len(sample) > k else np.full(len(own), np.inf)
            row = np.repeat(np.arange(len(own)), near.shape[1])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(row), b.column(1).take(row), pa.array(near.ravel(), pa.int32()), pa.array(bound[row])],
                ["embedding", "query", "list", "bound"])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest vectors of the sample: a query always has these, whatever the tests abandon."""
        for b in (b.slice(a, 1000) for b in batches for a in range(0, b.num_rows, 1000)):
            own = _matrix(b.column(0))
            near = np.argsort(_squared(own, sample), axis=1, kind="stable")[:, :k + 1]
            score = np.sqrt(((sample[near] - own[:, None])**2).sum(2))
            yield pa.RecordBatch.from_arrays(
                [b.column(1).take(np.repeat(np.arange(len(own)), near.shape[1])), sample_ids.take(near.ravel()),
                 pa.array(score.ravel())], ["query", "ids", "score"])

    points = written(points.mapInArrow(assign, "embedding array<double>, ids array<long>, list int"), "lists")
    probed = written(asked.mapInArrow(probe, "embedding array<double>, query long, list int, bound double"), "probes")

    # Long lists and much-probed ones are cut into blocks; every pair of blocks meets once.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cuts = F.broadcast(blocks(points, "np").join(blocks(probed, "nq"), "list"))
    deal = lambda n: F.pmod(F.xxhash64("embedding"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    points = points.join(cuts, "list").withColumn("p", deal("np")).withColumn("q", every("nq"))
    probed = probed.join(cuts, "list").withColumn("q", deal("nq")).withColumn("p", every("np"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out, ids = {"query": [], "score": []}, []
        if left.num_rows and right.num_rows:
            own, asking = _matrix(left["embedding"]), _matrix(right["embedding"])
            turned, turned_asking, bounds = own @ turn, asking @ turn, right["bound"].to_numpy()
            for i, query in enumerate(right["query"].to_pylist()):
                found = scan(turned_asking[i], turned, bounds[i] * (1 + 1e-9), k + 1)
                score = np.sqrt(((own[found] - asking[i])**2).sum(1))
                if len(found) > k + 1:  # ties with the last one stay
                    near = score <= np.partition(score, k)[k]
                    found, score = found[near], score[near]
                out["query"] += [query] * len(found)
                out["score"].append(score)
                ids.append(found)
        at = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int64))
        return pa.table({"query": pa.array(out["query"], pa.int64()), "ids": left["ids"].take(at),
                         "score": np.concatenate(out["score"]) if ids else np.zeros(0)})

    keys = lambda df, *cols: df.select("list", "p", "q", *cols).groupBy("list", "p", "q")
    found = keys(points, "embedding", "ids").cogroup(keys(probed, "embedding", "query", "bound")).applyInArrow(
        compare, "query long, ids array<long>, score double")
    found = found.union(asked.mapInArrow(sampled, "query long, ids array<long>, score double"))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = (found.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query", "vec_id")
             .agg(F.min("score").alias("score")).withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= k + 1))
    same = queries.dropDuplicates().join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (same.join(found, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
