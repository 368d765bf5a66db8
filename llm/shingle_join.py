"""Groups of near-duplicate documents: an exact Jaccard join on word 5-grams, cut vertically.

The order of all n-grams (their hashes) is cut into fragments. Each fragment sees a thin
slice of every document and counts on its own; the counts are summed afterwards:

1. Which n-grams occur in two documents or more is found per fragment. Only documents with
   enough shared n-grams can have a partner; the rest leave here.
2. Candidate pairs share one of each document's first n-grams, frequent ones ordered last.
   Every candidate is compared with the hub of its n-gram, and groups merge. Then one set of each
   group is compared with several hubs of every n-gram that it shares with other groups. What
   is still apart is compared in full at last. A group of n copies so takes about n
   comparisons, and no link between groups is missed. A parity sketch rules out most pairs
   before: the bits in which two sketches differ can't be more than the n-grams in which
   the sets do.
3. A pair's overlap is counted per fragment and summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import connected, filter_bits, has_slot, long_texts, parts, scratch, slot_of, written
from llm.text_arrays import shingle_sets

BATCH = 1500  # documents whose n-grams a task holds at once
SEGMENTS = 8  # fragments of a pair's overlap count
HUBS = 1, 4, 4  # hubs of an n-gram in each round
SKETCH = 16  # 64-bit words of a set's parity sketch
FREQUENT, MOST_FREQUENT = 32, 1 << 18  # n-grams ordered last: seen so often; at most so many are listed
FILTER_BITS = 1 << 23  # of the candidate filter sent to tasks, 1 MB


def _digest(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _segments(fragments: int):
    """Arrow batches of (id, text) to one row per fragment with the batch's n-grams in it.

    `head` (with the first fragment only): ids, set sizes, set digests and how many of
    each set's n-grams repeat inside the batch. Repeated n-grams go out once, after those
    of the documents, so a very common one costs each batch one entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(b.slice(a, BATCH) for b in batches for a in range(0, b.num_rows, BATCH)):
            n, digests, sets, seen = np.zeros(batch.num_rows, np.int64), [], [], set()
            for i, grams in shingle_sets(batch.column(1)):
                n[i] = len(grams)
                digests.append(_digest(grams))
                sets.append(grams if digests[-1] not in seen else grams[:0])
                seen.add(digests[-1])
            sizes = np.array([len(s) for s in sets])
            grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(grams, kind="stable")
            ranked = grams[order]
            same = ranked[1:] == ranked[:-1]
            again = np.zeros(len(grams), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            repeated = np.bincount(owner[again], minlength=len(sets))
            firsts = np.unique(grams[again])
            grams = np.concatenate([grams[~again], firsts])
            owner = np.concatenate([owner[~again], np.full(len(firsts), len(sets))])
            part = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            grams, owner, part = grams[order].astype(np.uint32), owner[order], part[order]
            at = np.searchsorted(part, np.arange(fragments + 1))
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            head = np.concatenate([ids, n, np.array(digests), repeated,
                                   batch.column(0).is_null().to_numpy(zero_copy_only=False)]).astype(np.int64)
            # By its place too: batches with the same rows stay apart.
            key = hashlib.blake2b(head.tobytes() + np.array([task, k]).tobytes(), digest_size=16).digest()
            yield pa.RecordBatch.from_pydict({
                "batch": [key] * fragments, "fragment": list(range(fragments)),
                "head": [head.tobytes(), *[None] * (fragments - 1)],
                "sizes": [np.bincount(owner[a:b], minlength=len(sets) + 1).astype(np.uint32).tobytes()
                          for a, b in zip(at[:-1], at[1:])],
                "grams": [grams[a:b].tobytes() for a, b in zip(at[:-1], at[1:])],
            }, schema=pa.schema([("batch", pa.binary()), ("fragment", pa.int32()), ("head", pa.binary()),
                                 ("sizes", pa.binary()), ("grams", pa.binary())]))
    return run


def _count_shared(group: pa.Table) -> pa.Table:
    """One fragment: per batch, how many n-grams of each document other batches have too."""
    grams = [np.frombuffer(x, np.uint32) for x in group["grams"].to_pylist()]
    ranked = np.sort(np.concatenate(grams))
    shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    out = []
    for own, sizes in zip(grams, group["sizes"].to_pylist()):
        found = np.zeros(len(own) + 1, np.int64)
        if len(shared) and len(own):
            at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
            np.cumsum(shared[at] == own, out=found[1:])
        ends = np.cumsum(np.frombuffer(sizes, np.uint32).astype(np.int64))[:-1]
        out.append(np.diff(found[ends], prepend=0).astype(np.uint32).tobytes())
    return pa.table({"batch": group["batch"], "head": group["head"], "shared": pa.array(out, pa.binary())})


def _sum_shared(percent: int):
    """One batch: its documents with set size, digest, and whether a partner is possible."""
    def run(group: pa.Table) -> pa.Table:
        head = next(x for x in group["head"].to_pylist() if x is not None)
        ids, n, digests, repeated, no_id = np.frombuffer(head, np.int64).reshape(5, -1)
        shared = repeated + sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in group["shared"].to_pylist())
        return pa.table({"doc_id": pa.array(ids, mask=no_id.astype(bool)), "n_shingles": n, "set_id": digests,
                         "candidate": (n > 0) & (100 * shared >= percent * n)})
    return run


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Whether an odd number of n-grams falls on each of SKETCH * 64 bits."""
    slots = (grams >> np.uint64(32)) * np.uint64(SKETCH * 64) >> np.uint64(32)
    return np.packbits((np.bincount(slots.astype(np.int64), minlength=SKETCH * 64) & 1).astype(bool)).view(np.int64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether size and sketch of two rows, by their aliases, allow a link."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum((F.bit_count(F.get(f"{a}.sketch", i).bitwiseXOR(F.get(f"{b}.sketch", i))) for i in range(SKETCH)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def _candidate_sets(wanted: np.ndarray):
    """Arrow batches of (id, slot, text) to the sets of rows whose slot is in the bit filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(1).to_numpy()
            batch = batch.filter(pa.array(has_slot(wanted, slot)))
            ids = batch.column(0)
            for a in range(0, batch.num_rows, 500):
                sets = [s for _, s in shingle_sets(batch.column(2)[a:a + 500])]
                values = pa.array(np.concatenate(sets).view(np.int64))
                at = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids[a:a + 500], pa.array([_digest(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(at, values),
                     pa.array([_sketch(s) for s in sets], pa.list_(pa.int64()))], ["doc_id", "set_id", "grams", "sketch"])
    return run


def _first_grams(frequent: np.ndarray, percent: int):
    """Arrow batches of (set_id, grams) to the first n-grams of each set: two sets similar
    enough share at least one of them. `frequent`, sorted, come last in the order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for key, grams in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = grams.values.to_numpy()
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    own = own[np.argsort(frequent[at] == own, kind="stable")]
                found.append(own[:len(own) - -(-percent * len(own) // 100) + 1])
                keys.append(np.full(len(found[-1]), key))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(keys))],
                                                 ["gram", "set_id"])
    return run


def _alike(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose Jaccard similarity is high enough; overlaps are summed by segment."""
    left = segments.select(F.col("set_id").alias("a"), "segment", F.col("grams").alias("x"), F.col("n").alias("na"))
    right = segments.select(F.col("set_id").alias("b"), "segment", F.col("grams").alias("y"), F.col("n").alias("nb"))
    counts = pairs.join(left, "a").join(right, ["b", "segment"]).select(
        "a", "b", "na", "nb", F.size(F.array_intersect("x", "y")).alias("both"))
    return (counts.groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both"))
            .where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per row of `docs` (doc_id, text; other columns are ignored): doc_id, n_shingles (its
    distinct word 5-grams) and component_id, the smallest doc_id that links can reach.

    Two documents link when their sets' Jaccard similarity is at least `percent` / 100. Null,
    empty and blank texts have no set and link with nothing. Repeated rows give repeated
    rows in one component. A row without doc_id keeps its set's component, null if it has none.
    """
    spark = long_texts(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.mapInArrow(
        _segments(parts(spark)), "batch binary, fragment int, head binary, sizes binary, grams binary"
    ).groupBy("fragment").applyInArrow(_count_shared, "batch binary, head binary, shared binary")
    sets = written(found.groupBy("batch").applyInArrow(
        _sum_shared(percent), "doc_id long, n_shingles long, set_id long, candidate boolean"), "sets")

    firsts = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("candidate").alias("candidate"))
    wanted = written(firsts.where("candidate and doc_id is not null").select("set_id", "doc_id"), "wanted")
    bits = filter_bits(slot_of("doc_id", FILTER_BITS), wanted, FILTER_BITS)
    grams = docs.select("doc_id", slot_of("doc_id", FILTER_BITS).alias("slot"), "text").where("doc_id is not null").mapInArrow(
        _candidate_sets(bits), "doc_id long, set_id long, grams array<long>, sketch array<long>")
    with scratch(spark) as folder:
        grams = grams.join(wanted, ["doc_id", "set_id"], "semi").dropDuplicates(["set_id"]).drop("doc_id")
        groups = written(_group_sets(written(grams, "grams", folder), percent, folder), "groups")

    smallest = firsts.join(groups, "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    smallest = written(smallest, "smallest")
    component = smallest.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    by_set = smallest.join(component, "label").select("set_id", "component_id")
    linked = sets.where("n_shingles > 0").join(by_set, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone)


def _group_sets(grams: DataFrame, percent: int, folder: str) -> DataFrame:
    """(set_id, label) of the sets (set_id, grams) that link with another. Its tables go to `folder`."""
    first = "gram long, set_id long"
    listed = grams.select("set_id", "grams")
    counts = listed.mapInArrow(_first_grams(np.zeros(0, np.int64), percent), first).groupBy("gram").count()
    rows = counts.where(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "gram").limit(MOST_FREQUENT).select("gram")
    frequent = np.sort(rows.toArrow()["gram"].to_numpy().astype(np.int64))
    found = listed.mapInArrow(_first_grams(frequent, percent), first)
    shared = found.groupBy("gram").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).where("lo < hi")
    found = written(found.join(shared.select("gram"), "gram", "semi"), "first-grams", folder)
    sketches = written(grams.select("set_id", F.size("grams").alias("n"), "sketch"), "sketches", folder)

    # By the unsigned top bits, as the fragments of the whole order are cut.
    cut = lambda x: F.shiftrightunsigned(x, 61).cast("int")
    segments = written(grams.select("set_id", F.size("grams").alias("n"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(SEGMENTS - 1)), lambda k: F.struct(
            k.alias("segment"), F.filter("grams", lambda x: cut(x) == k).alias("grams")))).alias("s"))
        .select("set_id", "n", "s.*").where("size(grams) > 0"), "segments", folder)

    labels = None  # of the sets that have a link so far
    for turn in range(len(HUBS) + 1):
        now = found.withColumn("label", F.col("set_id")) if labels is None else found.join(
            labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
        now = written(now, "labelled", folder)
        # At first, an n-gram's hub is that of its whole group of copies; later, the n-grams have one of four choices.
        chance = lambda x, k: F.xxhash64(x, F.lit(turn), F.lit(k), *([F.pmod("gram", F.lit(4))] if turn else []))
        open_grams = now.groupBy("gram").agg(
            F.min("label").alias("lo"), F.max("label").alias("hi"),
            F.array_distinct(F.array(*[F.min_by(F.struct("set_id", "label"), chance("set_id", k)) for k in range((*HUBS, 1)[turn])])).alias("hubs")
        ).where("lo < hi")
        if turn < len(HUBS):
            pairs = now.join(open_grams.select("gram", F.explode("hubs").alias("hub")), "gram").where("label <> hub.label")
            if turn:  # one set stands for those of its n-gram that are joined already
                pairs = pairs.groupBy("gram", "label", "hub").agg(F.min_by("set_id", chance("set_id", -1)).alias("set_id"))
            pairs = pairs.select(
                F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct()
            pairs = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.set_id")).join(
                sketches.alias("y"), (F.col("b") == F.col("y.set_id")) & _may_link("x", "y", percent)).select("a", "b")
        else:
            rest = written(now.join(open_grams.select("gram"), "gram", "semi").join(sketches, "set_id"), "rest", folder)
            pairs = rest.alias("x").join(rest.alias("y"), F.expr(
                "x.gram = y.gram and x.set_id < y.set_id and x.label <> y.label") & _may_link("x", "y", percent)).select(
                F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
        links = _alike(written(pairs, "pairs", folder), segments, percent)
        if labels is not None:
            links = links.union(labels.select("set_id", "label").toDF("a", "b"))
        labels = connected(links, folder).toDF("set_id", "label")
    return labels
