"""How much a text is like a target domain: cross-entropy difference of two language models.

Both models interpolate bigrams with unigrams in the same way and share one vocabulary: all
words of the corpus. One learns from the target documents, the other from all. Each token is
scored by both, and a document's score is the mean of the differences.

The counts of the most frequent words go to every task. Those of pairs and of all other words,
whose number grows with the corpus, are cut into fragments by a hash. Batches of texts send
each fragment the keys that they hold, once each, and get the counts back in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import filter_bits, has_slot, long_texts, parts, slot_of, written
from llm.text_arrays import mix, slices, word_hashes, words

LISTED_WORDS = 1 << 20  # at most so many of the most frequent words are sent to every task
LISTED = 1 << 19  # words of text that a task gathers before it passes their pairs on
FILTER_BITS = 1 << 26  # of the filter of target ids sent to tasks, 8 MB
BIGRAM_SHARE = 0.7  # of a known pair's probability that comes from the pair's own counts
COUNTS = ["n", "target", "before", "target_before"]  # in corpus and target: occurrences, and those before another word


@dataclass(frozen=True)
class Vocabulary:
    """The listed words. A word's code is its rank by frequency, from 1; the start of a text has code 0."""
    hashes: np.ndarray  # sorted
    codes: np.ndarray  # of these hashes
    counts: np.ndarray  # COUNTS by code
    totals: np.ndarray  # smoothed number of words in corpus and target

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's code; other words get their hash, made negative."""
        other = hashes | np.int64(-1 << 63)
        if not len(self.hashes):
            return other
        low = (1 << len(hashes).bit_length()) - 1
        order = np.sort(hashes & ~low | np.arange(len(hashes))) & low  # nearly sorted, so that lookups stay in the cache
        at = np.empty(len(hashes), np.int64)
        at[order] = np.minimum(np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.codes[at], other)

    def keys(self, code: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One number for each word's pair with the word before it, then the codes of the words that aren't listed."""
        before = np.where(first, 0, np.roll(code, 1))
        keys, rare = before * (len(self.hashes) + 1) + code, np.flatnonzero((before < 0) | (code < 0))
        keys[rare] = mix(mix(before[rare].view(np.uint64)) + code[rare].view(np.uint64)).view(np.int64)
        return np.concatenate([keys, code[code < 0]])


@dataclass(frozen=True)
class Models:
    """Both models: the listed words, and by fragment the counts of all pairs and of all other words."""
    vocabulary: Vocabulary
    counts: DataFrame  # fragment, keys and their COUNTS, packed; a key may stand in several rows, whose counts add up
    fragments: int
    listed: int


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed; bytes of equal weight stand together, since the high ones hardly differ."""
    data = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _packed_counts(counts: np.ndarray) -> bytes:
    """COUNTS of some keys, compressed, in the least number of bytes that holds the largest one."""
    small = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return small.nbytes.to_bytes(8, "little") + bytes([small.itemsize]) + pa.compress(small.tobytes(), "zstd", asbytes=True)


def _unpacked_counts(packed: bytes) -> np.ndarray:
    data = pa.decompress(packed[9:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, f"u{packed[8]}").reshape(len(COUNTS), -1)


def _gathered(batches: Iterator[pa.RecordBatch], listed: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Runs of rows (text, value) with `listed` words or a little more: the values, each word's hash and its row in the run."""
    values, hashes, rows, n, held = [], [], [], 0, 0
    for batch in batches:
        for first, data, offsets in slices(batch.column(0)):
            start, end, row = words(data, offsets)
            values.append(batch.column(1).slice(first, len(offsets) - 1))
            hashes.append(word_hashes(data, start, end).view(np.int64))
            rows.append(row + n)
            n, held = n + len(offsets) - 1, held + len(row)
            if held >= listed:
                yield pa.concat_arrays(values), np.concatenate(hashes), np.concatenate(rows)
                values, hashes, rows, n, held = [], [], [], 0, 0
    if values:
        yield pa.concat_arrays(values), np.concatenate(hashes), np.concatenate(rows)


def _flags(target: pa.Array, row: np.ndarray) -> list[np.ndarray]:
    """For each of COUNTS, which words count."""
    own, last = target.to_numpy(zero_copy_only=False).astype(bool)[row], np.diff(row, append=-1) != 0
    return [np.ones(len(row), bool), own, ~last, own & ~last]


def _by_fragment(keys: np.ndarray, fragments: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of distinct sorted keys by fragment, and where each fragment starts and the last one ends."""
    part = (mix(keys.view(np.uint64)) % np.uint64(fragments)).astype(np.min_scalar_type(fragments))
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=fragments))])


def _told(docs: DataFrame, target_ids: DataFrame) -> tuple[DataFrame, Broadcast]:
    """Rows for `_once`: texts with the slots of their ids; and filters of the slots with target ids, and with both kinds.

    Slots with one kind of ids tell it without a join. Texts in the others come twice: joined, with slot -1, and as they were.
    """
    picked = target_ids.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("_id")).where("_id is not null").distinct()
    others = docs.select("doc_id").join(picked, F.col("doc_id") == F.col("_id"), "anti")
    targets = filter_bits(slot_of("_id", FILTER_BITS), picked, FILTER_BITS)
    filters = docs.sparkSession.sparkContext.broadcast((targets, targets & filter_bits(slot_of("doc_id", FILTER_BITS), others, FILTER_BITS)))

    @F.pandas_udf("boolean")
    def in_mixed_slot(slots: pd.Series) -> pd.Series:
        return pd.Series(has_slot(filters.value[1], slots.to_numpy()))

    slot = slot_of("doc_id", FILTER_BITS)
    joined = docs.select("doc_id", "text").where(in_mixed_slot(slot)).join(picked, F.col("doc_id") == F.col("_id"), "left")
    return docs.select("text", F.lit(False).alias("target"), slot.alias("slot")).union(
        joined.select("text", F.col("_id").isNotNull(), F.lit(-1).cast("long"))), filters


def _once(batches: Iterator[pa.RecordBatch], filters: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each text once, and whether it belongs to the target."""
    for batch in batches:
        slots, joined = batch.column(2).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        at, done = np.maximum(slots, 0), slots < 0
        target = np.where(done, joined, has_slot(filters[0], at))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(target)], ["text", "target"]).filter(
            pa.array(done | ~has_slot(filters[1], at)))


def learn_models(docs: DataFrame, target_ids: DataFrame, listed: int = LISTED, listed_words: int = LISTED_WORDS) -> Models:
    """Both models over one vocabulary: of all `docs`, and of those that `target_ids` (doc_id) names.

    Every word and every pair of words counts. `listed` (words of text whose pairs are counted
    at once) and `listed_words` (words whose counts every task gets) only set how the work is
    dealt out; scores don't depend on them.
    """
    spark = long_texts(docs.sparkSession)
    told, filters = _told(docs, target_ids)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for target, hashes, row in _gathered(_once(batches, filters.value), listed):
            found, where = np.unique(hashes, return_inverse=True)
            counts = [np.bincount(where[f], minlength=len(found)) for f in _flags(target, row)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (found, *counts))], ["word", *COUNTS])

    counted = written(told.mapInArrow(count_words, "word long, " + ", ".join(f"{c} long" for c in COUNTS))
                      .groupBy("word").agg(*(F.sum(c).alias(c) for c in COUNTS)), "words")
    levels = counted.groupBy("n").agg(F.count("*").alias("words"), *(F.sum(c).alias(f"all_{c}") for c in COUNTS)).orderBy(F.desc("n")).toArrow()
    fits = levels["n"].to_numpy()[np.cumsum(levels["words"].to_numpy()) <= listed_words]
    top = counted.where(F.col("n") >= int(fits[-1])).toArrow() if len(fits) else counted.limit(0).toArrow()
    everything = np.array([levels[f"all_{c}"].to_numpy().sum() for c in COUNTS], np.int64)
    counts = np.stack([top[c].to_numpy() for c in COUNTS])
    rank, order = np.lexsort([top["word"].to_numpy(), -counts[0]]), np.argsort(top["word"].to_numpy())
    codes = np.empty(len(rank), np.int64)
    codes[rank] = np.arange(1, len(rank) + 1)
    texts = everything[:2] - everything[2:]  # each has one last word, and so one first word
    vocabulary = Vocabulary(top["word"].to_numpy()[order], codes[order], np.column_stack([[0, 0, *texts], counts[:, rank]]),
                            everything[:2] + 0.5 * (levels["words"].to_numpy().sum() + 2))
    shared, fragments = spark.sparkContext.broadcast(vocabulary), 2 * parts(spark)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for target, hashes, row in _gathered(_once(batches, filters.value), listed):
            code = shared.value.encode(hashes)
            found, where = np.unique(shared.value.keys(code, np.diff(row, prepend=-1) != 0), return_inverse=True)
            pair, single, rare = where[:len(code)], where[len(code):], code < 0
            n = np.stack([np.bincount(np.concatenate([pair[f] if k < 2 else pair[:0], single[f[rare]]]), minlength=len(found))
                          for k, f in enumerate(_flags(target, row))])
            order, at = _by_fragment(found, fragments)
            own = [(k, order[a:b]) for k, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in own], pa.int32()), pa.array([_packed(np.diff(found[o], prepend=0)) for _, o in own], pa.binary()),
                pa.array([_packed_counts(n[:, o]) for _, o in own], pa.binary())], ["fragment", "keys", "counts"])

    return Models(vocabulary, told.mapInArrow(count_pairs, "fragment int, keys binary, counts binary"), fragments, listed)


def _look_up(learned: pa.Table, asked: pa.Table) -> pa.Table:
    """One fragment: the COUNTS of the keys that each batch asks for, in their order."""
    keys = np.concatenate([np.zeros(1, np.int64), *(np.cumsum(_unpacked(k)) for k in learned["keys"].to_pylist())])
    counts = np.concatenate([np.zeros((4, 1), np.uint8), *(_unpacked_counts(c) for c in learned["counts"].to_pylist())], axis=1)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[starts], np.stack([np.add.reduceat(c[order], starts, dtype=np.int64) for c in counts])

    def answer(packed: bytes) -> bytes:
        own = np.cumsum(_unpacked(packed))
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        return _packed_counts(counts[:, at] * (keys[at] == own))
    return pa.table({"batch": asked["batch"], "fragment": asked["fragment"],
                     "counts": pa.array([answer(k) for k in asked["keys"].to_pylist()], pa.binary())})


def score_documents(docs: DataFrame, models: Models) -> DataFrame:
    """doc_id, n_words, target_loss, corpus_loss (nats a word) and score, the first less the second.

    A low score means that the text is more like the target than like the corpus. Texts
    without words have 0 words and null losses. Repeated rows stay.
    """
    shared = long_texts(docs.sparkSession).sparkContext.broadcast(models.vocabulary)
    fragments, listed, id_type = models.fragments, models.listed, docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, row in _gathered(batches, listed):
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([_packed(np.bincount(row, minlength=len(ids)))], pa.binary()),
                pa.array([_packed(shared.value.encode(hashes))], pa.binary())], ["batch", "ids", "sizes", "codes"])

    def firsts(sizes: np.ndarray) -> np.ndarray:
        """Which words are the first of their text."""
        return np.diff(np.repeat(np.arange(len(sizes)), sizes), prepend=-1) != 0

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, sizes, codes in (row.values() for batch in batches for row in batch.to_pylist()):
            found = np.sort(shared.value.keys(_unpacked(codes), firsts(_unpacked(sizes))))
            found = found[np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])]
            order, at = _by_fragment(found, fragments)
            own = [(k, order[a:b]) for k, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([key] * len(own), pa.string()), pa.array([k for k, _ in own], pa.int32()),
                pa.array([_packed(np.diff(found[o], prepend=0)) for _, o in own], pa.binary())], ["batch", "fragment", "keys"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known, totals = shared.value.counts, shared.value.totals[:, None]
        sizes, code = _unpacked(texts["sizes"][0].as_py()), _unpacked(texts["codes"][0].as_py())
        first, rare = firsts(sizes), code < 0
        found, where = np.unique(shared.value.keys(code, first), return_inverse=True)
        counts = np.zeros((4, len(found)), np.int64)
        if len(found):
            got = sorted(zip(answers["fragment"].to_pylist(), answers["counts"].to_pylist()))
            counts[:, _by_fragment(found, fragments)[0]] = np.concatenate([_unpacked_counts(c) for _, c in got], axis=1)
        single, pair = known[:, np.maximum(code, 0)], counts[:2, where[:len(code)]]
        single[:, rare] = counts[:, where[len(code):]]
        context = np.where(first, known[2:, :1], np.roll(single[2:], 1, axis=1))
        alone = (single[:2] + 0.5) / totals
        chance = np.where(pair[0] > 0, BIGRAM_SHARE * pair / np.maximum(context, 1) + (1 - BIGRAM_SHARE) * alone, alone)
        row = np.repeat(np.arange(len(sizes)), sizes)
        corpus, target = (pa.array(np.bincount(row, -np.log(c), len(sizes)) / np.maximum(sizes, 1), mask=sizes == 0) for c in chance)
        return pa.table({"doc_id": texts["ids"].combine_chunks().flatten(), "n_words": sizes, "target_loss": target, "corpus_loss": corpus})

    coded = written(docs.select("text", "doc_id").mapInArrow(
        encode, f"batch string, ids array<{id_type}>, sizes binary, codes binary"), "coded-texts")
    asked = coded.select("batch", "sizes", "codes").mapInArrow(ask, "batch string, fragment int, keys binary")
    answers = models.counts.groupBy("fragment").cogroup(asked.groupBy("fragment")).applyInArrow(
        _look_up, "batch string, fragment int, counts binary")
    return coded.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        score, f"doc_id {id_type}, n_words long, target_loss double, corpus_loss double").withColumn(
        "score", F.col("target_loss") - F.col("corpus_loss"))
