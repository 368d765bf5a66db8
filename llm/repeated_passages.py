"""Removal of passages that other documents hold too, by content-defined chunks.

A gear hash rolls over each text and cuts it, before a word, wherever its top bits are
zero. The cuts depend on the 16 bytes before them alone, so text put in or taken out moves
only the cuts next to it, and a passage has the same ones wherever it stands. From each cut
a chunk reaches to the first place to stop, told by the same hash, at which it is as long as
a passage must be: a common phrase alone is never a repeat. So chunks overlap. They are compared by digest; the
document with the smallest doc_id keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import filter_bits, has_slot, long_texts, written
from llm.text_arrays import run_hashes, slices, word_hashes, words

WINDOW = 16  # bytes that a 16-bit gear hash remembers
CUT_BITS = 2  # a chunk starts every 2**CUT_BITS words on average
STOP_BITS = 1  # and may end every 2**STOP_BITS words; every start is such a place too
FILTER_BITS = 1 << 25  # of the filter for chunks without a repeat, 4 MB
MIN_WORDS = 25  # of a passage: fewer repeated words in a row stay

_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 2**16, 256, dtype=np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash (h = 2h + gear of the byte, in 16 bits) after each byte, by doubling."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    return h


def chunks(texts: pa.Array, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: each chunk's row, start and end byte in its text, digest. Every chunk has `least` words or more."""
    for first, data, offsets in slices(texts):
        start, end, row = words(data, offsets)
        if not len(start):
            continue
        gear, inner, first_word = gear_hashes(data)[start - 1], start - offsets[row] >= WINDOW, np.diff(row, prepend=-1) > 0
        at, stops = (np.flatnonzero(first_word | inner & (gear >> np.uint16(16 - bits) == 0)) for bits in (CUT_BITS, STOP_BITS))
        stops = np.append(stops, len(start))
        to = np.maximum(stops[np.minimum(np.searchsorted(stops, at + least), len(stops) - 1)], at + least)
        ends = np.flatnonzero(np.diff(row, append=-1)) + 1  # of the texts; each one's last words are a chunk too
        at, to = np.concatenate([at, ends - least]), np.concatenate([to, ends])
        whole = (at >= 0) & (to <= len(start))
        at, to = at[whole], to[whole]
        whole = row[at] == row[to - 1]
        at, to = at[whole], to[whole]
        owner = row[at]
        yield (owner + first, start[at] - offsets[owner], end[to - 1] - offsets[owner],
               run_hashes(word_hashes(data, start, end, lower=False), at, to))


def _chunk_rows(least: int, wanted: np.ndarray | None = None):
    """Arrow batches of (id, text, text's key) to chunks; with a bit filter, only those whose digest may be in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(2)
            for row, a, b, digest in chunks(batch.column(1), least):
                digest = digest.view(np.int64)
                if wanted is not None:
                    some = has_slot(wanted, digest & (FILTER_BITS - 1))
                    row, a, b, digest = row[some], a[some], b[some], digest[some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest), ids.take(pa.array(row)), keys.take(pa.array(row)), pa.array(a, pa.int32()), pa.array(b, pa.int32())],
                    ["digest", "doc_id", "text_key", "start", "end"])
    return run


def _without(text: str | None, found: list | None) -> tuple[str | None, int]:
    """`text` without its repeated chunks; the words removed."""
    if not found:
        return text, 0
    data, kept, removed, done = text.encode(), [], 0, 0
    runs: list[list[int]] = []
    for a, b in sorted({(x["start"], x["end"]) for x in found}):
        if runs and not data[runs[-1][1]:a].strip(b" \t\n\x0b\x0c\r"):
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    for a, b in runs:
        kept.append(data[done:a].rstrip(b" \t") if data[b:b + 1] in (b"", b"\n") else data[done:a])
        done = b if not data[b:b + 1] == b" " else b + 1
        removed += len(data[a:b].split())
    return b"".join([*kept, data[done:]]).decode(), removed


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with `text` cut and a column `removed_words` (long) added.

    A passage of `min_words` words or more that one document with a smaller doc_id holds as
    well is taken out; up to a few words at its ends stay, where chunks reach over into
    other text. A whole copy is left with an empty text. Repeats inside one
    document stay, as do those between rows with the same doc_id, which count as one document.
    Null texts stay null, and rows without doc_id stay as they are. A column `removed_words`
    of `docs` is replaced.
    """
    long_texts(docs.sparkSession)
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")]  # rows may share an id, but not their text
    keyed = docs.select(key[0], "text", key[1]).where("doc_id is not null")
    columns = "digest long, doc_id long, text_key long, start int, end int"
    repeated = (keyed.mapInArrow(_chunk_rows(min_words), columns).groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                .where("keeper < last").select("digest", "keeper"))
    repeated = written(repeated, "repeated-digests")
    bits = filter_bits(F.col("digest").bitwiseAND(F.lit(FILTER_BITS - 1)), repeated, FILTER_BITS)
    found = keyed.mapInArrow(_chunk_rows(min_words, bits), columns).join(repeated, "digest").where("doc_id > keeper")
    found = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    found = written(found, "repeated-chunks")

    @F.udf("text string, removed long", useArrow=True)
    def cut(text, found):
        return _without(text, found)

    rest = [c for c in docs.columns if c not in ("text", "removed_words")]
    joined = docs.select(*key, "text", F.struct(*rest).alias("rest")).join(found, ["doc_id", "text_key"], "left")
    joined = joined.withColumn("cut", F.when(F.col("found").isNotNull(), cut("text", "found")))
    text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("text")).alias("text")
    return joined.select(*[text if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns if c != "removed_words"],
                         F.coalesce("cut.removed", F.lit(0)).cast("long").alias("removed_words"))
