"""Token ids of a corpus in files that give any token without decoding the ones before it.

Ids are written as directly addressable codes. Every id is split into chunks of bits, the
lowest first. Level 0 holds the first chunk of every id, level 1 the second chunk of those
ids that have one, and so on. A bitmap per level marks the ids that go on, and a directory
counts the marks before every 512th place. So the place of an id's next chunk is found by
counting, and a run of ids is a run of chunks on every level. The chunk sizes are those
that make the file smallest.

One file, all numbers little-endian:
  8 bytes      the name of the format
  int64        how many documents, ids and levels it has
  int64 x 2    per level: bits of a chunk, number of chunks
  int64        doc_id of every document, then the end of every document in ids
  1 bit        per document: whether it has a doc_id
  per level    chunks, then (but for the last level) bitmap and directory (uint32)
Every part starts at a multiple of 8 bytes.

A folder of such files has an index table, `<folder>/index`, with one row per file. Only the
files in it count: what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.byte_pairs import split
from llm.storage import long_texts, parts

NAME = b"TOKIDS01"
BLOCK = 512  # places between two entries of a directory
FILE_IDS = 1 << 22  # a file is closed once it has so many ids
RUN_IDS = 1 << 20  # ids decoded at once
RUN_CHARS = 1_000_000  # characters encoded at once
KNOWN_WORDS = 1 << 20  # words whose ids a Python process remembers, from one task to the next
_SPACE, _LETTER, _NUMBER = r"\t-\r \x85\xA0", "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
#: Splits a text of characters up to U+00FF as `byte_pairs.SPLIT` does, in half the time.
LATIN = re.compile(rf" ?[{_LETTER}]+| ?[{_NUMBER}]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def chunk_widths(ids: np.ndarray) -> list[int]:
    """The chunk sizes, in bits, that take the least space for `ids`."""
    bits = np.frexp(ids.astype(np.float64))[1]
    longer = len(ids) - np.cumsum(np.bincount(bits, minlength=1))  # ids of more than k bits
    longest = max(1, len(longer) - 1)
    at_least = np.concatenate([[len(ids)], longer[1:longest], [0]])  # ids with a chunk that starts at bit k
    cost, width = np.zeros(longest + 1), np.zeros(longest + 1, int)
    for k in range(longest - 1, -1, -1):
        last = np.arange(k + 1, longest + 1) == longest
        own = at_least[k] * (np.arange(1, longest - k + 1) + np.where(last, 0, 1 + 32 / BLOCK))
        best = int(np.argmin(own + cost[k + 1:]))
        cost[k], width[k] = own[best] + cost[k + 1 + best], best + 1
    found, k = [], 0
    while k < longest:
        found.append(int(width[k]))
        k += found[-1]
    return found


def _padded(data: np.ndarray) -> bytes:
    raw = data.tobytes()
    return raw + b"\0" * (-len(raw) % 8)


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest `width` bits of every value, one after another."""
    places = np.arange(width, dtype=np.uint32)
    runs = [np.packbits((values[a:a + 65536, None] >> places & 1).astype(np.uint8), bitorder="little")
            for a in range(0, len(values), 65536)]
    return np.concatenate(runs) if runs else np.zeros(0, np.uint8)


def token_file(doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's content: documents with `sizes` ids each, which follow one another in `ids`."""
    left, levels, body = ids.astype(np.uint32), [], []
    widths = chunk_widths(left)
    for k, width in enumerate(widths):
        levels += [width, len(left)]
        body.append(_padded(_packed(left, width)))
        if k < len(widths) - 1:
            left = left >> np.uint32(width)
            more = left > 0
            before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK)) if len(more) else [])])
            body += [_padded(np.packbits(more, bitorder="little")), _padded(before.astype("<u4"))]
            left = left[more]
    head = np.array([len(doc_ids), len(ids), len(widths), *levels, *[i or 0 for i in doc_ids], *np.cumsum(sizes)], "<i8")
    has_id = np.packbits(np.array([i is not None for i in doc_ids], bool), bitorder="little")
    return b"".join([NAME, head.tobytes(), _padded(has_id), *body])


class TokenFile:
    """Reads documents, runs of ids and single ids of one file; only the bytes needed are fetched."""

    def __init__(self, path: str):
        system, at = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(at)
        if self.file.read_at(8, 0) != NAME:
            raise ValueError(f"{path} is no file of token ids")
        docs, self.n_ids, n_levels = self._numbers(8, 3)
        levels = self._numbers(32, 2 * n_levels).reshape(-1, 2).tolist()
        at = 32 + 16 * n_levels
        ids, ends = self._numbers(at, 2 * docs).reshape(2, -1)
        at += 16 * docs
        has_id = self._bits(at, 0, docs)
        self.doc_ids = [i if known else None for i, known in zip(ids.tolist(), has_id.tolist())]
        self.bounds = np.concatenate([[0], ends])
        at += -(-docs // 64) * 8
        self.levels = []  # width, where the chunks start, the bitmap and the directory
        for width, n in levels:
            bitmap = at + -(-n * width // 64) * 8
            self.levels.append((width, at, bitmap, bitmap + -(-n // 64) * 8))
            at = self.levels[-1][3] + -(-(-(-n // BLOCK) + 1) // 2) * 8

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * int(n), int(at)), "<i8")

    def _bits(self, at: int, a: int, b: int) -> np.ndarray:
        """Bits a to b of the bitmap that starts at byte `at`."""
        data = np.frombuffer(self.file.read_at(-(-b // 8) - a // 8, at + a // 8), np.uint8)
        return np.unpackbits(data, bitorder="little")[a % 8:a % 8 + b - a].astype(bool)

    def _chunks(self, at: int, width: int, a: int, b: int) -> np.ndarray:
        first, last = a * width // 8, -(-b * width // 8)
        data = np.frombuffer(self.file.read_at(last - first, at + first) + bytes(8), np.uint8)
        bit = np.arange(a, b) * width - first * 8
        number = np.uint32 if width < 26 else np.uint64  # a chunk may begin at any of a byte's bits
        byte, found = bit >> 3, np.zeros(b - a, number)
        for k in range((width + 14) // 8):
            found |= data[byte + k].astype(number) << number(8 * k)
        return (found >> (bit & 7).astype(number) & number((1 << width) - 1)).astype(np.uint32)

    def ids(self, a: int, b: int) -> np.ndarray:
        """The ids from place a up to b, not included, as unsigned 32-bit integers."""
        if not 0 <= a <= b <= self.n_ids:
            raise IndexError(f"ids {a} to {b} of {self.n_ids}")
        found, where, shift = np.zeros(b - a, np.uint32), np.arange(b - a), 0
        for k, (width, chunks, bitmap, directory) in enumerate(self.levels):
            if a == b:
                break
            found[where] |= self._chunks(chunks, width, a, b) << np.uint32(shift)
            if k < len(self.levels) - 1:
                block = a // BLOCK
                before = int(np.frombuffer(self.file.read_at(4, directory + 4 * block), "<u4")[0])
                more = self._bits(bitmap, a, b)
                a = before + int(self._bits(bitmap, block * BLOCK, a).sum())
                b, where, shift = a + int(more.sum()), where[more], shift + width
        return found

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's k-th document, from 0."""
        return self.ids(int(self.bounds[k]), int(self.bounds[k + 1]))


def _words(text: str, special: dict[str, int]) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return next(split([text], special))
    return next(split([text], special)) if any(mark in text for mark in special) else LATIN.findall(text)


class WordIds(dict):
    """Every word's number; a word met for the first time gets the next one. `starts` and `flat` hold
    the ids of the words by number."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {x.content: i for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new, self.starts, self.flat = [], np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and how many each text has."""
        if len(self) > KNOWN_WORDS:
            self.forget()
        texts = [_words(text, self.special) for text in texts]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64)
        if self.new:
            found = self.tokenizer.encode(self.new, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(self.new))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.flat = np.concatenate([self.flat, np.array(found.ids, np.uint32)])
            self.new = []
        sizes = np.diff(self.starts)[numbers]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + sizes, sizes)
        words = np.cumsum([0, *map(len, texts)])
        return self.flat[places], np.diff(np.concatenate([[0], ends])[words])


@lru_cache(maxsize=1)
def known_words(tokenizer_json: str) -> WordIds:
    """The words that this process knows, with their ids."""
    return WordIds(tokenizer_json)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """doc_ids and texts of about RUN_CHARS characters at a time; a null text is empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= RUN_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _writer(tokenizer_json: str, end_id: int, folder: str):
    """Arrow batches of (doc_id, text) to files; a row for each: part, number, path, docs, ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known_words(tokenizer_json)
        system, at = fs.FileSystem.from_uri(folder)
        part, number = TaskContext.get().partitionId(), 0
        docs, sizes, ids = [], [], []

        def close() -> pa.RecordBatch:
            name = f"ids-{part:05d}-{number:05d}-{uuid.uuid4().hex}"
            with system.open_output_stream(f"{at}/{name}") as f:
                f.write(token_file(docs, np.concatenate(sizes), np.concatenate(ids)))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": f"{folder}/{name}",
                                                "docs": len(docs), "ids": sum(map(len, ids))}])

        for doc_ids, texts in _runs(batches):
            found, n = words.encode(texts)
            ids.append(np.insert(found, np.cumsum(n), end_id))
            sizes.append(n + 1)
            docs += doc_ids
            if sum(map(len, ids)) >= FILE_IDS:
                yield close()
                number, docs, sizes, ids = number + 1, [], [], []
        if docs:
            yield close()
    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> DataFrame:
    """Write the token ids of every `text` in `docs` (doc_id, text; other columns are ignored),
    each followed by `end_id`, to files in the new `folder`, and return its index: path, start
    (ids in the files before), docs, ids.

    Documents are in ascending doc_id order over all files, rows without doc_id first, rows with
    the same one in a fixed order. A null or empty text is `end_id` alone. `tokenizer_path` is
    a byte-level BPE vocabulary's JSON file on the driver. `folder` must be shared by all
    executors and be known to pyarrow: a mounted folder, or an address it can open.
    """
    spark = long_texts(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        writer = _writer(f.read(), end_id, folder)
    system, at = fs.FileSystem.from_uri(folder)
    system.create_dir(at)
    order = [F.col("doc_id"), F.xxhash64("text")]  # a doc_id with very many rows is dealt by their texts
    ordered = docs.select("doc_id", "text").repartitionByRange(parts(spark), *order).sortWithinPartitions(*order)
    ordered.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        writer, "part long, number long, path string, docs long, ids long").write.parquet(f"{folder}/written")
    files = spark.read.parquet(f"{folder}/written")
    # One row per file of millions of ids.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"), "docs", "ids").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            file = TokenFile(path)
            bounds, doc = file.bounds, 0
            while doc < len(file.doc_ids):
                to = max(doc + 1, int(np.searchsorted(bounds, bounds[doc] + RUN_IDS, "right")) - 1)
                ids = file.ids(int(bounds[doc]), int(bounds[to])).astype("<u4", copy=False)
                ends = pa.array(4 * (bounds[doc:to + 1] - bounds[doc]), pa.int64())
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - doc, [None, ends.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(file.doc_ids[doc:to], pa.int64()), pa.array(start + bounds[doc:to]),
                                                  data.cast(pa.binary())], ["doc_id", "start", "ids"])
                doc = to


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in a folder written by `write_token_files`: doc_id, start (ids before it
    in all files) and ids, its own as little-endian unsigned 32-bit integers."""
    index = spark.read.parquet(f"{folder}/index").select("path", "start").repartition(parts(spark), "path")
    return index.mapInArrow(_documents, "doc_id long, start long, ids binary")
