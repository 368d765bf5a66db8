"""Byte-pair encoding and decoding with a minimal word automaton.

Frequent words are compiled into a minimal acyclic automaton: words share their beginnings
and their endings. Every edge carries how many words sort before those behind it, so the
sum along a word is its place in the lexicon and leads to its token ids. Tasks map the
automaton into memory and walk it for all distinct words of a slice at once; words that it
lacks are merged by the vocabulary's rules, with the same ids as a result.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import long_texts

LEXICON = 1 << 17  # words compiled at most; the rest is merged
SLICE_CHARS = 1_000_000
_SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How byte-level vocabularies of this kind split text before merging.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary: each id's bytes, the merges by rank, and special strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = _byte_names()
        ids = spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        pieces = {i: bytes(names[c] for c in s) for s, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.of_byte = np.array([ids[c] for c, _ in sorted(names.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 32 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)], np.int64).reshape(-1, 3)
        self.pairs, self.ranks, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """rank << 32 | merged id of each pair; the largest number where they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at] << 32 | self.merged[at], np.iinfo(np.int64).max)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word. Words of like length are merged together, one pair each at a time."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        sizes = np.array([len(w) for w in words])
        order, a = np.argsort(sizes, kind="stable"), 0
        while a < len(order):
            width = max(1, int(sizes[order[a]] * 1.25) + 1)
            z = min(int(np.searchsorted(sizes[order], width, "right")), a + max(1, 1_000_000 // width))
            for i, ids in zip(order[a:z], self._merge_block([words[i] for i in order[a:z]], width)):
                out[i] = ids
            a = z
        return out

    def _merge_block(self, words: list[bytes], width: int) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        left = np.array([len(w) for w in words])
        ids = np.where(np.arange(width) < left[:, None], self.of_byte[data], -1)
        done: list[np.ndarray] = [ids[0]] * len(words)
        live, none = np.arange(len(words)), np.iinfo(np.int64).max
        ranks = np.concatenate([self.rank(ids[:, :-1], ids[:, 1:]), np.full((len(ids), 1), none)], axis=1)
        while len(live):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            for i in np.flatnonzero(best == none):
                done[live[i]] = ids[i, :left[i]]
            go = best < none
            live, ids, ranks, left, at, best = live[go], ids[go], ranks[go], left[go] - 1, at[go], best[go]
            if not len(live):
                break
            rows, after = np.arange(len(live)), np.arange(ids.shape[1])[None] > at[:, None]
            for x, last in ((ids, -1), (ranks, none)):
                moved = np.concatenate([x[:, 1:], np.full((len(x), 1), last)], axis=1)
                np.copyto(x, moved, where=after)
            ids[rows, at] = best & 0xFFFFFFFF
            before, behind = np.maximum(at - 1, 0), np.minimum(at + 1, ids.shape[1] - 1)
            ranks[rows, at] = np.where(behind > at, self.rank(ids[rows, at], ids[rows, behind]), none)
            ranks[rows, before] = np.where(at > 0, self.rank(ids[rows, before], ids[rows, at]), ranks[rows, before])
        return done


def compile_lexicon(words: list[bytes], ids: list[np.ndarray]) -> bytes:
    """`words`, sorted, as a minimal automaton in one block: its sizes, edges, final marks and the words' ids."""
    known: dict[tuple, int] = {}  # states by their behaviour: equal endings are one state
    counts, edges, final = [], [], []

    def state(is_end: bool, out: list[tuple[int, int]]) -> int:
        key = (is_end, *out)
        if key not in known:
            known[key] = len(counts)
            skip = int(is_end)
            for byte, to in out:
                edges.append((len(counts) << 8 | byte, to, skip))
                skip += counts[to]
            counts.append(skip)
            final.append(is_end)
        return known[key]

    path: list[list] = [[False, []]]  # of the last word: end mark and finished edges of every open state
    last = b""
    for word in [*words, b""]:
        same = next((i for i, (x, y) in enumerate(zip(last, word)) if x != y), min(len(last), len(word)))
        while len(path) > same + 1:
            done = path.pop()
            path[-1][1].append((last[len(path) - 1], state(*done)))
        path += [[False, []] for _ in word[same:]]
        path[-1][0] |= bool(word)
        last = word
    root = state(*path[0])
    table = np.array(sorted(edges), np.int64).reshape(-1, 3)
    sizes = [len(x) for x in ids]
    parts = [np.array([len(table), len(final), len(ids), root]), *table.T, np.array(final), np.cumsum([0, *sizes]),
             np.concatenate(ids) if ids else np.zeros(0)]
    return b"".join(np.ascontiguousarray(x, np.int64).tobytes() for x in parts)


class Lexicon:
    """A compiled lexicon, mapped into memory from a file of this process that has no name."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(compiled)
            f.flush()
            data = np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), np.int64)
        n, states, words, self.root = data[:4].tolist()
        ends = np.cumsum([4, n, n, n, states, words + 1])
        self.keys, self.to, self.skip, self.final, self.starts = (data[a:b] for a, b in zip(ends, ends[1:]))
        self.ids = data[ends[-1]:]

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word, or -1."""
        size = np.array([len(w) for w in words])
        at = np.concatenate([[0], np.cumsum(size)])[:-1]
        data = np.frombuffer(b"".join(words), np.uint8)
        state, place, found = np.full(len(words), self.root), np.zeros(len(words), np.int64), np.full(len(words), -1)
        live, k = np.arange(len(words)), 0
        while len(live) and len(self.keys):
            end = size[live] == k
            over = live[end]
            found[over] = np.where(self.final[state[over]] == 1, place[over], -1)
            live = live[~end]
            key = state[live] << 8 | data[at[live] + k]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[edge] == key
            live, edge, k = live[ok], edge[ok], k + 1
            state[live], place[live] = self.to[edge], place[live] + self.skip[edge]
        return found


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """flat[start:start + size] of every row, one after another."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def split(texts: list[str], special: dict[str, int]) -> Iterator[list[str]]:
    """Each text's words, special strings as words of their own."""
    marks = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
    for text in texts:
        if marks and marks.search(text):
            found, a = [], 0
            for m in marks.finditer(text):
                found += [*SPLIT.findall(text[a:m.start()]), m[0]]
                a = m.end()
            yield found + SPLIT.findall(text[a:])
        else:
            yield SPLIT.findall(text)


def encode(texts: list[str], vocabulary: Vocabulary, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """All ids of all texts in one row, and how many each text has."""
    found = list(split(texts, vocabulary.special))
    numbered = pa.array([w for words in found for w in words], pa.string()).dictionary_encode()
    codes, distinct = numbered.indices.to_numpy(), numbered.dictionary.to_pylist()
    words = [w.encode() for w in distinct]
    place = lexicon.find(words)
    new = np.flatnonzero(place < 0)
    merged = vocabulary.merge([words[i] for i in new])
    for k, i in enumerate(new):
        if distinct[i] in vocabulary.special:
            merged[k] = np.array([vocabulary.special[distinct[i]]])
    flat = np.concatenate([lexicon.ids, *merged])
    sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    old = np.flatnonzero(place >= 0)
    starts[old], sizes[old] = lexicon.starts[place[old]], np.diff(lexicon.starts)[place[old]]
    sizes[new] = [len(x) for x in merged]
    starts[new] = len(lexicon.ids) + np.cumsum(sizes[new]) - sizes[new]
    per_text = np.concatenate([[0], np.cumsum(sizes[codes])])[np.cumsum([0, *map(len, found)])]
    return _gather(flat, starts[codes], sizes[codes]), np.diff(per_text)


def frequent_words(docs: DataFrame, special: dict[str, int], most: int = LEXICON) -> list[str]:
    """The words seen most in `docs`; those that a task sees once in a batch don't count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for part in _runs(batch.column(0)):
                for words in split(part, special):
                    counts.update(words)
            rows = [(w, n) for w, n in counts.items() if n > 1 and w not in special]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

    counts = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.where("length(word) <= 64").orderBy(F.desc("n"), "word").limit(most).select("word").collect()]


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about SLICE_CHARS characters; null is empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and `ids` (array of int), the token ids of every text under a byte-level BPE vocabulary.

    `tokenizer_path` is the vocabulary's JSON file, on the driver. Special strings in a text
    become their special ids. Null and empty texts have no ids. Repeated rows stay.
    """
    return _encoded(docs, tokenizer_path, "ids array<int>", lambda ids, sizes, _: [pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids, pa.int32()))])


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit numbers) and
    decoded_sha256 (of the text that the ids decode to, in UTF-8) of every row."""
    def digests(ids: np.ndarray, sizes: np.ndarray, pieces: list[bytes]) -> list[pa.Array]:
        data, ends = ids.astype("<u4"), np.cumsum(sizes)
        runs = [data[a:b] for a, b in zip(ends - sizes, ends)]
        texts = (decode(x, pieces).encode() for x in runs)
        return [pa.array(sizes, pa.int64()), pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in runs], pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())]
    return _encoded(docs, tokenizer_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def decode(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The text of token ids; bytes that are no text become replacement characters."""
    return b"".join([pieces[i] for i in ids.tolist()]).decode(errors="replace")


def _encoded(docs: DataFrame, path: str, columns: str, results) -> DataFrame:
    vocabulary = Vocabulary(path)
    words = sorted(w.encode() for w in frequent_words(docs, vocabulary.special))
    shared = long_texts(docs.sparkSession).sparkContext.broadcast((vocabulary, compile_lexicon(words, vocabulary.merge(words))))
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, compiled = shared.value
        lexicon = Lexicon(compiled)
        for batch in batches:
            row = 0
            for texts in _runs(batch.column(1)):
                ids, sizes = encode(texts, vocabulary, lexicon)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:row + len(texts)], *results(ids, sizes, vocabulary.pieces)], ["doc_id", *names])
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")
