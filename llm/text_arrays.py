"""Whole columns of text as numpy arrays: words, word hashes and word shingles.

Used inside Arrow-batched tasks. Work goes through slices of a few MB of text, so memory
follows the slice (or one longer text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
SHINGLE_WORDS = 5

_rng = np.random.Generator(np.random.PCG64(20240517))
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _rng.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets into them) of runs of rows; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each word: runs of bytes other than ASCII white space."""
    inside = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # no word goes on over a row's end
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lower-cased if asked."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data] if lower else data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(data) + 1)[start])


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words, by the hashes of all words; white space doesn't count."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(hashes) + 1)[start])


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row.

    A shingle is five words in a row, A-Z lower-cased; a text of one to four words is one
    shingle, and a text without words has none.
    """
    for first, data, offsets in slices(texts):
        start, end, row = words(data, offsets)
        hashes = word_hashes(data, start, end)
        n = np.bincount(row, minlength=len(offsets) - 1)
        at = np.concatenate([[0], np.cumsum(n)])
        whole = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
        grams = sum(whole[k:k + len(hashes)] * _PLACE[k] for k in range(SHINGLE_WORDS))
        grams = mix(grams) if len(hashes) else np.zeros(0, np.uint64)
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if b - a >= SHINGLE_WORDS:
                yield first + i, np.unique(grams[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                short = (hashes[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64, keepdims=True)
                yield first + i, mix(short + np.uint64(b - a))
            else:
                yield first + i, np.zeros(0, np.uint64)
