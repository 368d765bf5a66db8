"""Rearranging documents for training a model to fill in their middle, with piece tables.

A document is a list of pieces: (buffer, start, end) over two buffers that never change, the
text and the marks. Cutting a text splits its piece, an arrangement puts the pieces and
marks in another order, and the inverse order brings the text back. Only pieces move; text is
copied when the result is written, and hashes read piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from llm.storage import long_texts
from llm.text_arrays import slices

MARKS = b"<P><S><M>"
TEXT, MARK = 0, 1  # the buffers
Piece = tuple[int, int, int]
PREFIX, SUFFIX, MIDDLE = ((MARK, k, k + 3) for k in (0, 3, 6))
#: The parts of a text (0 prefix, 1 middle, 2 suffix) in the order of each form, and the marks before them.
FORMS: dict[str, tuple[tuple[int, Piece], ...]] = {
    "psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)),
    "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE)),
}
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def cut(piece: Piece, *places: int) -> list[Piece]:
    """The piece split at ascending places of its buffer."""
    buffer, start, end = piece
    bounds = [start, *places, end]
    return [(buffer, a, b) for a, b in zip(bounds, bounds[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of `form`, each after its mark."""
    return [piece for part, mark in FORMS[form] for piece in (mark, parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text, marks left out, in the order of the text that it was made of.

    The text held no mark, and no mark ends as another begins, so the first of each is its own.
    """
    if form not in FORMS:
        return [(TEXT, 0, len(output))]
    starts = []
    for _, (_, a, b) in FORMS[form]:
        starts.append(output.index(MARKS[a:b], starts[-1] if starts else 0) + b - a)
    ends = [*(start - 3 for start in starts[1:]), len(output)]
    found = {part: (TEXT, a, b) for (part, _), a, b in zip(FORMS[form], starts, ends)}
    return [found[part] for part in range(3)]


def written_out(pieces: list[Piece], text: memoryview) -> bytes:
    return b"".join([(text, MARKS)[buffer][a:b] for buffer, a, b in pieces])


def sha256(pieces: list[Piece], text: memoryview) -> str:
    total = hashlib.sha256()
    for buffer, a, b in pieces:
        total.update((text, MARKS)[buffer][a:b])
    return total.hexdigest()


def _chances(doc_id: int | None, epoch: int) -> list[int]:
    """Four numbers below 2**32 that depend on doc_id and epoch alone."""
    digest = hashlib.sha256(f"{epoch}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def _rearranged(plain_percent: int, spm_percent: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, data, offsets in slices(batch.column(1)):
                lead = (data & 0xC0) != 0x80  # the first byte of a character
                letter = _LETTER[data]
                joined = np.zeros(len(data), bool)  # letters that go on a run of letters
                joined[1:] = letter[1:] & letter[:-1]
                joined[offsets[offsets < len(data)]] = False
                units = np.append(np.flatnonzero(lead & ~joined), len(data))
                at = np.searchsorted(units, offsets)
                characters = np.concatenate([[0], np.cumsum(lead)])
                text, rows = memoryview(data), []
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    doc_id, n = ids[first + k], int(at[k + 1] - at[k]) if b > a else 0
                    one, two, three, four = _chances(doc_id, epoch)
                    whole, form, sizes = (TEXT, a, b), "plain", (None, None)
                    own = bytes(text[a:b])
                    if n and three % 100 < 100 - plain_percent and not any(MARKS[m:m + 3] in own for m in (0, 3, 6)):
                        form = "spm" if four % 100 < spm_percent else "psm"
                        places = [int(units[at[k] + x]) if x < n else b for x in sorted((one % (n + 1), two % (n + 1)))]
                        parts = cut(whole, *places)
                        sizes = [int(characters[z] - characters[y]) for _, y, z in parts[:2]]
                        pieces = arrange(parts, form)
                    else:
                        pieces = [whole]
                    rows.append((doc_id, n, form, *sizes, written_out(pieces, text).decode(), sha256(pieces, text)))
                yield _batch(rows, "doc_id n form prefix_chars middle_chars output output_sha256")
    return run


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    strings = {"form", "output", "output_sha256", "text", "text_sha256"}
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n in strings else pa.int64())
                                       for n, c in zip(names.split(), zip(*rows))], names.split())


def rearrange_documents(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, epoch: int = 1) -> DataFrame:
    """Per row of `docs` (doc_id, text; other columns are ignored) its text for training, `output`.

    A text is cut at two places into prefix, middle and suffix, between units: runs of the
    letters A-Z and a-z, and single other characters. Its `form` is
      psm    `<P>` prefix `<S>` suffix `<M>` middle
      spm    `<S>` suffix `<P>` prefix `<M>` middle, for `spm_percent` of the texts that are cut
      plain  the text as it is, for `plain_percent` of all texts, and for every text that is null
             (then empty), empty, or holds a mark itself
    Places and form follow from doc_id and `epoch`: rows with the same doc_id, or none, use the
    same chances, and another epoch gives other cuts. Also returned: n (units), prefix_chars and
    middle_chars (null if plain), and output_sha256 of the output in UTF-8.
    """
    long_texts(docs.sparkSession)
    columns = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_rearranged(plain_percent, spm_percent, epoch), columns)


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for form, output in zip(batch.column("form").to_pylist(), batch.column("output")):
            data = (output.as_py() or "").encode()
            pieces, text = restore(data, form), memoryview(data)
            found.append((written_out(pieces, text).decode(), sha256(pieces, text)))
        new = _batch(found, "text text_sha256") if found else None
        if new:
            kept = [n for n in batch.schema.names if n not in ("output", "text", "text_sha256")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *new.columns], [*kept, *new.schema.names])


def restore_documents(arranged: DataFrame) -> DataFrame:
    """The rows of `rearrange_documents` with `text` and `text_sha256`, rebuilt from `output` and
    `form` alone, in place of `output`."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in arranged.schema if f.name not in ("output", "text", "text_sha256")]
    return arranged.mapInArrow(_restored, ", ".join([*kept, "text string, text_sha256 string"]))
