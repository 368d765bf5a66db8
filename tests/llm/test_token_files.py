"""Token files against the tokenizers library and against plain slices of the ids. All texts are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n, most", [(0, 1), (1, 0), (513, 3), (20_000, 50_000), (3_000, 2**32 - 1)])
def test_any_run_of_ids_is_read_alone(scratch, n, most):
    rng = np.random.default_rng(n)
    ids = (rng.pareto(0.4, n) * 50).clip(0, most).astype(np.uint32)
    ids[:1] = most
    path = f"{scratch}/ids"
    with open(path, "wb") as f:
        f.write(token_files.token_file([5, None, -7], np.array([n // 3, 0, n - n // 3]), ids))
    file = token_files.TokenFile(path)
    assert file.doc_ids == [5, None, -7] and len(file.document(1)) == 0
    assert file.document(2).tolist() == ids[n // 3:].tolist()
    places = random.Random(n)
    for _ in range(200):
        a = places.randint(0, n)
        b = places.randint(a, min(n, a + 1500))
        assert file.ids(a, b).tolist() == ids[a:b].tolist()
    with pytest.raises(IndexError):
        file.ids(0, n + 1)


def test_chunks_take_the_least_space():
    ids = np.concatenate([np.arange(64).repeat(100), [60_000]])
    assert token_files.chunk_widths(ids) == [6, 10]  # one id alone needs more than six bits
    assert token_files.chunk_widths(np.full(100, 60_000)) == [16]


def test_files_hold_what_the_library_encodes(spark, scratch, monkeypatch):
    library = Tokenizer.from_file(VOCABULARY)
    special = next(iter(library.get_added_tokens_decoder().values())).content
    rng = random.Random(2)
    odd = ["a \0! a  b", "a \0\0 \0a", "don't  stop\r\n\r\n  now'S ", f"x{special}y {special}", "é́   漢字 🙂🙂", " ", "\n \n", "x" * 3000, "12 345,6"]
    marks = [" ", "  ", "\n", "'s", "\0", "é", "1", "!", "a", "The", " x"]
    texts = [*odd, None, "", *["".join(rng.choices(marks, k=rng.randrange(60))) for _ in range(300)]]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)] + [(3, texts[3], "n", 1), (None, "no id", None, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, ids int").repartition(3)
    index = token_files.write_token_files(docs, VOCABULARY, f"{scratch}/files", end_id=2)
    found = token_files.read_token_files(spark, f"{scratch}/files").collect()
    expected = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 2])) for i, t, _, _ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    found.sort(key=lambda r: r.start)
    start = 0
    for r in found:
        assert r.start == start
        start += len(r.ids) // 4
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert sum(r.ids for r in index.collect()) == start
    token_files.write_token_files(docs.limit(0), VOCABULARY, f"{scratch}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
