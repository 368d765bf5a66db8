"""Rearranged documents against plain string slicing. All texts are made up for the tests."""

import hashlib
import random
import re

from llm import infilling


def plainly(doc_id, text):
    """The same by regular expression and slices."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(h[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(units)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return n, "plain", None, None, text
    if four % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_arranged_and_restored(spark):
    rng = random.Random(4)
    parts = ["word", "Two", " ", "\n", "é", "🙂", "<", "P>", "S", ">", "M>", "\0", "1", "漢", "\r\n"]
    texts = [None, "", " ", "a", "one<P>two", "<S>", "x" * 100_000, "é" * 70_000, "<" * 50,
             *["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(600)]]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(11, texts[11], "clash", 1), (11, "another text", None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form int")
    arranged = infilling.rearrange_documents(docs)
    got = sorted((tuple(r) for r in arranged.collect()), key=repr)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == sorted(((i, *(x := plainly(i, t)), digest(x[-1])) for i, t, _, _ in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = infilling.restore_documents(arranged).collect()
    assert sorted((r.doc_id or -1, r.text, r.text_sha256) for r in back) == sorted((i or -1, t or "", digest(t or "")) for i, t, _, _ in rows)
    assert infilling.restore_documents(infilling.rearrange_documents(docs.limit(0))).count() == 0


def test_chances_follow_the_parameters(spark):
    docs = spark.createDataFrame([(i, "some words in a text") for i in range(200)], "doc_id long, text string")
    forms = lambda **options: [r.form for r in infilling.rearrange_documents(docs, **options).collect()]
    assert set(forms(plain_percent=100)) == {"plain"} and set(forms(plain_percent=0, spm_percent=100)) == {"spm"}
    assert forms(epoch=1) != forms(epoch=2)
