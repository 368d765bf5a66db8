"""Corpus operators against brute-force versions, with odd rows: nulls, blanks, repeats, empty tables.

All texts are made up for the tests, the credentials in them too.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm import (
    byte_pairs, domain_scores, language_mixture, nearest_vectors, packing, page_text, quality_rules, repeated_passages,
    secrets, shingle_join,
)

DOCS = "doc_id long, text string, lang string, component_id string, row int"  # the last two clash with names inside


def prose(rng, n, words=400):
    return " ".join(f"w{int(rng.paretovariate(0.5)) % words}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, rng.randrange(1, 300), 5000) for _ in range(60)]
    passage = prose(rng, 60, 5000)
    near = []
    for t in base[:20]:
        words = t.split()
        for _ in range(4):
            changed = list(words)
            for _ in range(len(words) // 60 + 1):
                changed[rng.randrange(len(words))] = "new"
            near.append(" ".join(changed))
    return [*base, *near, *base[:5], *[f"{x} {passage} {x[::-1]}" for x in base[30:40]],
            None, "", "  \n ", "one two", "ONE two", "x " * 5000, "é" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "c", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "a text without id", None, None, None)], DOCS).repartition(4)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_comparing_all_pairs(docs, texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                a_top, b_top = find(i), find(j)
                parent[max(a_top, b_top)] = min(a_top, b_top)
    found = shingle_join.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(s), find(i)) for i, s in enumerate(sets)}
    assert shingle_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_equal_batches_keep_all_their_rows(spark):
    some = spark.createDataFrame([(1, "a b c d e f"), (2, "g h")], "doc_id long, text string").coalesce(1)
    blank = spark.range(3500).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text")).coalesce(1)
    found = Counter(tuple(r) for r in shingle_join.near_duplicate_groups(some.union(some).union(blank)).collect())
    assert found == {(1, 2, 1): 2, (2, 1, 2): 2, (None, 0, None): 3500}


def test_repeated_passages_go_and_the_rest_stays(docs, texts):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert list(found[0].asDict())[:-1] == docs.columns and found[None].text == "a text without id"
    assert all(found[i].text == texts[i] for i in range(60))  # the first copies
    assert all(found[i].text == "" for i in range(140, 145) if len(texts[i].split()) > 60)  # whole copies
    for i in range(146, 155):  # the passage is kept in document 145 alone
        assert 35 <= found[i].removed_words and found[i].text.endswith(texts[i].split()[-1])
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_phrases_of_several_documents_are_no_passage(spark):
    words = [f"word{i}" for i in range(200)]
    parts = [" ".join(words[i:i + 24]) for i in range(0, 190, 6)]  # every phrase stands in one of them
    df = spark.createDataFrame(list(enumerate([*parts, " ".join(words), " ".join(words[50:120])])), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(df).collect()}
    assert found[len(parts)].text == " ".join(words) and found[len(parts)].removed_words == 0
    assert found[len(parts) + 1].removed_words > 50  # one document holds it as a whole


def test_rows_that_share_an_id_keep_their_own_finds(spark):
    passage, other = (prose(random.Random(i), 80) for i in (11, 12))
    df = spark.createDataFrame([(1, passage, 7), (2, f"{other} {passage}", 8), (2, other, 9)], "doc_id long, text string, found int")
    df = df.select("*", *[F.lit("own").alias(c) for c in ("removed_words", "cut", "_id", "rest", "row", "spans", "text_key")])
    rows = sorted(repeated_passages.remove_repeated_passages(df).collect(), key=lambda r: r.found)
    assert [r.removed_words > 0 for r in rows] == [False, True, False] and rows[2].text == other and rows[1].text.startswith(other[:200])
    assert all(r.cut == r._id == r.rest == r.text_key == "own" for r in rows)
    secret = spark.createDataFrame([(1, "password=abcdef"), (1, "A clean text."), (None, "password=abcdef"), (None, None)],
                                   "doc_id long, text string")  # made up for the test
    masked = secrets.mask_secrets(secret.select("*", *[F.lit("own").alias(c) for c in ("_id", "id", "spans", "row", "text_key")])).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in masked) == [(0, ""), (0, "*" * 15), (1, "*" * 15), (1, "A clean text.")]
    assert all(r._id == r.id == r.spans == r.row == r.text_key == "own" for r in masked)


def test_chunks_end_where_the_text_says():
    import pyarrow as pa
    text = prose(random.Random(9), 3000)
    (_, start, end, _), = repeated_passages.chunks(pa.array([text, "too short"]), 25)
    sizes = Counter(len(text.encode()[a:b].split()) for a, b in zip(start, end))
    assert min(sizes) == 25 and len(sizes) > 3 and sum(n * k for n, k in sizes.items()) < 28 * sum(sizes.values())


def test_cuts_move_with_the_text():
    import pyarrow as pa
    text = prose(random.Random(5), 400)
    (_, _, _, a), = repeated_passages.chunks(pa.array([text]), 25)
    (_, _, _, b), = repeated_passages.chunks(pa.array(["put in front " + text]), 25)
    assert len(set(a.tolist()) - set(b.tolist())) <= 3


def test_secret_spans(spark):
    key, random_part = "AKIA" + "A1B2C3D4E5F6G7H8", "aB3" * 12
    cases = {
        "password=abcdef x": ["assign:0:15"], "password=abc": [], f"é {key}": ["access:2:22"], "AKIA123": [],
        "0123456789abcdef01234567": ["hex:0:24"], random_part: [], "user: bob": [], "https://a.example/x": [],
        f"user: bob {random_part}": ["identifier:0:9", "random:10:46"],
        f"https://a.example/x user=bob {random_part}": ["endpoint:0:19", "identifier:20:28", "random:29:65"],
        f"user: bob {'.' * 300} {random_part}": [], "": [], None: [],
        "token=a token='bcdefgh'": ["assign:8:22"], "😀 api_key = secret=abc123": ["assign:2:25"],
        f"user: bob {'aB3+' * 21}aB==": ["identifier:0:9", "random:10:98"],  # as long as 64 bytes in base64
    }
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(cases)] * 2, "doc_id long, text string, spans string")
    found = secrets.find_secrets(df).collect()
    assert len(found) == 2 * len(cases)
    for r in found:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] == list(cases.values())[r.doc_id], list(cases)[r.doc_id]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    assert masked[0] == "*" * 15 + " x" and masked[1] == "password=abc" and masked[12] is None
    assert secrets.find_secrets(df.limit(0)).count() == 0


def test_text_statistics_and_rules(spark, texts):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}))

    some = [*texts, "a b c d e f a b c d e\na b\na b\n \n ", "# * $",
            "one\r\ntwo\r\none\r\n", "  in\nout\n  in", "end\nother\nend  "]
    df = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
    for r in quality_rules.text_statistics(df).collect():
        assert tuple(r)[1:6] == counts(some[r.doc_id])

    rng = random.Random(1)  # bad documents have marks behind their words
    made = [(i, " ".join(f"w{rng.randrange(10**6)}{'%%' if i % 3 == 0 else ''}" for _ in range(40)), i) for i in range(300)]
    df = spark.createDataFrame(made, "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(200, None)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 3 > 0) for r in quality_rules.judge_documents(df, labels).collect())
    assert quality_rules.judge_documents(df, labels.limit(0)).where("kept").count() == 300


def test_nearest_vectors(spark):
    x = np.random.default_rng(0).normal(size=(900, 16)).astype(np.float32)
    x[300:400] = x[300]  # one vector many times
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [1.0] * 15 + [None]), (1300, [float("nan")] * 16), (1400, [1.0] * 3), (None, [1.0] * 16)]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), (0, x[0].tolist()), *odd], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors.nearest(df, df.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 100))
    hits = 0
    for q, rows in found.items():
        d = np.sqrt(((x.astype(float) - x[q])**2).sum(1))
        d[q] = np.inf
        best = np.lexsort((np.arange(len(d)), d))[:10]
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 11))
        assert all(abs(d[v] - s) < 1e-12 for _, v, s in rows)
        hits += len({v for _, v, _ in rows} & set(best.tolist()))
    assert hits >= 81 and [v for _, v, _ in sorted(found[300])] == list(range(301, 311))
    assert nearest_vectors.nearest(df.limit(0), df).count() == 0


def test_pages(spark):
    pages = [f"<html><body><div class=menu><a href=/>Home</a></div><nav><li><a>News</a></nav><article><h1>Title {i} of it</h1><p>Some &amp; more"
             f"\n text {i}, with words.<p>And another part of it.</p></article><div class='comments'><p>Nice, thanks</p></div><footer>&copy; us</footer>"
             for i in range(80)]
    df = spark.createDataFrame([(i, "u", p, "t") for i, p in enumerate([*pages, None, "", "<script>x</script>"])], "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in page_text.extract_pages(df).collect()}
    right = sum(found[i].text == f"Title {i} of it\nSome & more text {i}, with words.\nAnd another part of it." for i in range(80))
    assert right >= 76 and [found[i].text for i in (80, 81, 82)] == [""] * 3 and found[80].n_chars == 0
    assert page_text.extract_pages(df.limit(0)).count() == 0


def test_every_word_of_a_block_counts():
    words = ["word"] * 200  # made up
    plain = page_text.vectors([(("p",), " ".join(words), False)], {})
    for at in range(200):
        other = [*words[:at], "x", *words[at + 1:]]
        assert (page_text.vectors([(("p",), " ".join(other), False)], {}) != plain).any()


def test_labeller_gradients():
    rng, net = np.random.default_rng(2), page_text.BlockLabeller(1)
    net.w = [w.astype(np.float64) for w in net.w]
    x, mask = page_text.padded([rng.normal(size=(n, page_text.PATH + page_text.WORDS + 4)) for n in (5, 3)])
    wanted = (rng.random(mask.shape) > 0.5) * mask

    def loss():
        p = net(x, mask)
        return -(mask * (wanted * np.log(p) + (1 - wanted) * np.log(1 - p))).sum() / mask.sum()

    for w, g in zip(net.w, net.gradients(x, mask, wanted)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - g[at]) < 1e-3 + 0.02 * abs(g[at])
        w[at] += 1e-3


def test_tokens_equal_the_library(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    special = spark.createDataFrame([(900, "a<|endoftext|> b  c \x85 it's 12³"), (901, "zq" * 700)], "doc_id long, text string")
    df = docs.select("doc_id", "text").union(special)
    text = {**dict(enumerate(texts)), None: "a text without id", **{r.doc_id: r.text for r in special.collect()}}
    found = byte_pairs.encode_documents(df, path).collect()
    pieces = byte_pairs.Vocabulary(path).pieces
    assert len(found) == df.count()
    for r in found:
        assert r.ids == library.encode(text[r.doc_id] or "", add_special_tokens=False).ids
        assert byte_pairs.decode(np.array(r.ids, int), pieces) == (text[r.doc_id] or "")
    assert byte_pairs.encode_documents(df.limit(0), path).count() == 0


def losses(words, corpus, target):
    """Mean loss of `words` under the models of both sets of texts, counted one by one."""
    pairs = lambda texts: Counter(p for t in texts for p in zip([None, *t], t))
    seen, size = pairs(corpus), len({w for t in corpus for w in t}) + 2
    for texts in (corpus, target):
        single, both = Counter(w for t in texts for w in t), pairs(texts)
        before = Counter(a for a, _ in both.elements())
        total = 0
        for a, b in zip([None, *words], words):
            alone = (single[b] + 0.5) / (sum(single.values()) + 0.5 * size)
            total -= math.log(0.7 * both[a, b] / max(1, before[a]) + 0.3 * alone if seen[a, b] else alone)
        yield total / len(words)


def test_domain_scores(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["red", "green", "blue"] if i % 2 else ["one", "two", "three"]) for _ in range(30))) for i in range(200)]
    df = spark.createDataFrame([*rows, (200, None), (201, ""), (202, "unseen words")], "doc_id long, text string")
    models = domain_scores.learn_models(df, df.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id"))
    found = {r.doc_id: r for r in domain_scores.score_documents(df, models).collect()}
    assert max(found[i].score for i in range(1, 200, 2)) < min(found[i].score for i in range(0, 200, 2))
    assert found[200].score is None and found[201].n_words == 0 and found[202].n_words == 2
    joined = domain_scores.learn_models(df, df.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id"), listed=3)
    for r in domain_scores.score_documents(df, joined).collect():  # pairs count the same, sent or joined
        assert r.score == pytest.approx(found[r.doc_id].score) and r.n_words == found[r.doc_id].n_words
    assert [found[5].corpus_loss, found[5].target_loss] == pytest.approx(list(losses(
        rows[5][1].split(), [t.split() for _, t in rows] + [["unseen", "words"]], [t.split() for i, t in rows if i % 2 and i < 100])))
    empty = domain_scores.learn_models(df.limit(0), df.select("doc_id"))
    assert domain_scores.score_documents(df, empty).count() == 203


def test_rare_words_and_pairs_count_in_domain_scores(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(f"{'term' if i % 2 else 'word'}{int(rng.paretovariate(0.4)) % 3000}" for _ in range(20))) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    corpus, target = [t.split() for _, t in rows], [t.split() for i, t in rows if i % 2 and i < 30]
    new = [(100, "term1 never seen term1"), (101, rows[7][1] + " " + rows[8][1])]
    asked = df.union(spark.createDataFrame(new, df.schema))
    for sizes in ({}, {"listed_words": 5, "listed": 3}, {"listed_words": 0, "listed": 0}):
        models = domain_scores.learn_models(df, df.where("doc_id % 2 = 1 and doc_id < 30").select("doc_id"), **sizes)
        for r in domain_scores.score_documents(asked, models).collect():
            assert [r.corpus_loss, r.target_loss] == pytest.approx(list(losses(dict(rows + new)[r.doc_id].split(), corpus, target)))


def test_counts_of_pairs_take_few_bytes(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(2000)}" for _ in range(1000))) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    models = domain_scores.learn_models(df, df.where("doc_id < 20").select(F.col("doc_id").cast("int")))
    held = models.counts.agg(F.sum(F.length("keys") + F.length("counts"))).first()[0]
    pairs = len({p for _, t in rows for p in zip([None, *t.split()], t.split())})
    assert held < 8 * pairs  # less than a 64-bit number for each pair and all of its counts


def test_target_texts_are_told_apart_in_shared_slots(spark, monkeypatch):
    df = spark.createDataFrame([*[(i, str(i)) for i in range(40)], (3, "3"), (None, "none")], "doc_id long, text string")
    for bits in (16, 1 << 20):
        monkeypatch.setattr(domain_scores, "FILTER_BITS", bits)
        told, filters = domain_scores._told(df, df.where("doc_id < 9").union(df.limit(1)))
        found = told.mapInArrow(lambda batches: domain_scores._once(batches, filters.value), "text string, target boolean").collect()
        assert sorted(map(tuple, found)) == sorted((r.text, r.doc_id is not None and r.doc_id < 9) for r in df.collect())


def test_packing(spark):
    lengths = [0, None, 1, 512, 513, 4096, 4097, 20_000, *[random.Random(6).randrange(1, 900) for _ in range(500)]]
    df = spark.createDataFrame([(i, n, 0) for i, n in enumerate(lengths)], "doc_id long, n int, piece int")
    rows = packing.pack_documents(df, F.col("n")).collect()
    total, bins = Counter(), {}
    for r in rows:
        total[r.doc_id] += r.length
        bins.setdefault((r.sequence, r.capacity), []).append((r.position, r.length))
    assert total == {i: n for i, n in enumerate(lengths) if n}
    for (_, capacity), held in bins.items():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [p for p, _ in sorted(held)] == ends[:-1] and ends[-1] <= capacity
        assert capacity == min(c for c in packing.CAPACITIES if c >= ends[-1])  # no smaller one would do
    assert sum(c for _, c in bins) < 1.02 * sum(total.values())
    assert packing.pack_documents(df.limit(0), F.col("n")).count() == 0


def test_sequence_lengths_are_chosen_jointly():
    rng = np.random.default_rng(6)
    cost = lambda lengths, capacities: sum(map(packing.sequence_cost, packing.pack(lengths, capacities)[2].tolist()))
    for lengths in (np.minimum(4096, rng.lognormal(5.5, 1, 5000).astype(int) + 1), rng.integers(290, 310, 2000), rng.integers(1, 900, 5000)):
        single = [cost(lengths, (c,)) for c in packing.CAPACITIES if c >= lengths.max()]
        assert cost(lengths, packing.CAPACITIES) <= 1.001 * min(single)
    assert len(set(packing.pack(np.array([4000, 400, 300, 300, 300]), packing.CAPACITIES)[2])) > 1


def test_packing_costs_little_more_than_the_best_there_is():
    capacities = (512, 1024, 2048)

    def best(left, bins):
        if not left:
            return sum(packing.sequence_cost(min(c for c in capacities if c >= b)) for b in bins)
        return min(best(left[1:], [*bins[:i], b + left[0], *bins[i + 1:]])
                   for i, b in enumerate([*bins, 0]) if b + left[0] <= capacities[-1])

    rng, ratios = random.Random(3), []
    for _ in range(60):
        lengths = [rng.randrange(50, 1100) for _ in range(6)]
        ratios.append(sum(map(packing.sequence_cost, packing.pack(np.array(lengths), capacities)[2].tolist())) / best(lengths, []))
    assert min(ratios) > 0.999 and np.mean(ratios) < 1.1 and max(ratios) < 1.5, (np.mean(ratios), max(ratios))


def test_equal_rows_are_packed_each(spark):
    df = spark.range(3000).select(F.lit(5).cast("long").alias("doc_id"), F.lit(100).alias("n"))
    rows = packing.pack_documents(df, F.col("n"), groups=4).collect()
    assert len(rows) == 3000 and len({r.sequence.split("-")[0] for r in rows}) == 4


def test_languages(spark):
    rng = random.Random(8)
    parts = {"aa": ["the", "ing", "and", "tion"], "bb": ["der", "sch", "ung", "ein"], "cc": ["que", "eau", "ment", "les"]}
    word = lambda lang: "".join(rng.choice(parts[lang]) for _ in range(2))
    rows = [(i, " ".join(word(lang) for _ in range(40)), lang) for i, lang in enumerate(rng.choices(list(parts), k=200))]
    mixed = " ".join(word("aa") for _ in range(60)) + " " + " ".join(word("cc") for _ in range(40))
    df = spark.createDataFrame([*rows, (300, mixed, None), (301, None, "aa"), (302, "12 !", "aa"), (303, "OK", None), (304, "t", None)],
                               "doc_id long, text string, lang string")
    model = language_mixture.learn_languages(df.where("doc_id < 100"))
    found = {r.doc_id: r for r in language_mixture.identify_languages(df, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[100:])
    assert set(found[300].languages) == {"aa", "cc"} and 0.5 < found[300].score < 0.7
    assert found[301].lang_pred == found[302].lang_pred == "und"
    assert "und" not in (found[303].lang_pred, found[304].lang_pred)
    none = language_mixture.learn_languages(df.limit(0))
    assert {r.lang_pred for r in language_mixture.identify_languages(df, none).collect()} == {"und"}
