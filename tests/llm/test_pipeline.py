"""Stages of the corpus pipeline. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_of_many_languages_stay(spark):
    rng = random.Random(8)
    parts = {"aa": ["the", "ing", "and", "tion"], "bb": ["der", "sch", "ung", "ein"], "cc": ["que", "eau", "ment", "les"]}
    text = lambda lang: " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*parts] * 30)]
    df = spark.createDataFrame([*rows, (100, " ".join(map(text, parts)), "aa"), (101, "12 !", "aa"), (102, None, "aa")],
                               "doc_id long, text string, lang string")
    found = corpus_pipeline.known_language(spark, df.withColumn("score", F.lit("own")), "")
    assert {(r.doc_id, r.score) for r in found.collect()} == {(i, "own") for i in (*range(90), 100)}
    unknown = corpus_pipeline.known_language(spark, df.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in unknown.collect()} == {*range(90), 100}
    assert corpus_pipeline.known_language(spark, df.limit(0), "").count() == 0


def test_all_stages_over_odd_rows(spark, tmp_path):
    rng = random.Random(9)
    parts = {"aa": ["the", "ing", "and", "tion", "ous"], "bb": ["der", "sch", "ung", "ein", "lich"]}
    text = lambda lang, n=40: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 80), lang) for i, lang in enumerate([*parts] * 20)]
    rows += [(100, rows[0][1] + " end", "aa"), (101, None, "aa"), (102, text("aa") + " password=abcdef", "aa"),
             (103, text("bb") + " " + rows[1][1], "bb"), (104, "", None), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_chars", F.length("text"))
    docs = docs.select("*", *[F.lit("own").alias(c) for c in ("removed_words", "score", "rest", "row", "spans", "found", "_id")])
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    total = {r.doc_id: r.n for r in corpus_pipeline.run(spark, str(tmp_path / "some")).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert set(total) == {*range(40), 102, 103}  # no near copy, and no text without letters
    assert 41 <= total.pop(103) <= 41 + 40  # the long passage of document 1 is gone
    assert total == {**dict.fromkeys(range(40), 81), 5: 162, 102: 42}  # repeated rows count each
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and {r.score + r.row + r.found + r.removed_words for r in found.collect()} == {"own" * 4}
    masked = corpus_pipeline.without_secrets(spark, docs, "").where("doc_id = 102").first()
    assert masked.text.endswith(" " + "*" * 15) and masked.n_chars == len(masked.text)
