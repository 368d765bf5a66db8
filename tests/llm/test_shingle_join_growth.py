"""A group of near copies is joined with comparisons in proportion to its size. All texts are made up for the tests."""

import random

from llm import shingle_join


def test_comparisons_grow_with_the_group_not_its_square(spark, monkeypatch):
    compared, plain = [], shingle_join.written

    def counted(df, name, folder=None):
        table = plain(df, name, folder)
        if name == "pairs":
            compared[-1] += table.count()
        return table

    monkeypatch.setattr(shingle_join, "written", counted)
    for n in (100, 800):
        rng = random.Random(n)
        words, texts = [f"w{rng.randrange(10**6)}" for _ in range(120)], []
        for _ in range(n):
            copy = list(words)
            for _ in range(2):
                copy[rng.randrange(120)] = f"new{rng.randrange(10**9)}"
            texts.append(" ".join(copy))
        compared.append(0)
        found = shingle_join.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.component_id for r in found.collect()} == {0}
    assert compared[1] < 16 * compared[0]  # the square would be 64 times as many
