"""Language identification as a mixture: each document's share of every language.

A language is a distribution over byte trigrams of lower-cased text. Expectation-
maximisation estimates in which proportions the languages make up a document, and a
language stays in its set only if the likelihood gains more than the penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.storage import long_texts
from llm.text_arrays import slices

GRAM_BITS = 14  # trigrams are hashed to 2**14 counters a language
SAMPLE = 500  # labelled documents a language that the model learns from
STEPS = 12
PENALTY = 0.01  # nats a trigram that each further language must gain

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)


def gram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, count of each hashed trigram) of every row; other ASCII than a-z counts as a blank."""
    for first, data, offsets in slices(texts):
        b = _FOLD[data]
        grams = ((b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        grams = grams.astype(np.int64)
        for i, (a, z) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            yield first + i, np.bincount(grams[a:max(a, z - 2)], minlength=1 << GRAM_BITS)


def _folded() -> Column:
    """The lower-cased text between blanks, so that a single letter has a trigram too."""
    return F.concat(F.lit(" "), F.lower("text"), F.lit(" "))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram (row) in each (column).

    `labelled` has doc_id, text and lang. Of every language, the `sample` documents whose
    doc_id hashes lowest are read, whole.
    """
    long_texts(labelled.sparkSession)
    keys = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = keys.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample).select("doc_id", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for i, counts in gram_counts(batch.column(1)):
                total[langs[i]] = total.get(langs[i], 0) + counts
        for lang, counts in total.items():
            gram = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram, "n": counts[gram]})

    texts = labelled.join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", _folded().alias("text"))
    rows = texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((1 << GRAM_BITS, len(langs)), 0.1)
    counts[rows["gram"], np.searchsorted(langs, rows["lang"].astype(str))] += rows["n"] if len(rows) else 0
    return [str(x) for x in langs], np.log(counts / counts.sum(0)) if langs else counts


def mixture(counts: np.ndarray, likely: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """The proportions of the languages in one document, and their log-likelihood."""
    share = start / start.sum()
    for _ in range(STEPS):
        share = share * ((counts / (likely @ share)) @ likely) / counts.sum()
    return share, float(counts @ np.log(likely @ share))


def languages_of(counts: np.ndarray, logs: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """The penalised best proportions: languages leave, weakest first, while that costs less than the penalty."""
    at = np.flatnonzero(counts)
    if not len(at):
        return np.zeros(logs.shape[1])
    counts, probs = counts[at].astype(float), probs[at]
    price = PENALTY * counts.sum() + np.log(counts.sum() + 1)
    best, fit = mixture(counts, probs, np.ones(probs.shape[1]))
    while (best > 0).sum() > 1:
        fewer = np.where(best == best[best > 0].min(), 0, best)
        if not fewer.any():  # all the same: the first one stays
            fewer = (np.arange(len(best)) == best.argmax()).astype(float)
        one = (fewer > 0).sum() == 1
        share, less = ((fewer > 0).astype(float), float(counts @ logs[at, fewer.argmax()])) if one else mixture(counts, probs, fewer)
        if fit - less > price * ((best > 0).sum() - (fewer > 0).sum()):
            break
        best, fit = share, less
    return best


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """`docs` plus lang_pred (the largest share), score (that share) and languages (lang: share).

    Null texts and texts without a letter, or a model without languages, give `und`, score 0
    and no languages. Ties go to the language that sorts first. Columns of `docs` with these
    names are replaced.
    """
    long_texts(docs.sparkSession)
    langs, logs = model
    probs = np.exp(logs)

    @F.pandas_udf("lang_pred string, score double, languages map<string,double>")
    def predict(text: pd.Series) -> pd.DataFrame:
        out = []
        for _, counts in gram_counts(pa.array(text, pa.string(), from_pandas=True)):
            share = languages_of(counts, logs, probs)
            top = int(share.argmax())
            out.append((langs[top], float(min(share[top], 1)), {x: float(s) for x, s in zip(langs, share) if s > 0})
                       if share[top] > 0 else ("und", 0.0, {}))
        return pd.DataFrame(out, columns=["lang_pred", "score", "languages"])

    docs = docs.drop("lang_pred", "score", "languages")
    if not langs:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "languages": F.create_map().cast("map<string,double>")})
    told = docs.withColumn("_told", predict(F.when(F.col("text").rlike(r"\p{L}"), _folded())))
    return told.select(*[F.col(f"`{c}`") for c in docs.columns], "_told.*")
