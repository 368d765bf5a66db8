"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept and the folder
of the source tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import language_mixture, packing, queries, repeated_passages, secrets, shingle_join
from llm.storage import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in learned languages, however many they mix; texts without letters go. Where no
    document has a language to learn from, all others stay."""
    model = language_mixture.learn_languages(docs.where(~queries.held_out()))
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language_mixture.identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    return told.where("lang_pred <> 'und'").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates, the document with the smallest doc_id."""
    groups = shingle_join.near_duplicate_groups(docs)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left empty go."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    left = repeated_passages.remove_repeated_passages(docs.select("doc_id", "text", rest)).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    kept = {c: F.col(f"rest.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in kept:
        kept["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return left.select(*[kept[c] for c in docs.columns])


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets overwritten."""
    return secrets.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the training sequences, by its words and an end mark."""
    return packing.pack_documents(docs, queries.n_words(F.col("text")) + 1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written as Parquet before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
