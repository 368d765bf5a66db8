"""Queries that apply the operators of this package to the corpus tables in a folder.

Each takes the session and the folder that holds the tables as `<name>.parquet`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import (
    byte_pairs, domain_scores, infilling, language_mixture, nearest_vectors, packing, page_text, quality_rules,
    repeated_passages, secrets, shingle_join, token_files,
)
from llm.storage import shared_folder


def held_out() -> Column:
    """Whether a document is kept for tests: nothing is learned from it."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def n_words(text: Column) -> Column:
    """How many words a text has; null has none."""
    return F.coalesce(F.size(F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+"))
                      - F.when(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")) == "", 1).otherwise(0), F.lit(0))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that a document before it holds."""
    return repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones, and all spans."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(text(F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return shingle_join.near_duplicate_groups(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the training sequences; a document is as long as its words and an end mark."""
    words = n_words(F.col("text"))
    return packing.pack_documents(table(spark, tables_dir, "documents"), F.when(words > 0, words + 1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from those that aren't held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_mixture.learn_languages(docs.where(~held_out()))
    told = language_mixture.identify_languages(docs.select("doc_id", "text"), model)
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def nearest_vectors_of_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether the base and learned rules keep it."""
    return quality_rules.judge_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(table(spark, tables_dir, "pages"))


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, encoded and decoded, as digests; the vocabulary is byte_bpe_50k.json in TOKENIZER_DIR."""
    return byte_pairs.round_trip_digests(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def domain_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus."""
    docs = table(spark, tables_dir, "documents")
    models = domain_scores.learn_models(docs, table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id"))
    return domain_scores.score_documents(docs, models)


def token_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among all token ids and a checksum of its own, as read back from the files written for them.

    The vocabulary is byte_bpe_50k.json in TOKENIZER_DIR; id 2 ends each document.
    """
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(table(spark, tables_dir, "documents"), vocabulary, folder, end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    arranged = infilling.rearrange_documents(table(spark, tables_dir, "documents"))
    return infilling.restore_documents(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("text_sha256").alias("restored_sha256"))
