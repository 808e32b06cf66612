"""The corpus jobs: each applies one operator to its whole table under ``data_dir``.

``documents`` has doc_id, text, lang, source and n_chars; ``benchmark`` item_id and text; ``pages``
page_id, url and html; ``embeddings`` vec_id and embedding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import byte_bpe, class_model, decontaminate, filter_audit, language, licences, main_text, neighbours, personal_data, resampling, simhash, substrings
from squall.llm.common import table


def _fold(folds: int) -> Column:
    """Which fold a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model, also={"held_out": held_out}).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, so that neither is trained on."""
    return decontaminate.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a class-based model and under word frequencies alone."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    scored = class_model.score(docs, class_model.train(docs.where(~held_out)))
    return scored.withColumn("held_out", F.coalesce(_fold(10) == 0, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = table(spark, data_dir, "pages")
    texts = main_text.extract(pages, main_text.learn(pages), also=("url",))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of what they decode to."""
    tokens = byte_bpe.round_trip(table(spark, data_dir, "documents"), _ranks())
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents name in notices of their own, for filtering by terms of use."""
    return licences.notices(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, to judge how the space is laid out."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is passages found elsewhere, and a digest of what is left."""
    kept = substrings.without_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order, to choose which to run and when."""
    failed = filter_audit.failures(table(spark, data_dir, "documents"))
    return filter_audit.interactions(failed, table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail or IP addresses, card or phone numbers; the digest covers what patterns find."""
    labelled = spark.createDataFrame(personal_data.made_up_examples(), "text string, spans array<struct<kind:string,start:int,stop:int>>")
    found = personal_data.find(table(spark, data_dir, "documents"), personal_data.train(labelled))
    return found.select("doc_id", *(f"n_{kind}" for kind in personal_data.KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
