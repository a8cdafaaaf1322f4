"""The corpus operators over the stored tables: documents, pages, embeddings, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.llm import (benchmark_leaks, main_text, near_copies, nearest, personal_data, pieces, repeated_text,
                          text_quality, token_shards, url_rules)

QUALITY_LIMIT = 0.3
HOST_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes because passages of 200 bytes repeat, and what stays."""
    cut = repeated_text.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies.group_near_copies(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again as a check."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(table(spark, folder, "documents"), model)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and ids in binary shards, as read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_shards.write_token_shards(table(spark, folder, "documents"), tokenizer, end_id=1)
    return token_shards.read_token_shards(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id="doc_id"):
    """One document in five, never used for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = table(spark, folder, "documents")
    model = text_quality.fit_quality(docs, table(spark, folder, "labels").where(~held_out()))
    return text_quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage."""
    return benchmark_leaks.find_benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the certain forms, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])
    counts = [F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return (found.withColumn("certain", certain)
            .select("doc_id", *counts, F.sha2(personal_data.listed("certain"), 256).alias("base_sha256"),
                    personal_data.listed("spans").alias("spans")))
