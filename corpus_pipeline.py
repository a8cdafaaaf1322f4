"""Prepares a corpus for training: each stage works on the documents that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.llm import benchmark_leaks, near_copies, pieces, repeated_text, text_quality
from aerobook.llm.common import Workspace
from aerobook.llm.queries import QUALITY_LIMIT, table


def text_key(docs: DataFrame) -> Column:
    """Tells texts apart where different ones share an id or have none; equal in id and text is the same row."""
    kind = f"struct<missing:boolean,id:{docs.schema['doc_id'].dataType.simpleString()},text:bigint>"
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(kind)


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(text_key(docs).alias("text_key"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = text_quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    scores = text_quality.score_quality(keyed(docs), model, id_col="text_key")
    bad = scores.where(F.col("score") < QUALITY_LIMIT).select("text_key").distinct()
    return docs.join(bad, text_key(docs) == bad["text_key"], "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-copy group.

    A document without an id comes last in its group, and of rows equal in id and text one stays.
    """
    groups = near_copies.group_near_copies(keyed(docs), id_col="text_key")
    kept = groups.where("text_key = component_id").select("text_key").distinct()
    marked = docs.withColumn("text_key", text_key(docs))
    return marked.join(kept, "text_key", "left_semi").dropDuplicates(["text_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that still repeat; documents of which nothing is left go."""
    changed = (repeated_text.remove_repeated_passages(keyed(docs), id_col="text_key").where("n_removed > 0")
               .select("text_key", "cut_text").dropDuplicates(["text_key"]))
    return (docs.join(changed, text_key(docs) == changed["text_key"], "left").withColumn("text", F.coalesce("cut_text", "text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .where("cut_text IS NULL OR trim(cut_text) <> ''").select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    found = benchmark_leaks.find_benchmark_leaks(keyed(docs), table(spark, sf_dir, "benchmark"), id_col="text_key")
    leaks = found.select("text_key").distinct()
    return docs.join(leaks, text_key(docs) == leaks["text_key"], "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of the remaining documents."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored result of the one before."""
    work = Workspace(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
