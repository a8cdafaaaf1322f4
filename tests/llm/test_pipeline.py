"""The corpus pipeline on the smallest tables: every stage's decisions take effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from aerobook.llm.queries import table


def test_stages_keep_columns_and_clean_documents(spark, sf001, tmp_path):
    docs = table(spark, sf001, "documents")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        counts.append(docs.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert docs.where("NOT restored").count() == 0 and docs.select("doc_id").distinct().count() == counts[-1]


def test_near_copies_with_missing_and_shared_ids(spark, sf001):
    """The texts are made up for the test."""
    one, two, three, four = (" ".join(f"{w}{i * i % 97}" for i in range(60)) for w in ("ant", "bee", "cat", "dog"))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, four), (5, four), (3, four), (None, three), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, sf001).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (None, two), (5, three), (3, four), (7, None)], key=str)


def test_stages_with_missing_and_shared_ids(spark, sf001):
    """Nothing multiplies, swaps texts or slips through. The texts are made up for the test."""
    prose = lambda word: " ".join(f"{word}{i * i % 97}" for i in range(60))
    passage, leak = prose("shared"), table(spark, sf001, "benchmark").orderBy(F.length("text").desc()).first().text
    rows = [(None, prose("ant") + passage), (5, passage + prose("bee")), (5, prose("cat")), (5, prose("cat")), (None, prose("dog")),
            (7, prose("elk") + " " + leak), (7, prose("fox")), (None, prose("gnu") + " " + leak)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = lambda df: sorted((str(r.doc_id), r.text) for r in df.collect())
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001)) == sorted((str(i), t) for i, t in rows if leak not in t)
    cut = left(corpus_pipeline.cut_repeated_passages(spark, docs.where(~F.col("text").contains(leak)), sf001))
    assert [i for i, _ in cut] == ["5", "7", "None", "None"] and not any("shared" in t[8:-8] for _, t in cut)
    assert len(left(corpus_pipeline.keep_good_texts(spark, docs, sf001))) <= len(rows)
