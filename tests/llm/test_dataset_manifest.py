"""The manifest against hash trees built plainly in Python. All documents are made up for the test."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from aerobook.llm.dataset_manifest import build_manifest, check_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node int, leaf string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves):
    """Root of the leaves and, for each leaf, the hashes beside its way up."""
    places, beside = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for i, p in enumerate(places):
            beside[i] += leaves[p ^ 1:(p ^ 1) + 1]
            places[i] = p // 2
        leaves = [sha(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], beside


def expected(rows):
    order = lambda r: (r[2] is not None, (r[2] or "").encode(), r[0], leaf(r))
    groups = [list(g) for _, g in itertools.groupby(sorted(rows, key=order), key=lambda r: r[2])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return root, {r[0]: (leaf(r), subroot, sha(*beside[i], *above[g]))
                  for g, (rows_of, (subroot, beside)) in enumerate(zip(groups, trees)) for i, r in enumerate(rows_of)}


def made_up(sizes):
    rng = random.Random(2)
    langs = [x for lang, n in sizes.items() for x in [lang] * n]
    rng.shuffle(langs)
    return [(i, rng.choice([None, "web", ""]), lang, rng.choice([None, 7]), rng.choice([None, "", "é\\U0001F600", "x" * i]), 1, "y")
            for i, lang in enumerate(langs)]


def check(spark, sizes):
    rows = made_up(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    later = docs.withColumn("n_chars", F.expr("if(doc_id % 3 = 0, n_chars + 1, n_chars)"))
    root, want = expected(rows)
    got = check_documents(build_manifest(docs), later).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.proof_sha256) for r in got} == want and len(got) == len(rows)
    assert {r.root for r in got} == {root}
    changed = {r[0] for r in rows if r[0] % 3 == 0 and r[3] is not None}
    assert {r.doc_id for r in got if not r.verified} == {r.doc_id for r in got if r.folded_root != root} == changed


def test_trees_of_many_sizes(spark):
    check(spark, {None: 257, "": 1, "de": 2, "en": 700, "é": 3, "z": 256})


def test_a_single_document(spark):
    check(spark, {"en": 1})


def test_one_language(spark):
    check(spark, {None: 9})


def test_gone_added_and_repeated_documents(spark):
    rows = [(1, "a", "en", 1, "one", 0, ""), (1, "a", "en", 1, "one", 0, ""), (2, "a", "en", 1, "two", 0, ""), (None, "a", "en", 1, "none", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    later = spark.createDataFrame(rows[:2] + rows[3:] + [(9, "a", "en", 1, "nine", 0, "")], SCHEMA)
    got = sorted((str(r.doc_id), r.leaf is None, r.folded_root is None, r.verified) for r in check_documents(build_manifest(docs), later).collect())
    assert got == [("1", False, False, True), ("1", False, False, True), ("2", False, True, False), ("9", True, True, False), ("None", False, False, True)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.root is None and check_documents(manifest, docs).collect() == []
