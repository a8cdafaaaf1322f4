"""Merkle manifest of a dataset: one root hash that vouches for every document.

Documents of a language are the leaves of a binary hash tree in order of their ids, and the roots of the
languages are the leaves of one more tree. The manifest stores nodes as rows that name a node further up
and what to join to a hash on the way there. Checking a document is a recursive query that climbs from
its leaf to the root; the path is as long as the tree is high, however many documents there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerobook.llm.common import Workspace
from aerobook.operators.ids import assign_ids

# A node row leads this many levels up, so the climb from one of a billion documents takes five steps.
RISE = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Number of the tree that joins the languages.
TOP = -1


def document_hash(fields: list[str] = FIELDS) -> Column:
    """SHA-256 of a row: each field with its size in bytes, so that no two rows read alike; null is ``-``."""
    text = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


# A node: its tree, the levels above it, and its place among the nodes of its level.
NODE = "struct<tree:bigint,height:int,place:bigint>"


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has doc_id, copy, leaf and subroot; ``nodes`` has node; both have joins and up. ``root`` is null without documents.

    ``up`` is the node that a row leads to (null: the root), and ``joins`` tells for each level on the way what
    stands left and right of the hash that comes from below.
    """
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _levels(hashes, count) -> Column:
    """Neighbouring nodes and ``count`` levels above them: each pair, or a last single node, is hashed."""
    def parents(nodes):
        return F.transform(F.filter(nodes, lambda _, i: i % 2 == 0), lambda left, i: F.sha2(
            F.concat(left, F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))

    return F.aggregate(F.slice(F.array_repeat(F.lit(0), RISE), F.lit(1), count), F.array(hashes),
                       lambda built, _: F.concat(built, F.array(parents(F.element_at(built, -1)))))


def _lead_up(nodes: DataFrame) -> DataFrame:
    """Add joins, up and ``above`` (the hash reached) to nodes (node, hash, doc_id)."""
    rise, block = F.least("node.height", F.lit(RISE)), F.shiftright("node.place", RISE)
    up = F.struct("node.tree", (F.col("node.height") - rise).alias("height"), block.alias("place")).cast(NODE)
    stretches = (nodes.groupBy(up.alias("up"), rise.alias("rise"))
                 .agg(F.array_sort(F.collect_list(F.struct("node", "hash", "doc_id"))).alias("own"))
                 .withColumn("levels", _levels(F.transform("own", lambda n: n["hash"]), F.col("rise"))))

    def join(hashes, spot):
        other = F.unhex(F.get(hashes, spot.bitwiseXOR(F.lit(1))))
        return F.struct(F.when(spot % 2 == 1, other).alias("left"), F.when(spot % 2 == 0, other).alias("right"))

    led = F.transform("own", lambda n, i: F.struct(
        n["node"].alias("node"), n["hash"].alias("hash"), n["doc_id"].alias("doc_id"),
        F.transform(F.slice("levels", F.lit(1), F.col("rise")), lambda hashes, k: join(
            hashes, F.call_function("shiftright", i, k))).alias("joins")))
    return stretches.select("up", F.element_at("levels", -1)[0].alias("above"), F.explode(led).alias("n")).select("n.*", "up", "above")


def _height(leaves) -> Column:
    """Levels above so many leaves."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _grow(work: Workspace, nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from their leaves up: tables with the nodes of every RISE-th level, and (tree, hash) of the tops."""
    built, tops = [], []
    while not built or not nodes.isEmpty():
        built.append(work.store(_lead_up(nodes), f"{name}_{len(built)}"))
        firsts = built[-1].where(F.shiftleft("up.place", RISE) == F.col("node.place"))  # one of each stretch
        tops.append(firsts.where("up.height = 0").select("up.tree", F.col("above").alias("hash")))
        nodes = firsts.where("up.height > 0").select(F.col("up").alias("node"), F.col("above").alias("hash"), "doc_id")
    return built, reduce(DataFrame.union, tops)


def build_manifest(docs: DataFrame, fields: list[str] = FIELDS) -> Manifest:
    """Hash trees over documents (doc_id, lang and whatever ``fields`` names).

    Any field may be null; documents without a language form a tree of their own. Documents that share an id
    stand in the order of their hashes and are told apart by ``copy``.
    """
    work = Workspace(docs.sparkSession, "dataset_manifest")
    hashed = docs.select("doc_id", "lang", document_hash(fields).alias("hash"))
    placed = work.store(assign_ids(hashed, ["lang", "doc_id", "hash"], "number"), "placed")
    trees = placed.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = work.store(assign_ids(trees, ["first"], "tree", start=-1).withColumnRenamed("lang", "tree_lang"), "trees")
    node = F.struct("tree", _height(F.col("size")).alias("height"), (F.col("number") - F.col("first")).alias("place")).cast(NODE)
    documents, subroots = _grow(work, placed.join(trees, placed["lang"].eqNullSafe(trees["tree_lang"])).select(
        node.alias("node"), "hash", "doc_id"), "documents")
    subroots = work.store(subroots.withColumnRenamed("hash", "subroot"), "subroots")
    height = _height(F.lit(subroots.count()))
    top_leaf = lambda tree: F.struct(F.lit(TOP).alias("tree"), height.alias("height"), F.col(tree).alias("place")).cast(NODE)
    languages, root = _grow(work, subroots.select(
        top_leaf("tree").alias("node"), F.col("subroot").alias("hash"), F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id")), "languages")
    inner = F.when(F.col("up.height") > 0, F.col("up"))
    over = F.coalesce(inner, top_leaf("node.tree")).alias("up")
    nodes = [t.select("node", "joins", over) for t in documents[1:]] + [t.select("node", "joins", inner.alias("up")) for t in languages]
    same_id = Window.partitionBy("doc_id").orderBy("leaf")
    leaves = (documents[0].join(subroots, F.col("node.tree") == subroots["tree"])
              .select("doc_id", F.col("hash").alias("leaf"), "subroot", "joins", over).withColumn("copy", F.row_number().over(same_id)))
    root = root.first()
    return Manifest(leaves, work.store(reduce(DataFrame.union, nodes), "nodes"), root and root["hash"])


# What a row of leaves or nodes does to the hash that reaches it, and which hashes it adds to the proof.
FOLD = """aggregate(joins, {hash}, (h, j) -> sha2(concat(coalesce(lower(hex(j.left)), ''), h, coalesce(lower(hex(j.right)), '')), 256))"""
PROVE = "aggregate(joins, {proof}, (p, j) -> concat(p, coalesce(j.left, j.right, X'')))"

CLIMB = f"""
WITH RECURSIVE climb (doc_id, leaf, subroot, up, folded, proof) AS (
    SELECT doc_id, leaf, subroot, up, {FOLD.format(hash='current')}, {PROVE.format(proof="X''")} FROM {{leaves}}
    UNION ALL
    SELECT c.doc_id, c.leaf, c.subroot, n.up, {FOLD.format(hash='c.folded')}, {PROVE.format(proof='c.proof')}
    FROM climb c JOIN {{nodes}} n ON c.up = n.node
)
SELECT doc_id, leaf, subroot, folded, proof FROM climb WHERE up IS NULL LIMIT ALL"""


def check_documents(manifest: Manifest, docs: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Fold each document's hash up to the root and compare it with the manifest's.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of the hashes joined on the way), folded_root and verified.
    A document that has gone has no folded_root; one that the manifest doesn't know has no leaf either.
    """
    same_id = Window.partitionBy("doc_id").orderBy("current")
    found = docs.select("doc_id", document_hash(fields).alias("current")).withColumn("copy", F.row_number().over(same_id)).alias("d")
    both = F.expr("l.doc_id <=> d.doc_id AND l.copy = d.copy")
    start = manifest.leaves.alias("l").join(found, both, "full").select(
        F.coalesce("l.doc_id", "d.doc_id").alias("doc_id"), "leaf", "subroot", "joins", "up", "current")
    root = F.lit(manifest.root).cast("string")
    return docs.sparkSession.sql(CLIMB, leaves=start, nodes=manifest.nodes).select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"))
