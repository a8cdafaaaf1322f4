"""Near-duplicate texts by SimHash fingerprints, linked through BK-trees and joined into groups.

Fingerprints that differ in at most three bits agree on one quarter of their bits, and on one quarter
of the other 48 bits too. So each fingerprint goes to 16 shards, named by 28 of its bits, and a link
is found in at least one of them. Each shard gets a BK-tree of its own, in the task that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.llm.common import Workspace, arrow_schema, encoded

SEED = 42
MOST_BITS = 3  # largest distance that the shards cover


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a text: a bit is set if over half of their hashes have it."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space divides
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.concatenate([[0], ends[:-shingle]]).tolist()
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    count = len(begins)
    hashes = np.fromiter((digest(view[i:j], SEED) for i, j in zip(begins, (ends[shingle - 1:] - 1).tolist())),
                         np.uint64, count)
    votes = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 14):
        votes += np.unpackbits(hashes[i:i + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def tree_links(points: np.ndarray, radius: int) -> np.ndarray:
    """Group of each of these distinct fingerprints, as the place of one member, by links in a BK-tree.

    A node's children are keyed by their distance to it. All points search the tree together: at each
    node only those follow an edge whose distance to the node is within the radius of the edge's key.
    """
    root = np.arange(len(points))
    waiting = [(np.arange(len(points)), np.arange(len(points)))]  # (points below an edge, points that search there)
    while waiting:
        below, seekers = waiting.pop()
        node, below = below[0], below[1:]
        apart = np.bitwise_count(points[seekers] ^ points[node])
        linked = np.unique(root[seekers[apart <= radius]])
        if len(linked) > 1:
            root[np.isin(root, linked)] = linked[0]
        keys = np.bitwise_count(points[below] ^ points[node])
        for key in np.unique(keys).tolist():
            waiting.append((below[keys == key], seekers[np.abs(apart.astype(np.int16) - key) <= radius]))
    return root


def _shard_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between fingerprints, at most one per fingerprint and shard."""
    quarter = lambda value, i, bits: F.shiftrightunsigned(value, i * bits).bitwiseAND(F.lit((1 << bits) - 1))
    shards = []
    for i in range(4):
        low = F.lit((1 << (16 * i)) - 1)
        rest = F.col("print").bitwiseAND(low).bitwiseOR(
            F.shiftleft(F.shiftrightunsigned("print", 16 * i + 16) if i < 3 else F.lit(0).cast("long"), 16 * i))
        for j in range(4):
            shards.append(F.lit((4 * i + j) << 28).bitwiseOR(F.shiftleft(quarter(F.col("print"), i, 16), 12))
                          .bitwiseOR(quarter(rest, j, 12)))
    schema = arrow_schema(prints.sparkSession, "a long, b long")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(shard: np.ndarray, points: np.ndarray):
            edges = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1, append=shard[-1] + 1))
            for i in np.flatnonzero(np.diff(edges) > 1):
                own = points[edges[i]:edges[i + 1]]
                root = tree_links(own.view(np.uint64), radius)
                moved = np.flatnonzero(root != np.arange(len(own)))
                if len(moved):
                    yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], schema=schema)

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            shard, points = (batch.column(i).to_numpy() for i in (0, 1))
            if held:
                shard, points = np.concatenate([held[0], shard]), np.concatenate([held[1], points])
            last = np.searchsorted(shard, shard[-1])  # the last shard may go on in the next batch
            held = shard[last:], points[last:]
            if last:
                yield from links(shard[:last], points[:last])
        if held:
            yield from links(*held)

    return (prints.select(F.explode(F.array(*shards)).alias("shard"), "print").repartition("shard")
            .sortWithinPartitions("shard", "print").mapInArrow(link, "a long, b long"))


def connected(links: DataFrame, work: Workspace) -> DataFrame:
    """Smallest reachable node of every node with a link: (node, root).

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. The number of rounds grows with the logarithm of the
    longest chain; no group is gathered in one place.
    """
    edges = work.store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    state, rounds = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = work.store(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), f"large_{rounds}")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        large = work.store(large, f"large_links_{rounds}")
        least = work.store(large.groupBy("u").agg(F.min("v").alias("m")), f"small_{rounds}")
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = work.store(small, f"links_{rounds}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state, rounds = now, rounds + 1


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Returns per row ``id_col``, fingerprint (16 hex digits) and component_id: the smallest id that can
    be reached over links, its own included. Texts without words, null and empty ones too, have the
    fingerprint zero and link like any other. Repeated rows fall into one group.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    work = Workspace(docs.sparkSession, "near_copies")
    ddl = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, print long"
    schema = arrow_schema(docs.sparkSession, ddl)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle) for x in encoded(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema=schema)

    rows = work.store(docs.select(id_col, text_col).mapInArrow(prints, ddl), "prints")
    nodes = work.store(rows.groupBy("print").agg(F.min(id_col).alias("least_id")), "nodes")
    roots = connected(_shard_links(nodes.select("print"), max_bits), work)
    placed = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root"))
    least = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = work.store(placed.join(least, "root").select("print", "component_id"), "groups")
    return rows.join(groups, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
