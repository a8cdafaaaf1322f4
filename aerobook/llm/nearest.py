"""Approximate nearest neighbours by cosine, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then goes to its leaf. A query walks the tree
best bin first: a priority queue holds the nodes seen so far by their distance to the query. How many
leaves it visits is calibrated on the sample, by widening the search until the wanted recall is met.
Spark joins the visits with the vectors of their leaves; large leaves are split.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.llm.common import Workspace, arrow_schema

SAMPLE = 20_000  # vectors that the tree is fitted on
BRANCHES = 16
LEAVES = 128  # a node with less than this part of the sample isn't split, so visits don't grow with the table
ROWS_IN_PART = 4096  # vectors, or queries, of one leaf that meet in one task
QUERIES_AT_ONCE = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class MeansTree:
    """Nodes with a centre each; the children of a node come from k-means over its vectors."""

    def __init__(self, points: np.ndarray, least: int = 64):
        random = np.random.default_rng(5)
        least = max(least, len(points) // LEAVES)
        self.centres, self.children, self.leaf = [points.mean(0)], [[]], []
        waiting = [(0, points)]
        while waiting:
            node, own = waiting.pop()
            groups = self._split(own, random) if len(own) > least else []
            if len(groups) < 2:
                continue
            for centre, members in groups:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), members))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(points: np.ndarray, random) -> list[tuple[np.ndarray, np.ndarray]]:
        centres = points[random.choice(len(points), min(BRANCHES, len(points)), replace=False)]
        for _ in range(8):
            nearest = np.argmax(points @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
            used = np.unique(nearest)
            centres = np.array([points[nearest == i].mean(0) for i in used])
        nearest = np.argmax(points @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
        return [(centres[i], points[nearest == i]) for i in np.unique(nearest)]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point, by the nearest centre at each node on the way."""
        at = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                at[rows] = node
                continue
            own = self.centres[self.children[node]]
            nearest = np.argmax(points[rows] @ own.T - (own ** 2).sum(1) / 2, axis=1)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return at

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves of a best-bin-first walk."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if own := self.children[node]:
                for child, far in zip(own, ((self.centres[own] - query) ** 2).sum(1).tolist()):
                    heapq.heappush(queue, (far, child))
            else:
                found.append(node)
        return found


def calibrated_visits(tree: MeansTree, points: np.ndarray, k: int, recall: float) -> int:
    """Fewest leaves, doubled step by step, at which sample queries find this share of their neighbours."""
    queries = np.arange(0, len(points), max(1, len(points) // 200))
    scores = points[queries] @ points.T
    scores[np.arange(len(queries)), queries] = -2
    k = min(k, len(points) - 1)
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if k else None
    if least is None:
        return 1
    leaf, count = tree.leaves(points), len(tree.centres)
    walks = [tree.visits(points[q], count) for q in queries]
    most = 2
    while most < count:
        near = [np.minimum((scores[i][np.isin(leaf, walk[:most])] >= least[i] - 1e-9).sum(), k) for i, walk in enumerate(walks)]
        if np.mean(near) >= recall * k:
            break
        most += max(1, most // 2)
    return most


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query: query_id, rank, id_col and score.

    ``queries`` has the same columns; a query's own id is no candidate. Ties go to the smaller id.
    Vectors that are null, zero or of another length than most, or that hold null or non-finite
    components, take no part. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "nearest")
    kind = vectors.schema[id_col].dataType.simpleString()
    value = F.col(vector_col).cast("array<double>")
    sound = (F.col(id_col).isNotNull() & (F.size(value) > 0)
             & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    clean = lambda df: df.where(F.coalesce(sound, F.lit(False))).select(F.col(id_col).alias("id"), value.alias("v"))
    vectors, queries = clean(vectors), clean(queries)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["v"].to_pylist()
    result = f"query_id {kind}, rank int, `{id_col}` {kind}, score double"
    if not drawn:
        return spark.createDataFrame([], result)
    length = max({len(v) for v in drawn}, key=[len(v) for v in drawn].count) if len({len(v) for v in drawn}) > 1 else len(drawn[0])
    sample = unit(np.array([v for v in drawn if len(v) == length]))
    tree = MeansTree(sample)
    most = calibrated_visits(tree, sample, k, recall)
    matrix = lambda column: np.array(column.to_pylist(), float).reshape(-1, length)

    placed = f"id {kind}, v binary, leaf int"
    placed_schema = arrow_schema(spark, placed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in v], pa.binary()),
                                              pa.array(tree.leaves(unit(v)) if len(v) else [], pa.int32())], schema=placed_schema)

    walked = f"id {kind}, v binary, leaves array<int>"
    walked_schema = arrow_schema(spark, walked)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in v], pa.binary()),
                 pa.array([tree.visits(x, most) for x in unit(v)], pa.list_(pa.int32())).cast(walked_schema.field(2).type)],
                schema=walked_schema)

    fits = F.size("v") == length
    rows = work.store(vectors.where(fits).mapInArrow(place, placed), "vectors")
    seekers = work.store(queries.where(fits).dropDuplicates(["id"]).mapInArrow(walk, walked).select("id", "v", F.explode("leaves").alias("leaf")), "queries")
    # One row per leaf, so no more than the sample allows: into how many parts its vectors and queries go.
    parts = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / ROWS_IN_PART).cast("int").alias(name))
    widths = F.broadcast(work.store(parts(rows, "row_parts").join(parts(seekers, "query_parts"), "leaf"), "leaves"))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.join(widths, "leaf").withColumn("rp", part("row_parts")).withColumn("qp", every("query_parts")).select("leaf", "rp", "qp", "id", "v")
    right = seekers.join(widths, "leaf").withColumn("qp", part("query_parts")).withColumn("rp", every("row_parts")).select("leaf", "rp", "qp", "id", "v")
    found_schema = arrow_schema(spark, f"query_id {kind}, id {kind}, score double")

    def compare(members: pa.Table, seeking: pa.Table) -> pa.Table:
        out = []
        if members.num_rows and seeking.num_rows:
            ids, own = members["id"].to_numpy(), np.frombuffer(b"".join(members["v"].to_pylist())).reshape(-1, length)
            ids, first = np.unique(ids, return_index=True)
            own = own[first]
            plain, norms = unit(own), np.sqrt((own * own).sum(1))
            names = seeking["id"].to_numpy()
            wanted = np.frombuffer(b"".join(seeking["v"].to_pylist())).reshape(-1, length)
            for at in range(0, len(names), QUERIES_AT_ONCE):
                name, v = names[at:at + QUERIES_AT_ONCE], wanted[at:at + QUERIES_AT_ONCE]
                near = np.round(unit(v) @ plain.T, 12)  # equal vectors tie in spite of rounding
                near[name[:, None] == ids] = -2
                least = -np.partition(-near, k - 1, axis=1)[:, k - 1:k] if len(ids) > k else -2
                query, row = np.nonzero((near >= least) & (near > -2))
                order = np.lexsort((row, -near[query, row], query))
                query, row = query[order], row[order]
                first_k = np.arange(len(query)) - np.searchsorted(query, query) < k
                query, row = query[first_k], row[first_k]
                exact = (own[row] * v[query]).sum(1) / (norms[row] * np.sqrt((v * v).sum(1))[query])
                out.append((name[query], ids[row], exact))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(columns, found_schema)], schema=found_schema)

    keys = ["leaf", "rp", "qp"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compare, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
