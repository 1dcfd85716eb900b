"""Nearest vectors by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample.  A query walks it best bin first: a
priority queue holds all branches seen so far, the nearest is opened next, and
leaves are visited in that order.  How many leaves to visit is calibrated
against exhaustive search over all vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtrecon.llm.tables import stored
from stmtrecon.llm.text import sorted_groups

NEIGHBOURS = 20
RECALL = 0.95
#: Vectors that the tree is fitted on, and queries that calibrate the search.
SAMPLE, PROBES = 20_000, 200
BRANCHES, LEAF_SAMPLE = 8, 100
#: Vectors of a leaf that one task compares at a time.
BLOCK = 4_096


@dataclass
class Tree:
    """Cluster centres by node; the children of a node, or its leaf number."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0
    longest: float = 1.0

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Vectors of equal length, so that the nearest have the largest product."""
        rest = np.sqrt(np.maximum(self.longest**2 - (x * x).sum(1), 0))
        return np.column_stack([x, rest])

    def grow(self, x: np.ndarray, rng: np.random.RandomState) -> int:
        """Split the points until few are left; returns the node."""
        node = len(self.leaf)
        self.centres.append(np.empty((0, x.shape[1])))
        self.children.append([])
        self.leaf.append(-1)
        if len(x) > LEAF_SAMPLE:
            centres, nearest = _kmeans(x, BRANCHES, rng)
            parts = [x[nearest == k] for k in range(len(centres))]
            kept = [k for k, part in enumerate(parts) if len(part)]
            if len(kept) > 1:
                self.centres[node] = centres[kept]
                self.children[node] = [self.grow(parts[k], rng) for k in kept]
                return node
        self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each (lifted) vector belongs to."""
        out, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
                continue
            nearest = _distances(x[rows], self.centres[node]).argmin(1)
            waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def best_first(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves, nearest branch first."""
        point, queue, found = np.append(query, 0.0)[None], [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            for far, child in zip(_distances(point, self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (far, child))
        return found


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres * centres).sum(1) - 2 * x @ centres.T


def _kmeans(x: np.ndarray, k: int, rng: np.random.RandomState) -> tuple[np.ndarray, np.ndarray]:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(12):
        nearest = _distances(x, centres).argmin(1)
        for j in range(k):
            if (nearest == j).any():
                centres[j] = x[nearest == j].mean(0)
    return centres, _distances(x, centres).argmin(1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _nearest(queries: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best of ``x`` for each query, without itself; ties to smaller ids."""
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        rough = part @ x.T
        rough[own[start : start + 256, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        for row, low in enumerate(least - slack):
            near = np.flatnonzero((rough[row] >= low) & (rough[row] > -np.inf))
            # Summed alike for every pair, so that equal vectors score equally.
            score = (part[row] * x[near]).sum(1)
            best = np.lexsort((ids[near], -score))[:k]
            yield start + row, near[best], score[best]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors without null, non-finite or only zero components, of the usual length."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda c: c != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors of each vector whose ``vec_id`` ``every`` divides.

    Nearness is the inner product.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and all other vectors
    are returned if there are no more than ``k``.  Vectors that are null, zero,
    of unusual length or hold null or non-finite components take no part, nor
    do null ids; rows that repeat an id count once.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among the
    nearest, so further copies are not compared.  At least ``recall`` of the
    true neighbours of the calibration queries are found.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    points = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample.num_rows:
        return spark.createDataFrame([], schema)
    x = _matrix(sample["embedding"])
    tree = Tree(longest=rows.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, c: a + c * c)))).first()[0])
    tree.grow(tree.lifted(x), np.random.RandomState(0))
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.leaf_of(shared.value.lifted(_matrix(batch.column("embedding"))))
                yield batch.append_column("leaf", pa.array(leaf))

    points = stored(points.mapInArrow(assign, "vec_id long, embedding array<double>, leaf long"), "leaves")
    queries = rows.where(F.col("vec_id") % every == 0)
    visits = _calibrate(queries, points, tree, k, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [shared.value.best_first(q, visits) for q in _matrix(batch.column("embedding"))]
                yield batch.append_column("leaf", pa.array(leaves, pa.list_(pa.int64())))

    blocks = points.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    routed = queries.mapInArrow(route, "vec_id long, embedding array<double>, leaf array<long>")
    routed = routed.withColumn("leaf", F.explode("leaf")).join(F.broadcast(blocks), "leaf")
    asked = routed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(1))
    held = points.join(F.broadcast(blocks), "leaf").withColumns(
        {"block": F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"), "asks": F.lit(0)}
    )
    # Queries of a leaf come in several parts, so that no task gets all of them.
    parts = F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")
    sizes = F.broadcast(asked.groupBy("leaf").agg(parts))
    asked = asked.join(sizes, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    held = held.join(sizes, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    key = ["leaf", "block", "part"]
    both = held.unionByName(asked).select(*key, "asks", "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, key):
            asks = group["asks"].to_numpy() == 1
            ids, x = group["vec_id"].to_numpy(), _matrix(group["embedding"])
            out = [
                (np.full(len(near), ids[asks][row]), ids[~asks][near], score)
                for row, near, score in _nearest(x[asks], ids[asks], x[~asks], ids[~asks], k)
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    found = both.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrate(queries: DataFrame, points: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours are found.

    A bounded number of queries is compared with every vector.
    """
    probes = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toArrow()
    if not probes.num_rows:
        return 1
    ids, x = probes["vec_id"].to_numpy(), _matrix(probes["embedding"])
    shared = points.sparkSession.sparkContext.broadcast((ids, x))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            for row, near, score in _nearest(queries, own, _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy(), k):
                columns = [np.full(len(near), row), batch.column("vec_id").to_numpy()[near], batch.column("leaf").to_numpy()[near], score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["probe", "vec_id", "leaf", "score"])

    found = points.mapInArrow(compare, "probe long, vec_id long, leaf long, score double")
    order = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toArrow()
    if not true.num_rows:
        return tree.leaves
    turn = [{leaf: n for n, leaf in enumerate(tree.best_first(q, tree.leaves), 1)} for q in x]
    needed = np.sort([turn[p][leaf] for p, leaf in zip(true["probe"].to_pylist(), true["leaf"].to_pylist())])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
