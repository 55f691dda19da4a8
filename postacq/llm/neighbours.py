"""Approximate nearest neighbours by largest inner product, from a tree of
k-means clusters.

The tree is fitted to a bounded sample; every vector is then filed under one
of its leaves, in a table with one folder per leaf.  A query walks the tree
best bin first: a priority queue holds the nodes seen so far by the score that
their vectors may reach, and the best one is opened next.  Visits widen until
no node can hold a better vector than the worst one found, so each query has
its own number of visits.

What a node's vectors may reach is its centre's score plus some standard
deviations of its vectors.  How many is measured: sample queries are compared
with all vectors.  The number for leaves must admit the wanted share of their
true neighbours, that for nodes above must admit all of them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame, Window, functions as F

from postacq.llm.common import prepare
from postacq.session import shared_dir

BRANCHES = 8

# A node with more vectors is split, as long as the sample has enough of them.
LEAF = 2048

# Queries that walk the tree together, so that they read a leaf once.
TOGETHER = 2048

# Leaves that a query visits at first; the number doubles each time.
WIDTH = 4

FOUND = "query_id long, vec_id long, score double"


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


@dataclass
class Tree:
    """All nodes: centre, standard deviation of a coordinate and children,
    none for leaves.  ``filled`` are the leaves that hold vectors; ``outer``
    and ``inner`` the numbers of deviations for leaves and other nodes."""

    centres: list[np.ndarray] = field(default_factory=list)
    spreads: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    filled: frozenset[int] = frozenset()
    inner: float = 0.0
    outer: float = 0.0

    def grow(self, points: np.ndarray, leaf_size: int, rng: np.random.Generator) -> int:
        """Add a node for the points and, if they are many, its children."""
        node = len(self.centres)
        centre = points.mean(axis=0)
        self.centres.append(centre)
        self.spreads.append(float(np.sqrt(((points - centre) ** 2).mean())))
        self.children.append([])
        if len(points) > leaf_size:
            nearest = _clusters(points, rng)
            groups = [points[nearest == k] for k in np.unique(nearest)]
            if len(groups) > 1:
                self.children[node] = [self.grow(g, leaf_size, rng) for g in groups]
        return node

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        leaf, open_nodes = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not self.children[node] or not len(rows):
                leaf[rows] = node
                continue
            nearest = _nearest(vectors[rows], np.array([self.centres[c] for c in self.children[node]]))
            open_nodes += [(c, rows[nearest == k]) for k, c in enumerate(self.children[node])]
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Filled leaves by best-bin-first search, each with the score that
        its vectors may reach."""
        length, queue = float(np.sqrt(query @ query)), [(-np.inf, 0)]
        while queue:
            reach, node = heapq.heappop(queue)
            if node in self.filled:
                yield -reach, node
            for child in self.children[node]:
                deviations = self.inner if self.children[child] else self.outer
                reach = self.centres[child] @ query + deviations * length * self.spreads[child]
                heapq.heappush(queue, (-float(reach), child))

    def deviations_to(self, query: np.ndarray, score: float) -> dict[int, tuple[float, float]]:
        """For each leaf the least numbers of deviations, for the nodes above
        it and for itself, at which a query that has found ``score`` opens it."""
        length, nodes, out = float(np.sqrt(query @ query)), [(0, -np.inf, -np.inf)], {}
        while nodes:
            node, above, own = nodes.pop()
            if not self.children[node]:
                out[node] = above, own
            for child in self.children[node]:
                gap = score - float(self.centres[child] @ query)
                nodes.append((child, max(above, own), gap / max(length * self.spreads[child], 1e-12)))
        return out


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _clusters(points: np.ndarray, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means: the cluster of each point."""
    centres = points[rng.choice(len(points), BRANCHES, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        centres = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
    return _nearest(points, centres)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not just zeros."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Best:
    """The ``k`` best vectors that some queries have met, their own rows left
    out.  Equal scores rank by the smaller ID."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.names = [np.zeros(0, np.int64)] * len(ids)
        self.scores = [np.zeros(0)] * len(ids)
        # The worst score of each query that has k vectors.
        self.worst = np.full(len(ids), -np.inf)

    def meet(self, who: np.ndarray, names: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries at places ``who`` with some vectors."""
        rough = self.queries[who] @ vectors.T
        # More than what the order of summation can change.
        slack = 1e-12 * np.sqrt((self.queries[who] ** 2).sum(axis=1) * (vectors ** 2).sum(axis=1).max(initial=0))
        for i, row, more in zip(who.tolist(), rough, slack.tolist()):
            few = np.flatnonzero(row >= self.worst[i] - more)
            if len(few) > self.k + 1:
                few = few[row[few] >= np.partition(row[few], -self.k - 1)[-self.k - 1] - 2 * more]
            few = few[names[few] != self.ids[i]]
            if len(few):
                # Every product is summed the same way, so equal vectors tie.
                score = np.concatenate([self.scores[i], (vectors[few] * self.queries[i]).sum(axis=1)])
                name = np.concatenate([self.names[i], names[few]])
                order = np.lexsort((name, -score))[:self.k]
                self.scores[i], self.names[i] = score[order], name[order]
                if len(order) == self.k:
                    self.worst[i] = self.scores[i][-1]

    def table(self) -> pa.RecordBatch:
        """One row per query and vector."""
        own = np.repeat(self.ids, [len(n) for n in self.names])
        columns = [own, np.concatenate([*self.names, np.zeros(0, np.int64)]), np.concatenate([*self.scores, np.zeros(0)])]
        return pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


class LeafFolders:
    """The table of filed vectors, read one leaf at a time in any order."""

    def __init__(self, path: str, size: int):
        self.path, self.size = path, size

    def rows(self, leaf: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """IDs and vectors of a leaf, in parts of bounded size."""
        store, root = fs.FileSystem.from_uri(self.path)
        table = dataset.dataset(f"{root.rstrip('/')}/leaf={leaf}", format="parquet", filesystem=store)
        for batch in table.to_batches(columns=["id", "v"], batch_size=8192, batch_readahead=1, fragment_readahead=1):
            if batch.num_rows:
                yield batch.column("id").to_numpy(), matrix(batch.column("v"), self.size)


def search(tree: Tree, folders: LeafFolders, queries: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The nearest vectors of some queries, which walk the tree together."""
    best, walks = Best(queries, ids, k), [tree.visits(q) for q in queries]
    walking, width = range(len(ids)), WIDTH
    while walking:
        wanted, further = defaultdict(list), []
        for i in walking:
            ahead = [(reach, leaf) for reach, leaf in islice(walks[i], width) if reach >= best.worst[i]]
            for reach, leaf in ahead:
                wanted[leaf].append((i, reach))
            if len(ahead) == width:
                further.append(i)
        for leaf, visitors in wanted.items():
            who = np.array([i for i, reach in visitors if reach >= best.worst[i]], np.int64)
            if len(who):
                for names, vectors in folders.rows(leaf):
                    best.meet(who, names, vectors)
        walking, width = further, 2 * width
    return best.table()


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, id_column: str = "vec_id",
            vector_column: str = "embedding", sample: int = 20_000, tests: int = 100) -> DataFrame:
    """For each row that ``is_query`` selects its ``k`` nearest other rows:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product.

    Vectors of different lengths have no inner product, so each length is
    searched by itself.  Its tree is fitted to at most ``sample`` vectors and
    the extent of the search to ``tests`` queries, both picked by a hash of
    the ID.  Equal scores rank by the smaller ID.  Null, zero and non-finite
    vectors take no part.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.withColumn("asks", F.coalesce(is_query, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), "asks")
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("v")))
    lengths = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"))
    found = [_nearest_of(rows.filter(F.size("v") == r["size"]), r["size"], r["n"], r["queries"], k, recall, sample, tests)
             for r in lengths.filter("n > 1 and queries > 0").orderBy("size").collect()]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, found)


def _nearest_of(rows: DataFrame, size: int, n: int, queries: int, k: int, recall: float, sample: int, tests: int) -> DataFrame:
    """The same for ``n`` rows (``id``, ``v``, ``asks``) of one vector length."""
    spark = rows.sparkSession
    points = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["v"].combine_chunks(), size)
    tree = Tree()
    tree.grow(points, max(2 * BRANCHES, len(points) * LEAF // n), np.random.default_rng(5))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(shared.value.leaves_of(matrix(batch.column("v"), size))))

    # Of equal vectors only those with the smallest IDs can be among the k
    # nearest of any query; one more, as a query leaves itself out.
    same = Window.partitionBy(F.xxhash64("v"), "v").orderBy("id")
    candidates = rows.select("id", "v", F.row_number().over(same).alias("copy")).filter(F.col("copy") <= k + 1).drop("copy")
    path = shared_dir(spark, "filed-vectors")
    candidates.mapInArrow(file, "id long, v array<double>, leaf long").repartitionByRange("leaf", "id").write.partitionBy("leaf").parquet(path)
    filed = spark.read.schema("id long, v array<double>, leaf long").parquet(path)
    # At most one row per leaf of the tree.
    tree.filled = frozenset(r["leaf"] for r in filed.select("leaf").distinct().collect())

    asked = rows.filter("asks").select("id", "v")
    probe = asked.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(tests).toArrow()
    tree.inner, tree.outer = _deviations_needed(filed, tree, matrix(probe["v"].combine_chunks(), size), probe["id"].to_numpy(), k, recall)
    ready, folders = spark.sparkContext.broadcast(tree), LeafFolders(path, size)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                yield search(ready.value, folders, matrix(part.column("v"), size), part.column("id").to_numpy(), k)

    # Queries of the same leaf visit much the same leaves.
    tasks = max(spark.sparkContext.defaultParallelism, -(-queries // TOGETHER))
    near = asked.mapInArrow(file, "id long, v array<double>, leaf long").repartitionByRange(tasks, "leaf", "id")
    return _top(near.select("id", "v").mapInArrow(walk, FOUND), k).select("query_id", "rank", "vec_id", "score")


def _deviations_needed(filed: DataFrame, tree: Tree, queries: np.ndarray, ids: np.ndarray, k: int, recall: float) -> tuple[float, float]:
    """How many deviations admit all true neighbours at the upper nodes, and
    the wanted share of them at the leaves."""
    size = queries.shape[1]

    def all_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, ids, k)
        for batch in batches:
            best.meet(np.arange(len(ids)), batch.column("id").to_numpy(), matrix(batch.column("v"), size))
        yield best.table()

    true = _top(filed.select("id", "v").mapInArrow(all_rows, FOUND), k)
    homes = true.join(filed.select(F.col("id").alias("vec_id"), "leaf"), "vec_id").select("query_id", "score", "leaf").collect()
    found = defaultdict(list)
    for row in homes:
        found[row["query_id"]].append(row)
    needed = []
    for query, own in zip(queries, ids.tolist()):
        if found[own]:
            gaps = tree.deviations_to(query, min(r["score"] for r in found[own]))
            needed += [gaps[r["leaf"]] for r in found[own]]
    # A tree of one node has no gaps.
    above, own = ([x for x in column if np.isfinite(x)] for column in zip(*needed)) if needed else ([], [])
    return max(above, default=0.0), float(np.quantile(own, recall)) if own else 0.0
