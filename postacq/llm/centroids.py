"""k-means clustering in whole numbers, with a knock-out among the centroids.

For two centroids a and b a vector x is nearer to b exactly if
``2 (b - a) . x > |b|^2 - |a|^2``.  These normals and thresholds are computed
once per round for all pairs.  Each vector then needs one such test per
centroid but the first: the loser is out, and a tie favours the smaller number.
Only the distance to the winner is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postacq.llm.common import prepare
from postacq.llm.vectors import matrix, usable, whole_numbers
from postacq.session import stored

# Vectors that a task tests at once.
ROWS = 4096


class Tournament:
    """The bisectors of all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def winners(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and the squared distance to it."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best, ((vectors - self.centroids[best]) ** 2).sum(axis=1)


def cluster(table: DataFrame, size: int, k: int, rounds: int, scale: int, seed: int = 1,
            id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector with its cluster.

    Vectors take part if they have exactly ``size`` components, all finite
    numbers; each component becomes ``floor(scale * x)``.  The ``k`` vectors
    whose ``seed:id`` has the smallest SHA-256 start as centroids, fewer if
    there are fewer vectors.  Each round assigns all vectors to the nearest
    centroid and moves every centroid that has vectors to their mean, rounded
    down; then vectors are assigned once more.

    Returns the ID, ``cluster``, ``distance`` (squared), ``centroid``,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all).  Repeated rows count each time, rows without an ID start no
    cluster unless others run out, and other columns are ignored.  Without any
    usable vector the result is empty.
    """
    spark = table.sparkSession
    prepare(spark)
    kept = table.filter(usable(vector) & (F.size(vector) == size))
    points = stored(kept.select(F.col(id).alias("id"), whole_numbers(vector, scale).alias("v")), "whole-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(F.asc_nulls_last(hashed), "v").limit(k).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        # One row per centroid.
        for r in _totals(points, Tournament(centroids)).collect():
            centroids[r["cluster"]] = [total // r["n"] for total in r["totals"]]

    assigned = stored(_assigned(points, Tournament(centroids)), "clustered-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(j, c.tolist(), inertia.get(j, 0), sum(inertia.values())) for j, c in enumerate(centroids)],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def _assigned(points: DataFrame, tournament: Tournament) -> DataFrame:
    shared = points.sparkSession.sparkContext.broadcast(tournament)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            best, distance = shared.value.winners(matrix(batch.column("v")))
            yield pa.record_batch([batch.column("id"), pa.array(best, pa.int32()), pa.array(distance)],
                                  ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(assign, f"id {kind}, cluster int, distance long")


def _totals(points: DataFrame, tournament: Tournament) -> DataFrame:
    """Number and componentwise sum of the vectors of each centroid."""
    shared = points.sparkSession.sparkContext.broadcast(tournament)
    size = tournament.centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(shared.value.centroids)
        counts = np.zeros(len(totals), np.int64)
        for batch in _slices(batches):
            vectors = matrix(batch.column("v"))
            best, _ = shared.value.winners(vectors)
            np.add.at(totals, best, vectors)
            counts += np.bincount(best, minlength=len(counts))
        there = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(there, pa.int32()), pa.array(counts[there]),
                               pa.array(totals[there].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "totals"])

    parts = points.select("v").mapInArrow(add, "cluster int, n long, totals array<long>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.col("totals")[i]) for i in range(size)]).alias("totals"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
