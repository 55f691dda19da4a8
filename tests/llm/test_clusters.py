"""Clusters and hard negatives against plain computations over all pairs."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postacq.llm import centroids, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, id int, v string"


def vectors(spark, n, size, seed, low=-2, high=3):
    """Rows with small whole components, so that scores and distances tie, two
    rows of each third ID's vector, and columns named like the operators' own."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.integers(low, high, size).astype(float).tolist(), int(rng.integers(3)), "x", 1, None) for i in range(n)]
    rows += [(n + i, rows[i][1], rows[i][2], None, None, "y") for i in range(0, n, 3)]
    odd = [(9001, None, 1), (9002, [None] + [1.0] * (size - 1), 1), (9003, [math.nan] * size, 2), (9004, [math.inf] * size, 2)]
    return rows, spark.createDataFrame(rows + [(*r, "x", 1, "z") for r in odd], SCHEMA)


def clusters_by_all_distances(rows, k, rounds, scale):
    ids = [r[0] for r in rows]
    points = [[math.floor(scale * x) for x in r[1]] for r in rows]
    start = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    centres = [points[i] for i in start]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        found = [nearest(p)[1] for p in points]
        for j in range(len(centres)):
            own = [p for p, f in zip(points, found) if f == j]
            if own:
                centres[j] = [sum(x) // len(own) for x in zip(*own)]
    last = [nearest(p) for p in points]
    total = sum(d for d, _ in last)
    return sorted((i, j, d, centres[j], sum(e for e, f in last if f == j), total) for i, (d, j) in zip(ids, last))


@pytest.mark.parametrize("k", [1, 7, 500])
def test_clusters_equal_those_by_all_distances(spark, k):
    rows, table = vectors(spark, 90, 3, seed=k)
    found = centroids.cluster(table, size=3, k=k, rounds=2, scale=2)
    assert sorted(map(tuple, found.collect())) == clusters_by_all_distances(rows, k, 2, 2)


def test_vectors_of_another_size_are_left_out(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, [])], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in centroids.cluster(table, size=2, k=4, rounds=1, scale=1).collect()] == [1]
    assert centroids.cluster(table, size=5, k=4, rounds=1, scale=1).count() == 0


def test_components_too_large_for_exact_results_stop_the_job(spark):
    table = spark.createDataFrame([(1, [1e12])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster(table, size=1, k=1, rounds=1, scale=1)


def negatives_by_all_scores(rows, every, scale):
    v = {r[0]: [math.floor(scale * x) for x in r[1]] for r in rows}
    label = {r[0]: r[2] for r in rows}
    out = []
    for a in (i for i in v if i % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(v[a], v[i])), i) for i in v)
        for s, p in [x for x in scores if label[x[1]] == label[a] and x[1] != a][:5]:
            fits = [x for x in scores if label[x[1]] != label[a] and -50 * s <= -100 * x[0] <= -95 * s][:3]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, low, high, step", [(2, -2, 3, 64), (5, 0, 9, 7), (1, 0, 2, 64), (40, -9, 10, 64)])
def test_hard_negatives_equal_those_by_all_scores(spark, size, low, high, step, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)  # several blocks and groups of anchors
    rows, table = vectors(spark, 300, size, size, low, high)
    table = table.unionByName(spark.createDataFrame([(9005, [1.0] * size, None, "x", 1, "z")], SCHEMA))
    found = hard_negatives.mine(table, F.col("vec_id") % 4 == 0, scale=3)
    want = negatives_by_all_scores(rows, 4, 3)
    assert want and sorted(map(tuple, found.collect())) == want


def test_stretches_leave_no_score_out():
    """Near the anchor only a stretch of the vectors is scored."""
    rng = np.random.default_rng(3)
    turn = np.sort(rng.uniform(0, math.pi, 4000))
    v = np.round(1000 * np.column_stack([np.cos(turn), np.sin(turn)])).astype(int)

    def table(rows):
        length = np.linalg.norm(rows, axis=1)
        angles = np.arccos(rows[:, :1] / length[:, None])
        return pa.table({
            "row": np.arange(len(rows)), "id": np.arange(len(rows)), "label": ["a"] * len(rows), "v": rows.tolist(),
            "length": length, "angles": angles.tolist(), "cell": np.zeros(len(rows), int)})

    block = hard_negatives._Block(table(v[1000:1001]), table(v))
    low, high = np.array([900_000]), np.array([950_000])
    part, near = block.stretch(np.array([0]), low, high)
    scores = v @ v[1000]
    fits = np.flatnonzero((scores >= low) & (scores <= high))
    assert len(part) == 1 and near.start <= fits.min() and near.stop > fits.max()
    assert near.stop - near.start < 2000


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [0.0, 0.0], 1, None, None, None), (2, [0.0, 0.0], 2, None, None, None)], SCHEMA)
    assert centroids.cluster(empty, size=3, k=2, rounds=1, scale=1).count() == 0
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
    assert hard_negatives.mine(one, F.lit(False)).count() == 0
    assert hard_negatives.mine(one, F.lit(True)).count() == 0
