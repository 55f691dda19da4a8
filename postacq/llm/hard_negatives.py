"""Hard negatives: vectors of another label that score nearly as high with an
anchor as vectors of its own label do.

Scores are inner products of whole numbers, so ties are exact.  Every vector's
angles to a few reference directions are stored.  By the triangle inequality the
angle between anchor and vector lies between the difference and the sum of their
angles to any reference; times both lengths, its cosine bounds the score.  A task
holds vectors nearest to one reference, sorted by that angle, and scores only the
stretch whose bounds overlap the wanted scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from postacq.llm.common import prepare
from postacq.llm.vectors import matrix, usable, whole_numbers
from postacq.session import stored

REFERENCES = 12

# Vectors, and anchors, that one task holds; and anchors scored at once.
BLOCK = 32768
STEP = 64

# Vectors scored first, to learn which scores a block's best ones reach.
PROBE = 1024

# Widens all angles, which are rounded.
SLACK = 1e-6

NONE = np.iinfo(np.int64).min


def mine(table: DataFrame, asks: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for every row where ``asks`` is true.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  For each, the ``negatives`` highest-scoring rows of other
    labels are returned whose score is ``low`` to ``high`` percent of the
    positive's.  Ties go to the smaller ID.  All rows are searched.

    Components count as ``floor(scale * x)``; a shorter vector counts as if
    zeros followed.  Rows without ID, label or vector and rows with a null or
    infinite component or NaN take no part.  Each row stands for itself, even if
    its ID or vector repeats.  Other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = table.sparkSession
    prepare(spark)
    there = F.col(id).isNotNull() & F.col(label).isNotNull() & usable(vector)
    rows = table.filter(there).select(
        F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"),
        F.col(label).cast("string").alias("label"), F.coalesce(asks, F.lit(False)).alias("asks"),
        whole_numbers(vector, scale).alias("v"))
    filed = stored(_with_angles(rows), "vectors-by-angle")

    # At most one row per reference.
    sizes = {r["cell"]: (r["n"], r["anchors"]) for r in
             filed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("asks").alias("anchors")).collect()}
    parts = {cell: -(-n // BLOCK) for cell, (n, _) in sizes.items()} or {0: 1}
    groups = max(1, -(-sum(a for _, a in sizes.values()) // BLOCK))
    part = F.create_map(*[F.lit(x) for item in parts.items() for x in item])[F.col("cell")]
    block = F.struct("cell", F.pmod(F.xxhash64("row"), part).cast("int").alias("part"))
    vectors = filed.drop("asks").withColumns({"block": block, "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    every_block = F.array(*[F.struct(F.lit(c).alias("cell"), F.lit(p).alias("part")) for c, n in parts.items() for p in range(n)])

    def search(anchors: DataFrame, work, schema: str) -> DataFrame:
        dealt = anchors.withColumns({"group": F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"), "block": F.explode(every_block)})
        return dealt.groupBy("block", "group").cogroup(vectors.groupBy("block", "group")).applyInArrow(work, schema)

    def best(found: DataFrame, key: list[str], n: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    anchors = filed.filter("asks").drop("asks", "cell")
    near = best(search(anchors, lambda a, v: _same_label(a, v, positives), "anchor long, row long, id long, score long"), ["anchor"], positives)
    known = near.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    asked = stored(anchors.join(known, "row").withColumns({"near_ids": F.col("near.id"), "near_scores": F.col("near.score")}).drop("near"), "anchors")
    found = search(asked, lambda a, v: _other_labels(a, v, negatives, low, high),
                   "anchor long, anchor_id long, place int, positive_id long, positive_score long, row long, id long, score long")
    return best(found, ["anchor", "place"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _with_angles(rows: DataFrame) -> DataFrame:
    """Adds each vector's length, its angles to the references and the nearest
    reference, ``cell``."""
    picked = rows.filter(F.exists("v", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id", "v").limit(REFERENCES).select("v").toArrow()
    # Any direction will do where all vectors are zero.
    references = matrix(picked["v"]).astype(np.float64) if picked.num_rows else np.ones((1, 1))
    references /= np.linalg.norm(references, axis=1, keepdims=True)

    def measure(batches):
        for batch in batches:
            vectors = matrix(batch.column("v")).astype(np.float64)
            length = np.linalg.norm(vectors, axis=1)
            width = min(vectors.shape[1], references.shape[1])
            cosines = vectors[:, :width] @ references[:, :width].T / np.maximum(length, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            yield pa.record_batch([*batch.columns, pa.array(length), pa.array(list(angles), pa.list_(pa.float64())),
                                   pa.array(angles.argmin(axis=1), pa.int32())], [*batch.schema.names, "length", "angles", "cell"])

    return rows.mapInArrow(measure, "row long, id long, label string, asks boolean, v array<int>, length double, angles array<double>, cell int")


class _Block:
    """The anchors and vectors of one task, both sorted by their angle to the
    reference that the vectors are nearest to."""

    def __init__(self, anchors: pa.Table, vectors: pa.Table):
        cell = vectors["cell"][0].as_py()
        angles, self.angles = (t["angles"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (anchors, vectors))
        # The angles to all references bound whole blocks.
        self.least, self.most = self.angles.min(axis=0), self.angles.max(axis=0)
        by_anchor, by_vector = np.argsort(angles[:, cell], kind="stable"), np.argsort(self.angles[:, cell], kind="stable")
        self.anchors, self.vectors = anchors.take(pa.array(by_anchor)), vectors.take(pa.array(by_vector))
        self.cell, self.anchor_angles, self.angles = cell, angles[by_anchor], self.angles[by_vector, cell]
        q, v = matrix(self.anchors["v"]), matrix(self.vectors["v"])
        width = min(q.shape[1], v.shape[1])
        largest = width * int(np.abs(q).max(initial=0)) * int(np.abs(v).max(initial=0))
        if largest >= 2**63:
            raise ValueError("vectors are too long or too large for exact scores")
        # Doubles hold whole numbers exactly up to 2**53.
        kind = np.float64 if largest < 2**53 else np.int64
        self.q, self.v = q[:, :width].astype(kind), v[:, :width].astype(kind)
        self.lengths = self.column("length", self.anchors)
        between = self.column("length")
        self.shortest, self.longest = between.min(), between.max()
        self.ids, self.rows = self.column("id"), self.column("row")
        self.anchor_rows = self.column("row", self.anchors)
        labels = pa.chunked_array([*self.anchors["label"].chunks, *self.vectors["label"].chunks]).combine_chunks()
        codes = labels.dictionary_encode().indices.to_numpy()
        self.anchor_labels, self.labels = codes[:len(q)], codes[len(q):]

    def column(self, name: str, table: pa.Table | None = None) -> np.ndarray:
        return (self.vectors if table is None else table)[name].to_numpy()

    def stretch(self, part: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, slice]:
        """Those anchors of ``part`` that may reach a score from ``low`` to
        ``high`` here, and the vectors that may give it."""
        length = self.lengths[part]
        with np.errstate(divide="ignore", invalid="ignore"):
            widest = np.where(low > 0, np.arccos(np.clip(low / (length * self.longest), -1, 1)), math.pi)
            closest = np.where((high >= 0) & (length * self.shortest > 0), np.arccos(np.clip(high / (length * self.shortest), -1, 1)), 0)
        own = self.anchor_angles[part]
        first = np.maximum(own - widest[:, None], closest[:, None] - own) - SLACK
        last = np.minimum(own + widest[:, None], 2 * math.pi - closest[:, None] - own) + SLACK
        may = ((first <= self.most) & (last >= self.least)).all(axis=1) & (low <= high)
        if not may.any():
            return part[:0], slice(0, 0)
        ends = first[may, self.cell].min(), last[may, self.cell].max()
        return part[may], slice(np.searchsorted(self.angles, ends[0], "left"), np.searchsorted(self.angles, ends[1], "right"))

    def scores(self, part: np.ndarray, near: slice) -> np.ndarray:
        return (self.q[part] @ self.v[near].T).astype(np.int64)

    def best(self, scores: np.ndarray, near: slice, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of the ``n`` highest scores of each row."""
        if scores.shape[1] > n:
            least = np.partition(scores, scores.shape[1] - n, axis=1)[:, -n]
            row, column = np.nonzero((scores >= least[:, None]) & (scores > NONE))
        else:
            row, column = np.nonzero(scores > NONE)
        place = column + near.start
        order = np.lexsort((self.rows[place], self.ids[place], -scores[row, column], row))
        row, column = row[order], column[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < n
        return row[kept], column[kept]


def _same_label(anchors: pa.Table, vectors: pa.Table, n: int) -> pa.Table:
    """The best ``n`` vectors of each anchor's label in this block."""
    out = [[np.zeros(0, np.int64)] * 4]
    if anchors.num_rows and vectors.num_rows:
        block = _Block(anchors, vectors)

        def compared(part: np.ndarray, near: slice) -> np.ndarray:
            fits = (block.anchor_labels[part][:, None] == block.labels[near]) & (block.anchor_rows[part][:, None] != block.rows[near])
            return np.where(fits, block.scores(part, near), NONE)

        for start in range(0, anchors.num_rows, STEP):
            part = np.arange(start, min(start + STEP, anchors.num_rows))
            middle = np.searchsorted(block.angles, np.median(block.anchor_angles[part, block.cell]))
            probe = slice(max(0, min(middle, len(block.angles)) - PROBE // 2), middle + PROBE // 2)
            sample = compared(part, probe)
            least = np.partition(sample, -n, axis=1)[:, -n] if sample.shape[1] >= n else np.full(len(part), NONE)
            part, near = block.stretch(part, least.astype(np.float64), np.full(len(part), np.inf))
            scores = compared(part, near)
            row, column = block.best(scores, near, n)
            place = column + near.start
            out.append([block.anchor_rows[part[row]], block.rows[place], block.ids[place], scores[row, column]])
    return pa.table(list(map(np.concatenate, zip(*out))), ["anchor", "row", "id", "score"])


def _other_labels(anchors: pa.Table, vectors: pa.Table, n: int, low: int, high: int) -> pa.Table:
    """The best ``n`` vectors of other labels in this block, for each anchor and
    positive, among those within the wanted share of the positive's score."""
    names = ["anchor", "anchor_id", "place", "positive_id", "positive_score", "row", "id", "score"]
    out = [[np.zeros(0, np.int64)] * len(names)]
    if anchors.num_rows and vectors.num_rows:
        block = _Block(anchors, vectors)
        anchor_ids = block.column("id", block.anchors)
        # Anchors with few positives repeat the last; those places are left out.
        counts = pc.list_value_length(block.anchors["near_ids"]).to_numpy()
        ids, reached = matrix(block.anchors["near_ids"]), matrix(block.anchors["near_scores"])
        from_, to = -(-reached * low // 100), reached * high // 100
        for place in range(ids.shape[1]):
            has = np.flatnonzero(counts > place)
            for start in range(0, len(has), STEP):
                part = has[start:start + STEP]
                part, near = block.stretch(part, from_[part, place], to[part, place])
                scores = block.scores(part, near)
                fits = (block.anchor_labels[part][:, None] != block.labels[near]) & (scores >= from_[part, place, None]) & (scores <= to[part, place, None])
                row, column = block.best(np.where(fits, scores, NONE), near, n)
                asked, found = part[row], column + near.start
                out.append([block.anchor_rows[asked], anchor_ids[asked], np.full(len(row), place), ids[asked, place],
                            reached[asked, place], block.rows[found], block.ids[found], scores[row, column]])
    table = pa.table(list(map(np.concatenate, zip(*out))), names)
    return table.set_column(2, "place", table["place"].cast(pa.int32()))
