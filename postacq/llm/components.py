"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postacq.session import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """One round of the two star operations.  First every vertex hangs its
    larger neighbours on its smallest one, then every vertex hangs its smaller
    neighbours, and itself, on the smallest of them.  Components stay as they
    are; trees become stars."""
    for larger in (True, False):
        if larger:
            near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        found = near.join(least, "a")
        if larger:
            edges = found.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            edges = found.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        edges = edges.filter("a <> b").distinct()
    return edges


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest ID reachable) of every vertex
    that has an edge to another one.  ``edges`` has two columns of IDs.

    The edges stay distributed; each round is stored, and the rounds end when
    every vertex hangs on its component's smallest one.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_to_smallest(edges), "edges")
        # A star is stable: same edges after another round.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
