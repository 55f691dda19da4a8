"""Least squares with one free level per practice and one per month.

``value = level(name) + level(month) + effect * after`` has as many levels as
there are practices, so its normal equations cannot be solved whole.  Taking
each practice's own means out of everything removes the practice levels.  What
is left is one equation per month, summed over practices by Spark and solved on
the driver; its size depends on the calendar alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postacq.functions.metrics import nan_to_null
from postacq.session import ship_package

# Practices whose months are put in one matrix at a time.
ROWS = 512

RESULT = T.StructType([T.StructField("metric", T.StringType()), T.StructField("observations", T.LongType()),
                       T.StructField("practices", T.LongType()), T.StructField("effect", T.DoubleType())])


def two_way_effect(observations: DataFrame) -> DataFrame:
    """The effect of ``after`` per metric, net of practice and month.

    ``observations`` has ``metric``, ``name``, ``month``, ``after`` (0 or 1) and
    ``value``, none of them null; each row weighs the same.  Returns
    ``(metric, observations, practices, effect)``.  ``effect`` is null when the
    levels alone give ``after`` exactly, so that any effect fits equally well.
    """
    months = sorted(r["month"] for r in observations.select("month").distinct().collect())
    place = {m: i for i, m in enumerate(months)}
    cells = observations.groupBy("metric", "name", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("after").cast("long").alias("after"), F.sum("value").alias("value"),
        F.sum(F.col("after") * F.col("value")).alias("value_after"))
    practices = cells.groupBy("metric", "name").agg(
        F.collect_list(F.struct("month", "n", "after", "value", "value_after")).alias("months"))

    def tables(practices: pa.RecordBatch) -> np.ndarray:
        lists = practices.column("months")
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        each = lists.flatten()
        column = np.array([place[m] for m in each.field("month").to_pylist()], np.int64)
        out = np.zeros((4, len(lists), len(months)))
        for table, name in zip(out, ("n", "after", "value", "value_after")):
            table[row, column] = each.field(name).to_numpy(zero_copy_only=False)
        return out

    return _fit(practices.select("metric", "months"), len(months), tables)


def acquisition_effect(lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """``two_way_effect`` of the acquisition on lines that still hold all their
    months: ``metric``, ``name``, ``deal_id``, ``acquisition_date`` and
    ``values``, one for each of ``months`` or null.

    Equal figures of one name, deal, date and month count once.  Lines move
    between tasks as they are; their months are taken apart inside a task.
    """
    size = len(months)
    ordinal = np.array([12 * m.year + m.month for m in months], np.int64)
    since = 12 * F.year("acquisition_date") + F.month("acquisition_date")
    figures = F.transform("values", nan_to_null)
    practices = lines.groupBy("metric", "name").agg(F.collect_set(F.struct(
        "deal_id", F.unix_date("acquisition_date").alias("day"), since.alias("since"), figures.alias("values"))).alias("lines"))

    def tables(practices: pa.RecordBatch) -> np.ndarray:
        lists = practices.column("lines")
        each = lists.flatten()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        values = each.field("values").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        line, column = np.nonzero(~np.isnan(values))
        value, row = values[line, column], owner[line]
        deal, day, since = (each.field(c).to_numpy() for c in ("deal_id", "day", "since"))
        # Only a practice with several lines can hold a figure twice.
        several = (np.bincount(owner, minlength=len(lists)) > 1)[row]
        keys = [k[several] for k in (value, day[line], deal[line], column, row)]
        order = np.lexsort(keys)
        again = np.zeros(len(order), bool)
        again[1:] = np.logical_and.reduce([np.diff(k[order]) == 0 for k in keys])
        once = np.ones(len(row), bool)
        once[np.flatnonzero(several)[order[again]]] = False
        row, column, value, line = row[once], column[once], value[once], line[once]
        after = ordinal[column] >= since[line]
        cell = row * size + column
        return np.stack([np.bincount(cell, w, len(lists) * size).reshape(-1, size)
                         for w in (np.ones(len(cell)), after, value, value * after)])

    return _fit(practices.select("metric", "lines"), size, tables)


def _fit(practices: DataFrame, size: int, tables: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The result of ``two_way_effect`` for rows that hold one practice each.

    ``tables`` gives, for a batch of them, the number of observations, how many
    are ``after``, the sum of values and that of values ``after``, each with a
    row per practice and a column per month.
    """
    spark = practices.sparkSession
    ship_package(spark, "postacq")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        counts: dict[str, np.ndarray] = {}
        ties: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                metric = part.column("metric").to_numpy(zero_copy_only=False)
                every = tables(part)
                for m in set(metric):
                    own = every[:, (metric == m) & (every[0].sum(axis=1) > 0)]
                    if not own.shape[1]:
                        continue
                    sums[m] = sums.get(m, 0) + _equations(*own)
                    counts[m] = counts.get(m, 0) + np.array([own[0].sum(), own.shape[1]], np.int64)
                    ties[m] = np.union1d(ties.get(m, np.zeros(0, np.int64)), _ties(own[0], own[1]))
        for m, table in sums.items():
            yield pa.record_batch(
                [pa.array([m] * (size + 1)), pa.array(range(size + 1), pa.int32()), pa.array(table.tolist(), pa.list_(pa.float64())),
                 pa.array([counts[m].tolist()] + [None] * size, pa.list_(pa.int64())),
                 pa.array([ties[m].tolist()] + [None] * size, pa.list_(pa.int64()))], ["metric", "row", "sums", "counts", "ties"])

    # A few hundred short rows per task, however many practices there are.
    parts = practices.mapInArrow(add, "metric string, row int, sums array<double>, counts array<long>, ties array<long>").checkpoint(eager=True)
    sizes = parts.filter("row = 0").groupBy("metric").agg(
        F.sum(F.col("counts")[0]).alias("observations"), F.sum(F.col("counts")[1]).alias("practices")).collect()
    ties = parts.select("metric", F.explode("ties").alias("tie")).distinct().collect()
    summed = (parts.select("metric", "row", F.posexplode("sums").alias("column", "sum"))
              .groupBy("metric", "row", "column").agg(F.sum("sum").alias("sum")).toPandas())
    effects = {}
    for metric, table in summed.groupby("metric"):
        if _separable([r["tie"] for r in ties if r["metric"] == metric], size):
            sums = np.zeros((size + 1, size + 2))
            sums[table["row"], table["column"]] = table["sum"]
            effects[metric] = _solve(sums, size)
    return spark.createDataFrame([(r["metric"], r["observations"], r["practices"], effects.get(r["metric"])) for r in sizes], RESULT)


def _ties(n: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How ``after`` changes between neighbouring months of a practice, as
    distinct numbers made of both months and the change; -1 if a practice has
    observations of both kinds in one month."""
    row, column = np.nonzero(n)
    here, whole = after[row, column] > 0, after[row, column] == n[row, column]
    mixed = here & ~whole
    pair = np.flatnonzero((np.diff(row) == 0) & ~mixed[1:] & ~mixed[:-1])
    step = here[pair + 1].astype(np.int64) - here[pair]
    found = np.unique((column[pair] * n.shape[1] + column[pair + 1]) * 3 + step + 1)
    return np.append(found, -1) if mixed.any() else found


def _separable(ties: list[int], size: int) -> bool:
    """Whether no levels give ``after`` exactly.

    If they do, ``after`` changes between two months by the same whole number in
    every practice that has both.  Each practice ties its neighbouring months
    in this way; a contradiction among all ties shows that no levels fit.
    Everything is counted in whole numbers, so no tolerance decides.
    """
    if -1 in ties:
        return True
    levels: dict[int, tuple[int, int]] = {}  # a month's parent and how much higher it is

    def root(key: int) -> tuple[int, int]:
        height = 0
        while key in levels:
            key, up = levels[key]
            height += up
        return key, height

    for tie in ties:
        pair, step = tie // 3, tie % 3 - 1
        (a, high), (b, low) = root(pair % size), root(pair // size)
        if a != b:
            levels[a] = b, low + step - high
        elif high - low != step:
            return True
    return False


def _equations(n: np.ndarray, after: np.ndarray, value: np.ndarray, value_after: np.ndarray) -> np.ndarray:
    """The sums over practices of what the fit needs: for every month its row
    of the matrix and its products with ``after`` and ``value``, and in a last
    row those of ``after`` with itself and ``value``."""
    size = n.shape[1]
    total = n.sum(axis=1, keepdims=True)
    share, mean = after.sum(axis=1, keepdims=True) / total, value.sum(axis=1, keepdims=True) / total
    out = np.zeros((size + 1, size + 2))
    out[:size, :size] = np.diag(n.sum(axis=0)) - (n / total).T @ n
    out[:size, size] = (after - n * share).sum(axis=0)
    out[:size, size + 1] = (value - n * mean).sum(axis=0)
    out[size, size] = (after * (1 - share)).sum()
    out[size, size + 1] = (value_after - after * mean).sum()
    return out


def _solve(sums: np.ndarray, size: int) -> float:
    """The effect, from the sums of ``_equations``."""
    matrix, after, value = sums[:size, :size], sums[:size, size], sums[:size, size + 1]
    # Months that no practice links to the others leave the matrix singular; any
    # of its solutions gives the same effect.
    levels = np.linalg.lstsq(matrix, after, rcond=1e-12)[0]
    return float((sums[size, size + 1] - levels @ value) / (sums[size, size] - levels @ after))
