"""Helpers shared by the corpus operators: vectorised work on the UTF-8 bytes of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from postacq.session import ship_package

MASK = np.uint64(2**64 - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240).integers(0, 2**64, 256, dtype=np.uint64)

# Most bytes that Spark sends to a Python worker at once.  By default it packs
# 10,000 rows whatever their length, and holds them several times over.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

# Bytes that an ASCII lower-casing changes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def prepare(spark: SparkSession) -> None:
    """Let executors import this library, and keep the batches they exchange
    with Python small unless the session sets a size of its own."""
    ship_package(spark, "postacq")
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts in them (one
    more entry than rows).  A null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], name: str, limit: int = 1 << 20, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``rows`` rows and ``limit`` bytes in
    column ``name`` (one row at least), so that temporary arrays stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PrefixHash:
    """Prefix polynomial hashes modulo 2**64 of one byte string: any
    substring's hash is a difference of two of them."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 0):
        base = (_BASE + 2 * seed * 0x2545F4914F6CDD1D) % 2**64 | 1
        powers, self.inverse = self._tables(base, len(data) + 1)
        codes = _BYTE_CODES if not seed else mix(_BYTE_CODES + np.uint64(seed))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        known = cls._powers.get(base)
        if known is None or len(known[0]) < size:
            size = 1 << max(16, (size - 2).bit_length())
            known = tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                          for b in (base, pow(base, -1, 2**64)))
            cls._powers[base] = known
        return known

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``starts`` to ``ends`` (exclusive)."""
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``letters`` (a table of 256
    flags) that lie within one row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = letters[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def rows_of(offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The row in which each position lies."""
    return np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, end and 64-bit hash of every word; A-Z count as a-z."""
    starts, ends = word_spans(data, offsets, letters)
    hashes = mix(PrefixHash(LOWER[data]).of(starts, ends) + (ends - starts).astype(np.uint64))
    return rows_of(offsets, starts), starts, ends, hashes
