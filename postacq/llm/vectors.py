"""Vectors of whole numbers, for results that rounding cannot change."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

# Above this size squares and inner products may not fit 64-bit integers.
LIMIT = 2**27


def usable(vector: str) -> Column:
    """Whether a vector is there, with a finite number in every component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down.  Stops the job when one
    is too large for exact arithmetic."""
    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < LIMIT, F.floor(scaled)).otherwise(
            F.raise_error(F.lit(f"a vector component times {scale} is beyond {LIMIT}"))).cast("int")
    return F.transform(vector, whole)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of integer lists as rows; zeros fill up shorter lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
