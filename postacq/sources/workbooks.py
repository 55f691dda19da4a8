"""Spreadsheet folders as Spark tables.

A folder of workbooks is scanned with Spark's ``binaryFile`` source and each
file is decoded on an executor inside ``mapInArrow``, so decoding runs in
parallel across files and the result is an ordinary DataFrame:

* ``read_workbook_rows``: one row per sheet row that has any cell
  ``(workbook, sheet, row, cells)``, so tables laid out in lines need no shuffle
  to put a line together;
* ``read_workbook_cells``: one row per non-empty cell
  ``(workbook, sheet, row, col, text, number, date)``, 1-based coordinates;
* ``read_sheet_catalog``: one row per sheet ``(workbook, sheet, sheet_index,
  state)``.

A single workbook cannot be split, so parallelism comes from the number of
files; cells leave each task in bounded Arrow batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postacq.session import ship_package
from postacq.sources.tables import SHEET_ROWS, WORKBOOK_SHEETS

BATCH_CELLS = 50_000
_SHEET_COLUMNS = [f.name for f in WORKBOOK_SHEETS.fields]


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    ship_package(spark, "postacq")
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .load(folder).select("path", "content"))


def _row_batch(rows, cells):
    """Arrow batch of ``(workbook, sheet, row, cells before it)`` and their cells.

    Arrays are built directly from Python values, so a NaN figure stays NaN.
    """
    import pyarrow as pa

    book, sheet, row, starts = zip(*rows)
    fields = [pa.array(values, kind) for values, kind in
              zip(zip(*cells), (pa.int32(), pa.string(), pa.float64(), pa.date32()))]
    packed = pa.ListArray.from_arrays(pa.array([*starts, len(cells)], pa.int32()),
                                      pa.StructArray.from_arrays(fields, SHEET_ROWS["cells"].dataType.elementType.names))
    return pa.RecordBatch.from_arrays([pa.array(book, pa.string()), pa.array(sheet, pa.string()),
                                       pa.array(row, pa.int32()), packed], SHEET_ROWS.names)


def _decode_rows(batches):
    """Arrow batches of ``(path, content)`` to Arrow batches of sheet rows."""
    from postacq.sources.xlsx import Workbook

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            name = os.path.basename(path.as_py())
            rows, cells = [], []
            for sheet, row, found in Workbook(content.as_py()).rows():
                rows.append((name, sheet, row, len(cells)))
                cells += found
                if len(cells) >= BATCH_CELLS:
                    yield _row_batch(rows, cells)
                    rows, cells = [], []
            if rows:
                yield _row_batch(rows, cells)


def _decode_catalog(batches):
    import pyarrow as pa

    from postacq.sources.xlsx import Workbook

    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path").to_pylist(),
                                 batch.column("content").to_pylist()):
            name = os.path.basename(path)
            rows += [(name,) + s for s in Workbook(content).catalog()]
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        yield pa.RecordBatch.from_arrays([
            pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
            pa.array(cols[2], pa.int32()), pa.array(cols[3], pa.string())],
            names=_SHEET_COLUMNS)


def read_workbook_rows(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook of ``folder`` into rows that hold their cells."""
    return _files(spark, folder, pattern).mapInArrow(_decode_rows, SHEET_ROWS)


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook of ``folder`` into the cell table."""
    return read_workbook_rows(spark, folder, pattern).select("workbook", "sheet", "row", F.inline("cells"))


def read_sheet_catalog(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """List every sheet of every workbook of ``folder`` with position and visibility."""
    return _files(spark, folder, pattern).mapInArrow(_decode_catalog, WORKBOOK_SHEETS)
