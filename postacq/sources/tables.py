"""Explicit schemas and readers for the six input tables.

Every table's columns are checked against a declared schema, so a changed
upstream file fails loudly instead of silently losing or re-typing a column.
The months of the panel come from its files.  Only the columns a job selects
reach the Parquet scan (Catalyst prunes the rest).
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The monthly panel carries one column per calendar month, named like this.
MONTH_COLUMN = re.compile(r"m_[0-9]{4}_(0[1-9]|1[0-2])")


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    months, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def month_column(month: dt.date) -> str:
    return f"m_{month.year:04d}_{month.month:02d}"


DEAL_MEASURES = [
    "total_consideration", "multiple_paid", "chairs", "revenue_split",
    "multiple_5y", "sites", "earn_out_period", "deferred_payment",
]

DEAL_TERMS = T.StructType(
    [T.StructField("deal_id", T.LongType()),
     T.StructField("deal_date", T.DateType()),
     T.StructField("practices", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DEAL_MEASURES]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("src_row", T.IntegerType())]
)

NAME_MAP = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("deal_id", T.LongType()),
])


# Followed by the months.
PANEL_LINES = T.StructType([
    T.StructField("block", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sheet_date", T.DateType()),
    T.StructField("status", T.StringType()),
])


WORKBOOK_SHEETS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("state", T.StringType()),
])

# Decoded sheet rows that keep their cells together.
SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField("col", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]))),
])

SHEET_CELLS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

SCHEMAS = {
    "deal_terms": DEAL_TERMS,
    "practice_map": NAME_MAP,
    "panel_lines": PANEL_LINES,
    "scorecard_map": NAME_MAP,
    "workbook_sheets": WORKBOOK_SHEETS,
    "sheet_cells": SHEET_CELLS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and check its columns."""
    path = os.path.join(folder, f"{name}.parquet")
    return spark.read.schema(table_schema(spark, path, name)).parquet(path)


def table_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The columns to read from files of table ``name``: the declared ones
    and, for the panel, every month that any file has, in calendar order.

    Raises ``ValueError`` when a column is absent or has another type.
    """
    panel = name == "panel_lines"
    there = {f.name: f.dataType for f in spark.read.option("mergeSchema", panel).parquet(path).schema}
    months = sorted(filter(MONTH_COLUMN.fullmatch, there)) if panel else []
    if panel and not months:
        raise ValueError(f"{path} has no month columns")
    wanted = T.StructType(SCHEMAS[name].fields + [T.StructField(m, T.DoubleType()) for m in months])
    wrong = [f.name for f in wanted if there.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path}: absent or of another type: {', '.join(wrong)}")
    return wanted


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]
