"""Reading a panel sheet whose metric blocks are stacked on top of each other.

Layout, per block: a header row with the block label in column A, two
blank cells, then the first day of each month from column D on; below it
one line per practice with the name in A, its acquisition date in B, a
status in C and the monthly figures from D on.  Blocks are separated by
blank rows.

Each header reaches from its row to the next one.  A sheet row is one line: it
is joined to the header whose reach it lies in, and its figures find their month
by their column.

All functions take the rows of ``read_workbook_rows``, which need no shuffle,
or a cell table, whose cells are put together to rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postacq.operators.panel import METRICS
from postacq.session import stored
from postacq.sources.tables import month_column

FIRST_VALUE_COL = 4
SHEET = ["workbook", "sheet"]


def _sheet_rows(table: DataFrame) -> DataFrame:
    if "cells" in table.columns:
        return table
    return table.groupBy(*SHEET, "row").agg(
        F.array_sort(F.collect_list(F.struct("col", "text", "number", "date"))).alias("cells"))


def _label(col: int, field: str) -> Column:
    """One field of a row's cell in column ``col``, left of the figures; null if
    there is none.  Cells stand in the order of their columns."""
    return F.get(F.filter(F.slice("cells", 1, FIRST_VALUE_COL - 1), lambda c: c["col"] == col), F.lit(0))[field]


def block_headers(table: DataFrame, labels: tuple[str, ...] = METRICS) -> DataFrame:
    """``(workbook, sheet, header_row, next_header, block, months)`` for every
    header; ``next_header`` is null for the last one of a sheet.

    A header without a month between two others, or with one twice, raises.
    """
    # A practice may be named like a block, but its line has figures, not months.
    dates = F.filter("cells", lambda c: (c["col"] >= FIRST_VALUE_COL) & c["date"].isNotNull())
    dated = (_sheet_rows(table).filter(_label(1, "text").isin(*labels))
             .select(*SHEET, "row", _label(1, "text").alias("block"), F.array_sort(F.transform(
                 dates, lambda c: F.struct(c["col"].alias("col"), F.trunc(c["date"], "month").alias("month")))).alias("months"))
             .filter(F.size("months") > 0))
    last = F.element_at("months", -1)["col"]
    place = F.format_string("%s, %s, row %d: ", *SHEET, "row")
    months = (F.when(last - FIRST_VALUE_COL + 1 != F.size("months"),
                     F.raise_error(F.concat(place, F.lit("a month is absent from the header"))))
              .when(F.size(F.array_distinct("months.month")) != F.size("months"),
                    F.raise_error(F.concat(place, F.lit("the header has a month twice"))))
              .otherwise(F.col("months.month")))
    below = F.lead("row").over(Window.partitionBy(*SHEET).orderBy("row"))
    return dated.select(*SHEET, F.col("row").alias("header_row"), below.alias("next_header"), "block", months.alias("months"))


def _placed_rows(table: DataFrame, labels: tuple[str, ...], headers: DataFrame | None) -> DataFrame:
    """Every line with its labels, cells, and the months of the header above it."""
    rows = _sheet_rows(table)
    if headers is None:
        # Once stored, their size is known, so that small ones are sent to the lines.
        headers = stored(block_headers(rows, labels), "panel-headers")
    return rows.join(headers, SHEET).filter(
        (F.col("row") > F.col("header_row"))
        & (F.col("next_header").isNull() | (F.col("row") < F.col("next_header")))).select(
        "block", _label(1, "text").alias("name"), _label(2, "date").alias("sheet_date"),
        _label(3, "text").alias("status"), "cells", "months")


def read_panel_lines(table: DataFrame, labels: tuple[str, ...] = METRICS, headers: DataFrame | None = None) -> DataFrame:
    """``(block, name, sheet_date, status, figures)`` for every line that has
    any cell; ``figures`` maps months to numbers and may be empty.

    Lines above the first header and figures beyond its last month are left
    out; text among the figures counts as no figure.  ``headers`` are those of
    ``block_headers``, if they are known.
    """
    months = F.col("months")
    figures = F.filter("cells", lambda c: (c["col"] >= FIRST_VALUE_COL) & (c["col"] < FIRST_VALUE_COL + F.size(months))
                       & c["number"].isNotNull())
    return _placed_rows(table, labels, headers).select(
        "block", "name", "sheet_date", "status",
        F.map_from_entries(F.transform(figures, lambda c: F.struct(
            F.get(months, c["col"] - FIRST_VALUE_COL).alias("month"), c["number"].alias("value")))).alias("figures"))


def read_stacked_blocks(table: DataFrame, labels: tuple[str, ...] = METRICS) -> DataFrame:
    """``(metric, name, month, value)`` for every figure of a line with a name."""
    lines = _placed_rows(table, labels, None).filter(F.col("name").isNotNull())
    cells = lines.select("block", "name", "months", F.inline("cells")).filter(
        (F.col("col") >= FIRST_VALUE_COL) & F.col("number").isNotNull())
    return cells.select(F.col("block").alias("metric"), "name", F.get("months", F.col("col") - FIRST_VALUE_COL).alias("month"),
                        F.col("number").alias("value")).filter(F.col("month").isNotNull())


def read_wide_panel(table: DataFrame, labels: tuple[str, ...] = METRICS, headers: DataFrame | None = None) -> DataFrame:
    """The lines with one column per month that any header has."""
    rows = _sheet_rows(table)
    if headers is None:
        headers = stored(block_headers(rows, labels), "panel-headers")
    # A few hundred months at most.
    months = sorted(r["month"] for r in headers.select(F.explode("months").alias("month")).distinct().collect())
    figures = [F.try_element_at("figures", F.lit(m)).alias(month_column(m)) for m in months]
    return read_panel_lines(rows, labels, headers).select("block", "name", "sheet_date", "status", *figures)
