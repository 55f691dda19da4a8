"""Scorecard operators over the decoded cell table.

A scorecard workbook holds helper sheets first, then one sheet per
practice.  Each practice sheet has a five-year grid: rows 9 to 13 are years
since acquisition 0 to 4, with revenue in column C, actual EBITDA in D and
expected (planned) EBITDA in E; F5 holds the price paid and C4 the deal date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Grid layout of a practice sheet (1-based rows and columns).
FIRST_YEAR_ROW = 9
YEARS = 5
MEASURE_COLUMNS = {"revenue": 3, "actual_ebitda": 4, "expected_ebitda": 5}
PRICE_CELL = (5, 6)
DEAL_DATE_CELL = (4, 3)
HELPER_SHEETS = 12


def entity_sheets(catalog: DataFrame, skip_visible: int = HELPER_SHEETS) -> DataFrame:
    """Practice sheets: visible sheets after the first ``skip_visible`` visible ones.

    Visible sheets are numbered 1, 2, ... per workbook in ``sheet_index``
    order; hidden and very hidden sheets get no number and are never kept.
    The catalog has one row per sheet, so the per-workbook window sorts only
    sheet titles, never cells.
    """
    w = Window.partitionBy("workbook").orderBy("sheet_index")
    return (catalog.filter(F.col("state") == "visible")
            .select("workbook", "sheet", "sheet_index",
                    F.row_number().over(w).cast("int").alias("position"))
            .filter(F.col("position") > skip_visible))


def grid_cells(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Cells of the five-year grid of the given sheets, with ``year_index``.

    The row and column bounds are pushed to the Parquet scan; the sheet list
    is a semi-join, so cells of helper sheets never leave the scan stage.
    """
    first_col, last_col = min(MEASURE_COLUMNS.values()), max(MEASURE_COLUMNS.values())
    grid = cells.filter(
        F.col("row").between(FIRST_YEAR_ROW, FIRST_YEAR_ROW + YEARS - 1)
        & F.col("col").between(first_col, last_col))
    return (grid.join(sheets.select("workbook", "sheet"), ["workbook", "sheet"], "left_semi")
            .withColumn("year_index", (F.col("row") - FIRST_YEAR_ROW).cast("int")))


def year_spine(sheets: DataFrame) -> DataFrame:
    """Every sheet crossed with years 0 to 4 (a five-element literal array)."""
    return sheets.select("workbook", "sheet",
                         F.explode(F.sequence(F.lit(0), F.lit(YEARS - 1))).alias("year_index"))


def sheet_series_wide(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per sheet and year with the three measures side by side.

    A measure is the cell's number; empty and text cells give NULL.  Every
    sheet yields all five years.
    """
    grid = grid_cells(cells, sheets)
    values = grid.groupBy("workbook", "sheet", "year_index").agg(*[
        F.max(F.when(F.col("col") == c, F.col("number"))).alias(m)
        for m, c in MEASURE_COLUMNS.items()])
    return year_spine(sheets).join(values, ["workbook", "sheet", "year_index"], "left")


def sheet_series_long(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per sheet, measure and year: ``(workbook, sheet, measure, year_index, value)``."""
    wide = sheet_series_wide(cells, sheets)
    return wide.unpivot(["workbook", "sheet", "year_index"], list(MEASURE_COLUMNS),
                        "measure", "value").select(
        "workbook", "sheet", "measure", "year_index", "value")


def valid_sheet_map(sheet_map: DataFrame) -> DataFrame:
    """Sheet-title map rows that carry a deal."""
    return sheet_map.filter(F.col("deal_id").isNotNull()).select("name", "deal_id")


def scorecards(cells: DataFrame, catalog: DataFrame, sheet_map: DataFrame,
               skip_visible: int = HELPER_SHEETS) -> DataFrame:
    """Five yearly revenue, actual and expected EBITDA figures per mapped sheet.

    One row per practice-sheet occurrence, matching map row and year.  Titles
    match the map exactly; unmatched sheets are dropped.
    """
    sheets = entity_sheets(catalog, skip_visible)
    series = sheet_series_wide(cells, sheets)
    mapped = series.join(valid_sheet_map(sheet_map),
                         series["sheet"] == F.col("name"))
    return mapped.select("workbook", "name", "deal_id", "year_index", *MEASURE_COLUMNS)


def cell_value(cells: DataFrame, sheets: DataFrame, position: tuple[int, int],
               field: str, alias: str) -> DataFrame:
    """One typed field of a fixed cell of each sheet: ``(workbook, sheet, alias)``."""
    row, col = position
    picked = cells.filter((F.col("row") == row) & (F.col("col") == col))
    picked = picked.join(sheets.select("workbook", "sheet"), ["workbook", "sheet"], "left_semi")
    return picked.select("workbook", "sheet", F.col(field).alias(alias))
