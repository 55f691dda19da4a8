"""Workbooks as departments deliver them, loaded into the input tables.

Deal registers hold the deal terms, and one of them the practice map; panel
workbooks hold the three metric blocks; scorecard workbooks hold one sheet per
practice.  The sheet map comes as CSV.  Each kind may be spread over any number
of workbooks in its folder.  ``load_delivery`` decodes every workbook once and
writes Parquet tables that all jobs read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postacq.operators.panel import METRICS
from postacq.session import stored
from postacq.sources.csv import read_csv_lookup
from postacq.sources.panel_sheet import block_headers, read_wide_panel
from postacq.sources.ranges import read_range_table
from postacq.sources.tables import DEAL_TERMS, NAME_MAP
from postacq.sources.workbooks import read_sheet_catalog, read_workbook_cells, read_workbook_rows

# Labels of the register's columns; its header is row 4, from column C on.
REGISTER_SHEET = "Master dataset"
REGISTER_HEADER_ROW = 4
REGISTER_FIRST_COL = 3
REGISTER_COLUMNS = {
    "Deal date": "deal_date",
    "Acquisition #": "deal_id",
    "Practices in deal": "practices",
    "Total consideration": "total_consideration",
    "Multiple paid": "multiple_paid",
    "# chairs / surgeries": "chairs",
    "Revenue split at acq.": "revenue_split",
    "5Y multiple": "multiple_5y",
    "Sites in deal": "sites",
    "Earn out period": "earn_out_period",
    "Deferred payment": "deferred_payment",
}

MAP_SHEET = "Practice map"
MAP_COLUMNS = {"Practice": "name", "Acquisition #": "deal_id"}

PANEL_SHEET = "Panel"


@dataclass(frozen=True)
class Delivery:
    """Folders of the three kinds of workbook, and the sheet map's CSV."""

    registers: str
    panels: str
    scorecards: str
    sheet_map: str


def load_delivery(spark: SparkSession, delivery: Delivery, folder: str) -> None:
    """Write the six input tables to ``folder``, replacing tables there.

    A register's ``src_row`` counts the rows under its header, the first being
    the units row.  Repeated rows stay.  Raises ``ValueError`` when a kind has
    no workbook or one lacks its sheet or a metric block; Spark's error tells
    the workbook when a header column is absent or a cell is of the wrong kind.
    """
    def write(table: DataFrame, name: str) -> None:
        table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    registers = stored(read_workbook_cells(spark, delivery.registers), "decoded-workbooks")
    sheets = _catalog(spark, delivery.registers)
    _need(sheets, delivery.registers, F.col("sheet") == REGISTER_SHEET, f"sheet {REGISTER_SHEET!r}")
    terms = read_range_table(registers, None, REGISTER_SHEET, REGISTER_HEADER_ROW, None, REGISTER_FIRST_COL, None,
                             REGISTER_COLUMNS, DEAL_TERMS, skip_rows=1, keep_position=True)
    write(terms.withColumnsRenamed({"workbook": "source_file", "row": "src_row"}).select(DEAL_TERMS.names), "deal_terms")
    # One register is enough to hold the map.
    _need(sheets, delivery.registers, F.col("sheet") == MAP_SHEET, f"sheet {MAP_SHEET!r}", everywhere=False)
    write(read_range_table(registers, None, MAP_SHEET, 1, None, 1, None, MAP_COLUMNS, NAME_MAP), "practice_map")

    _need(_catalog(spark, delivery.panels), delivery.panels, F.col("sheet") == PANEL_SHEET, f"sheet {PANEL_SHEET!r}")
    panels = stored(read_workbook_rows(spark, delivery.panels).filter(F.col("sheet") == PANEL_SHEET), "decoded-workbooks")
    headers = stored(block_headers(panels), "panel-headers")
    blocks = headers.groupBy("workbook").agg(F.count_distinct("block").alias("n"))
    short = blocks.filter(F.col("n") < len(METRICS)).limit(5).collect()
    without = panels.select("workbook").distinct().join(blocks, "workbook", "left_anti").limit(5).collect()
    if short or without:
        raise ValueError(f"not all of {', '.join(METRICS)} have a header in {', '.join(r['workbook'] for r in short + without)}")
    write(read_wide_panel(panels, headers=headers), "panel_lines")

    sheets = _catalog(spark, delivery.scorecards)
    _need(sheets, delivery.scorecards, F.lit(True), "sheets")
    write(sheets, "workbook_sheets")
    write(read_workbook_cells(spark, delivery.scorecards), "sheet_cells")
    write(read_csv_lookup(spark, delivery.sheet_map), "scorecard_map")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The sheets of all workbooks, stored: listing them reads every file."""
    return stored(read_sheet_catalog(spark, folder), "sheet-catalog")


def _need(sheets: DataFrame, folder: str, wanted, what: str, everywhere: bool = True) -> None:
    """Raise unless every workbook of ``folder`` (or one) has a sheet like that
    among its ``sheets``."""
    books = sheets.groupBy("workbook").agg(F.bool_or(wanted).alias("there"))
    missing = books.filter(~F.col("there")).limit(5).collect() if everywhere else []
    if missing:
        raise ValueError(f"no {what} in {', '.join(r['workbook'] for r in missing)}")
    if not books.filter("there").limit(1).count():
        raise ValueError(f"no workbook in {folder} has {what}")
