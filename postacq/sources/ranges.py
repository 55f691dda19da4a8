"""A rectangle of a sheet read as a table whose first row is the header.

Works on the cell table, so any decoded workbook sheet (a deal register, a
name map) becomes a DataFrame with a declared schema: header cells name the
columns, each later row of the rectangle is one record, and rows can be
skipped by position (for example a units row under the header).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _typed(field: T.StructField) -> Column:
    """The cell's value as the field's type; a cell of another kind raises."""
    kinds = {T.StringType: "text", T.DateType: "date"}
    kind = kinds.get(type(field.dataType), "number")
    place = F.format_string(f"%s, %s, row %d, column %d: {field.name} is no {kind}",
                            "workbook", "sheet", "row", "col")
    return F.when(F.col(kind).isNull(), F.raise_error(place)).otherwise(F.col(kind)).cast(field.dataType)


def read_range_table(cells: DataFrame, workbook: str | None, sheet: str, first_row: int,
                     last_row: int | None, first_col: int, last_col: int | None,
                     columns: dict[str, str], schema: T.StructType, skip_rows: int = 0,
                     keep_position: bool = False) -> DataFrame:
    """Records of the rectangle ``first_row..last_row`` x ``first_col..last_col``.

    ``columns`` maps header text to a field of ``schema``; other header
    columns are dropped.  The first ``skip_rows`` records under the header
    are discarded.  One output row per sheet row that has any cell in these
    columns; a missing cell gives NULL.  With ``workbook=None`` the same
    rectangle is read from every workbook of the cell table, each with its
    own header; a bound of ``None`` leaves the rectangle open downwards or to
    the right.  ``keep_position`` adds ``workbook`` and ``row`` (the record's
    row under the header, 1 being the first) to the output.

    The query fails when a workbook with records lacks a header column or has
    it twice, and when a cell is of another kind than its column, such as text
    among numbers.
    """
    in_box = (F.col("sheet") == sheet) & (F.col("row") >= first_row) & (F.col("col") >= first_col)
    if workbook is not None:
        in_box = in_box & (F.col("workbook") == workbook)
    if last_row is not None:
        in_box = in_box & (F.col("row") <= last_row)
    if last_col is not None:
        in_box = in_box & (F.col("col") <= last_col)
    box = cells.filter(in_box)
    # One row per workbook, so the join below moves no records when it is broadcast.
    header = (box.filter((F.col("row") == first_row) & F.col("text").isin(*columns))
              .groupBy("workbook").agg(F.collect_list(F.struct("col", "text")).alias("header")))
    found = F.sort_array(F.col("header.text"))
    wanted = F.array(*[F.lit(h) for h in sorted(columns)])
    complete = F.when(F.coalesce(found == wanted, F.lit(False)), F.map_from_entries("header")).otherwise(
        F.raise_error(F.format_string("%s, %s: the header has %s, wanted: %s", "workbook", F.lit(sheet),
                                      F.coalesce(F.array_join(found, ", "), F.lit("none")), F.array_join(wanted, ", "))))
    body = (box.filter(F.col("row") > first_row + skip_rows).join(header, "workbook", "left")
            .withColumn("header", F.try_element_at(complete, "col")).filter(F.col("header").isNotNull()))
    fields = {f.name: f for f in schema.fields}
    # Empty cells (with no value of any kind) give NULL like absent ones.
    filled = F.coalesce("text", F.col("number").cast("string"), F.col("date").cast("string")).isNotNull()
    values = [F.max(F.when((F.col("header") == label) & filled, _typed(fields[name]))).alias(name)
              for label, name in columns.items()]
    out = list(columns.values())
    if keep_position:
        out += ["workbook", (F.col("row") - first_row).cast("int").alias("row")]
    return body.groupBy("workbook", "row").agg(*values).select(*out)
