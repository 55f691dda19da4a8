"""Reading a rectangle of cells as a headered table, on cells built here
(the register entries are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from postacq.sources.panel_sheet import read_panel_lines, read_stacked_blocks, read_wide_panel
from postacq.sources.ranges import read_range_table
from postacq.sources.tables import NAME_MAP, SHEET_CELLS, SHEET_ROWS


def test_range_table_with_units_row(spark):
    c = []

    def cell(r, col, text=None, number=None, date=None):
        c.append(("reg.xlsx", "Master", r, col, text, number, date))

    cell(1, 1, text="Title above the table")
    for col, h in enumerate(["Deal date", "Acquisition #", "Practices in deal", "Ignored"], 3):
        cell(4, col, text=h)
    cell(5, 3, text="date")          # units row
    cell(5, 4, number=0.0)
    cell(6, 3, date=dt.date(2015, 1, 31))
    cell(6, 4, number=1.0)
    cell(6, 5, text="Alder")
    cell(7, 4, number=2.0)           # no date, no name
    cell(7, 6, text="x")
    cell(9, 4, number=3.0)           # outside the rectangle
    cells = spark.createDataFrame(c, SHEET_CELLS)
    schema = T.StructType([T.StructField("deal_date", T.DateType()),
                           T.StructField("deal_id", T.LongType()),
                           T.StructField("name", T.StringType())])
    got = read_range_table(cells, "reg.xlsx", "Master", 4, 8, 3, 6,
                           {"Deal date": "deal_date", "Acquisition #": "deal_id",
                            "Practices in deal": "name"}, schema, skip_rows=1)
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: -r[1])
    assert got.columns == ["deal_date", "deal_id", "name"]
    assert rows == [(None, 2, None), (dt.date(2015, 1, 31), 1, "Alder")]


def _cells(spark, rows, sheet="Sheet"):
    """Cells from ``{row: [values from column A on]}``."""
    def cell(value):
        return (value if isinstance(value, str) else None, value if isinstance(value, float) else None,
                value if isinstance(value, dt.date) else None)
    return spark.createDataFrame([("book.xlsx", sheet, r, c, *cell(v)) for r, values in rows.items()
                                  for c, v in enumerate(values, 1) if v is not None], SHEET_CELLS)


@pytest.mark.parametrize("rows, told", [
    ({1: ["Practice", "Deal"], 2: ["Alder", 1.0]}, "has Practice, wanted: Deal no, Practice"),
    ({2: ["Alder", 1.0]}, "none"),
    ({1: ["Practice", "Deal no", "Deal no"], 2: ["Alder", 1.0, 2.0]}, "Deal no, Deal no, Practice"),
    ({1: ["Practice", "Deal no"], 2: ["Alder", "one"]}, "row 2, column 2: deal_id is no number"),
    ({1: ["Practice", "Deal no"], 2: [7.0, 1.0]}, "row 2, column 1: name is no text"),
])
def test_absent_headers_and_cells_of_another_kind_fail(spark, rows, told):
    columns = {"Practice": "name", "Deal no": "deal_id"}
    table = read_range_table(_cells(spark, rows), None, "Sheet", 1, None, 1, None, columns, NAME_MAP)
    with pytest.raises(Exception, match=told):
        table.collect()


JAN, FEB, MAR = (dt.date(2020, m, 1) for m in (1, 2, 3))


def test_panel_lines_keep_dates_status_and_lines_without_figures(spark):
    cells = _cells(spark, {
        1: ["notes above the blocks", None, None, 9.0],
        2: ["REVENUE", None, None, JAN, FEB, "Total"],
        3: ["Alder", MAR, "Closed", 1.0, 2.0, 3.0],
        4: ["Birch", None, "On hold"],
        5: [None, None, None, 4.0],
        7: ["EBITDA", None, None, FEB, MAR],
        8: ["REVENUE", None, None, 5.0, "n/a"],
        9: ["Alder"]})
    lines = sorted(map(tuple, read_panel_lines(cells).collect()), key=str)
    assert lines == sorted([
        ("REVENUE", "Alder", MAR, "Closed", {JAN: 1.0, FEB: 2.0}), ("REVENUE", "Birch", None, "On hold", {}),
        ("REVENUE", None, None, None, {JAN: 4.0}), ("EBITDA", "REVENUE", None, None, {FEB: 5.0}),
        ("EBITDA", "Alder", None, None, {})], key=str)
    assert read_stacked_blocks(cells).count() == 3
    wide = read_wide_panel(cells)
    assert wide.columns[4:] == ["m_2020_01", "m_2020_02", "m_2020_03"]
    assert [tuple(r)[4:] for r in wide.filter("name = 'REVENUE'").collect()] == [(None, 5.0, None)]


def test_a_header_without_one_of_its_months_fails(spark):
    cells = _cells(spark, {1: ["REVENUE", None, None, JAN, None, MAR], 2: ["Alder", None, None, 1.0, 2.0, 3.0]})
    with pytest.raises(Exception, match="a month is absent"):
        read_panel_lines(cells).collect()


def test_panel_lines_of_whole_rows_are_not_shuffled(spark, tmp_path):
    rows = spark.createDataFrame([
        ("p.xlsx", "Panel", 1, [(1, "EBITDA", None, None), (4, None, None, JAN), (5, None, None, FEB)]),
        ("p.xlsx", "Panel", 2, [(1, "Alder", None, None), (5, None, 2.0, None), (6, None, 9.0, None)])], SHEET_ROWS)
    rows.write.parquet(str(tmp_path / "rows"))
    read = read_stacked_blocks(spark.read.parquet(str(tmp_path / "rows")))
    assert [tuple(r) for r in read.collect()] == [("EBITDA", "Alder", FEB, 2.0)]
    assert "Exchange hashpartitioning" not in read._jdf.queryExecution().executedPlan().toString()
