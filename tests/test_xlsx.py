"""The .xlsx decoder on a workbook assembled here by hand (titles, figures
and notes are made up for the test), and the Spark readers over a folder of
such files."""

import datetime as dt
import io
import tracemalloc
import zipfile

import pytest

from postacq.sources.workbooks import read_sheet_catalog, read_workbook_cells
from postacq.sources.xlsx import Workbook, serial_to_date

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book(date1904=False, first_sheet=None) -> bytes:
    sheets = [("Cover", None), ("Hidden calc", "hidden"), ("Old", "veryHidden"), ("Alder 001", None),
              ("Empty", None)]
    sheet1 = ('<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
              '<c r="B1" t="inlineStr"><is><t xml:space="preserve">  notes _x000D_ here </t></is></c>'
              "</row></sheetData>")
    sheet4 = ('<sheetData><row r="4"><c r="C4" s="1"><v>42035</v></c></row>'
              '<row r="5"><c r="F5"><v>1000.5</v></c></row>'
              '<row r="9"><c r="C9"><v>500</v></c><c r="D9" t="e"><v>#REF!</v></c>'
              '<c r="E9" t="s"><v>1</v></c><c r="F9"><f>D9/C9</f><v>0.2</v></c>'
              '<c r="G9" s="2"><v>43890</v></c><c r="H9" t="str"><f>A1</f><v>Cover</v></c></row>'
              '<row r="10"><c r="C10"/><c r="D10" s="1"/></row></sheetData>')
    body = {1: first_sheet or sheet1, 2: "<sheetData/>", 3: "<sheetData/>", 4: sheet4, 5: "<sheetData/>"}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{n}" sheetId="{i}"' + (f' state="{s}"' if s else "") + f' r:id="rId{i}"/>'
            for i, (n, s) in enumerate(sheets, 1))
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}>{pr}<sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" '
                       f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, 6))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                   "</cellXfs></styleSheet>")
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {NS}><si><t>Cover</t></si><si><r><t>n/</t></r><r><t>a</t></r></si></sst>')
        for i, xml in body.items():
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {NS}>{xml}</worksheet>")
    return buf.getvalue()


def test_catalog_keeps_order_and_visibility():
    assert Workbook(_book()).catalog() == [
        ("Cover", 0, "visible"), ("Hidden calc", 1, "hidden"), ("Old", 2, "veryHidden"),
        ("Alder 001", 3, "visible"), ("Empty", 4, "visible")]


def test_cells_decode_every_kind():
    cells = {(s, r, c): (t, n, d) for s, r, c, t, n, d in Workbook(_book()).cells()}
    assert cells[("Cover", 1, 1)] == ("Cover", None, None)
    assert cells[("Cover", 1, 2)] == ("  notes \r here ", None, None)
    assert cells[("Alder 001", 4, 3)] == (None, None, dt.date(2015, 1, 31))
    assert cells[("Alder 001", 5, 6)] == (None, 1000.5, None)
    assert cells[("Alder 001", 9, 4)] == ("#REF!", None, None)
    assert cells[("Alder 001", 9, 5)] == ("n/a", None, None)
    assert cells[("Alder 001", 9, 6)] == (None, 0.2, None)
    assert cells[("Alder 001", 9, 7)] == (None, None, dt.date(2020, 2, 29))
    assert cells[("Alder 001", 9, 8)] == ("Cover", None, None)
    assert ("Alder 001", 10, 3) not in cells and ("Alder 001", 10, 4) not in cells


def test_rows_and_cells_without_references_follow_the_last():
    sheet = ('<sheetData><row><c><v>1</v></c><c><v>2</v></c></row><row r="5"><c r="C5"><v>3</v></c><c><v>4</v></c></row>'
             "<row><c><v>5</v></c></row></sheetData>")
    cells = [c[1:3] + (c[4],) for c in Workbook(_book(first_sheet=sheet)).cells() if c[0] == "Cover"]
    assert cells == [(1, 1, 1.0), (1, 2, 2.0), (5, 3, 3.0), (5, 4, 4.0), (6, 1, 5.0)]


def test_memory_does_not_grow_with_the_sheet():
    def peak(rows):
        cells = "".join(f'<c r="{c}{{0}}"><v>{{0}}</v></c>' for c in "ABCDEFGHIJ")
        sheet = "".join(f'<row r="{r}">{cells.format(r)}</row>' for r in range(1, rows + 1))
        book = Workbook(_book(first_sheet=f"<sheetData>{sheet}</sheetData>"))
        tracemalloc.start()
        try:
            assert sum(1 for c in book.cells() if c[0] == "Cover") == 10 * rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(20_000) < 1.2 * peak(2_500) + 100_000


def test_date_systems():
    assert serial_to_date(1, False) == dt.date(1900, 1, 1)
    assert serial_to_date(61, False) == dt.date(1900, 3, 1)
    assert serial_to_date(0, True) == dt.date(1904, 1, 1)
    cells = {(s, r, c): d for s, r, c, _, _, d in Workbook(_book(date1904=True)).cells()}
    assert cells[("Alder 001", 4, 3)] == dt.date(2019, 2, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    out = tmp_path_factory.mktemp("books")
    for name in ("a.xlsx", "b.xlsx", "c.xlsx"):
        (out / name).write_bytes(_book())
    (out / "readme.txt").write_text("not a workbook")
    return str(out)


def test_spark_readers_decode_folder(spark, folder):
    cells = read_workbook_cells(spark, folder)
    assert cells.count() == 3 * len(list(Workbook(_book()).cells()))
    assert {r["workbook"] for r in cells.select("workbook").distinct().collect()} == {
        "a.xlsx", "b.xlsx", "c.xlsx"}
    catalog = read_sheet_catalog(spark, folder).filter("workbook = 'b.xlsx'").orderBy("sheet_index")
    assert [r["state"] for r in catalog.collect()] == [
        "visible", "hidden", "veryHidden", "visible", "visible"]
