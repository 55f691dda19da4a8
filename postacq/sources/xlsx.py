"""Minimal reading of Office Open XML spreadsheets (.xlsx) inside a task.

Only what the cell table needs: the sheet list with visibility, shared and
inline strings, numbers, cached formula values, error cells and date
styles in both date systems.  Sheets are parsed incrementally, so memory
stays bounded by the shared strings and one batch of cells.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from operator import itemgetter

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
ROW, CELL, VALUE = f"{NS}row", f"{NS}c", f"{NS}v"

# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def unescape_text(s: str) -> str:
    """Undo the ``_xHHHH_`` escapes spreadsheets use for unrepresentable characters."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), s)


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyDMY]", code))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(f"{NS}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{NS}numFmt"):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    styles = set()
    xfs = root.find(f"{NS}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{NS}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                styles.add(i)
    return styles


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out, table = [], None
    with zf.open("xl/sharedStrings.xml") as fh:
        for event, el in ET.iterparse(fh, ("start", "end")):
            if table is None:
                table = el
            elif event == "end" and el.tag == f"{NS}si":
                out.append(unescape_text("".join(t.text or "" for t in el.iter(f"{NS}t"))))
                table.clear()
    return out


def serial_to_date(serial: float, date1904: bool) -> dt.date:
    days = int(serial // 1)
    if date1904:
        return dt.date(1904, 1, 1) + dt.timedelta(days=days)
    # The 1900 system counts a 29 February 1900 that never existed.
    base = dt.date(1899, 12, 31) if days < 60 else dt.date(1899, 12, 30)
    return base + dt.timedelta(days=days)


def _rows(fh):
    """Number and cells of every row of a sheet; a cell is its column and element.

    Each row is dropped from the tree once read, so memory does not grow with
    the sheet.  A row or cell without a reference follows the one before it.
    """
    data, row, columns = None, 0, {}
    for event, el in ET.iterparse(fh, ("start", "end")):
        tag = el.tag
        if tag == CELL or tag == VALUE:
            continue
        if tag == ROW:
            if event == "start":
                row = int(el.get("r", row + 1))
                continue
            cells, col, named = [], 0, None
            for cell in el.iterfind(CELL):
                ref = cell.get("r")
                if ref:
                    named = ref
                    letters = ref.rstrip("0123456789")
                    col = columns.get(letters) or columns.setdefault(letters, column_number(letters))
                else:
                    col += 1
                cells.append((col, cell))
            if named:
                row = int(named[len(letters):])
            yield row, cells
            if data is not None:
                data.clear()
        elif event == "start" and tag == f"{NS}sheetData":
            data = el


class Workbook:
    """An opened .xlsx file."""

    def __init__(self, content: bytes):
        self.zf = zipfile.ZipFile(io.BytesIO(content))
        root = ET.fromstring(self.zf.read("xl/workbook.xml"))
        pr = root.find(f"{NS}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = ET.fromstring(self.zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
        self.sheets = []
        for s in root.iter(f"{NS}sheet"):
            target = targets[s.get(f"{REL_NS}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            self.sheets.append((s.get("name"), s.get("state", "visible"), path))

    def catalog(self):
        """``(sheet, sheet_index, state)`` in workbook order."""
        return [(name, i, state) for i, (name, state, _) in enumerate(self.sheets)]

    def rows(self):
        """Yield ``(sheet, row, cells)`` for rows with any value; ``cells`` lists
        ``(col, text, number, date)`` of the non-empty ones by column."""
        strings = _shared_strings(self.zf)
        date_styles = _date_styles(self.zf)
        for name, _, path in self.sheets:
            with self.zf.open(path) as fh:
                for row, elements in _rows(fh):
                    cells = [cell for col, el in elements
                             if (cell := self._cell(col, el, strings, date_styles)) is not None]
                    if cells:
                        cells.sort(key=itemgetter(0))
                        yield name, row, cells

    def cells(self):
        """Yield ``(sheet, row, col, text, number, date)`` for non-empty cells."""
        for name, row, cells in self.rows():
            for cell in cells:
                yield (name, row) + cell

    def _cell(self, col, el, strings, date_styles):
        kind = el.get("t", "n")
        if kind == "inlineStr":
            node = el.find(f"{NS}is")
            if node is None:
                return None
            return col, unescape_text("".join(t.text or "" for t in node.iter(f"{NS}t"))), None, None
        text = el.findtext(VALUE)
        if not text:
            return None
        if kind == "n":
            style = el.get("s")
            if style is not None and int(style) in date_styles:
                return col, None, None, serial_to_date(float(text), self.date1904)
            return col, None, float(text), None
        if kind == "s":
            return col, strings[int(text)], None, None
        if kind in ("str", "e"):
            return col, unescape_text(text), None, None
        return col, None, float(text), None
