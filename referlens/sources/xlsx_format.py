"""Encoding and decoding of the spreadsheet (Office Open XML) workbook format.

Small per-file helpers used inside Spark tasks: the writer streams one sheet
of rows into a zip archive, the reader turns one archive back into stored
cells. Neither holds a whole workbook's rows in memory.
"""

from __future__ import annotations

import functools
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

# Cell styles written by the writer: 0 default, 1 date and time, 2 date.
STYLE_DATETIME = 1
STYLE_DATE = 2

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/></Relationships>'
)
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<styleSheet xmlns="{_NS}">'
    '<numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
    '<numFmt numFmtId="165" formatCode="yyyy-mm-dd"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="165" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)

# Characters XML 1.0 cannot carry, and text that looks like an escape already.
_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def column_letters(n: int) -> str:
    """Column name of 1-based column ``n`` (1 -> A, 27 -> AA)."""
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


@functools.cache
def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def escape_text(s: str) -> str:
    s = _ILLEGAL.sub(lambda m: "_x005F_" if m.group(0) == "_" else "_x%04X_" % ord(m.group(0)), s)
    s = s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\r", "&#13;")
    return s


def unescape_text(s: str) -> str:
    """Undo the ``_xHHHH_`` escapes of text stored in a workbook."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), s) if "_x" in s else s


def text_cell(ref: str, s: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape_text(s)}</t></is></c>'


def number_cell(ref: str, text: str, style: int = 0) -> str:
    s = f' s="{style}"' if style else ""
    return f'<c r="{ref}"{s}><v>{text}</v></c>'


def bool_cell(ref: str, b: bool) -> str:
    return f'<c r="{ref}" t="b"><v>{1 if b else 0}</v></c>'


# What stands before the rows of every sheet that SheetWriter writes.
_SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<worksheet xmlns="{_NS}"><sheetData>')


class SheetWriter:
    """Writes one workbook with one sheet, row by row or in blocks of rows, into a binary stream."""

    def __init__(self, stream, sheet_name: str, headers: list[str]):
        self._zip = zipfile.ZipFile(stream, mode="w", compression=zipfile.ZIP_DEFLATED, allowZip64=True,
                                    compresslevel=1)  # twice as fast as the default, files a fifth larger
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._zip.writestr("xl/styles.xml", _STYLES)
        name = escape_text(sheet_name).replace('"', "&quot;")
        self._zip.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<workbook xmlns="{_NS}" xmlns:r="{_REL_NS}"><sheets>'
            f'<sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        self._sheet = io.TextIOWrapper(
            self._zip.open("xl/worksheets/sheet1.xml", mode="w", force_zip64=True), encoding="utf-8")
        self._sheet.write(_SHEET_HEAD)
        self._letters = [column_letters(i + 1) for i in range(len(headers))]
        self.rows = 0
        self._row = 1
        self._write([text_cell(f"{self._letters[i]}1", h) for i, h in enumerate(headers)])

    def _write(self, cells: list[str]) -> None:
        self._sheet.write(f'<row r="{self._row}">{"".join(cells)}</row>')
        self._row += 1

    def ref(self, col: int) -> str:
        return f"{self._letters[col]}{self._row}"

    def write_row(self, cells: list[str]) -> None:
        """Appends one data row of already encoded cells (see :meth:`ref`)."""
        self._write(cells)
        self.rows += 1

    def write_rows(self, xml: str, n: int) -> None:
        """Appends ``n`` encoded data rows, numbered from :attr:`next_row` on."""
        self._sheet.write(xml)
        self._row += n
        self.rows += n

    @property
    def next_row(self) -> int:
        return self._row

    def close(self) -> None:
        self._sheet.write("</sheetData></worksheet>")
        self._sheet.close()
        self._zip.close()


# -- reading ---------------------------------------------------------------

# Built-in number formats that show a date or a time.
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _is_date_format(code: str) -> bool:
    code = _QUOTED.sub("", code).lower()
    return code != "general" and any(ch in code for ch in "dmyhs")


def _q(tag: str) -> str:
    return f"{{{_NS}}}{tag}"


_ROW, _CELL, _VALUE, _FORMULA, _INLINE, _TEXT, _RUN = (_q(tag) for tag in ("row", "c", "v", "f", "is", "t", "r"))


def _all_text(el) -> str:
    """Visible text of a string item: plain and rich runs, phonetic hints left out."""
    parts = []
    for child in el:
        if child.tag == _TEXT:
            parts.append(child.text or "")
        elif child.tag == _RUN:
            parts.extend(t.text or "" for t in child.iter(_TEXT))
    return unescape_text("".join(parts))


# A cell as SheetWriter writes it: column, style, type, then inline text or value.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)\d+"(?: s="(\d+)")?(?: t="(\w+)")?>(?:<is><t[^<>]*>([^<]*)</t></is>|<v>([^<]+)</v>)</c>')
_PLAIN_ROW = re.compile(r'<row r="(\d+)">')
_PIECE = 1 << 18


def _row_elements(stream) -> Iterator:
    """Row elements of any sheet."""
    for _, el in ET.iterparse(stream):
        if el.tag == _ROW:
            yield el
            el.clear()


def _row_texts(stream) -> Iterator[str]:
    """The text of each row of a sheet that SheetWriter wrote, without its end tag."""
    rest = b""
    while piece := stream.read(_PIECE):
        done, end, rest = (rest + piece).rpartition(b"</row>")
        if end:
            yield from done.decode().split("</row>")
    if rest != b"</sheetData></worksheet>":
        raise ValueError("the sheet is cut short")


def _read_element(el, row_before: int, shared: list[str], dated: set[str]) -> tuple[int, list[tuple]]:
    """Row number and ``(col_num, cell_type, value, formula, date_style)`` of each cell holding a value."""
    cells = []
    col_num = 0
    for c in el.iter(_CELL):
        ref = c.get("r")
        col_num = column_number(re.match(r"[A-Z]+", ref).group(0)) if ref else col_num + 1
        kind = c.get("t", "n")
        v = c.find(_VALUE)
        f = c.find(_FORMULA)
        if kind == "inlineStr":
            is_ = c.find(_INLINE)
            value = _all_text(is_) if is_ is not None else None
        elif v is None or v.text is None:
            value = None
        elif kind == "s":
            value = shared[int(v.text)]
        elif kind == "str":
            value = unescape_text(v.text)
        else:
            value = v.text
        if value is not None:
            cells.append((col_num, kind, value, f.text if f is not None else None, c.get("s", "0") in dated))
    return int(el.get("r", row_before + 1)), cells


def _read_text(text: str, row_before: int, shared: list[str], dated: set[str]) -> tuple[int, list[tuple]]:
    """Like :func:`_read_element`, from the text of a row; one that is not plain is parsed as XML."""
    found = _PLAIN_CELL.findall(text)
    head = _PLAIN_ROW.match(text)
    if head is None or len(found) != text.count("<c") or "&" in text or "\r" in text or ' t="s' in text:
        row = ET.fromstring(f'<sheetData xmlns="{_NS}">{text}</row></sheetData>')[0]
        return _read_element(row, row_before, shared, dated)
    if "_x" in text:
        found = [(letters, style, kind, unescape_text(inline), value) for letters, style, kind, inline, value in found]
    return int(head[1]), [(column_number(letters), kind or "n", value or inline, None, (style or "0") in dated)
                          for letters, style, kind, inline, value in found]


def read_rows(data: bytes, first_sheet_only: bool = False) -> Iterator[tuple]:
    """Stored rows of the sheets of one workbook, in order.

    Yields ``(date1904, sheet_index, sheet_name, row_num, cells)``; ``cells``
    lists ``(col_num, cell_type, value, formula, date_style)`` for each cell
    holding a value.
    """
    zf = zipfile.ZipFile(io.BytesIO(data))
    names = set(zf.namelist())
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(_q("workbookPr"))
    date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}

    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        for _, el in ET.iterparse(zf.open("xl/sharedStrings.xml")):
            if el.tag == _q("si"):
                shared.append(_all_text(el))
                el.clear()

    date_styles: list[bool] = []
    if "xl/styles.xml" in names:
        st = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {}
        fmts = st.find(_q("numFmts"))
        if fmts is not None:
            custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in fmts}
        xfs = st.find(_q("cellXfs"))
        for xf in (xfs if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            date_styles.append(fid in _BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])))
    dated = {str(style) for style, is_date in enumerate(date_styles) if is_date}

    sheets = wb.find(_q("sheets"))
    for index, sheet in enumerate(sheets if sheets is not None else []):
        if index and first_sheet_only:
            return
        target = targets.get(sheet.get(f"{{{_REL_NS}}}id"), "")
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        if path not in names:
            continue
        name = sheet.get("name")
        row_num = 0
        stream = zf.open(path)
        plain = stream.read(len(_SHEET_HEAD)) == _SHEET_HEAD.encode()
        rows, read = (_row_texts(stream), _read_text) if plain else (_row_elements(zf.open(path)), _read_element)
        for row in rows:
            row_num, cells = read(row, row_num, shared, dated)
            yield date1904, index, name, row_num, cells


def read_cells(data: bytes) -> Iterator[tuple]:
    """Stored cells of every sheet of one workbook.

    Yields ``(date1904, sheet_index, sheet_name, row_num, col_num, cell_type,
    value, formula, date_style)`` for each cell holding a value.
    """
    for *place, cells in read_rows(data):
        for cell in cells:
            yield (*place, *cell)
