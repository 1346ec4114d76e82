"""Workbook files: writer and reader round trips and hand-written archives."""

import datetime as dt
import glob
import io
import os
import zipfile

from pyspark.sql import functions as F

from referlens.plans import referral_jobs as jobs
from referlens.sources import workbook_cells, xlsx_format
from referlens.sources.workbook_files import read_workbook_cells, read_workbook_rows, write_workbooks
from tests.test_shuffles import plan_of

SCHEMA = "id bigint, txt string, at timestamp_ntz, zoned timestamp, n double, ok boolean"

# Made-up text values that spreadsheets tend to mangle.
ODD_TEXT = ["=1+1", "<&>", "007", "  padded  ", "multi\nline", "carriage\r\nreturn", "bell\x07",
            "_x0041_ literal", "Ñandú Ángela", "'quoted\"", "x" * 5000]


def _rows():
    base = dt.datetime(2023, 3, 1, 10, 30, 0, 123456)
    out = []
    for i, text in enumerate(ODD_TEXT):
        out.append((i, text, base + dt.timedelta(days=i, microseconds=i), base, float(i) / 4, i % 2 == 0))
    out.append((99, None, None, None, None, None))
    return out


def test_round_trip_keeps_values(spark, out_dir):
    df = spark.createDataFrame(_rows(), SCHEMA)
    write_workbooks(df.repartition(3), out_dir, headers={"txt": "Texto (from X)"})
    back = read_workbook_rows(read_workbook_cells(spark, out_dir), df.schema, {"txt": "Texto (from X)"})
    assert sorted(back.drop("_source_file", "_source_row").collect()) == sorted(df.collect())


def test_rollover_and_headers(spark, out_dir):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(10)], "id bigint, txt string").coalesce(1)
    write_workbooks(df, out_dir, max_rows=4)
    files = sorted(glob.glob(os.path.join(out_dir, "*.xlsx")))
    assert len(files) == 3
    assert not glob.glob(os.path.join(out_dir, "_staging*"))
    cells = read_workbook_cells(spark, out_dir)
    counts = workbook_cells.workbook_row_counts(workbook_cells.decode_cells(cells))
    assert sorted(r["data_rows"] for r in counts.collect()) == [2, 4, 4]
    heads = cells.filter("row_num = 1").groupBy("workbook").agg(F.collect_set("value").alias("h"))
    assert all(set(r["h"]) == {"id", "txt"} for r in heads.collect())


def test_text_is_never_a_formula(spark, out_dir):
    df = spark.createDataFrame([("=1+1",), ("007",)], "txt string")
    write_workbooks(df, out_dir)
    cells = read_workbook_cells(spark, out_dir).filter("row_num > 1").collect()
    assert {(c["cell_type"], c["value"], c["formula"]) for c in cells} == {
        ("inlineStr", "=1+1", None), ("inlineStr", "007", None)}


def test_empty_result_gives_header_only_workbook(spark, out_dir):
    df = spark.createDataFrame([], "id bigint, txt string")
    write_workbooks(df, out_dir)
    files = glob.glob(os.path.join(out_dir, "*.xlsx"))
    assert len(files) == 1
    cells = read_workbook_cells(spark, out_dir).collect()
    assert sorted(c["value"] for c in cells) == ["id", "txt"]


def test_groups_get_own_folders(spark, out_dir):
    rows = [(1, 7, "a", False), (2, 7, "b", False), (3, 8, None, True), (4, 9, "c", False)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, txt string, m boolean")
    write_workbooks(df, out_dir, group_col="g", marker_col="m")
    assert sorted(os.listdir(out_dir)) == ["g=7", "g=8", "g=9"]
    cells = read_workbook_cells(spark, out_dir)
    counts = {}
    for r in workbook_cells.workbook_row_counts(workbook_cells.decode_cells(cells)).collect():
        folder = os.path.basename(os.path.dirname(r["workbook"]))
        counts[folder] = counts.get(folder, 0) + r["data_rows"]
    assert counts == {"g=7": 2, "g=8": 0, "g=9": 1}


def _handmade_workbook(date1904: bool) -> bytes:
    """A workbook as another spreadsheet program writes it: shared and rich
    strings, a first instructions sheet order swapped, date styles, errors,
    a formula with its cached value and a skipped cell."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    serial = "43524" if date1904 else "44986"
    files = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": (
            f'<workbook {ns} {rel}><workbookPr date1904="{1 if date1904 else 0}"/><sheets>'
            '<sheet name="Datos" sheetId="2" r:id="rId2"/><sheet name="Notas" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>"),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="ws" Target="/xl/worksheets/sheet2.xml"/></Relationships>'),
        "xl/sharedStrings.xml": (
            f'<sst {ns}><si><t>Created_referido</t></si><si><r><t>Ni</t></r><r><t>ño</t></r>'
            "<rPh><t>x</t></rPh></si><si><t>N/A</t></si></sst>"),
        "xl/styles.xml": (
            f'<styleSheet {ns}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy\\ hh:mm"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="2"/></cellXfs>'
            "</styleSheet>"),
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>1</v></c></row>'
                                    "</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f'<worksheet {ns}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>otra</t></is></c></row>'
            f'<row r="2"><c r="A2" s="1"><v>{serial}</v></c><c r="B2" t="e"><v>#N/A</v></c>'
            '<c r="C2" t="str"><f>CONCAT("a","b")</f><v>ab</v></c></row>'
            '<row r="4"><c r="A4" s="2"><v>44986.5</v></c><c r="B4" t="s"><v>2</v></c>'
            '<c r="C4" t="b"><v>1</v></c><c r="D4" s="3"><v>1.25</v></c></row>'
            "</sheetData></worksheet>"),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_reads_handmade_workbooks(spark, out_dir):
    for flag in (False, True):
        with open(os.path.join(out_dir, f"book{int(flag)}.xlsx"), "wb") as f:
            f.write(_handmade_workbook(flag))
    cells = read_workbook_cells(spark, out_dir)
    decoded = workbook_cells.decode_cells(cells)
    got = {(os.path.basename(r["workbook"]), r["row_num"], r["col_num"]): r["text"] for r in decoded.collect()}
    for book in ("book0.xlsx", "book1.xlsx"):
        assert got[(book, 1, 1)] == "Created_referido"
        assert got[(book, 1, 3)] == "otra"
        assert got[(book, 2, 1)] == "2023-03-01"
        assert got[(book, 2, 2)] is None
        assert got[(book, 2, 3)] == "ab"
        assert got[(book, 4, 2)] is None
        assert got[(book, 4, 3)] == "TRUE"
        assert got[(book, 4, 4)] == "1.25"
    assert got[("book0.xlsx", 4, 1)] == "2023-03-01 12:00:00"
    assert ("book0.xlsx", 3, 1) not in got
    formulas = {r["formula"] for r in cells.collect() if r["formula"]}
    assert formulas == {'CONCAT("a","b")'}
    headers = workbook_cells.workbook_headers(decoded).filter("workbook like '%book0.xlsx'").orderBy("col_num")
    assert [r["header"] for r in headers.collect()] == ["Created_referido", "Unnamed: 1", "otra", "Unnamed: 3"]


def test_read_workbooks_aligns_by_header(spark, out_dir):
    from referlens.sources.workbook_files import read_workbooks

    a = spark.createDataFrame([(1, "x", "p")], "id bigint, name string, extra string")
    b = spark.createDataFrame([("y", 2)], "name string, id bigint")
    write_workbooks(a, f"{out_dir}/a")
    write_workbooks(b, f"{out_dir}/b")
    table = read_workbooks(spark, out_dir, rename={"name": "nombre"}, with_source=True)
    assert set(table.columns) == {"id", "nombre", "extra", "_source_file", "_source_row"}
    got = sorted((r["id"], r["nombre"], r["extra"]) for r in table.collect())
    assert got == [("1", "x", "p"), ("2", "y", None)]
    typed = read_workbooks(spark, out_dir, schema=spark.createDataFrame([], "id bigint, name string").schema)
    assert sorted(tuple(r) for r in typed.collect()) == [(1, "x"), (2, "y")]


def test_workbook_files_stream(spark, out_dir):
    from referlens.sources.workbook_files import workbook_cell_stream
    from referlens.streaming import landing

    header = ["Created_referido", "instalaciones_tiempo_kustomer", "phone_referido", "codigo_referidos",
              "suscripcion_status", "instal_valid (from suscripciones)", "state_stepper (from Site)",
              "nombre_del_cliente_referidor"]
    cols = ", ".join(f"`{h}` string" for h in header)
    # Made-up uploads: one good workbook, one with a malformed date.
    good = spark.createDataFrame([("2023-03-01", None, "3001", "A", "active", "yes", "done", "Ana")], cols)
    bad = spark.createDataFrame([("01/03/2023", None, "3002", "B", "active", "yes", "done", "Beto")], cols)
    write_workbooks(good, f"{out_dir}/in/good")
    landing.start_workbook_landing(
        spark, f"{out_dir}/in", f"{out_dir}/rows", f"{out_dir}/rejected", f"{out_dir}/ck",
        read_cells=workbook_cell_stream)
    write_workbooks(bad, f"{out_dir}/in/bad")
    landing.start_workbook_landing(
        spark, f"{out_dir}/in", f"{out_dir}/rows", f"{out_dir}/rejected", f"{out_dir}/ck",
        read_cells=workbook_cell_stream)
    rows = landing.read_workbook_rows(spark, f"{out_dir}/rows").collect()
    assert [(r["referrer_name"], r["created_at"]) for r in rows] == [("Ana", dt.datetime(2023, 3, 1))]
    rejected = spark.read.parquet(f"{out_dir}/rejected").collect()
    assert [r["reason"] for r in rejected] == ["malformed_date"]


def test_exported_rows_are_read_back_without_a_shuffle(spark, out_dir):
    df = spark.createDataFrame(_rows(), SCHEMA)
    write_workbooks(df.repartition(3), out_dir)
    back = jobs.read_exported(spark, out_dir, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    scan = plan_of(back).partition("BroadcastExchange")[0]  # the rest finds the columns of each workbook
    assert "MapInArrow" in scan and "Exchange" not in scan


def test_plain_sheets_read_like_any_xml(out_dir):
    book = io.BytesIO()
    sheet = xlsx_format.SheetWriter(book, "S", ["a", "b", "c"])
    for text in ODD_TEXT:
        sheet.write_row([xlsx_format.text_cell(sheet.ref(0), text), xlsx_format.number_cell(sheet.ref(2), "44986.5", 1)])
    sheet.write_row([])
    sheet.close()
    # The same workbook with a comment before its sheet's rows, as another program may write one.
    other = io.BytesIO()
    with zipfile.ZipFile(book) as old, zipfile.ZipFile(other, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b"<sheetData>", b"<!-- rows --><sheetData>"))
    rows = list(xlsx_format.read_rows(book.getvalue()))
    assert rows == list(xlsx_format.read_rows(other.getvalue()))
    assert [r[4][0][2] for r in rows[1:-1]] == ODD_TEXT and rows[-1][3:] == (len(ODD_TEXT) + 2, [])
