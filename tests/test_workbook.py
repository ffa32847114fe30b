"""The workbook decoder on a small hand-written .xlsx and the header mapping."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from partstock.sources import workbook as W
from partstock.sources.sheets import INSTALLER_SHEET, SheetSpec

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(path: str) -> None:
    """A two-sheet workbook: shared, inline, rich and phonetic strings, numbers, dates, booleans."""
    sst = (
        f'<sst {NS}><si><t>ASP施工店 </t></si><si><t>Customer code</t></si>'
        '<si><r><t>東</t></r><r><t>電設</t></r><rPh sb="0" eb="1"><t>ヒガシ</t></rPh></si></sst>'
    )
    styles = (
        f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy/m/d"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    )
    sheet2 = (
        f'<worksheet {NS}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Extra</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12.0</v></c><c r="C2" t="b"><v>1</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t> 西 </t></is></c><c r="B4" s="1"><v>45658</v></c></row>'
        '<row r="5"><c r="B5" t="str"><f>A1</f><v>0007</v></c></row>'
        '</sheetData></worksheet>'
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {RNS}><sheets><sheet name="Other" sheetId="1" r:id="rId1"/>'
            '<sheet name="CustomerCode" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)


def test_decode_rows():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "a.xlsx")
    make_xlsx(path)
    with open(path, "rb") as fh:
        rows = list(W.decode_rows(fh.read(), "CustomerCode"))
    assert rows == [
        (1, [(1, "ASP施工店 "), (2, "Customer code"), (3, "Extra")]),
        (2, [(1, "東電設"), (2, "12"), (3, "TRUE")]),
        (4, [(1, " 西 "), (2, "2025-01-01 00:00:00")]),
        (5, [(2, "0007")]),
    ]


def test_read_and_map_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "master"))
    make_xlsx(os.path.join(folder, "master", "installers.xlsx"))
    stamp = dt.datetime(2025, 5, 1, 12, 0, tzinfo=dt.timezone.utc).timestamp()
    os.utime(os.path.join(folder, "master", "installers.xlsx"), (stamp, stamp))
    rows = W.read_workbooks(spark, folder, sheet="CustomerCode")
    mapped = W.map_cells(rows, INSTALLER_SHEET)
    got = sorted((r._src_file, r._src_row, r.installer, r.customer_code) for r in mapped.collect())
    assert got == [
        ("master/installers.xlsx", 2, "東電設", "12"),
        ("master/installers.xlsx", 4, " 西 ", "2025-01-01 00:00:00"),
        ("master/installers.xlsx", 5, None, "0007"),
    ]
    assert mapped.select(F.min("_src_time")).first()[0] is not None


def test_map_headers_trims_drops_and_adds(spark):
    spec = SheetSpec("t", ("a", "b", "c"), {"Head A": "a", "Head B": "b", "Head C": "c"})
    df = spark.createDataFrame([("f", 1, "1", "2", "x")], "_src_file string, _src_row long, ` Head A ` string, `Head B\t` string, Other string")
    out = W.map_headers(df, spec)
    assert out.columns == ["_src_file", "_src_row", "a", "b", "c"]
    assert tuple(out.first()) == ("f", 1, "1", "2", None)


def test_rows_and_cells_without_references_and_dates_from_1904():
    sheet = (
        f'<worksheet {NS}><sheetData><row><c t="str"><v>a</v></c><c/><c t="str"><v>b</v></c></row>'
        '<row r="5"><c r="C5" s="1"><v>0</v></c><c><v>7</v></c></row><row><c s="1"><v>366.5</v></c></row></sheetData></worksheet>'
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><workbookPr date1904="1"/><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/s.xml", sheet)
    assert list(W.decode_rows(content.getvalue())) == [
        (1, [(1, "a"), (3, "b")]),
        (5, [(3, "1904-01-01 00:00:00"), (4, "7")]),
        (6, [(1, "1905-01-01 12:00:00")]),
    ]
