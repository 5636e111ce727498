"""Workbook files, legacy CSV files and period labels."""

from __future__ import annotations

import re
import zipfile

import pytest

from macropanel import jobs
from macropanel.functions.periods import with_text_period
from macropanel.sources.legacy import quarter_last, read_legacy_csv
from macropanel.sources.workbooks import cell_position, decode_workbooks, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_xlsx(path):
    """A made-up two-sheet workbook using shared strings, numbers and inline text."""
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                    '<sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                    '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Type="x" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>2008T3</t></si>'
                    '<si><r><t>Real </t></r><r><t>GDP</t></r></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                    '<row r="1"><c r="B1" t="s"><v>0</v></c></row>'
                    '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="AB3"><v>3270.5</v></c>'
                    '<c r="C3" t="str"><f>A1</f><v>x</v></c></row>'
                    '<row><c s="1"><v>40178</v></c><c t="b"><v>1</v></c><c s="1"/></row></sheetData></worksheet>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                    '<row r="2"><c r="A2" t="inlineStr"><is><t xml:space="preserve"> n.d. </t></is></c></row>'
                    "</sheetData></worksheet>")


def test_cell_position():
    assert cell_position("A1") == (0, 0)
    assert cell_position("AB12") == (11, 27)


def test_read_workbooks(spark, scratch):
    folder = scratch / "books" / "workbooks" / "E1" / "2024-01-01"
    folder.mkdir(parents=True)
    write_xlsx(folder / "national_accounts.xlsx")
    (folder / "notes.txt").write_text("not a workbook")
    got = sorted(tuple(r) for r in read_workbooks(spark, str(scratch / "books" / "workbooks")).collect())
    p = "workbooks/E1/2024-01-01/national_accounts.xlsx"
    assert got == sorted([
        (p, "Data", 0, 1, "2008T3", None), (p, "Data", 2, 0, "Real GDP", None), (p, "Data", 2, 27, "3270.5", None),
        (p, "Data", 2, 2, "x", None), (p, "Data", 3, 0, "2009-12-31", None), (p, "Data", 3, 1, "TRUE", None),
        (p, "Notes", 1, 0, " n.d. ", None),
    ])


def test_unreadable_workbooks_are_reported(spark, scratch):
    write_xlsx(scratch / "whole.xlsx")
    whole = (scratch / "whole.xlsx").read_bytes()
    # Made-up faults: a transfer cut off, an error page and no bytes at all.
    files = spark.createDataFrame([("cut", whole[:300]), ("page", b"<html>404</html>"), ("none", None), ("whole", whole)], "path string, content binary")
    rows = decode_workbooks(files).collect()
    assert sorted(r.path for r in rows if r.error) == ["cut", "none", "page"]
    assert sum(r.path == "whole" for r in rows) == 7


def test_delivered_files(spark, small_tables):
    cells = jobs.ingest_workbook_files(spark, str(small_tables)).collect()
    assert any(r.path.endswith(".XLSX") for r in cells)
    assert any(r.col == 0 and re.fullmatch(r"\d{4}-(03|06|09|12)-3[01]", r.text or "") for r in cells)
    reserves = {(r.entity_code, r.date): r for r in jobs.read_legacy_reserves(spark, str(small_tables)).collect()}
    assert {r.source for r in reserves.values()} == {"legacy", "workbook"}
    assert all((r.source == "legacy") == (r.date <= "2008-Q4") for r in reserves.values())


def test_legacy_csv(spark, scratch):
    folder = scratch / "legacy" / "E1"
    folder.mkdir(parents=True)
    # Made-up legacy file: Latin-1 title line, then date,value rows.
    text = "Réserves (millions)\r\n2008-01-31,10\r\n2008-03-31,12,5\r\n2008-06-30,1,2,3\r\n15/02/2008,13\r\nbad,1\r\n2008-05-31,n.d.\r\n"
    (folder / "old.csv").write_bytes(text.encode("latin-1"))
    rows = read_legacy_csv(spark, str(scratch / "legacy"))
    assert rows.count() == 3
    q = {(r.entity_code, r.period): r.value for r in quarter_last(rows).collect()}
    assert q == {("E1", 2008 * 4): 12.5}
    assert read_legacy_csv(spark, str(scratch / "no_such_folder")).count() == 0


@pytest.mark.parametrize(
    "text,period",
    [("2008T3", 8034), (" t3_2008 ", 8034), ("2008_T3", 8034), ("2008q3", 8034), ("2008-Q3", 8034),
     ("2016-06-30", 8065), ("31/12/2009", 8039), ("2008T5", None), ("TOTAL", None), ("2008-T3", None),
     ("2010-13-01", None), (None, None)],
)
def test_period_labels(spark, text, period):
    df = with_text_period(spark.createDataFrame([(text,)], "t string"), "t")
    assert df.first()["period"] == period
