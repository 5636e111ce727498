"""Row labels paired between two releases of workbooks made up for the tests."""

from __future__ import annotations

from macropanel import jobs
from macropanel.plans.workbooks import moved_rows
from macropanel.settings import ROW_LAYOUTS

FILE = ROW_LAYOUTS[0].file


def test_every_kind_of_change(spark):
    old = {2: "Exports", 3: "Imports", 4: "Total", 5: "Total", 6: "Of which  oil", 7: "Old name", 8: "Gone", 9: " ", 10: "Twice", 11: "Twice"}
    new = {2: "Exports ", 4: "IMPORTS", 5: "Total", 6: "total", 7: "New name", 8: "of  which oil", 9: "Note", 10: "Twice", 12: "Late"}
    cells = [(f"workbooks/AA/{release}/{FILE}", "S", row, 0, text) for release, rows in (("2024-01-01", old), ("2024-06-01", new)) for row, text in rows.items()]
    cells += [(f"workbooks/AA/{r}/{FILE}", "S", 3, 1, "12") for r in ("2024-01-01", "2024-06-01")]
    cells += [(f"workbooks/AA/2023-01-01/{FILE}", "S", 2, 0, "Older"), (f"workbooks/AA/2024-06-01/{FILE}", "New sheet", 2, 0, "x"),
              (f"workbooks/AA/2024-06-01/other.xlsx", "S", 2, 0, "x"), (f"workbooks/BB/2024-06-01/{FILE}", "S", 2, 0, "one release")]
    got = moved_rows(spark.createDataFrame(cells, "path string, sheet string, row int, col int, text string"), ROW_LAYOUTS).collect()
    assert {(r.entity_code, r.file, r.sheet, r.old_release, r.new_release) for r in got} == {("AA", FILE, "S", "2024-01-01", "2024-06-01")}
    rows = sorted((r.status, r.old_row or 0, r.new_row or 0, r.old_label, r.new_label) for r in got)
    assert rows == sorted([
        ("same", 2, 2, "Exports", "Exports "), ("moved", 3, 4, "Imports", "IMPORTS"), ("moved", 4, 5, "Total", "Total"), ("moved", 5, 6, "Total", "total"),
        ("moved", 6, 8, "Of which  oil", "of  which oil"), ("renamed", 7, 7, "Old name", "New name"), ("dropped", 8, 0, "Gone", None),
        ("doubtful", 10, 0, "Twice", None), ("doubtful", 11, 0, "Twice", None), ("doubtful", 0, 10, None, "Twice"), ("added", 0, 9, None, "Note"), ("added", 0, 12, None, "Late")])


def test_every_labelled_row_appears_once(spark, tables):
    got = jobs.moved_workbook_rows(spark, str(tables)).collect()
    assert got
    for side in ("old", "new"):
        rows = [(r.entity_code, r.file, r.sheet, r[f"{side}_row"]) for r in got if r[f"{side}_row"] is not None]
        assert len(rows) == len(set(rows))
