"""Bulk ingestion of spreadsheet workbooks (``.xlsx``) into one cell table.

Workbooks come from a folder or as a table of paths and bytes, and Spark
spreads them over the executors.  Each file is decoded with the standard
library only (an ``.xlsx`` file is a zip archive of XML parts).  Values are
read as stored: strings, numbers and cached formula results; no formula is
evaluated.  Numbers with a date format become ISO dates, truth values TRUE or
FALSE.  Blank cells are left out.

Output rows are ``(path, sheet, row, col, text, error)`` with zero-based
positions.  A file that can't be read gives one row with its ``error``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "path string, sheet string, row int, col int, text string, error string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)(\d+)$")


# Built-in number formats that show dates or times.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}
# Parts of a custom format that are not date fields: quoted or escaped text, colours and conditions.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def cell_position(ref: str) -> tuple[int, int]:
    """Zero-based (row, col) of a reference such as ``AB12``."""
    m = _REF.match(ref)
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    col = 0
    for ch in m.group(1):
        col = col * 26 + (ord(ch) - ord("A") + 1)
    return int(m.group(2)) - 1, col - 1


def _text(node) -> str:
    """Text of a string item: plain, or the runs of a formatted one (without reading aids)."""
    return "".join(t.text or "" for t in (*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)))


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part name) in workbook order."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def _date_styles(zf: zipfile.ZipFile) -> list[bool]:
    """For each cell style, whether it shows numbers as dates."""
    if "xl/styles.xml" not in zf.namelist():
        return []
    styles = ElementTree.fromstring(zf.read("xl/styles.xml"))
    dates = DATE_FORMATS | {
        int(f.get("numFmtId")) for f in styles.findall("m:numFmts/m:numFmt", _NS)
        if re.search("[dmyhs]", _LITERAL.sub("", f.get("formatCode", "")).lower().replace("general", ""))
    }
    return [int(xf.get("numFmtId", 0)) in dates for xf in styles.findall("m:cellXfs/m:xf", _NS)]


def date_text(serial: str, from_1904: bool = False) -> str:
    """ISO text of a stored day number; times of day are kept, and numbers that are no date stay as they are."""
    try:
        days = float(serial)
        # Day 60 of the older calendar is a leap day that never was, so earlier days count one less.
        start = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 if days >= 60 else 31)
        moment = start + timedelta(seconds=round(days * 86400))
    except (ValueError, OverflowError):
        return serial
    if 0 <= days < 1:
        return moment.time().isoformat()
    return moment.date().isoformat() if moment.time() == datetime.min.time() else moment.isoformat()


def workbook_cells(content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Every filled cell of every sheet: (sheet, row, col, text).

    Rows and cells without a written position follow the one before.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        properties = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        is_date = _date_styles(zf)
        for name, part in _sheet_parts(zf):
            row = -1
            for _, line in ElementTree.iterparse(zf.open(part)):
                if line.tag != f"{{{_NS['m']}}}row":
                    continue
                row = int(line.get("r")) - 1 if line.get("r") else row + 1
                col = -1
                for c in line.findall("m:c", _NS):
                    col = cell_position(c.get("r"))[1] if c.get("r") else col + 1
                    kind, inline, text = c.get("t", "n"), c.find("m:is", _NS), c.findtext("m:v", None, _NS)
                    if kind == "inlineStr":
                        text = _text(inline) if inline is not None else None
                    elif text and kind == "s":
                        text = shared[int(text)]
                    elif text and kind == "b":
                        text = "TRUE" if text == "1" else "FALSE"
                    elif text and kind == "n" and is_date and is_date[int(c.get("s", 0))]:
                        text = date_text(text, from_1904)
                    if text:
                        yield name, row, col, text
                line.clear()


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cell table of the workbooks in ``files`` (path, content)."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = [(path, *cell, None) for cell in workbook_cells(content)]
                except (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, LookupError, TypeError, ValueError) as err:
                    rows = [(path, None, None, None, None, f"{type(err).__name__}: {err}")]
                table = pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "text", "error"])
                yield table.astype({"row": "Int32", "col": "Int32"})

    return files.select("path", "content").mapInPandas(decode, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Cell table of every ``.xlsx`` file under ``folder`` (searched recursively).

    Paths are relative to the parent of ``folder``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    above = len(fs.makeQualified(base).getParent().toString().rstrip("/")) + 1
    return decode_workbooks(files.select(F.ltrim(F.substr("path", F.lit(above + 1)), F.lit("/")).alias("path"), "content"))
