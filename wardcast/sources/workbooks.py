"""Spreadsheet workbooks (.xlsx) read as a table of cells.

A workbook is a zip archive of XML parts. Each file is decoded in one task by a
`mapInPandas` step over Spark's `binaryFile` source: the named sheet is found through
the workbook's relationships, shared strings are resolved, and every non-empty cell
becomes a row `(source_file, row_no, col_no, cell_text)` with positions counted from 0.
Downstream steps (finding label rows, taking a column) are ordinary DataFrame work; see
`wardcast.operators.side_tables.guests_by_year`.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets

CELLS_SCHEMA = "source_file string, row_no int, col_no int, cell_text string"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    """The text of all runs; reading aids (furigana) stand in parts of their own and are left out."""
    runs = [node, *node.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def _sheet_part(archive: zipfile.ZipFile, sheet: str) -> str | None:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    for node in book.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            target = targets.get(node.get(f"{_REL}id"))
            if target is None:
                return None
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def workbook_cells(content: bytes, sheet: str) -> list[tuple[int, int, str | None]]:
    """(row, column, text) of every cell of one sheet, positions from 0; an error if there is no such sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part = _sheet_part(archive, sheet)
        if part is None or part not in archive.namelist():
            raise ValueError(f"the workbook has no sheet {sheet}")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in archive.namelist():
            root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_MAIN}si")]
        out = []
        root = ElementTree.fromstring(archive.read(part))
        for cell in root.iter(f"{_MAIN}c"):
            match = _REF.match(cell.get("r") or "")
            if not match:
                continue
            col, row = _column_index(match.group(1)), int(match.group(2)) - 1
            kind = cell.get("t")
            value = cell.find(f"{_MAIN}v")
            if kind == "s" and value is not None and value.text is not None:
                text = shared[int(value.text)]
            elif kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                text = _text(node) if node is not None else None
            elif value is not None:
                text = value.text
                if kind is None and text is not None and re.fullmatch(r"-?[0-9]+\.0+", text):
                    text = text.split(".")[0]
            else:
                text = None
            out.append((row, col, text))
        return out


def cells_of_workbooks(files: DataFrame, sheet: str = presets.GUEST_SHEET) -> DataFrame:
    """Cells of the named sheet of workbooks given as `(source_file, content)`."""

    def run(batches):
        for pdf in batches:
            rows = []
            for name, content in zip(pdf["source_file"], pdf["content"]):
                rows += [(name, r, c, t) for r, c, t in workbook_cells(bytes(content), sheet)]
            yield pd.DataFrame(rows, columns=["source_file", "row_no", "col_no", "cell_text"]).astype(
                {"row_no": "int32", "col_no": "int32"}
            )

    return files.select("source_file", "content").mapInPandas(run, CELLS_SCHEMA)


def read_workbook_cells(spark: SparkSession, folder: str, sheet: str = presets.GUEST_SHEET) -> DataFrame:
    """Cells of the named sheet of every .xlsx workbook under `folder`."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(F.element_at(F.split(F.col("path"), "/"), -1).alias("source_file"), "content")
    )
    return cells_of_workbooks(files, sheet)
