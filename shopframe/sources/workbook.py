"""Bulk ingest of spreadsheet workbooks (.xlsx) into one typed table.

Spark has no Excel source. Workbooks are read with the ``binaryFile`` source,
so files are spread over tasks, and each task unpacks its workbooks with the
standard library (``zipfile`` and ``xml.etree``) inside ``mapInPandas``,
emitting one row of cell texts per sheet row. Sheets are parsed row by row and
passed on in batches, so a task holds a workbook's file, its shared strings and
one batch, however long its sheets are. Typing happens afterwards with
native casts, matching columns by header name, so sheets whose columns come
in different orders line up.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import batched, chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
CELLS_SCHEMA = "path string, sheet string, row long, cells array<string>"
#: Sheet rows that a task passes on at once.
ROWS_PER_BATCH = 5_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The ``tag`` elements of a part one by one; each is let go once the next is asked for."""
    name = f"{{{_NS['m']}}}{tag}"
    parents = []
    with z.open(part) as xml:
        for event, element in ET.iterparse(xml, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == name:
                yield element
                parents[-1].clear()


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(z, "xl/sharedStrings.xml", "si")]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = []
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def workbook_rows(path: str, content: bytes, sheet: str | None = None) -> Iterator[tuple]:
    """(path, sheet, row number, cell texts) for every row of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        for name, part in _sheets(z):
            if sheet is not None and name != sheet:
                continue
            for row in _elements(z, part, "row"):
                values: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    col = _column_index(_CELL_REF.match(c.get("r")).group(1))
                    kind = c.get("t")
                    if kind == "inlineStr":
                        values[col] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                        continue
                    v = c.find("m:v", _NS)
                    if v is None:
                        continue
                    if kind == "s":
                        values[col] = strings[int(v.text)]
                    elif kind == "b":
                        values[col] = "true" if v.text == "1" else "false"
                    else:
                        values[col] = v.text
                width = max(values) + 1 if values else 0
                yield path, name, int(row.get("r")), [values.get(i) for i in range(width)]


def read_workbook_cells(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """Raw cell texts of every sheet row of every ``*.xlsx`` under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = chain.from_iterable(workbook_rows(p, bytes(c), sheet) for p, c in zip(batch["path"], batch["content"]))
            for some in batched(rows, ROWS_PER_BATCH):
                yield pd.DataFrame(some, columns=["path", "sheet", "row", "cells"])

    return files.mapInPandas(parse, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, sheet: str | None = None,
                   header_row: int = 1) -> DataFrame:
    """Typed table from all workbooks (one named sheet, or every sheet).

    Each sheet's ``header_row`` names its columns; the result has the columns
    of ``schema``, each taken from the cell under the header of that name and
    cast to its type (null where the header or the value is missing).
    """
    cells = read_workbook_cells(spark, folder, sheet)
    headers = cells.where(F.col("row") == header_row).select("path", "sheet", F.col("cells").alias("_header"))
    # One header row per sheet: the count grows with the number of files, so the
    # join strategy is left to the planner (AQE broadcasts it when it is small).
    data = cells.where(F.col("row") > header_row).join(headers, ["path", "sheet"])
    cols = []
    for f in schema.fields:
        pos = F.array_position(F.col("_header"), F.lit(f.name))
        cols.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).cast(f.dataType).alias(f.name))
    return data.select(*cols)
