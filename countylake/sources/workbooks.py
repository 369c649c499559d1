"""Spreadsheet workbooks (.xlsx) decoded on the executors.

A workbook is a zip of XML parts.  ``read_workbook_rows`` scans files with
Spark's ``binaryFile`` source and decodes them in ``mapInPandas`` tasks, one
workbook at a time, into rows of ``(workbook, sheet, row_no, cells)`` where
``cells`` holds the cell texts of a sheet row in column order (null for an
empty cell).  Only the named sheets are decoded.  Sheet names are resolved
through the workbook's relationships; shared and inline strings are both
read; sparse cells are placed by their column letters.

The result has the same shape as the ``care_sheet_rows`` landing table, so
the primary-care load runs unchanged on freshly fetched workbooks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ROW_SCHEMA = StructType(
    [
        StructField("workbook", StringType()),
        StructField("sheet", StringType()),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


#: Sheet rows that a task holds at once.
ROWS_PER_BATCH = 2_000


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``DE12`` (A=0, Z=25, AA=26)."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def decode_workbook(name: str, content: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple]:
    """Yield ``(workbook, sheet, row_no, cells)`` for the wanted sheets."""
    import io
    import posixpath
    import zipfile
    import xml.etree.ElementTree as ET

    main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    pkg = "{http://schemas.openxmlformats.org/package/2006/relationships}"

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{pkg}Relationship"):
                target = r.get("Target", "")
                target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                rels[r.get("Id")] = target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{main}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{main}t")))
        for position, sheet in enumerate(wb.iter(f"{main}sheet"), start=1):
            title = sheet.get("name")
            if sheets is not None and title not in sheets:
                continue
            part = rels.get(sheet.get(f"{rel_ns}id"), f"xl/worksheets/sheet{position}.xml")
            if part not in names:
                continue
            with z.open(part) as fh:
                for _, elem in ET.iterparse(fh):
                    if elem.tag != f"{main}row":
                        continue
                    row_no = int(elem.get("r"))
                    cells: dict[int, str | None] = {}
                    for i, c in enumerate(elem.iter(f"{main}c")):
                        col = column_index(c.get("r")) if c.get("r") else i
                        kind = c.get("t")
                        v = c.find(f"{main}v")
                        if kind == "s" and v is not None:
                            text = shared[int(v.text)]
                        elif kind == "inlineStr":
                            text = "".join(t.text or "" for t in c.iter(f"{main}t"))
                        else:
                            text = v.text if v is not None else None
                        cells[col] = text
                    width = max(cells) + 1 if cells else 0
                    yield name, title, row_no, [cells.get(i) for i in range(width)]
                    elem.clear()


def _decoder(sheets: Sequence[str] | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["workbook"], pdf["content"]):
                rows = decode_workbook(name, bytes(content), sheets)
                while part := list(islice(rows, ROWS_PER_BATCH)):
                    yield pd.DataFrame(part, columns=["workbook", "sheet", "row_no", "cells"])

    return decode


def workbook_rows(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Decode a ``binaryFile`` frame (``path``, ``content``) into sheet rows."""
    named = files.select(
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("workbook"), "content"
    )
    return named.mapInPandas(_decoder(list(sheets) if sheets else None), ROW_SCHEMA)


def read_workbook_rows(spark: SparkSession, path: str, sheets: Sequence[str] | None = None) -> DataFrame:
    """Scan ``*.xlsx`` files under ``path`` and decode the wanted sheets."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return workbook_rows(files, sheets)
