"""Workbook decoding: round trip of sheet rows through .xlsx files written here."""

import os
import tempfile
import zipfile
from collections import defaultdict
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from countylake.plans import loads
from countylake.sources.workbooks import column_index, read_workbook_rows


def col_letters(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, sheets, shared=False):
    """A minimal workbook; sheet order as given, strings inline or shared."""
    table = []
    index = {}

    def cell(ref, text):
        if shared:
            if text not in index:
                index[text] = len(table)
                table.append(text)
            return f'<c r="{ref}" t="s"><v>{index[text]}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    with zipfile.ZipFile(path, "w") as z:
        wb, rels = [], []
        for n, (name, rows) in enumerate(sheets.items(), start=1):
            wb.append(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>')
            rels.append(
                f'<Relationship Id="rId{n}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/s{n}.xml"/>'
            )
            body = []
            for row_no, cells in rows:
                cs = "".join(cell(f"{col_letters(i)}{row_no}", v) for i, v in enumerate(cells) if v is not None)
                body.append(f'<row r="{row_no}">{cs}</row>')
            z.writestr(
                f"xl/worksheets/s{n}.xml",
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                + "".join(body) + "</sheetData></worksheet>",
            )
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(wb) + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(rels) + "</Relationships>",
        )
        if shared:
            z.writestr(
                "xl/sharedStrings.xml",
                '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                + "".join(f"<si><t>{escape(t)}</t></si>" for t in table) + "</sst>",
            )


def _strip(cells):
    cells = list(cells)
    while cells and cells[-1] is None:
        cells.pop()
    return tuple(cells)


def test_column_letters():
    assert column_index("A1") == 0 and column_index("Z9") == 25 and column_index("AA3") == 26
    assert column_index("DE4") == 108 and column_index("DG4") == 110


def test_round_trip_of_sheet_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = pq.read_table(os.path.join(folder, "care_sheet_rows.parquet")).to_pylist()
    books = defaultdict(lambda: defaultdict(list))
    for r in rows:
        books[r["workbook"]][r["sheet"]].append((r["row_no"], r["cells"]))
    out = tempfile.mkdtemp(prefix="xlsx-", dir="/tmp")
    for i, (book, sheets) in enumerate(books.items()):
        # the wanted sheet is not first in the file; every other book uses shared strings
        ordered = dict(sorted(sheets.items(), key=lambda kv: kv[0] != "Introduction"))
        write_xlsx(os.path.join(out, book), ordered, shared=i % 2 == 0)
    got = read_workbook_rows(spark, out).collect()
    assert sorted((g["workbook"], g["sheet"], g["row_no"], _strip(g["cells"])) for g in got) == sorted(
        (r["workbook"], r["sheet"], r["row_no"], _strip(r["cells"])) for r in rows
    )
    only = read_workbook_rows(spark, out, sheets=["Ranked Measure Data"])
    assert {r["sheet"] for r in only.collect()} == {"Ranked Measure Data"}
    # the decoded rows feed the primary-care load as they are
    decoded_rows, _ = loads.primary_care_rows(only)
    given_rows, _ = loads.primary_care_rows(spark.read.parquet(os.path.join(folder, "care_sheet_rows.parquet")))
    assert decoded_rows.count() == given_rows.count()
