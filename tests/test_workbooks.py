"""The spreadsheet reader over a small hand-built workbook archive with odd rows.

The workbook contents below are made up for the test: a title line above the header, a filler
header cell, missing cells, shared strings, day-serial dates and a sheet without the sentinel.
"""

import base64
import io
import os
import zipfile

from fieldaudit.sources import workbooks
from pyspark.sql import types as T

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(ref, v):
    if v is None:
        return ""
    if isinstance(v, tuple):
        return f'<c r="{ref}" t="s"><v>{v[1]}</v></c>'
    if isinstance(v, (int, float)):
        return f'<c r="{ref}"><v>{v}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'


def _sheet(rows):
    body = "".join(f'<row r="{i + 1}">' + "".join(_cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
                   for i, r in enumerate(rows))
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def _workbook(sheets, shared=()):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, name in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet(rows))
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    return buf.getvalue()


def _archive(folder):
    one = _workbook({
        "Sessions": [["Sessions export"], [None], ["session_id", "start_date", "Column1", "num_participants"],
                     [1, 45292, "x", 12], [2, None, None, None], [3, 45293.5, ("s", 0), 0]],
        "Notes": [["no header here"], ["still none"]],
    }, shared=["shared text"])
    two = _workbook({"Sessions": [["session_id", "num_participants", "start_date"], [4, 7], [5, None, "2024-01-03"]]})
    for name, data in (("a.xlsx", one), ("b.xlsx", two)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)


def test_one_pass_reader_equals_header_promotion_over_cells(spark, tmp_path):
    _archive(str(tmp_path))
    glob = f"{tmp_path}/*.xlsx"
    slow = workbooks.promote_header(workbooks.read_cells(spark, glob), sentinel="session_id")
    fast = workbooks.read_sheet_rows(spark, glob, sentinel="session_id")
    cols = ["path", "sheet", "_row", "cells", "header"]
    rows = lambda df: sorted((tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols)
                              for r in df.select(*cols).collect()), key=repr)
    assert rows(fast) == rows(slow)
    assert len(rows(fast)) == 5
    assert {tuple(r.header) for r in fast.collect()} == {
        ("session_id", "start_date", None, "num_participants"), ("session_id", "num_participants", "start_date")}


def test_sheet_rows_are_typed_by_header_name(spark, tmp_path):
    _archive(str(tmp_path))
    schema = T.StructType([T.StructField("session_id", T.LongType()), T.StructField("start_date", T.DateType()),
                           T.StructField("num_participants", T.LongType())])
    out = workbooks.sheet_table(workbooks.read_sheet_rows(spark, f"{tmp_path}/*.xlsx", sentinel="session_id"), schema)
    got = sorted((r.session_id, str(r.start_date), r.num_participants) for r in out.collect())
    assert got == [(1, "2024-01-01", 12), (2, "None", None), (3, "2024-01-02", 0), (4, "None", 7),
                   (5, "2024-01-03", None)]


def test_archive_rows_lie_under_their_header_wherever_it_is(spark):
    book = _workbook({"Staff": [["Partner staff", None, "Name"], ["Name", "Column1", "E-mail", None, "Since"], ["Ann Example", "x", "ann@mail.example", "y", 44327]]})
    encoded = base64.b64encode(book).decode()
    rows = [(1, "a.xlsx", None, encoded), (2, "b.xlsx", None, encoded[:200]), (3, None, None, None), (4, "d.xlsx", None, "no base64!")]
    got = workbooks.land_archive(spark.createDataFrame(rows, "workbook_id long, file_name string, exported timestamp_ntz, content string")).collect()
    assert [(r.workbook_id, r.sheet, r["values"]) for r in got if not r.error] == [(1, "Staff", {"Name": "Ann Example", "E-mail": "ann@mail.example", "Since": "44327"})]
    assert sorted(r.workbook_id for r in got if r.error) == [2, 3, 4]
