"""Spreadsheet (xlsx) archives to tables.

A workbook cannot be split, so the work scales by file count: ``binaryFile`` lists the archive and
``mapInArrow`` parses each file in a task with ``zipfile`` and ``xml.etree`` (cell values only:
shared and inline strings, numbers, booleans). The result is long, one row per sheet row:
``(path, sheet, _row, cells array<string>)``. Header detection and typing then run as Spark joins
and column expressions.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_SCHEMA = "path string, sheet string, _row long, cells array<string>"
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def parse_workbook(data: bytes):
    """Yield (sheet name, row number from 0, list of cell texts) for every row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("pr:Relationship", NS):
                target = rel.get("Target").lstrip("/")
                rels[rel.get("Id")] = target if target.startswith("xl/") else "xl/" + target
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", NS):
            target = rels.get(sheet.get(f"{{{NS['r']}}}id"))
            if target not in names:
                continue
            root = ET.fromstring(z.read(target))
            for i, row in enumerate(root.findall("m:sheetData/m:row", NS)):
                cells = {}
                for j, c in enumerate(row.findall("m:c", NS)):
                    m = _REF.match(c.get("r") or "")
                    col = _col_index(m.group(1)) if m else j
                    kind = c.get("t")
                    v = c.find("m:v", NS)
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        value = _text(c)
                    elif kind == "b" and v is not None:
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text if v is not None else None
                    cells[col] = value
                width = max(cells) + 1 if cells else 0
                r = int(row.get("r")) - 1 if row.get("r") else i
                yield sheet.get("name"), r, [cells.get(k) for k in range(width)]


def _parse_batches(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            out = {"path": [], "sheet": [], "_row": [], "cells": []}
            for sheet, r, cells in parse_workbook(content):
                out["path"].append(path)
                out["sheet"].append(sheet)
                out["_row"].append(r)
                out["cells"].append(cells)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("path", pa.string()), ("sheet", pa.string()), ("_row", pa.int64()), ("cells", pa.list_(pa.string()))]))


def read_cells(spark: SparkSession, path_glob: str) -> DataFrame:
    """Every row of every sheet of the workbooks matching ``path_glob``, one task per file batch."""
    _ship_by_value()
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInArrow(_parse_batches, CELL_SCHEMA)


def _header_rows(batches, sentinel: str | None, filler: str):
    """Rows below each sheet's header, with the header attached (see ``read_sheet_rows``)."""
    filler_re = re.compile(filler)
    schema = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("_row", pa.int64()),
                        ("cells", pa.list_(pa.string())), ("header", pa.list_(pa.string()))])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            out, headers = {"path": [], "sheet": [], "_row": [], "cells": [], "header": []}, {}
            for sheet, r, cells in parse_workbook(content):
                header = headers.get(sheet)
                if header is None:
                    if sentinel is None or (cells and cells[0] == sentinel):
                        headers[sheet] = [None if c is None or filler_re.search(c) else c for c in cells]
                    continue
                out["path"].append(path)
                out["sheet"].append(sheet)
                out["_row"].append(r)
                out["cells"].append(cells)
                out["header"].append(header)
            yield pa.RecordBatch.from_pydict(out, schema=schema)


def read_sheet_rows(spark: SparkSession, path_glob: str, sentinel: str | None = None,
                    filler: str = "^Column[0-9]*$") -> DataFrame:
    """``promote_header`` over ``read_cells``, done while each file is parsed.

    A workbook is parsed whole by one task and its rows come in ascending order, so the header (the
    first row, or the first row starting with ``sentinel``) is known before the rows under it: the
    task drops the rows above it and attaches it to the rows below. This parses every file once and
    needs no aggregate or join over the cells. Output: ``(path, sheet, _row, cells, header)``.
    """
    _ship_by_value()
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    schema = CELL_SCHEMA + ", header array<string>"
    return files.mapInArrow(lambda it: _header_rows(it, sentinel, filler), schema)


def header_place(rows: list[list[str | None]], filler: str = "^Column[0-9]*$") -> int | None:
    """Index of a sheet's header: the first row with the most different texts that are no numbers.

    Titles and notes above a header fill fewer cells, and data rows hold numbers or gaps.
    """
    def names(row: list[str | None]) -> int:
        return len({c.strip() for c in row if c and c.strip() and not re.fullmatch(r"[-+0-9.eE]+|TRUE|FALSE", c.strip())})

    counts = [names(row) for row in rows]
    return counts.index(max(counts)) if any(counts) else None


def land_archive(archive: DataFrame, filler: str = "^Column[0-9]*$") -> DataFrame:
    """Every data row of every sheet of an archive table (``workbook_id``, ``file_name``, ``exported``,
    ``content`` as Base64 text).

    Adds ``sheet``, ``row`` (from 0) and ``values``, the row's filled cells by the name above them; unnamed and
    filler columns are left out. A workbook that is missing or can't be read gives one row with ``error``.
    Workbooks are parsed one at a time within each task.
    """
    _ship_by_value()
    schema = pa.schema([("workbook_id", pa.int64()), ("file_name", pa.string()), ("exported", pa.timestamp("us")), ("sheet", pa.string()),
                        ("row", pa.int64()), ("values", pa.map_(pa.string(), pa.string())), ("error", pa.string())])

    def rows_of(content: bytes | None):
        try:
            sheets: dict[str, list] = {}
            for sheet, number, cells in parse_workbook(content or b""):
                sheets.setdefault(sheet, []).append((number, cells))
        except (zipfile.BadZipFile, ET.ParseError, KeyError, EOFError, zlib.error) as e:
            yield None, None, [], "missing" if content is None else type(e).__name__
            return
        for sheet, rows in sheets.items():
            at = header_place([cells for _, cells in rows])
            header = [] if at is None else [c.strip() if c and c.strip() and not re.search(filler, c.strip()) else None for c in rows[at][1]]
            for number, cells in rows[at + 1:] if header else ():
                values = [(name, c) for name, c in zip(header, cells) if name and c is not None]
                if values:
                    yield sheet, number, values, None

    def parse(batches):
        for batch in batches:
            for i in range(len(batch)):
                book, name, exported, content = (batch.column(k)[i].as_py() for k in range(4))
                rows = [(book, name, exported, *row) for row in rows_of(content)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archive.select("workbook_id", "file_name", "exported", F.expr("try_to_binary(content, 'base64')").alias("content")).mapInArrow(
        parse, "workbook_id long, file_name string, exported timestamp_ntz, sheet string, row long, values map<string,string>, error string")


def _ship_by_value() -> None:
    """Send this module's parser to Python workers by value, so workers need not import the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def promote_header(cells: DataFrame, sentinel: str | None = None, filler: str = "^Column[0-9]*$") -> DataFrame:
    """Attach each sheet's header to its data rows.

    The header is the first row of the sheet, or, with ``sentinel``, the first row whose first cell
    equals it (exports may carry title lines above the header). Filler header cells matching
    ``filler`` are blanked so they never name a column. Output adds ``header array<string>`` and keeps
    only rows below the header.
    """
    first = F.get(F.col("cells"), 0)
    cand = cells if sentinel is None else cells.filter(first == F.lit(sentinel))
    heads = cand.groupBy("path", "sheet").agg(F.min_by(F.struct("_row", "cells"), "_row").alias("h")).select(
        "path", "sheet", F.col("h._row").alias("__hrow"),
        F.transform(F.col("h.cells"), lambda c: F.when(~F.coalesce(c.rlike(filler), F.lit(False)), c)).alias("header"))
    out = cells.join(heads, ["path", "sheet"])
    return out.filter(F.col("_row") > F.col("__hrow")).drop("__hrow")


def _typed(text: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        serial = text.try_cast("double")
        from_serial = F.timestamp_add("SECOND", F.round(serial * F.lit(86400.0)).cast("long"),
                                      F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))
        value = F.when(serial.isNotNull(), from_serial).otherwise(text.try_cast("timestamp_ntz"))
        return value.cast(dtype) if not isinstance(dtype, T.TimestampNTZType) else value
    if isinstance(dtype, T.BooleanType):
        return F.upper(text).isin("TRUE", "1")
    if isinstance(dtype, T.IntegralType):
        return F.coalesce(text.try_cast(dtype), text.try_cast("double").try_cast(dtype))
    return text.try_cast(dtype)


def sheet_table(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``promote_header`` as a typed table: each schema column is the cell under the header of
    that name (null when the sheet lacks the column), cast with ``try_cast``; keeps ``path`` and ``_row``."""
    cols = []
    for f in schema.fields:
        idx = F.array_position(F.col("header"), F.lit(f.name))
        cell = F.when(idx > 0, F.get(F.col("cells"), (idx - 1).cast("int")))
        cols.append(_typed(cell, f.dataType).alias(f.name))
    return rows.select("path", "_row", *cols)
