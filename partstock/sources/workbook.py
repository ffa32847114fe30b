"""Reading spreadsheet workbooks (.xlsx) and mapping their headers.

Spark has no workbook source, so a folder of workbooks is listed and read
with the ``binaryFile`` source and each file is decoded inside an Arrow
``mapInArrow`` task: a workbook is a zip archive and cannot be split, so
parallelism is one task per file.  Decoding yields rows of text keyed by
the header cell of their column; everything after that (header trimming,
mapping to column names, missing columns) is plain Spark.

The decoder covers what sheet extracts need: shared and inline strings
(phonetic runs skipped), cached formula results, booleans, numbers, and
date-formatted serial numbers rendered as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partstock.functions.text import WHITE_SPACE
from partstock.sources.sheets import SheetSpec

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{" + _NS["m"] + "}"
_R = "{" + _NS["r"] + "}"

# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH, _EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("_src_file", T.StringType(), False),
        T.StructField("_src_row", T.LongType(), False),
        T.StructField("_mtime", T.LongType(), True),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType()), False),
    ]
)


@lru_cache(maxsize=1 << 15)
def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _text(node) -> str:
    """Text of a string item: plain ``t`` or rich-text runs, phonetic runs skipped."""
    t = node.find(_M + "t")
    if t is not None:
        return t.text or ""
    return "".join((r.findtext(_M + "t") or "") for r in node.findall(_M + "r"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall(_M + "si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(_M + "numFmts")
    if fmts is not None:
        for f in fmts.findall(_M + "numFmt"):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(re.search(r"[ymdhs]", code, re.I))
    xfs = root.find(_M + "cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(_M + "xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return out


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    """Where each sheet lies in the archive, by name, in the workbook's order."""
    sheets = ET.fromstring(z.read("xl/workbook.xml")).find(_M + "sheets").findall(_M + "sheet")
    targets = {r.get("Id"): r.get("Target").lstrip("/") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    found = {s.get("name"): targets[s.get(_R + "id")] for s in sheets}
    return {name: t if t.startswith("xl/") else "xl/" + t for name, t in found.items()}


def _epoch(z: zipfile.ZipFile) -> dt.datetime:
    """The day from which the workbook counts its dates."""
    about = ET.fromstring(z.read("xl/workbook.xml")).find(_M + "workbookPr")
    return _EPOCH_1904 if about is not None and about.get("date1904") in ("1", "true") else _EPOCH


def _render_number(v: str, date_format: str | None, epoch: dt.datetime) -> str:
    if date_format:
        try:
            stamp = epoch + dt.timedelta(days=float(v))
            return stamp.replace(microsecond=0).strftime(date_format)
        except (ValueError, OverflowError):
            return v
    if re.fullmatch(r"-?\d+\.0+", v):
        return v.split(".")[0]
    return format(Decimal(v), "f") if "E" in v.upper() else v


DIGITS = "0123456789"
STAMP, DAY = "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"


def decode_sheets(
    content: bytes, wanted: Callable[[list[str]], list[str]], date_format: str = STAMP
) -> Iterator[tuple[str, int, list[tuple[int, str]]]]:
    """Yield (sheet, row number, [(column index, text)]) for every row of the
    sheets that ``wanted`` picks from the workbook's sheet names.

    Rows and cells that don't say where they are follow the one before them.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dated = _date_styles(z)
        paths, epoch = _sheet_paths(z), _epoch(z)
        for sheet in wanted(list(paths)):
            row = 0
            with z.open(paths[sheet]) as fh:
                for _, el in ET.iterparse(fh, events=("end",)):
                    if el.tag != _M + "row":
                        continue
                    row, col, cells = int(el.get("r", row + 1)), 0, []
                    for c in el.findall(_M + "c"):
                        col = _col_index(c.get("r", "").rstrip(DIGITS)) or col + 1
                        if text := _cell_text(c, strings, dated, date_format, epoch):
                            cells.append((col, text))
                    yield sheet, row, cells
                    el.clear()


def _cell_text(c: ET.Element, strings: list[str], dated: set[int], date_format: str, epoch: dt.datetime) -> str | None:
    kind, v = c.get("t", "n"), c.findtext(_M + "v")
    if kind == "inlineStr":
        node = c.find(_M + "is")
        return _text(node) if node is not None else None
    if v is None:
        return None
    if kind == "s":
        return strings[int(v)]
    if kind == "b":
        return "TRUE" if v == "1" else "FALSE"
    return _render_number(v, date_format if int(c.get("s", "0")) in dated else None, epoch) if kind == "n" else v


def decode_rows(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, list[tuple[int, str]]]]:
    """Yield (row number, [(column index, text)]) for every row of a sheet, by default the first."""

    def wanted(names: list[str]) -> list[str]:
        if sheet is not None and sheet not in names:
            raise ValueError(f"no sheet named {sheet!r}")
        return names[:1] if sheet is None else [sheet]

    for _, row, cells in decode_sheets(content, wanted):
        yield row, cells


_BATCH_ROWS = 8192
_DECODED_ARROW = pa.schema(
    [("_src_file", pa.string(), False), ("_src_row", pa.int64(), False), ("_mtime", pa.int64()),
     ("cells", pa.map_(pa.string(), pa.string()), False)]
)


def _decode_batches(batches: Iterator[pa.RecordBatch], sheet: str | None, root: str) -> Iterator[pa.RecordBatch]:
    """Decode each workbook of each input batch, emitting bounded output batches."""
    out: list[list] = [[], [], [], []]

    def flush() -> pa.RecordBatch:
        b = pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64()),
             pa.array(out[3], pa.map_(pa.string(), pa.string()))],
            schema=_DECODED_ARROW,
        )
        for lst in out:
            lst.clear()
        return b

    for batch in batches:
        paths = batch.column("path").to_pylist()
        mtimes = batch.column("mtime").to_pylist()
        for i, (path, mtime) in enumerate(zip(paths, mtimes)):
            content = batch.column("content")[i].as_py()
            name = path[len(root):].lstrip("/") if root and path.startswith(root) else path
            header: dict[int, str] = {}
            for row, cells in decode_rows(content, sheet):
                if not header:
                    header = {i: t for i, t in cells}
                    continue
                seen, pairs = set(), []
                for col, text in cells:
                    h = header.get(col)
                    if h is not None and h not in seen:
                        seen.add(h)
                        pairs.append((h, text))
                out[0].append(name)
                out[1].append(row)
                out[2].append(mtime)
                out[3].append(pairs)
                if len(out[0]) >= _BATCH_ROWS:
                    yield flush()
    if out[0]:
        yield flush()


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook under ``folder``: file, sheet row, arrival and cells by header.

    ``_src_file`` is the path relative to ``folder``; ``_src_time`` is the
    file's modification time as wall-clock time in the session time zone.
    The header row (the first non-empty row) names the cells and is not
    returned.
    """
    root = _qualified(spark, folder.rstrip("/"))
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content", F.unix_micros("modificationTime").alias("mtime"))
    )
    decoded = files.mapInArrow(lambda it: _decode_batches(it, sheet, root), DECODED_SCHEMA)
    return decoded.select(
        "_src_file",
        "_src_row",
        F.timestamp_micros("_mtime").cast("timestamp_ntz").alias("_src_time"),
        "cells",
    )


FEED_SCHEMA = "path string, sheet string, _src_row long, unmapped long, cells map<string, string>"


def read_feeds(books: DataFrame, columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rows of the sheets named in ``columns``, from whole workbooks (``path``, ``content``).

    ``cells`` holds a row's texts by column name; a sheet's headers are its
    column names, but for white space around them, and the leftmost of equal
    headers counts.  Each sheet also has a row for its header, with empty
    ``cells`` and the number of columns whose header isn't used in
    ``unmapped``, which is NULL in all other rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("_src_row", pa.int64()), ("unmapped", pa.int64()),
                            ("cells", pa.map_(pa.string(), pa.string()))])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, last, header = [], None, {}
                for sheet, row, cells in decode_sheets(content.as_py(), lambda names: [n for n in names if n in columns], DAY):
                    if sheet != last:
                        last, header = sheet, {}
                        for col, text in sorted(cells):
                            name = text.strip(WHITE_SPACE)
                            if name in columns[sheet] and name not in header.values():
                                header[col] = name
                        rows.append((path, sheet, row, len(cells) - len(header), []))
                    else:
                        rows.append((path, sheet, row, None, [(header[col], text) for col, text in cells if col in header]))
                    if len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return books.select("path", "content").mapInArrow(decode, FEED_SCHEMA)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def map_cells(rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """Sheet rows with the loader's column names, from cells keyed by header text.

    Header text is trimmed of all Unicode white space first; of headers that
    become equal the first counts.  Headers the spec does not know are
    dropped, and mapped columns missing from a workbook are NULL.
    """
    trimmed = rows.withColumns({
        "_headers": F.transform(F.map_keys("cells"), lambda h: F.btrim(h, F.lit(WHITE_SPACE))), "_values": F.map_values("cells")})

    def cell(header: str) -> Column:
        # The first place of the header, counted from 1; 0 if it is missing.
        return F.get("_values", (F.array_position("_headers", header) - 1).cast("int"))

    by_column: dict[str, list[str]] = {}
    for header, column in spec.headers.items():
        by_column.setdefault(column, []).append(header.strip())
    cols = [
        F.coalesce(*[cell(h) for h in by_column.get(c, [])], F.lit(None).cast("string")).alias(c)
        for c in spec.columns
    ]
    return trimmed.select("_src_file", "_src_row", "_src_time", *cols)


def map_headers(df: DataFrame, spec: SheetSpec) -> DataFrame:
    """A sheet read with its raw headers as column names, renamed to the loader's.

    Header names are trimmed; columns the spec does not map are dropped and
    mapped columns the sheet lacks are added as NULL text.
    """
    known = {h.strip(): c for h, c in spec.headers.items()}
    present: dict[str, str] = {}
    for name in df.columns:
        target = known.get(name.strip())
        if target is not None and target not in present:
            present[target] = name
    provenance = [c for c in ("_src_file", "_src_row", "_src_time") if c in df.columns]
    cols = [
        F.col(f"`{present[c]}`").cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c)
        for c in spec.columns
    ]
    return df.select(*provenance, *cols)
