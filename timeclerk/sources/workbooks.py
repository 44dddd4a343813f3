"""Decode a folder of .xlsx workbooks into worksheet rows on the executors.

Spark lists and reads the files with the `binaryFile` source; `mapInArrow`
decodes each file where it was read, with the standard library's zip and XML
readers, and emits one row per worksheet row:

    file, sheet, sheet_no, row_no, modified, cells array<struct<value, is_text>>

A workbook is a zip archive that Spark cannot split, so large ones are first cut
into smaller workbooks at their sheets, which go to tasks of their own.  Small
ones are decoded by the task that reads them.  Unwanted sheets are never
unpacked.  `cells` runs left to right up to the last non-empty cell, with null
for empty cells.  Number cells come back as their shortest decimal text with
is_text false.

Nearly all rows of large exports are written in the same plain way.  Those are taken apart
by a pattern that matches nothing else, which is many times faster than building an element
for every cell; the first row that is written otherwise hands its sheet to the XML reader.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import chain, islice
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclerk.functions.joins import checked_broadcast

CELL_TYPE = T.StructType([T.StructField("value", T.StringType()), T.StructField("is_text", T.BooleanType())])
SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("cells", T.ArrayType(CELL_TYPE)),
    ]
)

# mapInArrow produces the time as a session timestamp; it is stored without zone.
_DECODED_SCHEMA = T.StructType(
    [f if f.name != "modified" else T.StructField("modified", T.TimestampType()) for f in SHEET_ROWS_SCHEMA.fields]
)

# The decoder runs in Python workers, which may not have this package installed:
# its functions travel with the task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
# A cell in plain form: column, type, value and inline text.  References, line ends to normalize and other markup don't match.
_PLAIN_TEXT = rb"[^<&\x00-\x08\x0B-\x1F]"
_CELL = (
    rb'<c r="([A-Z]+)\d+"(?: s="\d+")?(?: t="(\w+)"(?!/))?'
    rb"(?:/>|><v>(" + _PLAIN_TEXT + rb'+)</v></c>|><is><t(?: xml:space="preserve")?>(' + _PLAIN_TEXT + rb"*)</t></is></c>)"
)
_PLAIN_CELL = re.compile(_CELL)
_PLAIN_ROW = re.compile(rb'\s*<row r="(\d+)"(?: [\w:]+="[\w.:]*")*+(?:/>|>((?:' + re.sub(rb"\((?!\?)", b"(?:", _CELL) + rb")*+)</row>)")
# What comes before the first row: a worksheet in UTF-8 with the usual namespace.
_PLAIN_HEAD = re.compile(
    rb'(?:<\?xml version="1.0"(?: encoding="(?i:utf-8)")?[^>]*\?>)?\s*<worksheet\b[^>]* xmlns="' + _MAIN[1:-1].encode() + rb'"[^>]*>(?:(?!<!|<row|<sheetData).)*+<sheetData>',
    re.DOTALL,
)
# Workbooks, without the ~$ lock files that office programs leave beside open ones.
WORKBOOK_GLOB = "[!~]*.xlsx"
# Worksheet rows handed back to Spark per Arrow batch by the decoder.
OUTPUT_CHUNK_ROWS = 20_000
# Workbooks over this size are cut at their sheets into pieces of about this size.
PIECE_BYTES = 4 << 20
# What a piece takes over from its workbook besides sheets.
_COMMON_PARTS = ("xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xl/sharedStrings.xml")


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C5'."""
    n = 0
    for ch in ref:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str) -> str:
    """Shortest decimal text of a stored number, without exponent or trailing zeros."""
    if len(raw) < 16 and raw.isascii() and raw.isdigit() and raw[0] != "0":
        return raw
    try:
        text = format(Decimal(repr(float(raw))), "f")
    except (ValueError, ArithmeticError):
        return raw
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


def _text_of(node: ET.Element) -> str:
    """Concatenated text of a shared or inline string (plain or rich runs), without phonetic hints."""
    if len(node) == 1 and node[0].tag == f"{_MAIN}t":
        return node[0].text or ""
    runs = [node, *node.iter(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text_of(si) for si in ET.fromstring(data).iter(f"{_MAIN}si")]


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        target = targets.get(s.get(f"{_REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def _cell(c: ET.Element, shared: list[str]) -> tuple[str, bool] | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return (_text_of(node), True) if node is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)], True
    if kind in ("str", "e"):
        return v.text, True
    if kind == "b":
        return ("TRUE" if v.text.strip() == "1" else "FALSE"), False
    return _number_text(v.text), False


def _sheet_rows(data: bytes, shared: list[str]) -> Iterator[tuple[int, list, list]]:
    """Row number, cell values and is_text flags of every row element of one worksheet part."""
    done = yield from _plain_rows(data, shared)
    if done is not None:
        yield from islice(_parsed_rows(data, shared), done, None)


def _plain_rows(data: bytes, shared: list[str]) -> Iterator[tuple[int, list, list]]:
    """The rows of a worksheet part up to the first that isn't in plain form; returns their number then, or None after all."""
    head = _PLAIN_HEAD.match(data)
    if head is None:
        return 0
    columns: dict[bytes, int] = {}
    done, at = 0, head.end()
    while row := _PLAIN_ROW.match(data, at):
        values, flags = [], []
        for letters, kind, raw, inline in _PLAIN_CELL.findall(row[2] or b""):
            if raw and kind == b"s":
                value, is_text = shared[int(raw)], True
            elif raw and (not kind or kind == b"n"):
                value, is_text = _number_text(raw.decode()), False
            elif raw and kind in (b"str", b"e"):
                value, is_text = raw.decode(), True
            elif not raw and kind == b"inlineStr":
                value, is_text = inline.decode(), True
            elif raw:  # of a rare type
                return done
            else:
                continue
            column = columns.get(letters)
            if column is None:
                column = columns[letters] = _column_index(letters.decode())
            if column != len(values):
                if column < len(values):  # out of order
                    return done
                gap = [None] * (column - len(values))
                values += gap
                flags += gap
            values.append(value)
            flags.append(is_text)
        yield int(row[1]), values, flags
        done, at = done + 1, row.end()
    try:  # the rows are well-formed, so the sheet is if it would be without them
        expat.ParserCreate(None, "}").Parse(data[: head.end()] + data[at:], True)
    except expat.ExpatError:
        return done
    return None if re.compile(rb"\s*</sheetData>").match(data, at) else done


def _parsed_rows(data: bytes, shared: list[str]) -> Iterator[tuple[int, list, list]]:
    """As `_sheet_rows`, for any way to write a worksheet."""
    next_row = 1
    for _, el in ET.iterparse(io.BytesIO(data)):
        if el.tag != f"{_MAIN}row":
            continue
        r = int(el.get("r") or next_row)
        next_row = r + 1
        values: dict[int, tuple[str, bool]] = {}
        next_col = 0
        for c in el.iter(f"{_MAIN}c"):
            m = _CELL_REF.match(c.get("r") or "")
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            cell = _cell(c, shared)
            if cell is not None:
                values[col] = cell
        cells = [values.get(i, (None, None)) for i in range(max(values) + 1 if values else 0)]
        yield r, [value for value, _ in cells], [is_text for _, is_text in cells]
        el.clear()


def _workbook_rows(content: bytes, sheet_names: Sequence[str] | None = None) -> Iterator[tuple[str, int, int, list, list]]:
    """Sheet, its number, row number, cell values and is_text flags of every row of the wanted sheets of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        for no, (name, part) in enumerate(_sheet_parts(zf), start=1):
            if sheet_names is None or name in sheet_names:
                for row in _sheet_rows(zf.read(part), shared):
                    yield name, no, *row


def decode_workbook(content: bytes, sheet_names: Sequence[str] | None = None) -> Iterator[tuple[str, int, int, list]]:
    """(sheet, sheet_no, row_no, cells) of every row of the wanted sheets of one workbook."""
    for sheet, no, row_no, values, flags in _workbook_rows(content, sheet_names):
        yield sheet, no, row_no, [None if flag is None else {"value": value, "is_text": flag} for value, flag in zip(values, flags)]


def cut_workbook(content: bytes, sheet_names: Sequence[str] | None = None, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[list[str], bytes]]:
    """Workbooks that share out the wanted sheets of one workbook, each with the names of the sheets it holds.

    Neighbouring sheets stay together up to `piece_bytes`; a larger sheet is a piece of its own.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        pieces, size = [{}], 0
        for name, part in _sheet_parts(zf):
            if sheet_names is not None and name not in sheet_names:
                continue
            size += zf.getinfo(part).compress_size
            if pieces[-1] and size > piece_bytes:
                pieces.append({})
                size = zf.getinfo(part).compress_size
            pieces[-1][name] = part
        common = [part for part in _COMMON_PARTS if part in zf.namelist()]
        for piece in pieces:
            out = io.BytesIO()
            with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as smaller:
                for part in [*common, *piece.values()]:
                    smaller.writestr(part, zf.read(part))
            yield list(piece), out.getvalue()


def _relative(path: str, root: str | None) -> str:
    if root is None:
        return path
    prefix = root.rstrip("/") + "/"
    for p in (path, path.replace("file://", "file:", 1)):
        for r in (prefix, "file:" + prefix, "file://" + prefix):
            if p.startswith(r):
                return p[len(r):]
    return path


def _files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select("path", "modificationTime", "length", "content")


def decode_files(
    spark: SparkSession,
    path: str,
    sheet_names: Sequence[str] | None = None,
    relative_to: str | None = None,
    glob: str = WORKBOOK_GLOB,
) -> DataFrame:
    """Worksheet rows of every workbook under `path`, and closing rows that say how each file ended.

    A closing row has a null row_no; its `problem` says why the file could not be
    decoded, or is null if it could.  A large workbook has one for each piece, which
    `closing_rows` brings together.  A file that breaks off half-way keeps the rows
    read so far, so drop the rows of files with a problem.
    """
    files = _files(spark, path, glob).withColumns({"digest": F.lit(None).cast("string"), "is_known": F.lit(False)})
    return _decoded(files, sheet_names, relative_to).drop("path", "digest", "is_known")


def decode_changed(
    spark: SparkSession, path: str, known: DataFrame | None, relative_to: str | None = None, glob: str = WORKBOOK_GLOB
) -> DataFrame:
    """As `decode_files`, but workbooks in `known` (path, digest) with the same content give only closing rows.

    Closing rows also have the file's path, the SHA-256 digest of its content, and is_known.
    Every file is read once; only new and changed ones are decoded.
    """
    files = _files(spark, path, glob).withColumn("digest", F.sha2("content", 256))
    if known is None:
        return _decoded(files.withColumn("is_known", F.lit(False)), None, relative_to)
    files = files.join(checked_broadcast(known.select("path", "digest", F.lit(True).alias("is_known"))), ["path", "digest"], "left")
    files = files.withColumn("is_known", F.coalesce("is_known", F.lit(False)))
    return _decoded(files.withColumn("content", F.when(~F.col("is_known"), F.col("content"))), None, relative_to)


def closing_rows(decoded: DataFrame) -> DataFrame:
    """One row for each file of `decode_files` or `decode_changed`: what they tell of it, and its problem, if any."""
    about = [name for name in ("file", "path", "digest", "is_known") if name in decoded.columns]
    return decoded.where("row_no IS NULL").groupBy(about).agg(F.min("problem").alias("problem"))


_FILE_COLUMNS = ["path", "modificationTime", "content", "digest", "is_known", "sheets"]


def _decoded(files: DataFrame, sheet_names: Sequence[str] | None, relative_to: str | None) -> DataFrame:
    """Rows of `files` (path, modificationTime, length, content, digest, is_known)."""
    wanted = F.lit(None) if sheet_names is None else F.array(*[F.lit(name) for name in sheet_names])
    files = files.withColumn("sheets", wanted.cast("array<string>"))
    is_large = F.col("length") > PIECE_BYTES
    # Only the listing is read for this sum, and each content once: the scan itself selects files by length.
    large_bytes = files.where(is_large).agg(F.sum("length")).first()[0]
    if not large_bytes:
        return _sheet_rows_of(files.select(_FILE_COLUMNS), relative_to)
    small = files.where(~is_large).select(_FILE_COLUMNS)
    pieces = files.where(is_large).select(_FILE_COLUMNS).mapInPandas(_cut_files, small.schema)
    pieces = pieces.repartition(large_bytes // PIECE_BYTES + 1)
    return _sheet_rows_of(small, relative_to).unionByName(_sheet_rows_of(pieces, relative_to))


def _cut_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of workbooks, in the columns of the workbooks; what can't be cut stays whole, for the decoder to report."""
    for batch in batches:
        for path, modified, content, digest, is_known, sheets in zip(*(batch[name] for name in _FILE_COLUMNS)):
            pieces = [(sheets, content)]
            try:
                if not is_known:
                    pieces = list(cut_workbook(bytes(content), None if sheets is None else list(sheets), PIECE_BYTES))
            except Exception:  # the decoder says what is wrong with the file
                pass
            for names, piece in pieces:
                yield pd.DataFrame([(path, modified, piece, digest, is_known, names)], columns=_FILE_COLUMNS)


def _sheet_rows_of(files: DataFrame, relative_to: str | None) -> DataFrame:
    """Rows of `files` in _FILE_COLUMNS; `sheets` names the sheets to decode, null all."""

    def rows_of(path: str, modified: int, content: bytes | None, digest: str | None, is_known: bool, sheets: list[str] | None) -> Iterator[tuple]:
        name, problem = _relative(path, relative_to), None
        try:
            for sheet, no, row_no, values, flags in [] if is_known else _workbook_rows(content, sheets):
                yield name, sheet, no, row_no, modified, values, flags, None, None, None, None
        except Exception as error:  # whatever is wrong with one file, among them a password, never stops the others
            problem = f"not a readable workbook: {type(error).__name__}: {error}"
        yield name, None, None, None, modified, None, None, problem, path, digest, is_known

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One input batch can hold thousands of workbooks; rows leave in
        # chunks so a task's memory does not grow with the files it reads.
        for batch in batches:
            time = batch.schema.field("modificationTime").type
            files = [batch.column(name) for name in _FILE_COLUMNS]
            files[1] = files[1].cast(pa.int64())
            rows = chain.from_iterable(rows_of(*[column[i].as_py() for column in files]) for i in range(batch.num_rows))
            while chunk := list(islice(rows, OUTPUT_CHUNK_ROWS)):
                yield _record_batch(chunk, time)

    extra = [T.StructField(name, T.StringType()) for name in ("problem", "path", "digest")] + [T.StructField("is_known", T.BooleanType())]
    rows = files.mapInArrow(decode, T.StructType([*_DECODED_SCHEMA.fields, *extra]))
    return rows.withColumn("modified", F.col("modified").cast("timestamp_ntz"))


def _record_batch(rows: list[tuple], time: pa.DataType) -> pa.RecordBatch:
    """Decoded rows as Arrow columns; closing rows have null cells."""
    file, sheet, sheet_no, row_no, modified, values, flags, problem, path, digest, is_known = zip(*rows)
    starts, end = [], 0
    for row in values:
        starts.append(None if row is None else end)
        end += len(row or ())
    is_text = pa.array(chain.from_iterable(row or () for row in flags), pa.bool_())
    value = pa.array(chain.from_iterable(row or () for row in values), pa.string())
    cells = pa.StructArray.from_arrays([value, is_text], ["value", "is_text"], mask=is_text.is_null())
    text = pa.string()
    return pa.RecordBatch.from_pydict({
        "file": pa.array(file, text), "sheet": pa.array(sheet, text), "sheet_no": pa.array(sheet_no, pa.int32()), "row_no": pa.array(row_no, pa.int64()),
        "modified": pa.array(modified, pa.int64()).cast(time), "cells": pa.ListArray.from_arrays(pa.array([*starts, end], pa.int32()), cells),
        "problem": pa.array(problem, text), "path": pa.array(path, text), "digest": pa.array(digest, text), "is_known": pa.array(is_known, pa.bool_()),
    })


def scan_workbooks(
    spark: SparkSession,
    path: str,
    sheet_names: Sequence[str] | None = None,
    relative_to: str | None = None,
    glob: str = WORKBOOK_GLOB,
) -> DataFrame:
    """Worksheet rows of every readable workbook under `path` (searched recursively).

    `sheet_names` keeps only those sheets (default all).  `relative_to` turns
    file paths into paths relative to that folder.  A missing path is an error.
    Unreadable files give no rows and don't stop the others; `decode_files` names
    them.
    """
    return decode_files(spark, path, sheet_names, relative_to, glob).where("row_no IS NOT NULL").drop("problem")
