"""Turn decoded worksheet rows into string tables by header name.

Worksheet rows (`file, sheet, sheet_no, row_no, modified, cells`) come from
`timeclerk.sources.workbooks.scan_workbooks` or from any table with that shape.
Column meaning is taken from a header row of the same sheet, never from
position, so the data rows are joined to a small per-sheet table of header
positions.  That table has one fixed-width row per sheet and is broadcast
behind a row-count check, so the worksheet rows themselves aren't shuffled.  Where there
are more sheets than that, `save_by_sheet` shuffles the rows once for all later scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast
from timeclerk.functions.text import decimal_value, is_decimal_text

# Header presets: worksheet header text -> standard column name.
# Badge-reader export headers, in the order the standard columns are output.
PUNCH_HEADERS: dict[str, str] = {
    "序號": "seq_no",
    "卡號": "emp_id",
    "公務帳號": "account_id",
    "身分證字號": "id_number",
    "人員姓名": "name",
    "刷卡日期": "punch_date",
    "刷卡時間": "punch_time",
    "門禁名稱": "gate_name",
    "進出狀態": "direction",
}
# Shift-class roster headers.
ROSTER_HEADERS: dict[str, str] = {
    "班別": "shift_class",
    "卡號": "emp_id",
    "姓名": "name",
    "公務帳號": "account_id",
    "班次ID": "shift_id",
}
# Vehicle-driver list headers.
DRIVER_HEADERS: dict[str, str] = {
    "公務帳號": "account_id",
    "卡號": "emp_id",
    "姓名": "name",
}

# The running-number column that marks data rows of a paged export.
PUNCH_MARKER = "序號"
# Paged exports repeat a five-row banner before each page header.
PUNCH_SKIP_ROWS = 5

KEY = ["file", "sheet"]
# A bucket of saved rows is one task of a scan; a sheet has a million rows at most.
ROWS_PER_BUCKET = 2_000_000


def save_by_sheet(rows: DataFrame, table: str, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Save worksheet rows as the new catalog table `table`, with each sheet in one bucket, and return that table.

    The scans below join a sheet's rows to its header.  In a saved table both lie in the same
    bucket, so they join without a shuffle however many sheets there are.  The table is kept
    at `path`, or in the warehouse without one.  By default `buckets` follows from the row count.
    """
    buckets = buckets or rows.count() // ROWS_PER_BUCKET + 1
    writer = rows.repartition(buckets, *KEY).write.format("parquet").bucketBy(buckets, *KEY).sortBy(*KEY, "row_no")
    writer.saveAsTable(table, path=path) if path else writer.saveAsTable(table)
    return rows.sparkSession.table(table)


def cell_value(cells: Column, position: Column) -> Column:
    """Text of the cell at a 1-based position; null when absent or empty."""
    return F.get(cells, position - 1).getField("value")


def cell_is_text(cells: Column, position: Column) -> Column:
    return F.get(cells, position - 1).getField("is_text")


def header_names(cells: Column | None = None) -> Column:
    cells = F.col("cells") if cells is None else cells
    return F.transform(cells, lambda c: c.getField("value"))


def header_positions(
    rows: DataFrame, header_row_no: int, headers: Mapping[str, str], where: Column | None = None
) -> DataFrame:
    """One row per sheet: the 1-based position of each wanted header, 0 when absent.

    The first cell whose text equals the header exactly wins.
    """
    hdr = rows.filter(F.col("row_no") == header_row_no)
    if where is not None:
        hdr = hdr.filter(where)
    names = header_names()
    return hdr.select(
        *KEY,
        *[F.array_position(names, F.lit(h)).cast("int").alias(f"_pos_{col}") for h, col in headers.items()],
    )


def _attach_positions(data: DataFrame, positions: DataFrame, broadcast_rows: int) -> DataFrame:
    """Data rows with their sheet's header positions; in a sheet without the header row every header is absent."""
    joined = data.join(checked_broadcast(positions, broadcast_rows), KEY, "left")
    return joined.na.fill(0, [c for c in positions.columns if c.startswith("_pos_")])


def scan_paged_export(
    rows: DataFrame,
    headers: Mapping[str, str] = PUNCH_HEADERS,
    skip_rows: int = PUNCH_SKIP_ROWS,
    header_row: int = 0,
    marker: str | None = PUNCH_MARKER,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One string record per data row of paged exports.

    The header is row `skip_rows + header_row + 1` of each sheet.  A data row
    lies below it and its `marker` cell, stripped, reads as an ASCII decimal
    number, which drops banners, repeated page headers and rows with an empty
    running number.  A sheet without the marker column, or without the header row,
    keeps every row below it.  Values are the cell text unchanged; empty cells are null and a
    header missing from a sheet gives a null column.
    """
    header_row_no = skip_rows + header_row + 1
    positions = header_positions(rows, header_row_no, headers)
    data = _attach_positions(
        rows.filter(F.col("row_no") > header_row_no).select(*KEY, "sheet_no", "row_no", "modified", "cells"),
        positions,
        broadcast_rows,
    )
    cells = F.col("cells")
    if marker is not None and marker in headers:
        mpos = F.col(f"_pos_{headers[marker]}")
        data = data.filter((mpos == 0) | is_decimal_text(cell_value(cells, mpos)))
    return data.select(
        *KEY,
        "sheet_no",
        "row_no",
        "modified",
        *[cell_value(cells, F.col(f"_pos_{col}")).alias(col) for col in headers.values()],
    )


def filter_numeric_rows(
    rows: DataFrame,
    header_row_no: int = PUNCH_SKIP_ROWS + 1,
    marker: str = PUNCH_MARKER,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows below the header whose marker cell reads as a number, with that number.

    seq_value is the stripped number as decimal(38,6).  A sheet without the
    marker column keeps all its rows below the header with a null number.
    Casting to double would let NaN and `1d` through, so the text is matched
    against a strict decimal pattern first.
    """
    positions = header_positions(rows, header_row_no, {marker: "marker"})
    data = _attach_positions(
        rows.filter(F.col("row_no") > header_row_no).select(*KEY, "sheet_no", "row_no", "cells"),
        positions,
        broadcast_rows,
    )
    pos = F.col("_pos_marker")
    value = cell_value(F.col("cells"), pos)
    return data.filter((pos == 0) | is_decimal_text(value)).select(
        *KEY,
        "sheet_no",
        "row_no",
        F.when(pos > 0, decimal_value(value)).cast("decimal(38,6)").alias("seq_value"),
        F.when(pos > 0, cell_is_text(F.col("cells"), pos)).alias("is_text"),
    )


def scan_sheet_table(
    rows: DataFrame,
    headers: Mapping[str, str] = ROSTER_HEADERS,
    header_row_no: int = 1,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Stack sheets whose first row is a header into one string table by name.

    Positions with an empty header are ignored, rows whose named cells are all
    empty are dropped, and a sheet with no data row contributes nothing.
    Headers outside `headers` are not output; a wanted header missing from a
    sheet gives null.  Repeated lines stay.
    """
    hdr = rows.filter(F.col("row_no") == header_row_no).select(
        *KEY, header_names().alias("_names"), *[
            F.array_position(header_names(), F.lit(h)).cast("int").alias(f"_pos_{c}")
            for h, c in headers.items()
        ]
    )
    data = _attach_positions(
        rows.filter(F.col("row_no") > header_row_no).select(*KEY, "sheet_no", "row_no", "cells"),
        hdr,
        broadcast_rows,
    )
    names = F.col("_names")

    def _named_non_empty(c: Column, i: Column) -> Column:
        name = F.get(names, i)
        v = c.getField("value")
        return name.isNotNull() & (name != "") & v.isNotNull() & (v != "")

    data = data.filter(F.size(F.filter(F.col("cells"), _named_non_empty)) > 0)
    return data.select(
        *KEY,
        "sheet_no",
        "row_no",
        *[cell_value(F.col("cells"), F.col(f"_pos_{c}")).alias(c) for c in headers.values()],
    )


def standardize_columns(
    rows: DataFrame,
    source: str,
    header_row_no: int,
    preset: Mapping[str, str],
    first_cell: str | None = None,
) -> DataFrame:
    """List every non-empty header cell with the standard column name it maps to.

    Matching is exact; unmapped headers keep their text.  With `first_cell`,
    only header rows whose first cell has that text count (a roster sheet with
    no people holds a note instead of a header).
    """
    hdr = rows.filter(F.col("row_no") == header_row_no)
    if first_cell is not None:
        hdr = hdr.filter(cell_value(F.col("cells"), F.lit(1)) == first_cell)
    mapping = F.create_map(*[x for kv in preset.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    cells = hdr.select(*KEY, F.posexplode("cells").alias("pos", "cell"))
    header = F.col("cell").getField("value")
    return cells.filter(header.isNotNull() & (header != "")).select(
        F.lit(source).alias("source"),
        *KEY,
        (F.col("pos") + 1).cast("int").alias("position"),
        header.alias("header"),
        F.coalesce(F.try_element_at(mapping, header), header).alias("column_name"),
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; absent keys are ignored and unmapped columns stay."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df
