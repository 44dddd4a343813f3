"""Build worksheet rows (file, sheet, sheet_no, row_no, modified, cells) for tests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS = (
    "file string, sheet string, sheet_no int, row_no bigint, modified timestamp_ntz, "
    "cells array<struct<value:string,is_text:boolean>>"
)
MODIFIED = dt.datetime(2025, 3, 1, 9, 0, 0)

PUNCH_HEADER = ["序號", "卡號", "公務帳號", "身分證字號", "人員姓名", "刷卡日期", "刷卡時間", "門禁名稱", "進出狀態"]


def text(v):
    return None if v is None else {"value": v, "is_text": True}


def number(v):
    return None if v is None else {"value": v, "is_text": False}


def rows_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), SHEET_ROWS)


def banner(title: str) -> list[list]:
    """The five banner rows a badge export prints above every page header."""
    return [[text(title)], [text("列印時間：114/07/01 09:00")], [text("頁次："), text("1")], [], []]


def punch_export(
    spark: SparkSession,
    records: Sequence[Sequence],
    file: str = "exports/site01/export.xlsx",
    sheet: str = "工作表1",
    header: Sequence[str] = PUNCH_HEADER,
    modified: dt.datetime = MODIFIED,
    sheet_no: int = 1,
) -> DataFrame:
    """A one-page export: banner, header on row 6, then one row per record of cells."""
    rows = banner("門禁系統刷卡紀錄查詢報表") + [[text(h) for h in header]] + [list(r) for r in records]
    return rows_frame(spark, [(file, sheet, sheet_no, i + 1, modified, cells) for i, cells in enumerate(rows)])


def swipe(seq, account, date, time, card=None, name=None):
    """Cells of one swipe row in the standard header order (running number as a number cell)."""
    return [number(seq) if seq is not None else None, text(card), text(account), text("A1*****001"), text(name),
            text(date), text(time), text("南側大門"), text("進")]


def roster_sheet(
    spark: SparkSession, lines: Sequence[tuple], file: str = "roster/班別名單.xlsx", sheet: str = "日班", sheet_no: int = 1
) -> DataFrame:
    """A roster sheet: header on row 1, then (class, card, name, account, shift id) lines."""
    header = [text(h) for h in ["班別", "卡號", "姓名", "公務帳號", "班次ID"]]
    rows = [header] + [[text(v) for v in line] for line in lines]
    return rows_frame(spark, [(file, sheet, sheet_no, i + 1, MODIFIED, cells) for i, cells in enumerate(rows)])


def leave_grid(
    spark: SparkSession,
    title: str,
    people: Sequence[tuple],
    days: int = 31,
    file: str = "leave/unit/請假統計_11411.xlsx",
) -> DataFrame:
    """A leave grid: title, marker row, weekday row, then (card, name, {day: cell}) rows and a signature row."""
    rows = [[text(title)], [text("人事編號"), text("姓名")] + [number(str(d)) for d in range(1, days + 1)], []]
    for card, name, cells in people:
        row = [text(card) if card is not None else None, text(name) if name is not None else None]
        width = max(cells) if cells else 0
        row += [cells.get(d) for d in range(1, width + 1)]
        rows.append(row)
    rows += [[], [text("主管："), None, text("承辦人：")]]
    return rows_frame(spark, [(file, "工作表1", 1, i + 1, MODIFIED, cells) for i, cells in enumerate(rows)])
