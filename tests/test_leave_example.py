"""The worked leave example: a November 2025 grid (ROC 114), one case per employee row.

Card numbers and names are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.sheets import leave_grid, number, rows_frame, text, MODIFIED
from timeclerk.operators import deductions, leave

# (day, cell text, expected records as (MM-DD, type, days), expected deduction)
CASES = [
    (3, "扣事1", [("11-03", "事假", "1")], 333),
    (3, "扣病0.5", [("11-03", "傷病", "0.5")], 84),
    (4, "傷病(休三例日)2", [("11-04", "傷病", "1"), ("11-06", "傷病", "1")], 334),
    (7, "事假(休六例假)3", [("11-07", "事假", "1"), ("11-10", "事假", "1"), ("11-11", "事假", "1")], 999),
    (10, "生理1", [("11-10", "傷病", "1")], 167),
    (29, "扣特3", [("11-29", "特休", "1"), ("11-30", "特休", "1"), ("12-01", "特休", "1")], 0),
    (12, "事假0.125 08:00~09:00", [("11-12", "事假", "0.125")], 167),
    (13, "扣事0.5,扣補0.5", [("11-13", "事假", "0.5"), ("11-13", "補休", "0.5")], 167),
    (14, "事假1.5", [("11-14", "事假", "1.5")], 333),
    (17, "事假0.5,事假0.5", [("11-17", "事假", "0.5"), ("11-17", "事假", "0.5")], 334),
    (8, "事假(休六日)2", [("11-09", "事假", "1"), ("11-10", "事假", "1")], 666),
    (20, "事假（休三）1", [("11-20", "事假（休三）", "1")], 0),
    (21, "事假１", [("11-21", "事假", "1")], 333),
    (7, "事假(休五休六例日)1", [], 0),
    (18, "公出", [], 0),
    (19, "事假0", [], 0),
]


@pytest.fixture(scope="module")
def parsed(spark):
    people = [(f"E{i:03d}", f"N{i:03d}", {day: text(cell)}) for i, (day, cell, _, _) in enumerate(CASES)]
    rows = leave_grid(spark, "114年11月份差假紀錄", people)
    layout = leave.leave_file_layout(rows)
    grid = leave.fill_down(rows, layout)
    cells = leave.with_entries(leave.leave_grid_cells(grid)).cache()
    entries = leave.leave_entries(cells)
    days = leave.leave_days(leave.typed_entries(entries))
    priced = deductions.leave_deductions(days).cache()
    return {"layout": layout, "grid": grid, "cells": cells, "entries": entries, "days": days, "priced": priced}


def test_period(parsed):
    p = leave.leave_sheet_periods(parsed["layout"]).first()
    assert (p.year_roc, p.month, p.year, p.period) == (114, 11, 2025, dt.date(2025, 11, 1))


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case_records_and_price(parsed, i):
    day, cell, expected, price = CASES[i]
    rows = parsed["priced"].filter(F.col("emp_id") == f"E{i:03d}").collect()
    got = sorted((r.date.strftime("%m-%d"), r.leave_type, r.leave_day) for r in rows)
    assert got == sorted((d, t, Decimal(v)) for d, t, v in expected)
    assert sum(r.deduction for r in rows) == price


def test_unparsed_cells(parsed):
    got = {(r.emp_id, r.raw_text) for r in leave.leave_unparsed(parsed["cells"]).collect()}
    assert ("E014", "公出") in got and ("E015", "事假0") in got
    # a cell whose window holds only rest days is parsed, just not expanded
    assert not any(e == "E013" for e, _ in got)
    # the signature row below the grid is read as a grid row too
    assert any(t == "承辦人：" for _, t in got)


def test_menstrual_label(parsed):
    labels = {r.emp_id: r.label for r in deductions.leave_detail(parsed["priced"]).collect()}
    assert labels["E004"] == "傷病(生理)" and labels["E002"] == "傷病"


def test_rest_days(parsed):
    typed = leave.typed_entries(parsed["entries"])
    rest = {r.raw_label: r.rest_days for r in typed.collect()}
    assert rest["傷病(休三例日)"] == [2, 6]
    assert rest["事假(休六例假)"] == [5, 6]
    assert rest["事假(休六日)"] == [5]


def test_subtotals_match_summary(parsed, spark):
    keys = spark.createDataFrame([], "emp_id string, is_driver boolean")
    priced = deductions.enrich_leave(parsed["priced"], None)
    summary = deductions.leave_monthly_summary(priced, keys)
    totals = deductions.leave_totals(priced).first()
    s = summary.agg(F.sum("total_deduction"), F.sum("sick_deduction"), F.sum("personal_deduction")).first()
    assert (s[0], s[1], s[2]) == (totals.total_deduction, totals.sick_deduction, totals.personal_deduction)
    row = summary.filter(F.col("emp_id") == "E013").first()
    assert row is None  # no record at all for a cell that expands to nothing
    assert {r.shift_class for r in summary.collect()} == {"-"}


def test_carry_down_and_blank_values(spark):
    people = [("C1", "Amy", {1: text("扣事1")}), (None, None, {2: text("扣病1")}), ("C2", " ", {3: text("事假1")})]
    rows = leave_grid(spark, "114 年 03 月 請假", people)
    grid = leave.fill_down(rows, leave.leave_file_layout(rows))
    got = {r.row_no: r for r in grid.collect()}
    assert (got[5].emp_id, got[5].name, got[5].filled_emp, got[5].filled_name) == ("C1", "Amy", True, True)
    assert (got[6].emp_id, got[6].name, got[6].filled_name) == ("C2", " ", False)


def test_rejects(spark):
    bad_title = leave_grid(spark, "差假紀錄", [("C1", "Amy", {1: text("扣事1")})], file="a.xlsx")
    no_marker = rows_frame(spark, [("b.xlsx", "工作表1", 1, 1, MODIFIED, [text("114年2月")]),
                                   ("b.xlsx", "工作表1", 1, 2, MODIFIED, [text("C1"), text("Amy")])])
    past_end = leave_grid(spark, "114年2月", [("C1", "Amy", {30: text("扣事1"), 31: number("8")})], file="c.xlsx")
    over_max = leave_grid(spark, "114年2月", [("C1", "Amy", {2: text("事假400")})], file="d.xlsx")
    rows = bad_title.unionByName(no_marker).unionByName(past_end).unionByName(over_max)
    layout = leave.leave_file_layout(rows)
    grid = leave.fill_down(rows, layout)
    cells = leave.with_entries(leave.leave_grid_cells(grid))
    entries = leave.leave_entries(cells)
    rejects = leave.leave_file_rejects(layout).unionByName(leave.past_month_end(grid)).unionByName(
        leave.amount_over_max(entries)
    )
    got = {(r.file, r.reason, r.day) for r in rejects.collect()}
    assert got == {("a.xlsx", "title", None), ("b.xlsx", "marker", None), ("c.xlsx", "past_month_end", 30),
                   ("d.xlsx", "amount_over_max", 2)}
    assert leave.leave_days(leave.typed_entries(entries)).filter(F.col("file") == "d.xlsx").count() == 0


def test_leave_search_is_case_sensitive_and_blank_matches_none(parsed, spark):
    keys = spark.createDataFrame([], "emp_id string, is_driver boolean")
    summary = deductions.leave_monthly_summary(deductions.enrich_leave(parsed["priced"], None), keys)
    assert {r.emp_id for r in deductions.search_leave_employees(summary, "E00").collect()} >= {"E000", "E001"}
    assert deductions.search_leave_employees(summary, "e00").count() == 0
    assert deductions.search_leave_employees(summary, "  ").count() == 0
