"""The worked swipe example: nine export rows, a three-person roster and one driver.

All names, accounts and times are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support.sheets import PUNCH_HEADER, number, punch_export, roster_sheet, swipe, text
from timeclerk.operators import allowance, attendance, punches, quality
from timeclerk.sources import drivers, sheets

D10, D11, D12 = dt.date(2025, 2, 10), dt.date(2025, 2, 11), dt.date(2025, 2, 12)


@pytest.fixture(scope="module")
def example(spark):
    records = [
        swipe("1", "A001", "1140210", "073251"),
        swipe("2", "A001", "1140210", "210000"),
        swipe("3", "A002", "1140210", "130000"),
        swipe("4", "A002", "1140210", "210001"),
        [text(h) for h in PUNCH_HEADER],  # a repeated page header
        swipe("5", " A002 ", "1140212", "223000"),
        swipe("6", "A009", "1140212", "230000"),
        swipe("7", " ", "1140212", "080000"),
        swipe("8", "A001", "1140212", "0830"),
        swipe("9", "A001", "114/02/12", "080000"),
    ]
    export = punch_export(spark, records)
    roster = roster_sheet(spark, [("Day", "E001", "Ann", "A001", "S1"), ("Late", "E002", "Bo", "A002", "S2"),
                                  ("Day", "E003", "Cy", "A003", "S1")])
    checked = quality.check_punches(sheets.scan_paged_export(export)).cache()
    valid = quality.typed_punches(checked)
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(roster)))
    keys = drivers.load_drivers(spark.createDataFrame([("A002", None, "Bo")], "account_id string, emp_id string, name string"))
    integrated = punches.integrate_punches(valid, lines)
    return {"checked": checked, "valid": valid, "lines": lines, "keys": keys, "integrated": integrated}


def test_validation_counts(example):
    s = quality.validation_summary(example["checked"]).first()
    assert (s.checked_count, s.valid_count, s.rejected_count, s.error_count, s.success) == (9, 6, 3, 3, False)


def test_rejected_fields(example):
    errs = {(r.row_no, r.field) for r in quality.validation_errors(example["checked"]).collect()}
    # swipes 7-9 sit on worksheet rows 14-16, below the banner, the header and a repeated header
    assert errs == {(14, "account_id"), (15, "punch_time"), (16, "punch_date")}


def test_valid_rows_are_stripped_and_typed(example):
    rows = {r.seq_no: r for r in example["valid"].collect()}
    assert rows[5].account_id == "A002"
    assert rows[1].punch_date == D10 and rows[1].punch_time == "07:32:51"


def test_integrated_rows(example):
    got = {(r.account_id, r.punch_date): r for r in example["integrated"].collect()}
    assert len(got) == 4
    assert got[("A009", D12)].emp_id is None and got[("A009", D12)].shift_class is None
    assert got[("A001", D10)].punch_times == ["07:32:51", "21:00:00"]
    assert got[("A002", D12)].name == "Bo"


def test_available_dates(example):
    got = sorted(attendance.available_dates(example["integrated"]).collect(), key=lambda r: r.punch_date, reverse=True)
    assert [r.label for r in got] == ["02-12 (週三) - 2筆", "02-10 (週一) - 2筆"]


def test_calendar_is_identities_times_days(example):
    cal = attendance.attendance_calendar(example["integrated"], attendance.attended_months(example["integrated"]))
    rows = cal.collect()
    assert len(rows) == 9
    assert {r.account_id for r in rows} == {"A001", "A002", "A009"}
    gap = [r for r in rows if r.account_id == "A001" and r.date == D11][0]
    assert (gap.times_text, gap.punch_count, gap.weekday_zh) == ("", 0, "二")
    total = cal.agg(F.sum("punch_count")).first()[0]
    assert total == example["integrated"].agg(F.sum(F.size("punch_times"))).first()[0]


def test_employee_attendance(example):
    months = attendance.attended_months(example["integrated"])
    out = {r.emp_id: r for r in attendance.employee_attendance(months, example["keys"]).collect()}
    assert (out["E001"].rows_with_punches, out["E001"].total_rows) == (1, 3)
    assert (out["E002"].names, out["E002"].rows_with_punches, out["E002"].total_rows) == ("Bo (司機)", 2, 3)


def test_night_meal_summary(example):
    flagged = punches.flag_drivers(example["integrated"], example["keys"])
    days = allowance.night_meal_days(flagged)
    rows = allowance.night_meal_summary(days).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.shift_class, r.emp_id, r.account_id, r.name, r.year, r.month) == ("Late", "E002", "A002", "Bo", 2025, 2)
    assert (r.meal_days, r.days_text, r.month_label, r.is_driver) == (2, "10, 12", "02月", True)


def test_night_meal_threshold_is_strict(example):
    flagged = punches.flag_drivers(example["integrated"], example["keys"])
    days = allowance.night_meal_days(flagged, threshold="21:00:01")
    assert {(r.account_id, r.punch_date) for r in days.collect()} == {("A002", D12)}


def test_totals_rows(example):
    flagged = punches.flag_drivers(example["integrated"], example["keys"])
    summary = allowance.night_meal_summary(allowance.night_meal_days(flagged))
    totals = {r.is_total: r for r in allowance.night_meal_totals(summary).collect()}
    assert (totals[True].summary_rows, totals[True].meal_days, totals[True].class_count, totals[True].driver_rows) == (
        1, 2, 1, 1)
    daily = {(r.is_total, r.shift_class): r for r in attendance.daily_totals(flagged, "02-12").collect()}
    assert daily[(True, None)].row_count == 2 and daily[(True, None)].class_count == 1
    assert daily[(False, None)].row_count == 1  # the unrostered account forms its own class row


def test_daily_totals_without_rows(example):
    flagged = punches.flag_drivers(example["integrated"], example["keys"])
    rows = attendance.daily_totals(flagged, "03-01").collect()
    assert len(rows) == 1 and rows[0].is_total and rows[0].row_count == 0


def test_accept_hhmm_option(spark):
    export = punch_export(spark, [swipe("1", "EMP001", "1121201", "0830")])
    valid = quality.validate_punches(sheets.scan_paged_export(export), accept_hhmm=True).first()
    assert (valid.punch_date, valid.punch_time) == (dt.date(2023, 12, 1), "08:30:00")
    assert quality.validate_punches(sheets.scan_paged_export(export)).count() == 0


def test_number_cells_lose_leading_zero(spark):
    export = punch_export(spark, [[number("1"), None, text("A1"), None, None, number("1140210"), number("73251")]])
    errs = quality.validation_errors(quality.check_punches(sheets.scan_paged_export(export))).collect()
    assert [(e.field, e.error) for e in errs] == [("punch_time", "punch_time must look like HH:MM:SS")]
