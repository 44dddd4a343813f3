"""Day bits per identity and month, against plain sets of dates. All swipes are made up."""

from __future__ import annotations

import datetime as dt

from timeclerk.operators import attendance

SCHEMA = "emp_id string, account_id string, name string, shift_class string, punch_date date, punch_times array<string>"
A, B, NOBODY = ("E1", "A1", "Ann", "Day"), ("E2", "A2", None, None), (None, None, None, None)
DATES = {
    A: ["2024-01-31", "2024-02-01", "2024-02-29", "2024-12-31"],
    B: ["2024-01-30"],
    NOBODY: ["2024-03-01", "2025-01-02"],
}


def _integrated(spark, dates):
    rows = [(*who, dt.date.fromisoformat(d), ["08:00:00"]) for who, days in dates.items() for d in days]
    return spark.createDataFrame(rows, SCHEMA)


def test_calendar_fills_every_gap_once(spark):
    integrated = _integrated(spark, DATES)
    found = attendance.attendance_calendar(integrated, attendance.attended_months(integrated)).collect()
    span = [dt.date(2024, 1, 30) + dt.timedelta(i) for i in range(339)]
    assert span[-1] == dt.date(2025, 1, 2)
    expected = {(*who, day, int(day.isoformat() in days)) for who, days in DATES.items() for day in span}
    assert {(r.emp_id, r.account_id, r.name, r.shift_class, r.date, r.punch_count) for r in found} == expected
    assert len(found) == len(expected)


def test_repeated_dates_set_one_bit(spark):
    integrated = _integrated(spark, {A: ["2024-02-01", "2024-02-01", "2024-02-03"]})
    assert [(r.month, r.days) for r in attendance.attended_months(integrated).collect()] == [(dt.date(2024, 2, 1), 0b101)]


def test_figures_without_swipes(spark):
    months = attendance.attended_months(_integrated(spark, {A: []}))
    keys = spark.createDataFrame([("A1",)], "account_id string")
    assert [tuple(r) for r in attendance.attendance_totals(months, keys).collect()] == [(0, 0, None, None, 0)]
    assert attendance.employee_attendance(months, keys).count() == 0
