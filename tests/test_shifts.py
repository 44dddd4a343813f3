"""Work segments, rest gaps, anomalies and overtime. Rules and swipes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import time

from timeclerk.operators import punches, shifts

DAY = dt.date(2025, 12, 8)
RULES = (
    "shift_class string, segment string, kind string, window_start string, window_end string, min_hours double, "
    "late_minutes int, severe_minutes int, is_overtime boolean, rate double"
)
PORTERS = [
    ("porters", "morning", "必填", "08:00", "08:20", 4.0, 20, 60, False, 1.0),
    ("porters", "afternoon", "必填", "13:00", "13:20", 4.0, 20, 60, False, 1.0),
    ("porters", "extra", "選填", "18:00", "18:30", 2.0, 30, 60, True, 1.5),
    ("guards", "night", "必填", "08:00", "08:30", 3.0, 30, 60, True, 2.0),
]


def _days(spark, times, lines=(("A1", "porters", "E1", "Ann"),)):
    """Matched days of accounts; `times` maps an account to its swipes."""
    times = times if isinstance(times, dict) else {"A1": times}
    valid = spark.createDataFrame(
        [(account, DAY, t) for account, own in times.items() for t in own], "account_id string, punch_date date, punch_time string"
    )
    lines = spark.createDataFrame(list(lines), "account_id string, shift_class string, emp_id string, name string")
    return shifts.matched_days(punches.integrate_compact(valid, lines), spark.createDataFrame(PORTERS, RULES))


def _anomalies(days):
    return {(r.type, r.severity, r.segment) for r in shifts.segment_anomalies(days).collect()}


def test_regular_day(spark):
    days = _days(spark, ["08:15:00", "12:20:00", "13:00:00", "17:06:00"])
    got = sorted((r.segment_no, r.segment, r.minutes_late, round(r.hours, 4)) for r in shifts.shift_segments(days).collect())
    assert got == [(1, "morning", 15, 4.0833), (2, "afternoon", 0, 4.1)]
    assert _anomalies(days) == set()


def test_each_rule_takes_one_segment_and_the_nearest_pair_comes_first(spark):
    days = _days(spark, ["12:10:00", "12:30:00", "12:50:00", "14:00:00", "14:10:00", "15:00:00"])
    matched = {r.in_time: r.segment for r in shifts.shift_segments(days).collect()}
    assert matched == {"12:10:00": None, "12:50:00": "afternoon", "14:10:00": "extra"}


def test_rest_between_segments(spark):
    short = _days(spark, ["08:00:00", "12:45:00", "13:00:00", "17:00:00"])
    rest = shifts.rest_gap_check(shifts.shift_segments(short)).collect()
    assert [(r.segment_no, r.previous_out, r.rest_minutes, r.rest_ok) for r in rest] == [(2, "12:45:00", 15, False)]
    assert _anomalies(short) == {("INSUFFICIENT_REST", "ERROR", "afternoon")}
    none = _days(spark, ["08:00:00", "13:00:00", "13:00:00", "17:00:00"])
    assert ("INSUFFICIENT_REST", "CRITICAL", "afternoon") in _anomalies(none)


def test_late_early_short_open_and_missing_segments(spark):
    assert _anomalies(_days(spark, ["08:30:00", "12:30:00"])) == {("WRONG_TIME", "ERROR", "morning"), ("MISSING_REQUIRED", "CRITICAL", "afternoon")}
    assert ("WRONG_TIME", "CRITICAL", "morning") in _anomalies(_days(spark, ["09:30:00", "13:30:00"]))
    assert ("EARLY_CHECK_IN", "INFO", "morning") in _anomalies(_days(spark, ["07:00:00", "12:00:00"]))
    assert ("INSUFFICIENT_HOURS", "CRITICAL", "morning") in _anomalies(_days(spark, ["08:00:00", "10:00:00"]))
    open_day = _days(spark, ["08:00:00", "12:00:00", "13:00:00"])
    assert _anomalies(open_day) == {("INCOMPLETE", "ERROR", "afternoon")}
    assert [r.hours for r in shifts.shift_segments(open_day).orderBy("segment_no").collect()] == [4.0, None]


def test_a_class_without_rules_has_segments_without_rules(spark):
    days = _days(spark, ["01:00:00", "02:00:00"], [("A1", "ghosts", "E1", "Ann")])
    assert [(r.segment, r.hours) for r in shifts.shift_segments(days).collect()] == [(None, 1.0)]
    assert _anomalies(days) == set()


def test_overtime_is_counted_once_per_employee_and_day(spark):
    times = ["08:00:00", "12:00:00", "13:00:00", "17:00:00", "18:00:00", "20:00:00"]
    lines = [("A1", "porters", "E1", "Ann"), ("A1", "guards", "E1", "Ann"), ("A2", "porters", "E1", "Ann"), ("A3", "porters", None, "Bo")]
    days = _days(spark, {"A1": times, "A2": ["08:00:00", "09:00:00"], "A3": times}, lines)
    rows = shifts.overtime_hours(shifts.shift_segments(days)).collect()
    assert [tuple(r) for r in rows] == [("E1", DAY, 9.0, 2.0, 3.0)]


def test_a_shared_account_with_tens_of_thousands_of_swipes_a_day(spark):
    times = [f"{t // 3600:02}:{t // 60 % 60:02}:{t % 60:02}" for t in range(0, 86_400, 3)]
    began = time.monotonic()
    days = _days(spark, times)
    matched = sorted((r.segment, r.in_time) for r in shifts.shift_segments(days).where("segment IS NOT NULL").collect())
    assert matched == [("afternoon", "13:00:00"), ("extra", "18:00:00"), ("morning", "08:00:00")]
    assert shifts.rest_gap_check(shifts.shift_segments(days)).count() == len(times) // 2 - 1
    assert time.monotonic() - began < 60  # minutes, if anything were computed anew for each segment


def test_overtime_of_a_shared_account_on_a_busy_day(spark):
    times = [f"{t // 3600:02}:{t // 60 % 60:02}:{t % 60:02}" for t in range(0, 86_400, 6)]
    began = time.monotonic()
    rows = shifts.overtime_hours(shifts.shift_segments(_days(spark, times))).collect()
    # two regular segments and one of overtime, six seconds each
    assert [tuple(r) for r in rows] == [("E1", DAY, 0.0033, 0.0017, 0.0025)]
    assert time.monotonic() - began < 60  # minutes, if anything were computed anew for each segment
