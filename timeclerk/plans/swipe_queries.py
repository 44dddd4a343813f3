"""Reports over the swipe exports, roster and driver list of a data set folder.

Each function takes (spark, base_dir), reads the raw tables of that folder and
returns one lazy DataFrame with the report's columns.  They are thin: the work
is in `timeclerk.operators` and `timeclerk.sources`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.operators import allowance, attendance, employee_search, payroll, persons, punches, quality, shifts
from timeclerk.plans.context import LeaveData, SwipeData, staged
from timeclerk.sources import drivers, sheets, tables

# The day and search term the reports use when none is given.
DEFAULT_DAY = "02-03"
DEFAULT_TERM = "a0000001"
DEFAULT_WIDE_COLUMNS = 10

INTEGRATED_COLUMNS = ["account_id", "emp_id", "name", "shift_class", "punch_date", "punch_times"]
RECORD_COLUMNS = [
    "file", "sheet", "row_no", "seq_no", "emp_id", "account_id", "id_number", "name",
    "punch_date", "punch_time", "gate_name", "direction",
]


# ---------------------------------------------------------------- scanning and cleaning


def scan_paged_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).records.select(*RECORD_COLUMNS)


def filter_numeric_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir)
    return sheets.filter_numeric_rows(d.punch_rows, broadcast_rows=d.broadcast_rows).select(
        "file", "sheet", "row_no", "seq_value", "is_text"
    )


def standardize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir)
    punch = sheets.standardize_columns(d.punch_rows, "punch", sheets.PUNCH_SKIP_ROWS + 1, sheets.PUNCH_HEADERS)
    roster = sheets.standardize_columns(d.roster_rows, "roster", 1, sheets.ROSTER_HEADERS, first_cell="班別")
    return punch.unionByName(roster)


def normalize_roc_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    from timeclerk.functions.dates import roc_date_text

    return SwipeData(spark, base_dir).records.select(
        "file", "sheet", "row_no", F.col("punch_date").alias("raw_date"), roc_date_text("punch_date").alias("date_text")
    )


def normalize_clock_times(spark: SparkSession, base_dir: str, accept_hhmm: bool = False) -> DataFrame:
    from timeclerk.functions.dates import clock_time_text

    return SwipeData(spark, base_dir).records.select(
        "file", "sheet", "row_no", F.col("punch_time").alias("raw_time"),
        clock_time_text("punch_time", accept_hhmm).alias("time_text"),
    )


# ---------------------------------------------------------------- validation


def validate_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).valid


def validation_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validation_errors(SwipeData(spark, base_dir).checked)


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validation_summary(SwipeData(spark, base_dir).checked)


def rejects_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rejects_by_file(SwipeData(spark, base_dir).checked)


def validate_until_error(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir)
    checked = staged(d.checked, "until_error", "checked")  # read twice, parsed once
    return quality.validate_until_error(checked, broadcast_rows=d.broadcast_rows)


def validate_not_null(spark: SparkSession, base_dir: str, field: str = "account_id") -> DataFrame:
    records = SwipeData(spark, base_dir).records
    return records.select("file", "sheet", "row_no", quality.not_null_check(records, field).alias("passed"))


def validate_in_range(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 20000) -> DataFrame:
    d = SwipeData(spark, base_dir)
    rows = sheets.filter_numeric_rows(d.punch_rows, broadcast_rows=d.broadcast_rows)
    return rows.select("file", "sheet", "row_no", quality.in_range_check(rows, "seq_value", lo, hi).alias("passed"))


def validate_chain(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 20000) -> DataFrame:
    """Stages: account present; running number in [lo, hi] (non-numeric counts as missing); swipe rules."""
    checked = SwipeData(spark, base_dir).checked
    seq = quality.decimal_value("seq_no")
    stages = [
        quality.not_null_check(checked, "account_id"),
        quality.in_range_check(checked, "seq_no", lo, hi, value=seq),
        F.size(quality.ERRORS) == 0,
    ]
    return quality.chain_counts(checked, stages)


# Gate direction is one of the two reader states, or left empty by the reader.
KNOWN_DIRECTIONS = ["進", "出"]


def validate_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caller-rule example: a swipe's direction cell, when present, must be a known reader state."""
    records = SwipeData(spark, base_dir).records
    d = F.col("direction")
    checked = quality.validate_custom(
        records, d.isNull() | d.isin(*KNOWN_DIRECTIONS), "direction must be 進 or 出 when present"
    )
    return checked.select(
        "file", "sheet", "row_no", "direction",
        (F.size(quality.ERRORS) == 0).alias("passed"),
        F.get(quality.ERRORS, 0).getField("field").alias("field"),
        F.get(quality.ERRORS, 0).getField("error").alias("error"),
    )


# ---------------------------------------------------------------- roster and drivers


def scan_sheet_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).roster_table.select(
        "file", "sheet", "row_no", "shift_class", "emp_id", "name", "account_id", "shift_id"
    )


def validate_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).valid_roster


def roster_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).lines


def roster_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return punches.roster_conflicts(SwipeData(spark, base_dir).valid_roster)


def load_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).driver_keys


def validate_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_drivers(SwipeData(spark, base_dir).driver_list)


def drop_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    return drivers.drop_empty(SwipeData(spark, base_dir).driver_list)


def union_sources(spark: SparkSession, base_dir: str, strategy: str = "concat") -> DataFrame:
    from timeclerk.operators.sets import union_sources as union

    d = SwipeData(spark, base_dir)
    roster = d.roster_table.select("file", "sheet", "row_no", "shift_class", "emp_id", "name", "account_id", "shift_id")
    return union([roster, quality.validate_drivers(d.driver_list)], strategy)


# ---------------------------------------------------------------- integration


def integrate_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).integrated.select(*INTEGRATED_COLUMNS)


def flag_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return SwipeData(spark, base_dir).flagged.select(*INTEGRATED_COLUMNS, "is_driver")


def daily_punch_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return punches.daily_punch_stats(SwipeData(spark, base_dir).day_stats)


def punch_times_wide(spark: SparkSession, base_dir: str, width: int | None = DEFAULT_WIDE_COLUMNS) -> DataFrame:
    return punches.punch_times_wide(SwipeData(spark, base_dir).integrated, width)


def punch_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return punches.punch_sequence(SwipeData(spark, base_dir).compact)


def duplicate_swipes(spark: SparkSession, base_dir: str) -> DataFrame:
    return punches.duplicate_swipes(SwipeData(spark, base_dir).valid)


def approx_daily_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return punches.approx_daily_headcount(SwipeData(spark, base_dir).valid)


def unrostered_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir)
    return punches.unrostered_accounts(d.valid, d.lines, d.broadcast_rows)


def export_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export workbook: sheets, worksheet rows, data rows, valid swipes and their date range."""
    from timeclerk.operators.exports import export_file_stats as stats

    d = SwipeData(spark, base_dir)
    return stats(d.punch_rows, d.checked)


# ---------------------------------------------------------------- attendance


def available_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.available_dates(SwipeData(spark, base_dir).day_stats)


def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.date_spine(SwipeData(spark, base_dir).valid)


def daily_punches(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return attendance.daily_punches(SwipeData(spark, base_dir).integrated, day)


def employee_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.employee_directory(SwipeData(spark, base_dir).day_stats)


def search_employees(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Identities with `term` in their card, account, name or class, found through an index of the swiping ones."""
    index = employee_search.employee_index(SwipeData(spark, base_dir).swiping_identities)
    return employee_search.find_employees(staged(index, "swipes", "employee_index"), term)


def attendance_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir, stage=True)
    return attendance.attendance_calendar(d.integrated, d.attended_months)


def attendance_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir, stage=True)
    return attendance.attendance_sheet(attendance.attendance_calendar(d.integrated, d.attended_months))


def attendance_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir, stage=True)
    return attendance.attendance_totals(d.attended_months, d.driver_keys, broadcast_rows=d.broadcast_rows)


def employee_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir, stage=True)
    return attendance.employee_attendance(d.attended_months, d.driver_keys, broadcast_rows=d.broadcast_rows)


def daily_totals(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    d = SwipeData(spark, base_dir)
    return attendance.daily_totals(d.flagged_day_stats, day)


def absence_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir, stage=True)
    return attendance.absence_streaks(d.day_stats, *d.bounds)


def attendance_rate_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    d = SwipeData(spark, base_dir, stage=True)
    return attendance.attendance_rate_by_class(d.day_stats, *d.bounds)


# ---------------------------------------------------------------- night meal


def night_meal_days(spark: SparkSession, base_dir: str, threshold: str = allowance.NIGHT_MEAL_THRESHOLD) -> DataFrame:
    return allowance.night_meal_days(SwipeData(spark, base_dir).flagged_day_stats, threshold)


def night_meal_summary(spark: SparkSession, base_dir: str, threshold: str = allowance.NIGHT_MEAL_THRESHOLD) -> DataFrame:
    days = allowance.night_meal_days(SwipeData(spark, base_dir).flagged_day_stats, threshold)
    return allowance.night_meal_summary(days)


def night_meal_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return allowance.night_meal_totals(night_meal_summary(spark, base_dir))


# ---------------------------------------------------------------- work segments


def _matched_days(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = tables.read_table(spark, base_dir, tables.SHIFT_RULES)
    return shifts.matched_days(SwipeData(spark, base_dir, merge_exports=True).compact, rules)


def shift_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's swipes paired into segments and matched to the class's segment rules."""
    return shifts.shift_segments(_matched_days(spark, base_dir)).drop("previous_out")


def rest_gap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rest between consecutive segments of a day, flagged when under thirty minutes."""
    return shifts.rest_gap_check(shifts.shift_segments(_matched_days(spark, base_dir)))


def segment_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late, early, short, open and missing segments and short rests, with severity."""
    return shifts.segment_anomalies(_matched_days(spark, base_dir))


def overtime_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular, overtime and rate-weighted overtime hours per employee and day."""
    return shifts.overtime_hours(shifts.shift_segments(_matched_days(spark, base_dir)))


# ---------------------------------------------------------------- payroll


def night_meal_corrections(spark: SparkSession, base_dir: str, pay_day: int = 10) -> DataFrame:
    """Night-meal days still owed for paid months, because their swipes came in later exports."""
    d = SwipeData(spark, base_dir)
    valid = quality.typed_punches(d.checked, extra=["modified"])
    return payroll.night_meal_corrections(valid, d.lines, pay_day, broadcast_rows=d.broadcast_rows)


def payroll_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's attendance days, night-meal days, overtime and leave deductions per month."""
    d = SwipeData(spark, base_dir, stage=True, merge_exports=True)
    rules = tables.read_table(spark, base_dir, tables.SHIFT_RULES)
    overtime = shifts.overtime_hours(shifts.shift_segments(shifts.matched_days(d.compact, rules)))
    meals = allowance.night_meal_days(d.flagged_day_stats)
    leave = LeaveData(spark, base_dir, swipes=d).summary
    return payroll.payroll_month(d.day_stats, meals, overtime, leave)


# ---------------------------------------------------------------- people


def person_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind every account id, found through shared card numbers."""
    d = SwipeData(spark, base_dir)
    drivers_listed = quality.validate_drivers(d.driver_list)
    return persons.person_accounts([d.valid, drivers_listed], d.valid_roster)


def unexplained_absences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee and month: workdays attended, on leave, and missed without any leave."""
    d = SwipeData(spark, base_dir, stage=True)
    return persons.unexplained_absences(d.lines, d.day_stats, LeaveData(spark, base_dir).days, d.bounds)
