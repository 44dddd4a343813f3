"""Reports against their reference SQL (DuckDB over the same raw tables), row for row and type for type."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from tests.conftest import data_dir
from timeclerk.plans import leave_queries, reference_sql, swipe_queries

PAIRS = {
    "validate_punches": (swipe_queries.validate_punches, reference_sql.VALID_SWIPES_SQL),
    "validation_summary": (swipe_queries.validation_summary, reference_sql.SWIPE_VALIDATION_SUMMARY_SQL),
    "roster_lines": (swipe_queries.roster_lines, reference_sql.ROSTER_LINES_SQL),
    "integrate_punches": (swipe_queries.integrate_punches, reference_sql.INTEGRATED_SWIPES_SQL),
    "flag_drivers": (swipe_queries.flag_drivers, reference_sql.DRIVER_FLAGS_SQL),
    "daily_punch_stats": (swipe_queries.daily_punch_stats, reference_sql.DAY_STATS_SQL),
    "available_dates": (swipe_queries.available_dates, reference_sql.DATES_WITH_ROWS_SQL),
    "date_spine": (swipe_queries.date_spine, reference_sql.SWIPE_DATE_SPINE_SQL),
    "employee_directory": (swipe_queries.employee_directory, reference_sql.IDENTITY_DIRECTORY_SQL),
    "night_meal_days": (swipe_queries.night_meal_days, reference_sql.NIGHT_MEAL_DAYS_SQL),
    "night_meal_summary": (swipe_queries.night_meal_summary, reference_sql.NIGHT_MEAL_MONTHLY_SQL),
    "night_meal_totals": (swipe_queries.night_meal_totals, reference_sql.NIGHT_MEAL_TOTALS_SQL),
    "duplicate_swipes": (swipe_queries.duplicate_swipes, reference_sql.REPEATED_SWIPES_SQL),
    "unrostered_accounts": (swipe_queries.unrostered_accounts, reference_sql.UNROSTERED_SQL),
    "attendance_calendar": (swipe_queries.attendance_calendar, reference_sql.GAP_FILLED_CALENDAR_SQL),
    "leave_sheet_periods": (leave_queries.leave_sheet_periods, reference_sql.LEAVE_PERIODS_SQL),
    "leave_grid_cells": (leave_queries.leave_grid_cells, reference_sql.LEAVE_CELLS_SQL),
    "leave_entries": (leave_queries.leave_entries, reference_sql.LEAVE_ENTRY_PAIRS_SQL),
    "leave_days": (leave_queries.leave_days, reference_sql.LEAVE_RECORDS_SQL),
    "leave_deductions": (leave_queries.leave_deductions, reference_sql.PRICED_LEAVE_SQL),
    "leave_totals": (leave_queries.leave_totals, reference_sql.LEAVE_PERIOD_TOTALS_SQL),
    "scan_paged_export": (swipe_queries.scan_paged_export, reference_sql.SWIPE_RECORDS_SQL),
    "normalize_roc_dates": (swipe_queries.normalize_roc_dates, reference_sql.NORMALIZED_DATES_SQL),
    "normalize_clock_times": (swipe_queries.normalize_clock_times, reference_sql.NORMALIZED_TIMES_SQL),
    "rejects_by_file": (swipe_queries.rejects_by_file, reference_sql.REJECTS_PER_FILE_SQL),
    "export_file_stats": (swipe_queries.export_file_stats, reference_sql.EXPORT_FILE_FIGURES_SQL),
    "scan_sheet_table": (swipe_queries.scan_sheet_table, reference_sql.ROSTER_TABLE_SQL),
    "validate_roster": (swipe_queries.validate_roster, reference_sql.VALID_ROSTER_SQL),
    "roster_conflicts": (swipe_queries.roster_conflicts, reference_sql.ROSTER_CONFLICTS_SQL),
    "load_drivers": (swipe_queries.load_drivers, reference_sql.DRIVER_KEYS_SQL),
    "validate_drivers": (swipe_queries.validate_drivers, reference_sql.VALID_DRIVERS_SQL),
    "punch_sequence": (swipe_queries.punch_sequence, reference_sql.PUNCH_POSITIONS_SQL),
    "punch_times_wide": (swipe_queries.punch_times_wide, reference_sql.WIDE_TIMES_SQL),
    "daily_punches": (swipe_queries.daily_punches, reference_sql.ONE_DAY_ROWS_SQL),
    "daily_totals": (swipe_queries.daily_totals, reference_sql.ONE_DAY_TOTALS_SQL),
    "search_employees": (swipe_queries.search_employees, reference_sql.IDENTITY_SEARCH_SQL),
    "attendance_sheet": (swipe_queries.attendance_sheet, reference_sql.PRINT_SHEET_SQL),
    "attendance_totals": (swipe_queries.attendance_totals, reference_sql.CALENDAR_FIGURES_SQL),
    "employee_attendance": (swipe_queries.employee_attendance, reference_sql.EMPLOYEE_FIGURES_SQL),
    "attendance_rate_by_class": (swipe_queries.attendance_rate_by_class, reference_sql.CLASS_RATES_SQL),
    "absence_streaks": (swipe_queries.absence_streaks, reference_sql.ABSENCE_RUNS_SQL),
    "fill_down": (leave_queries.fill_down, reference_sql.GRID_FILL_SQL),
    "leave_types": (leave_queries.leave_types, reference_sql.LEAVE_LABELS_SQL),
    "leave_rest_days": (leave_queries.leave_rest_days, reference_sql.LEAVE_REST_SQL),
    "leave_unparsed": (leave_queries.leave_unparsed, reference_sql.UNREADABLE_CELLS_SQL),
    "leave_overlaps": (leave_queries.leave_overlaps, reference_sql.SAME_DAY_LEAVE_SQL),
    "leave_detail": (leave_queries.leave_detail, reference_sql.LEAVE_LINES_SQL),
    "enrich_leave": (leave_queries.enrich_leave, reference_sql.CLASS_ENRICHED_LEAVE_SQL),
    "leave_monthly_summary": (leave_queries.leave_monthly_summary, reference_sql.MONTHLY_LEAVE_SUMMARY_SQL),
    "leave_deduction_rollup": (leave_queries.leave_deduction_rollup, reference_sql.DEDUCTION_ROLLUP_SQL),
    "leave_punch_conflicts": (leave_queries.leave_punch_conflicts, reference_sql.LEAVE_SWIPE_CONFLICTS_SQL),
    "leave_rejects": (leave_queries.leave_rejects, reference_sql.LEAVE_PROBLEMS_SQL),
}

DUCK_TO_SPARK = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date", "BOOLEAN": "boolean",
                 "VARCHAR[]": "array<string>", "DECIMAL(18,6)": "decimal(18,6)", "DOUBLE": "double",
                 "INTEGER[]": "array<int>", "TIMESTAMP": "timestamp_ntz"}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    for t in ("punch_sheet_rows", "roster_sheet_rows", "leave_sheet_rows", "driver_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_reference_sql(spark, folder, name):
    report, sql = PAIRS[name]
    cur = _duck(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    df = report(spark, folder)
    assert df.columns == cols
    assert [f.dataType.simpleString() for f in df.schema.fields] == [DUCK_TO_SPARK[str(d[1])] for d in cur.description]
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert got == expected
