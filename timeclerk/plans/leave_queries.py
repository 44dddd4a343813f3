"""Reports over the monthly leave grids of a data set folder.

Each function takes (spark, base_dir) and returns one lazy DataFrame.  Reports
that need a shift class per employee read it from the integrated swipes of the
same folder; without swipe data the class is '-'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeclerk.operators import deductions, leave
from timeclerk.plans.context import LeaveData, SwipeData

ENTRY_KEY = ["file", "row_no", "day", "entry_no"]
# The search term used when none is given.
DEFAULT_TERM = "00001"
RECORD_KEY = ["file", "row_no", "cell_day", "entry_no", "date"]


def _leave(spark: SparkSession, base_dir: str, with_swipes: bool = False) -> LeaveData:
    swipes = SwipeData(spark, base_dir, stage=True) if with_swipes else None
    return LeaveData(spark, base_dir, swipes=swipes)


def leave_sheet_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return leave.leave_sheet_periods(_leave(spark, base_dir).layout)


def fill_down(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).grid.select("file", "row_no", "emp_id", "name", "filled_emp", "filled_name")


def leave_grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).cells.select(
        "file", "period", "row_no", "day", "emp_id", "name", "cell_date", "cell_text"
    )


def leave_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).entries.select(
        *ENTRY_KEY, "emp_id", "name", "cell_date", "raw_label", "amount", "cell_text"
    )


def leave_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).typed.select(*ENTRY_KEY, "label", "leave_type")


def leave_rest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).typed.select(*ENTRY_KEY, "rest_days")


def leave_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).days


def leave_unparsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return leave.leave_unparsed(_leave(spark, base_dir).cells)


def leave_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).rejects


def leave_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return leave.leave_overlaps(_leave(spark, base_dir).days)


def leave_deductions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir).priced.select(
        *RECORD_KEY, "period", "emp_id", "name", "leave_type", "leave_day", "deduction"
    )


def enrich_leave(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir, with_swipes=True).enriched.select(
        *RECORD_KEY, "emp_id", "shift_class", "deduction"
    )


def search_leave_employees(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Distinct (emp_id, name) of the priced leave records that contain `term`."""
    employees = _leave(spark, base_dir).priced.where("emp_id IS NOT NULL AND name IS NOT NULL").select("emp_id", "name")
    return deductions.search_leave_employees(employees.distinct(), term)


def leave_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return deductions.leave_detail(_leave(spark, base_dir).priced)


def leave_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _leave(spark, base_dir, with_swipes=True).summary


def leave_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return deductions.leave_totals(_leave(spark, base_dir).priced)


def leave_deduction_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return deductions.leave_deduction_rollup(_leave(spark, base_dir, with_swipes=True).summary)


def leave_punch_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _leave(spark, base_dir, with_swipes=True)
    return deductions.leave_punch_conflicts(d.days, d.swipes.day_stats)

