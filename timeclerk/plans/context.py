"""Shared building blocks of the swipe and leave jobs over one data set folder.

`SwipeData` and `LeaveData` assemble the lazy plans every report starts from
(scan, check, validate, integrate), so each report is one Spark plan over the
raw tables and repeated use inside a job can be cached or written once.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS
from timeclerk.plans.workspace import run_dir
from timeclerk.operators import attendance, deductions, leave, punches, quality
from timeclerk.sources import drivers, sheets, tables


def staged(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and read it back.

    Reports that use a table several times then read this copy instead of
    parsing the exports again, and a lost executor recomputes from it rather
    than from the raw rows.  `workspace.clear_runs` deletes the copies once the
    reports have been used.
    """
    path = os.path.join(run_dir(df.sparkSession, job), name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class SwipeData:
    """Swipe exports, roster and driver list of one data set folder.

    With `stage`, what reports read more than once is written once and read
    back: one row per account and day (with its distinct times only where a
    report lists them), the swiping accounts, and the roster lines.  The swipes
    themselves are never copied.  Otherwise everything stays one lazy plan.
    With `merge_exports`, swipes repeated by overlapping exports count once in
    the day rows, as working hours need it.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        accept_hhmm: bool = False,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        with_drivers: bool = True,
        stage: bool = False,
        merge_exports: bool = False,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.merge_exports = merge_exports
        self.accept_hhmm = accept_hhmm
        self.broadcast_rows = broadcast_rows
        self.with_drivers = with_drivers
        self.stage = stage

    # raw tables
    @cached_property
    def punch_rows(self) -> DataFrame:
        return tables.punch_rows(self.spark, self.base_dir)

    @cached_property
    def roster_rows(self) -> DataFrame:
        return tables.roster_rows(self.spark, self.base_dir)

    @cached_property
    def driver_list(self) -> DataFrame | None:
        return tables.driver_list(self.spark, self.base_dir) if self.with_drivers else None

    # swipes
    @cached_property
    def records(self) -> DataFrame:
        return sheets.scan_paged_export(self.punch_rows, broadcast_rows=self.broadcast_rows)

    @cached_property
    def checked(self) -> DataFrame:
        return quality.check_punches(self.records, self.accept_hhmm)

    @cached_property
    def valid(self) -> DataFrame:
        return quality.typed_punches(self.checked)

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        return staged(df, "swipes", name) if self.stage else df

    @cached_property
    def day_times(self) -> DataFrame:
        """Per account and day: the distinct times with their swipe counts, and the day's figures."""
        return self._staged(punches.day_time_counts(self.valid, self.merge_exports), "day_times")

    @cached_property
    def days(self) -> DataFrame:
        """Per account and day: first and last swipe and the swipe count."""
        if "day_times" in self.__dict__:
            return self.day_times.drop("time_counts")
        return self._staged(punches.day_stats(self.valid), "days")

    # roster and drivers
    @cached_property
    def roster_table(self) -> DataFrame:
        return sheets.scan_sheet_table(self.roster_rows, broadcast_rows=self.broadcast_rows)

    @cached_property
    def valid_roster(self) -> DataFrame:
        return quality.validate_roster(self.roster_table)

    @cached_property
    def lines(self) -> DataFrame:
        return self._staged(punches.roster_lines(self.valid_roster), "roster_lines")

    @cached_property
    def driver_keys(self) -> DataFrame:
        return drivers.load_drivers(self.driver_list, self.spark)

    # integration
    @cached_property
    def compact(self) -> DataFrame:
        return punches.attach_roster(self.day_times, self.lines, self.broadcast_rows)

    @cached_property
    def integrated(self) -> DataFrame:
        return punches.listed_times(self.compact)

    @cached_property
    def day_stats(self) -> DataFrame:
        return punches.attach_roster(self.days, self.lines, self.broadcast_rows)

    @cached_property
    def flagged(self) -> DataFrame:
        return punches.flag_drivers(self.integrated, self.driver_keys, broadcast_rows=self.broadcast_rows)

    @cached_property
    def flagged_day_stats(self) -> DataFrame:
        return punches.flag_drivers(self.day_stats, self.driver_keys, broadcast_rows=self.broadcast_rows)

    @cached_property
    def swiping_identities(self) -> DataFrame:
        """Roster identities of every account with a valid swipe (a distinct combined map-side)."""
        accounts = self.days if "days" in self.__dict__ else self.valid
        accounts = self._staged(accounts.select("account_id").distinct(), "accounts")
        return punches.attach_roster(accounts, self.lines, self.broadcast_rows)

    @cached_property
    def attended_months(self) -> DataFrame:
        """The days with swipes of every identity, one row of bits a month."""
        found = self.__dict__
        days = self.days if "day_times" in found or "days" in found else self.valid
        months = attendance.attended_months(days, ["account_id"])
        return self._staged(punches.attach_roster(months, self.lines, self.broadcast_rows), "attended_months")

    @cached_property
    def bounds(self):
        """First and last swipe date, from the day rows the report uses anyway."""
        return attendance.date_bounds(self.day_times if "day_times" in self.__dict__ else self.days)


class LeaveData:
    """Leave grids of one data set folder, optionally with the swipe data for class lookups."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        swipes: SwipeData | None = None,
        with_drivers: bool = True,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.swipes = swipes
        self.with_drivers = with_drivers
        self.broadcast_rows = broadcast_rows

    @cached_property
    def rows(self) -> DataFrame:
        return tables.leave_rows(self.spark, self.base_dir)

    @cached_property
    def layout(self) -> DataFrame:
        return leave.leave_file_layout(self.rows)

    @cached_property
    def grid(self) -> DataFrame:
        return leave.fill_down(self.rows, self.layout, self.broadcast_rows)

    @cached_property
    def cells(self) -> DataFrame:
        return leave.with_entries(leave.leave_grid_cells(self.grid))

    @cached_property
    def entries(self) -> DataFrame:
        return leave.leave_entries(self.cells)

    @cached_property
    def typed(self) -> DataFrame:
        return leave.typed_entries(self.entries)

    @cached_property
    def days(self) -> DataFrame:
        return leave.leave_days(self.typed)

    @cached_property
    def priced(self) -> DataFrame:
        return deductions.leave_deductions(self.days)

    @cached_property
    def lookup(self) -> DataFrame | None:
        if self.swipes is None:
            return None
        return deductions.class_lookup(self.swipes.swiping_identities)

    @cached_property
    def enriched(self) -> DataFrame:
        return deductions.enrich_leave(self.priced, self.lookup, self.broadcast_rows)

    @cached_property
    def driver_emp_keys(self) -> DataFrame:
        listing = tables.driver_list(self.spark, self.base_dir) if self.with_drivers else None
        return drivers.load_drivers(listing, self.spark, key="emp_id")

    @cached_property
    def summary(self) -> DataFrame:
        return deductions.leave_monthly_summary(self.enriched, self.driver_emp_keys, self.broadcast_rows)

    @cached_property
    def rejects(self) -> DataFrame:
        return (
            leave.leave_file_rejects(self.layout)
            .unionByName(leave.past_month_end(self.grid))
            .unionByName(leave.amount_over_max(self.entries))
        )
