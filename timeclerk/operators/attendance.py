"""Attendance views over integrated day rows: date lists, the gap-filled calendar and its figures.

The calendar is identities x days by definition, so it is generated per
identity with `explode(sequence(first, last))`, where the two bounds of the
swipe dates are scalar subqueries (Spark evaluates them once, merged into one
aggregation), never with a cross join.

Who swiped when fits in a small table (`attended_months`): one row per identity and
month, whose integer has bit d - 1 set if there are swipes on day d.  The calendar finds
its missing days there, and its totals and per-employee figures need nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.functions.dates import (
    matches_day,
    mm_dd,
    weekday_sunday0,
    weekday_zh_sunday_first,
)
from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS
from timeclerk.operators.punches import IDENTITY, flag_drivers

DRIVER_MARK = " (司機)"  # appended to a driver's name in employee listings
PRINT_EMPTY = "－"  # U+FF0D, printed where a day has no swipes


# ---------------------------------------------------------------- dates


def date_bounds(valid: DataFrame) -> tuple[Column, Column]:
    """Earliest and latest swipe date as lazy scalar subqueries (null without swipes)."""
    return valid.agg(F.min("punch_date")).scalar(), valid.agg(F.max("punch_date")).scalar()


def _as_col(d: Column | dt.date | None) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def date_spine(valid: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest swipe date, with its weekday (Sunday 0)."""
    bounds = valid.agg(F.min("punch_date").alias("lo"), F.max("punch_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select("date", weekday_sunday0("date").alias("weekday"), weekday_zh_sunday_first("date").alias("weekday_zh"))


def available_dates(integrated: DataFrame) -> DataFrame:
    """Dates with integrated rows, their row count and display label, e.g. '02-12 (週三) - 2筆'."""
    per_day = integrated.groupBy("punch_date").agg(F.count(F.lit(1)).alias("row_count"))
    label = F.concat(
        mm_dd("punch_date"), F.lit(" (週"), weekday_zh_sunday_first("punch_date"), F.lit(") - "),
        F.col("row_count").cast("string"), F.lit("筆"),
    )
    return per_day.select("punch_date", mm_dd("punch_date").alias("mm_dd"), "row_count", label.alias("label"))


def daily_punches(integrated: DataFrame, day: str) -> DataFrame:
    """Integrated rows of one day (full date, or MM-DD in any year) with times as text."""
    return integrated.filter(matches_day("punch_date", day)).select(
        "account_id", "emp_id", "name", "shift_class", "punch_date",
        F.array_join(F.array_sort("punch_times"), ", ").alias("times_text"),
        F.size("punch_times").cast("int").alias("punch_count"),
    )


def employee_directory(integrated: DataFrame) -> DataFrame:
    """Distinct identities of the integrated rows, with how many rows each has."""
    return integrated.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- calendar


def identities(integrated: DataFrame) -> DataFrame:
    return integrated.select(*IDENTITY).distinct()


def attended_months(days: DataFrame, keys: Sequence[str] = IDENTITY) -> DataFrame:
    """Per combination of `keys` and month: `month` (its first day) and `days`, with bit d - 1 set for swipes on day d.

    `days` is any table with `keys` and punch_date, repeated dates included: swipes, day rows
    or integrated rows.  Rows are combined before they are shuffled, to one integer a month.
    """
    bit = F.expr("shiftleft(1, day(punch_date) - 1)")
    return days.groupBy(*keys, F.trunc("punch_date", "month").alias("month")).agg(F.bit_or(bit).alias("days"))


def attended_bounds(months: DataFrame) -> tuple[Column, Column]:
    """First and last day with swipes in `attended_months`, as lazy scalar subqueries (null without swipes)."""
    days = F.col("days")
    lowest, highest = F.bit_count(days.bitwiseAND(-days) - 1), F.length(F.bin(days)) - 1
    return months.agg(F.min(F.date_add("month", lowest))).scalar(), months.agg(F.max(F.date_add("month", highest))).scalar()


def attendance_calendar(integrated: DataFrame, months: DataFrame) -> DataFrame:
    """Every identity that ever swiped, on every day from the first to the last with swipes.

    `months` are the `attended_months` of `integrated`.  Days with swipes are the integrated
    rows themselves (times joined by ', '); the other days, whose bits are not set, get ''
    and 0.  The time lists are never shuffled and no join is needed.  Rostered people who
    never swiped are absent.
    """
    present = integrated.select(
        *IDENTITY, F.col("punch_date").alias("date"),
        F.array_join("punch_times", ", ").alias("times_text"), F.size("punch_times").cast("int").alias("punch_count"),
    )
    first, last = attended_bounds(months)
    known = months.groupBy(*IDENTITY).agg(F.map_from_entries(F.collect_list(F.struct("month", "days"))).alias("_known"))
    spans = known.withColumns({"_first": first, "_last": last}).withColumn(
        "_month", F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH")))
    )
    spans = spans.withColumn("_days", F.coalesce(F.try_element_at("_known", F.col("_month")), F.lit(0)))
    in_month = F.sequence(F.greatest("_month", "_first"), F.least(F.last_day("_month"), "_last"))
    gaps = spans.select(
        *IDENTITY, F.explode(F.filter(in_month, lambda d: F.getbit("_days", F.day(d) - 1) == 0)).alias("date"),
        F.lit("").alias("times_text"), F.lit(0).alias("punch_count"),
    )
    return present.unionByName(gaps).select(
        *IDENTITY, "date", weekday_zh_sunday_first("date").alias("weekday_zh"), "times_text", "punch_count",
    )


def attendance_sheet(calendar: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Calendar rows banded by swipe count, with the print-form date and times, plus `extra` columns."""
    n = F.col("punch_count")
    band = F.when(n == 0, "none").when(n <= 2, "low").otherwise("normal")
    times = F.when((F.col("times_text") == "") | (n == 0), F.lit(PRINT_EMPTY)).otherwise(
        F.replace(F.col("times_text"), F.lit(", "), F.lit(" | "))
    )
    return calendar.select(
        "account_id", "shift_class", "date", band.alias("band"), mm_dd("date").alias("print_date"),
        times.alias("print_times"), *extra,
    )


def _spine_days(first: Column | dt.date | None, last: Column | dt.date | None) -> Column:
    return F.coalesce(F.datediff(_as_col(last), _as_col(first)) + 1, F.lit(0))


def attendance_totals(
    months: DataFrame, driver_keys: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Headline figures of the calendar, computed from the `attended_months` of its identities.

    employee_count: distinct non-null emp_id; calendar_rows: identities x days;
    first and last date; driver_accounts: distinct calendar accounts that are
    driver keys.
    """
    first, last = attended_bounds(months)
    ids = flag_drivers(identities(months), driver_keys, broadcast_rows=broadcast_rows)
    agg = ids.agg(
        F.count_distinct("emp_id").alias("employee_count"),
        F.count(F.lit(1)).alias("_ids"),
        F.count_distinct(F.when(F.col("is_driver"), F.col("account_id"))).alias("driver_accounts"),
    )
    return agg.select(
        "employee_count", (F.col("_ids") * _spine_days(first, last)).cast("bigint").alias("calendar_rows"),
        first.alias("first_date"), last.alias("last_date"), "driver_accounts",
    )


def employee_attendance(
    months: DataFrame, driver_keys: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per non-null emp_id: accounts, names (driver-marked), classes, rows with swipes and all rows.

    Each bit set in `months` (the `attended_months` of all identities) is one calendar row
    with swipes, and every identity has one calendar row per spine day, so both counts come
    without building the calendar.
    """
    days = _spine_days(*attended_bounds(months))
    per_identity = months.filter(F.col("emp_id").isNotNull()).groupBy(*IDENTITY).agg(
        F.sum(F.bit_count("days")).alias("present")
    )
    flagged = flag_drivers(per_identity, driver_keys, broadcast_rows=broadcast_rows)
    per_emp = flagged.groupBy("emp_id").agg(
        F.collect_set("account_id").alias("_accounts"),
        F.collect_set("shift_class").alias("_classes"),
        F.collect_list(F.struct("name", "is_driver")).alias("_names"),
        F.sum("present").alias("rows_with_punches"),
        (F.count(F.lit(1)) * days).cast("bigint").alias("total_rows"),
    )
    names = F.array_distinct(F.transform(F.filter("_names", lambda x: x.getField("name").isNotNull()),
                                         lambda x: x.getField("name")))
    shown = F.transform(
        names,
        lambda n: F.when(
            F.exists("_names", lambda x: (x.getField("name") == n) & x.getField("is_driver")),
            F.concat(n, F.lit(DRIVER_MARK)),
        ).otherwise(n),
    )
    return per_emp.select(
        "emp_id",
        F.array_join(F.array_sort("_accounts"), "、").alias("accounts"),
        F.array_join(F.array_sort(shown), "、").alias("names"),
        F.array_join(F.array_sort("_classes"), "、").alias("classes"),
        F.col("rows_with_punches").cast("bigint").alias("rows_with_punches"),
        "total_rows",
    )


def absence_streaks(
    integrated: DataFrame, first: Column | dt.date | None, last: Column | dt.date | None
) -> DataFrame:
    """Per (account, class): runs of consecutive calendar days without swipes.

    The present dates of an identity (at most one per spine day) are sorted in
    one array; every gap between neighbours, and before the first and after
    the last, is a run.  gap_runs counts them, longest_gap_days is the longest
    (0 when none) and longest_gap_start its first date, earliest on ties.
    """
    per = integrated.groupBy("account_id", "shift_class").agg(
        F.array_sort(F.collect_set("punch_date")).alias("_d")
    )
    per = per.withColumn(
        "_b", F.concat(F.array(F.date_sub(_as_col(first), 1)), F.col("_d"), F.array(F.date_add(_as_col(last), 1)))
    )
    bounds = F.col("_b")
    n = F.size(bounds)
    gaps = F.filter(
        F.zip_with(
            F.slice(bounds, 1, n - 1), F.slice(bounds, 2, n - 1),
            lambda a, b: F.struct((F.datediff(b, a) - 1).alias("len"), F.date_add(a, 1).alias("start")),
        ),
        lambda g: g.getField("len") > 0,
    )
    longest = F.coalesce(F.array_max(F.transform(gaps, lambda g: g.getField("len"))), F.lit(0))
    with_gaps = per.select("account_id", "shift_class", gaps.alias("_g"), longest.alias("_max"))
    start = F.array_min(F.transform(F.filter("_g", lambda g: g.getField("len") == F.col("_max")),
                                    lambda g: g.getField("start")))
    return with_gaps.select(
        "account_id", "shift_class",
        F.size("_g").cast("bigint").alias("gap_runs"),
        F.col("_max").cast("bigint").alias("longest_gap_days"),
        start.alias("longest_gap_start"),
    )


def attendance_rate_by_class(
    integrated: DataFrame, first: Column | dt.date | None, last: Column | dt.date | None
) -> DataFrame:
    """Per shift class and spine day: identities of the class, how many swiped, and the share."""
    classed = integrated.filter(F.col("shift_class").isNotNull())
    sizes = identities(classed).groupBy("shift_class").agg(F.count(F.lit(1)).alias("identities"))
    grid = sizes.withColumn("date", F.explode(F.sequence(_as_col(first), _as_col(last))))
    present = classed.groupBy("shift_class", F.col("punch_date").alias("date")).agg(
        F.count_if(F.col("punch_count") > 0).alias("present")
    )
    out = grid.join(present, ["shift_class", "date"], "left")
    p = F.coalesce("present", F.lit(0)).cast("bigint")
    return out.select(
        "shift_class", "date", "identities", p.alias("present"),
        (p.cast("double") / F.col("identities").cast("double")).alias("rate"),
    )


# ---------------------------------------------------------------- one-day figures


def daily_totals(flagged: DataFrame, day: str) -> DataFrame:
    """For one day: rows, distinct classes and driver rows overall, plus rows per class.

    The total row always exists (zeros for a day without rows); class_count is
    only on the total row.
    """
    rows = flagged.filter(matches_day("punch_date", day))
    total = rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("shift_class").alias("class_count"),
        F.count_if("is_driver").alias("driver_rows"),
    ).select(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("shift_class"),
             "row_count", "class_count", "driver_rows")
    per_class = rows.groupBy("shift_class").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("is_driver").alias("driver_rows"),
    ).select(F.lit(False).alias("is_total"), "shift_class", "row_count",
             F.lit(None).cast("bigint").alias("class_count"), "driver_rows")
    return total.unionByName(per_class)


__all__ = [
    "absence_streaks", "attendance_calendar", "attendance_rate_by_class", "attendance_sheet",
    "attendance_totals", "attended_bounds", "attended_months", "available_dates", "daily_punches", "daily_totals", "date_bounds", "date_spine",
    "employee_attendance", "employee_directory", "identities",
]
