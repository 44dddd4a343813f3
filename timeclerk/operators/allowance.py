"""Night-meal allowance: days whose last swipe is after a threshold, and monthly summaries.

Only the last swipe of a day matters, so these operators work from the
integrated day statistics (first, last, count) and never need the time lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Threshold in force for the allowance: a last swipe strictly after 21:00:00.
NIGHT_MEAL_THRESHOLD = "21:00:00"
MONTH_SUFFIX = "月"  # month label suffix, e.g. '02月'

SUMMARY_KEY = ["shift_class", "emp_id", "account_id", "name", "year", "month"]


def night_meal_days(flagged_days: DataFrame, threshold: str = NIGHT_MEAL_THRESHOLD) -> DataFrame:
    """Integrated rows with a class whose last swipe is strictly after `threshold`.

    Times are zero-padded HH:MM:SS text, so text comparison is time order.
    Unrostered accounts (null class) never qualify; an account in two classes
    can qualify once per class.
    """
    last = F.col("last_time")
    return flagged_days.filter(F.col("shift_class").isNotNull() & (last > F.lit(threshold))).select(
        "shift_class", "emp_id", "account_id", "name", "punch_date",
        F.year("punch_date").alias("year"), F.month("punch_date").alias("month"),
        F.dayofmonth("punch_date").alias("day"), last.alias("last_time"), "is_driver",
    )


def night_meal_summary(meal_days: DataFrame) -> DataFrame:
    """Per class, employee, account, name and month: the allowance days and which days.

    days_text lists two-digit days ascending, e.g. '10, 12'; month_label is
    '02月'.  A group holds at most one row per calendar day, so its lists are
    bounded by 31 entries.
    """
    return meal_days.groupBy(*SUMMARY_KEY).agg(
        F.count_distinct("punch_date").alias("meal_days"),
        F.array_join(F.array_sort(F.collect_set(F.lpad(F.col("day").cast("string"), 2, "0"))), ", ").alias(
            "days_text"
        ),
        F.bool_or("is_driver").alias("is_driver"),
    ).select(
        *SUMMARY_KEY,
        F.concat(F.lpad(F.col("month").cast("string"), 2, "0"), F.lit(MONTH_SUFFIX)).alias("month_label"),
        "meal_days", "days_text", "is_driver",
    )


def night_meal_totals(summary: DataFrame) -> DataFrame:
    """One total row (class and driver figures included) and one row per class.

    summary_rows counts person-month rows, not people.  The total row exists
    even without input, with zeros.
    """
    total = summary.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.coalesce(F.sum("meal_days"), F.lit(0)).cast("bigint").alias("meal_days"),
        F.count_distinct("shift_class").alias("class_count"),
        F.count_if("is_driver").alias("driver_rows"),
    ).select(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("shift_class"),
             "summary_rows", "meal_days", "class_count", "driver_rows")
    per_class = summary.groupBy("shift_class").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum("meal_days").cast("bigint").alias("meal_days"),
    ).select(F.lit(False).alias("is_total"), "shift_class", "summary_rows", "meal_days",
             F.lit(None).cast("bigint").alias("class_count"), F.lit(None).cast("bigint").alias("driver_rows"))
    return total.unionByName(per_class)
