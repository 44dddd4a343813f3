"""Month-end payroll: what every employee earned and lost, and what is still owed from paid months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS
from timeclerk.operators import allowance, punches

AMOUNTS = {
    "attendance_days": "bigint", "night_meal_days": "bigint", "overtime_hours": "double",
    "weighted_overtime_hours": "double", "leave_days": "decimal(18,6)", "leave_deduction": "bigint",
}


def payroll_month(day_rows: DataFrame, meal_days: DataFrame, overtime: DataFrame, leave_summary: DataFrame) -> DataFrame:
    """One row per employee (card number, compared exactly) and month found in any input.

    A second account or class adds no attendance or night-meal day twice.  Leave counts in
    the month of its sheet, and an employee written under two names gets both.  What an
    employee lacks is 0.  Rows without a card number belong to nobody.
    """

    def monthly(rows: DataFrame, date: str, **sums) -> DataFrame:
        month = F.trunc(date, "month").alias("month")
        return rows.where("emp_id IS NOT NULL").groupBy("emp_id", month).agg(*[c.alias(name) for name, c in sums.items()])

    parts = [
        monthly(day_rows, "punch_date", attendance_days=F.count_distinct("punch_date")),
        monthly(meal_days, "punch_date", night_meal_days=F.count_distinct("punch_date")),
        monthly(
            overtime, "punch_date", overtime_hours=F.sum("overtime_hours"), weighted_overtime_hours=F.sum("weighted_overtime_hours")
        ),
        monthly(
            leave_summary, "period", leave_deduction=F.sum("total_deduction"),
            leave_days=F.sum(F.col("sick_days") + F.col("personal_days") + F.col("other_days")),
        ),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("emp_id", "month").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in AMOUNTS.items()])


def night_meal_corrections(
    valid: DataFrame,
    lines: DataFrame,
    pay_day: int = 10,
    threshold: str = allowance.NIGHT_MEAL_THRESHOLD,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Night-meal days of paid months that only later exports show: due, paid and owed per person and month.

    A month is paid on day `pay_day` of the next one, from the export files modified before.
    `valid` holds the swipes with their file's modification time.  Each day's latest swipe is
    taken twice in one pass, over all files and over the timely ones, so a swipe that is
    exported again later owes nothing.
    """
    time = punches.time_key(F.col("punch_time"))
    paid_on = F.date_add(F.add_months(F.trunc("punch_date", "month"), 1), pay_day - 1).cast("timestamp_ntz")
    limit = int(threshold.replace(":", ""))
    days = valid.groupBy("account_id", "punch_date").agg(
        F.max(time).alias("last"), F.max(F.when(F.col("modified") < paid_on, time)).alias("last_paid")
    )
    days = days.where(F.col("last") > limit).withColumn("is_paid", F.coalesce(F.col("last_paid") > limit, F.lit(False)))
    days = punches.attach_roster(days, lines, broadcast_rows).where("shift_class IS NOT NULL")
    owed_day = F.when(~F.col("is_paid"), F.date_format("punch_date", "dd"))
    key = ["shift_class", "emp_id", "account_id", "name"]
    return (
        days.groupBy(*key, F.year("punch_date").alias("year"), F.month("punch_date").alias("month"))
        .agg(
            F.count_if("is_paid").alias("paid_days"), F.count("*").alias("due_days"), F.count_if(~F.col("is_paid")).alias("owed_days"),
            F.array_join(F.array_sort(F.collect_set(owed_day)), ", ").alias("owed_text"),
        )
        .where("owed_days > 0")
    )
