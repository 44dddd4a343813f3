"""Pricing of leave records and the per-employee, per-month and per-class summaries."""

from __future__ import annotations

from collections.abc import Sequence

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast

PERSONAL = "事假"  # personal leave
SICK = "傷病"  # sick leave (menstrual leave is priced as sick)
MENSTRUAL_MARK = "生理"
MENSTRUAL_LABEL = "傷病(生理)"
NO_CLASS = "-"  # shift class shown when there is no attendance lookup at all

# Deduction per leave record, in whole currency units, by leave type:
# (full-day rate, half-day rate).  Other types cost nothing.
DEDUCTION_RATES: dict[str, tuple[int, int]] = {
    PERSONAL: (333, 167),
    SICK: (167, 84),
}
# Leave days are rounded up to a multiple of this unit before pricing.
ROUNDING_UNIT = 0.5


def deduction(
    leave_type: Column, leave_day: Column, rates: Mapping[str, tuple[int, int]] | None = None,
    unit: float = ROUNDING_UNIT,
) -> Column:
    """Price of one record: round days up to `unit`; at most one unit costs the half rate."""
    rates = DEDUCTION_RATES if rates is None else rates
    u = F.lit(unit).cast("decimal(18,6)")
    rounded = F.ceil(leave_day / u) * u
    out = F.when(leave_day.isNull() | (leave_day <= 0), F.lit(0))
    for t, (full, half) in rates.items():
        out = out.when(leave_type == t, F.when(rounded <= u, F.lit(half)).otherwise(F.lit(full)))
    return out.otherwise(F.lit(0)).cast("bigint")


def leave_deductions(days: DataFrame, rates: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Each dated record with its deduction; pricing is per record, never per day total."""
    return days.withColumn("deduction", deduction(F.col("leave_type"), F.col("leave_day"), rates))


def class_lookup(integrated: DataFrame) -> DataFrame:
    """One shift class per emp_id: the smallest of its classes, so nobody is charged twice."""
    return (
        integrated.filter(F.col("emp_id").isNotNull() & F.col("shift_class").isNotNull())
        .groupBy("emp_id")
        .agg(F.min("shift_class").alias("shift_class"))
    )


def enrich_leave(
    priced: DataFrame, lookup: DataFrame | None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Attach shift_class by exact emp_id; null when unmatched, '-' when there is no lookup.

    An empty lookup counts as no lookup.  Both the lookup and its emptiness are
    lazy: the emptiness is a scalar subquery, and the join size is left to
    adaptive execution, because the lookup is derived from the whole swipe
    table and counting it up front would compute that table twice.
    """
    if lookup is None:
        return priced.withColumn("shift_class", F.lit(NO_CLASS))
    has_lookup = lookup.select(F.count(F.lit(1)) > 0).scalar()
    joined = priced.join(lookup.select("emp_id", F.col("shift_class").alias("_cls")), "emp_id", "left")
    return joined.withColumn("shift_class", F.when(has_lookup, F.col("_cls")).otherwise(F.lit(NO_CLASS))).drop("_cls")


def leave_detail(priced: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Records with the display label and the employee's month subtotal (window per employee-month), plus `extra` columns."""
    label = F.when(
        (F.col("leave_type") == SICK) & F.col("source_text").contains(MENSTRUAL_MARK), F.lit(MENSTRUAL_LABEL)
    ).otherwise(F.col("leave_type"))
    w = Window.partitionBy("period", "emp_id", "name")
    return priced.select(
        "file", "row_no", "cell_day", "entry_no", "date", "period", "emp_id", "name", label.alias("label"),
        "leave_day", "deduction", F.sum("deduction").over(w).cast("bigint").alias("subtotal"), *extra,
    )


def _sum_if(cond: Column, value: Column, dtype: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(dtype)


def leave_monthly_summary(
    enriched: DataFrame, driver_keys: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per sheet month and employee: class, driver flag, sick and personal days and
    deductions, other leave types and days, and the total deduction.

    Days that spill into the next month stay in the sheet's period.  Rows with
    a null emp_id or name drop out.  `driver_keys` holds distinct driver card
    numbers in a column named emp_id.
    """
    rows = enriched.filter(F.col("emp_id").isNotNull() & F.col("name").isNotNull())
    t = F.col("leave_type")
    other = ~t.isin(SICK, PERSONAL)
    grouped = rows.groupBy("period", "emp_id", "name").agg(
        F.min("shift_class").alias("shift_class"),
        _sum_if(t == SICK, F.col("leave_day"), "decimal(18,6)").alias("sick_days"),
        _sum_if(t == SICK, F.col("deduction"), "bigint").alias("sick_deduction"),
        _sum_if(t == PERSONAL, F.col("leave_day"), "decimal(18,6)").alias("personal_days"),
        _sum_if(t == PERSONAL, F.col("deduction"), "bigint").alias("personal_deduction"),
        F.array_sort(F.collect_list(F.when(other, F.struct("date", "leave_type")))).alias("_other"),
        _sum_if(other, F.col("leave_day"), "decimal(18,6)").alias("other_days"),
    )
    types = F.array_distinct(F.transform("_other", lambda x: x.getField("leave_type")))
    keys = driver_keys.select(F.col("emp_id"), F.lit(True).alias("_drv"))
    out = grouped.join(checked_broadcast(keys, broadcast_rows), "emp_id", "left")
    return out.select(
        "period", "emp_id", "name", "shift_class",
        F.coalesce("_drv", F.lit(False)).alias("is_driver"),
        "sick_days", "sick_deduction", "personal_days", "personal_deduction",
        F.when(F.size(types) > 0, F.array_join(types, ", ")).otherwise(F.lit("-")).alias("other_types"),
        "other_days",
        (F.col("sick_deduction") + F.col("personal_deduction")).cast("bigint").alias("total_deduction"),
    )


def search_leave_employees(summary: DataFrame, term: str) -> DataFrame:
    """Summary rows whose emp_id or name contains `term`, case-sensitive; a blank term matches nothing."""
    if term.strip() == "":
        return summary.limit(0)
    t = F.lit(term)
    return summary.filter(F.coalesce(F.col("emp_id").contains(t), F.lit(False))
                          | F.coalesce(F.col("name").contains(t), F.lit(False)))


def leave_totals(priced: DataFrame) -> DataFrame:
    """Per sheet month: records, distinct employees, and sick, personal and total deductions."""
    t = F.col("leave_type")
    return priced.groupBy("period").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("emp_id").alias("employee_count"),
        _sum_if(t == SICK, F.col("deduction"), "bigint").alias("sick_deduction"),
        _sum_if(t == PERSONAL, F.col("deduction"), "bigint").alias("personal_deduction"),
        F.coalesce(F.sum("deduction"), F.lit(0)).cast("bigint").alias("total_deduction"),
    )


def leave_deduction_rollup(summary: DataFrame) -> DataFrame:
    """Deductions by (class, month), class subtotals and the grand total in one rollup.

    level 2 is (class, period), 1 is the class subtotal, 0 the grand total; a
    null class is its own group, told apart from subtotals by the level.
    """
    gid = F.grouping_id("shift_class", "period")
    rolled = summary.rollup("shift_class", "period").agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).alias("employee_rows"),
        F.coalesce(F.sum("total_deduction"), F.lit(0)).cast("bigint").alias("total_deduction"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "shift_class", "period", "employee_rows", "total_deduction")


def leave_punch_conflicts(days: DataFrame, integrated: DataFrame) -> DataFrame:
    """Full leave days (leave_day >= 1) on which the same employee still swiped.

    Swipe counts come per (emp_id, account, date) first, so an account in two
    classes counts once; then they are summed per employee and date and joined
    to the leave records aggregated per (emp_id, date, type).
    """
    swipes = (
        integrated.filter(F.col("emp_id").isNotNull())
        .groupBy("emp_id", "account_id", "punch_date")
        .agg(F.max("punch_count").alias("n"))
        .groupBy("emp_id", F.col("punch_date").alias("date"))
        .agg(F.sum("n").cast("bigint").alias("punch_count"))
    )
    leave = (
        days.filter((F.col("leave_day") >= 1) & F.col("emp_id").isNotNull())
        .groupBy("emp_id", "date", "leave_type")
        .agg(F.count(F.lit(1)).alias("leave_records"))
    )
    return leave.join(swipes, ["emp_id", "date"], "inner").select(
        "emp_id", "date", "leave_type", "leave_records", "punch_count"
    )
