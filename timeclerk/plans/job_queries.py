"""Jobs and sinks run against a data set folder, each reporting what it wrote.

Outputs go to a fresh folder per run under the shared checkpoint folder (see
`timeclerk.plans.workspace`); the returned DataFrame describes the run.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.operators import allowance, attendance, deductions, punches
from timeclerk.plans import jobs
from timeclerk.plans.context import LeaveData, SwipeData
from timeclerk.plans.workspace import run_dir
from timeclerk.sinks import pages, statements
from timeclerk.sinks.csv import sink_csv as write_csv
from timeclerk.sinks.tables import sink_table as write_table
from timeclerk.sinks.tables import with_month_parts
from timeclerk.sources import sheets, tables

# Files modified from this time on arrive as the later batch of the incremental run.
DEFAULT_CUTOFF = "2025-04-01 00:00:00"


def etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generic run over the swipe exports: headers kept as written, renamed by the
    column mapping, dates and times normalized, validated, loaded in replace mode."""
    rows = tables.punch_rows(spark, base_dir)
    raw_headers = {h: h for h in sheets.PUNCH_HEADERS}
    source = sheets.scan_paged_export(rows, headers=raw_headers).drop("sheet_no", "modified")
    target = os.path.join(run_dir(spark, "etl_run"), "punch")
    return jobs.etl_result_frame(spark, jobs.etl_run(source, target))


def punch_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "punch_etl_tables")
    return jobs.punch_etl(
        spark, tables.punch_rows(spark, base_dir), tables.roster_rows(spark, base_dir),
        tables.driver_list(spark, base_dir), out,
    )


def leave_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "leave_etl_tables")
    return jobs.leave_etl(
        spark, tables.leave_rows(spark, base_dir), SwipeData(spark, base_dir, stage=True).swiping_identities,
        tables.driver_list(spark, base_dir), out,
    )


def incremental_integrate(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    initial, batch = jobs.split_by_modified(tables.punch_rows(spark, base_dir), cutoff)
    table = os.path.join(run_dir(spark, "incremental_integrate_table"), "integrated_punch")
    return jobs.incremental_integrate(spark, initial, batch, tables.roster_rows(spark, base_dir), table)


def sink_table(spark: SparkSession, base_dir: str, mode: str = "replace") -> DataFrame:
    """Write the integrated swipes partitioned by year and month; report the rows written."""
    integrated = SwipeData(spark, base_dir).integrated.select(
        "account_id", "emp_id", "name", "shift_class", "punch_date", "punch_times"
    )
    path = os.path.join(run_dir(spark, "sink_table"), "integrated_punch")
    n = write_table(with_month_parts(integrated, "punch_date"), path, mode, ("year", "month"))
    return spark.createDataFrame([(n,)], "rows_written bigint")


def sink_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export priced leave records, and unparsed cells when there are any, as CSV with BOM."""
    d = LeaveData(spark, base_dir)
    from timeclerk.operators.leave import leave_unparsed

    out = run_dir(spark, "sink_csv")
    records = d.priced
    rows = [("leave_records", write_csv(records, os.path.join(out, "leave_records")))]
    unparsed = leave_unparsed(d.cells)
    n = write_csv(unparsed, os.path.join(out, "leave_unparsed"), skip_empty=True)
    if n:
        rows.append(("leave_unparsed", n))
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def sink_statements(spark: SparkSession, base_dir: str, day: str = "02-03") -> DataFrame:
    """Statements over the folder's swipes and leave grids, as pages of escaped HTML.

    One day's swipes per class (on screen and for print), the whole calendar per employee
    and month (likewise), night-meal allowances per class and month, leave deductions per
    employee and month, and the month's deductions of all employees.
    """
    s = SwipeData(spark, base_dir, stage=True)
    lv = LeaveData(spark, base_dir, swipes=s)
    daily = punches.flag_drivers(attendance.daily_punches(s.integrated, day), s.driver_keys, broadcast_rows=s.broadcast_rows)
    calendar = attendance.attendance_calendar(s.integrated, s.attended_months)
    sheet = attendance.attendance_sheet(calendar)
    meals = allowance.night_meal_summary(allowance.night_meal_days(s.flagged_day_stats))
    detail = deductions.leave_detail(lv.priced, extra=["source_text"])
    marked = F.concat(F.coalesce("name", F.lit("")), F.when(F.col("is_driver"), attendance.DRIVER_MARK).otherwise(""))
    person = F.concat_ws(" ", "account_id", F.coalesce("shift_class", F.lit("-")), F.date_format("date", "yyyy-MM"))
    money = {"扣款合計": F.format_number(F.sum("deduction"), 0)}
    people = {"人數": F.count_distinct("account_id"), "司機": F.count_distinct(F.when(F.col("is_driver"), F.col("account_id")))}
    listed = {"account_id": "公務帳號", "emp_id": "卡號", "name": "姓名", "times_text": "刷卡時間", "punch_count": "次數"}
    layouts = [
        (daily.withColumn("name", marked), "daily", F.col("shift_class"), listed, ["emp_id", "account_id"], people),
        (
            daily.withColumn("name", marked), "printable_daily", F.col("shift_class"),
            {"emp_id": "卡號", "name": "姓名", "times_text": "刷卡時間"}, ["emp_id", "account_id"], people,
        ),
        (
            calendar, "full", person, {"date": "日期", "weekday_zh": "星期", "times_text": "刷卡時間", "punch_count": "次數"}, ["date"],
            {"出勤日數": F.count_if(F.col("punch_count") > 0)},
        ),
        (sheet, "printable_full", person, {"print_date": "日期", "band": "分級", "print_times": "刷卡時間"}, ["date"], None),
        (
            meals.withColumn("name", marked), "night_meal", F.concat_ws(" ", "shift_class", "year", "month_label"),
            {"emp_id": "卡號", "account_id": "公務帳號", "name": "姓名", "meal_days": "誤餐日數", "days_text": "日期"}, ["emp_id", "account_id"],
            people | {"誤餐日數合計": F.sum("meal_days")},
        ),
        (
            detail.withColumn("leave_day", F.format_number("leave_day", 2)), "deductions",
            F.concat_ws(" ", F.date_format("period", "yyyy-MM"), "emp_id", "name"),
            {"date": "日期", "label": "假別", "leave_day": "天數", "deduction": "扣款", "source_text": "原始註記"}, ["date", "entry_no"], money,
        ),
        (
            lv.summary.withColumns({"name": marked, "deduction": F.col("total_deduction")}), "deduction_summary", F.date_format("period", "yyyy-MM"),
            {"emp_id": "卡號", "name": "姓名", "shift_class": "班別", "sick_days": "病假", "personal_days": "事假", "other_days": "其他", "deduction": "扣款"},
            ["emp_id", "name"], money,
        ),
    ]
    pages = [statements.render_statements(*layout) for layout in layouts]
    return functools.reduce(DataFrame.unionByName, pages)


def statement_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All daily, attendance, night-meal and deduction statements as HTML files; returns their table rows as read back."""
    s = SwipeData(spark, base_dir, stage=True)
    lv = LeaveData(spark, base_dir)
    flagged = s.flagged.where("shift_class IS NOT NULL")
    sheet = attendance.attendance_sheet(attendance.attendance_calendar(s.integrated, s.attended_months), extra=["emp_id", "weekday_zh", "punch_count"])
    meals = allowance.night_meal_summary(allowance.night_meal_days(s.flagged_day_stats))
    detail = deductions.leave_detail(lv.priced, extra=["source_text", "weekday_zh"])
    name = F.concat(F.coalesce("name", F.lit("")), F.when(F.col("is_driver"), attendance.DRIVER_MARK).otherwise(""))
    who = {"卡號": F.col("emp_id"), "公務帳號": F.col("account_id"), "姓名": name}
    count = F.when(F.col("punch_count") == 0, attendance.PRINT_EMPTY).otherwise(F.col("punch_count").cast("string"))
    reports = [
        pages.page_rows(
            flagged, "daily", F.col("punch_date"),
            {"班別": F.col("shift_class"), **who, "次數": F.size("punch_times"), "刷卡時間": F.array_join("punch_times", ", ")},
            ["shift_class", "emp_id", "account_id"],
        ),
        pages.page_rows(
            sheet, "attendance", F.col("emp_id"), {"日期": F.col("print_date"), "星期": F.col("weekday_zh"), "次數": count, "刷卡時間": F.col("print_times")},
            ["date", "account_id", "shift_class"],
        ),
        pages.page_rows(
            meals, "night_meal", F.col("shift_class"),
            {**who, "月份": F.col("month_label"), "誤餐日數": F.col("meal_days"), "日期": F.col("days_text")}, ["emp_id", "account_id", "month_label"],
        ),
        pages.page_rows(
            detail, "deduction", F.col("emp_id"),
            {
                "日期": F.concat(F.date_format("date", "MM/dd"), F.lit(" ("), "weekday_zh", F.lit(")")), "假別": F.col("label"),
                "天數": F.bround("leave_day", 2).cast("decimal(18,2)"), "扣款": F.concat(F.lit("$"), F.col("deduction").cast("string")), "原始註記": F.col("source_text"),
            },
            ["date", "entry_no"],
        ),
    ]
    folder = os.path.join(run_dir(spark, "statement_files"), "pages")
    pages.write_pages(functools.reduce(DataFrame.unionByName, reports), folder)
    return pages.read_pages(spark, folder)


def scan_sql(
    spark: SparkSession, base_dir: str, start: str = "2025-02-01", end: str = "2025-02-28"
) -> DataFrame:
    """A caller's parameterized query over the stored swipe table (registered as the view `punch`)."""
    SwipeData(spark, base_dir).valid.createOrReplaceTempView("punch")
    query = (
        "SELECT account_id, count(*) AS swipes, count(DISTINCT punch_date) AS days "
        "FROM punch WHERE punch_date BETWEEN :start AND :end GROUP BY account_id"
    )
    from timeclerk.sources.sql import scan_sql as run

    return run(spark, query, {"start": dt.date.fromisoformat(start), "end": dt.date.fromisoformat(end)})
