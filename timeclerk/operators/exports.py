"""Per-workbook figures of the badge exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.operators.quality import ERRORS


def export_file_stats(sheet_rows: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per export file: modification time, sheets, worksheet rows, data rows,
    valid swipes and the valid swipe date range.

    Two aggregations by file (raw rows, checked data rows) meet in one join of
    per-file rows, which is small.
    """
    raw = sheet_rows.groupBy("file").agg(
        F.max("modified").alias("modified"),
        F.count_distinct("sheet").alias("sheet_count"),
        F.count(F.lit(1)).alias("sheet_rows"),
    )
    ok = F.size(ERRORS) == 0
    data = checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.min(F.when(ok, F.col("v_punch_date"))).alias("first_date"),
        F.max(F.when(ok, F.col("v_punch_date"))).alias("last_date"),
    )
    out = raw.join(data, "file", "left")
    return out.select(
        "file", "modified", "sheet_count", "sheet_rows",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        "first_date", "last_date",
    )
