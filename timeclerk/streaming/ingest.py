"""Structured Streaming jobs over badge exports landing as files.

Decoded worksheet rows land as Parquet files in a folder, each file holding
whole workbooks (so a sheet's header row arrives with its data rows).  The
file source tracks which files were processed in the query's checkpoint, so a
stopped job resumes where it left off and every file is processed once.

A micro-batch takes the files that have landed up to a size in bytes, or up to
`files_per_batch` files if that is given.  It is handled with `foreachBatch` and written idempotently:

* swipes and rejected rows are written under (year, month, batch) partitions
  with dynamic partition overwrite, so a batch replayed after a failure
  replaces its own output instead of adding it twice;
* the night-meal state keeps the latest swipe time per account and day, a
  maximum that a replay cannot change, and only the months a batch touches are
  recomputed, so late swipes for earlier months revise those months.  State and
  summary change together, after both are written.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS
from timeclerk.operators import allowance, punches, quality
from timeclerk.sinks.tables import MONTHS, Tables, dealt, is_month, read_table, with_month_parts
from timeclerk.sources import sheets
from timeclerk.sources.workbooks import SHEET_ROWS_SCHEMA


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    dealt(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


# Files that have landed are taken together up to this size, since every batch has a fixed cost.
BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.format("parquet")
        .schema(SHEET_ROWS_SCHEMA)
        .option(*limit)
        # exports can land long after the period they cover; older than this would be before any clock
        .option("maxFileAge", "1000000d")
        .load(landing_dir)
    )


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    return writer.start()


# ---------------------------------------------------------------- clean swipe table


def start_punch_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> StreamingQuery:
    """Validate each arriving export into the swipe table; rejected rows go to quarantine.

    Both tables are partitioned by year, month and batch.  With
    `available_now`, the query processes what has landed and stops; started
    again with the same checkpoint it picks up only new files.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = quality.check_punches(sheets.scan_paged_export(batch, broadcast_rows=broadcast_rows))
        checked = checked.persist()
        try:
            valid = with_month_parts(quality.typed_punches(checked), "punch_date").withColumn("batch", F.lit(batch_id))
            _overwrite_partitions(valid, table_dir, [*MONTHS, "batch"])
            rejects = quality.rejected_rows(checked).select(
                "file", "sheet", "row_no", *quality.PUNCH_RAW_COLUMNS, "errors",
                F.year("modified").alias("year"), F.month("modified").alias("month"), F.lit(batch_id).alias("batch"),
            )
            _overwrite_partitions(rejects, quarantine_dir, [*MONTHS, "batch"])
        finally:
            checked.unpersist()

    writer = (
        _file_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"punch_ingest_{uuid.uuid4().hex[:8]}")
    )
    return _run(writer, available_now)


def read_swipe_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean swipe table in the validated swipe layout."""
    return spark.read.parquet(table_dir).select(*quality.PUNCH_COLUMNS)


# ---------------------------------------------------------------- night-meal summary


def start_night_meal_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    summary_dir: str,
    checkpoint_dir: str,
    lines: DataFrame,
    driver_keys: DataFrame,
    threshold: str = allowance.NIGHT_MEAL_THRESHOLD,
    files_per_batch: int | None = None,
    available_now: bool = True,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> StreamingQuery:
    """Keep the monthly night-meal summary current as exports arrive.

    `lines` (roster lines) and `driver_keys` are static and should be small
    staged tables.  Each batch folds its swipes into the per-day latest time of
    the months it touches, then recomputes the summary of exactly those months.
    No month is ever closed, so late swipes revise earlier months.

    `state_dir` and `summary_dir` are stored tables of one folder, which change together:
    a stream that is stopped while it writes leaves both as they were, and repeats its batch
    when it starts again.
    """
    folder, state = posixpath.split(state_dir.rstrip("/"))
    summary_folder, summary_name = posixpath.split(summary_dir.rstrip("/"))
    if folder != summary_folder:
        raise ValueError("the state and the summary must lie in one folder")

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = quality.validate_punches(sheets.scan_paged_export(batch, broadcast_rows=broadcast_rows))
        fresh = with_month_parts(
            valid.groupBy("account_id", "punch_date").agg(F.max("punch_time").alias("last_time")), "punch_date"
        ).persist()
        try:
            months = [tuple(row) for row in fresh.select(*MONTHS).distinct().collect()]
            if not months:
                return
            with Tables(spark, folder) as stored:
                known = fresh.unionByName(stored.read(state).where(is_month(months))) if state in stored else fresh
                merged = known.groupBy("account_id", "punch_date", *MONTHS).agg(F.max("last_time").alias("last_time"))
                stored.replace_months(state, merged, months)
                last_times = stored.read(state).where(is_month(months)).withColumns({"first_time": F.col("last_time"), "punch_count": F.lit(1)})
                days = punches.attach_roster(last_times, lines, broadcast_rows)
                flagged = punches.flag_drivers(days, driver_keys, broadcast_rows=broadcast_rows)
                stored.replace_months(summary_name, allowance.night_meal_summary(allowance.night_meal_days(flagged, threshold)), months)
        finally:
            fresh.unpersist()

    writer = (
        _file_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"night_meal_{uuid.uuid4().hex[:8]}")
    )
    return _run(writer, available_now)


SUMMARY_COLUMNS = [
    "shift_class", "emp_id", "account_id", "name", "year", "month", "month_label", "meal_days", "days_text",
    "is_driver",
]


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    return read_table(spark, summary_dir).select(*SUMMARY_COLUMNS)
