"""Whole jobs: read, check, write tables, and report what was written.

Every job stages its checked rows once as Parquet in the run's folder under the
shared checkpoint folder; all outputs are then derived from that staged copy,
which cuts the lineage (a lost executor recomputes from the staged files, not
from the workbooks) and lets the job check its inputs before it changes any
table.  All tables of a job change together, when the last one is written.
"""

from __future__ import annotations

import logging
import os
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.functions.dates import clock_time_text, roc_date_text
from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS
from timeclerk.operators import deductions, leave, punches, quality
from timeclerk.operators.employee_search import employee_index
from timeclerk.plans.workspace import run_dir
from timeclerk.sinks.csv import sink_csv
from timeclerk.sinks.tables import MONTHS, Tables, in_months, is_month, read_table, replace_table, sink_table, with_month_parts
from timeclerk.sources import drivers, sheets
from timeclerk.sources.csv import scan_driver_csv
from timeclerk.sources.workbooks import closing_rows, decode_changed, decode_files

log = logging.getLogger(__name__)

RESULT_SCHEMA = "table_name string, row_count bigint"


def _stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` once to the run folder and read it back (lineage cut, executor-loss safe)."""
    path = os.path.join(folder, "_staged", name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _counts(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), RESULT_SCHEMA)


# ---------------------------------------------------------------- generic run


@dataclass(frozen=True)
class EtlSettings:
    """What a generic run requires and normalizes, and how it renames columns."""

    column_mapping: Mapping[str, str] = field(default_factory=lambda: dict(sheets.PUNCH_HEADERS))
    required_columns: Sequence[str] = ("account_id", "punch_date", "punch_time")
    date_columns: Sequence[str] = ("punch_date",)
    time_columns: Sequence[str] = ("punch_time",)
    accept_hhmm: bool = False


def etl_run(
    source: DataFrame,
    target: str,
    settings: EtlSettings = EtlSettings(),
    mode: str = "replace",
    partition_by: Sequence[str] = ("year", "month"),
) -> dict:
    """Extract, transform (rename, normalize), validate and load one table.

    Returns success, extracted, valid, errors (rejected rows), loaded and
    duration_ms, plus a message on failure; counts of stages not reached are 0.
    The checked rows are staged once; counts and the load both read the staged
    copy.
    """
    t0 = time.monotonic()
    metrics = {"success": False, "extracted": 0, "valid": 0, "errors": 0, "loaded": 0, "message": None}
    try:
        df = sheets.rename_columns(source, settings.column_mapping)
        missing = [c for c in settings.required_columns if c not in df.columns]
        if missing:
            metrics["extracted"] = source.count()
            raise ValueError(f"required columns missing: {', '.join(missing)}")
        df = df.withColumns({c: roc_date_text(c) for c in settings.date_columns if c in df.columns})
        df = df.withColumns(
            {c: clock_time_text(c, settings.accept_hhmm) for c in settings.time_columns if c in df.columns}
        )
        work = run_dir(df.sparkSession, "etl_run")
        checked = _stage(quality.check_punches(df, settings.accept_hhmm), work, "checked")
        n_err = F.size(quality.ERRORS)
        got = checked.agg(
            F.count(F.lit(1)).alias("extracted"), F.count_if(n_err == 0).alias("valid"),
            F.count_if(n_err > 0).alias("errors"),
        ).first()
        metrics.update(extracted=int(got["extracted"]), valid=int(got["valid"]), errors=int(got["errors"]))
        valid = with_month_parts(quality.typed_punches(checked), "punch_date")
        write = replace_table(valid, target, partition_by) if mode == "replace" else sink_table(valid, target, mode, partition_by)
        metrics.update(success=True, loaded=write)
    except Exception as exc:  # a failed run reports its reason instead of raising
        metrics["message"] = f"{type(exc).__name__}: {exc}"
    metrics["duration_ms"] = int((time.monotonic() - t0) * 1000)
    return metrics


ETL_RESULT_SCHEMA = (
    "success boolean, extracted bigint, valid bigint, errors bigint, loaded bigint, message string, duration_ms bigint"
)


def etl_result_frame(spark: SparkSession, metrics: dict) -> DataFrame:
    cols = ["success", "extracted", "valid", "errors", "loaded", "message", "duration_ms"]
    return spark.createDataFrame([tuple(metrics[c] for c in cols)], ETL_RESULT_SCHEMA)


# ---------------------------------------------------------------- swipe job


class NoValidSwipes(RuntimeError):
    """The swipe job found no valid swipe row and wrote nothing."""


def punch_etl(
    spark: SparkSession,
    punch_rows: DataFrame,
    roster_rows: DataFrame,
    driver_list: DataFrame | None,
    out_dir: str,
    accept_hhmm: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The whole swipe job: scan, validate, integrate, write five tables.

    Tables under `out_dir`: punch (valid swipes) and punch_rejects (rejected
    rows with their errors), both partitioned by year and month; roster (the
    stacked roster sheets); drivers (valid driver-list lines, empty without a
    list); integrated_punch, partitioned by year and month.  All inputs are
    checked first; with no valid swipe the job raises NoValidSwipes and writes
    nothing.  The tables change together, at the very end: read them with
    `read_table`.  Returns (table_name, row_count).
    """
    work = run_dir(spark, "punch_etl")
    records = sheets.scan_paged_export(punch_rows, broadcast_rows=broadcast_rows)
    checked = _stage(quality.check_punches(records, accept_hhmm), work, "checked")
    roster_table = _stage(sheets.scan_sheet_table(roster_rows, broadcast_rows=broadcast_rows), work, "roster")
    driver_rows = (
        quality.validate_drivers(driver_list)
        if driver_list is not None
        else spark.createDataFrame([], "account_id string, emp_id string, name string, is_driver boolean")
    )
    driver_rows = _stage(driver_rows, work, "drivers")
    valid = quality.typed_punches(checked)
    if valid.isEmpty():
        raise NoValidSwipes("no valid swipe row; nothing was written")
    lines = punches.roster_lines(quality.validate_roster(roster_table))
    integrated = punches.integrate_punches(valid, lines, broadcast_rows).select(
        "account_id", "emp_id", "name", "shift_class", "punch_date", "punch_times"
    )
    months = ("year", "month")
    tables = {
        "punch": (with_month_parts(valid, "punch_date"), months),
        "punch_rejects": (_rejects(checked), months),
        "roster": (roster_table, ()),
        "drivers": (driver_rows, ()),
        "integrated_punch": (with_month_parts(integrated, "punch_date"), months),
    }
    with Tables(spark, out_dir) as stored:
        written = [(name, stored.replace(name, df, by)) for name, (df, by) in tables.items()]
    log.info("rows written: %s", dict(written))
    return _counts(spark, written)


def _rejects(checked: DataFrame) -> DataFrame:
    """The rejected swipe rows with their errors, by the month of their date if it can be read."""
    rejects = quality.rejected_rows(checked).select(
        "file", "sheet", "row_no", *quality.PUNCH_RAW_COLUMNS, "errors",
        F.try_to_date(F.substring("date_text", 1, 10), "yyyy-MM-dd").alias("_d"),
    )
    return with_month_parts(rejects, "_d").drop("_d")


IMPORT_SCHEMA = "file string, kind string, is_read boolean, reason string, rows_read bigint, rows_loaded bigint"


def import_folders(
    spark: SparkSession,
    export_dir: str,
    roster_dir: str,
    driver_csv: str | None,
    out_dir: str,
    relative_to: str | None = None,
) -> DataFrame:
    """The swipe job from files: export and roster workbooks and the driver CSV to the tables of `punch_etl`.

    Every workbook is decoded once.  Unreadable ones are left out and reported, and never
    stop the others.  Returns one row per file (IMPORT_SCHEMA): whether it could be read,
    why not, and its rows as read and as loaded into punch, roster or drivers.  `relative_to`
    turns file paths into paths relative to that folder.
    """
    work = run_dir(spark, "import_folders")
    decoded = {
        "punch": _stage(decode_files(spark, export_dir, relative_to=relative_to), work, "exports"),
        "roster": _stage(decode_files(spark, roster_dir, relative_to=relative_to), work, "rosters"),
    }
    rows, reports = {}, []
    for kind, files in decoded.items():
        ends = closing_rows(files).select("file", F.lit(kind).alias("kind"), F.col("problem").alias("reason"))
        unread = ends.where("reason IS NOT NULL").select("file")
        rows[kind] = files.where("row_no IS NOT NULL").drop("problem").join(unread, "file", "left_anti")
        reports.append(ends.join(rows[kind].groupBy("file").agg(F.count("*").alias("rows_read")), "file", "left"))
    drivers_read = _stage(scan_driver_csv(spark, driver_csv), work, "driver_list") if driver_csv else None

    counts = {r["table_name"]: r["row_count"] for r in punch_etl(spark, rows["punch"], rows["roster"], drivers_read, out_dir).collect()}
    loaded = [
        read_table(spark, os.path.join(out_dir, kind)).groupBy("file").agg(F.count("*").alias("rows_loaded")) for kind in decoded
    ]
    report = reports[0].unionByName(reports[1]).join(loaded[0].unionByName(loaded[1]), "file", "left")
    if driver_csv:
        name = driver_csv.removeprefix(relative_to.rstrip("/") + "/") if relative_to else driver_csv
        driver_row = [(name, "driver", None, drivers_read.count(), counts["drivers"])]
        report = report.unionByName(
            spark.createDataFrame(driver_row, "file string, kind string, reason string, rows_read bigint, rows_loaded bigint")
        )
    return report.select(
        "file", "kind", F.col("reason").isNull().alias("is_read"), "reason",
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
    )


EMPLOYEE_INDEX = "employee_index"


def index_employees(spark: SparkSession, folder: str) -> int:
    """Store an index of everyone in the integrated table of `folder`, for `find_employees`; return its rows.

    `reimport_folders` keeps it up to date from then on.
    """
    with Tables(spark, folder) as stored:
        return stored.replace(EMPLOYEE_INDEX, employee_index(stored.read(INTEGRATED_TABLE)))


FILES = "files"  # what has been imported: path, file, kind, digest and problem


def reimport_folders(
    spark: SparkSession,
    export_dir: str,
    roster_dir: str,
    driver_csv: str,
    out_dir: str,
    relative_to: str | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Bring the tables of `import_folders` in `out_dir` up to date with changed folders.

    The table `files` remembers the digest of every imported file, so only new and changed
    workbooks are decoded, whatever their file times say.  The rows of changed and removed
    files go, and only the months they touch are written again; a changed roster integrates
    all stored swipes anew.  All tables change together at the end, and none does if every
    file is as before.  Returns file, status (new, changed, unchanged or removed) and
    rows_loaded, the file's rows now in punch, roster or drivers.
    """
    work = run_dir(spark, "reimport_folders")
    with Tables(spark, out_dir) as stored:
        known = _stage(stored.read(FILES), work, "known") if FILES in stored else None
        folders = {"punch": export_dir, "roster": roster_dir}
        decoded = {kind: _stage(decode_changed(spark, folder, known, relative_to), work, kind) for kind, folder in folders.items()}
        ends = [closing_rows(rows).select("path", "file", F.lit(kind).alias("kind"), "digest", "problem") for kind, rows in decoded.items()]
        name = driver_csv.removeprefix(relative_to.rstrip("/") + "/") if relative_to else driver_csv
        parts = spark.read.format("binaryFile").load(driver_csv).select("path", F.sha2("content", 256).alias("digest"))
        digests = F.array_join(F.array_sort(F.collect_list("digest")), ",")  # one, unless the CSV is a folder of parts
        driver_file = parts.agg(F.min("path").alias("path"), F.sha2(digests, 256).alias("digest")).select(
            "path", F.lit(name).alias("file"), F.lit("driver").alias("kind"), "digest", F.lit(None).cast("string").alias("problem")
        )
        found = ends[0].unionByName(ends[1]).unionByName(driver_file)
        before = (known if known is not None else found.limit(0)).select("file", F.col("kind").alias("old_kind"), F.col("digest").alias("old_digest"))
        status = F.when(F.col("digest").isNull(), "removed").when(F.col("old_digest").isNull(), "new")
        status = status.when(F.col("digest") == F.col("old_digest"), "unchanged").otherwise("changed")
        files = found.join(before, "file", "full").withColumns({"status": status, "kind": F.coalesce("kind", "old_kind")})
        files = _stage(files.drop("old_kind", "old_digest"), work, "files")
        news = {row["kind"] for row in files.where("status != 'unchanged'").select("kind").distinct().collect()}
        if news:
            unread = files.where("problem IS NOT NULL").select("file")
            stale = files.where("status IN ('changed', 'removed')").select("file")
            rows = {kind: each.where("row_no IS NOT NULL").join(unread, "file", "left_anti") for kind, each in decoded.items()}
            _update_tables(stored, work, news, rows, stale, scan_driver_csv(spark, driver_csv), broadcast_rows)
            if EMPLOYEE_INDEX in stored:
                stored.replace(EMPLOYEE_INDEX, employee_index(stored.read(INTEGRATED_TABLE)))
            stored.replace(FILES, files.where("status != 'removed'").select("path", "file", "kind", "digest", "problem"))
        loaded = [stored.read(kind).groupBy("file").agg(F.count("*").alias("rows_loaded")) for kind in decoded]
        loaded.append(stored.read("drivers").agg(F.count("*").alias("rows_loaded")).select(F.lit(name).alias("file"), "rows_loaded"))
        counts = loaded[0].unionByName(loaded[1]).unionByName(loaded[2])
        return files.join(counts, "file", "left").select("file", "status", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))


def _update_tables(
    stored: Tables, work: str, news: set[str], rows: Mapping[str, DataFrame], stale: DataFrame, driver_list: DataFrame, broadcast_rows: int
) -> None:
    """Take the rows of `stale` files out of the tables and the decoded `rows` in; `news` are the kinds of files that differ."""
    checked = _stage(quality.check_punches(sheets.scan_paged_export(rows["punch"], broadcast_rows=broadcast_rows)), work, "checked")
    touched = set()
    for name, fresh in (("punch", with_month_parts(quality.typed_punches(checked), "punch_date")), ("punch_rejects", _rejects(checked))):
        if name not in stored:
            stored.replace(name, fresh, MONTHS)
            continue
        old = stored.read(name)
        gone = old.join(stale, "file", "left_semi")
        months = [tuple(row) for row in gone.select(*MONTHS).unionByName(fresh.select(*MONTHS)).distinct().collect()]  # one row each
        if months:
            stored.replace_months(name, old.where(is_month(months)).join(stale, "file", "left_anti").select(old.columns).unionByName(fresh), months)
        touched |= set(months) if name == "punch" else set()
    if stored.read("punch").isEmpty():
        raise NoValidSwipes("no valid swipe row; nothing was changed")
    if "roster" in news or "roster" not in stored:
        roster = sheets.scan_sheet_table(rows["roster"], broadcast_rows=broadcast_rows)
        if "roster" in stored:
            roster = roster.unionByName(stored.read("roster").join(stale, "file", "left_anti"))
        stored.replace("roster", roster)
    if "driver" in news or "drivers" not in stored:
        stored.replace("drivers", quality.validate_drivers(driver_list))
    lines = punches.roster_lines(quality.validate_roster(stored.read("roster")))
    if "roster" in news or INTEGRATED_TABLE not in stored:
        stored.replace(INTEGRATED_TABLE, _integrated(stored.read("punch"), lines, broadcast_rows), MONTHS)
    elif touched:
        stored.replace_months(INTEGRATED_TABLE, _integrated(stored.read("punch").where(is_month(touched)), lines, broadcast_rows), sorted(touched))


# ---------------------------------------------------------------- leave job


def leave_etl(
    spark: SparkSession,
    leave_rows: DataFrame,
    integrated: DataFrame | None,
    driver_list: DataFrame | None,
    out_dir: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The whole leave job over many monthly grids.

    Writes leave_days (priced records with shift_class), leave_unparsed,
    leave_rejects and leave_summary, the record tables partitioned by period;
    exports priced records and unparsed cells as CSV with a byte-order mark; and
    writes leave_totals per period.  Without attendance data the class is '-'
    and without a driver list nobody is a driver.  A rejected file or cell never
    stops the others.  Returns (table_name, row_count) of the four tables.
    """
    work = run_dir(spark, "leave_etl")
    layout = _stage(leave.leave_file_layout(leave_rows), work, "layout")
    grid = leave.fill_down(leave_rows, layout, broadcast_rows)
    cells = _stage(leave.with_entries(leave.leave_grid_cells(grid)), work, "cells")
    entries = leave.leave_entries(cells)
    days = leave.leave_days(leave.typed_entries(entries))
    lookup = deductions.class_lookup(integrated) if integrated is not None else None
    priced = _stage(
        deductions.enrich_leave(deductions.leave_deductions(days), lookup, broadcast_rows), work, "priced"
    )
    keys = drivers.load_drivers(driver_list, spark, key="emp_id")
    summary = deductions.leave_monthly_summary(priced, keys, broadcast_rows)
    unparsed = leave.leave_unparsed(cells)
    rejects = (
        leave.leave_file_rejects(layout).unionByName(leave.past_month_end(grid)).unionByName(leave.amount_over_max(entries))
    )
    tables = {
        "leave_days": (priced, ("period",)),
        "leave_unparsed": (unparsed, ("period",)),
        "leave_rejects": (rejects, ()),
        "leave_summary": (summary, ("period",)),
    }
    with Tables(spark, out_dir) as stored:
        written = [(name, stored.replace(name, df, by)) for name, (df, by) in tables.items()]
        stored.replace("leave_totals", deductions.leave_totals(priced))
    # An empty set is exported too, with its header alone, so that no rows of an earlier run stay.
    sink_csv(priced, os.path.join(out_dir, "export", "leave_records"), replace=True)
    sink_csv(unparsed, os.path.join(out_dir, "export", "leave_unparsed"), replace=True)
    return _counts(spark, written)


# ---------------------------------------------------------------- incremental integration


SWIPES, INTEGRATED_TABLE = "swipes", "integrated_punch"


def load_exports(
    spark: SparkSession,
    rows: DataFrame,
    lines: DataFrame,
    folder: str,
    batch: str,
    first: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> None:
    """Add the swipes of some exports to the stored ones in `folder`, and bring the integrated table up to date.

    Only accounts and days with a swipe in the batch are integrated again, from all their
    swipes; every other row stays as it was, whatever the roster says by now, and months
    without such days keep their files.  Loading a batch again replaces its earlier swipes,
    and days that only had those are integrated again too.  Both tables change together at
    the end, so a load that was stopped is simply repeated.  With `first`, both start anew.
    """
    valid = quality.validate_punches(sheets.scan_paged_export(rows, broadcast_rows=broadcast_rows))
    with Tables(spark, folder) as stored:
        earlier = stored.read(SWIPES, batch) if SWIPES in stored and not first else None
        (stored.replace if first else stored.add)(SWIPES, with_month_parts(valid, "punch_date"), MONTHS, batch)
        swipes = stored.read(SWIPES)
        if first:
            stored.replace(INTEGRATED_TABLE, _integrated(swipes, lines, broadcast_rows), MONTHS)
            return
        touched = stored.read(SWIPES, batch).select(*punches.DAY_KEY, *MONTHS)
        if earlier is not None:
            touched = touched.unionByName(earlier.select(*punches.DAY_KEY, *MONTHS))
        months = [tuple(row) for row in touched.select(*MONTHS).distinct().collect()]  # one row each
        if not months:
            return
        days = touched.select(*punches.DAY_KEY).distinct()
        fresh = _integrated(swipes.where(is_month(months)).join(days, punches.DAY_KEY, "left_semi"), lines, broadcast_rows)
        if INTEGRATED_TABLE in stored:
            fresh = fresh.unionByName(stored.read(INTEGRATED_TABLE).where(is_month(months)).join(days, punches.DAY_KEY, "left_anti"))
        stored.replace_months(INTEGRATED_TABLE, fresh, months)


def _integrated(swipes: DataFrame, lines: DataFrame, broadcast_rows: int) -> DataFrame:
    return with_month_parts(punches.integrate_punches(swipes, lines, broadcast_rows).select(*punches.INTEGRATED), "punch_date")


def incremental_integrate(
    spark: SparkSession,
    initial_rows: DataFrame,
    batch_rows: DataFrame,
    roster_rows: DataFrame,
    folder: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Build the integrated table from the initial exports, then load a later batch into it.

    Returns the table as stored afterwards.
    """
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(roster_rows)))
    load_exports(spark, initial_rows, lines, folder, "initial", first=True, broadcast_rows=broadcast_rows)
    load_exports(spark, batch_rows, lines, folder, "later", broadcast_rows=broadcast_rows)
    return stored_integrated(spark, folder)


def stored_integrated(spark: SparkSession, folder: str) -> DataFrame:
    """The stored integrated table; without any swipe it has no rows."""
    return Tables(spark, folder).read(INTEGRATED_TABLE).select(*punches.INTEGRATED)


def split_by_modified(rows: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Worksheet rows of files modified before `cutoff`, and of files at or after it."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return rows.filter(F.col("modified") < ts), rows.filter(F.col("modified") >= ts)
