"""Whole jobs and streaming on small made-up exports, rosters and grids."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.support.sheets import leave_grid, punch_export, roster_sheet, swipe, text
from timeclerk.operators import punches, quality
from timeclerk.plans import jobs
from timeclerk.sinks.tables import Tables, read_table
from timeclerk.sources import sheets
from timeclerk.streaming import ingest

EARLY = dt.datetime(2025, 2, 16, 9, 0)
LATE = dt.datetime(2025, 3, 2, 9, 0)


def _exports(spark):
    first = punch_export(spark, [
        swipe("1", "A001", "1140210", "073251"), swipe("2", "A001", "1140210", "210500"),
        swipe("3", "A002", "1140210", "130000"), swipe("4", " ", "1140210", "080000"),
    ], file="exports/a.xlsx", modified=EARLY)
    second = punch_export(spark, [
        swipe("1", "A001", "1140210", "120000"),  # a late swipe for a day of the first export
        swipe("2", "A001", "1140301", "080000"), swipe("3", "A009", "1140301", "230000"),
        swipe("4", "A001", "1140301", "080000"),  # exact double swipe
    ], file="exports/b.xlsx", modified=LATE)
    return first, second


def _roster(spark):
    return roster_sheet(spark, [("Day", "E001", "Ann", "A001", "S1"), ("Late", "E002", "Bo", "A002", "S2"),
                                ("Late", "E001", "Ann", "A001", "S2")])


def _full_integrated(spark, rows, roster):
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(roster)))
    valid = quality.validate_punches(sheets.scan_paged_export(rows))
    return punches.integrate_punches(valid, lines).select(
        "account_id", "emp_id", "name", "shift_class", "punch_date", "punch_times")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_punch_etl_writes_five_tables(spark, scratch_dir):
    first, second = _exports(spark)
    drivers = spark.createDataFrame([("A002", None, "Bo")], "account_id string, emp_id string, name string")
    counts = {r.table_name: r.row_count for r in
              jobs.punch_etl(spark, first.unionByName(second), _roster(spark), drivers, scratch_dir).collect()}
    assert counts == {"punch": 7, "punch_rejects": 1, "roster": 3, "drivers": 1, "integrated_punch": 6}
    stored = read_table(spark, os.path.join(scratch_dir, "integrated_punch"))
    assert {(r.year, r.month) for r in stored.select("year", "month").distinct().collect()} == {(2025, 2), (2025, 3)}


def test_punch_etl_without_valid_rows_writes_nothing(spark, scratch_dir):
    bad = punch_export(spark, [swipe("1", " ", "1140210", "073251")])
    with pytest.raises(jobs.NoValidSwipes):
        jobs.punch_etl(spark, bad, _roster(spark), None, scratch_dir)
    assert not os.path.exists(os.path.join(scratch_dir, "punch"))


def test_etl_run_metrics_and_missing_columns(spark, scratch_dir):
    first, _ = _exports(spark)
    raw = sheets.scan_paged_export(first, headers={h: h for h in sheets.PUNCH_HEADERS}).drop("sheet_no", "modified")
    m = jobs.etl_run(raw, os.path.join(scratch_dir, "t"))
    assert (m["success"], m["extracted"], m["valid"], m["errors"], m["loaded"]) == (True, 4, 3, 1, 3)
    settings = jobs.EtlSettings(required_columns=("account_id", "badge_colour"))
    failed = jobs.etl_run(raw, os.path.join(scratch_dir, "u"), settings)
    assert failed["success"] is False and "badge_colour" in failed["message"] and failed["loaded"] == 0


def test_incremental_equals_full_rebuild(spark, scratch_dir):
    first, second = _exports(spark)
    roster = _roster(spark)
    rows = first.unionByName(second)
    initial, batch = jobs.split_by_modified(rows, "2025-03-01 00:00:00")
    merged = jobs.incremental_integrate(spark, initial, batch, roster, os.path.join(scratch_dir, "integrated"))
    assert _rows(merged) == _rows(_full_integrated(spark, rows, roster))
    day = [r for r in merged.collect() if r.account_id == "A001" and r.punch_date == dt.date(2025, 2, 10)]
    assert len(day) == 2 and all(r.punch_times == ["07:32:51", "12:00:00", "21:05:00"] for r in day)


def test_a_batch_loaded_again_or_after_a_stop_changes_nothing(spark, scratch_dir):
    first, second = _exports(spark)
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(_roster(spark))))
    path = os.path.join(scratch_dir, "integrated")
    jobs.load_exports(spark, first.limit(0), lines, path, "initial", first=True)  # an empty start
    assert jobs.stored_integrated(spark, path).count() == 0
    for _ in range(2):
        jobs.load_exports(spark, first, lines, path, "a")
    broken = lines.withColumn("emp_id", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):  # after the swipes are stored and before they are integrated
        jobs.load_exports(spark, second, broken, path, "b")
    assert _rows(jobs.stored_integrated(spark, path)) == _rows(_full_integrated(spark, first, _roster(spark)))
    jobs.load_exports(spark, second, lines, path, "b")
    everything = _full_integrated(spark, first.unionByName(second), _roster(spark))
    assert _rows(jobs.stored_integrated(spark, path)) == _rows(everything)


def test_a_batch_changes_only_its_own_days(spark, scratch_dir):
    first, second = _exports(spark)
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(_roster(spark))))
    jobs.load_exports(spark, first, lines, scratch_dir, "a", first=True)
    moved = lines.withColumn("shift_class", F.lit("Moved"))
    late = punch_export(spark, [swipe("1", "A002", "1140211", "120000"), swipe("2", "A002", "1140405", "120000")], file="exports/c.xlsx")
    jobs.load_exports(spark, late, moved, scratch_dir, "c")
    classes = {(r.account_id, r.punch_date.isoformat()): r.shift_class for r in jobs.stored_integrated(spark, scratch_dir).collect()}
    assert classes["A002", "2025-02-10"] == "Late" and classes["A002", "2025-02-11"] == classes["A002", "2025-04-05"] == "Moved"
    corrected = punch_export(spark, [swipe("1", "A002", "1140211", "130000")], file="exports/c.xlsx")
    jobs.load_exports(spark, corrected, moved, scratch_dir, "c")  # April is gone, and so is the old time
    stored = {(r.account_id, r.punch_date.isoformat()): r.punch_times for r in jobs.stored_integrated(spark, scratch_dir).collect()}
    assert ("A002", "2025-04-05") not in stored and stored["A002", "2025-02-11"] == ["13:00:00"] and stored["A002", "2025-02-10"] == ["13:00:00"]


def test_a_stopped_job_leaves_all_tables_readable(spark, scratch_dir, monkeypatch):
    first, second = _exports(spark)
    jobs.punch_etl(spark, first, _roster(spark), None, scratch_dir)
    names = ["punch", "punch_rejects", "roster", "drivers", "integrated_punch"]
    before = {name: _rows(read_table(spark, f"{scratch_dir}/{name}")) for name in names}
    write, written = Tables._write, []

    def stop_at_the_last(self, name, *rest):
        if name == "integrated_punch":
            raise RuntimeError("stopped")
        written.append(name)
        return write(self, name, *rest)

    monkeypatch.setattr(Tables, "_write", stop_at_the_last)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.punch_etl(spark, second, _roster(spark), None, scratch_dir)
    assert len(written) == 4 and before == {name: _rows(read_table(spark, f"{scratch_dir}/{name}")) for name in names}
    monkeypatch.undo()
    with open(f"{scratch_dir}/versions/00000002.json", "w") as torn:  # a job that was stopped while it published
        torn.write('{"punch": {"sche')
    assert _rows(read_table(spark, f"{scratch_dir}/punch")) == before["punch"]
    slow = Tables(spark, scratch_dir)
    jobs.punch_etl(spark, second, _roster(spark), None, scratch_dir)
    assert read_table(spark, f"{scratch_dir}/punch").count() == 4
    with pytest.raises(RuntimeError, match="another job"):
        slow.publish()


def test_loading_reads_only_the_months_it_touches(spark, scratch_dir):
    rows = spark.createDataFrame([(2025, m, m) for m in range(1, 7)], "year int, month int, n int")
    rows.write.partitionBy("year", "month").parquet(os.path.join(scratch_dir, "t"))
    some = jobs.in_months(spark.read.parquet(os.path.join(scratch_dir, "t")), rows.where("month = 2"))
    assert [r.n for r in some.collect()] == [2]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_leave_etl_tables_and_exports(spark, scratch_dir):
    grid = leave_grid(spark, "114年11月", [("C1", "Amy", {3: text("扣事1"), 18: text("公出")})])
    counts = {r.table_name: r.row_count for r in jobs.leave_etl(spark, grid, None, None, scratch_dir).collect()}
    assert counts == {"leave_days": 1, "leave_unparsed": 2, "leave_rejects": 0, "leave_summary": 1}
    summary = read_table(spark, os.path.join(scratch_dir, "leave_summary")).first()
    assert (summary.shift_class, summary.is_driver, summary.personal_deduction) == ("-", False, 333)
    export = os.path.join(scratch_dir, "export", "leave_records")
    part = [p for p in os.listdir(export) if p.endswith(".csv")][0]
    with open(os.path.join(export, part), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


def _land(rows, landing, name, mtime):
    path = os.path.join(landing + "_stage", name)
    rows.coalesce(1).write.parquet(path)
    part = [p for p in os.listdir(path) if p.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, name + ".parquet")
    with open(os.path.join(path, part), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (mtime.timestamp(), mtime.timestamp()))


def test_stream_ingest_resumes_without_loss_or_repeats(spark, scratch_dir):
    first, second = _exports(spark)
    landing = os.path.join(scratch_dir, "landing")
    table, quarantine, checkpoint = (os.path.join(scratch_dir, n) for n in ("table", "quarantine", "cp"))
    _land(first, landing, "a", EARLY)
    ingest.start_punch_ingest(spark, landing, table, quarantine, checkpoint).awaitTermination()
    _land(second, landing, "b", LATE)
    ingest.start_punch_ingest(spark, landing, table, quarantine, checkpoint).awaitTermination()
    ingest.start_punch_ingest(spark, landing, table, quarantine, checkpoint).awaitTermination()  # nothing new
    expected = quality.validate_punches(sheets.scan_paged_export(first.unionByName(second)))
    assert _rows(ingest.read_swipe_table(spark, table)) == _rows(expected)
    assert spark.read.parquet(quarantine).count() == 1


def test_a_night_meal_stream_stopped_while_writing_loses_no_month(spark, scratch_dir, monkeypatch):
    first, second = _exports(spark)
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(_roster(spark))))
    keys = spark.createDataFrame([], "account_id string, is_driver boolean")
    landing = os.path.join(scratch_dir, "landing")
    state, summary, checkpoint = (os.path.join(scratch_dir, n) for n in ("state", "summary", "cp"))

    def run():
        ingest.start_night_meal_stream(spark, landing, state, summary, checkpoint, lines, keys).awaitTermination()

    _land(first, landing, "a", EARLY)
    run()
    before = _rows(ingest.read_summary(spark, summary))
    _land(punch_export(spark, [swipe("1", "A001", "1140211", "230000")], file="exports/d.xlsx"), landing, "d", LATE)
    write = Tables._write
    monkeypatch.setattr(Tables, "_write", lambda self, name, *rest: write(self, name, *rest) if name == "state" else 1 / 0)
    with pytest.raises(Exception, match="division"):
        run()
    monkeypatch.undo()
    assert before and _rows(ingest.read_summary(spark, summary)) == before
    run()
    assert {r.days_text for r in ingest.read_summary(spark, summary).collect()} == {"10, 11"}


def test_night_meal_stream_revises_earlier_months(spark, scratch_dir):
    first, second = _exports(spark)
    roster = _roster(spark)
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(roster)))
    keys = spark.createDataFrame([], "account_id string, is_driver boolean")
    landing = os.path.join(scratch_dir, "landing")
    state, summary, checkpoint = (os.path.join(scratch_dir, n) for n in ("state", "summary", "cp"))
    late_night = punch_export(spark, [swipe("1", "A002", "1140210", "230000")], file="exports/c.xlsx", modified=LATE)
    for name, rows, mtime in (("a", first, EARLY), ("b", second.unionByName(late_night), LATE)):
        _land(rows, landing, name, mtime)
        ingest.start_night_meal_stream(spark, landing, state, summary, checkpoint, lines, keys).awaitTermination()
    got = {(r.shift_class, r.account_id, r.month, r.days_text) for r in ingest.read_summary(spark, summary).collect()}
    # A001's 21:05 in February counts in both its classes; A002's late 23:00 swipe revises February
    assert got == {("Day", "A001", 2, "10"), ("Late", "A001", 2, "10"), ("Late", "A002", 2, "10")}

def test_a_table_in_folders_is_written_by_several_tasks_even_from_one_large_file(spark, scratch_dir):
    rows = spark.range(0, 60_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 512).alias("text"), F.lit(2025).alias("year"), F.lit(2).alias("month"))
    with Tables(spark, scratch_dir) as stored:
        assert stored.replace("texts", rows, ["year", "month"]) == 60_000
    assert read_table(spark, os.path.join(scratch_dir, "texts")).select(F.input_file_name()).distinct().count() > 1


def test_files_that_landed_together_are_one_batch_of_the_swipe_table(spark, scratch_dir):
    landing, table, quarantine, checkpoint = (os.path.join(scratch_dir, k) for k in ("landing", "table", "quarantine", "cp"))
    for day in range(10, 15):
        rows = punch_export(spark, [swipe("1", "A001", f"11402{day}", "080000")], file=f"exports/{day}.xlsx", modified=EARLY)
        rows.coalesce(1).write.mode("append").parquet(landing)
    ingest.start_punch_ingest(spark, landing, table, quarantine, checkpoint).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(table).groupBy("batch").count().collect()] == [(0, 5)]

def test_files_that_landed_together_are_one_batch_of_the_night_meals(spark, scratch_dir):
    landing, state, summary, checkpoint = (os.path.join(scratch_dir, k) for k in ("landing", "state", "summary", "cp"))
    for day in range(10, 15):
        rows = punch_export(spark, [swipe("1", "A001", f"11402{day}", "220000")], file=f"exports/{day}.xlsx", modified=EARLY)
        rows.coalesce(1).write.mode("append").parquet(landing)
    lines = spark.createDataFrame([("A001", "porters", "E1", "Ann")], "account_id string, shift_class string, emp_id string, name string")
    keys = spark.createDataFrame([], "account_id string")
    ingest.start_night_meal_stream(spark, landing, state, summary, checkpoint, lines, keys).awaitTermination()
    assert [r.days_text for r in ingest.read_summary(spark, summary).collect()] == ["10, 11, 12, 13, 14"]
    assert [name for name in os.listdir(os.path.join(checkpoint, "commits")) if not name.startswith(".")] == ["0"]
