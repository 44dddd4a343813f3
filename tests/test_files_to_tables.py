"""From files to tables: exact CSV, whole-folder import, reruns, odd leave amounts, payroll and statements.

Names, accounts, notes and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.support.sheets import leave_grid, number, punch_export, roster_sheet, rows_frame, swipe, text
from tests.support.xlsx import write_workbook
from timeclerk.operators import leave, payroll, punches, quality
from timeclerk.operators.sets import union_sources
from timeclerk.plans import jobs, workspace
from timeclerk.sinks.csv import sink_csv
from timeclerk.sinks.statements import render_statements
from timeclerk.sinks.tables import read_table
from timeclerk.sources import sheets, workbooks
from timeclerk.sources.csv import scan_csv
from timeclerk.sources.sql import scan_sql

DRIVERS = "account_id string, emp_id string, name string"


def test_csv_keeps_every_value(spark, scratch_dir):
    rows = [
        (1, 'Bob "B" Lee', "a,b"), (2, 'q",r', "back\\slash\\"), (3, "two\nlines", "\r\n"), (4, "  edges\t", " "), (5, None, '"'), (6, "　全形　", "#x"), (7, "\\\"", "'"),
    ]
    sink_csv(spark.createDataFrame(rows, "id int, a string, b string"), os.path.join(scratch_dir, "out"))
    back = scan_csv(spark, os.path.join(scratch_dir, "out"))
    assert back.columns == ["id", "a", "b"]
    assert sorted((int(r.id), r.a, r.b) for r in back.collect()) == rows


def test_a_rerun_leaves_no_old_rows(spark, scratch_dir):
    roster = roster_sheet(spark, [("Day", "E001", "Ann", "A001", "S1")])
    bad = punch_export(spark, [swipe("1", "A001", "1140210", "073251"), swipe("2", " ", "1140210", "080000")])
    drivers = spark.createDataFrame([("A001", "E001", "Ann")], DRIVERS)
    assert {r.row_count for r in jobs.punch_etl(spark, bad, roster, drivers, scratch_dir).collect()} == {1}
    good = punch_export(spark, [swipe("1", "A001", "1140311", "073251")])
    counts = {r.table_name: r.row_count for r in jobs.punch_etl(spark, good, roster, None, scratch_dir).collect()}
    assert counts == {"punch": 1, "punch_rejects": 0, "roster": 1, "drivers": 0, "integrated_punch": 1}
    for name, rows in counts.items():
        stored = read_table(spark, os.path.join(scratch_dir, name))
        assert stored.count() == rows
        assert {"year", "month"} <= set(stored.columns) or name in ("roster", "drivers")


def test_sheets_without_a_header_row_keep_their_rows(spark):
    rows = rows_frame(spark, [("f.xlsx", "s", 1, 7, dt.datetime(2025, 1, 1), [number("1"), text("x")])])
    assert [(r.row_no, r.seq_no, r.account_id) for r in sheets.scan_paged_export(rows).collect()] == [(7, None, None)]
    assert [r.seq_value for r in sheets.filter_numeric_rows(rows).collect()] == [None]


def test_header_join_without_a_broadcast_gives_the_same_rows(spark):
    rows = punch_export(spark, [swipe(str(i), f"A{i}", "1140210", "073251") for i in range(1, 9)])
    joined = sheets.scan_paged_export(rows, broadcast_rows=0)
    assert sorted(joined.collect()) == sorted(sheets.scan_paged_export(rows).collect())


def test_saved_sheets_join_their_headers_without_a_shuffle(spark, scratch_dir):
    """Sheets with different column orders, one of them without rows below its header."""
    at = dt.datetime(2025, 1, 1)
    headers = {"a": ["序號", "公務帳號"], "b": ["公務帳號", "序號"], "c": ["序號"], "d": ["班別", "序號"]}
    found = [(f"{name}.xlsx", "s", 1, 6, at, [text(h) for h in row]) for name, row in headers.items()]
    found += [(f"{name}.xlsx", "s", 1, n, at, [number(str(n)), number("5")]) for name in "abd" for n in range(7, 12)]
    rows = rows_frame(spark, found)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        saved = sheets.save_by_sheet(rows, "sheets_saved_for_test", f"{scratch_dir}/sheets", buckets=3)
        for scan in (sheets.scan_paged_export, sheets.filter_numeric_rows, sheets.scan_sheet_table):
            joined = scan(saved, broadcast_rows=0)
            assert sorted(joined.collect(), key=repr) == sorted(scan(rows).collect(), key=repr)
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS sheets_saved_for_test")


def test_huge_leave_amounts_are_rejected_and_stop_nothing(spark):
    cells = {1: text("事假1234567890123"), 2: text("事假" + "9" * 40), 3: text("事假1"), 4: text("公出")}
    rows = leave_grid(spark, "114年11月", [("E001", "Ann", cells)])
    layout = leave.leave_file_layout(rows)
    found = leave.with_entries(leave.leave_grid_cells(leave.fill_down(rows, layout)))
    entries = leave.leave_entries(found)
    assert sorted((r.day, r.amount is None) for r in entries.collect()) == [(1, True), (2, True), (3, False)]
    assert sorted(r.day for r in leave.amount_over_max(entries).collect()) == [1, 2]
    assert [r.day for r in leave.leave_unparsed(found).where("emp_id = 'E001' AND raw_text != '承辦人：'").collect()] == [4]
    assert [r.cell_day for r in leave.leave_days(leave.typed_entries(entries)).collect()] == [3]


def _workbook(path: str, frame) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    rows = [(r.row_no, [None if c is None else (c.value, c.is_text) for c in r.cells]) for r in frame.orderBy("row_no").collect()]
    write_workbook(path, [("s", rows)])


def _encrypted(source: str, target: str) -> None:
    """A copy whose entries are marked as encrypted, as a workbook with a password would be."""
    with open(source, "rb") as file:
        content = bytearray(file.read())
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = content.find(mark)
        while at >= 0:
            content[at + flags] |= 1
            at = content.find(mark, at + 4)
    with open(target, "wb") as file:
        file.write(content)


def test_import_folders_reports_every_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    exports = punch_export(spark, [swipe("1", "A001", "1140210", "073251"), swipe("2", None, "1140210", "080000")])
    roster = roster_sheet(spark, [("Day", "E001", "Ann", "A001", "S1")])
    _workbook(f"{root}/exports/a/one.xlsx", exports)
    _workbook(f"{root}/roster/r.xlsx", roster)
    _encrypted(f"{root}/exports/a/one.xlsx", f"{root}/exports/locked.xlsx")
    for name in ("broken.xlsx", "~$one.xlsx"):
        with open(f"{root}/exports/{name}", "w") as out:
            out.write("broken")
    with open(f"{root}/drivers.csv", "w", encoding="utf-8-sig") as out:
        out.write("公務帳號,卡號,姓名\nA001,E001,Ann\n,,\n,E009,Bo\n")
    folders = [f"{root}/exports", f"{root}/roster", f"{root}/drivers.csv"]
    found = {r.file: r for r in jobs.import_folders(spark, *folders, f"{scratch_dir}/out", relative_to=root).collect()}
    assert {f: (r.kind, r.is_read, r.rows_read, r.rows_loaded) for f, r in found.items()} == {
        "exports/a/one.xlsx": ("punch", True, 8, 1), "exports/broken.xlsx": ("punch", False, 0, 0),
        "exports/locked.xlsx": ("punch", False, 0, 0), "roster/r.xlsx": ("roster", True, 2, 1), "drivers.csv": ("driver", True, 2, 1),
    }
    assert "BadZipFile" in found["exports/broken.xlsx"].reason and found["drivers.csv"].reason is None
    flagged = read_table(spark, f"{scratch_dir}/out/integrated_punch").collect()
    assert [(r.account_id, r.emp_id, r.punch_times) for r in flagged] == [("A001", "E001", ["07:32:51"])]
    without = jobs.import_folders(spark, folders[0], folders[1], None, f"{scratch_dir}/out", relative_to=root)
    assert without.count() == 4 and read_table(spark, f"{scratch_dir}/out/drivers").count() == 0


def test_reimport_decodes_only_what_changed(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    folders = [f"{root}/exports", f"{root}/roster", f"{root}/drivers.csv"]

    def export(name, *swipes):
        _workbook(f"{root}/exports/{name}.xlsx", punch_export(spark, [swipe(str(i), *each) for i, each in enumerate(swipes)]))

    def imported(folder=out):
        return {r.file.removeprefix("exports/"): (r.status, r.rows_loaded) for r in jobs.reimport_folders(spark, *folders, folder, relative_to=root).collect()}

    def content(folder):
        names = ("punch", "punch_rejects", "roster", "drivers", "integrated_punch")
        return {name: sorted(map(str, read_table(spark, f"{folder}/{name}").collect())) for name in names}

    export("same", ("A001", "1140110", "080000"), ("A001", "1140210", "080000"))
    export("grows", ("A001", "1140210", "170000"), (None, "1140210", "080000"))
    export("goes", ("A001", "1140310", "080000"), ("A002", "bad", "080000"))
    _workbook(f"{root}/roster/r.xlsx", roster_sheet(spark, [("Day", "E001", "Ann", "A001", "S1")]))
    with open(f"{root}/drivers.csv", "w", encoding="utf-8-sig") as file:
        file.write("公務帳號,卡號,姓名\nA001,E001,Ann\n")
    assert set(imported().values()) == {("new", 2), ("new", 1)}
    os.remove(f"{root}/exports/goes.xlsx")
    export("grows", ("A001", "1140210", "170000"), ("A001", "1140210", "180000"), ("A001", "1140401", "080000"))
    export("comes", ("A002", "1140110", "090000"))
    os.utime(f"{root}/exports/same.xlsx", (1, 1))
    assert imported() == {
        "same.xlsx": ("unchanged", 2), "grows.xlsx": ("changed", 3), "goes.xlsx": ("removed", 0), "comes.xlsx": ("new", 1),
        "roster/r.xlsx": ("unchanged", 1), "drivers.csv": ("unchanged", 1),
    }
    imported(f"{scratch_dir}/anew")
    assert content(out) == content(f"{scratch_dir}/anew")
    versions = os.listdir(f"{out}/versions")
    assert {status for status, _ in imported().values()} == {"unchanged"} and os.listdir(f"{out}/versions") == versions
    decoded = workbooks.decode_changed(spark, folders[0], read_table(spark, f"{out}/files"), root)
    assert decoded.count() == 3 and decoded.where("is_known").count() == 3  # closing rows only


def test_payroll_month_adds_up_what_an_employee_has(spark):
    day = dt.date(2025, 2, 10)
    days = spark.createDataFrame([("E1", day), ("E1", day), ("E1", dt.date(2025, 3, 1)), (None, day)], "emp_id string, punch_date date")
    overtime = spark.createDataFrame([("E1", day, 2.0, 3.0), ("E2", day, 1.0, 1.5)], "emp_id string, punch_date date, overtime_hours double, weighted_overtime_hours double")
    leave_rows = [("E3", "Ann", dt.date(2025, 2, 1), 1, 2, 0, 500), ("E3", "Anne", dt.date(2025, 2, 1), 0, 0, 1, 7)]
    leave_rows = spark.createDataFrame(leave_rows, "emp_id string, name string, period date, sick_days int, personal_days int, other_days int, total_deduction long")
    rows = payroll.payroll_month(days, days.limit(0), overtime, leave_rows).orderBy("emp_id", "month").collect()
    assert [(r.emp_id, r.month.month, r.attendance_days, r.night_meal_days, r.overtime_hours, int(r.leave_days), r.leave_deduction) for r in rows] == [
        ("E1", 2, 1, 0, 2.0, 0, 0), ("E1", 3, 1, 0, 0.0, 0, 0), ("E2", 2, 0, 0, 1.0, 0, 0), ("E3", 2, 0, 0, 0.0, 4, 507),
    ]


def test_late_exports_leave_night_meals_owed(spark):
    paid, late = dt.datetime(2025, 3, 9, 23, 59), dt.datetime(2025, 3, 10)
    on_time = punch_export(spark, [swipe("1", "A1", "1140210", "220000"), swipe("2", "A1", "1140211", "200000")], file="a", modified=paid)
    after = punch_export(spark, [swipe("1", "A1", "1140210", "220000"), swipe("2", "A1", "1140211", "213000"), swipe("3", "A1", "1140212", "230000"), swipe("4", "A1", "1140301", "230000")], file="b", modified=late)
    lines = punches.roster_lines(quality.validate_roster(sheets.scan_sheet_table(roster_sheet(spark, [("Day", "E1", "Ann", "A1", "S")]))))
    valid = quality.validate_punches(sheets.scan_paged_export(on_time.unionByName(after)), extra=["modified"])
    assert [tuple(r) for r in payroll.night_meal_corrections(valid, lines).collect()] == [("Day", "E1", "A1", "Ann", 2025, 2, 1, 3, 2, "11, 12")]


def test_statements_are_escaped_and_paged(spark):
    rows = spark.createDataFrame([("x<y", i, '<b>"&\'') for i in range(5)] + [(None, 9, None)], "cls string, n int, note string")
    pages = render_statements(rows, "daily", F.col("cls"), {"n": "No", "note": "Note"}, ["n"], {"Sum": F.sum("n")}, page_rows=2).collect()
    assert sorted((r.key, r.page, r.row_count) for r in pages) == [("-", 1, 1), ("x<y", 1, 2), ("x<y", 2, 2), ("x<y", 3, 1)]
    last = next(r.html for r in pages if r.page == 3)
    assert last == (
        '<section class="daily"><h2>x&lt;y</h2><dl><dt>筆數</dt><dd>5</dd><dt>Sum</dt><dd>10</dd></dl><table><tr><th>No</th><th>Note</th></tr>'
        "<tr><td>4</td><td>&lt;b&gt;&quot;&amp;&#x27;</td></tr></table></section>"
    )


def test_sql_over_views_and_stacked_sources(spark):
    spark.createDataFrame([("A", 1), ("A", 2), ("B'; --", 3)], "account string, n int").createOrReplaceTempView("made_up_swipes")
    found = scan_sql(spark, "SELECT sum(n) AS total FROM made_up_swipes WHERE account = :who", {"who": "B'; --"})
    assert [tuple(r) for r in found.collect()] == [(3,)]
    left, right = spark.createDataFrame([(1, "a"), (1, "a")], "x int, y string"), spark.createDataFrame([(2, True)], "x int, z boolean")
    assert sorted(union_sources([left, right]).select("x", "y", "z").collect(), key=str) == [(1, "a", None), (1, "a", None), (2, None, True)]


def test_run_folders_are_deleted_on_request(spark):
    path = workspace.run_dir(spark, "clean_up")
    spark.range(3).write.parquet(path)
    assert workspace.clear_runs(spark) >= 1 and not os.path.exists(path) and workspace.clear_runs(spark) == 0
