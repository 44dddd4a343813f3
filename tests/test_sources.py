"""Round trips for the file sources and sinks, on small files the tests write."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tests.support.sheets import MODIFIED, rows_frame, text, number, roster_sheet
from tests.support.xlsx import write_workbook
from timeclerk.sinks.csv import sink_csv
from timeclerk.sinks.tables import read_table, sink_table
from timeclerk.sources import drivers, sheets
from timeclerk.sources.csv import scan_csv, scan_driver_csv
from timeclerk.sources.workbooks import decode_workbook, scan_workbooks

SHEET_A = [
    (1, [("標題", True)]),
    (2, []),
    (3, [("x", True), None, ("3000000011", False), ("0.5", False), ("", True)]),
    (5, [None, None, ("  padded  ", True)]),
]
SHEET_B = [(1, [("日班", True), ("8", False)])]


def test_decode_workbook_keeps_positions_and_types(scratch_dir):
    path = os.path.join(scratch_dir, "book.xlsx")
    write_workbook(path, [("第一頁", SHEET_A), ("說明", SHEET_B)])
    with open(path, "rb") as fh:
        rows = list(decode_workbook(fh.read()))
    assert [(s, n, r) for s, n, r, _ in rows] == [("第一頁", 1, 1), ("第一頁", 1, 2), ("第一頁", 1, 3), ("第一頁", 1, 5),
                                                 ("說明", 2, 1)]
    cells = rows[2][3]
    assert cells[0] == {"value": "x", "is_text": True} and cells[1] is None
    assert cells[2] == {"value": "3000000011", "is_text": False}
    assert cells[3] == {"value": "0.5", "is_text": False}
    assert rows[1][3] == [] and rows[3][3][2]["value"] == "  padded  "


MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
PLAIN = '<row r="2" spans="1:3"><c r="A2" t="s"><v>1</v></c><c r="C2" s="4"><v>0.50</v></c><c r="D2" s="4"/></row>'


def test_plain_rows_are_read_without_an_element_for_each_cell(monkeypatch):
    from timeclerk.sources import workbooks

    monkeypatch.setattr(workbooks.ET, "iterparse", None)
    sheet = f'<?xml version="1.0" encoding="UTF-8"?>\n<worksheet {MAIN}><cols/><sheetData>{PLAIN}<row r="3"/></sheetData><pageMargins/></worksheet>'
    assert list(workbooks._sheet_rows(sheet.encode(), ["a", "b"])) == [(2, ["b", None, "0.5"], [True, None, False]), (3, [], [])]


@pytest.mark.parametrize("odd", [
    '<row r="3"><c r="B3" t="str"><v>x &amp; y</v></c></row>', '<row r="3"><c r="B3" t="str"><f>A1</f><v>x</v></c></row>',
    '<row r="3"><c r="B3"><v>1</v></c><c r="A3"><v>2</v></c></row>', '<row><c><v>1</v></c><c t="b"><v>1</v></c></row>',
    '<!-- <row r="9"></row> --><row r="3"></row>', "<row r='3'><c r='A3' t='inlineStr'><is><r><t>x</t></r><r><t>y</t></r></is></c></row>",
    '<row r="3"><c r="A3" t="inlineStr"><is><t></t></is></c><c r="B3" t="e"><v>#N/A</v></c><c r="C3" t="s"/></row>',
    '<row r="3"><c r="A3" t="str"><v><![CDATA[<row r="7">]]></v></c></row>', '<row r="3"><c r="A3" t="str"><v>a\r\nb</v></c></row>',
])
def test_rows_written_otherwise_read_as_the_xml_reader_reads_them(odd):
    from timeclerk.sources import workbooks

    sheet = f"<worksheet {MAIN}><sheetData>{PLAIN}{odd}{PLAIN}</sheetData></worksheet>".encode()
    rows = list(workbooks._sheet_rows(sheet, ["a", "b"]))
    assert rows == list(workbooks._parsed_rows(sheet, ["a", "b"])) and len(rows) == 3
    for broken in (sheet[:-5], sheet.replace(b"</sheetData>", b""), sheet.replace(b"</worksheet>", b"<x></worksheet>")):
        with pytest.raises(workbooks.ET.ParseError):
            list(workbooks._sheet_rows(broken, ["a", "b"]))


def test_scan_workbooks_folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "books")
    os.makedirs(os.path.join(root, "unit"))
    write_workbook(os.path.join(root, "unit", "a.xlsx"), [("第一頁", SHEET_A)])
    write_workbook(os.path.join(root, "b.xlsx"), [("第一頁", SHEET_A), ("說明", SHEET_B)], inline=True)
    df = scan_workbooks(spark, root, relative_to=root)
    got = sorted((r.file, r.sheet, r.sheet_no, r.row_no) for r in df.collect())
    assert ("unit/a.xlsx", "第一頁", 1, 3) in got and ("b.xlsx", "說明", 2, 1) in got
    assert len(got) == 9
    only = scan_workbooks(spark, root, sheet_names=["說明"], relative_to=root).collect()
    assert [(r.file, r.row_no) for r in only] == [("b.xlsx", 1)]


def test_scan_workbooks_hands_back_rows_in_chunks(spark, scratch_dir, monkeypatch):
    from timeclerk.sources import workbooks

    root = os.path.join(scratch_dir, "chunked")
    os.makedirs(root)
    for name in ("a.xlsx", "b.xlsx", "c.xlsx"):
        write_workbook(os.path.join(root, name), [("第一頁", SHEET_A), ("說明", SHEET_B)])
    monkeypatch.setattr(workbooks, "OUTPUT_CHUNK_ROWS", 2)
    got = [(r.file, r.sheet, r.row_no) for r in scan_workbooks(spark, root, relative_to=root).collect()]
    expected = [(f, "第一頁", n) for f in ("a.xlsx", "b.xlsx", "c.xlsx") for n in (1, 2, 3, 5)]
    expected += [(f, "說明", 1) for f in ("a.xlsx", "b.xlsx", "c.xlsx")]
    assert sorted(got) == sorted(expected)


def test_large_workbooks_are_cut_at_their_sheets(spark, scratch_dir, monkeypatch):
    from timeclerk.sources import workbooks

    root = os.path.join(scratch_dir, "large")
    os.makedirs(root)
    long_sheet = [(n, [(f"名{n * 7919 % 1000}", True), (str(n), False)]) for n in range(1, 400)]
    write_workbook(os.path.join(root, "long.xlsx"), [("第一頁", SHEET_A), ("a", long_sheet), ("說明", SHEET_B), ("b", long_sheet), ("c", SHEET_B)])
    write_workbook(os.path.join(root, "short.xlsx"), [("說明", SHEET_B)])
    with open(os.path.join(root, "long.xlsx"), "rb") as file:
        content = file.read()
    with open(os.path.join(root, "torn.xlsx"), "wb") as file:
        file.write(content[:-100])
    whole = workbooks.decode_files(spark, root, relative_to=root).where("row_no IS NOT NULL").collect()
    monkeypatch.setattr(workbooks, "PIECE_BYTES", 2_000)
    assert [names for names, _ in workbooks.cut_workbook(content, piece_bytes=2_000)] == [["第一頁"], ["a"], ["說明"], ["b"], ["c"]]
    assert [names for names, _ in workbooks.cut_workbook(content, ["c", "說明"], 2_000)] == [["說明", "c"]]
    decoded = workbooks.decode_files(spark, root, relative_to=root)
    assert sorted(decoded.where("row_no IS NOT NULL").collect(), key=str) == sorted(whole, key=str) and len(whole) == 805
    ends = {r.file: r.problem for r in workbooks.closing_rows(decoded).collect()}
    assert set(ends) == {"long.xlsx", "short.xlsx", "torn.xlsx"} and "BadZipFile" in ends["torn.xlsx"] and ends["long.xlsx"] is None
    only = scan_workbooks(spark, root, sheet_names=["c"], relative_to=root).collect()
    assert [(r.file, r.sheet_no) for r in only] == [("long.xlsx", 5)]


def test_missing_folder_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        scan_workbooks(spark, os.path.join(scratch_dir, "nowhere")).collect()


def test_driver_csv_with_bom(spark, scratch_dir):
    path = os.path.join(scratch_dir, "drivers.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write('公務帳號,卡號,姓名\nA00000001 ,3000000001,王小明\n,,\n" a00000002",,"李,大同"\n')
    rows = scan_driver_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("A00000001 ", "3000000001", "王小明"), (" a00000002", None, "李,大同")]


def test_sink_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("甲", 1, None), ("乙,丙", 2, "x")], "name string, n int, note string")
    out = os.path.join(scratch_dir, "out")
    assert sink_csv(df, out) == 2
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    with open(os.path.join(out, parts[0]), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = scan_csv(spark, out)
    assert back.columns == ["name", "n", "note"]
    assert sorted(tuple(r) for r in back.collect()) == [("乙,丙", "2", "x"), ("甲", "1", None)]
    assert sink_csv(df.limit(0), os.path.join(scratch_dir, "none"), skip_empty=True) == 0
    assert not os.path.exists(os.path.join(scratch_dir, "none"))


def test_sink_table_modes(spark, scratch_dir):
    df = spark.createDataFrame([(2025, 1, "a"), (2025, 2, "b")], "year int, month int, v string")
    path = os.path.join(scratch_dir, "t")
    assert sink_table(df, path, "replace", ("year", "month")) == 2
    assert sink_table(df, path, "append", ("year", "month")) == 2
    assert read_table(spark, path).count() == 4
    assert sink_table(df, path, "replace", ("year", "month")) == 2
    assert sorted(r.v for r in read_table(spark, path).collect()) == ["a", "b"]
    assert sink_table(df.limit(0), path, "replace") == 0
    assert read_table(spark, path).count() == 2
    with pytest.raises(AnalysisException):
        sink_table(df, path, "fail")


def test_scan_sheet_table_skips_note_sheets_and_empty_rows(spark):
    roster = roster_sheet(spark, [("日班", "C1", "甲", "A1", "S1"), ("日班", None, " 乙 ", " A2", None)])
    note = rows_frame(spark, [("roster/班別名單.xlsx", "隊部", 2, 1, MODIFIED, [text("（本班目前無人員）")])])
    blank = rows_frame(spark, [("roster/班別名單.xlsx", "日班", 1, 9, MODIFIED, [])])
    table = sheets.scan_sheet_table(roster.unionByName(note).unionByName(blank)).collect()
    assert [(r.row_no, r.account_id, r.name) for r in sorted(table, key=lambda r: r.row_no)] == [
        (2, "A1", "甲"), (3, " A2", " 乙 ")]


def test_standardize_columns_presets(spark):
    rows = rows_frame(spark, [("f", "s", 1, 6, MODIFIED, [text("序號"), None, text("刷卡時間"), text("其他")])])
    got = {(r.position, r.column_name) for r in sheets.standardize_columns(rows, "punch", 6, sheets.PUNCH_HEADERS).collect()}
    assert got == {(1, "seq_no"), (3, "punch_time"), (4, "其他")}


def test_filter_numeric_rows_is_strict(spark):
    values = ["12", " 7 ", "-3.50", "NaN", "1e3", "１２", "", "序號", "5."]
    rows = [("f", "s", 1, 6, MODIFIED, [text("序號")])] + [
        ("f", "s", 1, 7 + i, MODIFIED, [number(v) if v else None]) for i, v in enumerate(values)
    ]
    got = {r.row_no: str(r.seq_value) for r in sheets.filter_numeric_rows(rows_frame(spark, rows)).collect()}
    assert got == {7: "12.000000", 8: "7.000000", 9: "-3.500000"}


def test_drop_empty_and_load_drivers(spark):
    df = spark.createDataFrame(
        [("A1 ", None, None), ("A1 ", None, None), (None, None, None), ("a1", None, "")],
        "account_id string, emp_id string, name string",
    )
    kept = drivers.drop_empty(df)
    assert kept.columns == ["account_id", "name"] and kept.count() == 3
    keys = sorted(r.account_id for r in drivers.load_drivers(df).collect())
    assert keys == ["A1 ", "a1"]
    assert drivers.load_drivers(None, spark).count() == 0
