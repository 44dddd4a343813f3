"""Independent statements of report results as DuckDB SQL over the raw tables.

Each constant is one SELECT over the views punch_sheet_rows, roster_sheet_rows,
leave_sheet_rows and driver_list, written from the report definitions rather
than from the Spark code, so a test can run both and compare rows.  The shared
steps (header lookup, cleaning, validation, roster lines, integration, leave
grid parsing) are common table expressions prepended to each query.
"""

from __future__ import annotations

from timeclerk.functions.text import WHITESPACE_CLASS


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _blank_null(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR length({_strip(expr)}) = 0 THEN NULL ELSE {expr} END"


def _pos(header: str) -> str:
    return f"NULLIF(list_position(list_transform(cells, lambda c: c.value), '{header}'), 0)"


_DECIMAL = "'[+-]?[0-9]+(\\.[0-9]+)?'"

SWIPE_STEPS = f"""
hdr AS (
  SELECT file, sheet, {_pos('序號')} AS p_seq, {_pos('卡號')} AS p_emp, {_pos('公務帳號')} AS p_acc,
         {_pos('人員姓名')} AS p_name, {_pos('刷卡日期')} AS p_date, {_pos('刷卡時間')} AS p_time
  FROM punch_sheet_rows WHERE row_no = 6
),
rec AS (
  SELECT r.file, r.sheet, r.sheet_no, r.row_no, r.modified,
         r.cells[h.p_seq].value AS seq_no, r.cells[h.p_emp].value AS emp_id, r.cells[h.p_acc].value AS account_id,
         r.cells[h.p_name].value AS name, r.cells[h.p_date].value AS punch_date, r.cells[h.p_time].value AS punch_time
  FROM punch_sheet_rows r JOIN hdr h ON r.file = h.file AND r.sheet = h.sheet
  WHERE r.row_no > 6
    AND (h.p_seq IS NULL OR coalesce(regexp_full_match({_strip('r.cells[h.p_seq].value')}, {_DECIMAL}), false))
),
txt AS (
  SELECT *, {_strip('punch_date')} AS d0, {_strip('punch_time')} AS t0 FROM rec
),
norm AS (
  SELECT *,
    CASE WHEN regexp_full_match(d0, '[0-9]{{7}}')
         THEN CAST(TRY_CAST(substr(d0, 1, 3) AS INTEGER) + 1911 AS VARCHAR) || '-' || substr(d0, 4, 2) || '-' || substr(d0, 6, 2)
         ELSE d0 END AS date_text,
    CASE WHEN t0 = '' THEN NULL
         WHEN regexp_full_match(t0, '[0-9]{{6}}') THEN substr(t0, 1, 2) || ':' || substr(t0, 3, 2) || ':' || substr(t0, 5, 2)
         ELSE t0 END AS time_text,
    TRY_CAST({_strip('seq_no')} AS DECIMAL(38, 6)) AS seq_num
  FROM txt
),
chk AS (
  SELECT *,
    coalesce(account_id IS NOT NULL AND length(account_id) BETWEEN 1 AND 50 AND length({_strip('account_id')}) > 0, false)
      AS ok_account,
    coalesce(regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS ok_date,
    coalesce(regexp_matches(time_text, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND TRY_CAST(substr(time_text, 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(time_text, 4, 2) AS INTEGER) <= 59
      AND TRY_CAST(substr(time_text, 7, 2) AS INTEGER) <= 59, false) AS ok_time,
    coalesce(seq_no IS NULL OR length({_strip('seq_no')}) = 0 OR (seq_num = floor(seq_num)), false) AS ok_seq
  FROM norm
),
valid AS (
  SELECT file, sheet, row_no, CAST(seq_num AS BIGINT) AS seq_no, {_blank_null('emp_id')} AS emp_id,
         {_strip('account_id')} AS account_id, {_blank_null('name')} AS name,
         CAST(substr(date_text, 1, 10) AS DATE) AS punch_date, substr(time_text, 1, 8) AS punch_time
  FROM chk WHERE ok_account AND ok_date AND ok_time AND ok_seq
),
rhdr AS (
  SELECT file, sheet, list_transform(cells, lambda c: c.value) AS names, {_pos('班別')} AS p_cls, {_pos('卡號')} AS p_emp,
         {_pos('姓名')} AS p_name, {_pos('公務帳號')} AS p_acc, {_pos('班次ID')} AS p_sid
  FROM roster_sheet_rows WHERE row_no = 1
),
rtab AS (
  SELECT r.file, r.sheet, r.row_no, r.cells[h.p_cls].value AS shift_class, r.cells[h.p_emp].value AS emp_id,
         r.cells[h.p_name].value AS name, r.cells[h.p_acc].value AS account_id, r.cells[h.p_sid].value AS shift_id
  FROM roster_sheet_rows r JOIN rhdr h ON r.file = h.file AND r.sheet = h.sheet
  WHERE r.row_no > 1 AND len(list_filter(generate_series(1, len(r.cells)), lambda i:
        h.names[i] IS NOT NULL AND h.names[i] <> '' AND r.cells[i].value IS NOT NULL AND r.cells[i].value <> '')) > 0
),
vroster AS (
  SELECT file, sheet, row_no, {_strip('account_id')} AS account_id, {_blank_null('emp_id')} AS emp_id,
         {_blank_null('name')} AS name, {_strip('shift_class')} AS shift_class, {_blank_null('shift_id')} AS shift_id
  FROM rtab
  WHERE coalesce(length(account_id) BETWEEN 1 AND 50 AND length({_strip('account_id')}) > 0, false)
    AND coalesce(length(shift_class) BETWEEN 1 AND 50 AND length({_strip('shift_class')}) > 0, false)
),
lines AS (
  SELECT account_id, shift_class,
         first(emp_id ORDER BY emp_id NULLS FIRST, name NULLS FIRST, shift_id NULLS FIRST) AS emp_id,
         first(name ORDER BY emp_id NULLS FIRST, name NULLS FIRST, shift_id NULLS FIRST) AS name,
         first(shift_id ORDER BY emp_id NULLS FIRST, name NULLS FIRST, shift_id NULLS FIRST) AS shift_id,
         count(*) AS line_count
  FROM vroster GROUP BY account_id, shift_class
),
days AS (
  SELECT account_id, punch_date, list_sort(list(punch_time)) AS punch_times FROM valid GROUP BY account_id, punch_date
),
integ AS (
  SELECT d.account_id, l.emp_id, l.name, l.shift_class, d.punch_date, d.punch_times
  FROM days d LEFT JOIN lines l ON d.account_id = l.account_id
),
dkeys AS (SELECT DISTINCT account_id FROM driver_list WHERE account_id IS NOT NULL),
flagged AS (
  SELECT i.*, k.account_id IS NOT NULL AS is_driver FROM integ i LEFT JOIN dkeys k ON i.account_id = k.account_id
),
meal AS (
  SELECT shift_class, emp_id, account_id, name, punch_date, CAST(year(punch_date) AS INTEGER) AS year,
         CAST(month(punch_date) AS INTEGER) AS month, CAST(day(punch_date) AS INTEGER) AS day,
         list_max(punch_times) AS last_time, is_driver
  FROM flagged WHERE shift_class IS NOT NULL AND list_max(punch_times) > '21:00:00'
),
summary AS (
  SELECT shift_class, emp_id, account_id, name, year, month, lpad(CAST(month AS VARCHAR), 2, '0') || '月' AS month_label,
         count(DISTINCT punch_date) AS meal_days,
         array_to_string(list_sort(list(DISTINCT lpad(CAST(day AS VARCHAR), 2, '0'))), ', ') AS days_text,
         bool_or(is_driver) AS is_driver
  FROM meal GROUP BY shift_class, emp_id, account_id, name, year, month
)
"""

LEAVE_STEPS = f"""
layout AS (
  SELECT file,
    arg_min(cells[1].value, row_no) FILTER (WHERE sheet_no = 1) AS title,
    min(row_no) FILTER (WHERE sheet_no = 1 AND cells[1].value = '人事編號') AS marker_row
  FROM leave_sheet_rows GROUP BY file
),
title_parts AS (
  SELECT file, marker_row, translate(title, '０１２３４５６７８９', '0123456789') AS t FROM layout
),
periods_raw AS (
  SELECT file, marker_row,
    CASE WHEN regexp_matches(t, '([0-9]+){WHITESPACE_CLASS}*年{WHITESPACE_CLASS}*([0-9]+){WHITESPACE_CLASS}*月')
         THEN TRY_CAST(regexp_extract(t, '([0-9]+){WHITESPACE_CLASS}*年{WHITESPACE_CLASS}*([0-9]+){WHITESPACE_CLASS}*月', 1) AS INTEGER) END
      AS year_roc,
    CASE WHEN regexp_matches(t, '([0-9]+){WHITESPACE_CLASS}*年{WHITESPACE_CLASS}*([0-9]+){WHITESPACE_CLASS}*月')
         THEN TRY_CAST(regexp_extract(t, '([0-9]+){WHITESPACE_CLASS}*年{WHITESPACE_CLASS}*([0-9]+){WHITESPACE_CLASS}*月', 2) AS INTEGER) END
      AS month
  FROM title_parts
),
periods AS (
  SELECT file, marker_row, year_roc, month, year_roc + 1911 AS year, make_date(year_roc + 1911, month, 1) AS period
  FROM periods_raw WHERE year_roc IS NOT NULL AND month BETWEEN 1 AND 12
),
grid_raw AS (
  SELECT r.file, p.period, r.row_no, r.cells,
         CASE WHEN r.cells[1].value <> '' THEN r.cells[1].value END AS own_emp,
         CASE WHEN r.cells[2].value <> '' THEN r.cells[2].value END AS own_name
  FROM leave_sheet_rows r JOIN layout l ON r.file = l.file LEFT JOIN periods p ON r.file = p.file
  WHERE r.sheet_no = 1 AND l.marker_row IS NOT NULL AND r.row_no >= l.marker_row + 2
),
grid AS (
  SELECT *,
    last_value(own_emp IGNORE NULLS) OVER (PARTITION BY file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS emp_id,
    last_value(own_name IGNORE NULLS) OVER (PARTITION BY file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name
  FROM grid_raw
),
day_cells AS (
  SELECT file, period, row_no, emp_id, name, p - 2 AS day, cells[p].value AS cell_text, cells[p].is_text AS is_text
  FROM (SELECT *, unnest(generate_series(3, greatest(len(cells), 2))) AS p FROM grid WHERE period IS NOT NULL)
  WHERE p >= 3
),
cells AS (
  SELECT file, period, row_no, CAST(day AS INTEGER) AS day, emp_id, name, CAST(period + (day - 1) * INTERVAL 1 DAY AS DATE) AS cell_date,
         cell_text
  FROM day_cells
  WHERE coalesce(is_text, false) AND length({_strip('cell_text')}) > 0 AND day <= day(last_day(period))
),
cell_entries AS (
  SELECT *, list_filter(list_zip(
      regexp_extract_all(x, '([^0-9,]+)([0-9]+(?:\\.[0-9]+)?)', 1),
      regexp_extract_all(x, '([^0-9,]+)([0-9]+(?:\\.[0-9]+)?)', 2)), lambda e: CAST(e[2] AS DECIMAL(38, 6)) <> 0) AS ents
  FROM (SELECT *, regexp_replace(translate(cell_text, '０１２３４５６７８９', '0123456789'),
        '[0-9]{{1,2}}:[0-9]{{2}}{WHITESPACE_CLASS}*~{WHITESPACE_CLASS}*[0-9]{{1,2}}:[0-9]{{2}}', '', 'g') AS x FROM cells)
),
entries AS (
  SELECT file, period, row_no, day, CAST(i AS INTEGER) AS entry_no, emp_id, name, cell_date, cell_text,
         ents[i][1] AS raw_label, CAST(ents[i][2] AS DECIMAL(38, 6)) AS amount
  FROM (SELECT *, unnest(generate_series(1, greatest(len(ents), 1))) AS i FROM cell_entries)
  WHERE i <= len(ents)
),
typed AS (
  SELECT *,
    coalesce(map_extract_value(MAP {{'扣事': '事假', '扣病': '傷病', '扣特': '特休', '扣補': '補休', '生理': '傷病', '生理假': '傷病'}}, lbl), lbl)
      AS leave_type,
    list_sort(list_distinct(list_filter([
      CASE WHEN contains(raw_label, '休一') OR contains(raw_label, '例一') THEN 0 END,
      CASE WHEN contains(raw_label, '休二') OR contains(raw_label, '例二') THEN 1 END,
      CASE WHEN contains(raw_label, '休三') OR contains(raw_label, '例三') THEN 2 END,
      CASE WHEN contains(raw_label, '休四') OR contains(raw_label, '例四') THEN 3 END,
      CASE WHEN contains(raw_label, '休五') OR contains(raw_label, '例五') THEN 4 END,
      CASE WHEN contains(raw_label, '休六') OR contains(raw_label, '例六') THEN 5 END,
      CASE WHEN contains(raw_label, '休日') OR contains(raw_label, '例日') OR contains(raw_label, '例假') THEN 6 END
    ], lambda v: v IS NOT NULL))) AS rest_days
  FROM (SELECT *, {_strip("regexp_replace(raw_label, '\\([^)]*\\)', '', 'g')")} AS lbl FROM entries)
),
expanded AS (
  SELECT t.*, CASE WHEN amount >= 1 AND amount = floor(amount) THEN
      list_slice(list_filter(list_transform(generate_series(0, CAST(amount AS INTEGER) * 3 - 1), lambda k: CAST(cell_date + k * INTERVAL 1 DAY AS DATE)),
                 lambda d: NOT list_contains(rest_days, isodow(d) - 1)), 1, CAST(amount AS INTEGER))
      ELSE [cell_date] END AS dates
  FROM typed t WHERE amount <= 366
),
leave_days AS (
  SELECT file, row_no, day AS cell_day, entry_no, period, emp_id, name, d AS date, leave_type,
         CAST(CASE WHEN amount >= 1 AND amount = floor(amount) THEN 1 ELSE amount END AS DECIMAL(18, 6)) AS leave_day,
         cell_text AS source_text
  FROM (SELECT *, unnest(dates) AS d FROM expanded)
),
priced AS (
  SELECT *, CAST(CASE
      WHEN leave_day <= 0 THEN 0
      WHEN leave_type = '事假' THEN CASE WHEN ceil(leave_day / 0.5) * 0.5 <= 0.5 THEN 167 ELSE 333 END
      WHEN leave_type = '傷病' THEN CASE WHEN ceil(leave_day / 0.5) * 0.5 <= 0.5 THEN 84 ELSE 167 END
      ELSE 0 END AS BIGINT) AS deduction
  FROM leave_days
)
"""


def _with(steps: str, body: str) -> str:
    return "WITH " + steps.strip() + "\n" + body.strip()


VALID_SWIPES_SQL = _with(SWIPE_STEPS, "SELECT * FROM valid")

SWIPE_VALIDATION_SUMMARY_SQL = _with(SWIPE_STEPS, """
SELECT count(*) AS checked_count,
       count(*) FILTER (WHERE ok_account AND ok_date AND ok_time AND ok_seq) AS valid_count,
       count(*) FILTER (WHERE NOT (ok_account AND ok_date AND ok_time AND ok_seq)) AS rejected_count,
       CAST(coalesce(sum(CAST(NOT ok_account AS INTEGER) + CAST(NOT ok_date AS INTEGER) + CAST(NOT ok_time AS INTEGER)
            + CAST(NOT ok_seq AS INTEGER)), 0) AS BIGINT) AS error_count,
       count(*) FILTER (WHERE NOT (ok_account AND ok_date AND ok_time AND ok_seq)) = 0 AS success
FROM chk
""")

ROSTER_LINES_SQL = _with(SWIPE_STEPS, "SELECT account_id, shift_class, emp_id, name, shift_id, line_count FROM lines")

INTEGRATED_SWIPES_SQL = _with(SWIPE_STEPS, "SELECT * FROM integ")

DRIVER_FLAGS_SQL = _with(SWIPE_STEPS, "SELECT * FROM flagged")

DAY_STATS_SQL = _with(SWIPE_STEPS, """
SELECT account_id, shift_class, punch_date, list_min(punch_times) AS first_time, list_max(punch_times) AS last_time,
       CAST(len(punch_times) AS INTEGER) AS punch_count
FROM integ
""")

DATES_WITH_ROWS_SQL = _with(SWIPE_STEPS, """
SELECT punch_date, strftime(punch_date, '%m-%d') AS mm_dd, count(*) AS row_count,
       strftime(punch_date, '%m-%d') || ' (週' || substr('日一二三四五六', CAST(dayofweek(punch_date) AS INTEGER) + 1, 1)
         || ') - ' || CAST(count(*) AS VARCHAR) || '筆' AS label
FROM integ GROUP BY punch_date
""")

SWIPE_DATE_SPINE_SQL = _with(SWIPE_STEPS, """
SELECT CAST(d AS DATE) AS date, CAST(dayofweek(d) AS INTEGER) AS weekday,
       substr('日一二三四五六', CAST(dayofweek(d) AS INTEGER) + 1, 1) AS weekday_zh
FROM (SELECT unnest(generate_series(min(punch_date), max(punch_date), INTERVAL 1 DAY)) AS d FROM valid HAVING count(*) > 0)
""")

IDENTITY_DIRECTORY_SQL = _with(SWIPE_STEPS, """
SELECT emp_id, account_id, name, shift_class, count(*) AS row_count FROM integ GROUP BY ALL
""")

NIGHT_MEAL_DAYS_SQL = _with(SWIPE_STEPS, "SELECT * FROM meal")

NIGHT_MEAL_MONTHLY_SQL = _with(SWIPE_STEPS, "SELECT * FROM summary")

NIGHT_MEAL_TOTALS_SQL = _with(SWIPE_STEPS, """
SELECT true AS is_total, CAST(NULL AS VARCHAR) AS shift_class, count(*) AS summary_rows,
       CAST(coalesce(sum(meal_days), 0) AS BIGINT) AS meal_days, count(DISTINCT shift_class) AS class_count,
       count(*) FILTER (WHERE is_driver) AS driver_rows
FROM summary
UNION ALL
SELECT false, shift_class, count(*), CAST(sum(meal_days) AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM summary GROUP BY shift_class
""")

REPEATED_SWIPES_SQL = _with(SWIPE_STEPS, """
SELECT account_id, punch_date, punch_time, count(*) AS copies, count(DISTINCT file) AS file_count,
       array_to_string(list_sort(list(DISTINCT file)), ', ') AS files
FROM valid GROUP BY account_id, punch_date, punch_time HAVING count(*) > 1
""")

UNROSTERED_SQL = _with(SWIPE_STEPS, """
SELECT account_id, count(*) AS swipe_count, count(DISTINCT punch_date) AS day_count, min(punch_date) AS first_date,
       max(punch_date) AS last_date
FROM valid WHERE account_id NOT IN (SELECT account_id FROM lines) GROUP BY account_id
""")

GAP_FILLED_CALENDAR_SQL = _with(SWIPE_STEPS, """
, ids AS (SELECT DISTINCT emp_id, account_id, name, shift_class FROM integ),
spine AS (SELECT CAST(unnest(generate_series(min(punch_date), max(punch_date), INTERVAL 1 DAY)) AS DATE) AS date FROM valid)
SELECT i.emp_id, i.account_id, i.name, i.shift_class, s.date,
       substr('日一二三四五六', CAST(dayofweek(s.date) AS INTEGER) + 1, 1) AS weekday_zh,
       coalesce(array_to_string(g.punch_times, ', '), '') AS times_text, CAST(coalesce(len(g.punch_times), 0) AS INTEGER) AS punch_count
FROM ids i JOIN spine s ON true
LEFT JOIN integ g ON g.account_id = i.account_id AND g.shift_class IS NOT DISTINCT FROM i.shift_class AND g.punch_date = s.date
""")

LEAVE_PERIODS_SQL = _with(LEAVE_STEPS, "SELECT file, year_roc, month, year, period FROM periods")

LEAVE_CELLS_SQL = _with(LEAVE_STEPS, "SELECT file, period, row_no, day, emp_id, name, cell_date, cell_text FROM cells")

LEAVE_ENTRY_PAIRS_SQL = _with(LEAVE_STEPS, """
SELECT file, row_no, day, entry_no, emp_id, name, cell_date, raw_label, CAST(amount AS DECIMAL(18, 6)) AS amount, cell_text
FROM entries
""")

LEAVE_RECORDS_SQL = _with(LEAVE_STEPS, """
SELECT file, row_no, cell_day, entry_no, period, emp_id, name, date, CAST(year(date) - 1911 AS INTEGER) AS year_roc,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, substr('一二三四五六日', CAST(isodow(date) AS INTEGER), 1) AS weekday_zh,
       leave_type, leave_day, source_text
FROM leave_days
""")

PRICED_LEAVE_SQL = _with(LEAVE_STEPS, """
SELECT file, row_no, cell_day, entry_no, date, period, emp_id, name, leave_type, leave_day, deduction FROM priced
""")

LEAVE_PERIOD_TOTALS_SQL = _with(LEAVE_STEPS, """
SELECT period, count(*) AS record_count, count(DISTINCT emp_id) AS employee_count,
       CAST(coalesce(sum(deduction) FILTER (WHERE leave_type = '傷病'), 0) AS BIGINT) AS sick_deduction,
       CAST(coalesce(sum(deduction) FILTER (WHERE leave_type = '事假'), 0) AS BIGINT) AS personal_deduction,
       CAST(coalesce(sum(deduction), 0) AS BIGINT) AS total_deduction
FROM priced GROUP BY period
""")

SWIPE_RECORDS_SQL = f"""
WITH hdr AS (
  SELECT file, sheet, {_pos('序號')} AS p_seq, {_pos('卡號')} AS p_emp, {_pos('公務帳號')} AS p_acc,
         {_pos('身分證字號')} AS p_id, {_pos('人員姓名')} AS p_name, {_pos('刷卡日期')} AS p_date,
         {_pos('刷卡時間')} AS p_time, {_pos('門禁名稱')} AS p_gate, {_pos('進出狀態')} AS p_dir
  FROM punch_sheet_rows WHERE row_no = 6
)
SELECT r.file, r.sheet, r.row_no, r.cells[h.p_seq].value AS seq_no, r.cells[h.p_emp].value AS emp_id,
       r.cells[h.p_acc].value AS account_id, r.cells[h.p_id].value AS id_number, r.cells[h.p_name].value AS name,
       r.cells[h.p_date].value AS punch_date, r.cells[h.p_time].value AS punch_time,
       r.cells[h.p_gate].value AS gate_name, r.cells[h.p_dir].value AS direction
FROM punch_sheet_rows r JOIN hdr h ON r.file = h.file AND r.sheet = h.sheet
WHERE r.row_no > 6
  AND (h.p_seq IS NULL OR coalesce(regexp_full_match({_strip('r.cells[h.p_seq].value')}, {_DECIMAL}), false))
"""

NORMALIZED_DATES_SQL = _with(SWIPE_STEPS, "SELECT file, sheet, row_no, punch_date AS raw_date, date_text FROM norm")

NORMALIZED_TIMES_SQL = _with(SWIPE_STEPS, "SELECT file, sheet, row_no, punch_time AS raw_time, time_text FROM norm")

REJECTS_PER_FILE_SQL = _with(SWIPE_STEPS, """
, per_file AS (
  SELECT file, count(*) AS checked_count,
         count(*) FILTER (WHERE ok_account AND ok_date AND ok_time AND ok_seq) AS valid_count,
         count(*) FILTER (WHERE NOT (ok_account AND ok_date AND ok_time AND ok_seq)) AS rejected_count,
         count(*) FILTER (WHERE NOT ok_account) AS f_account, count(*) FILTER (WHERE NOT ok_date) AS f_date,
         count(*) FILTER (WHERE NOT ok_time) AS f_time, count(*) FILTER (WHERE NOT ok_seq) AS f_seq
  FROM chk GROUP BY file
)
SELECT file, field, checked_count, valid_count, rejected_count, failed_count FROM (
  SELECT file, 'account_id' AS field, checked_count, valid_count, rejected_count, f_account AS failed_count FROM per_file
  UNION ALL SELECT file, 'punch_date', checked_count, valid_count, rejected_count, f_date FROM per_file
  UNION ALL SELECT file, 'punch_time', checked_count, valid_count, rejected_count, f_time FROM per_file
  UNION ALL SELECT file, 'seq_no', checked_count, valid_count, rejected_count, f_seq FROM per_file
)
""")

EXPORT_FILE_FIGURES_SQL = _with(SWIPE_STEPS, """
, raw AS (
  SELECT file, max(modified) AS modified, count(DISTINCT sheet) AS sheet_count, count(*) AS sheet_rows
  FROM punch_sheet_rows GROUP BY file
),
dat AS (
  SELECT file, count(*) AS data_rows FROM chk GROUP BY file
),
val AS (
  SELECT file, count(*) AS valid_rows, min(punch_date) AS first_date, max(punch_date) AS last_date FROM valid GROUP BY file
)
SELECT r.file, r.modified, r.sheet_count, r.sheet_rows, coalesce(d.data_rows, 0) AS data_rows,
       coalesce(v.valid_rows, 0) AS valid_rows, v.first_date, v.last_date
FROM raw r LEFT JOIN dat d ON r.file = d.file LEFT JOIN val v ON r.file = v.file
""")

ROSTER_TABLE_SQL = _with(SWIPE_STEPS, """
SELECT file, sheet, row_no, shift_class, emp_id, name, account_id, shift_id FROM rtab
""")

VALID_ROSTER_SQL = _with(SWIPE_STEPS, """
SELECT file, sheet, row_no, account_id, emp_id, name, shift_class, shift_id FROM vroster
""")

ROSTER_CONFLICTS_SQL = _with(SWIPE_STEPS, """
SELECT account_id, count(*) AS line_count, count(DISTINCT shift_class) AS class_count,
       array_to_string(list_sort(list(DISTINCT shift_class)), ', ') AS classes, count(DISTINCT emp_id) AS emp_id_count
FROM vroster GROUP BY account_id HAVING count(*) > 1
""")

DRIVER_KEYS_SQL = """
SELECT DISTINCT account_id, true AS is_driver FROM driver_list WHERE account_id IS NOT NULL
"""

VALID_DRIVERS_SQL = f"""
SELECT {_strip('account_id')} AS account_id, {_blank_null('emp_id')} AS emp_id, {_blank_null('name')} AS name,
       true AS is_driver
FROM driver_list WHERE account_id IS NOT NULL AND length({_strip('account_id')}) > 0
"""

PUNCH_POSITIONS_SQL = _with(SWIPE_STEPS, """
SELECT account_id, shift_class, punch_date, CAST(p AS INTEGER) AS position, punch_times[p] AS punch_time,
       p % 2 = 1 AS is_odd
FROM (SELECT *, unnest(generate_series(1, len(punch_times))) AS p FROM integ)
""")

WIDE_TIMES_SQL = _with(SWIPE_STEPS, """
SELECT account_id, emp_id, name, shift_class, punch_date,
""" + ",\n".join(f"       punch_times[{i}] AS punch_time_{i}" for i in range(1, 11)) + """,
       CAST(greatest(len(punch_times) - 10, 0) AS INTEGER) AS extra_count
FROM integ
""")

ONE_DAY_ROWS_SQL = _with(SWIPE_STEPS, """
SELECT account_id, emp_id, name, shift_class, punch_date, array_to_string(punch_times, ', ') AS times_text,
       CAST(len(punch_times) AS INTEGER) AS punch_count
FROM integ WHERE strftime(punch_date, '%m-%d') = '02-03'
""")

ONE_DAY_TOTALS_SQL = _with(SWIPE_STEPS, """
, d AS (SELECT * FROM flagged WHERE strftime(punch_date, '%m-%d') = '02-03')
SELECT true AS is_total, CAST(NULL AS VARCHAR) AS shift_class, count(*) AS row_count,
       count(DISTINCT shift_class) AS class_count, count(*) FILTER (WHERE is_driver) AS driver_rows FROM d
UNION ALL
SELECT false, shift_class, count(*), CAST(NULL AS BIGINT), count(*) FILTER (WHERE is_driver) FROM d GROUP BY shift_class
""")

IDENTITY_SEARCH_SQL = _with(SWIPE_STEPS, """
SELECT DISTINCT emp_id, account_id, name, shift_class FROM integ
WHERE contains(lower(concat_ws(' ', emp_id, account_id, name, shift_class)), 'a0000001')
""")

_CALENDAR = """
, ids AS (SELECT DISTINCT emp_id, account_id, name, shift_class FROM integ),
spine AS (SELECT CAST(unnest(generate_series(min(punch_date), max(punch_date), INTERVAL 1 DAY)) AS DATE) AS date FROM valid),
cal AS (
  SELECT i.emp_id, i.account_id, i.name, i.shift_class, s.date,
         coalesce(array_to_string(g.punch_times, ', '), '') AS times_text,
         CAST(coalesce(len(g.punch_times), 0) AS INTEGER) AS punch_count
  FROM ids i JOIN spine s ON true
  LEFT JOIN integ g ON g.account_id = i.account_id AND g.shift_class IS NOT DISTINCT FROM i.shift_class AND g.punch_date = s.date
)
"""

PRINT_SHEET_SQL = _with(SWIPE_STEPS, _CALENDAR + """
SELECT account_id, shift_class, date,
       CASE WHEN punch_count = 0 THEN 'none' WHEN punch_count <= 2 THEN 'low' ELSE 'normal' END AS band,
       strftime(date, '%m-%d') AS print_date,
       CASE WHEN times_text = '' OR punch_count = 0 THEN '－' ELSE replace(times_text, ', ', ' | ') END AS print_times
FROM cal
""")

CALENDAR_FIGURES_SQL = _with(SWIPE_STEPS, _CALENDAR + """
SELECT count(DISTINCT emp_id) AS employee_count, count(*) AS calendar_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT account_id) FILTER (WHERE account_id IN (SELECT account_id FROM dkeys)) AS driver_accounts
FROM cal
""")

EMPLOYEE_FIGURES_SQL = _with(SWIPE_STEPS, _CALENDAR + """
, named AS (
  SELECT emp_id, name, bool_or(account_id IN (SELECT account_id FROM dkeys)) AS drv FROM cal
  WHERE emp_id IS NOT NULL AND name IS NOT NULL GROUP BY emp_id, name
)
SELECT c.emp_id,
       array_to_string(list_sort(list(DISTINCT c.account_id) FILTER (WHERE c.account_id IS NOT NULL)), '、') AS accounts,
       (SELECT array_to_string(list_sort(list(CASE WHEN n.drv THEN n.name || ' (司機)' ELSE n.name END)), '、')
        FROM named n WHERE n.emp_id = c.emp_id) AS names,
       array_to_string(list_sort(list(DISTINCT c.shift_class) FILTER (WHERE c.shift_class IS NOT NULL)), '、') AS classes,
       count(*) FILTER (WHERE c.punch_count > 0) AS rows_with_punches, count(*) AS total_rows
FROM cal c WHERE c.emp_id IS NOT NULL GROUP BY c.emp_id
""")

CLASS_RATES_SQL = _with(SWIPE_STEPS, _CALENDAR + """
SELECT shift_class, date, count(*) AS identities, count(*) FILTER (WHERE punch_count > 0) AS present,
       CAST(count(*) FILTER (WHERE punch_count > 0) AS DOUBLE) / count(*) AS rate
FROM cal WHERE shift_class IS NOT NULL GROUP BY shift_class, date
""")

ABSENCE_RUNS_SQL = _with(SWIPE_STEPS, _CALENDAR + """
, zero AS (
  SELECT account_id, shift_class, date,
         date - CAST(row_number() OVER (PARTITION BY account_id, shift_class ORDER BY date) AS INTEGER) AS grp
  FROM cal WHERE punch_count = 0
),
runs AS (
  SELECT account_id, shift_class, min(date) AS start, count(*) AS len FROM zero GROUP BY account_id, shift_class, grp
),
keys AS (SELECT DISTINCT account_id, shift_class FROM cal)
SELECT k.account_id, k.shift_class, count(r.len) AS gap_runs, CAST(coalesce(max(r.len), 0) AS BIGINT) AS longest_gap_days,
       arg_min(r.start, struct_pack(neg := -r.len, s := r.start)) AS longest_gap_start
FROM keys k LEFT JOIN runs r ON r.account_id = k.account_id AND r.shift_class IS NOT DISTINCT FROM k.shift_class
GROUP BY k.account_id, k.shift_class
""")

GRID_FILL_SQL = _with(LEAVE_STEPS, """
SELECT file, row_no, emp_id, name, own_emp IS NULL AND emp_id IS NOT NULL AS filled_emp,
       own_name IS NULL AND name IS NOT NULL AS filled_name
FROM grid
""")

LEAVE_LABELS_SQL = _with(LEAVE_STEPS, "SELECT file, row_no, day, entry_no, lbl AS label, leave_type FROM typed")

LEAVE_REST_SQL = _with(LEAVE_STEPS, "SELECT file, row_no, day, entry_no, CAST(rest_days AS INTEGER[]) AS rest_days FROM typed")

UNREADABLE_CELLS_SQL = _with(LEAVE_STEPS, """
SELECT file, row_no, day, period, emp_id, name, CAST(year(period) - 1911 AS INTEGER) AS year_roc,
       CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, cell_date, cell_text AS raw_text,
       '無法解析假別或天數' AS reason
FROM cell_entries WHERE len(ents) = 0
""")

SAME_DAY_LEAVE_SQL = _with(LEAVE_STEPS, """
SELECT period, emp_id, name, date, count(*) AS record_count, CAST(sum(leave_day) AS DECIMAL(18, 6)) AS total_days,
       array_to_string(list_sort(list(DISTINCT leave_type)), ', ') AS types
FROM leave_days GROUP BY period, emp_id, name, date HAVING count(*) >= 2
""")

LEAVE_LINES_SQL = _with(LEAVE_STEPS, """
SELECT file, row_no, cell_day, entry_no, date, period, emp_id, name,
       CASE WHEN leave_type = '傷病' AND contains(source_text, '生理') THEN '傷病(生理)' ELSE leave_type END AS label,
       leave_day, deduction,
       CAST(sum(deduction) OVER (PARTITION BY period, emp_id, name) AS BIGINT) AS subtotal
FROM priced
""")

_LOOKUP = """
, lookup AS (SELECT emp_id, min(shift_class) AS shift_class FROM integ
             WHERE emp_id IS NOT NULL AND shift_class IS NOT NULL GROUP BY emp_id),
enriched AS (
  SELECT p.*, CASE WHEN (SELECT count(*) FROM lookup) > 0 THEN l.shift_class ELSE '-' END AS shift_class
  FROM priced p LEFT JOIN lookup l ON p.emp_id = l.emp_id
),
drv AS (SELECT DISTINCT emp_id FROM driver_list WHERE emp_id IS NOT NULL),
other_first AS (
  SELECT period, emp_id, name, leave_type, min(date) AS first_date FROM enriched
  WHERE leave_type NOT IN ('傷病', '事假') GROUP BY period, emp_id, name, leave_type
),
msum AS (
  SELECT period, emp_id, name, min(shift_class) AS shift_class, bool_or(emp_id IN (SELECT emp_id FROM drv)) AS is_driver,
    CAST(coalesce(sum(leave_day) FILTER (WHERE leave_type = '傷病'), 0) AS DECIMAL(18, 6)) AS sick_days,
    CAST(coalesce(sum(deduction) FILTER (WHERE leave_type = '傷病'), 0) AS BIGINT) AS sick_deduction,
    CAST(coalesce(sum(leave_day) FILTER (WHERE leave_type = '事假'), 0) AS DECIMAL(18, 6)) AS personal_days,
    CAST(coalesce(sum(deduction) FILTER (WHERE leave_type = '事假'), 0) AS BIGINT) AS personal_deduction,
    coalesce((SELECT array_to_string(list(o.leave_type ORDER BY o.first_date, o.leave_type), ', ') FROM other_first o
              WHERE o.period = enriched.period AND o.emp_id = enriched.emp_id AND o.name = enriched.name), '-')
      AS other_types,
    CAST(coalesce(sum(leave_day) FILTER (WHERE leave_type NOT IN ('傷病', '事假')), 0) AS DECIMAL(18, 6)) AS other_days
  FROM enriched WHERE emp_id IS NOT NULL AND name IS NOT NULL GROUP BY period, emp_id, name
)
"""

CLASS_ENRICHED_LEAVE_SQL = _with(SWIPE_STEPS + ",\n" + LEAVE_STEPS, _LOOKUP + """
SELECT file, row_no, cell_day, entry_no, date, emp_id, shift_class, deduction FROM enriched
""")

MONTHLY_LEAVE_SUMMARY_SQL = _with(SWIPE_STEPS + ",\n" + LEAVE_STEPS, _LOOKUP + """
SELECT period, emp_id, name, shift_class, is_driver, sick_days, sick_deduction, personal_days, personal_deduction,
       other_types, other_days, sick_deduction + personal_deduction AS total_deduction
FROM msum
""")

DEDUCTION_ROLLUP_SQL = _with(SWIPE_STEPS + ",\n" + LEAVE_STEPS, _LOOKUP + """
, s AS (SELECT shift_class, period, sick_deduction + personal_deduction AS total_deduction FROM msum)
SELECT 2 AS level, shift_class, period, count(*) AS employee_rows, CAST(sum(total_deduction) AS BIGINT) AS total_deduction
FROM s GROUP BY shift_class, period
UNION ALL
SELECT 1, shift_class, CAST(NULL AS DATE), count(*), CAST(sum(total_deduction) AS BIGINT) FROM s GROUP BY shift_class
UNION ALL
SELECT 0, CAST(NULL AS VARCHAR), CAST(NULL AS DATE), count(*), CAST(coalesce(sum(total_deduction), 0) AS BIGINT) FROM s
""")

LEAVE_SWIPE_CONFLICTS_SQL = _with(SWIPE_STEPS + ",\n" + LEAVE_STEPS, """
, acc AS (SELECT DISTINCT emp_id, account_id, punch_date, len(punch_times) AS n FROM integ WHERE emp_id IS NOT NULL),
sw AS (SELECT emp_id, punch_date, CAST(sum(n) AS BIGINT) AS punch_count FROM acc GROUP BY emp_id, punch_date)
SELECT l.emp_id, l.date, l.leave_type, count(*) AS leave_records, any_value(sw.punch_count) AS punch_count
FROM leave_days l JOIN sw ON sw.emp_id = l.emp_id AND sw.punch_date = l.date
WHERE l.leave_day >= 1
GROUP BY l.emp_id, l.date, l.leave_type
""")

LEAVE_PROBLEMS_SQL = _with(LEAVE_STEPS, """
SELECT file, CAST(NULL AS BIGINT) AS row_no, CAST(NULL AS INTEGER) AS day, 'title' AS reason, CAST(NULL AS VARCHAR) AS raw_text
FROM layout WHERE file NOT IN (SELECT file FROM periods)
UNION ALL
SELECT file, NULL, NULL, 'marker', NULL FROM periods WHERE marker_row IS NULL
UNION ALL
SELECT file, row_no, CAST(day AS INTEGER), 'past_month_end', cell_text FROM day_cells
WHERE coalesce(is_text, false) AND length({strip}) > 0 AND day > day(last_day(period))
UNION ALL
SELECT DISTINCT ON (file, row_no, day) file, row_no, day, 'amount_over_max', cell_text FROM entries WHERE amount > 366
""".replace("{strip}", _strip("cell_text")))
