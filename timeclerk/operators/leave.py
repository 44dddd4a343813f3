"""Monthly leave grids to dated leave records.

A leave workbook holds one month for one unit: a title with the ROC year and
month, a marker row starting with 人事編號, a weekday row, then one row per
employee with one free-text cell per day *by position*.  The steps are:

1. per file: period from the title and the marker row (one aggregation per file);
2. grid rows below the marker, with card number and name carried down
   (a window per file, ordered by row; a sheet is bounded by the worksheet
   size limit, so a file's partition is bounded too);
3. one row per non-blank text day cell (posexplode, no shuffle);
4. (label, amount) entries extracted with regular expressions, leave types
   normalized and rest weekdays read, all as column expressions;
5. whole amounts expanded to dated one-day records skipping rest weekdays,
   with `sequence` / `filter` / `slice` in the JVM.

Unreadable files and cells are reported with a reason instead of aborting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions.dates import ROC_YEAR_OFFSET, WEEKDAYS_MONDAY_FIRST, weekday_zh_monday_first
from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast
from timeclerk.functions.text import WHITESPACE_CLASS, ascii_digits, is_blank, ustrip

# First cell of the row above the weekday row of a leave grid.
GRID_MARKER = "人事編號"
# Title text: ROC year, 年, month, 月, with optional white space.
TITLE_PATTERN = f"([0-9]+){WHITESPACE_CLASS}*年{WHITESPACE_CLASS}*([0-9]+){WHITESPACE_CLASS}*月"
# Clock ranges such as 08:00~09:00 are deleted from a cell before reading entries.
CLOCK_RANGE_PATTERN = f"[0-9]{{1,2}}:[0-9]{{2}}{WHITESPACE_CLASS}*~{WHITESPACE_CLASS}*[0-9]{{1,2}}:[0-9]{{2}}"
# An amount with more digits than a decimal holds counts as this one, which is over any limit.
BEYOND_DECIMAL = "9" * 32
# One leave entry: a label without digits or ASCII commas, then an amount.
ENTRY_PATTERN = r"([^0-9,]+)([0-9]+(?:\.[0-9]+)?)"
# ASCII-bracketed notes are removed from a label to get its leave type.
BRACKET_NOTE_PATTERN = r"\([^)]*\)"
# Leave label aliases: shorthand or related labels -> leave type.
LEAVE_ALIASES: dict[str, str] = {
    "扣事": "事假",
    "扣病": "傷病",
    "扣特": "特休",
    "扣補": "補休",
    "生理": "傷病",
    "生理假": "傷病",
}
# 例假 in a label also makes Sunday a rest day.
SUNDAY_REST_WORD = "例假"
# Amounts above this many days are rejected rather than expanded.
MAX_LEAVE_DAYS = 366
# A whole amount n is spread over at most this many times n calendar days.
EXPANSION_FACTOR = 3

UNPARSED_REASON = "無法解析假別或天數"


def _first_cell(cells: Column) -> Column:
    return F.get(cells, 0).getField("value")


# ---------------------------------------------------------------- per-file layout


def leave_file_layout(rows: DataFrame) -> DataFrame:
    """One row per file: its title text, period parts and marker row.

    The title is the first cell of the lowest-numbered row of sheet 1; the
    marker row is the lowest sheet-1 row whose first cell is exactly 人事編號.
    year_roc, month, year and period are null when the title has no readable
    period or the month is outside 1-12.
    """
    first = F.col("sheet_no") == 1
    per_file = rows.groupBy("file").agg(
        F.min(F.when(first, F.struct(F.col("row_no"), _first_cell(F.col("cells")).alias("title")))).alias("_t"),
        F.min(F.when(first & (_first_cell(F.col("cells")) == GRID_MARKER), F.col("row_no"))).alias("marker_row"),
    )
    title = F.col("_t").getField("title")
    norm = ascii_digits(title)
    matched = F.coalesce(norm.rlike(TITLE_PATTERN), F.lit(False))
    year_roc = F.when(matched, F.regexp_extract(norm, TITLE_PATTERN, 1).try_cast("int"))
    month = F.when(matched, F.regexp_extract(norm, TITLE_PATTERN, 2).try_cast("int"))
    ok = year_roc.isNotNull() & month.between(1, 12)
    year = year_roc + ROC_YEAR_OFFSET
    period = F.try_to_date(F.format_string("%04d-%02d-01", year, month), "yyyy-MM-dd")
    out = per_file.select(
        "file",
        title.alias("title"),
        F.when(ok, year_roc).alias("year_roc"),
        F.when(ok, month).alias("month"),
        F.when(ok, year).alias("year"),
        F.when(ok, period).alias("period"),
        "marker_row",
    )
    return out


def leave_sheet_periods(layout: DataFrame) -> DataFrame:
    """Files whose title gives a period: ROC year, month, Gregorian year and first day."""
    return layout.filter(F.col("period").isNotNull()).select("file", "year_roc", "month", "year", "period")


def leave_file_rejects(layout: DataFrame) -> DataFrame:
    """Files that cannot be read: 'title' without a period, 'marker' without a marker row."""
    reason = F.when(F.col("period").isNull(), F.lit("title")).when(F.col("marker_row").isNull(), F.lit("marker"))
    return layout.select(
        "file",
        F.lit(None).cast("bigint").alias("row_no"),
        F.lit(None).cast("int").alias("day"),
        reason.alias("reason"),
        F.lit(None).cast("string").alias("raw_text"),
    ).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- grid rows


def fill_down(rows: DataFrame, layout: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Grid rows of every file with a marker row, with card number and name carried down.

    Grid rows are sheet-1 rows from two below the marker row on, in row order;
    period is null for a file whose title gives no month.
    A non-empty own value is kept (blank text is a value); an empty one takes
    the nearest earlier non-empty value of the same file, each column on its
    own.  filled_emp / filled_name tell whether the value was carried.
    """
    readable = layout.filter(F.col("marker_row").isNotNull()).select("file", "period", "marker_row")
    grid = rows.filter(F.col("sheet_no") == 1).select("file", "row_no", "cells").join(
        checked_broadcast(readable, broadcast_rows), "file", "inner"
    ).filter(F.col("row_no") >= F.col("marker_row") + 2)

    def own(pos: int) -> Column:
        v = F.get(F.col("cells"), pos).getField("value")
        return F.when(v.isNotNull() & (v != ""), v)

    w = Window.partitionBy("file").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumns({"_emp": own(0), "_name": own(1)})
    carried_emp = F.last("_emp", ignorenulls=True).over(w)
    carried_name = F.last("_name", ignorenulls=True).over(w)
    out = grid.withColumns({"emp_id": carried_emp, "name": carried_name})
    return out.select(
        "file", "period", "row_no", "cells", "emp_id", "name",
        (F.col("_emp").isNull() & F.col("emp_id").isNotNull()).alias("filled_emp"),
        (F.col("_name").isNull() & F.col("name").isNotNull()).alias("filled_name"),
    )


def _day_cells(grid: DataFrame) -> DataFrame:
    """Text day cells of grid rows: position p >= 3 is day p - 2."""
    cells = grid.select(
        "file", "period", "row_no", "emp_id", "name", F.posexplode("cells").alias("pos", "cell")
    ).filter(F.col("pos") >= 2)
    value = F.col("cell").getField("value")
    text = F.coalesce(F.col("cell").getField("is_text"), F.lit(False)) & ~is_blank(value)
    return cells.filter(text).select(
        "file", "period", "row_no", (F.col("pos") - 1).cast("int").alias("day"), "emp_id", "name",
        value.alias("cell_text"),
    )


def _month_days(period: Column) -> Column:
    return F.dayofmonth(F.last_day(period))


def leave_grid_cells(grid: DataFrame) -> DataFrame:
    """One row per non-blank text day cell whose day exists in the period's month (readable files only)."""
    cells = _day_cells(grid.filter(F.col("period").isNotNull())).filter(F.col("day") <= _month_days(F.col("period")))
    return cells.select(
        "file", "period", "row_no", "day", "emp_id", "name",
        F.date_add(F.col("period"), F.col("day") - 1).alias("cell_date"), "cell_text",
    )


def past_month_end(grid: DataFrame) -> DataFrame:
    """Text cells in day positions beyond the month's last day, as rejects (readable files only)."""
    cells = _day_cells(grid.filter(F.col("period").isNotNull())).filter(F.col("day") > _month_days(F.col("period")))
    return cells.select(
        "file", "row_no", "day", F.lit("past_month_end").alias("reason"), F.col("cell_text").alias("raw_text")
    )


# ---------------------------------------------------------------- entries


def _entry_array(cell_text: Column) -> Column:
    """(raw_label, amount) pairs of a cell, zero amounts dropped, left to right."""
    text = F.regexp_replace(ascii_digits(cell_text), CLOCK_RANGE_PATTERN, "")
    labels = F.regexp_extract_all(text, F.lit(ENTRY_PATTERN), 1)
    amounts = F.regexp_extract_all(text, F.lit(ENTRY_PATTERN), 2)
    pairs = F.zip_with(
        labels, amounts,
        lambda lab, amt: F.struct(
            lab.alias("raw_label"), F.coalesce(amt.try_cast("decimal(38,6)"), F.lit(BEYOND_DECIMAL).cast("decimal(38,6)")).alias("amount")
        ),
    )
    return F.filter(pairs, lambda p: p.getField("amount") != 0)


def with_entries(cells: DataFrame) -> DataFrame:
    return cells.withColumn("_entries", _entry_array(F.col("cell_text")))


def leave_entries(cells_with_entries: DataFrame) -> DataFrame:
    """One row per (label, amount) entry of a cell, numbered from 1 among kept entries.

    An amount of over twelve digits, which is over any limit, is null in `amount`.
    """
    e = cells_with_entries.select(
        "file", "period", "row_no", "day", "emp_id", "name", "cell_date", "cell_text",
        F.posexplode("_entries").alias("_i", "_e"),
    )
    return e.select(
        "file", "period", "row_no", "day", (F.col("_i") + 1).cast("int").alias("entry_no"), "emp_id", "name",
        "cell_date", F.col("_e.raw_label").alias("raw_label"), F.col("_e.amount").alias("amount_exact"),
        F.col("_e.amount").try_cast("decimal(18,6)").alias("amount"), "cell_text",
    )


def leave_unparsed(cells_with_entries: DataFrame) -> DataFrame:
    """Non-blank cells from which no positive entry could be read."""
    return cells_with_entries.filter(F.size("_entries") == 0).select(
        "file", "row_no", "day", "period", "emp_id", "name",
        (F.year("period") - ROC_YEAR_OFFSET).cast("int").alias("year_roc"),
        F.year("period").alias("year"), F.month("period").alias("month"),
        "cell_date", F.col("cell_text").alias("raw_text"), F.lit(UNPARSED_REASON).alias("reason"),
    )


def amount_over_max(entries: DataFrame, max_days: int = MAX_LEAVE_DAYS) -> DataFrame:
    """Cells with an entry whose amount exceeds `max_days`, once per cell."""
    return (
        entries.filter(F.col("amount_exact") > max_days)
        .select("file", "row_no", "day", F.lit("amount_over_max").alias("reason"), F.col("cell_text").alias("raw_text"))
        .dropDuplicates(["file", "row_no", "day"])
    )


def leave_label(raw_label: Column) -> Column:
    return ustrip(F.regexp_replace(raw_label, BRACKET_NOTE_PATTERN, ""))


def leave_type(label: Column, aliases: dict[str, str] | None = None) -> Column:
    aliases = LEAVE_ALIASES if aliases is None else aliases
    mapping = F.create_map(*[x for kv in aliases.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(mapping, label), label)


def rest_days(raw_label: Column) -> Column:
    """Sorted weekdays (Monday 0) marked rest by 休 or 例 directly before the weekday character."""
    marks = [
        F.when(raw_label.contains(f"休{ch}") | raw_label.contains(f"例{ch}"), F.lit(i))
        for i, ch in enumerate(WEEKDAYS_MONDAY_FIRST)
    ]
    marks.append(F.when(raw_label.contains(SUNDAY_REST_WORD), F.lit(6)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*marks))))


def typed_entries(entries: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Entries with label, leave_type and rest_days added."""
    label = leave_label(F.col("raw_label"))
    return entries.withColumns({"label": label}).withColumns(
        {"leave_type": leave_type(F.col("label"), aliases), "rest_days": rest_days(F.col("raw_label"))}
    )


def leave_days(typed: DataFrame, max_days: int = MAX_LEAVE_DAYS) -> DataFrame:
    """Dated leave records.

    A whole amount n >= 1 gives records of 1 day on the first n dates, among
    the 3n dates from the cell's date on, whose weekday is not a rest day;
    fewer when the window runs out.  Any other amount gives one record of that
    amount on the cell's date.  Amounts above `max_days` are left out (they are
    reported as rejects).
    """
    amt = F.col("amount_exact")
    n = F.least(amt, F.lit(max_days + 1)).cast("int")
    whole = (amt >= 1) & (amt == F.floor(amt))
    window = F.sequence(F.col("cell_date"), F.date_add(F.col("cell_date"), n * EXPANSION_FACTOR - 1))
    workdays = F.filter(window, lambda d: ~F.array_contains(F.col("rest_days"), F.weekday(d)))
    dates = F.when(whole, F.slice(workdays, 1, n)).otherwise(F.array(F.col("cell_date")))
    expanded = typed.filter(amt <= max_days).select(
        "*", F.explode(dates).alias("date"),
    )
    d = F.col("date")
    return expanded.select(
        "file", "row_no", F.col("day").alias("cell_day"), "entry_no", "period", "emp_id", "name", "date",
        (F.year(d) - ROC_YEAR_OFFSET).cast("int").alias("year_roc"), F.year(d).alias("year"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"), F.weekday(d).alias("weekday"),
        weekday_zh_monday_first(d).alias("weekday_zh"), "leave_type",
        F.when(whole, F.lit(1)).otherwise(F.col("amount")).cast("decimal(18,6)").alias("leave_day"),
        F.col("cell_text").alias("source_text"),
    )


def leave_overlaps(days: DataFrame) -> DataFrame:
    """Employee days with two or more leave records, which are not merged."""
    return (
        days.groupBy("period", "emp_id", "name", "date")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.sum("leave_day").cast("decimal(18,6)").alias("total_days"),
            F.array_join(F.array_sort(F.collect_set("leave_type")), ", ").alias("types"),
        )
        .filter(F.col("record_count") >= 2)
    )
