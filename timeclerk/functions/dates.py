"""Date and clock-time expressions used across the swipe and leave jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from timeclerk.functions.text import WHITESPACE_CHARS, col_of

# Weekday characters with Sunday first, as attendance reports print them.
WEEKDAYS_SUNDAY_FIRST = "日一二三四五六"
# Weekday characters with Monday first, as leave grids number them (Monday = 0).
WEEKDAYS_MONDAY_FIRST = "一二三四五六日"

ROC_YEAR_OFFSET = 1911


def _rewritten(raw: Column | str, forms: Sequence[tuple[str, Callable[[Column], Column]]]) -> Column:
    """A text that matches a pattern of `forms` as its function writes it; others stripped.

    Texts are tried as they are first, since nearly all have nothing to strip.  Java only compiles
    methods of up to 8,000 bytes, so stripping is one short call here: it stands in the code many times.
    """
    raw = col_of(raw)
    stripped = F.btrim(raw, F.lit(WHITESPACE_CHARS))
    cases = [(text, *form) for text in (raw, stripped) for form in forms]
    return reduce(lambda rest, case: F.when(case[0].rlike(case[1]), case[2](case[0])).otherwise(rest), reversed(cases), stripped)


def roc_date_text(raw: Column | str) -> Column:
    """Seven-digit ROC dates YYYMMDD become ISO text; anything else passes stripped.

    There is no calendar check, so 1140132 becomes 2025-01-32; validation
    rejects such values later with their own message.
    """
    iso = lambda s: F.concat_ws(
        "-",
        (F.substring(s, 1, 3).cast("int") + ROC_YEAR_OFFSET).cast("string"),
        F.substring(s, 4, 2),
        F.substring(s, 6, 2),
    )
    return _rewritten(raw, [(r"^[0-9]{7}$", iso)])


def clock_time_text(raw: Column | str, accept_hhmm: bool = False) -> Column:
    """Six-digit times HHMMSS become HH:MM:SS; blanks become null.

    With accept_hhmm, four digits HHMM become HH:MM:00.  Other values pass
    through stripped, so a number cell such as 73251 (leading zero lost) stays
    as it is and fails validation.
    """
    pair = lambda s, at: F.substring(s, at, 2)
    forms = [(r"^[0-9]{6}$", lambda s: F.concat_ws(":", pair(s, 1), pair(s, 3), pair(s, 5)))]
    if accept_hhmm:
        forms.append((r"^[0-9]{4}$", lambda s: F.concat_ws(":", pair(s, 1), pair(s, 3), F.lit("00"))))
    return _rewritten(raw, [*forms, (r"^$", lambda s: F.lit(None).cast("string"))])


def iso_date(text: Column) -> Column:
    """A yyyy-MM-dd text as a date, null when it is no calendar date (2025-02-30)."""
    return text.try_cast("date")


def weekday_sunday0(d: Column | str) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return F.dayofweek(col_of(d)) - 1


def weekday_zh_sunday_first(d: Column | str) -> Column:
    return F.substring(F.lit(WEEKDAYS_SUNDAY_FIRST), F.dayofweek(col_of(d)), 1)


def weekday_zh_monday_first(d: Column | str) -> Column:
    return F.substring(F.lit(WEEKDAYS_MONDAY_FIRST), F.weekday(col_of(d)) + 1, 1)


def mm_dd(d: Column | str) -> Column:
    return F.date_format(col_of(d), "MM-dd")


def matches_day(d: Column | str, day: str) -> Column:
    """Match a date against a full ISO date, or against MM-DD in any year."""
    d = col_of(d)
    day = day.strip()
    if len(day) == 5 and day[2] == "-":
        return F.date_format(d, "MM-dd") == F.lit(day)
    return d == F.lit(day).cast("date")
