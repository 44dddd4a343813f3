"""Stripping of worksheet text. All texts are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from timeclerk.functions.dates import clock_time_text, roc_date_text
from timeclerk.functions.text import WHITESPACE_CHARS, is_decimal_text, ustrip


def test_strip_takes_every_kind_of_white_space_and_nothing_else(spark):
    ends = [chr(i) for i in [*range(1, 0x100), 0x167F, *range(0x1680, 0x1682), *range(0x1FFF, 0x2070), *range(0x2FFF, 0x3003), 0x73ED, 0xFEFF, 0x1F600]]
    texts = [None, "", *ends, *[end + "班 x" for end in ends], *["x 班" + end for end in ends]]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", ustrip("text").alias("stripped")).collect()
    assert [r.stripped for r in rows] == [r.text and r.text.strip(WHITESPACE_CHARS) for r in rows]


def test_texts_without_outer_white_space_are_not_searched_for_it(spark):
    texts = spark.range(300_000).select(F.concat(F.col("id").cast("string"), F.lit("x" * 400)).alias("text"))

    def seconds(stripped):
        began = time.monotonic()
        texts.agg(F.sum(F.length(stripped))).collect()
        return time.monotonic() - began

    seconds(ustrip("text"))
    searched = min(seconds(F.btrim("text", F.lit(WHITESPACE_CHARS))) for _ in range(3))
    assert min(seconds(ustrip("text")) for _ in range(3)) < searched * 0.8


@pytest.mark.parametrize("end", ["", " ", "\n", "\u3000", "\x85"])
def test_dates_times_and_numbers_read_the_same_with_white_space_around_them(spark, end):
    texts = ["1140203", "073000", "0730", "07:30:00", "12.5", "1e3", ""]
    rows = spark.createDataFrame([(end + text + end,) for text in texts], "text string")
    got = rows.select(roc_date_text("text"), clock_time_text("text"), clock_time_text("text", True), is_decimal_text("text")).collect()
    assert [tuple(row) for row in got] == [
        ("2025-02-03", "1140203", "1140203", True), ("073000", "07:30:00", "07:30:00", True), ("0730", "0730", "07:30:00", True),
        ("07:30:00", "07:30:00", "07:30:00", False), ("12.5", "12.5", "12.5", True), ("1e3", "1e3", "1e3", False), ("", None, None, False),
    ]
