"""Statement files, written and read back. All names and notes are made up for the tests."""

from __future__ import annotations

import html.parser
import os

import pytest
from pyspark.sql import functions as F

from timeclerk.sinks import pages


class _Cells(html.parser.HTMLParser):
    """The table rows of a page as a browser sees them."""

    def __init__(self):
        super().__init__()
        self.rows, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        self.inside = tag == "td"
        if tag == "tr":
            self.rows.append([])
        if tag == "td":
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.inside = False

    def handle_data(self, data):
        if self.inside:
            self.rows[-1][-1] += data


def test_pages_are_files_that_open_by_themselves(spark, scratch_dir):
    rows = [("2025-02-03", 2, "<b>\"Ann\" & 'Bo'</b>", None), ("2025-02-03", 1, " a\n\r b ", "&amp;"), ("x/../y 班", 1, "1", "2"), ("長" * 200, 1, "", "3"), (None, 1, "out", "")]
    table = pages.page_rows(spark.createDataFrame(rows, "page string, n int, a string, b string"), "daily", F.col("page"), {"A": F.col("a"), "B<": F.col("b")}, ["n"])
    folder = os.path.join(scratch_dir, "pages")
    pages.write_pages(table, folder)
    files = sorted(os.listdir(f"{folder}/daily"))
    assert len(files) == 3 and "2025-02-03.html" in files and all(name.endswith(".html") for name in files)
    with open(f"{folder}/daily/2025-02-03.html", encoding="utf-8") as file:
        content = file.read()
    parser = _Cells()
    parser.feed(content)
    assert content.startswith("<!DOCTYPE html>") and 'charset="utf-8"' in content and "<th>B&lt;</th>" in content
    assert parser.rows[1:] == [[" a\n\r b ", "&amp;"], ["<b>\"Ann\" & 'Bo'</b>", ""]]
    read = sorted((r.report, r.page, r.cells) for r in pages.read_pages(spark, folder).collect())
    assert read == sorted([
        ("daily", "2025-02-03", ["a b", "&amp;"]), ("daily", "2025-02-03", ["<b>\"Ann\" & 'Bo'</b>", ""]), ("daily", "x/../y 班", ["1", "2"]), ("daily", "長" * 200, ["", "3"]),
    ])
    with pytest.raises(FileExistsError):
        pages.write_pages(table, folder)
