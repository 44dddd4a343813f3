"""Statements as HTML files that people open: one file per report and page, written by the executors.

Spark renders the table rows.  They arrive sorted by page and go straight into the page's file, so a task holds one row
at a time, however long a page is.  A page gets its name once it is complete.  Every table
row stands on a line of its own, which lets Spark read the pages back in splits.
"""

from __future__ import annotations

import hashlib
import html
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# The writer runs in Python workers, which may not have this package installed, so it travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "statement_pages"
HEAD = (
    '<!DOCTYPE html>\n<html lang="zh-Hant">\n<head>\n<meta charset="utf-8">\n<title>{title}</title>\n<style>'
    "body{{font-family:sans-serif}}table{{border-collapse:collapse}}th,td{{border:1px solid #999;padding:.2em .5em;text-align:left}}"
    "</style>\n</head>\n<body>\n<h1>{title}</h1>\n<table>\n<thead>\n<tr>{headings}</tr>\n</thead>\n<tbody>\n"
)
FOOT = "</tbody>\n</table>\n</body>\n</html>\n"
# Longer names would not fit into a file name once they are quoted.
LONGEST_NAME = 150


def page_rows(rows: DataFrame, report: str, page: Column, cells: Mapping[str, Column], order: Sequence[str]) -> DataFrame:
    """`rows` as table rows of a report: `cells` maps headings to values, and `order` sorts a page. Rows with a null page are left out."""
    return rows.select(
        F.lit(report).alias("report"), page.cast("string").alias("page"), F.array(*[F.lit(heading) for heading in cells]).alias("headings"),
        F.array(*[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in order]).alias("place"),
        F.array(*[value.cast("string") for value in cells.values()]).alias("cells"),
    ).where("page IS NOT NULL")


def write_pages(rows: DataFrame, folder: str) -> None:
    """Write the rows of `page_rows` as <folder>/<report>/<page>.html.

    The folder has to be new, so that it never holds pages of an earlier run.  It is a path
    that Python can write to on every machine: a shared folder, hdfs:// or s3://.
    """
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(f"{folder} exists already")
    spark.dataSource.register(StatementPages)
    dealt = rows.repartition("report", "page").sortWithinPartitions("report", "page", "place", "cells")
    cells = F.array_join(F.transform("cells", lambda cell: F.concat(F.lit("<td>"), _escaped(F.coalesce(cell, F.lit(""))), F.lit("</td>"))), "")
    line = F.concat(F.lit('<tr data-report="'), _escaped(F.col("report")), F.lit('" data-page="'), _escaped(F.col("page")), F.lit('">'), cells, F.lit("</tr>"))
    headings = F.array_join(F.transform("headings", lambda heading: F.concat(F.lit("<th>"), _escaped(heading), F.lit("</th>"))), "")
    dealt.select("report", "page", headings.alias("headings"), line.alias("line")).write.format(FORMAT).mode("append").save(folder)


class StatementPages(DataSource):
    """The data source behind `write_pages`."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _PageWriter(self.options["path"])


class _PageWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        # Spark writes file:/folder, which is a path to Python.
        files, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", self.folder))
        current, out = None, None

        def close() -> None:
            if out:
                out.write(FOOT.encode())
                out.close()
                files.move(part, final)  # a task that runs again writes the same page again

        for row in iterator:
            if current != (row.report, row.page):
                close()
                current = (row.report, row.page)
                final = posixpath.join(root, quote(row.report, safe=""), _file_name(row.page))
                part = f"{final}.{uuid.uuid4().hex}.part"
                files.create_dir(posixpath.dirname(final), recursive=True)
                out = files.open_output_stream(part)
                out.write(HEAD.format(title=html.escape(f"{row.report} {row.page}"), headings=row.headings).encode())
            out.write(f"{row.line}\n".encode())
        close()
        return WriterCommitMessage()


def _file_name(page: str) -> str:
    name = quote(page, safe=" ()")
    return (name if len(name) <= LONGEST_NAME else hashlib.sha256(page.encode()).hexdigest()) + ".html"


def _escaped(text: Column) -> Column:
    """`text` escaped as by `html.escape`, without line breaks."""
    for plain, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"), ("\n", "&#10;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The table rows of all pages in `folder`: report, page, and cells as a browser shows them (white space as single spaces)."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.html").text(folder).where("value LIKE '<tr data-report=%'")

    def shown(text: Column) -> Column:
        for entity, plain in (("&#10;", " "), ("&#13;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
            text = F.replace(text, F.lit(entity), F.lit(plain))
        return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))

    return lines.select(
        shown(F.regexp_extract("value", 'data-report="([^"]*)"', 1)).alias("report"), shown(F.regexp_extract("value", 'data-page="([^"]*)"', 1)).alias("page"),
        F.transform(F.regexp_extract_all("value", F.lit("<td>([^<]*)</td>")), shown).alias("cells"),
    )
