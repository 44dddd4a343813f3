"""Bulk HTML statements: escaped tables per shift class, employee or month, in pages of bounded size.

Each layout turns report rows into HTML table rows with column expressions and
numbers them within their statement.  A statement longer than a page is cut into
several, and each page shows the headline figures of the whole statement, so one
output row never gathers unbounded data and nothing goes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATEMENT_SCHEMA = "report string, key string, page int, row_count bigint, html string"
PAGE_ROWS = 500


def escape_html(c: Column) -> Column:
    """Escape &, <, >, double and single quotes (ampersand first)."""
    out = F.coalesce(c.cast("string"), F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def _tagged(tag: str, values: Sequence[Column]) -> Column:
    return F.concat(F.lit("<tr>"), *[F.concat(F.lit(f"<{tag}>"), escape_html(v), F.lit(f"</{tag}>")) for v in values], F.lit("</tr>"))


def render_statements(
    df: DataFrame,
    report: str,
    key: Column,
    columns: Mapping[str, str],
    order: Sequence[str],
    figures: Mapping[str, Column] | None = None,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Statements of `df`, one per value of `key`, as pages of up to `page_rows` table rows.

    `columns` maps column names to headings.  `figures` maps labels to aggregates over
    the statement's rows, shown above the table next to the number of rows.
    """
    rows = df.withColumn("_key", F.coalesce(key.cast("string"), F.lit("-")))
    in_order = Window.partitionBy("_key").orderBy(*order)
    pages = rows.select(
        "_key", F.row_number().over(in_order).alias("n"), _tagged("td", [F.col(c) for c in columns]).alias("row")
    )
    pages = pages.groupBy("_key", F.expr(f"CAST((n - 1) div {page_rows} + 1 AS int)").alias("page")).agg(
        F.count("*").alias("row_count"), F.array_sort(F.collect_list(F.struct("n", "row"))).alias("rows")
    )
    labels = {"筆數": F.count("*"), **(figures or {})}
    shown = [F.concat(F.lit(f"<dt>{label}</dt><dd>"), escape_html(value), F.lit("</dd>")) for label, value in labels.items()]
    headlines = rows.groupBy("_key").agg(F.concat(*shown).alias("figures"))
    html = F.concat(
        F.lit(f'<section class="{report}"><h2>'), escape_html(F.col("_key")), F.lit("</h2><dl>"), "figures", F.lit("</dl><table>"),
        _tagged("th", [F.lit(heading) for heading in columns.values()]), F.array_join(F.transform("rows", lambda r: r["row"]), ""),
        F.lit("</table></section>"),
    )
    return pages.join(headlines, "_key").select(F.lit(report).alias("report"), F.col("_key").alias("key"), "page", "row_count", html.alias("html"))
