"""CSV exports that spreadsheet programs open as UTF-8 (header line plus byte-order mark)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

BOM = "\ufeff"  # UTF-8 byte-order mark

# Quotes are doubled, as spreadsheet programs expect, and white space at the edges of a value stays.
EXACT_VALUES = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def sink_csv(df: DataFrame, path: str, skip_empty: bool = False, replace: bool = False) -> int:
    """Write `df` as a CSV data set with a header line that starts with the byte-order mark.

    Spark's CSV writer has no BOM option, so the mark is written as the first
    character of the first column name, which puts it at the very start of
    every part file.  Each part is readable on its own; the rows are counted
    while writing.  Values come back from `scan_csv` as they were, except that
    an empty one becomes null.  With `skip_empty`, an empty frame writes
    nothing and returns 0.  A data set that exists is an error unless `replace`
    is set.
    """
    if skip_empty and df.isEmpty():
        return 0
    first = df.columns[0]
    named = df.withColumnRenamed(first, BOM + first)
    obs = Observation("csv_rows")
    named.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite" if replace else "errorifexists"
    ).options(header=True, encoding="UTF-8", **EXACT_VALUES).csv(path)
    return int(obs.get["rows"])
