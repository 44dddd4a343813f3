"""Delimited text with a header line, such as the driver list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.sinks.csv import BOM, EXACT_VALUES
from timeclerk.sources.sheets import DRIVER_HEADERS, rename_columns


def scan_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV with a header as strings, map header names, drop all-empty lines.

    Every column is read as text (identifiers keep leading zeros); values keep
    their white space, quotes, line breaks and case; empty fields are null.  A
    byte-order mark at the start of the header is removed from the first column
    name.  Since values may hold line breaks, a file is read by one task.
    """
    df = spark.read.options(header=True, sep=sep, encoding=encoding, inferSchema=False, multiLine=True, **EXACT_VALUES).csv(path)
    df = df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    if df.columns and df.columns[0].startswith(BOM):
        df = df.withColumnRenamed(df.columns[0], df.columns[0][len(BOM):])
    if headers:
        df = rename_columns(df, headers)
    return df.na.drop(how="all")


def scan_driver_csv(spark: SparkSession, path: str) -> DataFrame:
    """The driver list (公務帳號, 卡號, 姓名) as account_id, emp_id, name."""
    df = scan_csv(spark, path, DRIVER_HEADERS)
    for c in DRIVER_HEADERS.values():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*DRIVER_HEADERS.values())
