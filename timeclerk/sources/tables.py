"""Read the raw input tables of a data set folder.

A data set folder holds one Parquet table per input: `punch_sheet_rows`,
`roster_sheet_rows` and `leave_sheet_rows` (decoded worksheet rows) and
`driver_list` (the parsed driver CSV) and `shift_rules` (what the office
expects of each shift class, one row per work segment).  Callers pass the folder; nothing here
assumes a location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PUNCH_ROWS = "punch_sheet_rows"
ROSTER_ROWS = "roster_sheet_rows"
LEAVE_ROWS = "leave_sheet_rows"
DRIVER_LIST = "driver_list"
SHIFT_RULES = "shift_rules"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def punch_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PUNCH_ROWS)


def roster_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ROSTER_ROWS)


def leave_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LEAVE_ROWS)


def driver_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DRIVER_LIST)
