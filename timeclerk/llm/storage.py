"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.plans.workspace import run_dir

# Words are maximal runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def staged(frame: DataFrame, job: str) -> DataFrame:
    """Write `frame` once to a new folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = os.path.join(run_dir(frame.sparkSession, job), "part")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data set folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text, as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def replace_columns(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """`frame` with `columns` set last, in place of any it already has under those names in either case."""
    taken = {name.lower() for name in columns}
    kept = [frame[f"`{name}`"] for name in frame.columns if name.lower() not in taken]
    return frame.select(*kept, *[value.alias(name) for name, value in columns.items()])
