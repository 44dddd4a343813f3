"""Queries over catalog tables with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def scan_sql(spark: SparkSession, query: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run `query` with named parameters (`:name`) bound as literals, never spliced into the text.

    Tables are whatever the catalog holds: tables saved with saveAsTable,
    views over written Parquet folders, or external tables defined through a
    JDBC connector.
    """
    return spark.sql(query, args=dict(params or {}))
