"""Stacking several sources into one table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_sources(sources: Sequence[DataFrame], strategy: str = "concat") -> DataFrame:
    """Stack sources by column name, keeping duplicates; a missing column is null.

    Columns come out as the union by name in first-seen order.  Any strategy
    other than 'concat' returns the first source unchanged.
    """
    if not sources:
        raise ValueError("union_sources needs at least one source")
    if strategy != "concat":
        return sources[0]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
