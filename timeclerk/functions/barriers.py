"""Keep a derived column computed once per row when later filters test it.

Catalyst pushes a filter below the projection that defines the columns it
tests, replacing each column by its defining expression.  For a column built
from many nested expressions (the `errors` array of the record rules, which
strips and matches the same cells several times) the whole computation then
runs again inside the filter or join condition, and once more in the output.
A one-row generator stops that: predicates on generated columns stay above
the `Generate` node, so the expression is evaluated once per row below it.
Columns passed through the generator are still pruned and their filters still
pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ref(name: str) -> Column:
    """A column by its exact name, even one holding dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def computed_once(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """`df` with the columns `names` moved to the end and evaluated once per row."""
    keep = [_ref(c) for c in df.columns if c not in names]
    one_row = F.array(F.struct(*[_ref(c).alias(c) for c in names]))
    return df.select(*keep, F.inline(one_row))
