"""Join helpers that keep small lookup sides off the shuffle, with a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides (sheet headers, roster lines, driver keys) have a fixed-width row
# of a few short strings, so a row limit bounds their bytes.  Half a million
# rows of at most ~300 bytes stays far below the default 8 GB broadcast ceiling
# and well under an executor's memory.
DEFAULT_BROADCAST_ROWS = 500_000


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `small` for a broadcast join only when it has at most `max_rows` rows.

    The count is a single-number action over an already-narrow projection.
    Above the limit the frame is returned unchanged and Spark plans a
    shuffle join (sort-merge, or a broadcast that adaptive execution picks from
    measured sizes), so growth of the lookup never overloads executors.
    """
    if max_rows <= 0:
        return small
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
