"""Join helpers: broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped whole to every executor.
# A station list has a few thousand rows; this leaves two orders of magnitude.
DEFAULT_BROADCAST_ROWS = 500_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    rows: int | None = None) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``max_rows`` rows.

    The row count is measured (a cheap scan of a small table), or passed in as
    ``rows`` when the caller already knows it. A larger side is returned as is,
    so Spark falls back to a shuffle join, where adaptive execution splits any
    skewed key across several tasks.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
