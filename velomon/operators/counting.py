"""Counts per key and tumbling event-time window, for batch or streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts(df: DataFrame, time_col: str, duration: str, keys=(),
                  slide: str | None = None, count_name: str = "count") -> DataFrame:
    """Rows per (keys, window) with ``window_start`` and ``window_end`` columns.

    Windows are aligned to the Unix epoch and half-open; rows with a null time
    belong to no window. With ``slide`` equal to ``duration`` (or omitted) the
    windows tumble, so each row lands in exactly one.
    """
    w = F.window(time_col, duration, slide or duration)
    grouped = df.groupBy(w.alias("window"), *keys).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.select(*keys, F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), count_name)
