"""Neighbouring rows in time order per key, without a whole key in one task.

A window partitioned only by key sends every row of a key to one task, so
one sensor holding a third of all readings would run as a single task.
Here rows are ordered within (key, time bucket) windows. The row at a bucket's
edge takes its neighbour from a per-bucket summary (the last row of each
bucket, or the first), which is ordered per key. The summary grows with the
covered time span divided by the bucket length, not with the row volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, key: str, time_col: str, tie_col: str,
                   value_cols: list[str], bucket_seconds: int = 60,
                   direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """Add the previous (or next) row's ``value_cols`` per ``key`` in
    (``time_col``, ``tie_col``) order as ``<prefix><col>``, and
    ``has_<prefix>`` telling whether such a row exists.

    Rows with a null key or time are left out. The result keeps every other
    column of ``df``.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    forward = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if forward else "next_")
    bucket = F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000))
    rows = (df.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .withColumn("_bucket", bucket))

    def order(c):
        return F.col(c).asc() if forward else F.col(c).desc()

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(order(time_col), order(tie_col))
    rows = rows.withColumn("_rn", F.row_number().over(in_bucket))
    for c in value_cols:
        rows = rows.withColumn(f"_in_{c}", F.lag(c).over(in_bucket))

    # Edge row of each bucket: the last one going forward, the first going back.
    edge = F.struct(F.col(time_col).alias("_t"), F.col(tie_col).alias("_k"),
                    *[F.col(c).alias(f"v_{c}") for c in value_cols])
    summary = rows.groupBy(key, "_bucket").agg(
        (F.max(edge) if forward else F.min(edge)).alias("_edge"))
    across = Window.partitionBy(key).orderBy(order("_bucket"))
    entry = summary.select(
        key, "_bucket", F.lag("_bucket").over(across).isNotNull().alias("_has_edge"),
        *[F.lag(F.col("_edge")[f"v_{c}"]).over(across).alias(f"_edge_{c}") for c in value_cols])

    joined = rows.join(entry, [key, "_bucket"], "left")
    first = F.col("_rn") == 1
    out = joined.withColumn(f"has_{prefix.rstrip('_')}", ~first | F.col("_has_edge"))
    for c in value_cols:
        out = out.withColumn(prefix + c, F.when(first, F.col(f"_edge_{c}")).otherwise(F.col(f"_in_{c}")))
    return out.drop("_bucket", "_rn", "_has_edge", *[f"_in_{c}" for c in value_cols],
                    *[f"_edge_{c}" for c in value_cols])


def running_max_before(df: DataFrame, value_col: str, chunk_col: str, order_col: str,
                       out_col: str = "seen_max", key: str | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among all earlier rows in the
    total order (``chunk_col``, ``order_col``) - among earlier rows with the
    same ``key`` when one is given - null when there is none.

    A distributed prefix scan: rows are ordered only within their chunk (a
    window per chunk, so chunks should hold a bounded number of rows), and the
    maxima of all earlier chunks come from a per-chunk summary, one row per
    (key, chunk), carried forward in chunk order. A key holding a third of all
    rows is still spread over its chunks. ``chunk_col`` may be a struct; chunks
    sort by its fields in order.
    """
    keys = [key] if key else []
    in_chunk = (Window.partitionBy(*keys, chunk_col).orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = df.withColumn("_in_chunk", F.max(value_col).over(in_chunk))
    per_chunk = rows.groupBy(*keys, chunk_col).agg(F.max(value_col).alias("_chunk_max"))
    earlier = (Window.partitionBy(*(keys or [F.lit(0)])).orderBy(chunk_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_chunk.select(*keys, chunk_col,
                               F.max("_chunk_max").over(earlier).alias("_before"))
    joined = rows.join(carried, [*keys, chunk_col], "left") if not key else rows.join(
        carried, (rows[key].eqNullSafe(carried[key])) & (rows[chunk_col] == carried[chunk_col]),
        "left").drop(carried[key]).drop(carried[chunk_col])
    return joined.withColumn(out_col, F.greatest("_in_chunk", "_before")).drop("_in_chunk", "_before")
