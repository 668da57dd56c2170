"""Batch queries over door actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.operators.sequences import running_max_before
from velomon.schemas import ACTION
from velomon.session import use_utc
from velomon.sources.tables import conform, read_table

# Values are bound by name; Spark never splices them into the SQL text, so a
# value holding quotes is matched literally.
ACTION_COUNT_SQL = """
SELECT count(*) AS n FROM {actions}
WHERE action = :action
  AND time >= CAST(:day AS TIMESTAMP)
  AND time < CAST(date_add(:day, 1) AS TIMESTAMP)"""


def action_count_by_parameter(spark: SparkSession, table_dir: str, action: str = "close",
                              day: dt.date = dt.date(2016, 10, 3)) -> DataFrame:
    """Rows whose action equals ``action`` exactly and whose time falls on UTC ``day``."""
    use_utc(spark)
    actions = conform(read_table(spark, table_dir, "door_actions"), ACTION, by="name")
    return spark.sql(ACTION_COUNT_SQL, args={"action": action, "day": day}, actions=actions)


ACTION_COUNT_BY_PARAMETER_SQL = """SELECT count(*) AS n FROM door_actions
WHERE action = 'close' AND (time AT TIME ZONE 'UTC') >= TIMESTAMP '2016-10-03'
  AND (time AT TIME ZONE 'UTC') < TIMESTAMP '2016-10-04'"""


# Rows per chunk of the arrival-order prefix scan.
ARRIVAL_CHUNK_ROWS = 1_000_000


def with_arrival_order(files: DataFrame, chunk_rows: int = ARRIVAL_CHUNK_ROWS) -> DataFrame:
    """Add the arrival order of rows read straight from files: files in path
    order, rows in file order (``_metadata.file_path``, ``_metadata.row_index``),
    as ``arrival_chunk`` (file, block of ``chunk_rows`` rows) and ``arrival_row``."""
    return files.select(
        "*",
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.floor(F.col("_metadata.row_index") / F.lit(chunk_rows)).alias("block"))
        .alias("arrival_chunk"),
        F.col("_metadata.row_index").alias("arrival_row"))


def lateness_profile(actions: DataFrame) -> DataFrame:
    """Per UTC day of event time: actions, late actions (an action with a later
    time had already arrived) and the largest lateness in seconds.

    ``actions`` is read straight from files; arrival order is file path, then
    row position (:func:`with_arrival_order`). The latest time seen so far
    comes from :func:`velomon.operators.sequences.running_max_before`, a prefix
    scan that never puts the whole table in one task. Actions without a time
    are skipped.
    """
    ordered = with_arrival_order(actions).select("time", "arrival_chunk", "arrival_row")
    seen = running_max_before(ordered, "time", "arrival_chunk", "arrival_row", "seen_max")
    late = F.when(F.col("seen_max") > F.col("time"),
                  (F.unix_micros("seen_max") - F.unix_micros("time")) / F.lit(1_000_000.0))
    timed = seen.filter(F.col("time").isNotNull()).withColumn("lateness", late)
    return timed.groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count("lateness").alias("late_actions"),
        F.max("lateness").alias("max_lateness_seconds"))


def action_lateness_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far door actions arrive behind the latest time already seen, per
    day - the figures for choosing a watermark bound."""
    use_utc(spark)
    return lateness_profile(read_table(spark, table_dir, "door_actions"))
