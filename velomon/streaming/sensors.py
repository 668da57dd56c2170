"""Sensor-reading streams: rule-derived states counted per 5-second window,
and an append-only feed of states.

Readings arrive as headerless CSV files with the fixed six-column schema;
each micro-batch takes one file by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.operators.counting import window_counts
from velomon.operators.sensors import state_feed, with_state
from velomon.plans._sql import READING_STATES_CTE
from velomon.schemas import RAW_READING
from velomon.session import run_dir, use_utc
from velomon.sources.files import exact_csv_read_options, restore_null_like_texts
from velomon.sources.history import load_history, read_history
from velomon.sources.streams import file_stream, table_stream
from velomon.streaming.runner import (
    default_state_partitions,
    read_result_table,
    run_to_end,
    start_append_files,
    start_batches,
    start_result_table,
    unique_name,
)

STATE_WINDOW = "5 seconds"


def reading_source(spark: SparkSession, path: str, fmt: str = "csv",
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Reading files arriving under ``path`` (a folder or glob): headerless CSV
    as the publish job writes it (quotes doubled, null marked), or ``fmt``."""
    use_utc(spark)
    options = exact_csv_read_options() if fmt == "csv" else None
    stream = file_stream(spark, path, fmt, RAW_READING, max_files_per_trigger, options=options)
    return restore_null_like_texts(stream) if fmt == "csv" else stream


def table_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sensor_readings table as a stream."""
    use_utc(spark)
    return table_stream(spark, table_dir, "sensor_readings", RAW_READING)


def state_window_counts(readings: DataFrame, window: str = STATE_WINDOW) -> DataFrame:
    """Readings per (window, state name, state value); null groups kept."""
    s = with_state(readings).select("sTimestamp", "sName", "sValue")
    counts = window_counts(s, "sTimestamp", window, keys=("sName", "sValue"))
    return counts.select("window_start", "window_end", "sName", "sValue", "count")


def door_state_window_counts(readings: DataFrame, window: str = STATE_WINDOW) -> DataFrame:
    """Door readings (type exactly 'door') per (window, state value)."""
    doors = with_state(readings.filter(F.col("sType") == F.lit("door")))
    counts = window_counts(doors.select("sTimestamp", "sValue"), "sTimestamp", window,
                           keys=("sValue",))
    return counts.select("window_start", "window_end", "sValue", "count")


def state_window_job(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str,
                     once: bool = True, state_partitions: int | None = None):
    """State counts per 5-second window, recomputed in full after each batch."""
    return start_result_table(state_window_counts(source), out_path, checkpoint, "complete",
                              unique_name("sensor_state_counts"), once,
                              state_partitions=state_partitions)


def sensor_state_window_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sensor states per 5-second window from the reading stream."""
    base = run_dir(spark, "state-windows")
    source = table_readings(spark, table_dir)
    run_to_end(state_window_job(spark, source, f"{base}/out", f"{base}/ckpt",
                                state_partitions=default_state_partitions(spark)))
    return read_result_table(spark, f"{base}/out")


def door_state_job(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str,
                   once: bool = True, state_partitions: int | None = None):
    """Door state counts per 5-second window (complete mode)."""
    return start_result_table(door_state_window_counts(source), out_path, checkpoint,
                              "complete", unique_name("door_state_counts"), once,
                              state_partitions=state_partitions)


def door_state_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Door sensor states per 5-second window from the reading stream."""
    base = run_dir(spark, "door-states")
    source = table_readings(spark, table_dir)
    run_to_end(door_state_job(spark, source, f"{base}/out", f"{base}/ckpt",
                              state_partitions=default_state_partitions(spark)))
    return read_result_table(spark, f"{base}/out")


def state_feed_job(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str,
                   once: bool = True, state_partitions: int | None = None):
    """Append every reading's node type and state to parquet files."""
    return start_append_files(state_feed(source), out_path, checkpoint,
                              unique_name("state_feed"), once,
                              state_partitions=state_partitions)


def stream_state_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The append-only state feed of all readings, read back from its files."""
    base = run_dir(spark, "state-feed")
    source = table_readings(spark, table_dir)
    run_to_end(state_feed_job(spark, source, f"{base}/out", f"{base}/ckpt",
                              state_partitions=default_state_partitions(spark)))
    return spark.read.parquet(f"{base}/out")


_WINDOW5_SQL = "time_bucket(INTERVAL 5 SECOND, sTimestamp, TIMESTAMP '1970-01-01')"

SENSOR_STATE_WINDOW_REPORT_SQL = f"""WITH {READING_STATES_CTE}
SELECT {_WINDOW5_SQL} AS window_start, {_WINDOW5_SQL} + INTERVAL 5 SECOND AS window_end,
       sName, sValue, count(*) AS count
FROM states WHERE sTimestamp IS NOT NULL GROUP BY 1, 2, 3, 4"""

DOOR_STATE_COUNTS_SQL = f"""WITH {READING_STATES_CTE}
SELECT {_WINDOW5_SQL} AS window_start, {_WINDOW5_SQL} + INTERVAL 5 SECOND AS window_end,
       sValue, count(*) AS count
FROM states WHERE sTimestamp IS NOT NULL AND sType = 'door' GROUP BY 1, 2, 3"""

STREAM_STATE_FEED_SQL = f"""WITH {READING_STATES_CTE}
SELECT 'vending' AS nodeType, sName, sValue, sTimestamp FROM states"""


# ---------------------------------------------------------------- lasting history

READING_HISTORY = ("id bigint, sensor int, sType string, sTimestamp timestamp, evValueType string, "
                   "evValue string, sValue string, day date")


def reading_history_job(source: DataFrame, history: str, checkpoint: str, once: bool = True):
    """Add each reading of the feed to the history at ``history``, kept by day, once.

    A copy has the day of the first one, so a batch is compared with the ids of its own days only. No
    state is held between batches: the history itself tells what has come before, however long
    ago, also when a restart repeats a batch.
    """
    def add(batch: DataFrame, _epoch: int) -> None:
        typed = with_state(batch).withColumn("day", F.to_date("sTimestamp")).select(
            "id", "sensor", "sType", "sTimestamp", "evValueType", "evValue", "sValue", "day").persist()
        try:
            load_history(typed, history, day="day", merge=False)
        finally:
            typed.unpersist()

    return start_batches(source, add, checkpoint, "append", unique_name("reading_history"), once)


def read_reading_history(spark: SparkSession, history: str) -> DataFrame:
    """All readings of the history at ``history``."""
    use_utc(spark)
    return read_history(spark, history, READING_HISTORY, "day")


def sensor_reading_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading of the sensor feed once, typed, from a history kept by day."""
    base = run_dir(spark, "reading-history")
    run_to_end(reading_history_job(table_readings(spark, table_dir), f"{base}/history", f"{base}/ckpt"))
    return read_reading_history(spark, f"{base}/history")


SENSOR_READING_HISTORY_SQL = f"""WITH {READING_STATES_CTE}
SELECT DISTINCT id, sensor, sType, sTimestamp, evValueType, evValue, sValue, CAST(sTimestamp AS DATE) AS day
FROM states"""
