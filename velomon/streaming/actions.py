"""Door-action streams: counts per action spelling and 3-minute window.

Late rows update the window they belong to (complete mode keeps every
window), so once the whole input has been read the result equals one batch
count over it. ``action_counts_watermarked`` instead bounds lateness: each
window is emitted once, after the watermark passes it, and its state is freed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.operators.counting import window_counts
from velomon.plans._sql import ACTION_WINDOW
from velomon.schemas import ACTION
from velomon.session import run_dir, use_utc
from velomon.sources.streams import file_stream, table_stream
from velomon.streaming.runner import (
    await_all,
    read_result_table,
    default_state_partitions,
    run_to_end,
    start_append_files,
    start_memory_table,
    start_result_table,
    unique_name,
)

WINDOW = "3 minutes"
LATENESS = "10 minutes"


def action_source(spark: SparkSession, path: str, fmt: str = "json",
                  max_files_per_trigger: int = 1) -> DataFrame:
    """Action files arriving in ``path`` read with the fixed two-column schema."""
    use_utc(spark)
    return file_stream(spark, path, fmt, ACTION, max_files_per_trigger)


def table_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The door_actions table as a stream."""
    use_utc(spark)
    return table_stream(spark, table_dir, "door_actions", ACTION)


def close_actions(actions: DataFrame) -> DataFrame:
    """Actions equal to 'close' ignoring letter case only (no trimming)."""
    return actions.filter(F.lower(F.col("action")) == F.lit("close"))


def action_window_counts(actions: DataFrame, window: str = WINDOW) -> DataFrame:
    """Rows per (action as spelled, tumbling window)."""
    return window_counts(actions, "time", window, keys=("action",))


# ---------------------------------------------------------------- window report (SQL)

REPORT_SQL = "SELECT action, window_end AS time, count FROM {view} ORDER BY time, action"


def action_window_report_job(spark: SparkSession, source: DataFrame, out_path: str,
                             checkpoint: str, once: bool = True,
                             state_partitions: int | None = None):
    """Counts per action and window, reported through SQL over a named
    streaming view and ordered by window end then action (complete mode)."""
    view = unique_name("action_counts")
    action_window_counts(source).createOrReplaceTempView(view)
    report = spark.sql(REPORT_SQL.format(view=view))
    return start_result_table(report, out_path, checkpoint, "complete",
                              unique_name("action_window_report"), once,
                              state_partitions=state_partitions)


def action_window_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Door actions per spelling and 3-minute window end, by time then action."""
    base = run_dir(spark, "action-report")
    source = table_actions(spark, table_dir)
    run_to_end(action_window_report_job(spark, source, f"{base}/out", f"{base}/ckpt",
                                        state_partitions=default_state_partitions(spark)))
    return read_result_table(spark, f"{base}/out").orderBy("time", F.col("action").asc_nulls_first())


ACTION_WINDOW_REPORT_SQL = f"""SELECT action, {ACTION_WINDOW} + INTERVAL 3 MINUTE AS time,
       count(*) AS count
FROM door_actions WHERE time IS NOT NULL GROUP BY 1, 2 ORDER BY time, action NULLS FIRST"""


# ---------------------------------------------------------------- close counts

def close_counts_job(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str,
                     name: str | None = None, once: bool = True,
                     state_partitions: int | None = None):
    """Close actions (any letter case) per spelling and window, as a named query."""
    counts = action_window_counts(close_actions(source))
    return start_result_table(counts, out_path, checkpoint, "complete",
                              name or unique_name("close_action_counts"), once,
                              state_partitions=state_partitions)


def close_action_window_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Close actions in any letter case per spelling and 3-minute window."""
    base = run_dir(spark, "close-counts")
    source = table_actions(spark, table_dir)
    run_to_end(close_counts_job(spark, source, f"{base}/out", f"{base}/ckpt",
                                state_partitions=default_state_partitions(spark)))
    return read_result_table(spark, f"{base}/out")


CLOSE_ACTION_WINDOW_COUNTS_SQL = f"""SELECT action, {ACTION_WINDOW} AS window_start,
       {ACTION_WINDOW} + INTERVAL 3 MINUTE AS window_end, count(*) AS count
FROM door_actions WHERE time IS NOT NULL AND lower(action) = 'close' GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- fan-out

BRANCHES = ("close", "open")


def fan_out_job(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint_dir: str,
                branches=BRANCHES, once: bool = True, state_partitions: int | None = None) -> None:
    """Start one query per branch from the one source definition, each with its
    own checkpoint and progress; wait for all, and stop the rest if one fails.

    Branch ``b`` counts actions equal to ``b`` exactly per window and keeps its
    result under ``out_dir/branch=b`` (read them with :func:`read_branches`).
    """
    queries = []
    try:
        for b in branches:
            counts = action_window_counts(source.filter(F.col("action") == F.lit(b))).drop("action")
            queries.append(start_result_table(
                counts, f"{out_dir}/branch={b}", f"{checkpoint_dir}/{b}", "complete",
                unique_name(f"{b}_counts"), once, state_partitions))
    except BaseException:
        for q in queries:
            q.stop()
        raise
    await_all(queries)


def open_close_fan_out(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact 'close' and 'open' counts per 3-minute window from two concurrent queries."""
    base = run_dir(spark, "fan-out")
    fan_out_job(spark, table_actions(spark, table_dir), f"{base}/out", f"{base}/ckpt",
                state_partitions=default_state_partitions(spark))
    return read_branches(spark, f"{base}/out")


def read_branches(spark: SparkSession, out_dir: str, branches=BRANCHES) -> DataFrame:
    """The latest result of every branch, with the branch name as a column."""
    parts = [read_result_table(spark, f"{out_dir}/branch={b}").select(
        F.lit(b).alias("branch"), "window_start", "window_end", "count") for b in branches]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


OPEN_CLOSE_FAN_OUT_SQL = f"""SELECT action AS branch, {ACTION_WINDOW} AS window_start,
       {ACTION_WINDOW} + INTERVAL 3 MINUTE AS window_end, count(*) AS count
FROM door_actions WHERE time IS NOT NULL AND action IN ('close', 'open') GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- running count

def running_close_count_job(spark: SparkSession, source: DataFrame, out_path: str,
                            checkpoint: str, once: bool = True,
                            state_partitions: int | None = None):
    """Close actions (any letter case) per spelling since the stream began."""
    counts = close_actions(source).groupBy("action").agg(F.count(F.lit(1)).alias("count"))
    return start_result_table(counts, out_path, checkpoint, "complete",
                              unique_name("running_close_count"), once,
                              state_partitions=state_partitions)


def stream_running_action_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running count of close actions per spelling, null times included."""
    base = run_dir(spark, "running-count")
    run_to_end(running_close_count_job(spark, table_actions(spark, table_dir),
                                       f"{base}/out", f"{base}/ckpt",
                                       state_partitions=default_state_partitions(spark)))
    return read_result_table(spark, f"{base}/out")


STREAM_RUNNING_ACTION_COUNT_SQL = """SELECT action, count(*) AS count FROM door_actions
WHERE lower(action) = 'close' GROUP BY action"""


# ---------------------------------------------------------------- memory table

def stream_counts_memory_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-action window counts exposed as a named in-memory table, queried by SQL."""
    base = run_dir(spark, "memory-counts")
    name = unique_name("action_window_counts")
    counts = action_window_counts(table_actions(spark, table_dir))
    run_to_end(start_memory_table(counts, name, f"{base}/ckpt",
                                  state_partitions=default_state_partitions(spark)))
    return spark.sql(f"SELECT action, window_start, window_end, count FROM {name}")


STREAM_COUNTS_MEMORY_TABLE_SQL = f"""SELECT action, {ACTION_WINDOW} AS window_start,
       {ACTION_WINDOW} + INTERVAL 3 MINUTE AS window_end, count(*) AS count
FROM door_actions WHERE time IS NOT NULL GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- watermarked

def watermarked_counts_job(spark: SparkSession, source: DataFrame, out_path: str,
                           checkpoint: str, lateness: str = LATENESS, once: bool = True,
                           state_partitions: int | None = None):
    """Counts per action and window, each window appended once after the
    watermark (latest time seen minus ``lateness``) passes its end; rows
    older than the watermark are dropped and closed windows leave the state."""
    counts = action_window_counts(source.withWatermark("time", lateness))
    return start_append_files(counts, out_path, checkpoint, unique_name("watermarked_counts"), once,
    state_partitions=state_partitions)


def action_counts_watermarked(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-window door-action counts with a 10-minute lateness bound."""
    base = run_dir(spark, "watermarked")
    run_to_end(watermarked_counts_job(spark, table_actions(spark, table_dir),
                                      f"{base}/out", f"{base}/ckpt",
                                      state_partitions=default_state_partitions(spark)))
    return spark.read.parquet(f"{base}/out")
