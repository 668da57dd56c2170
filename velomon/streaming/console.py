"""Reports of a running stream on the console.

Each report is a stream query of its own. After every batch it writes its full result to a new
folder and prints what it wrote, so what was last printed can be read again.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velomon.operators.counting import window_counts
from velomon.plans._sql import ACTION_WINDOW
from velomon.session import run_dir
from velomon.sources.files import new_run_id
from velomon.streaming.actions import WINDOW, table_actions
from velomon.streaming.runner import await_all, default_state_partitions, read_result_table, start_batches, unique_name

#: Rows of one printout; the stored result is never cut.
PRINTED_ROWS = 1000

#: The actions that each report counts; None stands for all.
REPORTS = {"all": None, "close": "close", "open": "open"}

# Reports print from threads of their own; one printout must not break into another.
_console = Lock()


def text_table(title: str, columns: list[str], rows: list[Row], total: int) -> str:
    """Rows as aligned text under a title, values in full; null is written as NULL."""
    cells = [columns, *(["NULL" if v is None else str(v) for v in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = [" | ".join(v.ljust(w) for v, w in zip(row, widths)).rstrip() for row in cells]
    more = [f"... {total - len(rows)} more rows"] if total > len(rows) else []
    return "\n".join([f"== {title}: {total} rows", lines[0], "-" * len(lines[0]), *lines[1:], *more, ""])


def start_printed_report(stream: DataFrame, title: str, out_path: str, checkpoint: str, order: list[Column] | None = None,
                         once: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Print the full running result of ``stream`` after every batch, and keep it under ``out_path``.

    Read the last printout's rows with :func:`velomon.streaming.runner.read_result_table`.
    """
    def print_batch(batch: DataFrame, _epoch: int) -> None:
        path = f"{out_path.rstrip('/')}/run={new_run_id()}"
        batch.write.mode("errorifexists").parquet(path)
        result = batch.sparkSession.read.parquet(path)
        shown = result.orderBy(*order) if order else result
        text = text_table(title, result.columns, shown.limit(PRINTED_ROWS).collect(), result.count())
        with _console:
            print(text, flush=True)

    return start_batches(stream, print_batch, checkpoint, "complete", unique_name(f"printed_{title}"), once, state_partitions)


def action_reports_job(source: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True,
                       state_partitions: int | None = None) -> None:
    """Print three reports of door actions after every batch: all of them, in order of
    time and action, and those that are exactly 'close' and exactly 'open'.

    Each has rows of window end, action and count. The job waits until every report has printed its last batch;
    if one fails, the others are stopped and its error is raised.
    """
    queries: list[StreamingQuery] = []
    try:
        for report, action in REPORTS.items():
            rows = source if action is None else source.filter(F.col("action") == F.lit(action))
            counts = window_counts(rows, "time", WINDOW, keys=("action",)).select(F.col("window_end").alias("time"), "action", "count")
            order = [F.col("time"), F.col("action").asc_nulls_first()] if action is None else None
            queries.append(start_printed_report(counts, report, f"{out_dir}/report={report}", f"{checkpoint_dir}/{report}", order, once, state_partitions))
    except BaseException:
        for query in queries:
            query.stop()
        raise
    await_all(queries)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each report printed last, in full, with its name."""
    parts = [read_result_table(spark, f"{out_dir}/report={name}").select(F.lit(name).alias("report"), "time", "action", "count") for name in REPORTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def action_console_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Watch the door-action stream on the console, and return what each report printed last."""
    base = run_dir(spark, "console-reports")
    action_reports_job(table_actions(spark, table_dir), f"{base}/out", f"{base}/ckpt", state_partitions=default_state_partitions(spark))
    return read_reports(spark, f"{base}/out")


ACTION_CONSOLE_REPORTS_SQL = f"""WITH counts AS (
  SELECT {ACTION_WINDOW} + INTERVAL 3 MINUTE AS time, action, count(*) AS count
  FROM door_actions WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT 'all' AS report, time, action, count FROM counts
UNION ALL
SELECT action, time, action, count FROM counts WHERE action IN ('close', 'open')"""
