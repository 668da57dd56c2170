"""Starting, finishing and supervising streaming queries."""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velomon.session import run_dir
from velomon.sources.files import new_run_id

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def unique_name(prefix: str) -> str:
    """A query or view name that no other run in the session uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a small stream result: the cluster's parallelism,
    never more than the session's shuffle partitions."""
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions have no SparkContext
        cores = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(1, min(cores, int(spark.conf.get(SHUFFLE_PARTITIONS))))


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    """Start a query with ``n`` state partitions. A stream keeps the count it
    was first started with (it is recorded in its checkpoint); the query runs
    on a copy of the session taken at start, so the setting is restored
    right after."""
    if n is None:
        yield
        return
    old = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, old)


def _start(stream: DataFrame, writer, state_partitions: int | None, path: str | None = None):
    with _shuffle_partitions(stream.sparkSession, state_partitions):
        return writer.start(path) if path else writer.start()


def _writer(stream: DataFrame, mode: str, checkpoint: str, name: str | None, once: bool):
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if once:
        w = w.trigger(availableNow=True)
    return w


def start_batches(stream: DataFrame, handle, checkpoint: str, mode: str = "complete",
                  name: str | None = None, once: bool = True,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Call ``handle(batch, number)`` with the result of each micro-batch."""
    return _start(stream, _writer(stream, mode, checkpoint, name, once).foreachBatch(handle), state_partitions)


def start_result_table(stream: DataFrame, out_path: str, checkpoint: str,
                       mode: str = "complete", name: str | None = None,
                       once: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the full current result of ``stream`` as a parquet table.

    Complete (or update) mode has no file sink, so each micro-batch's result
    is written through ``foreachBatch`` to a new folder ``out_path/run=<id>``.
    The ids sort by time and a folder shows its files when it is complete, so
    a reader always finds a whole result, also while a batch is written or
    after a crash. Read the latest with :func:`read_result_table`.
    """
    def write_batch(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out_path.rstrip('/')}/run={new_run_id()}")

    return start_batches(stream, write_batch, checkpoint, mode, name, once, state_partitions)


def read_result_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The most recent run's result written by :func:`start_result_table`.

    The run is told from the folders' names, so an empty result is found as well.
    """
    runs = spark.read.parquet(out_path)
    latest = max(file.rsplit("/run=", 1)[1].split("/")[0] for file in runs.inputFiles())
    return runs.filter(F.col("run") == F.lit(latest)).drop("run")


def start_append_files(stream: DataFrame, out_path: str, checkpoint: str,
                       name: str | None = None, once: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Append each micro-batch's new rows to parquet files under ``out_path``.

    The file sink records committed batches next to its files, so a restart
    never writes a batch twice.
    """
    return _start(stream, _writer(stream, "append", checkpoint, name, once).format("parquet"),
                  state_partitions, out_path)


def start_memory_table(stream: DataFrame, name: str, checkpoint: str,
                       mode: str = "complete", once: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Expose the result as an in-memory table called ``name`` that SQL can query.

    Its rows stay on the executors. Each micro-batch writes its result to the shared folder, and the
    table keeps it in memory once it is read. In complete mode the table holds the latest result, otherwise
    all rows since this start. Drop the view ``name`` to free the memory.
    """
    spark, schema, path = stream.sparkSession, stream.schema, run_dir(stream.sparkSession, "memory-table")

    def renew_table(batch: DataFrame, number: int) -> None:
        batch.write.parquet(f"{path}/{number}")
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{path}/{number}" if mode == "complete" else path)
        rows.createOrReplaceTempView(name)
        spark.catalog.cacheTable(name)

    spark.createDataFrame([], schema).createOrReplaceTempView(name)
    return start_batches(stream, renew_table, checkpoint, mode, name, once, state_partitions)


def start_console(stream: DataFrame, checkpoint: str, mode: str = "complete",
                  name: str | None = None, num_rows: int = 20, truncate: bool = False,
                  once: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Print each micro-batch's result (or its first ``num_rows`` rows) on the
    driver's console; for watching small results, not for storing them."""
    w = _writer(stream, mode, checkpoint, name, once).format("console")
    w = w.option("numRows", num_rows).option("truncate", str(truncate).lower())
    return _start(stream, w, state_partitions)


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Wait for every query; if one fails, stop the others and raise its error."""
    try:
        pending = list(queries)
        while pending:
            for q in list(pending):
                active = q.isActive  # asked first: a query that has ended keeps its error
                if q.exception() is not None:
                    raise q.exception()
                if not active:
                    pending.remove(q)
            if pending:
                time.sleep(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to finish and raise its error, if any."""
    await_all([query])
