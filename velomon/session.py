"""Session settings and the shared work folder for outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "velomon", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution is on so that shuffle partition counts and skewed join
    partitions are re-planned at run time; the session time zone is UTC because
    every text date in the data is UTC wall-clock time. Stream state lives in
    RocksDB, off the JVM heap, because complete-mode window counts keep every
    window; a query keeps the provider it was first started with.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _checkpoint_base(spark: SparkSession) -> str | None:
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        base = None
    return base or spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, materialised tables and job outputs of the named
    analyses live under it, so they survive the loss of any executor. Only a
    local-mode session with no checkpoint folder gets a fresh temporary one;
    on a cluster an unset folder is an error, never a machine-local path.
    """
    base = _checkpoint_base(spark)
    if base:
        return base.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="velomon-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/velomon/{label}-{uuid.uuid4().hex[:12]}"


#: Rows that one task of a shuffle gets on average, and bytes of files or joined shuffle partitions that one task takes.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = "8MB"


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int):
    """Let scans and shuffles of about ``rows`` rows have as many tasks as their volume needs; settings return afterwards.

    Narrow rows shrink to a few bytes in files and shuffles but take hundreds in a sort or window, so Spark's usual
    64 or 128 MB a task would need gigabytes of memory. What runs within must be finished there.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    sized = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
             "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK}
    old = {key: spark.conf.get(key, None) for key in sized}
    try:
        for key, value in sized.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
