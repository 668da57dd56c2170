"""A lasting table that successive, overlapping loads add to, kept by day.

Layout of a history folder::

    rows/load=<id>/<day column>=<day>/   rows of one day that one load wrote
    versions/version=<n>/                one small list: which loads hold each day

A load reads only the days that it touches, writes to a folder of its own and then publishes a
new list. The list is one file that appears when it is complete, so readers see either
the history before the load or the one after it, also when a load fails halfway. Loading the same
rows again gives the same history. Nothing is removed; earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomon.sources.files import new_run_id

#: How Spark names the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

#: The loads that hold each day's rows.
Days = dict[dt.date | None, list[str]]


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("day date, load string, version long").parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest version, 0 before the first load."""
    versions = _versions(spark, path)
    return (versions.agg(F.max("version")).first()[0] or 0) if versions is not None else 0


def _days(spark: SparkSession, path: str, version: int) -> Days:
    """A version's list; it has a few rows per day, so it fits the driver."""
    days: Days = {}
    for row in _versions(spark, path).where(F.col("version") == version).collect() if version else ():
        days.setdefault(row.day, []).append(row.load)
    return days


def _read_days(spark: SparkSession, path: str, schema: StructType, day: str, days: Days) -> DataFrame:
    if not days:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/rows/load={load}/{day}={NO_DAY if at is None else at}" for at, loads in days.items() for load in loads]
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*schema.names)


def read_history(spark: SparkSession, path: str, schema: str | StructType, day: str = "start_day",
                 version: int | None = None, only: list[dt.date | None] | None = None) -> DataFrame:
    """The history as the latest load left it, or an earlier ``version``; ``schema`` includes the ``day`` column.

    With ``only``, nothing but these days is read."""
    path = path.rstrip("/")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    version = latest_version(spark, path) if version is None else version
    days = _days(spark, path, version)
    return _read_days(spark, path, schema, day, days if only is None else {at: days[at] for at in only if at in days})


def replace_days(rows: DataFrame, path: str, day: str) -> int:
    """Put ``rows`` in place of what the history has for their days, and return its new version.

    For tables that are computed anew for a whole day.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    version, load = latest_version(spark, path), new_run_id()
    rows.repartitionByRange(day).write.partitionBy(day).parquet(f"{path}/rows/load={load}")
    written = [r[0] for r in spark.read.schema(rows.schema).parquet(f"{path}/rows/load={load}").select(day).distinct().collect()]
    return _publish(spark, path, version, _days(spark, path, version) | {at: [load] for at in written}) if written else version


def _publish(spark: SparkSession, path: str, version: int, days: Days) -> int:
    listed = [(at, held) for at, loads in days.items() for held in loads]
    (spark.createDataFrame(listed, "day date, load string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{path}/versions/version={version + 1}"))
    return version + 1


def load_history(rows: DataFrame, path: str, key: str = "id", day: str = "start_day", merge: bool = True) -> int:
    """Add ``rows`` to the history at ``path`` and return its new version.

    Rows that are equal in ``key`` are copies, so they have the same ``day``; one of them is kept. Rows without a
    day are kept too. With ``merge``, the days that ``rows`` has are written anew in one piece. Without it, only
    rows that the history lacks are written, beside the earlier ones: that suits small, frequent loads, since they read
    no more than the keys of their days. A later load with ``merge`` joins the pieces.

    Another load that publishes in the meantime makes this one fail, and the history keeps the other's result.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    version = latest_version(spark, path)
    days = _days(spark, path, version)
    touched = [r[0] for r in rows.select(day).distinct().collect()]
    before = _read_days(spark, path, rows.schema, day, {at: days[at] for at in touched if at in days})
    held = (before if merge else before.select(day, key)).withColumn("_held", F.lit(True))
    # Ranges of day and key: a day has few files, and a day with a large share of the rows has several. Copies
    # meet in them as well, so rows move once, and of the history only keys do.
    ranges = rows.withColumn("_held", F.lit(False)).unionByName(held, allowMissingColumns=True).repartitionByRange(day, key)
    copies = Window.partitionBy(day, key).orderBy(F.col("_held").desc())
    fresh = ranges.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1)
    fresh = fresh if merge else fresh.filter(~F.col("_held"))
    load = new_run_id()
    fresh.select(rows.columns).write.partitionBy(day).parquet(f"{path}/rows/load={load}")
    written = touched
    if not merge:
        found = spark.read.schema(rows.schema).parquet(f"{path}/rows/load={load}")
        written = [r[0] for r in found.select(day).distinct().collect()]
    if not written:
        return version
    for at in written:
        days[at] = [load] if merge else [*days.get(at, []), load]
    return _publish(spark, path, version, days)
