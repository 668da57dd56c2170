"""Alerts for doors that are left open, from the live sensor feed.

Late readings may correct an alert however late they come, so all door readings are kept, by day. A day is
boiled down to the few that can matter beyond it: its first change, its long open periods and a
door left open at its end. A batch touches few days, and only these are read again; alerts are then
drawn from the boiled-down days of all sensors. No stream state is held, and a batch that
is repeated after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velomon.functions.expressions import OUTER_SPACE_RE, epoch_micros_to_millis_ts
from velomon.operators.ordered import order_rows, with_previous
from velomon.plans._sql import READING_STATES_CTE
from velomon.session import run_dir
from velomon.sources.files import new_run_id
from velomon.sources.history import load_history, read_history, replace_days
from velomon.streaming.runner import read_result_table, run_to_end, start_batches, unique_name
from velomon.streaming.sensors import table_readings

#: How long a door may stay open.
LIMIT_SECONDS = 30 * 60

_USED = "id bigint, sensor int, at timestamp, opens boolean, day date"
_KEPT = "id bigint, sensor int, at timestamp, opens boolean, latest timestamp, day date"


def door_readings(readings: DataFrame) -> DataFrame:
    """Readings that tell whether a door is open: type 'door' and value 'open' or 'close' in any
    letter case and with spaces around, at a time in the years 2000 to 2099."""
    word = lambda c: F.lower(F.regexp_replace(c, OUTER_SPACE_RE, ""))
    return (readings.withColumn("at", epoch_micros_to_millis_ts("evTs")).withColumn("word", word("evValue"))
            .filter(F.col("sensor").isNotNull() & (word("sType") == "door") & F.col("word").isin("open", "close") & F.year("at").between(2000, 2099))
            .select("id", "sensor", "at", (F.col("word") == "open").alias("opens"), F.to_date("at").alias("day")))


def _changes(readings: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """Readings that change a door's state within ``key``, and closed open periods.

    A change has ``first`` if none comes before it. A period has the ``start`` that opened the door
    (with ``at``, ``id`` and ``first``) and the ``at`` and ``id`` of the reading that closed it.
    """
    same = lambda other: F.lit(True) if not key else _all(F.col(f"{other}.{c}") == F.col(c) for c in key)
    ordered = with_previous(order_rows(readings, *key, "at", "id"), "before", *key, "opens").rows
    first = F.col("before").isNull() | ~same("before")
    changes = ordered.withColumn("first", first).filter(F.col("first") | (F.col("before.opens") != F.col("opens"))).drop("before", "chunk")
    seq = with_previous(order_rows(changes, *key, "at", "id"), "start", *key, "at", "id", "first").rows
    return seq.drop("start"), seq.filter(~F.col("opens") & F.col("start").isNotNull() & same("start"))


def _all(conditions) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def _lasts(start: Column | str, end: Column | str, seconds: int) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) >= seconds * 1_000_000


def boil_down(readings: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """The door readings of whole days that decide about periods of at least ``limit_seconds``.

    Left out are repeated states, and short open periods between two closed ones. ``latest`` is the day's
    last time.
    """
    changes, periods = _changes(readings, "day", "sensor")
    matter = periods.filter(F.col("start.first") | _lasts("start.at", "at", limit_seconds))
    ends = matter.select("day", "sensor", F.explode(F.array(
        F.struct(F.col("start.id").alias("id"), F.col("start.at").alias("at"), F.lit(True).alias("opens")),
        F.struct("id", "at", F.lit(False).alias("opens")))).alias("row")).select("day", "sensor", "row.*")
    closed_first = changes.filter(F.col("first") & ~F.col("opens")).select("day", "sensor", "id", "at", "opens")
    last = changes.groupBy("day", "sensor").agg(F.max(F.struct("at", "id", "opens")).alias("row")).select("day", "sensor", "row.*")
    kept = ends.unionByName(closed_first).unionByName(last.filter("opens"))
    latest = readings.groupBy("day").agg(F.max("at").alias("latest"))
    return kept.join(F.broadcast(latest), "day").select("id", "sensor", "at", "opens", "latest", "day")


def open_alerts(kept: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """One row per open period of at least ``limit_seconds``, from the boiled-down days.

    A door that hasn't been closed is open until the latest time of any door.
    """
    changes, periods = _changes(kept.select("id", "sensor", "at", "opens"), "sensor")
    closed = periods.filter(_lasts("start.at", "at", limit_seconds)).select("sensor", F.col("start.at").alias("opened_at"), F.col("at").alias("closed_at"))
    now = kept.agg(F.max("latest")).first()[0]
    last = changes.groupBy("sensor").agg(F.max(F.struct("at", "id", "opens")).alias("row")).filter("row.opens")
    still = last.filter(_lasts("row.at", F.lit(now).cast("timestamp"), limit_seconds)).select("sensor", F.col("row.at").alias("opened_at"), F.lit(None).cast("timestamp").alias("closed_at"))
    return closed.unionByName(still).select(
        "sensor", "opened_at", F.timestamp_micros(F.unix_micros("opened_at") + limit_seconds * 1_000_000).alias("alert_at"), "closed_at")


def door_alerts_job(source: DataFrame, out_dir: str, checkpoint: str, limit_seconds: int = LIMIT_SECONDS,
                    once: bool = True) -> StreamingQuery:
    """Keep the alerts of doors left open under ``out_dir/alerts``, renewed after every batch.

    An alert appears as soon as any sensor's reading shows that the limit has passed, so a door whose sensor has
    fallen silent counts too. A late reading that disproves an alert removes it. Read the
    current ones with :func:`velomon.streaming.runner.read_result_table`.
    """
    out_dir = out_dir.rstrip("/")

    def renew(batch: DataFrame, _epoch: int) -> None:
        spark, used = batch.sparkSession, door_readings(batch).persist()
        try:
            load_history(used, f"{out_dir}/readings", day="day", merge=False)
            touched = [r.day for r in used.select("day").distinct().collect()]
        finally:
            used.unpersist()
        whole_days = read_history(spark, f"{out_dir}/readings", _USED, "day", only=touched)
        if touched:
            replace_days(boil_down(whole_days, limit_seconds), f"{out_dir}/days", "day")
        alerts = open_alerts(read_history(spark, f"{out_dir}/days", _KEPT, "day"), limit_seconds)
        alerts.write.parquet(f"{out_dir}/alerts/run={new_run_id()}")

    return start_batches(source, renew, checkpoint, "append", unique_name("door_alerts"), once)


def door_open_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One alert for each door left open for at least half an hour."""
    base = run_dir(spark, "door-alerts")
    run_to_end(door_alerts_job(table_readings(spark, table_dir), f"{base}/out", f"{base}/ckpt"))
    return read_result_table(spark, f"{base}/out/alerts")


DOOR_OPEN_ALERTS_SQL = rf"""WITH {READING_STATES_CTE},
used AS (SELECT DISTINCT id, sensor, sTimestamp AS moment, lower(regexp_replace(evValue, '^\s+|\s+$', '', 'g')) = 'open' AS opens
         FROM states WHERE sensor IS NOT NULL AND lower(regexp_replace(sType, '^\s+|\s+$', '', 'g')) = 'door'
           AND lower(regexp_replace(evValue, '^\s+|\s+$', '', 'g')) IN ('open', 'close') AND year(sTimestamp) BETWEEN 2000 AND 2099),
changes AS (SELECT * FROM (SELECT *, lag(opens) OVER (PARTITION BY sensor ORDER BY moment, id) AS before FROM used)
            WHERE before IS DISTINCT FROM opens),
periods AS (SELECT sensor, opens, moment AS opened_at, lead(moment) OVER (PARTITION BY sensor ORDER BY moment, id) AS closed_at FROM changes)
SELECT sensor, opened_at, opened_at + INTERVAL {LIMIT_SECONDS} SECOND AS alert_at, closed_at FROM periods
WHERE opens AND coalesce(closed_at, (SELECT max(moment) FROM used)) - opened_at >= INTERVAL {LIMIT_SECONDS} SECOND"""
