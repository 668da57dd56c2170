"""Sensor readings in batch: typing, rule-derived states, per-sensor summaries
and publishing readings as per-sensor CSV folders for a stream to consume.

Two sensors together produce a large share of the readings; every per-sensor
aggregation here combines partially inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.functions.expressions import temperature_state, value_type_tag
from velomon.operators.counting import window_counts
from velomon.operators.ordered import order_rows, with_latest, with_previous
from velomon.operators.quarantine import write_split
from velomon.operators.sensors import state_nodes, with_state
from velomon.operators.sequences import running_max_before, with_neighbour
from velomon.plans._sql import READING_STATES_CTE
from velomon.schemas import RAW_READING, READING_COLUMNS
from velomon.session import run_dir, use_utc
from velomon.sources.files import read_csv_exact, write_csv_per_key
from velomon.sources.tables import conform, read_table


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    use_utc(spark)
    return conform(read_table(spark, table_dir, "sensor_readings"), RAW_READING, by="name")


def sensor_state_nodes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reading as a node: ``nodeType`` and a nested ``state`` record."""
    return state_nodes(_readings(spark, table_dir))


def tag_value_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reading's value type derived from its sensor type."""
    return _readings(spark, table_dir).select("id", "sType", value_type_tag("sType").alias("tag"))


TAG_VALUE_TYPE_SQL = """SELECT id, sType, CASE WHEN lower(sType) = 'door' THEN 'String'
       WHEN sType IS NOT NULL THEN 'Double' END AS tag FROM sensor_readings"""


def stamp_processing_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reading with the time the query runs (one value per query)."""
    return _readings(spark, table_dir).select("id", F.current_timestamp().alias("processed_at"))


def sensor_melting_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per sensor and minute, temperature readings in the melting state."""
    s = with_state(_readings(spark, table_dir))
    melting = s.filter((F.col("sType") == "temp") & (temperature_state("evValue") == "melting")
                       & F.col("sTimestamp").isNotNull())
    counts = window_counts(melting, "sTimestamp", "1 minute", keys=("sensor",),
                           count_name="melting_count")
    return counts.select("sensor", "window_start", "melting_count")


def sensor_latest_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most recent state of every sensor (latest time, then highest id).

    ``max`` over a struct ordered by (time, id) is an ordinary aggregate, so it
    combines inside each task: a sensor with a third of all readings still
    sends one row per task to the shuffle, unlike a window over the sensor.
    """
    s = with_state(_readings(spark, table_dir)).filter(
        F.col("sensor").isNotNull() & F.col("sTimestamp").isNotNull())
    latest = s.groupBy("sensor").agg(
        F.max(F.struct("sTimestamp", "id", "sName", "sValue")).alias("r"))
    return latest.select("sensor", "r.id", "r.sTimestamp", "r.sName", "r.sValue")


def flag_readings(readings: DataFrame) -> DataFrame:
    """Readings with their state and ``valid``: both time and state present."""
    return with_state(readings).withColumn(
        "valid", F.col("sTimestamp").isNotNull() & F.col("sValue").isNotNull())


def reading_ingest_job(readings: DataFrame, typed_path: str, quarantine_path: str,
                       strict: bool = False) -> None:
    """Write valid typed readings and quarantine the rest with their raw text."""
    typed_cols = ["id", "sensor", "sType", F.col("sTimestamp").alias("evTs"), "evValueType",
                  "evValue", "sValue"]
    write_split(flag_readings(readings), typed_cols, READING_COLUMNS, typed_path,
                quarantine_path, strict=strict)


def reading_ingest_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the typed and the quarantine table, and flag each reading with its time and state."""
    folder = run_dir(spark, "reading-ingest")
    reading_ingest_job(_readings(spark, table_dir), f"{folder}/typed", f"{folder}/quarantine")
    typed = spark.read.parquet(f"{folder}/typed").select(
        "id", "sensor", F.col("evTs").alias("evTs_time"), "sValue", F.lit(True).alias("valid"))
    bad = flag_readings(spark.read.parquet(f"{folder}/quarantine"))
    return typed.unionByName(bad.select("id", "sensor", F.col("sTimestamp").alias("evTs_time"), "sValue", "valid"))


def publish_job(spark: SparkSession, readings: DataFrame, out_dir: str,
                partitions: int | None = None) -> DataFrame:
    """Write readings as headerless CSV, one folder per sensor (refusing an
    existing target), and read every folder back with the sensor it names."""
    write_csv_per_key(readings.select(*READING_COLUMNS), "sensor", out_dir,
                      dir_column="dir_sensor", partitions=partitions)
    return read_csv_exact(spark, out_dir, RAW_READING + ", dir_sensor int")


def sensor_feed_publish(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings published as per-sensor CSV folders, read back."""
    return publish_job(spark, _readings(spark, table_dir), run_dir(spark, "sensor-feed"))


SENSOR_STATE_NODES_SQL = f"""WITH {READING_STATES_CTE}
SELECT id, 'vending' AS nodeType,
       struct_pack(sName := sName, sValue := sValue, sValueType := 'String',
                   sTimestamp := sTimestamp) AS state
FROM states"""

SENSOR_MELTING_MINUTES_SQL = f"""WITH {READING_STATES_CTE}
SELECT sensor, time_bucket(INTERVAL 1 MINUTE, sTimestamp, TIMESTAMP '1970-01-01') AS window_start,
       count(*) AS melting_count
FROM states WHERE sType = 'temp' AND sValue = 'melting' AND sTimestamp IS NOT NULL
GROUP BY 1, 2"""

SENSOR_LATEST_STATE_SQL = f"""WITH {READING_STATES_CTE},
ranked AS (
  SELECT sensor, id, sTimestamp, sName, sValue,
         row_number() OVER (PARTITION BY sensor ORDER BY sTimestamp DESC, id DESC) AS rn
  FROM states WHERE sensor IS NOT NULL AND sTimestamp IS NOT NULL)
SELECT sensor, id, sTimestamp, sName, sValue FROM ranked WHERE rn = 1"""

READING_INGEST_QUARANTINE_SQL = f"""WITH {READING_STATES_CTE}
SELECT id, sensor, sTimestamp AS evTs_time, sValue,
       (sTimestamp IS NOT NULL AND sValue IS NOT NULL) AS valid
FROM states"""

SENSOR_FEED_PUBLISH_SQL = """SELECT id, sensor, sType, evTs, evValueType, evValue, sensor AS dir_sensor
FROM sensor_readings"""


# Readings of one sensor are ordered inside buckets of this length; only the
# per-bucket summary is ordered across a sensor's whole history.
CHANGE_BUCKET_SECONDS = 60

# Readings with an earlier time were sent in another unit than microseconds.
EARLIEST_READING = "2000-01-01"


def state_changes(readings: DataFrame, bucket_seconds: int = CHANGE_BUCKET_SECONDS) -> DataFrame:
    """Readings whose state value differs (null-safe) from the sensor's
    previous reading in (time, id) order; a sensor's first reading is not a change.

    The previous reading comes from :func:`velomon.operators.sequences.with_neighbour`,
    so a sensor with a third of all readings is still spread over many tasks.
    Repeated copies of a reading are collapsed first; they never count as
    changes.
    """
    # Copies of a reading never change the state; collapsing them first (an
    # aggregate that combines inside each task) keeps a large group of copies
    # from filling one (sensor, bucket) window.
    s = with_state(readings).select("sensor", "id", "sTimestamp", "sValue").dropDuplicates()
    seq = with_neighbour(s, "sensor", "sTimestamp", "id", ["sValue"], bucket_seconds)
    return (seq.filter(F.col("has_prev") & ~F.col("prev_sValue").eqNullSafe(F.col("sValue")))
            .select("sensor", "id", "sTimestamp", F.col("prev_sValue").alias("prev_value"), "sValue"))


def sensor_state_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per sensor, the readings where its state changes (door open/close
    transitions, temperatures entering or leaving the melting state)."""
    return state_changes(_readings(spark, table_dir))


SENSOR_STATE_CHANGES_SQL = f"""WITH {READING_STATES_CTE},
ordered AS (
  SELECT sensor, id, sTimestamp, sValue,
         lag(sValue) OVER (PARTITION BY sensor ORDER BY sTimestamp, id) AS prev_value,
         row_number() OVER (PARTITION BY sensor ORDER BY sTimestamp, id) AS rn
  FROM states WHERE sensor IS NOT NULL AND sTimestamp IS NOT NULL)
SELECT sensor, id, sTimestamp, prev_value, sValue FROM ordered
WHERE rn > 1 AND prev_value IS DISTINCT FROM sValue"""


def door_open_periods(readings: DataFrame, bucket_seconds: int = CHANGE_BUCKET_SECONDS) -> DataFrame:
    """Open periods of door sensors: each reading where a door's state becomes
    'open', the time of its next state transition and the state it went to.

    Only readings of type exactly 'door' take part. A transition is a sensor's
    first door reading or one whose state differs from the previous reading's;
    the period ends at the next transition (``closed_at`` and ``closed_by``
    are null while the door is still open at the end of the data).
    ``mistimed`` marks periods that start before ``EARLIEST_READING``: their
    time is wrongly scaled, so their length says nothing.
    """
    s = with_state(readings.filter(F.col("sType") == F.lit("door"))).select(
        "sensor", "id", "sTimestamp", "sValue").dropDuplicates()
    seq = with_neighbour(s, "sensor", "sTimestamp", "id", ["sValue"], bucket_seconds)
    transitions = seq.filter(~F.col("has_prev") | ~F.col("prev_sValue").eqNullSafe(F.col("sValue")))
    nxt = with_neighbour(transitions.select("sensor", "id", "sTimestamp", "sValue"), "sensor",
                         "sTimestamp", "id", ["sTimestamp", "sValue"], bucket_seconds,
                         direction="next")
    closed_at = F.when(F.col("has_next"), F.col("next_sTimestamp"))
    return nxt.filter(F.col("sValue") == F.lit("open")).select(
        "sensor", F.col("id").alias("open_id"), F.col("sTimestamp").alias("opened_at"),
        closed_at.alias("closed_at"), F.when(F.col("has_next"), F.col("next_sValue")).alias("closed_by"),
        ((F.unix_micros(closed_at) - F.unix_micros("sTimestamp")) / F.lit(1_000_000.0)).alias("open_seconds"),
        (F.col("sTimestamp") < F.lit(EARLIEST_READING).cast("timestamp")).alias("mistimed"))


def sensor_door_open_durations(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long each door stayed open, per open period of every door sensor."""
    return door_open_periods(_readings(spark, table_dir))


SENSOR_DOOR_OPEN_DURATIONS_SQL = f"""WITH {READING_STATES_CTE},
door AS (SELECT sensor, id, sTimestamp, sValue FROM states
         WHERE sType = 'door' AND sensor IS NOT NULL AND sTimestamp IS NOT NULL),
seq AS (SELECT *, lag(sValue) OVER w AS prev_value, row_number() OVER w AS rn FROM door
        WINDOW w AS (PARTITION BY sensor ORDER BY sTimestamp, id)),
transitions AS (SELECT sensor, id, sTimestamp, sValue FROM seq
                WHERE rn = 1 OR prev_value IS DISTINCT FROM sValue),
nxt AS (SELECT *, lead(sTimestamp) OVER w2 AS closed_at, lead(sValue) OVER w2 AS closed_by
        FROM transitions WINDOW w2 AS (PARTITION BY sensor ORDER BY sTimestamp, id))
SELECT sensor, id AS open_id, sTimestamp AS opened_at, closed_at, closed_by,
       (epoch_us(closed_at) - epoch_us(sTimestamp)) / 1000000.0 AS open_seconds,
       sTimestamp < TIMESTAMP '{EARLIEST_READING}' AS mistimed
FROM nxt WHERE sValue = 'open'"""


def reading_lateness_profile(readings: DataFrame) -> DataFrame:
    """Per sensor type as given and UTC day of reading time: readings, late
    readings (a reading of the same type with a later time had already
    arrived) and the largest lateness in seconds.

    ``readings`` is read straight from files; arrival order is file path, then
    row position. The per-type running maximum is a keyed prefix scan, so a
    type holding a third of all readings is still spread over many tasks.
    """
    from velomon.plans.actions import with_arrival_order

    s = with_state(with_arrival_order(readings)).select(
        "sType", "sTimestamp", "arrival_chunk", "arrival_row")
    seen = running_max_before(s, "sTimestamp", "arrival_chunk", "arrival_row", "seen_max",
                              key="sType")
    late = F.when(F.col("seen_max") > F.col("sTimestamp"),
                  (F.unix_micros("seen_max") - F.unix_micros("sTimestamp")) / F.lit(1_000_000.0))
    timed = seen.filter(F.col("sTimestamp").isNotNull()).withColumn("lateness", late)
    return timed.groupBy("sType", F.to_date("sTimestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("lateness").alias("late_readings"),
        F.max("lateness").alias("max_lateness_seconds"))


def sensor_reading_lateness(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far readings of each sensor type arrive behind the latest reading
    time of that type already seen, per day - to bound the sensor stream's state."""
    use_utc(spark)
    return reading_lateness_profile(read_table(spark, table_dir, "sensor_readings"))


# Silence between two readings of one sensor that counts as a gap: at least so
# many seconds, and so many times the sensor's own median interval.
GAP_SECONDS, GAP_INTERVALS = 600, 5


def reading_gaps(readings: DataFrame, min_gap_seconds: int = GAP_SECONDS,
                 min_intervals: int = GAP_INTERVALS,
                 bucket_seconds: int = CHANGE_BUCKET_SECONDS) -> DataFrame:
    """Unusual silences between consecutive readings of a sensor, in (time, id) order.

    A silence counts when it is longer than ``min_gap_seconds`` and than
    ``min_intervals`` times the sensor's median interval, so a sensor that
    reports rarely isn't taken for dead, and long silences don't hide others. Readings from before
    ``EARLIEST_READING`` carry a wrongly scaled time: they take no part, and
    ``mistimed_readings`` counts them per sensor. Copies are collapsed first;
    the previous reading may lie many empty buckets back.
    """
    s = with_state(readings).select("sensor", "id", "sTimestamp").dropDuplicates()
    timely = F.col("sTimestamp") >= F.lit(EARLIEST_READING).cast("timestamp")
    mistimed = s.groupBy("sensor").agg(F.count(F.when(~timely, 1)).alias("mistimed_readings"))
    seq = with_neighbour(s.filter(timely), "sensor", "sTimestamp", "id", ["sTimestamp"], bucket_seconds)
    gap = (F.unix_micros("sTimestamp") - F.unix_micros("prev_sTimestamp")) / F.lit(1_000_000.0)
    gaps = seq.filter(F.col("has_prev")).withColumn("gap_seconds", gap)
    usual = gaps.groupBy("sensor").agg(F.percentile_approx("gap_seconds", 0.5).alias("usual_seconds"))
    return (gaps.filter(F.col("gap_seconds") > F.lit(float(min_gap_seconds)))
            .join(usual, "sensor").filter(F.col("gap_seconds") > min_intervals * F.col("usual_seconds"))
            .join(mistimed, "sensor")
            .select("sensor", "id", F.col("prev_sTimestamp").alias("gap_start"),
                    F.col("sTimestamp").alias("gap_end"), "gap_seconds", "mistimed_readings"))


def sensor_gap_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per sensor, silences far longer than its usual interval - a sign of a
    dead or disconnected sensor."""
    return reading_gaps(_readings(spark, table_dir))


SENSOR_GAP_REPORT_SQL = f"""WITH {READING_STATES_CTE},
r AS (SELECT DISTINCT sensor, id, sTimestamp, sTimestamp >= TIMESTAMP '{EARLIEST_READING}' AS timely
      FROM states WHERE sensor IS NOT NULL AND sTimestamp IS NOT NULL),
mistimed AS (SELECT sensor, count(*) FILTER (NOT timely) AS mistimed_readings FROM r GROUP BY sensor),
seq AS (SELECT *, lag(sTimestamp) OVER (PARTITION BY sensor ORDER BY sTimestamp, id) AS prev_ts
        FROM r WHERE timely),
gaps AS (SELECT *, (epoch_us(sTimestamp) - epoch_us(prev_ts)) / 1000000.0 AS gap_seconds
         FROM seq WHERE prev_ts IS NOT NULL),
usual AS (SELECT sensor, quantile_disc(gap_seconds, 0.5) AS usual_seconds FROM gaps GROUP BY sensor)
SELECT sensor, id, prev_ts AS gap_start, sTimestamp AS gap_end, gap_seconds, mistimed_readings
FROM gaps JOIN usual USING (sensor) JOIN mistimed USING (sensor)
WHERE gap_seconds > {GAP_SECONDS} AND gap_seconds > {GAP_INTERVALS} * usual_seconds"""


# Melting readings of a sensor that lie at most so far apart belong to one incident.
QUIET_SECONDS = 30 * 60


def incidents(events: DataFrame, quiet_seconds: int = QUIET_SECONDS, chunks: int | None = None) -> DataFrame:
    """Gather ``events`` (``sensor``, ``sTimestamp``) into one row per incident.

    An event continues the incident of the sensor's event before it when at most ``quiet_seconds``
    lie between them. An incident may last any time and span many tasks: its start
    is carried along the ordered events, and then it is an ordinary aggregate.
    """
    # Events of one moment are one row, so a burst doesn't fill a chunk.
    moments = events.groupBy("sensor", "sTimestamp").agg(F.count(F.lit(1)).alias("n"))
    seq = with_previous(order_rows(moments, "sensor", "sTimestamp", chunks=chunks), "before", "sensor", "sTimestamp")
    quiet = F.unix_micros("sTimestamp") - F.unix_micros("before.sTimestamp") > quiet_seconds * 1_000_000
    begins = F.col("before").isNull() | (F.col("before.sensor") != F.col("sensor")) | quiet
    seq = with_latest(seq, "started_at", F.when(begins, F.col("sTimestamp")))
    return seq.rows.groupBy("sensor", "started_at").agg(
        F.max("sTimestamp").alias("ended_at"), F.sum("n").alias("readings"))


def melting_incidents(spark: SparkSession, table_dir: str, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Each sensor's melting readings gathered into incidents, so that staff get
    one alert per incident. Copies of a reading count once."""
    melting = (with_state(_readings(spark, table_dir).filter(F.col("sType") == F.lit("temp")))
               .filter((F.col("sValue") == F.lit("melting")) & F.col("sensor").isNotNull() & F.col("sTimestamp").isNotNull()))
    return incidents(melting.select("id", "sensor", "sTimestamp").dropDuplicates(["id"]), quiet_seconds)


MELTING_INCIDENTS_SQL = f"""WITH {READING_STATES_CTE},
melting AS (SELECT DISTINCT id, sensor, sTimestamp FROM states
            WHERE sType = 'temp' AND sValue = 'melting' AND sensor IS NOT NULL AND sTimestamp IS NOT NULL),
marked AS (SELECT *, coalesce(epoch_us(sTimestamp) - epoch_us(lag(sTimestamp) OVER w) > {QUIET_SECONDS} * 1000000, true) AS begins
           FROM melting WINDOW w AS (PARTITION BY sensor ORDER BY sTimestamp, id)),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sensor ORDER BY sTimestamp, id ROWS UNBOUNDED PRECEDING) AS incident
             FROM marked)
SELECT sensor, min(sTimestamp) AS started_at, max(sTimestamp) AS ended_at, count(*) AS readings
FROM numbered GROUP BY sensor, incident"""
