"""Demand analyses over bike-share trips, enriched with the station list.

Every analysis starts from the same kept-trip table: dates typed from
``M/d/yyyy H:mm`` text, trips spanning more than two calendar days removed,
repeated rows counted each time. Aggregations combine partially inside each
task before the shuffle, so a terminal holding a large share of the trips
costs one row per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.operators.joins import sized_broadcast
from velomon.operators.sequences import with_neighbour
from velomon.operators.trips import (
    enrich_trips,
    enriched_trips,
    kept_trips,
    on_day,
    raw_day_prefilter,
    same_endpoints,
    trip_distance_column,
    type_trips,
)
from velomon.plans._sql import ENRICHED_TRIPS_CTE, KEPT_TRIPS_CTE, TYPED_TRIPS_CTE, haversine_sql
from velomon.session import run_dir, use_utc
from velomon.sources.tables import read_table

DEMAND_DAY = "2014-08-31"
DEMAND_CITY = "San Francisco"
BUSY_SLOT_MIN_TRIPS = 3
LONG_TRIP_SECONDS = 3600


def _trips(spark: SparkSession, table_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_dir, "bike_trips")


def _stations(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "bike_stations")


def _kept(spark, table_dir):
    return kept_trips(_trips(spark, table_dir))


def _enriched(spark, table_dir, roles=("start", "end")):
    return enriched_trips(_trips(spark, table_dir), _stations(spark, table_dir), roles)


# ---------------------------------------------------------------- counts per start

def trips_per_start_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept trips per exact (minute) start time."""
    return _kept(spark, table_dir).groupBy("startDate").agg(F.count(F.lit(1)).alias("count"))


TRIPS_PER_START_TIME_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT startDate, count(*) AS count FROM kept_trips GROUP BY startDate"""


def span_filtered_trip_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of trips that survive date typing and the two-day span rule."""
    return _kept(spark, table_dir).agg(F.count(F.lit(1)).alias("n"))


SPAN_FILTERED_TRIP_COUNT_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT count(*) AS n FROM kept_trips"""


def describe_start_time_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of trips per start time."""
    per = trips_per_start_time(spark, table_dir)
    return per.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.avg("count").alias("mean_count"),
        F.stddev_samp("count").alias("stddev_count"),
        F.min("count").alias("min_count"),
        F.max("count").alias("max_count"),
    )


DESCRIBE_START_TIME_COUNTS_SQL = f"""WITH {KEPT_TRIPS_CTE},
per AS (SELECT startDate, count(*) AS c FROM kept_trips GROUP BY startDate)
SELECT count(*) AS n_groups, avg(c) AS mean_count, stddev_samp(c) AS stddev_count,
       min(c) AS min_count, max(c) AS max_count FROM per"""


def busy_slot_stats(spark: SparkSession, table_dir: str,
                    min_trips: int = BUSY_SLOT_MIN_TRIPS) -> DataFrame:
    """Largest, smallest and mean trip count among (start landmark, start time)
    slots with at least ``min_trips`` trips; one row, all null if none qualify."""
    joined = _enriched(spark, table_dir, roles=("start",))
    slots = joined.groupBy("start_landmark", "startDate").agg(F.count(F.lit(1)).alias("c"))
    return slots.filter(F.col("c") >= min_trips).agg(
        F.max("c").alias("max_count"), F.min("c").alias("min_count"),
        F.avg("c").alias("avg_count"))


BUSY_SLOT_STATS_SQL = f"""WITH {ENRICHED_TRIPS_CTE},
slots AS (SELECT start_landmark, startDate, count(*) AS c FROM enriched GROUP BY ALL)
SELECT max(c) AS max_count, min(c) AS min_count, avg(c) AS avg_count
FROM slots WHERE c >= 3"""


def hourly_trip_counts(spark: SparkSession, table_dir: str, day: str = DEMAND_DAY,
                       city: str = DEMAND_CITY) -> DataFrame:
    """Trips per start hour on ``day`` for trips starting and ending in ``city``."""
    raw = _trips(spark, table_dir).filter(raw_day_prefilter("startDate", day))
    joined = enriched_trips(raw, _stations(spark, table_dir))
    return (joined.filter(on_day("startDate", day))
            .filter(same_endpoints("start_landmark", "end_landmark", city))
            .groupBy(F.hour("startDate").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


HOURLY_TRIP_COUNTS_SQL = f"""WITH {ENRICHED_TRIPS_CTE}
SELECT CAST(hour(startDate) AS INTEGER) AS hour, count(*) AS count FROM enriched
WHERE CAST(startDate AS DATE) = DATE '2014-08-31'
  AND start_landmark = 'San Francisco' AND end_landmark = 'San Francisco'
GROUP BY 1"""


def station_hour_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per (start station name, hour of day), busiest first."""
    per = (_kept(spark, table_dir)
           .groupBy("startStation", F.hour("startDate").alias("hour"))
           .agg(F.count(F.lit(1)).alias("count")))
    return per.orderBy(F.col("count").desc(), F.col("startStation").asc_nulls_first(),
                       F.col("hour").asc())


STATION_HOUR_COUNTS_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT startStation, CAST(hour(startDate) AS INTEGER) AS hour, count(*) AS count
FROM kept_trips GROUP BY 1, 2
ORDER BY count DESC, startStation ASC NULLS FIRST, hour ASC"""


def subscriber_hourly_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept trips per (start hour of day, subscriber type as given)."""
    return (_kept(spark, table_dir)
            .groupBy(F.hour("startDate").alias("hour"), "subscriberType")
            .agg(F.count(F.lit(1)).alias("count")))


SUBSCRIBER_HOURLY_MIX_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT CAST(hour(startDate) AS INTEGER) AS hour, subscriberType, count(*) AS count
FROM kept_trips GROUP BY 1, 2"""


def bike_usage_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per bike: kept trips, total recorded seconds and latest start."""
    return _kept(spark, table_dir).groupBy("bikeNum").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration").cast("bigint").alias("total_duration"),
        F.max("startDate").alias("last_start"))


BIKE_USAGE_SUMMARY_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT bikeNum, count(*) AS trips, CAST(sum(duration) AS BIGINT) AS total_duration,
       max(startDate) AS last_start
FROM kept_trips GROUP BY bikeNum"""


def station_daily_flow(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per (terminal, UTC day): departures, arrivals and net change of bikes.

    Each trip contributes a departure row and an arrival row (``stack``), and
    one aggregation, combined partially per task, counts both.
    """
    kept = _kept(spark, table_dir)
    moves = kept.select(F.expr(
        "stack(2, startTerminal, to_date(startDate), 1, 0, "
        "endTerminal, to_date(endDate), 0, 1) AS (terminal, day, dep, arr)"))
    flow = (moves.filter(F.col("terminal").isNotNull())
            .groupBy("terminal", "day")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals")))
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


STATION_DAILY_FLOW_SQL = f"""WITH {KEPT_TRIPS_CTE},
moves AS (
  SELECT startTerminal AS terminal, CAST(startDate AS DATE) AS day, 1 AS dep, 0 AS arr FROM kept_trips
  UNION ALL
  SELECT endTerminal, CAST(endDate AS DATE), 0, 1 FROM kept_trips)
SELECT terminal, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves WHERE terminal IS NOT NULL GROUP BY terminal, day"""


# ---------------------------------------------------------------- station roles

def intercity_trip_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per (start landmark, end landmark) where the two differ exactly."""
    joined = _enriched(spark, table_dir)
    return (joined.filter(F.col("start_landmark").isNotNull() & F.col("end_landmark").isNotNull()
                          & (F.col("start_landmark") != F.col("end_landmark")))
            .groupBy("start_landmark", "end_landmark")
            .agg(F.count(F.lit(1)).alias("count")))


INTERCITY_TRIP_COUNTS_SQL = f"""WITH {ENRICHED_TRIPS_CTE}
SELECT start_landmark, end_landmark, count(*) AS count FROM enriched
WHERE start_landmark IS NOT NULL AND end_landmark IS NOT NULL AND start_landmark <> end_landmark
GROUP BY 1, 2"""


def landmark_distance_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per start landmark: trips, trips with a distance, mean and max distance."""
    joined = trip_distance_column(_enriched(spark, table_dir))
    return joined.groupBy("start_landmark").agg(
        F.count(F.lit(1)).alias("trips"), F.count("dist").alias("measured"),
        F.avg("dist").alias("avg_dist"), F.max("dist").alias("max_dist"))


LANDMARK_DISTANCE_SUMMARY_SQL = f"""WITH {ENRICHED_TRIPS_CTE},
d AS (SELECT start_landmark,
             {haversine_sql('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS dist
      FROM enriched)
SELECT start_landmark, count(*) AS trips, count(dist) AS measured,
       avg(dist) AS avg_dist, max(dist) AS max_dist
FROM d GROUP BY start_landmark"""


def trip_distance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Metres between each trip's start and end station (raw trips, no filter)."""
    use_utc(spark)
    joined = enrich_trips(_trips(spark, table_dir), _stations(spark, table_dir))
    return trip_distance_column(joined).select("id", "dist")


TRIP_DISTANCE_SQL = f"""SELECT t.id, {haversine_sql('s.lat', 's.lon', 'e.lat', 'e.lon')} AS dist
FROM bike_trips t
LEFT JOIN bike_stations s ON t.startTerminal = s.id
LEFT JOIN bike_stations e ON t.endTerminal = e.id"""


def unmatched_terminal_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Terminals, per role, that name no station, with the trips using them.

    Trips are first reduced to one row per (role, terminal) - combined inside
    each task - and only that small result is anti-joined to the stations.
    """
    use_utc(spark)
    roles = _trips(spark, table_dir).select(F.expr(
        "stack(2, 'start', startTerminal, 'end', endTerminal) AS (role, terminal)"))
    used = (roles.filter(F.col("terminal").isNotNull())
            .groupBy("role", "terminal").agg(F.count(F.lit(1)).alias("trips")))
    ids = sized_broadcast(_stations(spark, table_dir).select(F.col("id")))
    return used.join(ids, used["terminal"] == ids["id"], "left_anti")


UNMATCHED_TERMINAL_REPORT_SQL = """WITH roles AS (
  SELECT 'start' AS role, startTerminal AS terminal FROM bike_trips
  UNION ALL SELECT 'end', endTerminal FROM bike_trips)
SELECT role, terminal, count(*) AS trips FROM roles
WHERE terminal IS NOT NULL AND terminal NOT IN (SELECT id FROM bike_stations WHERE id IS NOT NULL)
GROUP BY role, terminal"""


# ---------------------------------------------------------------- typed trips

def trip_start_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each trip row with its typed start time and start hour (no span filter)."""
    typed = type_trips(_trips(spark, table_dir))
    return typed.select("id", "startDate", F.hour("startDate").alias("hour"))


TRIP_START_HOUR_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT id, startDate, CAST(hour(startDate) AS INTEGER) AS hour FROM typed_trips"""


def customer_trips(spark: SparkSession, table_dir: str, subscriber_type: str = "Customer") -> DataFrame:
    """Raw trip rows whose subscriber type equals ``subscriber_type`` exactly."""
    return _trips(spark, table_dir).filter(F.col("subscriberType") == F.lit(subscriber_type))


CUSTOMER_TRIPS_SQL = "SELECT * FROM bike_trips WHERE subscriberType = 'Customer'"


def long_trips(spark: SparkSession, table_dir: str, threshold: int = LONG_TRIP_SECONDS) -> DataFrame:
    """Trips whose recorded duration is at least ``threshold`` seconds."""
    return (_trips(spark, table_dir).filter(F.col("duration") >= F.lit(threshold))
            .select("id", "duration", "startTerminal", "endTerminal"))


LONG_TRIPS_SQL = """SELECT id, duration, startTerminal, endTerminal FROM bike_trips
WHERE duration >= 3600"""


def trips_by_duration_desc(spark: SparkSession, table_dir: str) -> DataFrame:
    """All trip rows, longest recorded duration first, ties by id.

    The sort range-partitions on its keys. Repeated copies of one trip share
    (duration, id), so the row's position in the input is added as a last key:
    a copy group, however large, is cut across partitions like any other range.
    """
    return (_trips(spark, table_dir).select("id", "duration")
            .withColumn("_pos", F.monotonically_increasing_id())
            .orderBy(F.col("duration").desc_nulls_last(), F.col("id").asc(), F.col("_pos"))
            .drop("_pos"))


TRIPS_BY_DURATION_DESC_SQL = """SELECT id, duration FROM bike_trips
ORDER BY duration DESC NULLS LAST, id ASC"""


def preview_rows(spark: SparkSession, table_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw trip rows (a preview; which rows is not specified)."""
    return _trips(spark, table_dir).limit(n)


# ---------------------------------------------------------------- approximate

def approx_distinct_bikes_per_station(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct bikes per start terminal (HyperLogLog sketches, exact for small
    groups and combined per task, so a hot terminal costs one sketch per task)."""
    return _trips(spark, table_dir).groupBy("startTerminal").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("bikeNum", 14)).cast("double").alias("distinct_bikes"))


def approx_distinct_zipcodes(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct zip code texts over all trips."""
    return _trips(spark, table_dir).agg(
        F.approx_count_distinct("zipcode", rsd).cast("double").alias("distinct_zipcodes"))


def approx_duration_quantiles_by_landmark(spark: SparkSession, table_dir: str,
                                          accuracy: int = 1000) -> DataFrame:
    """Median and 90th-percentile duration per start landmark, by quantile
    sketch with rank error about ``1 / accuracy``."""
    joined = _enriched(spark, table_dir, roles=("start",))
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    agg = joined.groupBy("start_landmark").agg(F.count("duration").alias("n"), q.alias("q"))
    return agg.select("start_landmark", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- rebalancing views

def station_round_trip_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per start terminal: kept trips, round trips (ending at the same
    terminal) and their share - stations whose bikes come back need no
    rebalancing for those trips."""
    kept = _kept(spark, table_dir).filter(F.col("startTerminal").isNotNull())
    per = kept.groupBy("startTerminal").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("endTerminal") == F.col("startTerminal"), 1)).alias("round_trips"))
    return per.withColumn("round_share", F.col("round_trips") / F.col("trips"))


STATION_ROUND_TRIP_SHARE_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT startTerminal, count(*) AS trips,
       count(CASE WHEN endTerminal = startTerminal THEN 1 END) AS round_trips,
       count(CASE WHEN endTerminal = startTerminal THEN 1 END) / count(*) AS round_share
FROM kept_trips WHERE startTerminal IS NOT NULL GROUP BY startTerminal"""


def trip_duration_by_subscriber_type(spark: SparkSession, table_dir: str,
                                     accuracy: int = 1000) -> DataFrame:
    """Per subscriber type as given: kept trips, mean recorded duration and an
    approximate median (quantile sketch, rank error about ``1 / accuracy``)."""
    return _kept(spark, table_dir).groupBy("subscriberType").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration").alias("avg_duration"),
        F.percentile_approx("duration", 0.5, accuracy).alias("p50_duration"))


def station_hourly_net_flow(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per (terminal, hour of day): departures, arrivals and net change of
    bikes over the whole period, to time rebalancing runs."""
    kept = _kept(spark, table_dir)
    moves = kept.select(F.expr(
        "stack(2, startTerminal, hour(startDate), 1, 0, "
        "endTerminal, hour(endDate), 0, 1) AS (terminal, hour, dep, arr)"))
    flow = (moves.filter(F.col("terminal").isNotNull())
            .groupBy("terminal", "hour")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals")))
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


STATION_HOURLY_NET_FLOW_SQL = f"""WITH {KEPT_TRIPS_CTE},
moves AS (
  SELECT startTerminal AS terminal, CAST(hour(startDate) AS INTEGER) AS hour, 1 AS dep, 0 AS arr
  FROM kept_trips
  UNION ALL
  SELECT endTerminal, CAST(hour(endDate) AS INTEGER), 0, 1 FROM kept_trips)
SELECT terminal, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves WHERE terminal IS NOT NULL GROUP BY terminal, hour"""


# Share of its docks that a half-full station gains or loses before it is full or empty.
PRESSURE_THRESHOLD = 0.5


def station_dock_pressure(spark: SparkSession, table_dir: str,
                          threshold: float = PRESSURE_THRESHOLD) -> DataFrame:
    """Per station and clock hour (UTC) with a departure or arrival: the net
    change of bikes relative to the station's docks, to find stations that
    run ``full`` or ``empty``.

    Trips shrink to one row per (terminal, hour) before the stations join.
    Terminals without a station are left out; a station without docks has no
    pressure. Stations listed twice count once, with their larger dock count.
    """
    moves = _kept(spark, table_dir).select(F.expr(
        "stack(2, startTerminal, date_trunc('HOUR', startDate), 1, 0, "
        "endTerminal, date_trunc('HOUR', endDate), 0, 1) AS (station_id, hour_start, dep, arr)"))
    flow = (moves.filter(F.col("station_id").isNotNull())
            .groupBy("station_id", "hour_start")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals")))
    docks = (_stations(spark, table_dir).groupBy(F.col("id").alias("station_id"))
             .agg(F.max("dockcount").alias("dockcount")))
    net = F.col("arrivals") - F.col("departures")
    pressure = F.when(F.col("dockcount") > 0, net / F.col("dockcount"))
    return flow.join(sized_broadcast(docks), "station_id").select(
        F.col("station_id").cast("bigint").alias("station_id"), "hour_start", "departures", "arrivals",
        net.alias("net"), "dockcount", pressure.alias("pressure"),
        F.when(pressure >= threshold, "full").when(pressure <= -threshold, "empty").alias("flag"))


STATION_DOCK_PRESSURE_SQL = f"""WITH {KEPT_TRIPS_CTE},
moves AS (
  SELECT startTerminal AS station_id, date_trunc('hour', startDate) AS hour_start, 1 AS dep, 0 AS arr
  FROM kept_trips
  UNION ALL
  SELECT endTerminal, date_trunc('hour', endDate), 0, 1 FROM kept_trips),
flow AS (SELECT station_id, hour_start, CAST(sum(dep) AS BIGINT) AS departures,
                CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr) - sum(dep) AS BIGINT) AS net
         FROM moves GROUP BY ALL),
docks AS (SELECT id AS station_id, max(dockcount) AS dockcount FROM bike_stations GROUP BY id),
pressed AS (SELECT *, CASE WHEN dockcount > 0 THEN net / dockcount END AS pressure
            FROM flow JOIN docks USING (station_id))
SELECT CAST(station_id AS BIGINT) AS station_id, hour_start, departures, arrivals, net, dockcount, pressure,
       CASE WHEN pressure >= 0.5 THEN 'full' WHEN pressure <= -0.5 THEN 'empty' END AS flag
FROM pressed"""


def landmark_daily_utilisation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per start landmark and UTC start day: kept trips, docks installed at
    the landmark's stations, and trips per dock, to compare cities of
    different size.

    Trips are counted per (landmark, day) first; only that small result is
    joined to the per-landmark dock totals, which are broadcast after a size
    check. Trips whose start terminal has no station form the null landmark,
    which has no docks.
    """
    joined = _enriched(spark, table_dir, roles=("start",))
    per_day = (joined.groupBy("start_landmark", F.to_date("startDate").alias("day"))
               .agg(F.count(F.lit(1)).alias("trips")))
    docks = (_stations(spark, table_dir).filter(F.col("landmark").isNotNull())
             .groupBy(F.col("landmark").alias("start_landmark"))
             .agg(F.sum("dockcount").cast("bigint").alias("docks")))
    out = per_day.join(sized_broadcast(docks), "start_landmark", "left")
    return out.select("start_landmark", "day", "trips", "docks",
                      F.try_divide(F.col("trips"), F.col("docks")).alias("trips_per_dock"))


LANDMARK_DAILY_UTILISATION_SQL = f"""WITH {ENRICHED_TRIPS_CTE},
per_day AS (SELECT start_landmark, CAST(startDate AS DATE) AS day, count(*) AS trips
            FROM enriched GROUP BY 1, 2),
docks AS (SELECT landmark, CAST(sum(dockcount) AS BIGINT) AS docks FROM bike_stations
          WHERE landmark IS NOT NULL GROUP BY landmark)
SELECT p.start_landmark, p.day, p.trips, d.docks,
       CASE WHEN d.docks <> 0 THEN p.trips / d.docks END AS trips_per_dock
FROM per_day p LEFT JOIN docks d ON p.start_landmark = d.landmark"""


def bike_rebalancing_moves(spark: SparkSession, table_dir: str,
                           bucket_seconds: int = 3600) -> DataFrame:
    """Trips that start at a different terminal than the same bike's previous
    kept trip ended: between the two the bike was moved by staff.

    Per bike, trips are ordered by (startDate, id) with the bucketed
    neighbour-row operator, so a bike with a huge share of the trips is still
    spread over many tasks. Repeated copies of a trip are collapsed first,
    because a trip followed by its own copy is not a move. Rows: bikeNum, the
    id of the trip after the move, the terminals moved from and to, and the
    idle seconds between the previous end and this start. ``overlapping``
    marks trips that start before the previous one ended: their records
    contradict each other, so they show no move.
    """
    kept = (_kept(spark, table_dir)
            .select("bikeNum", "id", "startDate", "startTerminal", "endDate", "endTerminal")
            .dropDuplicates())
    seq = with_neighbour(kept, "bikeNum", "startDate", "id", ["endTerminal", "endDate"],
                         bucket_seconds)
    moved = (F.col("has_prev") & F.col("prev_endTerminal").isNotNull()
             & F.col("startTerminal").isNotNull()
             & (F.col("prev_endTerminal") != F.col("startTerminal")))
    idle = (F.unix_micros("startDate") - F.unix_micros("prev_endDate")) / F.lit(1_000_000.0)
    return seq.filter(moved).select(
        "bikeNum", "id", F.col("prev_endTerminal").alias("from_terminal"),
        F.col("startTerminal").alias("to_terminal"), idle.alias("idle_seconds"),
        (idle < 0).alias("overlapping"))


BIKE_REBALANCING_MOVES_SQL = f"""WITH {KEPT_TRIPS_CTE},
trips AS (SELECT DISTINCT bikeNum, id, startDate, startTerminal, endDate, endTerminal
          FROM kept_trips WHERE bikeNum IS NOT NULL),
seq AS (SELECT *, lag(endTerminal) OVER w AS prev_end, lag(endDate) OVER w AS prev_end_date,
               row_number() OVER w AS rn
        FROM trips WINDOW w AS (PARTITION BY bikeNum ORDER BY startDate, id))
SELECT bikeNum, id, prev_end AS from_terminal, startTerminal AS to_terminal,
       (epoch_us(startDate) - epoch_us(prev_end_date)) / 1000000.0 AS idle_seconds,
       startDate < prev_end_date AS overlapping
FROM seq WHERE rn > 1 AND prev_end IS NOT NULL AND startTerminal IS NOT NULL
  AND prev_end <> startTerminal"""


# ---------------------------------------------------------------- demand with subtotals

# What each level of the report groups by.
SUBTOTAL_LEVELS = {"station_day": ("landmark", "terminal", "day"), "station": ("landmark", "terminal"),
                   "landmark_day": ("landmark", "day"), "landmark": ("landmark",), "day": ("day",), "total": ()}


def trip_demand_subtotals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and riding time per station and day, with subtotals per station,
    landmark and day and a grand total.

    Trips shrink to one row per (terminal, day) inside each task before stations join; the six levels are
    then one pass of grouping sets over that small table. ``level`` tells a null landmark or terminal
    from a subtotal.
    """
    per_day = (_kept(spark, table_dir).groupBy(F.col("startTerminal").alias("terminal"), F.to_date("startDate").alias("day"))
               .agg(F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("riding_time")))
    stations = _stations(spark, table_dir).select(F.col("id").alias("station_id"), "landmark")
    base = per_day.join(sized_broadcast(stations), F.col("terminal") == F.col("station_id"), "left")
    sets = ", ".join(f"({', '.join(columns)})" for columns in SUBTOTAL_LEVELS.values())
    # grouping_id has a bit for each column that a row's level leaves out.
    level = F.element_at(F.create_map(*(F.lit(x) for name, columns in SUBTOTAL_LEVELS.items() for x in (
        sum(bit for column, bit in (("landmark", 4), ("terminal", 2), ("day", 1)) if column not in columns), name))), F.col("gid").cast("int"))
    report = spark.sql(f"""
        SELECT grouping_id(landmark, terminal, day) AS gid, landmark, terminal, day,
               sum(trips) AS trips, sum(riding_time) AS riding_time
        FROM {{base}} GROUP BY landmark, terminal, day GROUPING SETS ({sets})""", base=base)
    return report.filter(F.col("trips") > 0).select(level.alias("level"), "landmark", "terminal", "day", "trips", "riding_time")


TRIP_DEMAND_SUBTOTALS_SQL = f"""WITH {ENRICHED_TRIPS_CTE},
trips AS (SELECT start_landmark AS landmark, startTerminal AS terminal, CAST(startDate AS DATE) AS day, duration FROM enriched)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS level, " + ", ".join(c if c in columns else f"NULL AS {c}" for c in ("landmark", "terminal", "day"))
    + ", count(*) AS trips, CAST(sum(duration) AS BIGINT) AS riding_time FROM trips"
    + (f" GROUP BY {', '.join(columns)}" if columns else " HAVING count(*) > 0")
    for name, columns in SUBTOTAL_LEVELS.items())


# ---------------------------------------------------------------- bikes in use over any span

SPANS = (1, 7, 28)


def add_bike_summaries(trips: DataFrame, path: str) -> None:
    """Add one small sketch of the bikes ridden on each start day of ``trips`` to the
    summaries at ``path``. Earlier trips aren't read. Adding the same trips again changes no answer, since
    the union of equal sketches is the same sketch."""
    ridden = trips.filter(F.col("bikeNum").isNotNull())
    (ridden.groupBy(F.to_date("startDate").alias("day")).agg(F.hll_sketch_agg("bikeNum", 14).alias("bikes"))
     .coalesce(1).write.mode("append").parquet(path))


def bikes_in_spans(summaries: DataFrame, spans=SPANS) -> DataFrame:
    """For each summarised day, the estimated number of different bikes ridden in the
    ``spans`` of days that end with it, from the summaries alone."""
    days = summaries.select("day").distinct()
    result = days
    for n in spans:
        reach = summaries.select(F.explode(F.sequence("day", F.date_add("day", n - 1))).alias("day"), "bikes")
        counted = reach.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("bikes")).cast("double").alias(f"bikes_{n}"))
        result = result.join(counted, "day")
    return result


def bikes_in_use_by_span(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many different bikes were ridden in the 1, 7 and 28 days ending with each day."""
    path = run_dir(spark, "bike-summaries")
    add_bike_summaries(_kept(spark, table_dir), path)
    return bikes_in_spans(spark.read.parquet(path))
