"""Trip jobs that materialise or export tables, and the SQL-over-views joins.

Each job takes its input tables as DataFrames and its output locations as
arguments (see ``velomon.__main__`` for the command line). The analysis
functions of ``(spark, table_dir)`` run the job into a fresh folder under the
session's shared checkpoint folder and return what it wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.functions.expressions import parse_us_minute
from velomon.functions.registry import call, register_haversine, register_square
from velomon.operators.joins import sized_broadcast
from velomon.operators.quarantine import write_split
from velomon.operators.trips import (
    MAX_SPAN_DAYS,
    enrich_trips,
    kept_trips,
    on_day,
    prefix_columns,
    same_endpoints,
    type_stations,
    type_trips,
)
from velomon.plans._sql import ENRICHED_TRIPS_CTE, TYPED_TRIPS_CTE
from velomon.plans.trips import DEMAND_CITY, DEMAND_DAY
from velomon.schemas import TRIP_COLUMNS
from velomon.session import run_dir, use_utc
from velomon.sources.files import read_json, replace_json
from velomon.sources.history import load_history, read_history
from velomon.sources.tables import read_table

TOP_ROUTES = 10
# Columns of the enriched trip table that the demand analyses use.
DEMAND_COLUMNS = ["startDate", "startStation", "startTerminal", "endTerminal",
                  "start_landmark", "end_landmark"]


def _inputs(spark: SparkSession, table_dir: str):
    use_utc(spark)
    return read_table(spark, table_dir, "bike_trips"), read_table(spark, table_dir, "bike_stations")


# ---------------------------------------------------------------- demand report job

def top_routes(joined: DataFrame, day: str = DEMAND_DAY, city: str = DEMAND_CITY,
               k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` most used (start, end) terminal pairs on ``day`` within ``city``.

    Ties are broken by the terminals so the report is deterministic; Spark runs
    ``orderBy().limit()`` as a per-task top-k followed by one small merge.
    """
    pairs = (joined.filter(on_day("startDate", day))
             .filter(same_endpoints("start_landmark", "end_landmark", city))
             .groupBy("startTerminal", "endTerminal")
             .agg(F.count(F.lit(1)).alias("count")))
    return pairs.orderBy(F.col("count").desc(), "startTerminal", "endTerminal").limit(k)


def demand_analyses(joined: DataFrame, day: str = DEMAND_DAY, city: str = DEMAND_CITY,
                    k: int = TOP_ROUTES, min_slot_trips: int = 3) -> dict[str, DataFrame]:
    """The demand analyses that share one enriched trip table."""
    per_start = joined.groupBy("startDate").agg(F.count(F.lit(1)).alias("count"))
    slots = (joined.groupBy("start_landmark", "startDate").agg(F.count(F.lit(1)).alias("c"))
             .filter(F.col("c") >= min_slot_trips)
             .agg(F.max("c").alias("max_count"), F.min("c").alias("min_count"),
                  F.avg("c").alias("avg_count")))
    hourly = (joined.filter(on_day("startDate", day))
              .filter(same_endpoints("start_landmark", "end_landmark", city))
              .groupBy(F.hour("startDate").alias("hour")).agg(F.count(F.lit(1)).alias("count")))
    station_hours = (joined.groupBy("startStation", F.hour("startDate").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("count")))
    return {"top_routes": top_routes(joined, day, city, k), "trips_per_start_time": per_start,
            "busy_slot_stats": slots, "hourly_trip_counts": hourly,
            "station_hour_counts": station_hours}


def demand_report_job(trips: DataFrame, stations: DataFrame, out_dir: str,
                      day: str = DEMAND_DAY, city: str = DEMAND_CITY, k: int = TOP_ROUTES,
                      max_days: int = MAX_SPAN_DAYS,
                      cache_partitions: int | None = None) -> dict[str, str]:
    """Type trips, drop long spans, join both station roles, then write every
    demand analysis under ``out_dir``. The enriched table is kept in memory
    and on disk while the analyses run and released afterwards; a lost
    executor's blocks are recomputed from the inputs.

    ``cache_partitions`` redistributes the table evenly over that many
    partitions before caching (one extra shuffle); by default the scan's own
    partitioning is kept, which needs no shuffle.
    """
    joined = enrich_trips(kept_trips(trips, max_days), type_stations(stations))
    # Keep only what the analyses read: caching 6 of the 25 columns makes the
    # materialised table about a quarter of the size.
    joined = joined.select(*DEMAND_COLUMNS)
    if cache_partitions:
        joined = joined.repartition(cache_partitions)
    joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
    paths = {}
    try:
        for name, df in demand_analyses(joined, day, city, k).items():
            paths[name] = f"{out_dir.rstrip('/')}/{name}"
            df.write.mode("errorifexists").parquet(paths[name])
    finally:
        joined.unpersist()
    return paths


def trip_demand_report(spark: SparkSession, table_dir: str, day: str = DEMAND_DAY,
                       city: str = DEMAND_CITY, k: int = TOP_ROUTES) -> DataFrame:
    """Top ``k`` terminal pairs on ``day`` within ``city``, from the demand job."""
    trips, stations = _inputs(spark, table_dir)
    paths = demand_report_job(trips, stations, run_dir(spark, "trip-demand"), day, city, k)
    routes = spark.read.parquet(paths["top_routes"])
    return routes.orderBy(F.col("count").desc(), "startTerminal", "endTerminal")


# ---------------------------------------------------------------- enriched table

def enriched_trips_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed, span-filtered trips with ``start_*`` and ``end_*`` station
    fields, written once as a table in the shared folder for reuse."""
    trips, stations = _inputs(spark, table_dir)
    joined = enrich_trips(kept_trips(trips), type_stations(stations))
    path = run_dir(spark, "enriched-trips")
    joined.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- joins by name

def join_by_station_name(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each trip with every station whose name equals its start station name."""
    trips, stations = _inputs(spark, table_dir)
    return spark.sql("""
        SELECT t.id, t.startStation, s.id AS station_id, s.landmark AS station_landmark
        FROM {trips} t, {stations} s
        WHERE t.startStation = s.name""", trips=trips, stations=sized_broadcast(stations))


JOIN_BY_STATION_NAME_SQL = """SELECT t.id, t.startStation, s.id AS station_id,
       s.landmark AS station_landmark
FROM bike_trips t JOIN bike_stations s ON t.startStation = s.name"""


def join_chained_views(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips matched to stations by start name, then again by end name, through
    a view of the first match."""
    trips, stations = _inputs(spark, table_dir)
    stations = sized_broadcast(stations)
    by_start_name = spark.sql("""
        SELECT t.id, t.endStation, s.id AS start_station_id
        FROM {trips} t, {stations} s
        WHERE t.startStation = s.name""", trips=trips, stations=stations)
    return spark.sql("""
        SELECT v.id, v.start_station_id, e.id AS end_station_id
        FROM {by_start_name} v, {stations} e
        WHERE v.endStation = e.name""", by_start_name=by_start_name, stations=stations)


JOIN_CHAINED_VIEWS_SQL = """SELECT t.id, s.id AS start_station_id, e.id AS end_station_id
FROM bike_trips t
JOIN bike_stations s ON t.startStation = s.name
JOIN bike_stations e ON t.endStation = e.name"""


# ---------------------------------------------------------------- distance export

def distance_export_job(spark: SparkSession, trips: DataFrame, stations: DataFrame,
                        out_path: str) -> DataFrame:
    """Type trips, compute each trip's distance through the SQL function
    registered by name, and write the typed trips as JSON lines to
    ``out_path``, in place of the last export there.
    Returns the per-trip distances (not part of the export)."""
    use_utc(spark)
    typed = type_trips(trips)
    fn = register_haversine(spark)
    side = sized_broadcast(type_stations(stations))
    dist = spark.sql(f"""
        SELECT t.id, {fn}(s.start_lat, s.start_lon, e.end_lat, e.end_lon) AS dist
        FROM {{typed}} t
        LEFT JOIN {{starts}} s ON t.startTerminal = s.start_id
        LEFT JOIN {{ends}} e ON t.endTerminal = e.end_id""",
        typed=typed, starts=prefix_columns(side, "start_"), ends=prefix_columns(side, "end_"))
    replace_json(typed, out_path)
    return dist


TYPED_TRIP_SCHEMA = ("id bigint, duration int, startDate timestamp, startStation string, "
                     "startTerminal int, endDate timestamp, endStation string, endTerminal int, "
                     "bikeNum int, subscriberType string, zipcode string")


def trip_distance_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed trips as exported to JSON lines, read back with their schema."""
    trips, stations = _inputs(spark, table_dir)
    path = run_dir(spark, "trip-export")
    distances = distance_export_job(spark, trips, stations, path)
    distances.write.parquet(run_dir(spark, "trip-distances"))
    return read_json(spark, path, TYPED_TRIP_SCHEMA)


def trip_json_readback(spark: SparkSession, table_dir: str) -> DataFrame:
    """The JSON-lines trip export read back with a schema inferred from the files."""
    trips, stations = _inputs(spark, table_dir)
    path = run_dir(spark, "trip-export")
    distance_export_job(spark, trips, stations, path)
    return read_json(spark, path)


# ---------------------------------------------------------------- registered function

def registered_square_function(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trip durations squared by a function registered by name, called from
    the DataFrame API (the same function also answers SQL)."""
    trips, _ = _inputs(spark, table_dir)
    name = register_square(spark)
    return trips.select("id", "duration", call(name, "duration").alias("duration_squared"))


def square_by_sql(spark: SparkSession, table_dir: str) -> DataFrame:
    """The same result through SQL text calling the registered function."""
    trips, _ = _inputs(spark, table_dir)
    name = register_square(spark)
    return spark.sql(f"SELECT id, duration, {name}(duration) AS duration_squared FROM {{trips}}", trips=trips)


REGISTERED_SQUARE_FUNCTION_SQL = """SELECT id, duration,
       CAST(duration AS BIGINT) * CAST(duration AS BIGINT) AS duration_squared FROM bike_trips"""


# ---------------------------------------------------------------- ingest quarantine

def flag_trips(trips: DataFrame) -> DataFrame:
    """Raw trips with typed dates and ``valid``: both dates parse and both
    terminals are present."""
    return trips.withColumns({
        "startDate_typed": parse_us_minute("startDate"),
        "endDate_typed": parse_us_minute("endDate"),
    }).withColumn("valid", F.col("startDate_typed").isNotNull() & F.col("endDate_typed").isNotNull()
                  & F.col("startTerminal").isNotNull() & F.col("endTerminal").isNotNull())


def trip_ingest_job(trips: DataFrame, typed_path: str, quarantine_path: str,
                    strict: bool = False) -> None:
    """Write typed valid trips to ``typed_path`` and invalid raw rows to
    ``quarantine_path``; ``strict`` fails on the first invalid row instead."""
    flagged = flag_trips(trips)
    typed_cols = [F.col(f"{c}_typed").alias(c) if c in ("startDate", "endDate") else F.col(c)
                  for c in TRIP_COLUMNS]
    write_split(flagged, typed_cols, TRIP_COLUMNS, typed_path, quarantine_path, strict=strict)


def trip_ingest_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the typed and the quarantine table, and flag every trip row of both with its typed dates."""
    trips, _ = _inputs(spark, table_dir)
    folder = run_dir(spark, "trip-ingest")
    trip_ingest_job(trips, f"{folder}/typed", f"{folder}/quarantine")
    typed = spark.read.parquet(f"{folder}/typed").select("id", "startDate", "endDate", F.lit(True).alias("valid"))
    bad = flag_trips(spark.read.parquet(f"{folder}/quarantine"))
    return typed.unionByName(bad.select("id", F.col("startDate_typed").alias("startDate"),
                                        F.col("endDate_typed").alias("endDate"), "valid"))


# ---------------------------------------------------------------- lasting history

HISTORY_SCHEMA = f"{TYPED_TRIP_SCHEMA}, start_day date"


def trip_history_job(export: DataFrame, history: str) -> int:
    """Add one raw trip export to the trip history at ``history``, each trip once, and
    return the history's new version. Exports may overlap or come again."""
    use_utc(export.sparkSession)
    typed = type_trips(export.select(*TRIP_COLUMNS))
    return load_history(typed.withColumn("start_day", F.to_date("startDate")), history, merge=False)


def read_trip_history(spark: SparkSession, history: str) -> DataFrame:
    """All typed trips of the history at ``history``."""
    use_utc(spark)
    return read_history(spark, history, HISTORY_SCHEMA)


TRIP_DEMAND_REPORT_SQL = f"""WITH {ENRICHED_TRIPS_CTE}
SELECT startTerminal, endTerminal, count(*) AS count FROM enriched
WHERE CAST(startDate AS DATE) = DATE '2014-08-31'
  AND start_landmark = 'San Francisco' AND end_landmark = 'San Francisco'
GROUP BY 1, 2 ORDER BY count DESC, startTerminal, endTerminal LIMIT 10"""

ENRICHED_TRIPS_TABLE_SQL = f"""WITH {ENRICHED_TRIPS_CTE}
SELECT * FROM enriched"""

TRIP_DISTANCE_EXPORT_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT * FROM typed_trips"""

TRIP_INGEST_QUARANTINE_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT id, startDate, endDate,
       (startDate IS NOT NULL AND endDate IS NOT NULL
        AND startTerminal IS NOT NULL AND endTerminal IS NOT NULL) AS valid
FROM typed_trips"""

TRIP_JSON_READBACK_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT bikeNum::BIGINT AS bikeNum, duration::BIGINT AS duration,
       strftime(endDate, '%Y-%m-%dT%H:%M:%S.000Z') AS endDate, endStation,
       endTerminal::BIGINT AS endTerminal, id,
       strftime(startDate, '%Y-%m-%dT%H:%M:%S.000Z') AS startDate, startStation,
       startTerminal::BIGINT AS startTerminal, subscriberType, zipcode
FROM typed_trips"""
