"""Analyses of the station list. The list is small (thousands of rows) and
does not grow with trip volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.functions.expressions import parse_us_date
from velomon.operators.quarantine import write_split
from velomon.operators.trips import type_stations
from velomon.plans._sql import TYPED_STATIONS_CTE
from velomon.schemas import RAW_STATION, STATION_COLUMNS
from velomon.session import use_utc
from velomon.sources.files import read_csv
from velomon.session import run_dir
from velomon.sources.tables import conform, read_table


def _stations(spark: SparkSession, table_dir: str) -> DataFrame:
    use_utc(spark)
    return conform(read_table(spark, table_dir, "bike_stations"), RAW_STATION, by="name")


def landmark_report(stations: DataFrame) -> DataFrame:
    """Total docks and mean coordinates per landmark, as spelled."""
    return type_stations(stations).groupBy("landmark").agg(
        F.sum("dockcount").cast("bigint").alias("sum_dockcount"),
        F.avg("lat").alias("avg_lat"), F.avg("lon").alias("avg_lon"))


def landmark_report_job(spark: SparkSession, stations_csv: str, out_path: str) -> None:
    """Read a headered station CSV with the fixed seven-column schema (bound by
    position), type the installation date and write the landmark report."""
    use_utc(spark)
    landmark_report(read_csv(spark, stations_csv, RAW_STATION, header=True)) \
        .write.mode("errorifexists").parquet(out_path)


def station_landmark_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total docks and mean latitude and longitude per landmark."""
    return landmark_report(_stations(spark, table_dir))


STATION_LANDMARK_REPORT_SQL = """SELECT landmark, CAST(sum(dockcount) AS BIGINT) AS sum_dockcount,
       avg(lat) AS avg_lat, avg(lon) AS avg_lon
FROM bike_stations GROUP BY landmark"""


def distinct_station_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct station name once (exact text; null is one value)."""
    return _stations(spark, table_dir).select("name").distinct()


DISTINCT_STATION_NAMES_SQL = "SELECT DISTINCT name FROM bike_stations"


def distinct_landmark_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of distinct landmark values, null counted as one value."""
    return _stations(spark, table_dir).select("landmark").distinct().agg(
        F.count(F.lit(1)).alias("n"))


DISTINCT_LANDMARK_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT landmark FROM bike_stations)"


def stations_by_name_length(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stations by descending name length (characters), ties by id."""
    return (_stations(spark, table_dir).select("id", "name", F.length("name").alias("le"))
            .orderBy(F.col("le").desc_nulls_last(), F.col("id").asc()))


STATIONS_BY_NAME_LENGTH_SQL = """SELECT id, name, CAST(length(name) AS INTEGER) AS le FROM bike_stations
ORDER BY le DESC NULLS LAST, id ASC"""


def stations_sorted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The station list by landmark (nulls first), then id."""
    return _stations(spark, table_dir).orderBy(F.col("landmark").asc_nulls_first(), F.col("id").asc())


STATIONS_SORTED_SQL = "SELECT * FROM bike_stations ORDER BY landmark ASC NULLS FIRST, id ASC"


def station_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """The id, name, landmark and dockcount columns."""
    return _stations(spark, table_dir).select("id", "name", "landmark", "dockcount")


STATION_COLUMNS_SQL = "SELECT id, name, landmark, dockcount FROM bike_stations"


def station_literal_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stations with a constant label and an ``id + 1`` expression column."""
    return _stations(spark, table_dir).select(
        "id", "name", F.lit("STATION").alias("label"), F.expr("id + 1").alias("id_plus_one"))


STATION_LITERAL_COLUMNS_SQL = """SELECT id, name, 'STATION' AS label, id + 1 AS id_plus_one
FROM bike_stations"""


# Replacement names for specific station ids.
NAME_OVERRIDES = {2: "new name if id is 2", 3: "new name if id is 3"}


def station_name_override(spark: SparkSession, table_dir: str,
                          overrides: dict[int, str] | None = None) -> DataFrame:
    """Override the name of listed station ids; other names stay as given."""
    overrides = NAME_OVERRIDES if overrides is None else overrides
    name = F.col("name")
    expr = None
    for sid, text in overrides.items():
        cond = F.col("id") == F.lit(sid)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    stations = _stations(spark, table_dir)
    if expr is None:
        return stations
    return stations.withColumn("name", expr.otherwise(name)).select(*STATION_COLUMNS)


STATION_NAME_OVERRIDE_SQL = """SELECT id,
       CASE WHEN id = 2 THEN 'new name if id is 2' WHEN id = 3 THEN 'new name if id is 3'
            ELSE name END AS name,
       lat, lon, dockcount, landmark, installation
FROM bike_stations"""


def station_id_tags(spark: SparkSession, table_dir: str, suffix: str = "test") -> DataFrame:
    """Each station id as text followed by ``suffix``."""
    return _stations(spark, table_dir).select(
        "id", F.concat(F.col("id").cast("string"), F.lit(suffix)).alias("tag"))


STATION_ID_TAGS_SQL = "SELECT id, CAST(id AS VARCHAR) || 'test' AS tag FROM bike_stations"


def station_installation_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stations installed and docks added per installation month."""
    typed = type_stations(_stations(spark, table_dir))
    return typed.groupBy(F.trunc("installation", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stations"), F.sum("dockcount").cast("bigint").alias("docks"))


STATION_INSTALLATION_MONTHLY_SQL = f"""WITH {TYPED_STATIONS_CTE}
SELECT CAST(date_trunc('month', installation) AS DATE) AS month, count(*) AS stations,
       CAST(sum(dockcount) AS BIGINT) AS docks
FROM typed_stations GROUP BY 1"""


def flag_stations(stations: DataFrame) -> DataFrame:
    """Stations with typed installation and ``valid``: a date, both
    coordinates present and not both zero, and a landmark."""
    lat, lon = F.col("lat"), F.col("lon")
    return stations.withColumn("installation_typed", parse_us_date("installation")).withColumn(
        "valid", F.col("installation_typed").isNotNull() & lat.isNotNull() & lon.isNotNull()
        & ~((lat == 0) & (lon == 0)) & F.col("landmark").isNotNull())


def station_ingest_job(stations: DataFrame, typed_path: str, quarantine_path: str,
                       strict: bool = False) -> None:
    """Write valid typed stations and quarantine invalid ones with raw text."""
    flagged = flag_stations(stations)
    typed_cols = [F.col("installation_typed").alias(c) if c == "installation" else F.col(c)
                  for c in STATION_COLUMNS]
    write_split(flagged, typed_cols, STATION_COLUMNS, typed_path, quarantine_path, strict=strict)


def station_ingest_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the typed and the quarantine table, and flag each station with its installation date."""
    folder = run_dir(spark, "station-ingest")
    station_ingest_job(_stations(spark, table_dir), f"{folder}/typed", f"{folder}/quarantine")
    typed = spark.read.parquet(f"{folder}/typed").select("id", "installation", F.lit(True).alias("valid"))
    bad = flag_stations(spark.read.parquet(f"{folder}/quarantine"))
    return typed.unionByName(bad.select("id", F.col("installation_typed").alias("installation"), "valid"))


STATION_INGEST_VALIDATION_SQL = f"""WITH {TYPED_STATIONS_CTE}
SELECT id, installation,
       (installation IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
        AND NOT (lat = 0 AND lon = 0) AND landmark IS NOT NULL) AS valid
FROM typed_stations"""
