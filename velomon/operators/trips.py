"""Bike-share trips and stations: typing, cleaning rules, enrichment, distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomon.functions.expressions import haversine_m, parse_us_date, parse_us_minute
from velomon.operators.joins import DEFAULT_BROADCAST_ROWS, sized_broadcast
from velomon.schemas import STATION_COLUMNS

# Trips whose end date is more than this many calendar days after the start
# date are treated as unreturned bikes and left out of the demand analyses.
MAX_SPAN_DAYS = 2


def type_stations(raw: DataFrame) -> DataFrame:
    """Parse ``installation`` (``M/d/yyyy`` text) into a date; nothing else changes."""
    return raw.withColumn("installation", parse_us_date("installation"))


def type_trips(raw: DataFrame) -> DataFrame:
    """Parse ``startDate`` and ``endDate`` (``M/d/yyyy H:mm`` text) to timestamps."""
    return raw.withColumns({
        "startDate": parse_us_minute("startDate"),
        "endDate": parse_us_minute("endDate"),
    })


def span_filter(trips: DataFrame, max_days: int = MAX_SPAN_DAYS) -> DataFrame:
    """Keep trips ending at most ``max_days`` calendar days after their start day.

    Negative spans are kept; a trip with a missing date is dropped.
    """
    return trips.filter(F.datediff(F.to_date("endDate"), F.to_date("startDate")) <= max_days)


def kept_trips(raw_trips: DataFrame, max_days: int = MAX_SPAN_DAYS) -> DataFrame:
    """Typed trips that pass the span rule: the input of the demand analyses."""
    return span_filter(type_trips(raw_trips), max_days)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``prefix + name`` in one projection."""
    return df.select(*[F.col(f"`{c}`").alias(prefix + c) for c in df.columns])


ROLE_KEYS = {"start": "startTerminal", "end": "endTerminal"}


def enrich_trips(trips: DataFrame, stations: DataFrame, roles=("start", "end"),
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach station fields to trips, once per role, as ``start_*`` / ``end_*``.

    Left outer equi-joins on ``startTerminal = start_id`` and
    ``endTerminal = end_id``: a trip whose terminal has no station keeps its
    row with null station fields. Station ids are unique, so each trip row
    gives exactly one output row. The station list is small and does not grow
    with trip volume; it is broadcast after its size is checked, so the trip
    table is never shuffled for the join and a hot terminal causes no skew.
    """
    station_cols = [c for c in STATION_COLUMNS if c in stations.columns]
    stations = stations.select(*station_cols)
    n = stations.count()
    out = trips
    for role in roles:
        side = sized_broadcast(prefix_columns(stations, f"{role}_"), broadcast_rows, rows=n)
        out = out.join(side, out[ROLE_KEYS[role]] == side[f"{role}_id"], "left")
    return out


def trip_distance_column(joined: DataFrame) -> DataFrame:
    """Add ``dist``, metres between the start and end station of each trip."""
    return joined.withColumn(
        "dist", haversine_m("start_lat", "start_lon", "end_lat", "end_lon"))


def enriched_trips(raw_trips: DataFrame, raw_stations: DataFrame, roles=("start", "end"),
                   max_days: int = MAX_SPAN_DAYS) -> DataFrame:
    """Typed, span-filtered trips with typed station fields for each role."""
    return enrich_trips(kept_trips(raw_trips, max_days), type_stations(raw_stations), roles)


def on_day(ts_col: str, day: str):
    """Predicate: ``ts_col`` falls on UTC calendar day ``day`` (``yyyy-MM-dd``).

    Written as a half-open range on the timestamp so it can be pushed to a
    scan of typed data.
    """
    start = F.to_timestamp(F.lit(day))
    return (F.col(ts_col) >= start) & (F.col(ts_col) < start + F.expr("INTERVAL 1 DAY"))


def raw_day_prefilter(text_col: str, day: str):
    """Predicate on raw ``M/d/yyyy H:mm`` text that keeps every row whose
    parsed time can fall on ``day``: the text starts with the day's date in any
    allowed padding. ``startsWith`` pushes down to parquet, where row-group
    statistics skip data of other days; the exact typed test still follows.
    """
    y, m, d = (int(x) for x in day.split("-"))
    months = {str(m), f"{m:02d}"}
    days = {str(d), f"{d:02d}"}
    cond = None
    for mm in sorted(months):
        for dd in sorted(days):
            c = F.col(text_col).startswith(f"{mm}/{dd}/{y:04d} ")
            cond = c if cond is None else cond | c
    return cond


def same_endpoints(start_col: str, end_col: str, value: str):
    """Predicate: both endpoints equal ``value`` exactly (case and spaces count)."""
    return (F.col(start_col) == F.lit(value)) & (F.col(end_col) == F.lit(value))

