"""SQL fragments shared by the statements that state each analysis's result
(DuckDB dialect); the tests run them beside the Spark jobs."""

# Trips with typed dates: M/d/yyyy H:mm text, else null.
TYPED_TRIPS_CTE = """typed_trips AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(startDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(startDate, '%m/%d/%Y %H:%M') END AS startDate,
    CASE WHEN regexp_full_match(endDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(endDate, '%m/%d/%Y %H:%M') END AS endDate)
  FROM bike_trips)"""

# Typed trips ending at most 2 calendar days after the start day.
KEPT_TRIPS_CTE = TYPED_TRIPS_CTE + """,
kept_trips AS (
  SELECT * FROM typed_trips
  WHERE date_diff('day', CAST(startDate AS DATE), CAST(endDate AS DATE)) <= 2)"""

# Stations with installation typed as a date.
TYPED_STATIONS_CTE = """typed_stations AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(installation, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(installation, '%m/%d/%Y') AS DATE) END AS installation)
  FROM bike_stations)"""

# Kept trips with start_* and end_* station fields (left outer joins).
ENRICHED_TRIPS_CTE = KEPT_TRIPS_CTE + ",\n" + TYPED_STATIONS_CTE + """,
enriched AS (
  SELECT t.*,
         s.id AS start_id, s.name AS start_name, s.lat AS start_lat, s.lon AS start_lon,
         s.dockcount AS start_dockcount, s.landmark AS start_landmark,
         s.installation AS start_installation,
         e.id AS end_id, e.name AS end_name, e.lat AS end_lat, e.lon AS end_lon,
         e.dockcount AS end_dockcount, e.landmark AS end_landmark,
         e.installation AS end_installation
  FROM kept_trips t
  LEFT JOIN typed_stations s ON t.startTerminal = s.id
  LEFT JOIN typed_stations e ON t.endTerminal = e.id)"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in metres, a clamped to [0, 1]."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
         f"cos(radians({lat1})) * cos(radians({lat2})) * "
         f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    a = f"(CASE WHEN {a} < 0 THEN 0.0 WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371000.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


# Start of the 3-minute window that an action's time lies in.
ACTION_WINDOW = "time_bucket(INTERVAL 3 MINUTE, (time AT TIME ZONE 'UTC'), TIMESTAMP '1970-01-01')"

# Readings with their time (epoch-microsecond text cut to milliseconds toward
# zero), state name and state value by the sensor-type rules.
READING_STATES_CTE = r"""parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(evTs, '[+-]?[0-9]+') THEN TRY_CAST(evTs AS BIGINT) END AS micros,
    CASE WHEN regexp_full_match(regexp_replace(evValue, '^\s+|\s+$', '', 'g'),
              '(?i)[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)')
         THEN TRY_CAST(regexp_replace(evValue, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num
  FROM sensor_readings),
states AS (
  SELECT *,
    make_timestamp(micros - micros % 1000) AS sTimestamp,
    sType AS sName,
    CASE WHEN sType = 'temp' THEN (CASE WHEN num = 100 THEN 'melting' WHEN num IS NOT NULL THEN 'ok' END)
         WHEN sType = 'door' THEN evValue END AS sValue
  FROM parsed)"""
