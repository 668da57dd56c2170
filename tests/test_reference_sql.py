"""Each analysis with a reference SQL statement returns what that SQL returns,
on realistic tables and on tables full of nulls, repeats and odd text."""

import pytest

from tests.helpers import assert_same, duck
from velomon.plans import actions, fleet, people, profile, sensors, stations, tokens, trip_jobs, trips
from velomon.streaming import actions as action_streams
from velomon.streaming import console, doors, sensors as sensor_streams

CASES = {
    "trips_per_start_time": (trips.trips_per_start_time, trips.TRIPS_PER_START_TIME_SQL),
    "span_filtered_trip_count": (trips.span_filtered_trip_count, trips.SPAN_FILTERED_TRIP_COUNT_SQL),
    "describe_start_time_counts": (trips.describe_start_time_counts, trips.DESCRIBE_START_TIME_COUNTS_SQL),
    "busy_slot_stats": (trips.busy_slot_stats, trips.BUSY_SLOT_STATS_SQL),
    "hourly_trip_counts": (trips.hourly_trip_counts, trips.HOURLY_TRIP_COUNTS_SQL),
    "station_hour_counts": (trips.station_hour_counts, trips.STATION_HOUR_COUNTS_SQL),
    "subscriber_hourly_mix": (trips.subscriber_hourly_mix, trips.SUBSCRIBER_HOURLY_MIX_SQL),
    "bike_usage_summary": (trips.bike_usage_summary, trips.BIKE_USAGE_SUMMARY_SQL),
    "station_daily_flow": (trips.station_daily_flow, trips.STATION_DAILY_FLOW_SQL),
    "intercity_trip_counts": (trips.intercity_trip_counts, trips.INTERCITY_TRIP_COUNTS_SQL),
    "landmark_distance_summary": (trips.landmark_distance_summary, trips.LANDMARK_DISTANCE_SUMMARY_SQL),
    "trip_distance": (trips.trip_distance, trips.TRIP_DISTANCE_SQL),
    "unmatched_terminal_report": (trips.unmatched_terminal_report, trips.UNMATCHED_TERMINAL_REPORT_SQL),
    "trip_start_hour": (trips.trip_start_hour, trips.TRIP_START_HOUR_SQL),
    "customer_trips": (trips.customer_trips, trips.CUSTOMER_TRIPS_SQL),
    "long_trips": (trips.long_trips, trips.LONG_TRIPS_SQL),
    "trips_by_duration_desc": (trips.trips_by_duration_desc, trips.TRIPS_BY_DURATION_DESC_SQL),
    "join_by_station_name": (trip_jobs.join_by_station_name, trip_jobs.JOIN_BY_STATION_NAME_SQL),
    "join_chained_views": (trip_jobs.join_chained_views, trip_jobs.JOIN_CHAINED_VIEWS_SQL),
    "registered_square_function": (trip_jobs.registered_square_function,
                                   trip_jobs.REGISTERED_SQUARE_FUNCTION_SQL),
    "station_landmark_report": (stations.station_landmark_report, stations.STATION_LANDMARK_REPORT_SQL),
    "distinct_station_names": (stations.distinct_station_names, stations.DISTINCT_STATION_NAMES_SQL),
    "distinct_landmark_count": (stations.distinct_landmark_count, stations.DISTINCT_LANDMARK_COUNT_SQL),
    "stations_by_name_length": (stations.stations_by_name_length, stations.STATIONS_BY_NAME_LENGTH_SQL),
    "stations_sorted": (stations.stations_sorted, stations.STATIONS_SORTED_SQL),
    "station_columns": (stations.station_columns, stations.STATION_COLUMNS_SQL),
    "station_literal_columns": (stations.station_literal_columns, stations.STATION_LITERAL_COLUMNS_SQL),
    "station_name_override": (stations.station_name_override, stations.STATION_NAME_OVERRIDE_SQL),
    "station_id_tags": (stations.station_id_tags, stations.STATION_ID_TAGS_SQL),
    "station_installation_monthly": (stations.station_installation_monthly,
                                     stations.STATION_INSTALLATION_MONTHLY_SQL),
    "station_ingest_validation": (stations.station_ingest_validation,
                                  stations.STATION_INGEST_VALIDATION_SQL),
    "na_drop_any": (people.na_drop_any, people.NA_DROP_ANY_SQL),
    "na_drop_all": (people.na_drop_all, people.NA_DROP_ALL_SQL),
    "na_drop_subset_any": (people.na_drop_subset_any, people.NA_DROP_SUBSET_ANY_SQL),
    "na_drop_subset_all": (people.na_drop_subset_all, people.NA_DROP_SUBSET_ALL_SQL),
    "na_fill_numeric": (people.na_fill_numeric, people.NA_FILL_NUMERIC_SQL),
    "na_fill_map": (people.na_fill_map, people.NA_FILL_MAP_SQL),
    "people_gap_cleaning": (people.people_gap_cleaning, people.PEOPLE_GAP_CLEANING_SQL),
    "classify_row_shape": (people.classify_row_shape, people.CLASSIFY_ROW_SHAPE_SQL),
    "people_from_collection": (people.people_from_collection, people.PEOPLE_FROM_COLLECTION_SQL),
    "people_csv_roundtrip": (people.people_csv_roundtrip, people.PEOPLE_CSV_ROUNDTRIP_SQL),
    "product_score_totals": (tokens.product_score_totals, tokens.PRODUCT_SCORE_TOTALS_SQL),
    "table_from_rows": (tokens.table_from_rows, tokens.TABLE_FROM_ROWS_SQL),
    "tag_value_type": (sensors.tag_value_type, sensors.TAG_VALUE_TYPE_SQL),
    "action_window_report": (action_streams.action_window_report,
                             action_streams.ACTION_WINDOW_REPORT_SQL),
    "close_action_window_counts": (action_streams.close_action_window_counts,
                                   action_streams.CLOSE_ACTION_WINDOW_COUNTS_SQL),
    "open_close_fan_out": (action_streams.open_close_fan_out, action_streams.OPEN_CLOSE_FAN_OUT_SQL),
    "stream_running_action_count": (action_streams.stream_running_action_count,
                                    action_streams.STREAM_RUNNING_ACTION_COUNT_SQL),
    "stream_counts_memory_table": (action_streams.stream_counts_memory_table,
                                   action_streams.STREAM_COUNTS_MEMORY_TABLE_SQL),
    "action_count_by_parameter": (actions.action_count_by_parameter,
                                  actions.ACTION_COUNT_BY_PARAMETER_SQL),
    "sensor_state_nodes": (sensors.sensor_state_nodes, sensors.SENSOR_STATE_NODES_SQL),
    "sensor_melting_minutes": (sensors.sensor_melting_minutes, sensors.SENSOR_MELTING_MINUTES_SQL),
    "sensor_latest_state": (sensors.sensor_latest_state, sensors.SENSOR_LATEST_STATE_SQL),
    "reading_ingest_quarantine": (sensors.reading_ingest_quarantine,
                                  sensors.READING_INGEST_QUARANTINE_SQL),
    "sensor_feed_publish": (sensors.sensor_feed_publish, sensors.SENSOR_FEED_PUBLISH_SQL),
    "sensor_state_window_report": (sensor_streams.sensor_state_window_report,
                                   sensor_streams.SENSOR_STATE_WINDOW_REPORT_SQL),
    "door_state_counts": (sensor_streams.door_state_counts, sensor_streams.DOOR_STATE_COUNTS_SQL),
    "stream_state_feed": (sensor_streams.stream_state_feed, sensor_streams.STREAM_STATE_FEED_SQL),
    "trip_demand_report": (trip_jobs.trip_demand_report, trip_jobs.TRIP_DEMAND_REPORT_SQL),
    "enriched_trips_table": (trip_jobs.enriched_trips_table, trip_jobs.ENRICHED_TRIPS_TABLE_SQL),
    "trip_distance_export": (trip_jobs.trip_distance_export, trip_jobs.TRIP_DISTANCE_EXPORT_SQL),
    "trip_ingest_quarantine": (trip_jobs.trip_ingest_quarantine, trip_jobs.TRIP_INGEST_QUARANTINE_SQL),
    "trip_json_readback": (trip_jobs.trip_json_readback, trip_jobs.TRIP_JSON_READBACK_SQL),
    "station_round_trip_share": (trips.station_round_trip_share, trips.STATION_ROUND_TRIP_SHARE_SQL),
    "sensor_state_changes": (sensors.sensor_state_changes, sensors.SENSOR_STATE_CHANGES_SQL),
    "sensor_door_open_durations": (sensors.sensor_door_open_durations,
                                   sensors.SENSOR_DOOR_OPEN_DURATIONS_SQL),
    "station_hourly_net_flow": (trips.station_hourly_net_flow, trips.STATION_HOURLY_NET_FLOW_SQL),
    "landmark_daily_utilisation": (trips.landmark_daily_utilisation,
                                   trips.LANDMARK_DAILY_UTILISATION_SQL),
    "station_dock_pressure": (trips.station_dock_pressure, trips.STATION_DOCK_PRESSURE_SQL),
    "bike_rebalancing_moves": (trips.bike_rebalancing_moves, trips.BIKE_REBALANCING_MOVES_SQL),
    "action_console_reports": (console.action_console_reports, console.ACTION_CONSOLE_REPORTS_SQL),
    "trip_demand_subtotals": (trips.trip_demand_subtotals, trips.TRIP_DEMAND_SUBTOTALS_SQL),
    "sensor_reading_history": (sensor_streams.sensor_reading_history, sensor_streams.SENSOR_READING_HISTORY_SQL),
    "trip_export_profile": (profile.trip_export_profile, profile.TRIP_EXPORT_PROFILE_SQL),
    "door_open_alerts": (doors.door_open_alerts, doors.DOOR_OPEN_ALERTS_SQL),
    "melting_incidents": (sensors.melting_incidents, sensors.MELTING_INCIDENTS_SQL),
    "fleet_peak_use": (fleet.fleet_peak_use, fleet.FLEET_PEAK_USE_SQL),
    "sensor_gap_report": (sensors.sensor_gap_report, sensors.SENSOR_GAP_REPORT_SQL),
}

ORDERED = {"station_hour_counts", "trips_by_duration_desc", "stations_by_name_length",
           "stations_sorted", "action_window_report", "trip_demand_report"}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, table_set):
    from tests.conftest import data_root

    table_dir = str(data_root() / table_set)
    fn, sql = CASES[name]
    df = fn(spark, table_dir)
    cols, expected = duck(table_dir, sql)
    assert df.columns == cols
    assert_same(df.collect(), expected, ordered=name in ORDERED)
