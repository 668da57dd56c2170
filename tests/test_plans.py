"""Physical plan shapes: work stays in the JVM, joins are equi-joins against a
broadcast side, filters and column pruning reach the parquet scan, and
per-key results aggregate partially before the shuffle."""

import pytest

from velomon.plans import actions, sensors, stations, trip_jobs, trips
from velomon.operators.trips import enrich_trips, kept_trips, type_stations
from velomon.sources.tables import read_table


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters, read schema) without truncation."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = [
    trips.trips_per_start_time, trips.hourly_trip_counts, trips.station_daily_flow,
    trips.trip_distance, trips.landmark_distance_summary, trips.trip_start_hour,
    trip_jobs.trip_ingest_quarantine, trip_jobs.registered_square_function,
    stations.station_ingest_validation, stations.station_landmark_report,
    sensors.sensor_state_nodes, sensors.reading_ingest_quarantine, sensors.tag_value_type,
    sensors.stamp_processing_time, sensors.sensor_latest_state, sensors.sensor_state_changes,
]


@pytest.mark.parametrize("fn", NO_PYTHON, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("fn", [trip_jobs.join_by_station_name, trip_jobs.join_chained_views,
                                trips.trip_distance, trips.hourly_trip_counts])
def test_joins_are_broadcast_equi_joins(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_routes_is_a_top_k(spark, sf001):
    joined = enrich_trips(kept_trips(read_table(spark, sf001, "bike_trips")),
                          type_stations(read_table(spark, sf001, "bike_stations")))
    plan = plan_of(trip_jobs.top_routes(joined))
    assert "TakeOrderedAndProject" in plan


def test_day_and_city_filters_reach_the_scans(spark, sf001):
    plan = plan_of(trips.hourly_trip_counts(spark, sf001))
    assert "StringStartsWith(startDate,8/31/2014 )" in plan
    assert "EqualTo(landmark,San Francisco)" in plan


def test_bound_parameters_are_pushed_down(spark, sf001):
    plan = plan_of(actions.action_count_by_parameter(spark, sf001))
    assert "EqualTo(action,close)" in plan
    assert "GreaterThanOrEqual(time," in plan and "LessThan(time," in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(trips.trips_per_start_time(spark, sf001))
    assert "ReadSchema: struct<startDate:string,endDate:string>" in plan
    plan = plan_of(sensors.sensor_latest_state(spark, sf001))
    assert "evValueType" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("fn", [trips.station_daily_flow, trips.bike_usage_summary,
                                trips.approx_duration_quantiles_by_landmark,
                                sensors.sensor_latest_state, trips.unmatched_terminal_report])
def test_per_key_results_aggregate_before_the_shuffle(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "partial_" in plan


@pytest.fixture
def no_coalescing(spark):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_copy_groups_are_split_across_tasks(spark, scratch, no_coalescing):
    import os

    from pyspark.sql import functions as F

    from velomon.schemas import RAW_READING, RAW_TRIP
    from velomon.sources.files import write_csv_per_key

    # Made-up trips: one trip repeated 3000 times next to 1000 distinct trips.
    copy = (7, 600, "8/31/2014 8:00", "A", 1, "8/31/2014 8:10", "B", 2, 5, "Customer", "94107")
    rows = [copy] * 3000 + [(100 + i, i, "8/31/2014 9:00", "A", 1, "8/31/2014 9:30", "B", 2, 5,
                             "Subscriber", "94107") for i in range(1000)]
    spark.createDataFrame(rows, RAW_TRIP).repartition(4).write.parquet(str(scratch / "bike_trips.parquet"))
    ordered = trips.trips_by_duration_desc(spark, str(scratch))
    sizes = [r["count"] for r in ordered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 0.6 * 4000
    got = ordered.collect()
    assert [r.duration for r in got] == sorted((r.duration for r in got), reverse=True)

    # Made-up readings: one sensor's single reading repeated 3000 times.
    reading = (1, 7001, "door", "1476000000123456", "String", "open")
    others = [(10 + i, 8000 + i % 50, "temp", "1476000000123456", "Double", "1") for i in range(1000)]
    readings = spark.createDataFrame([reading] * 3000 + others, RAW_READING).repartition(4)
    out = scratch / "feed"
    write_csv_per_key(readings, "sensor", str(out), dir_column="dir_sensor", partitions=8)
    hot = [f for f in os.listdir(out / "dir_sensor=7001") if f.endswith(".csv")]
    assert len(hot) > 1


def test_neighbour_windows_partition_by_key_and_bucket(spark, sf001):
    import re
    plan = plan_of(sensors.sensor_state_changes(spark, sf001))
    window_exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # Readings are shuffled on (sensor, bucket) for ordering, or on the full
    # row (with id) to collapse copies; only the small per-bucket summary is
    # shuffled on sensor alone.
    assert any("_bucket" in e and "sensor" in e for e in window_exchanges)
    sensor_only = [e for e in window_exchanges if re.fullmatch(r"sensor#\d+, \d+", e)]
    assert len(sensor_only) <= 1
    plan = plan_of(trips.bike_rebalancing_moves(spark, sf001))
    assert any("_bucket" in e and "bikeNum" in e
               for e in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan))


def test_queries_leave_the_callers_views_alone(spark, sf001):
    from velomon.plans import actions, trip_jobs

    before = {t.name for t in spark.catalog.listTables()}
    for query in (trip_jobs.join_by_station_name, trip_jobs.join_chained_views,
                  trip_jobs.square_by_sql, trip_jobs.trip_distance_export, actions.action_count_by_parameter):
        assert query(spark, sf001).count() > 0
    assert {t.name for t in spark.catalog.listTables()} == before
