"""Loads into a lasting history: repeated, reordered, overlapping and failing ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velomon.plans.trip_jobs import read_trip_history, trip_history_job
from velomon.schemas import RAW_TRIP
from velomon.sources.history import latest_version, load_history, read_history
from velomon.sources.tables import read_table

SCHEMA = "id bigint, note string, start_day date"
DAY = dt.date(2020, 1, 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def day_rows(*ids):
    """Made-up rows; every seventh has no day, and three share each other day."""
    return [(k, None if k % 5 == 0 else f" note {k}", None if k % 7 == 0 else DAY + dt.timedelta(k // 3)) for k in ids]


@pytest.mark.parametrize("loads", [
    [range(30)], [range(20), range(10, 30)], [range(10, 30), range(20), range(10, 30)], [[], range(30), []],
    [[k, k, k - 1 if k else k] for k in range(0, 30, 2)] + [range(1, 30, 2)],
])
@pytest.mark.parametrize("merge", [True, False])
def test_any_loads_give_one_history(spark, scratch, loads, merge):
    path = str(scratch / "history")
    assert read_history(spark, path, SCHEMA).count() == 0
    for ids in loads:
        load_history(spark.createDataFrame(day_rows(*ids), SCHEMA), path, merge=merge)
    if not merge:
        assert load_history(spark.createDataFrame(day_rows(3, 4), SCHEMA), path, merge=False) == latest_version(spark, path)
    assert rows_of(read_history(spark, path, SCHEMA)) == sorted(day_rows(*range(30)), key=str)


def test_failed_load_leaves_the_earlier_history(spark, scratch):
    path = str(scratch / "history")
    load_history(spark.createDataFrame(day_rows(*range(9)), SCHEMA), path)
    before = rows_of(read_history(spark, path, SCHEMA))
    more = spark.createDataFrame(day_rows(*range(5, 15)), SCHEMA)
    broken = more.withColumn("note", F.when(F.col("id") == 12, F.raise_error(F.lit("made up"))).otherwise(F.col("note")))
    with pytest.raises(Exception, match="made up"):
        load_history(broken, path)
    assert rows_of(read_history(spark, path, SCHEMA)) == before and latest_version(spark, path) == 1
    assert load_history(more, path) == 2
    assert rows_of(read_history(spark, path, SCHEMA)) == sorted(day_rows(*range(15)), key=str)
    assert rows_of(read_history(spark, path, SCHEMA, version=1)) == before


def test_load_rewrites_only_the_days_it_touches(spark, scratch):
    path = str(scratch / "history")
    load_history(spark.createDataFrame(day_rows(*range(1, 7)), SCHEMA), path)
    load_history(spark.createDataFrame(day_rows(5, 8), SCHEMA), path)
    folders = sorted(p.name for p in sorted((scratch / "history/rows").iterdir())[1].glob("start_day=*"))
    assert folders == ["start_day=2020-01-02", "start_day=2020-01-03"]


def test_load_fails_when_another_was_published_meanwhile(spark, scratch):
    path = str(scratch / "history")
    rows = spark.createDataFrame(day_rows(1, 2), SCHEMA)
    load_history(rows, path)
    (scratch / "history/versions/version=2").mkdir()
    with pytest.raises(Exception, match="(?i)already exists"):
        load_history(rows, path)


def test_trip_exports_in_any_order(spark, odd_dir, scratch):
    trips = read_table(spark, odd_dir, "bike_trips")
    halves = [trips.where("id % 2 = 0"), trips.where("id % 2 = 1"), trips.where("id % 3 = 0")]
    found = []
    for name, order in (("a", halves), ("b", [halves[2], *halves[::-1], halves[0]])):
        for export in order:
            trip_history_job(export, str(scratch / name))
        found.append(rows_of(read_trip_history(spark, str(scratch / name))))
    assert found[0] == found[1]
    assert len(found[0]) == trips.select("id").distinct().count() == len({r[0] for r in found[0]})


def test_load_sends_no_keys_to_the_driver(spark, scratch):
    path = str(scratch / "history")
    rows = spark.createDataFrame(day_rows(*range(9)), SCHEMA)
    load_history(rows, path, merge=False)
    # A broadcast gathers its rows on the driver first; none is possible here.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        load_history(spark.createDataFrame(day_rows(*range(5, 15)), SCHEMA), path, merge=False)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert rows_of(read_history(spark, path, SCHEMA)) == sorted(day_rows(*range(15)), key=str)


def test_overlapping_trip_export_writes_only_new_trips(spark, scratch):
    # Made-up trips; the second export repeats the first one and has two copies of trip 8.
    trip = lambda k: (k, 60, "8/31/2014 22:31" if k % 4 else "unknown", "A", 1, "8/31/2014 22:40", "B", 2, 7, "Customer", None)
    for ids in (range(6), [*range(9), 8]):
        trip_history_job(spark.createDataFrame([trip(k) for k in ids], RAW_TRIP), str(scratch / "history"))
    second = sorted((scratch / "history/rows").iterdir())[1]
    assert sorted(r.id for r in spark.read.parquet(str(second)).collect()) == [6, 7, 8]
    assert sorted(r.id for r in read_trip_history(spark, str(scratch / "history")).collect()) == list(range(9))
