"""File outputs are checked by reading them back."""

import datetime as dt
import os

import pytest

from velomon.plans.people import csv_roundtrip_job
from velomon.plans.sensors import publish_job, reading_ingest_job
from velomon.plans.stations import landmark_report_job, station_ingest_job
from velomon.plans.trip_jobs import TYPED_TRIP_SCHEMA, distance_export_job, trip_ingest_job
from velomon.schemas import PERSON, RAW_READING, RAW_STATION, RAW_TRIP
from velomon.sources import files
from velomon.sources.files import read_csv_exact, read_json, write_csv_new

# Made-up names that stress CSV quoting: commas, quotes, outer spaces,
# backslashes, non-ASCII letters in composed and decomposed form, empty text.
ODD_PEOPLE = [
    (1, "", 30, float("nan")), (2, None, None, None), (3, ' a,"b" ', 3, 1.5),
    (4, 'Zoë\\"x', 4, 2.0), (5, "Zoë", 5, -0.0), (6, "  ", None, 170.25),
    (7, "O'Brien, \"Jr\"", 41, 180.0), (8, "\\", 8, 1e300),
    (9, "two\nlines", 9, 9.0), (10, 'q"\n"', None, None),
]


def _files(path):
    return [f for f in os.listdir(path) if not f.startswith((".", "_"))]


def test_people_csv_roundtrip_is_exact_and_refuses_existing_target(spark, scratch):
    people = spark.createDataFrame(ODD_PEOPLE, PERSON)
    path = str(scratch / "people")
    back = csv_roundtrip_job(spark, people, path)
    got = {r.id: r for r in back.collect()}
    assert len(got) == len(ODD_PEOPLE) == back.count()
    for pid, name, age, height in ODD_PEOPLE:
        r = got[pid]
        assert (r.name, r.age) == (name, age)
        if height is not None and height != height:
            assert r.height != r.height
        else:
            assert r.height == height
    with pytest.raises(Exception):
        csv_roundtrip_job(spark, people, path)


def test_sensor_feed_one_folder_per_sensor(spark, scratch):
    rows = [(1, 7001, "door", "1476000000123456", "String", "open"),
            (2, 7002, "temp", "1476000001000000", "Double", "1,5"),
            (3, None, "temp", "x", None, ""),
            (3, None, "temp", "x", None, ""),
            (4, 7001, "Door", "1", "String", 'say "hi"')]
    readings = spark.createDataFrame(rows, RAW_READING)
    out = str(scratch / "feed")
    back = publish_job(spark, readings, out, partitions=3)
    assert sorted(_files(out)) == ["dir_sensor=7001", "dir_sensor=7002",
                                   "dir_sensor=__HIVE_DEFAULT_PARTITION__"]
    got = sorted((tuple(r) for r in back.collect()), key=str)
    want = sorted(((*r, r[1]) for r in rows), key=str)
    assert got == want
    with pytest.raises(Exception):
        publish_job(spark, readings, out)


def test_json_export_replaces_target_and_reads_back(spark, scratch):
    trips = spark.createDataFrame(
        [(1, 406, "8/31/2014 22:31", "A", 28, "8/31/2014 22:38", "B", 32, 17, "Subscriber", "94040"),
         (2, None, "junk", None, None, None, None, 99, None, None, None)], RAW_TRIP)
    stations = spark.createDataFrame(
        [(28, "A", 37.33, -121.90, 5, "X", "8/6/2013"), (32, "B", 37.78, -122.40, 7, "X", "x")],
        RAW_STATION)
    out = str(scratch / "json")
    for _ in range(2):  # the second export becomes the current one
        dist = distance_export_job(spark, trips, stations, out)
    d = {r.id: r.dist for r in dist.collect()}
    assert d[1] == pytest.approx(66681.541, abs=1e-3) and d[2] is None
    typed = {r.id: r for r in read_json(spark, out, TYPED_TRIP_SCHEMA).collect()}
    assert len(typed) == 2 and typed[1].startDate == dt.datetime(2014, 8, 31, 22, 31)
    assert typed[2].startDate is None and typed[2].endTerminal == 99
    inferred = read_json(spark, out)
    assert dict(inferred.dtypes)["startDate"] == "string"
    assert dict(inferred.dtypes)["id"] == "bigint"
    assert inferred.filter("id = 1").first().startDate == "2014-08-31T22:31:00.000Z"
    assert spark.read.json(out).count() == 2
    assert {p.suffix for p in (scratch / "json").glob("part-*")} == {".gz"}
    # A folder with other files is refused, and they stay.
    existing = scratch / "existing"
    existing.mkdir()
    (existing / "keep.txt").write_text("earlier output")
    with pytest.raises(FileExistsError):
        distance_export_job(spark, trips, stations, str(existing))
    assert (existing / "keep.txt").read_text() == "earlier output"


def test_quarantine_jobs_split_rows_and_strict_mode_fails(spark, scratch):
    trips = spark.createDataFrame(
        [(1, 60, "8/31/2014 22:31", "A", 28, "8/31/2014 22:38", "B", 32, 1, "Customer", "1"),
         (2, 60, "N/A", "A", 28, "8/31/2014 22:38", "B", 32, 1, "Customer", "1"),
         (3, 60, "8/31/2014 22:31", "A", None, "8/31/2014 22:38", "B", 32, 1, "Customer", "1")],
        RAW_TRIP)
    trip_ingest_job(trips, str(scratch / "typed"), str(scratch / "bad"))
    typed = spark.read.parquet(str(scratch / "typed"))
    bad = spark.read.parquet(str(scratch / "bad"))
    assert [r.id for r in typed.collect()] == [1]
    assert dict(typed.dtypes)["startDate"] == "timestamp"
    assert sorted((r.id, r.startDate) for r in bad.collect()) == [(2, "N/A"), (3, "8/31/2014 22:31")]
    with pytest.raises(Exception, match="invalid row"):
        trip_ingest_job(trips, str(scratch / "typed2"), str(scratch / "bad2"), strict=True)
    assert not (scratch / "typed2" / "_SUCCESS").exists()
    assert not (scratch / "bad2").exists()

    stations = spark.createDataFrame(
        [(1, "A", 37.0, -122.0, 5, "X", "8/6/2013"), (2, "B", 0.0, 0.0, 5, "X", "8/6/2013"),
         (3, "C", 37.0, -122.0, 5, None, "8/6/2013"), (4, "D", 37.0, -122.0, 5, "X", "2/30/2014")],
        RAW_STATION)
    station_ingest_job(stations, str(scratch / "st"), str(scratch / "stq"))
    assert [r.id for r in spark.read.parquet(str(scratch / "st")).collect()] == [1]
    assert spark.read.parquet(str(scratch / "stq")).count() == 3

    readings = spark.createDataFrame(
        [(1, 1, "temp", "1476000000123456", "Double", "100"), (2, 1, "temp", "n/a", "Double", "1"),
         (3, 1, "humidity", "1476000000123456", "Double", "1")], RAW_READING)
    reading_ingest_job(readings, str(scratch / "rd"), str(scratch / "rdq"))
    assert [(r.id, r.sValue) for r in spark.read.parquet(str(scratch / "rd")).collect()] == [(1, "melting")]
    assert sorted(r.id for r in spark.read.parquet(str(scratch / "rdq")).collect()) == [2, 3]


def test_station_csv_binds_header_by_position(spark, scratch):
    path = scratch / "stations.csv"
    path.write_text("Station ID,Station Name,Lat,Long,Docks,City,Installed\n"
                    "2,San Jose Diridon,37.33,-121.90,27,San Jose,8/6/2013\n"
                    "3,Japantown,37.34,-121.89,15,San Jose,8/5/2013\n"
                    "4,Somewhere,,,,,\n")
    out = str(scratch / "report")
    landmark_report_job(spark, str(path), out)
    got = {r.landmark: r for r in spark.read.parquet(out).collect()}
    assert got["San Jose"].sum_dockcount == 42
    assert got["San Jose"].avg_lat == pytest.approx(37.335)
    assert got[None].sum_dockcount is None and got[None].avg_lat is None


LINE_BREAKS = ["a\rb", "a\r\nb", "\\N", "\\\\N", "a\nb", "", None]


@pytest.mark.parametrize("first", LINE_BREAKS)
def test_exact_csv_keeps_rows_after_any_first_value(spark, scratch, first):
    rows = [(i, v) for i, v in enumerate([first, *LINE_BREAKS, "plain"])]
    path = str(scratch / "csv")
    write_csv_new(spark.createDataFrame(rows, "id int, name string").coalesce(1), path)
    assert sorted(tuple(r) for r in read_csv_exact(spark, path, "id int, name string").collect()) == rows


@pytest.mark.parametrize("source", ["memory", "parquet"])
def test_strict_ingest_with_one_null_field_commits_nothing(spark, scratch, source):
    trips = spark.createDataFrame(
        [(1, 60, "8/31/2014 22:31", "A", 28, "8/31/2014 22:38", "B", 32, 1, "Customer", "1"),
         (2, 60, "8/31/2014 22:31", "A", None, "8/31/2014 22:38", "B", 32, 1, "Customer", "1")], RAW_TRIP)
    stations = spark.createDataFrame([(1, "A", 37.0, -122.0, 5, None, "8/6/2013")], RAW_STATION)
    if source == "parquet":
        trips.write.parquet(str(scratch / "t"))
        trips = spark.read.parquet(str(scratch / "t"))
    for job, rows in ((trip_ingest_job, trips), (station_ingest_job, stations)):
        target = scratch / job.__name__
        with pytest.raises(Exception, match="invalid row"):
            job(rows, str(target / "typed"), str(target / "bad"), strict=True)
        assert not (target / "typed" / "_SUCCESS").exists() and not (target / "bad").exists()


def test_json_export_reads_back_from_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    files.replace_json(spark.range(0, 35, 1, 1), str(scratch / "json"))
    assert len(list((scratch / "json").glob("part-*.json.gz"))) == 4
    assert sorted(r.id for r in read_json(spark, str(scratch / "json")).collect()) == list(range(35))
