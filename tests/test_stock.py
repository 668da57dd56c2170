"""Bikes standing at stations, against a look at every minute."""

import datetime as dt
import random

import pytest

from velomon import session
from velomon.plans import stock
from velomon.plans.stock import daily_stock, station_bike_stock
from velomon.schemas import RAW_STATION, RAW_TRIP

START = dt.datetime(2020, 1, 1)
TRIP = "id bigint, startDate timestamp, startTerminal int, endDate timestamp, endTerminal int, bikeNum int"


def plain_stock(trips, docks, n_minutes):
    """Where each bike stands in every minute, by loops."""
    trips = [t for t in trips if t[5] is not None]
    bikes = {}
    for minute in range(n_minutes):
        for bike in {t[5] for t in trips}:
            own = [t for t in trips if t[5] == bike]
            ended = [(t[3], t[0], t[4]) for t in own if t[3] <= minute]
            if ended and not any(t[1] <= minute < t[3] for t in own):
                place = max(ended, key=lambda e: e[:2])[2]
                bikes[place, minute] = bikes.get((place, minute), 0) + 1
    found = {}
    for terminal, day in {(t[2], t[1] // 1440) for t in trips} | {(t[4], t[3] // 1440) for t in trips}:
        if terminal is not None:
            level = [bikes.get((terminal, m), 0) for m in range(day * 1440, day * 1440 + 1440)]
            dock = docks.get(terminal)
            full = sum(x >= dock for x in level) if dock else None
            found[terminal, START.date() + dt.timedelta(day)] = min(level), max(level), level.count(0), full
    return found


@pytest.mark.parametrize("chunks", [1, 30])
def test_stock_equals_a_look_at_every_minute(spark, chunks):
    # Made-up trips that overlap, end before they start, last over midnight or have no bike or terminal.
    rng = random.Random(chunks)
    place = lambda: rng.choice([1, 1, 2, 3, None])
    trips = []
    for k in range(60):
        start = rng.randrange(4000)
        trips.append((k, start, place(), max(0, start + rng.choice([-5, 0, 1, 30, 30, 200, 1500])), place(), rng.choice([7, 7, 8, 9, 10, None])))
    at = lambda m: START + dt.timedelta(minutes=m)
    rows = [(i, at(a), s, at(b), e, bike) for i, a, s, b, e, bike in trips]
    docks = {1: 2, 2: 1, 3: 0}
    got = daily_stock(spark.createDataFrame(rows, TRIP), spark.createDataFrame(list(docks.items()), "terminal int, dockcount int"), chunks).collect()
    assert {(r.terminal, r.day): (r.min_bikes, r.max_bikes, r.empty_minutes, r.full_minutes) for r in got} == plain_stock(trips, docks, 6 * 1440)


def test_stock_of_all_stations(spark, odd_dir):
    rows = station_bike_stock(spark, odd_dir).collect()
    assert len({(r.terminal, r.day) for r in rows}) == len(rows) > 0
    for r in rows:
        assert 0 <= r.min_bikes <= r.max_bikes and 0 <= r.empty_minutes <= 1440
        assert (r.empty_minutes > 0) == (r.min_bikes == 0) and (r.full_minutes is None or 0 <= r.full_minutes <= 1440)


def test_stock_of_more_trips_runs_in_more_tasks(spark, scratch, monkeypatch):
    # Made-up trips of one bike between two stations.
    trips = [(k, 60, f"1/1/2020 {k // 4}:{k % 4 * 15:02d}", "A", 1, f"1/1/2020 {k // 4}:{k % 4 * 15 + 5:02d}", "B", 2, 7, "Customer", "1") for k in range(80)]
    spark.createDataFrame(trips, RAW_TRIP).write.parquet(str(scratch / "bike_trips.parquet"))
    spark.createDataFrame([(2, "B", 37.0, -122.0, 1, None, None)], RAW_STATION).write.parquet(str(scratch / "bike_stations.parquet"))
    partitions, tasks, plain = "spark.sql.shuffle.partitions", [], stock.daily_stock
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(stock, "daily_stock", lambda *given: tasks.append(int(spark.conf.get(partitions))) or plain(*given))
    before = spark.conf.get(partitions)
    found = {r.terminal: (r.min_bikes, r.max_bikes, r.empty_minutes, r.full_minutes) for r in station_bike_stock(spark, str(scratch)).collect()}
    assert tasks == [16] and spark.conf.get(partitions) == before
    assert found == {1: (0, 0, 1440, None), 2: (0, 1, 400, 1040)}
