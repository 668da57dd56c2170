"""Scans that carry values across tasks equal plain loops over the sorted rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from velomon.operators.ordered import order_rows, with_latest, with_previous
from velomon.plans.fleet import daily_peaks
from velomon.plans.sensors import incidents

START = dt.datetime(2020, 2, 27, 22, 0)


@pytest.mark.parametrize("chunks", [1, 7, 60])
def test_previous_and_latest_across_chunks(spark, chunks):
    rng = random.Random(chunks)
    rows = sorted((rng.choice([1, 1, 1, 2, 3]), t, rng.choice([None, None, None, t])) for t in range(200))
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "key int, at int, mark int")
    table = order_rows(df, "key", "at", chunks=chunks)
    got = with_latest(with_previous(table, "before", "key", "at"), "latest", F.col("mark")).rows.orderBy("key", "at").collect()
    latest, before = None, None
    for (key, at, mark), r in zip(rows, got, strict=True):
        latest = mark if mark is not None else latest
        assert (r["key"], r["at"], r["latest"]) == (key, at, latest)
        assert (tuple(r["before"]) if r["before"] else None) == before
        before = key, at
    if chunks > 1:
        assert table.rows.select("chunk").distinct().count() > chunks // 2


@pytest.mark.parametrize("chunks", [1, 40])
def test_incidents_span_tasks(spark, chunks):
    # Made-up events: sensor 1 has one incident that lasts for hundreds of events, the others have gaps around the limit.
    events = [(1, START + dt.timedelta(seconds=59 * k)) for k in range(600)]
    rng = random.Random(4)
    for sensor in (0, 2, 3):
        at = START
        for _ in range(80):
            at += dt.timedelta(seconds=rng.choice([0, 1, 59, 60, 61, 300]))
            events.append((sensor, at))
    want = []
    for sensor, at in sorted(events):
        if want and want[-1][0] == sensor and at - want[-1][2] <= dt.timedelta(seconds=60):
            want[-1] = (sensor, want[-1][1], at, want[-1][3] + 1)
        else:
            want.append((sensor, at, at, 1))
    rng.shuffle(events)
    got = incidents(spark.createDataFrame(events, "sensor int, sTimestamp timestamp"), 60, chunks)
    assert sorted(map(tuple, got.collect())) == want


def test_peaks_carry_over_midnight(spark):
    # Made-up trips, one of them over three midnights without any other start or end.
    minute = lambda m: START + dt.timedelta(minutes=m)
    spans = [(0, 5000), (10, 20), (15, 30), (130, 131), (120, 120), (50, 40), (9000, 9001), (9001, 9002), (20000, 20000)]
    got = daily_peaks(spark.createDataFrame([(minute(a), minute(b)) for a, b in spans], "startDate timestamp, endDate timestamp"))
    levels = {}
    for a, b in spans:
        for m in range(a, b):
            levels[minute(m)] = levels.get(minute(m), 0) + 1
    want = {}
    for at, level in sorted(levels.items()):
        if level > want.get(at.date(), (0,))[0]:
            want[at.date()] = level, at
    assert {r.day: (r.peak, r.peak_at) for r in got.collect()} == want
    assert daily_peaks(spark.createDataFrame([], "startDate timestamp, endDate timestamp")).count() == 0
