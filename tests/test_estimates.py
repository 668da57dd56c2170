"""Approximate analyses stay within their error bounds of the exact answers,
and the remaining analyses keep the laws they promise."""

import datetime as dt

from pyspark.sql import functions as F

from velomon.operators.trips import enriched_trips
from velomon.plans import sensors, trips
from velomon.sources.tables import read_table


def test_distinct_bikes_within_ten_percent(spark, sf001):
    est = {r.startTerminal: r.distinct_bikes
           for r in trips.approx_distinct_bikes_per_station(spark, sf001).collect()}
    raw = read_table(spark, sf001, "bike_trips")
    exact = {r.startTerminal: r.n for r in
             raw.groupBy("startTerminal").agg(F.count_distinct("bikeNum").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.10 * n, (k, est[k], n)


def test_distinct_zipcodes_within_five_percent(spark, odd_dir):
    est = trips.approx_distinct_zipcodes(spark, odd_dir).first().distinct_zipcodes
    n = read_table(spark, odd_dir, "bike_trips").select(F.count_distinct("zipcode")).first()[0]
    assert abs(est - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, sf001):
    got = {r.start_landmark: r for r in
           trips.approx_duration_quantiles_by_landmark(spark, sf001).collect()}
    joined = enriched_trips(read_table(spark, sf001, "bike_trips"),
                            read_table(spark, sf001, "bike_stations"), roles=("start",))
    groups = {}
    for r in joined.select("start_landmark", "duration").collect():
        if r.duration is not None:
            groups.setdefault(r.start_landmark, []).append(r.duration)
    assert set(got) == set(groups) | {k for k, r in got.items() if r.n == 0}
    for k, durations in groups.items():
        d = sorted(durations)
        n = len(d)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            assert v in d
            lo = sum(1 for x in d if x < v)
            hi = sum(1 for x in d if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (k, q, v)


def test_processing_time_is_one_value_within_the_run(spark, sf001):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = sensors.stamp_processing_time(spark, sf001).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r.processed_at for r in rows}
    assert len(stamps) == 1 and start <= stamps.pop() <= end
    assert len(rows) == read_table(spark, sf001, "sensor_readings").count()


def test_preview_rows_are_input_rows(spark, sf001):
    raw = read_table(spark, sf001, "bike_trips")
    shown = trips.preview_rows(spark, sf001).collect()
    assert len(shown) == 20
    ids = [r.id for r in shown]
    full = {r.id: r for r in raw.filter(F.col("id").isin(ids)).collect()}
    assert all(full[r.id] == r for r in shown)
    assert trips.preview_rows(spark, sf001, n=10 ** 9).count() == raw.count()


def test_latest_state_matches_brute_force(spark, odd_dir):
    from velomon.operators.sensors import with_state
    rows = with_state(read_table(spark, odd_dir, "sensor_readings")).collect()
    best = {}
    for r in rows:
        if r.sensor is None or r.sTimestamp is None:
            continue
        key = (r.sTimestamp, r.id)
        if r.sensor not in best or key > best[r.sensor][0]:
            best[r.sensor] = (key, r)
    got = {r.sensor: r for r in sensors.sensor_latest_state(spark, odd_dir).collect()}
    assert got.keys() == best.keys()
    for s, (_, r) in best.items():
        assert (got[s].id, got[s].sTimestamp, got[s].sName, got[s].sValue) == \
            (r.id, r.sTimestamp, r.sName, r.sValue)


def test_state_changes_across_bucket_boundaries_match_brute_force(spark):
    from velomon.plans.sensors import state_changes
    from velomon.schemas import RAW_READING
    base = 1476000000000000
    # Made-up readings: sensor 1 flips across many 1-second buckets, with a
    # repeated copy, an empty gap and a reading with no state.
    rows = [
        (1, 1, "door", str(base), "String", "open"),
        (2, 1, "door", str(base + 400_000), "String", "open"),
        (3, 1, "door", str(base + 1_100_000), "String", "close"),
        (3, 1, "door", str(base + 1_100_000), "String", "close"),
        (4, 1, "door", str(base + 5_000_000), "String", "close"),
        (5, 1, "door", str(base + 5_000_000), "String", "open"),
        (6, 1, "temp", str(base + 7_000_000), "Double", "hot"),
        (7, 1, "door", str(base + 9_999_999), "String", None),
        (8, 1, "door", str(base + 10_000_000), "String", "open"),
        (9, 2, "temp", str(base + 2_000_000), "Double", "100"),
        (10, 2, "temp", str(base + 3_000_000), "Double", "99"),
        (11, None, "door", str(base), "String", "ajar"),
        (12, 2, "temp", "n/a", "Double", "50"),
    ]
    df = spark.createDataFrame(rows, RAW_READING)
    got = sorted((r.sensor, r.id, r.prev_value, r.sValue)
                 for r in state_changes(df, bucket_seconds=1).collect())

    from velomon.operators.sensors import with_state
    readings = [r for r in with_state(df).collect() if r.sensor is not None and r.sTimestamp is not None]
    want = []
    for sensor in {r.sensor for r in readings}:
        seq = sorted((r for r in readings if r.sensor == sensor), key=lambda r: (r.sTimestamp, r.id))
        for prev, cur in zip(seq, seq[1:]):
            if prev.sValue != cur.sValue:
                want.append((sensor, cur.id, prev.sValue, cur.sValue))
    assert got == sorted(want)
    assert got == [(1, 3, "open", "close"), (1, 5, "close", "open"), (1, 6, "open", None),
                   (1, 8, None, "open"), (2, 10, "melting", "ok")]


def test_median_duration_by_subscriber_type_rank_error(spark, sf001):
    from velomon.operators.trips import kept_trips
    got = {r.subscriberType: r for r in trips.trip_duration_by_subscriber_type(spark, sf001).collect()}
    kept = kept_trips(read_table(spark, sf001, "bike_trips")).select("subscriberType", "duration").collect()
    groups = {}
    for r in kept:
        groups.setdefault(r.subscriberType, []).append(r.duration)
    assert set(got) == set(groups)
    for k, ds in groups.items():
        d = sorted(x for x in ds if x is not None)
        assert got[k].trips == len(ds)
        if d:
            v, n = got[k].p50_duration, len(d)
            lo, hi = sum(x < v for x in d), sum(x <= v for x in d)
            assert lo - 0.01 * n <= 0.5 * n <= hi + 0.01 * n + 1


def test_bound_parameters_are_matched_literally(spark, odd_dir):
    import duckdb
    from velomon.plans.actions import action_count_by_parameter
    path = f"{odd_dir}/door_actions.parquet"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for action, day in (("close", dt.date(2016, 10, 3)), ("Close", dt.date(2016, 10, 5)),
                        (" close", dt.date(2016, 10, 2)), ("x' OR '1'='1", dt.date(2016, 10, 3)),
                        ('say "open"', dt.date(2016, 10, 3))):
        got = action_count_by_parameter(spark, odd_dir, action=action, day=day).first().n
        want = con.execute(
            f"SELECT count(*) FROM read_parquet('{path}') WHERE action = ? "
            "AND CAST(time AS DATE) = ?", [action, day]).fetchone()[0]
        assert got == want


def test_door_open_periods_across_buckets_match_brute_force(spark):
    from velomon.operators.sensors import with_state
    from velomon.plans.sensors import door_open_periods
    from velomon.schemas import RAW_READING
    base = 1476000000000000
    # Made-up door readings with repeats, copies, other types in between and
    # a door left open at the end.
    seq = [(1, "open"), (2, "open"), (3, "close"), (3, "close"), (4, "open"), (5, "ajar"),
           (6, "open"), (7, None), (8, "open")]
    rows = [(i, 1, "door", str(base + k * 700_000), "String", v)
            for k, (i, v) in enumerate(seq)]
    rows += [(20, 1, "temp", str(base + 1_500_000), "Double", "100"),
             (21, 2, "door", str(base), "String", "close"),
             (22, 2, "door", str(base + 9_000_000), "String", "open"),
             (23, 2, "Door", str(base + 9_500_000), "String", "close")]
    df = spark.createDataFrame(rows, RAW_READING)
    got = sorted((r.sensor, r.open_id, r.closed_by, r.open_seconds)
                 for r in door_open_periods(df, bucket_seconds=1).collect())

    doors = [r for r in with_state(df).collect() if r.sType == "door"]
    want = []
    for sensor in {r.sensor for r in doors}:
        s = sorted((r for r in doors if r.sensor == sensor), key=lambda r: (r.sTimestamp, r.id))
        trans = [r for k, r in enumerate(s) if k == 0 or s[k - 1].sValue != r.sValue]
        for k, r in enumerate(trans):
            if r.sValue == "open":
                nxt = trans[k + 1] if k + 1 < len(trans) else None
                secs = (nxt.sTimestamp - r.sTimestamp).total_seconds() if nxt else None
                want.append((sensor, r.id, nxt.sValue if nxt else None, secs))
    assert got == sorted(want, key=lambda t: (t[0], t[1]))
    assert [g[:2] for g in got] == [(1, 1), (1, 4), (1, 6), (1, 8), (2, 22)]


def test_silence_of_a_sensor_with_few_readings_is_found(spark):
    from velomon.plans.sensors import reading_gaps
    from velomon.schemas import RAW_READING
    base = 1476000000
    # Made-up readings a minute apart: sensor 1 is silent once for a day, sensor 2 for a day and
    # for an hour, and sensor 3 reports once an hour.
    times = {1: [0, 60, 120, 86_520], 2: [0, 60, 120, 180, 240, 300, 86_700, 86_760, 90_360], 3: [0, 3600, 7200, 10_800]}
    rows = [(k, sensor, "temp", str((base + t) * 1_000_000), "Double", "50")
            for sensor, seconds in times.items() for k, t in enumerate(seconds)]
    got = {(r.sensor, r.id, r.gap_seconds) for r in reading_gaps(spark.createDataFrame(rows, RAW_READING)).collect()}
    assert got == {(1, 3, 86_400.0), (2, 6, 86_400.0), (2, 8, 3600.0)}


def test_lateness_profile_matches_a_scan_in_file_order(spark, odd_dir, scratch):
    import pyarrow.parquet as pq

    from velomon.plans.actions import lateness_profile

    for table_dir in (odd_dir, None):
        if table_dir is None:
            # The same rows split over several files read as several splits.
            src = read_table(spark, odd_dir, "door_actions")
            path = str(scratch / "door_actions.parquet")
            src.coalesce(1).write.option("maxRecordsPerFile", 2000).parquet(path)
            table_dir = str(scratch)
            files = sorted(p for p in (scratch / "door_actions.parquet").iterdir()
                           if p.suffix == ".parquet")
            times = [t for f in files for t in pq.read_table(f).column("time").to_pylist()]
        else:
            times = pq.read_table(f"{odd_dir}/door_actions.parquet").column("time").to_pylist()
        got = {r.day: r for r in lateness_profile(read_table(spark, table_dir, "door_actions")).collect()}
        want, seen = {}, None
        for t in times:
            if t is not None:
                t = t.replace(tzinfo=None)
                day = want.setdefault(t.date(), [0, 0, None])
                day[0] += 1
                if seen is not None and seen > t:
                    lag = (seen - t).total_seconds()
                    day[1] += 1
                    day[2] = lag if day[2] is None else max(day[2], lag)
                seen = t if seen is None else max(seen, t)
        assert set(got) == set(want)
        for d, (n, late, worst) in want.items():
            assert (got[d].actions, got[d].late_actions) == (n, late)
            assert (got[d].max_lateness_seconds is None) == (worst is None)
            if worst is not None:
                assert abs(got[d].max_lateness_seconds - worst) < 1e-6


def test_reading_lateness_per_type_matches_a_scan_in_file_order(spark, odd_dir):
    import re

    import pyarrow.parquet as pq

    from velomon.plans.sensors import reading_lateness_profile

    got = {(r.sType, r.day): r for r in
           reading_lateness_profile(read_table(spark, odd_dir, "sensor_readings")).collect()}
    table = pq.read_table(f"{odd_dir}/sensor_readings.parquet").to_pylist()
    want, seen = {}, {}
    for row in table:
        ts = row["evTs"]
        if ts is None or not re.fullmatch(r"[+-]?[0-9]+", ts):
            continue
        v = int(ts)
        if not -(2 ** 63) <= v < 2 ** 63:
            continue
        ms = abs(v) // 1000 * (1 if v >= 0 else -1)
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        key = row["sType"]
        day = want.setdefault((key, t.date()), [0, 0, None])
        day[0] += 1
        prev = seen.get(key)
        if prev is not None and prev > t:
            lag = (prev - t).total_seconds()
            day[1] += 1
            day[2] = lag if day[2] is None else max(day[2], lag)
        seen[key] = t if prev is None else max(prev, t)
    assert set(got) == set(want)
    for k, (n, late, worst) in want.items():
        assert (got[k].readings, got[k].late_readings) == (n, late), k
        if worst is not None:
            assert abs(got[k].max_lateness_seconds - worst) < 1e-6


def test_bikes_in_spans_within_five_percent(spark, sf001, scratch):
    kept = trips._kept(spark, sf001).where("bikeNum is not null").select("bikeNum", "startDate")
    ridden = {}
    for r in kept.collect():
        ridden.setdefault(r.startDate.date(), set()).add(r.bikeNum)
    rows = trips.bikes_in_use_by_span(spark, sf001).collect()
    assert {r.day for r in rows} == ridden.keys() and len(rows) == len(ridden)
    for r in rows:
        for n, found in zip(trips.SPANS, (r.bikes_1, r.bikes_7, r.bikes_28)):
            exact = len(set().union(*(ridden.get(r.day - dt.timedelta(k), ()) for k in range(n))))
            assert abs(found - exact) <= 0.05 * exact
    # Summaries of one day at a time, some of them added twice, answer the same.
    path = str(scratch / "summaries")
    first = F.col("startDate") < F.lit(str(min(ridden) + dt.timedelta(90))).cast("timestamp")
    for part in (first, ~first, first):
        trips.add_bike_summaries(kept.where(part), path)
    again = {r.day: r for r in trips.bikes_in_spans(spark.read.parquet(path)).collect()}
    assert all(abs(again[r.day].bikes_28 - r.bikes_28) <= 0.01 * r.bikes_28 for r in rows)
