"""Door alerts while the feed is running: raised early, corrected by late readings, safe to restart."""

import datetime as dt
import random

from velomon.schemas import RAW_READING
from velomon.streaming.doors import door_alerts_job
from velomon.streaming.runner import read_result_table, run_to_end
from velomon.streaming.sensors import reading_source, table_readings

START = dt.datetime(2020, 1, 1, 20, 0, tzinfo=dt.timezone.utc)


def minute(m):
    return (START + dt.timedelta(minutes=m)).replace(tzinfo=None)


def reading(key, sensor, m, value, kind="door"):
    return (key, sensor, kind, str(int((START + dt.timedelta(minutes=m)).timestamp()) * 1_000_000), "String", value)


class Feed:
    """Files that arrive one by one; each is read by a job that starts again."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, folder, 0
        (folder / "in").mkdir()

    def alerts(self, *rows):
        self.files += 1
        part = self.folder / f"part-{self.files}"
        self.spark.createDataFrame(rows, RAW_READING).coalesce(1).write.parquet(str(part))
        next(part.glob("part-*")).rename(self.folder / "in" / f"{self.files:03}.parquet")
        source = reading_source(self.spark, str(self.folder / "in"), "parquet")
        run_to_end(door_alerts_job(source, str(self.folder / "out"), str(self.folder / "ck")))
        found = read_result_table(self.spark, str(self.folder / "out/alerts")).collect()
        return sorted((r.sensor, r.opened_at, r.closed_at) for r in found)


def test_alerts_come_early_and_late_readings_correct_them(spark, scratch):
    # Made-up readings of two doors.
    feed = Feed(spark, scratch)
    assert feed.alerts(reading(1, 1, 0, "open"), reading(2, 2, 5, " Close")) == []
    # Door 1 is silent; another door's reading shows that time has passed.
    assert feed.alerts(reading(3, 2, 40, "close"), reading(1, 1, 0, "open")) == [(1, minute(0), None)]
    # The door stays open over midnight, and is closed at last.
    assert feed.alerts(reading(4, 1, 300, "OPEN"), reading(5, 1, 310, "close"), reading(6, 1, 311, "ajar")) == [(1, minute(0), minute(310))]
    # A late reading shows that it had been closed in time, and was opened again before midnight.
    assert feed.alerts(reading(7, 1, 10, "close"), reading(8, 1, 200, "open")) == [(1, minute(200), minute(310))]
    assert feed.alerts(reading(9, 1, 205, "close"), reading(10, 1, 900, "open", "temp")) == []


def test_batches_and_order_do_not_matter(spark, scratch):
    rng = random.Random(2)
    rows = [reading(k, k % 2, rng.randrange(4000), rng.choice(["open", "open", "close"])) for k in range(120)]
    found = []
    for name, parts in (("a", 1), ("b", 3)):
        rng.shuffle(rows)
        (scratch / name).mkdir()
        feed = Feed(spark, scratch / name)
        for k in range(parts):
            alerts = feed.alerts(*rows[k::parts], *rows[:5])
        found.append(alerts)
    now, want = max(int(r[3]) for r in rows), []
    for sensor in (0, 1):
        since = None
        for at, _, value in sorted((int(r[3]), r[0], r[5]) for r in rows if r[1] == sensor) + [(now, 999, "end")]:
            if value == "open":
                since = at if since is None else since
            elif since is not None:
                if at - since >= 1800 * 1_000_000:
                    want.append((sensor, since, None if value == "end" else at))
                since = None
    micros = lambda t: None if t is None else int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert found[0] == found[1]
    assert [(s, micros(a), micros(b)) for s, a, b in found[0]] == sorted(want)


def test_table_of_small_files_renews_alerts_once(spark, scratch):
    # Made-up readings: a door left open, in four files.
    rows = [reading(1, 1, 0, "open"), reading(2, 1, 40, "close"), reading(3, 2, 50, "open"), reading(4, 2, 55, "close")]
    spark.createDataFrame(rows, RAW_READING).repartition(4, "id").write.option("maxRecordsPerFile", 1).parquet(str(scratch / "sensor_readings.parquet"))
    run_to_end(door_alerts_job(table_readings(spark, str(scratch)), str(scratch / "out"), str(scratch / "ck")))
    assert len(list((scratch / "out/alerts").glob("run=*"))) == 1
    assert [r.closed_at for r in read_result_table(spark, str(scratch / "out/alerts")).collect()] == [minute(40)]
