"""Stream jobs over small files the tests write: each stream ends equal to the
batch count over the same rows, restarts from its checkpoint without
recounting, and handles late rows as its output mode promises."""

import datetime as dt
import json

import pytest

from velomon.operators.sensors import state_feed
from velomon.plans.sensors import publish_job
from velomon.schemas import RAW_READING
from velomon.streaming import actions as A
from velomon.streaming import sensors as S
from velomon.streaming.runner import await_all, read_result_table, run_to_end, start_memory_table

T = dt.datetime


def write_json_files(folder, batches):
    folder.mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(batches):
        with open(folder / f"actions-{i:03d}.json", "w") as f:
            for time, action in rows:
                rec = {"action": action}
                if time is not None:
                    rec["time"] = time
                f.write(json.dumps(rec) + "\n")


# Three arrival files; the third holds a late row, a row with no time and a
# row with no action.
ACTION_FILES = [
    [("2016-10-01T10:00:00Z", "open"), ("2016-10-01T10:02:59Z", "close"),
     ("2016-10-01T10:03:00Z", "close")],
    [("2016-10-01T10:04:00Z", "Close"), ("2016-10-01T10:07:00Z", "open")],
    [("2016-10-01T10:01:00Z", "close"), (None, "open"), ("2016-10-01T10:01:30Z", None)],
]

EXPECTED_REPORT = [
    (None, T(2016, 10, 1, 10, 3), 1), ("close", T(2016, 10, 1, 10, 3), 2),
    ("open", T(2016, 10, 1, 10, 3), 1), ("Close", T(2016, 10, 1, 10, 6), 1),
    ("close", T(2016, 10, 1, 10, 6), 1), ("open", T(2016, 10, 1, 10, 9), 1),
]


def test_action_window_report_orders_and_counts_late_rows(spark, scratch):
    src = scratch / "in"
    write_json_files(src, ACTION_FILES)
    source = A.action_source(spark, str(src))
    run_to_end(A.action_window_report_job(spark, source, str(scratch / "out"), str(scratch / "ck")))
    got = read_result_table(spark, str(scratch / "out")).orderBy("time", "action").collect()
    assert [tuple(r) for r in got] == EXPECTED_REPORT


def test_restart_from_checkpoint_counts_each_row_once(spark, scratch):
    src = scratch / "in"
    write_json_files(src, ACTION_FILES[:2])
    out, ck = str(scratch / "out"), str(scratch / "ck")
    run_to_end(A.close_counts_job(spark, A.action_source(spark, str(src)), out, ck))
    first = {(r.action, r.window_start): r["count"] for r in read_result_table(spark, out).collect()}
    assert first == {("close", T(2016, 10, 1, 10, 0)): 1, ("close", T(2016, 10, 1, 10, 3)): 1,
                     ("Close", T(2016, 10, 1, 10, 3)): 1}
    # A new file arrives; the restarted job reads only it.
    with open(src / "actions-002.json", "w") as f:
        f.write(json.dumps({"time": "2016-10-01T10:01:00Z", "action": "close"}) + "\n")
        f.write(json.dumps({"time": "2016-10-01T10:01:00Z", "action": "CLOSE"}) + "\n")
        f.write(json.dumps({"time": "2016-10-01T10:01:00Z", "action": " close"}) + "\n")
    run_to_end(A.close_counts_job(spark, A.action_source(spark, str(src)), out, ck))
    second = {(r.action, r.window_start): r["count"] for r in read_result_table(spark, out).collect()}
    assert second == {("close", T(2016, 10, 1, 10, 0)): 2, ("close", T(2016, 10, 1, 10, 3)): 1,
                      ("Close", T(2016, 10, 1, 10, 3)): 1, ("CLOSE", T(2016, 10, 1, 10, 0)): 1}


def test_running_count_includes_rows_without_time(spark, scratch):
    src = scratch / "in"
    write_json_files(src, ACTION_FILES + [[(None, "close"), (None, "Close")]])
    out = str(scratch / "out")
    run_to_end(A.running_close_count_job(spark, A.action_source(spark, str(src)), out,
                                         str(scratch / "ck")))
    got = {r.action: r["count"] for r in read_result_table(spark, out).collect()}
    assert got == {"close": 4, "Close": 2}


def test_watermark_emits_each_window_once_and_drops_later_rows(spark, scratch):
    src = scratch / "in"
    write_json_files(src, [
        [("2016-10-01T10:00:00Z", "open"), ("2016-10-01T10:01:00Z", "open")],
        [("2016-10-01T10:30:00Z", "open")],
        # The watermark is now 10:20: this batch closes the 10:00 window.
        [("2016-10-01T10:31:00Z", "close")],
        # 10:02 belongs to the closed window and is later than the bound.
        [("2016-10-01T10:02:00Z", "open"), ("2016-10-01T10:50:00Z", "close")],
    ])
    out = str(scratch / "out")
    run_to_end(A.watermarked_counts_job(spark, A.action_source(spark, str(src)), out,
                                        str(scratch / "ck"), lateness="10 minutes"))
    got = sorted((r.action, r.window_start, r["count"]) for r in spark.read.parquet(out).collect())
    assert [g for g in got if g[1] == T(2016, 10, 1, 10, 0)] == [("open", T(2016, 10, 1, 10, 0), 2)]
    assert len({(a, w) for a, w, _ in got}) == len(got)
    # The 10:48-10:51 window is still open when the input ends, so it is not emitted.
    assert all(w < T(2016, 10, 1, 10, 48) for _, w, _ in got)


def test_fan_out_runs_branches_with_separate_state(spark, scratch):
    src = scratch / "in"
    write_json_files(src, ACTION_FILES)
    A.fan_out_job(spark, A.action_source(spark, str(src)), str(scratch / "out"), str(scratch / "ck"))
    got = sorted((r.branch, r.window_start, r["count"])
                 for r in A.read_branches(spark, str(scratch / "out")).collect())
    assert got == [("close", T(2016, 10, 1, 10, 0), 2), ("close", T(2016, 10, 1, 10, 3), 1),
                   ("open", T(2016, 10, 1, 10, 0), 1), ("open", T(2016, 10, 1, 10, 6), 1)]
    assert (scratch / "ck" / "close").is_dir() and (scratch / "ck" / "open").is_dir()


def test_fan_out_failure_stops_the_other_branch(spark, scratch):
    src = scratch / "in"
    write_json_files(src, ACTION_FILES)
    ck = scratch / "ck"
    ck.mkdir()
    (ck / "open").write_text("not a folder")  # the second branch cannot use its checkpoint
    before = {q.id for q in spark.streams.active}
    with pytest.raises(Exception):
        A.fan_out_job(spark, A.action_source(spark, str(src)), str(scratch / "out"), str(ck),
                      once=False)
    assert {q.id for q in spark.streams.active} == before


def _readings(spark):
    # Made-up readings covering the rule cases and odd text.
    rows = [
        (1, 7001, "door", "1476000000123456", "String", "open"),
        (2, 7002, "temp", "1476000001000000", "Double", "100"),
        (3, 7002, "temp", "1476000002000000", "Double", "100.0"),
        (4, 7002, "temp", "1476000003000000", "Double", " 42 "),
        (5, 7002, "temp", "1476000004000000", "Double", "hot"),
        (6, 7003, "humidity", "1476000005000000", "Double", "40"),
        (7, None, "Door", "1476000006000000", "String", "open"),
        (8, 7001, "door", "n/a", "String", "close"),
        (9, 7001, "door", "1476000007999999", "String", 'a,"b"'),
        (9, 7001, "door", "1476000007999999", "String", 'a,"b"'),
        (10, 7002, "temp", "1476000008000000", None, "1e2"),
        (11, 7004, None, "1476000009000000", "", ""),
    ]
    return spark.createDataFrame(rows, RAW_READING)


def test_sensor_csv_stream_equals_batch(spark, scratch):
    readings = _readings(spark)
    feed = str(scratch / "feed")
    publish_job(spark, readings, feed, partitions=2)
    source = S.reading_source(spark, f"{feed}/*/*.csv")
    out, ck = str(scratch / "out"), str(scratch / "ck")
    run_to_end(S.state_window_job(spark, source, out, ck))
    got = sorted((tuple(r) for r in read_result_table(spark, out).collect()), key=str)
    want = sorted((tuple(r) for r in S.state_window_counts(readings).collect()), key=str)
    assert got == want
    # Rerunning with the same checkpoint finds nothing new and changes nothing.
    run_to_end(S.state_window_job(spark, S.reading_source(spark, f"{feed}/*/*.csv"), out, ck))
    assert sorted((tuple(r) for r in read_result_table(spark, out).collect()), key=str) == want


def test_state_feed_appends_each_reading_once(spark, scratch):
    readings = _readings(spark)
    feed = str(scratch / "feed")
    publish_job(spark, readings, feed, partitions=2)
    out, ck = str(scratch / "out"), str(scratch / "ck")
    run_to_end(S.state_feed_job(spark, S.reading_source(spark, f"{feed}/*/*.csv"), out, ck))
    run_to_end(S.state_feed_job(spark, S.reading_source(spark, f"{feed}/*/*.csv"), out, ck))
    got = sorted(spark.read.parquet(out).collect(), key=str)
    want = sorted(state_feed(readings).collect(), key=str)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert len(got) == 12


def test_door_state_counts_keep_exact_type_only(spark):
    got = {(r.window_start, r.sValue): r["count"]
           for r in S.door_state_window_counts(_readings(spark)).collect()}
    assert got == {(T(2016, 10, 9, 8, 0, 0), "open"): 1,
                   (T(2016, 10, 9, 8, 0, 5), 'a,"b"'): 2}


def test_console_sink_prints_batches(spark, scratch, capfd):
    from velomon.streaming.runner import start_console
    src = scratch / "in"
    write_json_files(src, ACTION_FILES)
    q = start_console(A.action_window_counts(A.action_source(spark, str(src))),
                      str(scratch / "ck"), "complete", name="console_view")
    run_to_end(q)
    assert q.lastProgress is not None and q.exception() is None


def test_cli_stream_job_resumes_from_checkpoint(spark, scratch):
    from velomon.__main__ import _run_stream
    import argparse
    src = scratch / "in"
    write_json_files(src, ACTION_FILES[:1])
    args = argparse.Namespace(job="running-close-count", input=str(src),
                              output=str(scratch / "out"), checkpoint=None, once=True,
                              console=False)
    _run_stream(spark, args)
    write_json_files(src, ACTION_FILES)
    _run_stream(spark, args)
    got = {r.action: r["count"] for r in read_result_table(spark, str(scratch / "out" / "result")).collect()}
    assert got == {"close": 3, "Close": 1}


def test_state_partitions_apply_to_the_query_only(spark, scratch):
    src = scratch / "in"
    write_json_files(src, ACTION_FILES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = A.close_counts_job(spark, A.action_source(spark, str(src)), str(scratch / "out"),
                           str(scratch / "ck"), state_partitions=3)
    run_to_end(q)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    # The state store of the query has one folder per state partition.
    state = scratch / "ck" / "state" / "0"
    assert sorted(p.name for p in state.iterdir() if p.name.isdigit()) == ["0", "1", "2"]


class EndsBetweenChecks:
    """Stands for a query that fails right after it was asked for its error."""

    def __init__(self):
        self.error = None

    def exception(self):
        return self.error

    @property
    def isActive(self):
        self.error = RuntimeError("failed late")
        return False


def test_await_all_reports_a_failure_between_its_checks():
    with pytest.raises(RuntimeError, match="failed late"):
        await_all([EndsBetweenChecks()])


def test_reading_history_takes_each_reading_once(spark, scratch):
    # Made-up readings; copies come in the same batch, in a later one and after a restart.
    base = 1476000000000000
    reading = lambda k: (k, k % 3, "temp", None if k % 4 == 0 else str(base + k * 40_000_000_000), "Double", "100" if k % 2 else " ")
    src, out, ck = scratch / "in", str(scratch / "history"), str(scratch / "ck")
    src.mkdir()

    def arrive(name, *ids):
        spark.createDataFrame([reading(k) for k in ids], RAW_READING).coalesce(1).write.parquet(str(scratch / name))
        next((scratch / name).glob("part-*")).rename(src / f"{name}.parquet")

    run = lambda: run_to_end(S.reading_history_job(S.reading_source(spark, str(src), "parquet"), out, ck))
    arrive("a", 1, 2, 2, 3, 4)
    arrive("b", 3, 4, 5, 6)
    run()
    arrive("c", 1, 6, 7, 8)
    run()
    got = S.read_reading_history(spark, out).collect()
    assert sorted(r.id for r in got) == list(range(1, 9))
    assert {r.id: r.evValue for r in got} == {k: reading(k)[5] for k in range(1, 9)}
    assert all((r.day is None) == (r.id % 4 == 0) for r in got)


def test_memory_table_is_renewed_once_for_many_small_files(spark, scratch):
    spark.sql("SELECT timestamp_seconds(id * 60) AS time, 'open' AS action FROM range(0, 20, 1, 4)").write.parquet(str(scratch / "door_actions.parquet"))
    query = start_memory_table(A.action_window_counts(A.table_actions(spark, str(scratch))), "counts_of_small_files", str(scratch / "ck"))
    run_to_end(query)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [20]
    assert spark.table("counts_of_small_files").count() == 7


def test_memory_table_keeps_its_rows_off_the_driver(spark, scratch):
    source = scratch / "door_actions.parquet"
    act = "SELECT timestamp_seconds(id * 60) AS time, 'open' AS action FROM range({}, {}, 1, 1)"
    spark.sql(act.format(0, 6)).write.parquet(str(source))
    run = lambda: run_to_end(start_memory_table(A.action_window_counts(A.table_actions(spark, str(scratch))), "counts_in_memory", str(scratch / "ck")))
    run()
    assert spark.table("counts_in_memory").count() == 2
    spark.sql(act.format(3, 9)).write.mode("append").parquet(str(source))
    run()
    table = spark.table("counts_in_memory")
    assert sorted(r["count"] for r in table.collect()) == [3, 3, 6]
    assert spark.catalog.isCached("counts_in_memory")
    spark.catalog.dropTempView("counts_in_memory")
