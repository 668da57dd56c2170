"""Console reports: what is printed, in which order, and what happens when one fails."""

import pytest
from pyspark.sql import functions as F

from tests.test_streams import ACTION_FILES, EXPECTED_REPORT, write_json_files
from velomon.__main__ import main
from velomon.streaming import console
from velomon.streaming.actions import action_source


def printouts(text):
    """Each printout's title with its rows, in the order of printing."""
    found = []
    for part in text.split("== ")[1:]:
        title, _, _, *rows = part.strip().split("\n")
        found.append((title.split(":")[0], [tuple(c.strip() for c in row.split("|")) for row in rows]))
    return found


def test_every_batch_prints_the_whole_sorted_result(spark, scratch, capfd):
    write_json_files(scratch / "in", ACTION_FILES)
    assert main(["action-console-reports", "--input", str(scratch / "in"), "--output", str(scratch / "out"), "--once"]) == 0
    shown = printouts(capfd.readouterr().out)
    texts = lambda rows: [(str(time), action or "NULL", str(n)) for action, time, n in rows]
    for report in ("all", "close", "open"):
        rows = [rows for title, rows in shown if title == report]
        assert len(rows) == len(ACTION_FILES)
        want = texts(EXPECTED_REPORT if report == "all" else [r for r in EXPECTED_REPORT if r[0] == report])
        assert rows[-1] == want if report == "all" else sorted(rows[-1]) == sorted(want)
    assert shown[0][1] != shown[-1][1]
    kept = console.read_reports(spark, str(scratch / "out/result"))
    assert sorted((r.report, str(r.time), r.action or "NULL", str(r["count"])) for r in kept.collect()) == sorted(
        (title, *row) for title, rows in {t: r for t, r in shown}.items() for row in rows)


def test_long_results_are_cut_on_the_console_only(spark, scratch, capfd, monkeypatch):
    monkeypatch.setattr(console, "PRINTED_ROWS", 2)
    write_json_files(scratch / "in", ACTION_FILES)
    console.action_reports_job(action_source(spark, str(scratch / "in")), str(scratch / "out"), str(scratch / "ck"))
    last = [part for part in capfd.readouterr().out.split("== ") if part.startswith("all")][-1]
    assert "... 4 more rows" in last
    assert console.read_reports(spark, str(scratch / "out")).where("report = 'all'").count() == 6


def test_failure_of_one_report_stops_the_others(spark, scratch):
    write_json_files(scratch / "in", ACTION_FILES)
    source = action_source(spark, str(scratch / "in"))
    broken = source.withColumn("action", F.when(F.col("action") == "open", F.raise_error(F.lit("made up"))).otherwise(F.col("action")))
    before = {q.id for q in spark.streams.active}
    with pytest.raises(Exception, match="made up"):
        console.action_reports_job(broken, str(scratch / "out"), str(scratch / "ck"), once=False)
    assert {q.id for q in spark.streams.active} == before
