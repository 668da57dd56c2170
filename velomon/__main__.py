"""Command line for the standalone jobs: ``python -m velomon JOB --help``.

Every job takes its input and output locations as arguments. Stream jobs
keep their checkpoint next to the output unless ``--checkpoint`` names
another folder; rerunning with the same checkpoint resumes where the last
run stopped. ``--once`` processes what is there and stops; without it a
stream job runs until it is stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from velomon.session import build_session


# Jobs whose result can also be watched on the console; action-console-reports prints all other counts.
WATCHABLE = ("close-action-counts", "running-close-count", "action-counts-watermarked",
             "sensor-state-window-report", "door-state-counts", "stream-state-feed")


def _stream_args(p, watchable=False):
    p.add_argument("--input", required=True, help="folder (or glob) the files arrive in")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", help="checkpoint folder (default: OUTPUT/_checkpoint)")
    p.add_argument("--once", action="store_true", help="process available files, then stop")
    if watchable:
        p.add_argument("--console", action="store_true",
                       help="also print each batch's result on the console")


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="velomon", description=__doc__)
    sub = ap.add_subparsers(dest="job", required=True)

    p = sub.add_parser("station-landmark-report", help="docks and coordinates per landmark")
    p.add_argument("--stations", required=True, help="station CSV with a header")
    p.add_argument("--output", required=True)

    p = sub.add_parser("trip-demand-report", help="all demand analyses of one day and city")
    p.add_argument("--trips", required=True, help="trip CSV with a header")
    p.add_argument("--stations", required=True, help="station CSV with a header")
    p.add_argument("--output", required=True)
    p.add_argument("--day", default="2014-08-31")
    p.add_argument("--city", default="San Francisco")
    p.add_argument("--top", type=int, default=10)
    p.add_argument("--cache-partitions", type=int, help="spread the cached table evenly first")

    p = sub.add_parser("trip-distance-export", help="typed trips as JSON lines, with distances")
    p.add_argument("--trips", required=True)
    p.add_argument("--stations", required=True)
    p.add_argument("--output", required=True)

    for name, what in (("trip-ingest", "trips"), ("station-ingest", "stations"),
                       ("reading-ingest", "readings")):
        p = sub.add_parser(name, help=f"type {what}, quarantining invalid rows")
        p.add_argument("--input", required=True, help="CSV (trips, stations: with header; "
                                                      "readings: headerless)")
        p.add_argument("--typed", required=True)
        p.add_argument("--quarantine", required=True)
        p.add_argument("--strict", action="store_true", help="fail on the first invalid row")

    p = sub.add_parser("people-gap-cleaning", help="fill missing and empty names")
    p.add_argument("--input", required=True, help="people parquet")
    p.add_argument("--output", required=True)

    p = sub.add_parser("product-score-totals", help="rows and score sums per product")
    p.add_argument("--input", required=True, help="token score parquet")
    p.add_argument("--output", required=True)

    p = sub.add_parser("sensor-feed-publish", help="readings as CSV, one folder per sensor")
    p.add_argument("--input", required=True, help="readings parquet")
    p.add_argument("--output", required=True)

    p = sub.add_parser("trip-history-load", help="add a trip export to a lasting history")
    p.add_argument("--trips", required=True, help="trip CSV with a header")
    p.add_argument("--history", required=True, help="folder of the history; made by the first load")

    _stream_args(sub.add_parser("action-console-reports", help="print sorted counts of all door actions, and "
                                                               "those of close and open actions, after every batch"))
    for name in ("action-window-report", "open-close-fan-out", "reading-history", "door-open-alerts", *WATCHABLE):
        _stream_args(sub.add_parser(name, help="stream job"), name in WATCHABLE)

    args = ap.parse_args(argv)
    spark = build_session(f"velomon-{args.job}")
    from velomon.schemas import RAW_READING, RAW_STATION, RAW_TRIP
    from velomon.sources.files import read_csv, read_csv_exact

    job = args.job
    if job == "station-landmark-report":
        from velomon.plans.stations import landmark_report_job
        landmark_report_job(spark, args.stations, args.output)
    elif job == "trip-demand-report":
        from velomon.plans.trip_jobs import demand_report_job
        paths = demand_report_job(read_csv(spark, args.trips, RAW_TRIP),
                                  read_csv(spark, args.stations, RAW_STATION),
                                  args.output, args.day, args.city, args.top,
                                  cache_partitions=args.cache_partitions)
        spark.read.parquet(paths["top_routes"]).orderBy(F.desc("count"), "startTerminal", "endTerminal").show(args.top)
    elif job == "trip-distance-export":
        from velomon.plans.trip_jobs import distance_export_job
        distance_export_job(spark, read_csv(spark, args.trips, RAW_TRIP),
                            read_csv(spark, args.stations, RAW_STATION), args.output).show()
    elif job == "trip-ingest":
        from velomon.plans.trip_jobs import trip_ingest_job
        trip_ingest_job(read_csv(spark, args.input, RAW_TRIP), args.typed, args.quarantine, args.strict)
    elif job == "station-ingest":
        from velomon.plans.stations import station_ingest_job
        station_ingest_job(read_csv(spark, args.input, RAW_STATION), args.typed, args.quarantine,
                           args.strict)
    elif job == "reading-ingest":
        from velomon.plans.sensors import reading_ingest_job
        reading_ingest_job(read_csv_exact(spark, args.input, RAW_READING), args.typed,
                           args.quarantine, args.strict)
    elif job == "trip-history-load":
        from velomon.plans.trip_jobs import trip_history_job
        version = trip_history_job(read_csv(spark, args.trips, RAW_TRIP), args.history)
        print(f"history is at version {version}")
    elif job == "people-gap-cleaning":
        from velomon.plans.people import gap_cleaning_job
        gap_cleaning_job(spark, args.input, args.output)
    elif job == "product-score-totals":
        from velomon.plans.tokens import score_totals_job
        score_totals_job(spark, args.input, args.output)
    elif job == "sensor-feed-publish":
        from velomon.plans.sensors import publish_job
        from velomon.schemas import READING_COLUMNS
        publish_job(spark, spark.read.parquet(args.input).select(*READING_COLUMNS), args.output)
    else:
        _run_stream(spark, args)
    return 0


def _run_stream(spark, args) -> None:
    from velomon.streaming import actions as A
    from velomon.streaming import sensors as S
    from velomon.streaming.console import action_reports_job
    from velomon.streaming.runner import await_all, start_console

    ckpt = args.checkpoint or f"{args.output.rstrip('/')}/_checkpoint"
    out = f"{args.output.rstrip('/')}/result"
    job = args.job
    of_sensors = job in ("sensor-state-window-report", "door-state-counts", "stream-state-feed", "reading-history", "door-open-alerts")
    source = (S.reading_source if of_sensors else A.action_source)(spark, args.input)
    if job == "action-console-reports":
        return action_reports_job(source, out, ckpt, once=args.once)
    if job == "reading-history":
        return await_all([S.reading_history_job(source, out, ckpt, once=args.once)])
    if job == "door-open-alerts":
        from velomon.streaming.doors import door_alerts_job
        return await_all([door_alerts_job(source, out, ckpt, once=args.once)])
    if job == "open-close-fan-out":
        return A.fan_out_job(spark, source, out, ckpt, once=args.once)
    start = {"sensor-state-window-report": S.state_window_job,
             "door-state-counts": S.door_state_job,
             "stream-state-feed": S.state_feed_job,
             "action-window-report": A.action_window_report_job,
             "close-action-counts": A.close_counts_job,
             "running-close-count": A.running_close_count_job,
             "action-counts-watermarked": A.watermarked_counts_job}[job]
    queries = [start(spark, source, out, ckpt, once=args.once)]
    if job in WATCHABLE and args.console:
        view, mode = {
            "sensor-state-window-report": (S.state_window_counts, "complete"),
            "door-state-counts": (S.door_state_window_counts, "complete"),
            "stream-state-feed": (S.state_feed, "append"),
            "close-action-counts": (lambda df: A.action_window_counts(A.close_actions(df)), "complete"),
            "running-close-count": (lambda df: A.close_actions(df).groupBy("action").count(), "complete"),
            "action-counts-watermarked": (lambda df: A.action_window_counts(df.withWatermark("time", A.LATENESS)), "append"),
        }[job]
        queries.append(start_console(view(source), f"{ckpt}-console", mode, once=args.once))
    await_all(queries)


if __name__ == "__main__":
    sys.exit(main())
