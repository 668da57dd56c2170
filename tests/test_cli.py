"""The standalone jobs run from the command line on headered CSV files and
agree with the analyses over the parquet tables."""

from pyspark.sql import functions as F

from velomon.__main__ import main
from velomon.plans import stations, trip_jobs
from velomon.sources.tables import read_table


def _to_csv(df, path):
    # Header names differ from the schema's on purpose: columns bind by position.
    renamed = df.select(*[F.col(c).alias(f"Col {i}") for i, c in enumerate(df.columns)])
    (renamed.coalesce(1).write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def test_demand_and_landmark_jobs_from_csv(spark, sf001, scratch):
    trips_csv, stations_csv = str(scratch / "trips"), str(scratch / "stations")
    _to_csv(read_table(spark, sf001, "bike_trips"), trips_csv)
    _to_csv(read_table(spark, sf001, "bike_stations"), stations_csv)

    out = str(scratch / "demand")
    assert main(["trip-demand-report", "--trips", trips_csv, "--stations", stations_csv,
                 "--output", out, "--cache-partitions", "4"]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/top_routes").collect())
    want = sorted(tuple(r) for r in trip_jobs.trip_demand_report(spark, sf001).collect())
    assert got == want and len(got) == 10

    report = str(scratch / "landmarks")
    assert main(["station-landmark-report", "--stations", stations_csv, "--output", report]) == 0
    got = {r.landmark: r for r in spark.read.parquet(report).collect()}
    want = {r.landmark: r for r in stations.station_landmark_report(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k].sum_dockcount == want[k].sum_dockcount


def test_trip_ingest_job_from_csv(spark, sf001, scratch):
    trips_csv = str(scratch / "trips")
    _to_csv(read_table(spark, sf001, "bike_trips"), trips_csv)
    typed, bad = str(scratch / "typed"), str(scratch / "bad")
    assert main(["trip-ingest", "--input", trips_csv, "--typed", typed, "--quarantine", bad]) == 0
    flags = trip_jobs.trip_ingest_quarantine(spark, sf001)
    n_valid = flags.filter("valid").count()
    assert spark.read.parquet(typed).count() == n_valid
    assert spark.read.parquet(bad).count() == flags.count() - n_valid
