"""The forecast beats the plain hourly mean and depends on earlier trips only."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from velomon.operators.trips import kept_trips
from velomon.plans.forecast import fit_weights, forecast_departures, station_demand_forecast
from velomon.sources.tables import read_table

FIRST = dt.datetime(2014, 8, 25)


def root_mean_square(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1", "odd"])
def test_error_is_below_the_hourly_mean(spark, table_set):
    from tests.conftest import data_root

    table_dir = str(data_root() / table_set)
    starts = [tuple(r) for r in kept_trips(read_table(spark, table_dir, "bike_trips")).where("startTerminal is not null")
              .select("startTerminal", F.date_trunc("HOUR", "startDate")).collect()]
    mean, actual = {}, {}
    for terminal, hour in starts:
        if FIRST - dt.timedelta(28) <= hour < FIRST:
            mean[terminal, hour.hour] = mean.get((terminal, hour.hour), 0) + 1 / 28
        actual[terminal, hour] = actual.get((terminal, hour), 0) + 1
    rows = station_demand_forecast(spark, table_dir).collect()
    terminals = {t for t, _ in mean}
    assert {(r.terminal, r.hour_start) for r in rows} == {(t, FIRST + dt.timedelta(hours=h)) for t in terminals for h in range(168)}
    assert len(rows) == 168 * len(terminals)
    assert all(r.actual == actual.get((r.terminal, r.hour_start), 0) and 0 <= r.forecast < 1e6 for r in rows)
    ours = root_mean_square([(r.forecast, r.actual) for r in rows])
    plain = root_mean_square([(mean.get((r.terminal, r.hour_start.hour), 0), r.actual) for r in rows])
    assert ours <= plain


def test_later_trips_change_no_forecast(spark, sf001):
    trips = kept_trips(read_table(spark, sf001, "bike_trips")).select("startTerminal", "startDate")
    forecast = lambda df: {(r.terminal, r.hour_start): r.forecast for r in forecast_departures(df).collect()}
    before = trips.where(F.col("startDate") < F.lit(str(FIRST)).cast("timestamp"))
    more = before.union(before.withColumn("startDate", F.col("startDate") + F.expr("INTERVAL 28 DAYS")).where(F.col("startDate") >= F.lit(str(FIRST)).cast("timestamp")))
    assert forecast(trips) == pytest.approx(forecast(before), rel=1e-9, abs=1e-12)
    assert forecast(more) == pytest.approx(forecast(before), rel=1e-9, abs=1e-12)


def test_little_history(spark):
    none = spark.createDataFrame([], "startTerminal int, startDate timestamp")
    assert forecast_departures(none).count() == 0
    one = spark.createDataFrame([(1, FIRST - dt.timedelta(hours=5)), (None, FIRST), (2, FIRST)], none.schema)
    rows = forecast_departures(one).collect()
    assert len(rows) == 168 and {r.terminal for r in rows} == {1} and all(r.forecast >= 0 for r in rows)
    known = spark.createDataFrame([], "own_hour double, shared_hour double, own_weekday double, shared_weekday double, actual long")
    assert fit_weights(known) == [1, 0, 0, 0]
