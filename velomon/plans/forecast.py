"""Forecast of departures per station and hour of the coming week.

Trips become hourly counts first; everything after works on these. Four plain estimates are mixed, with
weights fitted where the answer is known: the last week before the forecast, predicted from the weeks before
it. If the mix isn't better there than the plain hourly mean, the mean is used.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomon.operators.trips import kept_trips
from velomon.session import run_dir, use_utc
from velomon.sources.tables import read_table

FIRST_DAY = "2014-08-25"
HISTORY_DAYS, WEEK_DAYS = 28, 7
ESTIMATES = ("own_hour", "shared_hour", "own_weekday", "shared_weekday")
#: Weight, in squared trips, that pulls the mix towards the plain hourly mean.
PULL = 1.0


def hourly_departures(trips: DataFrame) -> DataFrame:
    """``terminal, hour_start, trips`` of the hours in which a trip starts."""
    return (trips.filter(F.col("startTerminal").isNotNull())
            .groupBy(F.col("startTerminal").alias("terminal"), F.date_trunc("HOUR", "startDate").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips")))


def _between(counts: DataFrame, first: dt.date, days: int) -> DataFrame:
    begin = F.to_timestamp(F.lit(str(first)))
    return counts.filter((F.col("hour_start") >= begin) & (F.col("hour_start") < F.to_timestamp(F.lit(str(first + dt.timedelta(days))))))


def estimate_week(counts: DataFrame, first_day: dt.date, history_days: int) -> DataFrame:
    """``terminal, hour_start`` and the ``ESTIMATES`` for the week from ``first_day``, from the days before it.

    - ``own_hour``: the terminal's mean in this hour of day.
    - ``shared_hour``: the terminal's daily mean, spread over the day as in the whole network. It is
      steadier for terminals with few trips.
    - ``own_weekday``, ``shared_weekday``: the same, scaled by how busy the network is in this hour
      on this day of the week compared with all days.
    """
    past = (_between(counts, first_day - dt.timedelta(history_days), history_days)
            .withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")}))
    own = past.groupBy("terminal", "hour").agg((F.sum("trips") / history_days).alias("own_hour"))
    level = own.groupBy("terminal").agg(F.sum("own_hour").alias("daily"))
    # The network's profile has 168 rows at most, and 24 per hour of day.
    profile = past.groupBy("weekday", "hour").agg(F.sum("trips").alias("n"))
    per_hour = (profile.groupBy("hour").agg(F.sum("n").alias("n_hour"))
                .withColumn("n_total", F.sum("n_hour").over(Window.partitionBy(F.lit(0)))))
    begin = F.to_timestamp(F.lit(str(first_day)))
    hours = F.sequence(begin, begin + F.expr(f"INTERVAL {24 * WEEK_DAYS - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    week = (level.select("terminal", "daily", F.explode(hours).alias("hour_start"))
            .withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")}))
    share = F.coalesce(F.col("n_hour") / F.col("n_total"), F.lit(0.0))
    # Each day of the week is one in seven, so a usual hour has a factor of 1.
    busy = F.coalesce(WEEK_DAYS * F.col("n") / F.col("n_hour"), F.lit(0.0))
    return (week.join(own, ["terminal", "hour"], "left")
            .join(F.broadcast(per_hour), "hour", "left").join(F.broadcast(profile), ["weekday", "hour"], "left")
            .withColumn("own_hour", F.coalesce("own_hour", F.lit(0.0)))
            .withColumn("shared_hour", F.col("daily") * share)
            .select("terminal", "hour_start", "own_hour", "shared_hour",
                    (F.col("own_hour") * busy).alias("own_weekday"), (F.col("shared_hour") * busy).alias("shared_weekday")))


def _with_actual(estimates: DataFrame, counts: DataFrame, first_day: dt.date) -> DataFrame:
    return (estimates.join(_between(counts, first_day, WEEK_DAYS), ["terminal", "hour_start"], "left")
            .withColumn("actual", F.coalesce("trips", F.lit(0)).cast("long")).drop("trips"))


def fit_weights(known: DataFrame) -> list[float]:
    """How much each estimate counts, by least squares on rows with ``ESTIMATES`` and ``actual``.

    Spark sums the products of all columns, so the driver solves four equations from one row.
    Without rows, or if the mix isn't better on them, only the hourly mean counts.
    """
    columns = [*ESTIMATES, "actual"]
    sums = known.agg(*(F.sum(F.col(a) * F.col(b)).cast("double") for a in columns for b in columns)).first()
    plain = np.eye(len(ESTIMATES))[0]
    if sums[0] is None:
        return plain.tolist()
    products = np.array(sums, float).reshape(len(columns), -1)
    xx, xy, yy = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    weights = np.linalg.solve(xx + PULL * np.eye(len(xx)), xy + PULL * plain)
    error = lambda w: yy - 2 * w @ xy + w @ xx @ w
    return (weights if error(weights) < error(plain) else plain).tolist()


def forecast_departures(trips: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """``terminal, hour_start, forecast, actual`` for each hour of the week from ``first_day``.

    ``trips`` has ``startTerminal`` and ``startDate``. Terminals with a trip in the 28 days before take part.
    ``actual`` counts the trips of the week itself where they are known, and never touches the forecast.
    """
    day, path = dt.date.fromisoformat(first_day), run_dir(trips.sparkSession, "departures")
    hourly_departures(trips).write.parquet(path)
    counts = trips.sparkSession.read.parquet(path)
    before = day - dt.timedelta(WEEK_DAYS)
    weights = fit_weights(_with_actual(estimate_week(counts, before, HISTORY_DAYS - WEEK_DAYS), counts, before))
    mix = sum((F.col(name) * weight for name, weight in zip(ESTIMATES, weights)), F.lit(0.0))
    return (_with_actual(estimate_week(counts, day, HISTORY_DAYS), counts, day)
            .select("terminal", "hour_start", F.greatest(mix, F.lit(0.0)).alias("forecast"), "actual"))


def station_demand_forecast(spark: SparkSession, table_dir: str, first_day: str = FIRST_DAY) -> DataFrame:
    """How many bikes will leave each station in each hour of the week from
    ``first_day``, learnt from the trips before it, so that bikes can be placed ahead."""
    use_utc(spark)
    trips = read_table(spark, table_dir, "bike_trips").select("startDate", "endDate", "startTerminal")
    return forecast_departures(kept_trips(trips), first_day)
