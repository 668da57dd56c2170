"""Stations grouped by the hours in which their bikes are taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.operators.trips import kept_trips
from velomon.session import run_dir, use_utc
from velomon.sources.tables import read_table

HOURS = 24
#: Groups start from the quarter of the day with most of a terminal's trips.
QUARTERS = 4
#: Means that move by less have settled, and rounds before the grouping gives up.
SETTLED, MAX_ROUNDS = 1e-12, 300


def hour_profiles(trips: DataFrame) -> DataFrame:
    """``terminal, trips, profile``: the share of each hour of day in a terminal's departures."""
    hour = F.hour("startDate")
    counts = trips.filter(F.col("startTerminal").isNotNull()).groupBy(F.col("startTerminal").alias("terminal")).agg(
        F.count(F.lit(1)).alias("trips"), F.array(*(F.count(F.when(hour == h, 1)) for h in range(HOURS))).alias("counts"))
    return counts.select("terminal", "trips", F.transform("counts", lambda n: n / F.col("trips")).alias("profile"))


def _busiest_quarter() -> Column:
    part = HOURS // QUARTERS
    shares = [sum((F.col("profile")[h] for h in range(q * part, (q + 1) * part)), F.lit(0.0)) for q in range(QUARTERS)]
    # Shares of whole trips: rounding keeps equal quarters equal.
    return (F.array_position(F.array(*(F.round(s * F.col("trips")) for s in shares)), F.round(F.greatest(*shares) * F.col("trips"))) - 1).cast("int")


def _distance(mean: list[float]) -> Column:
    return F.sqrt(sum((F.pow(F.col("profile")[h] - F.lit(x), F.lit(2)) for h, x in enumerate(mean)), F.lit(0.0)))


def _nearest(means: dict[int, list[float]]) -> Column:
    """Distance and number of the nearest group; the lowest number of equals."""
    return F.array_min(F.array(*(F.struct(_distance(mean).alias("distance"), F.lit(group).alias("group")) for group, mean in means.items())))


def _means(profiles: DataFrame, group: Column) -> dict[int, list[float]]:
    rows = profiles.groupBy(group.alias("group")).agg(F.array(*(F.avg(F.col("profile")[h]) for h in range(HOURS))).alias("mean"))
    return {r["group"]: list(r["mean"]) for r in rows.collect()}


def usage_groups(trips: DataFrame) -> DataFrame:
    """``terminal, trips, usage_group, distance``: terminals whose bikes are taken at similar hours.

    Each terminal joins the group with the nearest mean profile, and means follow their
    members, until nothing moves. Every round lowers the sum of squared distances, so the result is at
    least as tight as the quarters it starts from. A round sends four means through the driver.
    """
    path = run_dir(trips.sparkSession, "hour-profiles")
    hour_profiles(trips).write.parquet(path)
    profiles = trips.sparkSession.read.parquet(path)
    means = _means(profiles, _busiest_quarter())
    if not means:
        return profiles.select("terminal", "trips", F.lit(0).alias("usage_group"), F.lit(0.0).alias("distance"))
    for _ in range(MAX_ROUNDS):
        moved = _means(profiles, _nearest(means)["group"])
        settled = moved.keys() == means.keys() and all(abs(a - b) < SETTLED for g in means for a, b in zip(means[g], moved[g]))
        means = moved
        if settled:
            near = profiles.withColumn("near", _nearest(means))
            return near.select("terminal", "trips", F.col("near.group").alias("usage_group"), F.col("near.distance").alias("distance"))
    raise RuntimeError(f"groups did not settle within {MAX_ROUNDS} rounds")


def station_usage_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Terminals grouped by the hours in which their bikes are taken, such as
    commuter or leisure stations, so that each group gets its own service plan."""
    use_utc(spark)
    return usage_groups(kept_trips(read_table(spark, table_dir, "bike_trips").select("startDate", "endDate", "startTerminal")))
