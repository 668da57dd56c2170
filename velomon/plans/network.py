"""Stations ranked by the bike traffic that flows through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.operators.joins import sized_broadcast
from velomon.operators.trips import kept_trips
from velomon.session import run_dir, use_utc
from velomon.sources.tables import read_table

DAMPING = 0.85
#: Largest relative error of a value.
TOLERANCE = 0.0005
#: Steps between two looks at the error, and looks before the computation gives up.
STEPS, MAX_LOOKS = 10, 60


def link_shares(trips: DataFrame) -> DataFrame:
    """``source, target, share``: the part of the trips from ``source`` that end at ``target``.

    Every terminal also has a link to itself of share 0, so that each one is a source and a target.
    Trips shrink to one row per pair of terminals inside each task.
    """
    ends = trips.filter(F.col("startTerminal").isNotNull() & F.col("endTerminal").isNotNull())
    pairs = ends.groupBy(F.col("startTerminal").alias("source"), F.col("endTerminal").alias("target")).agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("source").agg(F.sum("n").alias("total"))
    itself = pairs.select(F.explode(F.array("source", "target")).alias("source")).distinct().select("source", F.col("source").alias("target"), F.lit(0.0).alias("share"))
    return (pairs.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))
            .unionByName(itself).groupBy("source", "target").agg(F.sum("share").alias("share")))


def network_importance(trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``terminal, importance``: where a rider ends up who takes trips at random, and
    with probability ``1 - damping`` goes on from any terminal instead.

    Values are computed in steps, each a join of the links with the current values and a sum per target. Every
    few steps the values are written to the shared folder, which cuts the lineage, and
    their error is bounded: what is left to change is at most ``damping / (1 - damping)`` times the last
    change. The computation stops once that bound lies below ``tolerance`` of the smallest value, and
    raises an error if it doesn't get there. Terminals without departures send the rider anywhere; this
    only scales all values, so they are made to sum to 1 at the end.
    """
    spark, folder = trips.sparkSession, run_dir(trips.sparkSession, "importance")
    link_shares(trips).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    # The first values follow arrivals, which come close already.
    first = links.groupBy(F.col("target").alias("terminal")).agg(F.sum("share").alias("value"))
    n = first.count()
    if not n:
        return first.select("terminal", F.col("value").alias("importance"))
    base = (1 - damping) / n
    first.select("terminal", ((1 - damping) / n + damping * F.col("value") / n).alias("value"), F.lit(0.0).alias("before")).write.parquet(f"{folder}/values-0")
    scale = 1.0
    for look in range(1, MAX_LOOKS + 1):
        values = spark.read.parquet(f"{folder}/values-{look - 1}").select("terminal", (F.col("value") * scale).alias("value"))
        for _ in range(STEPS):
            last = values
            side = sized_broadcast(last.select(F.col("terminal").alias("source"), "value"), rows=n)
            values = (links.join(side, "source").groupBy(F.col("target").alias("terminal"))
                      .agg((base + damping * F.sum(F.col("share") * F.col("value"))).alias("value"),
                           F.max(F.when(F.col("source") == F.col("target"), F.col("value"))).alias("before")))
        values.write.parquet(f"{folder}/values-{look}")
        values = spark.read.parquet(f"{folder}/values-{look}")
        now = values.agg(F.sum("value").alias("total"), F.sum("before").alias("before"), F.min("value").alias("least"),
                         F.sum(F.abs(F.col("value") - F.col("before"))).alias("change")).first()
        if now.change * damping / (1 - damping) <= tolerance * now.least:
            return values.select("terminal", (F.col("value") / now.total).alias("importance"))
        # Scaled so that as much leaves as comes in, which takes the slowest part of the error away.
        kept = (now.total - base * n) / now.before
        scale = base * n / (1 - kept) / now.total
    raise RuntimeError(f"importance did not settle within {STEPS * MAX_LOOKS} steps")


def station_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Terminals ranked by how much of the network's bike traffic flows through
    them, directly and by way of others, to set maintenance priorities."""
    use_utc(spark)
    trips = read_table(spark, table_dir, "bike_trips").select("startDate", "endDate", "startTerminal", "endTerminal")
    return network_importance(kept_trips(trips))
