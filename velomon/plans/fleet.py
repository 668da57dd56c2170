"""How many bikes are out at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomon.operators.trips import kept_trips
from velomon.plans._sql import KEPT_TRIPS_CTE
from velomon.session import use_utc
from velomon.sources.tables import read_table


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Per UTC day, the most trips under way in one minute and the first such minute.

    ``trips`` has ``startDate`` and ``endDate`` to the minute; a trip is under way from its start until just before
    its end. Trips become changes of +1 and -1 that are summed per minute inside each task,
    so the running sum sees at most 1,440 rows a day and one total per day, however
    many trips there are. Days without a change still get their row while a trip is under way.
    """
    under_way = trips.filter(F.col("startDate") < F.col("endDate"))
    changes = (under_way.select(F.expr("stack(2, startDate, 1L, endDate, -1L) AS (minute, change)"))
               .groupBy("minute").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("minute")))
    in_day = Window.partitionBy("day").orderBy("minute")
    by_minute = changes.select("day", "minute", F.sum("change").over(in_day).alias("level"))

    # What is out at the end of a day is out at 0:00 of the next one that has changes, and on all days between.
    days = Window.orderBy("day")
    per_day = changes.groupBy("day").agg(F.sum("change").alias("change"))
    carried = per_day.select("day", F.sum("change").over(days).alias("after"), F.lead("day").over(days).alias("next_day"))
    at_midnight = (carried.filter(F.col("after") > 0)
                   .select(F.explode(F.sequence(F.date_add("day", 1), "next_day")).alias("day"), F.col("after").alias("base")))
    levels = (by_minute.join(at_midnight, "day", "left")
              .select("day", "minute", (F.col("level") + F.coalesce("base", F.lit(0))).alias("level"))
              # The count at midnight holds until the first change; a change at 0:00 itself replaces it.
              .unionByName(at_midnight.join(changes.filter(F.col("minute") == F.col("day").cast("timestamp")).select("day"), "day", "left_anti")
                           .select("day", F.col("day").cast("timestamp").alias("minute"), F.col("base").alias("level"))))
    peaks = levels.groupBy("day").agg(F.max(F.struct("level", (-F.unix_micros("minute")).alias("earliness"))).alias("top"))
    return peaks.filter(F.col("top.level") > 0).select(
        "day", F.col("top.level").alias("peak"), F.timestamp_micros(-F.col("top.earliness")).alias("peak_at"))


def fleet_peak_use(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per day, the largest number of bikes out at the same time and when it was
    reached, to size the fleet. Copies of a trip count once."""
    use_utc(spark)
    trips = kept_trips(read_table(spark, table_dir, "bike_trips").select("id", "startDate", "endDate"))
    return daily_peaks(trips.dropDuplicates(["id"]))


FLEET_PEAK_USE_SQL = f"""WITH {KEPT_TRIPS_CTE},
trips AS (SELECT DISTINCT id, startDate, endDate FROM kept_trips WHERE startDate < endDate),
minutes AS (SELECT unnest(generate_series(startDate, endDate - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM trips),
levels AS (SELECT minute, count(*) AS level FROM minutes GROUP BY minute)
SELECT CAST(minute AS DATE) AS day, max(level) AS peak, arg_min(minute, (-level, minute)) AS peak_at
FROM levels GROUP BY 1"""
