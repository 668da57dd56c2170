"""How many bikes stand at each station over the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomon.operators.joins import sized_broadcast
from velomon.operators.ordered import order_rows, with_latest, with_previous, with_total
from velomon.operators.trips import kept_trips
from velomon.session import run_dir, sized_shuffles, use_utc
from velomon.sources.tables import read_table


def stock_changes(trips: DataFrame, chunks: int | None = None) -> DataFrame:
    """``terminal, minute, change``: by how much the number of bikes standing at a terminal changes.

    A bike stands where its latest trip ended while none of its trips is under way. Its trips are read
    in order of time, also across tasks: starts and ends add up to how many trips are under way, and the latest end
    is carried along. All of a bike's changes add up to 0, so the sum over all bikes before it is 0 as well.
    """
    under_way = F.col("startDate") < F.col("endDate")
    events = (trips.filter(F.col("bikeNum").isNotNull()).select("bikeNum", F.explode(F.array(
        F.struct(F.col("startDate").alias("minute"), under_way.cast("int").alias("out"), F.lit(None).cast("struct<id:bigint,terminal:int>").alias("ended")),
        F.struct(F.col("endDate").alias("minute"), (-under_way.cast("int")).alias("out"), F.struct("id", F.col("endTerminal").alias("terminal")).alias("ended")))).alias("event"))
        .select("bikeNum", "event.*").groupBy("bikeNum", "minute").agg(F.sum("out").alias("out"), F.max("ended").alias("ended"))
        .withColumn("ended", F.when(F.col("ended").isNotNull(), F.struct("ended.terminal"))))
    seq = with_total(order_rows(events, "bikeNum", "minute", chunks=chunks), "n_out", F.col("out"))
    seq = with_latest(seq, "latest", F.when(F.col("ended").isNotNull(), F.struct("bikeNum", "ended.terminal")))
    stands = (F.col("n_out") == 0) & (F.col("latest.bikeNum") == F.col("bikeNum"))
    seq = with_previous(seq.with_columns(place=F.when(stands, F.col("latest.terminal"))), "before", "bikeNum", "place")
    left = F.when(F.col("before.bikeNum") == F.col("bikeNum"), F.col("before.place"))
    moves = seq.rows.filter(~left.eqNullSafe(F.col("place"))).select("minute", F.explode(F.array(
        F.struct(left.alias("terminal"), F.lit(-1).alias("change")), F.struct(F.col("place").alias("terminal"), F.lit(1).alias("change")))).alias("move"))
    return moves.select("move.terminal", "minute", "move.change").filter(F.col("terminal").isNotNull()).groupBy("terminal", "minute").agg(F.sum("change").alias("change"))


def daily_stock(trips: DataFrame, docks: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per terminal and UTC day with a start or an end there: fewest and most bikes standing there, and how many of
    the day's minutes it had none (``empty_minutes``) or at least ``dockcount`` (``full_minutes``).

    ``docks`` has ``terminal, dockcount``; without a dock count of 1 or more, ``full_minutes`` is null. Changes are
    sums per terminal and minute, and days are joined by one total each, so no terminal is a hot task.
    """
    used = trips.filter(F.col("bikeNum").isNotNull()).select(F.explode(F.array(
        F.struct(F.col("startTerminal").alias("terminal"), F.to_date("startDate").alias("day")),
        F.struct(F.col("endTerminal").alias("terminal"), F.to_date("endDate").alias("day")))).alias("use")).select("use.*").filter(F.col("terminal").isNotNull()).distinct()
    # Every reported day has a row at midnight, so its minutes before the first change count.
    midnights = used.select("terminal", F.col("day").cast("timestamp").alias("minute"), F.lit(0).alias("change"), F.lit(True).alias("used"))
    changes = (stock_changes(trips, chunks).withColumn("used", F.lit(False)).unionByName(midnights)
               .groupBy("terminal", "minute").agg(F.sum("change").alias("change"), F.max("used").alias("used"))
               .withColumn("day", F.to_date("minute")))
    # Read twice below, so it is written once.
    path = run_dir(trips.sparkSession, "stock-changes")
    changes.write.parquet(path)
    changes = trips.sparkSession.read.parquet(path)
    days = Window.partitionBy("terminal").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    base = (changes.groupBy("terminal", "day").agg(F.sum("change").alias("change"), F.max("used").alias("used"))
            .select("terminal", "day", "used", F.coalesce(F.sum("change").over(days), F.lit(0)).alias("base")).filter("used").drop("used"))
    in_day = Window.partitionBy("terminal", "day").orderBy("minute")
    until = F.coalesce(F.lead("minute").over(in_day), F.date_add("day", 1).cast("timestamp"))
    levels = (changes.drop("used").withColumns({"risen": F.sum("change").over(in_day), "minutes": ((F.unix_seconds(until) - F.unix_seconds("minute")) / 60).cast("bigint")})
              .join(base, ["terminal", "day"])
              .join(sized_broadcast(docks), "terminal", "left").withColumn("bikes", F.col("base") + F.col("risen")))
    return levels.groupBy("terminal", "day").agg(
        F.min("bikes").alias("min_bikes"), F.max("bikes").alias("max_bikes"),
        F.sum(F.when(F.col("bikes") == 0, F.col("minutes")).otherwise(0)).alias("empty_minutes"),
        F.sum(F.when(F.col("dockcount") >= 1, F.when(F.col("bikes") >= F.col("dockcount"), F.col("minutes")).otherwise(0))).alias("full_minutes"))


def station_bike_stock(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fewest and most bikes at each station per day and how long it was empty or
    full, to see where riders find no bike or dock. Copies of a trip count once."""
    use_utc(spark)
    raw = read_table(spark, table_dir, "bike_trips").select("id", "startDate", "startTerminal", "endDate", "endTerminal", "bikeNum")
    docks = read_table(spark, table_dir, "bike_stations").select(F.col("id").cast("int").alias("terminal"), "dockcount")
    once, path = run_dir(spark, "stock-trips"), run_dir(spark, "bike-stock")
    with sized_shuffles(spark, 2 * raw.count()):  # a start and an end for each trip
        kept_trips(raw).dropDuplicates(["id"]).write.parquet(once)
        daily_stock(spark.read.parquet(once), docks).write.parquet(path)
    return spark.read.parquet(path)
