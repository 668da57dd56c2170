"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomon.session import run_dir

#: Rounds, of which each at least halves a path; links that need more are an error.
ROUNDS = 64


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links (a long, b long)`` but the components' smallest.

    ``component`` is the smallest node reachable. Each round points every node's neighbours at
    its smallest neighbour; rounds grow with the logarithm of the longest path. Nodes with many
    links are minima of partial aggregates and joins, never collected groups. Rounds are written
    to the shared folder, so a lost executor costs one round at most.
    """
    spark, folder, before = links.sparkSession, run_dir(links.sparkSession, "components"), None
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    for turn in range(ROUNDS):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        wide = (both.join(least, "u").where("v > u")
                .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        near.union(least).distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.schema("u long, v long").parquet(f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components weren't complete after {ROUNDS} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
