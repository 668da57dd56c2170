"""Token scores per product, and a literal lookup table joined to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.schemas import TOKEN_SCORE
from velomon.sources.tables import conform, read_table


def score_totals(tokens: DataFrame) -> DataFrame:
    """Rows and summed scores per product (NaN propagates; nulls are skipped)."""
    return tokens.groupBy("productId").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.sum("score").alias("total_score"))


def product_score_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per product, token rows and the sum of their scores."""
    return score_totals(conform(read_table(spark, table_dir, "token_scores"), TOKEN_SCORE, by="name"))


def score_totals_job(spark: SparkSession, tokens_path: str, out_path: str) -> None:
    """Read token scores parquet and write the per-product totals."""
    score_totals(conform(spark.read.parquet(tokens_path), TOKEN_SCORE)) \
        .write.mode("errorifexists").parquet(out_path)


PRODUCT_SCORE_TOTALS_SQL = """SELECT productId, count(*) AS n_rows, sum(score) AS total_score
FROM token_scores GROUP BY productId"""

# Rider categories: subscriber type as recorded, and its description.
SUBSCRIBER_LABELS = [
    ("Subscriber", "annual or monthly member"),
    ("Customer", "casual rider with a short-term pass"),
]
SUBSCRIBER_LABEL_SCHEMA = "subscriberType string, label string"


def subscriber_label_table(spark: SparkSession) -> DataFrame:
    """The rider-category lookup made from literal rows and a declared schema."""
    return spark.createDataFrame(SUBSCRIBER_LABELS, SUBSCRIBER_LABEL_SCHEMA)


def table_from_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per subscriber type with its description from a literal lookup
    table; types missing from the lookup keep a null label.

    Trips are counted first (one row per type, combined per task), so the
    join touches only the small aggregate.
    """
    counts = (read_table(spark, table_dir, "bike_trips")
              .groupBy("subscriberType").agg(F.count(F.lit(1)).alias("trips")))
    labels = F.broadcast(subscriber_label_table(spark))
    return counts.join(labels, "subscriberType", "left").select("subscriberType", "label", "trips")


TABLE_FROM_ROWS_SQL = """WITH labels(subscriberType, label) AS (VALUES
  ('Subscriber', 'annual or monthly member'),
  ('Customer', 'casual rider with a short-term pass'))
SELECT c.subscriberType, l.label, c.trips
FROM (SELECT subscriberType, count(*) AS trips FROM bike_trips GROUP BY subscriberType) c
LEFT JOIN labels l ON c.subscriberType = l.subscriberType"""
