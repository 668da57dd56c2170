"""Profile of a raw table, column by column, to spot a faulty delivery before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from velomon.schemas import TRIP_COLUMNS
from velomon.sources.tables import read_table


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of whole numbers or text: nulls, blanks, distinct values, extremes and the most
    common value.

    The table is read once. Its values are counted per column inside each task before the shuffle, so a value
    that a third of the rows hold costs one row per task. Numbers are ordered by value and text by code
    point; of equally common values the least is named. ``blanks`` counts texts that are empty or only
    spaces, and is null for numbers.
    """
    kinds = {f.name: f.dataType for f in table.schema.fields}
    for name, kind in kinds.items():
        if not isinstance(kind, (IntegralType, StringType)):
            raise ValueError(f"column {name} holds neither whole numbers nor text")
    is_text = {name: isinstance(kind, StringType) for name, kind in kinds.items()}
    cells = F.array(*(F.struct(
        F.lit(name).alias("column_name"),
        (F.lit(None) if is_text[name] else F.col(f"`{name}`")).cast("bigint").alias("number"),
        (F.col(f"`{name}`") if is_text[name] else F.lit(None)).cast("string").alias("text")) for name in kinds))
    counts = table.select(F.explode(cells).alias("cell")).select("cell.*").groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))

    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    value = F.when(known, F.struct("number", "text"))
    found = counts.groupBy("column_name").agg(
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(F.trim("text") == "", F.col("n")).otherwise(0)).alias("blanks"),
        F.count(value).cast("double").alias("distinct_values"), F.min(value).alias("least"), F.max(value).alias("greatest"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("rank"), "number", "text"))).alias("top"))
    shown = lambda cell: F.coalesce(F.col(f"{cell}.number").cast("string"), F.col(f"{cell}.text"))
    # An empty table has a row per column as well.
    names = table.sparkSession.createDataFrame(list(is_text.items()), "column_name string, is_text boolean")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("nulls", F.lit(0)).alias("nulls"), F.when(F.col("is_text"), F.coalesce("blanks", F.lit(0))).alias("blanks"),
        F.coalesce("distinct_values", F.lit(0.0)).alias("distinct_values"), shown("least").alias("min_value"), shown("greatest").alias("max_value"),
        shown("top").alias("top_value"), (-F.col("top.rank")).alias("top_count"))


def trip_export_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each column of the raw trip export: gaps, distinct values, extremes and the most common value."""
    return column_profile(read_table(spark, table_dir, "bike_trips").select(*TRIP_COLUMNS))


_TEXTS = ("startDate", "startStation", "endDate", "endStation", "subscriberType", "zipcode")

TRIP_EXPORT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS nulls,
       {f"count(*) FILTER (trim({name}, ' ') = '')" if name in _TEXTS else "NULL"} AS blanks,
       CAST(count(DISTINCT {name}) AS DOUBLE) AS distinct_values,
       CAST(min({name}) AS VARCHAR) AS min_value, CAST(max({name}) AS VARCHAR) AS max_value,
       (SELECT CAST({name} AS VARCHAR) FROM bike_trips WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS top_value,
       (SELECT count(*) FROM bike_trips WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC LIMIT 1) AS top_count
FROM bike_trips""" for name in TRIP_COLUMNS)
