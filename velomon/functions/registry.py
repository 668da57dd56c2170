"""SQL functions registered by name, callable from SQL and the DataFrame API.

They are SQL-bodied temporary functions: Catalyst inlines their bodies, so a
call costs the same as writing the expression out and runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HAVERSINE_NAME = "haversine_m"
SQUARE_NAME = "square_int"


_HAVERSINE_A = ("pow(sin((radians(lat2) - radians(lat1)) / 2), 2) + "
                "cos(radians(lat1)) * cos(radians(lat2)) * "
                "pow(sin((radians(lon2) - radians(lon1)) / 2), 2)")


def register_haversine(spark: SparkSession, name: str = HAVERSINE_NAME) -> str:
    """Register the distance function under ``name`` for this session."""
    a = f"({_HAVERSINE_A})"
    clamped = f"(CASE WHEN {a} < 0 THEN 0D WHEN {a} > 1 THEN 1D ELSE {a} END)"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
        RETURNS DOUBLE
        RETURN 2 * 6371000.0D * atan2(sqrt({clamped}), sqrt(1 - {clamped}))""")
    return name


def register_square(spark: SparkSession, name: str = SQUARE_NAME) -> str:
    """Register ``name(x INT) -> BIGINT``, the square of ``x`` without overflow."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x INT) RETURNS BIGINT "
              f"RETURN CAST(x AS BIGINT) * CAST(x AS BIGINT)")
    return name


def call(name: str, *cols: Column | str) -> Column:
    """Call a function registered by name from the DataFrame API."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])
