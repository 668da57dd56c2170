"""Sensor readings: typing raw text and deriving states by rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomon.functions.expressions import epoch_micros_to_millis_ts, sensor_state_value

NODE_TYPE = "vending"


def with_state(readings: DataFrame) -> DataFrame:
    """Add ``sTimestamp``, ``sName`` and ``sValue`` to raw readings.

    ``sTimestamp`` is the reading time (epoch-microsecond text cut to
    milliseconds), ``sName`` the sensor type as given and ``sValue`` the state
    value of :func:`velomon.functions.sensor_state_value`.
    """
    return readings.withColumns({
        "sTimestamp": epoch_micros_to_millis_ts("evTs"),
        "sName": F.col("sType"),
        "sValue": sensor_state_value("sType", "evValue"),
    })


def state_struct() -> F.Column:
    """The nested state record of a node; ``sValueType`` is always 'String'."""
    return F.struct(F.col("sName"), F.col("sValue"), F.lit("String").alias("sValueType"),
                    F.col("sTimestamp"))


def state_nodes(readings: DataFrame, keep=("id",)) -> DataFrame:
    """One node per reading: ``nodeType`` and the nested ``state``."""
    s = with_state(readings)
    return s.select(*keep, F.lit(NODE_TYPE).alias("nodeType"), state_struct().alias("state"))


def state_feed(readings: DataFrame) -> DataFrame:
    """Flat feed of ``nodeType, sName, sValue, sTimestamp``, one row per reading."""
    nodes = state_nodes(readings, keep=())
    return nodes.select("nodeType", "state.sName", "state.sValue", "state.sTimestamp")
