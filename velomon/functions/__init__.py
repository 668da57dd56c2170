"""Column expressions and SQL functions registered by name.

Everything here compiles to JVM-side Catalyst expressions, so it stays
inside whole-stage code generation: no Python runs per row.
"""

from velomon.functions.expressions import (
    epoch_micros_to_millis_ts,
    haversine_m,
    parse_us_date,
    parse_us_minute,
    sensor_state_value,
    value_type_tag,
)

__all__ = [
    "epoch_micros_to_millis_ts",
    "haversine_m",
    "parse_us_date",
    "parse_us_minute",
    "sensor_state_value",
    "value_type_tag",
]
