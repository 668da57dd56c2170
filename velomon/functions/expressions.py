"""Column expressions for typing raw text and applying the domain rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371000.0

# The patterns end in \z, since $ also matches before a line break at the end.
# Month/day/four-digit-year text, with optional leading zeros, and the same
# followed by hour:minute. Anything else (ISO layout, two-digit years, day
# first, trailing text) is not a date of these files.
US_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_MINUTE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
US_DATE_FORMAT = "M/d/yyyy"
US_MINUTE_FORMAT = "M/d/yyyy H:mm"

# Decimal integer text, as epoch microseconds are written.
INTEGER_RE = r"^[+-]?[0-9]+\z"
# A number in decimal or exponent form, or NaN / infinity, after trimming.
NUMBER_RE = r"(?i)^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\z"
OUTER_SPACE_RE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_minute(c: Column | str) -> Column:
    """``M/d/yyyy H:mm`` text to a timestamp in the session time zone; else null.

    Impossible dates such as 2/30/2014 and out-of-range hours give null.
    """
    c = _col(c)
    return F.when(c.rlike(US_MINUTE_RE), F.try_to_timestamp(c, F.lit(US_MINUTE_FORMAT)))


def parse_us_date(c: Column | str) -> Column:
    """``M/d/yyyy`` text to a date; two-digit years, blanks and junk give null."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_RE), F.try_to_date(c, US_DATE_FORMAT))


def epoch_micros_to_millis_ts(c: Column | str) -> Column:
    """Epoch-microsecond text to a timestamp cut to milliseconds, toward zero.

    Text that is not a 64-bit decimal integer gives null. ``m - m % 1000`` is
    the multiple of 1000 nearest zero (``%`` keeps the dividend's sign), so
    ``-1`` becomes the epoch itself, as integer division would give.
    """
    c = _col(c)
    micros = F.when(c.rlike(INTEGER_RE), c.try_cast("bigint"))
    return F.timestamp_micros(micros - micros % F.lit(1000))


def parse_number(c: Column | str) -> Column:
    """Decimal, exponent, NaN or infinity text to a double, outer white space
    ignored; other text gives null."""
    s = F.regexp_replace(_col(c), OUTER_SPACE_RE, "")
    return F.when(s.rlike(NUMBER_RE), s.try_cast("double"))


def temperature_state(value: Column | str) -> Column:
    """'melting' at exactly 100 degrees, 'ok' for any other number, else null."""
    num = parse_number(value)
    return F.when(num == F.lit(100.0), F.lit("melting")).when(num.isNotNull(), F.lit("ok"))


def sensor_state_value(s_type: Column | str, value: Column | str) -> Column:
    """State value of one reading by the sensor-type rules.

    The rule match is exact (case-sensitive): ``temp`` uses
    :func:`temperature_state`, ``door`` passes the value through unchanged, and
    any other type, or null, has no state.
    """
    s_type, value = _col(s_type), _col(value)
    return (F.when(s_type == F.lit("temp"), temperature_state(value))
             .when(s_type == F.lit("door"), value))


def value_type_tag(s_type: Column | str) -> Column:
    """'String' for door readings in any letter case, 'Double' for other types."""
    s_type = _col(s_type)
    return (F.when(F.lower(s_type) == F.lit("door"), F.lit("String"))
             .when(s_type.isNotNull(), F.lit("Double")))


def haversine_m(lat1: Column | str, lon1: Column | str,
                lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    ``a`` is clamped to [0, 1] against rounding; any null coordinate gives null.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    lam1, lam2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    a = (F.pow(F.sin((phi2 - phi1) / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam2 - lam1) / 2), 2))
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
