"""Typing rules checked against plain-Python definitions on many generated
strings: valid values, impossible dates, padding variants and junk."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from velomon.functions.expressions import (
    epoch_micros_to_millis_ts,
    parse_number,
    parse_us_date,
    parse_us_minute,
)

MINUTE_RE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}")
DATE_RE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")


def expected_minute(s):
    if s is None or not MINUTE_RE.fullmatch(s):
        return None
    date, time = s.split(" ")
    m, d, y = (int(x) for x in date.split("/"))
    hh, mm = (int(x) for x in time.split(":"))
    try:
        return dt.datetime(y, m, d, hh, mm)
    except ValueError:
        return None


def expected_date(s):
    if s is None or not DATE_RE.fullmatch(s):
        return None
    m, d, y = (int(x) for x in s.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def expected_epoch_ms(s):
    """Epoch milliseconds: microseconds divided by 1000 toward zero."""
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    if not -(2 ** 63) <= v < 2 ** 63:
        return None
    return abs(v) // 1000 * (1 if v >= 0 else -1)


def expected_number(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"(?i)[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)", t):
        return None
    return float(t)


def pad(n, rng):
    return f"{n:02d}" if n < 10 and rng.random() < 0.3 else str(n)


def minute_strings(rng, n):
    out = []
    for _ in range(n):
        y = rng.choice([2014, 2016, 2015, 1999, 20144, 14])
        m, d = rng.randint(0, 13), rng.randint(0, 32)
        hh, mm = rng.randint(0, 25), rng.randint(0, 61)
        s = f"{pad(m, rng)}/{pad(d, rng)}/{y} {pad(hh, rng)}:{mm:02d}"
        r = rng.random()
        if r < 0.05:
            s = " " + s
        elif r < 0.1:
            s = s + " "
        elif r < 0.15:
            s = s.replace("/", "-")
        elif r < 0.2:
            s = s.split(" ")[0]
        out.append(s)
    return out + [None, "", "N/A", "2014-08-31 10:00", "31/8/2014 10:00", "2/29/2016 0:00",
                  "2/29/2015 0:00", "12/31/2014 23:59"]


def test_minute_and_date_typing_match_definition(spark):
    rng = random.Random(7)
    vals = minute_strings(rng, 3000)
    dates = [v.split(" ")[0] if v else v for v in vals] + ["8/6/13", "TBD", " 8/6/2013"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_us_minute("s")).collect()]
    assert got == [expected_minute(v) for v in vals]
    ddf = spark.createDataFrame([(v,) for v in dates], "s string")
    got = [r[0] for r in ddf.select(parse_us_date("s")).collect()]
    assert got == [expected_date(v) for v in dates]


def test_epoch_typing_matches_definition(spark):
    rng = random.Random(11)
    vals = [str(rng.randint(-(10 ** 16), 10 ** 16)) for _ in range(1500)]
    vals += [str(rng.randint(-999, 999)) for _ in range(200)]
    vals += ["9223372036854775807", "-9223372036854775808", "9223372036854775808",
             "14760000001234567890", "+5", "1.5", "1e6", " 12", "", None, "n/a"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    # Compared as epoch milliseconds: the extreme values lie outside the
    # years a Python datetime can hold.
    got = [r[0] for r in df.select(F.unix_millis(epoch_micros_to_millis_ts("s"))).collect()]
    assert got == [expected_epoch_ms(v) for v in vals]
    small = spark.createDataFrame([("1476000000123456",), ("-1",)], "s string")
    assert [r[0] for r in small.select(epoch_micros_to_millis_ts("s")).collect()] == \
        [dt.datetime(2016, 10, 9, 8, 0, 0, 123000), dt.datetime(1970, 1, 1)]


def test_number_typing_matches_definition(spark):
    rng = random.Random(5)
    pieces = ["100", "100.0", "1e2", "1E2", "99.5", "-4", "+3", ".5", "5.", "NaN", "nan", "inf",
              "-Infinity", "hot", "", " 42 ", "\\t7\\t", "1e", "e2", "--1", "0x10", "100d", "1,5"]
    vals = [rng.choice(pieces).replace("\\t", "\t") for _ in range(500)] + pieces + [None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    for v, g in zip(vals, got):
        w = expected_number(v)
        if w is None or g is None:
            assert g is None and w is None, v
        elif w != w:
            assert g != g, v
        else:
            assert g == w, v
