"""Typing rules, sensor states, distances and missing-value handling on small
rows built here, including the odd cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velomon.functions.expressions import (
    epoch_micros_to_millis_ts,
    haversine_m,
    parse_us_date,
    parse_us_minute,
    sensor_state_value,
    value_type_tag,
)
from velomon.functions.registry import call, register_haversine, register_square
from velomon.operators.cleaning import (
    drop_missing,
    fill_defaults,
    fill_missing,
    fill_unknown_names,
    replace_values,
)
from velomon.operators.joins import sized_broadcast
from velomon.operators.trips import enrich_trips, prefix_columns, span_filter
from velomon.plans.people import row_shape
from velomon.sources.tables import conform


def one_col(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_trip_dates_accept_only_month_day_year_hour_minute(spark):
    vals = ["8/31/2014 22:31", "08/31/2014 9:05", "2/30/2014 8:15", "31/8/2014 10:00",
            "8/31/2014", "2014-08-31 10:00", "N/A", "", None, "8/31/14 10:00",
            "8/31/2014 24:00", "8/31/2014 22:31 ", "10/1/20144 1:00"]
    got = one_col(spark, vals, parse_us_minute)
    assert got[0] == dt.datetime(2014, 8, 31, 22, 31)
    assert got[1] == dt.datetime(2014, 8, 31, 9, 5)
    assert got[2:] == [None] * (len(vals) - 2)


def test_installation_dates(spark):
    vals = ["8/6/2013", "08/06/2013", "8/6/13", "2/30/2014", "2014-07-27", "TBD", " ", "", None,
            "unknown"]
    got = one_col(spark, vals, parse_us_date)
    assert got[:2] == [dt.date(2013, 8, 6)] * 2
    assert got[2:] == [None] * (len(vals) - 2)


def test_epoch_micros_cut_to_millis_toward_zero(spark):
    vals = ["1476000000123456", "-1", "-1999", "14760000001234567890", "n/a",
            "2016-10-09T08:00:00Z", "", None, "1.5", "1476567544929"]
    got = one_col(spark, vals, epoch_micros_to_millis_ts)
    epoch = dt.datetime(1970, 1, 1)
    assert got[0] == dt.datetime(2016, 10, 9, 8, 0, 0, 123000)
    assert got[1] == epoch
    assert got[2] == epoch - dt.timedelta(milliseconds=1)
    assert got[3:8] == [None] * 5 and got[8] is None
    assert got[9] == dt.datetime(1970, 1, 18, 2, 9, 27, 544000)


@pytest.mark.parametrize("s_type,value,state", [
    ("temp", "100", "melting"), ("temp", "100.0", "melting"), ("temp", "1e2", "melting"),
    ("temp", " 100 ", "melting"), ("temp", "99", "ok"), ("temp", "101", "ok"),
    ("temp", "99.5", "ok"), ("temp", "-4", "ok"), ("temp", "NaN", "ok"),
    ("temp", "hot", None), ("temp", "", None), ("temp", None, None), ("temp", "100d", None),
    ("door", "open", "open"), ("door", " close", " close"), ("door", "ajar", "ajar"),
    ("door", None, None), ("Door", "open", None), ("TEMP", "100", None),
    ("humidity", "40", None), (None, "open", None),
])
def test_sensor_state_rules(spark, s_type, value, state):
    df = spark.createDataFrame([(s_type, value)], "sType string, evValue string")
    assert df.select(sensor_state_value("sType", "evValue")).first()[0] == state


def test_value_type_tag(spark):
    got = one_col(spark, ["door", "Door", "DOOR", " door", "temp", "humidity", None], value_type_tag)
    assert got == ["String", "String", "String", "Double", "Double", "Double", None]


# Distances in metres computed from the great-circle formula.
DISTANCES = [
    ((37.33, -121.90, 37.78, -122.40), 66681.541),
    ((37.78, -122.40, 37.79, -122.39), 1417.288),
    ((37.33, -121.90, 37.33, -121.90), 0.0),
]


def test_haversine_column_and_registered_function_agree(spark):
    rows = [p for p, _ in DISTANCES] + [(None, -121.9, 37.3, -122.0), (0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    name = register_haversine(spark)
    got = df.select(haversine_m("a", "b", "c", "d").alias("x"),
                    call(name, "a", "b", "c", "d").alias("y")).collect()
    for (_, want), r in zip(DISTANCES, got):
        assert r.x == pytest.approx(want, abs=1e-3)
        assert r.y == pytest.approx(r.x, rel=1e-12, abs=1e-9)
    assert got[3].x is None and got[3].y is None
    assert got[4].x == 0.0


def test_square_function_from_sql_and_api(spark):
    name = register_square(spark)
    df = spark.createDataFrame([(3,), (-4,), (None,), (2147483647,)], "d int")
    df.createOrReplaceTempView("squares_in")
    by_sql = [r[0] for r in spark.sql(f"SELECT {name}(d) FROM squares_in").collect()]
    by_api = [r[0] for r in df.select(call(name, "d")).collect()]
    assert by_sql == by_api == [9, 16, None, 2147483647 ** 2]


# The six people rows with gaps: empty name, NaN heights, a row with nothing.
GAPS = [("Bob", 16, 176.5), ("Alice", None, 164.3), ("", 60, None),
        ("UNKNOWN", 25, float("nan")), ("Amy", None, None), (None, None, float("nan"))]


def gaps(spark):
    return spark.createDataFrame(GAPS, "name string, age int, height double")


def names(df):
    return [r.name for r in df.collect()]


def test_missing_value_drops(spark):
    df = gaps(spark)
    assert names(drop_missing(df, "any")) == ["Bob"]
    assert names(drop_missing(df, "all")) == ["Bob", "Alice", "", "UNKNOWN", "Amy"]
    assert names(drop_missing(df, "any", ["age"])) == ["Bob", "", "UNKNOWN"]
    assert names(drop_missing(df, "any", ["age", "height"])) == ["Bob"]
    assert names(drop_missing(df, "all", ["age", "height"])) == ["Bob", "Alice", "", "UNKNOWN"]


def test_missing_value_fills(spark):
    df = gaps(spark)
    assert [r.height for r in fill_missing(df, 0.0, ["height"]).collect()] == \
        [176.5, 164.3, 0.0, 0.0, 0.0, 0.0]
    assert names(fill_missing(df, "UNKNOWN")) == ["Bob", "Alice", "", "UNKNOWN", "Amy", "UNKNOWN"]
    assert names(replace_values(df, {"": "UNKNOWN"}, ["name"])) == \
        ["Bob", "Alice", "UNKNOWN", "UNKNOWN", "Amy", None]
    filled = fill_defaults(df, {"age": 2, "height": 0.0, "name": "UNKNOWN"}).collect()
    assert [r.age for r in filled] == [16, 2, 60, 25, 2, 2]
    assert [r.height for r in filled] == [176.5, 164.3, 0.0, 0.0, 0.0, 0.0]
    assert [r.name for r in filled][5] == "UNKNOWN" and [r.name for r in filled][2] == ""
    assert names(fill_unknown_names(df)) == ["Bob", "Alice", "UNKNOWN", "UNKNOWN", "Amy", "UNKNOWN"]


def test_row_shape_counts_nan_as_a_double(spark):
    df = gaps(spark)
    assert [r[0] for r in df.select(row_shape(df)).collect()] == \
        ["test", "don't know", "don't know", "test", "don't know", "don't know"]
    wrong = spark.createDataFrame([("a", 1, 2)], "name string, age int, height int")
    assert wrong.select(row_shape(wrong)).first()[0] == "don't know"


def test_conform_binds_by_position(spark):
    df = spark.createDataFrame([("7", "x")], "`Trip ID` string, `Start Station` string")
    out = conform(df, "id bigint, startStation string")
    assert out.columns == ["id", "startStation"] and out.first() == (7, "x")


def test_conform_by_name_reorders_fields(spark):
    df = spark.createDataFrame([(23, "Bob", 1)], "age int, name string, id int")
    out = conform(df, "id bigint, name string, age int", by="name")
    assert out.columns == ["id", "name", "age"] and out.first() == (1, "Bob", 23)
    assert conform(df, "id bigint, missing string", by="name").first() == (1, None)


def test_span_filter_counts_calendar_days(spark):
    T = dt.datetime
    rows = [(1, T(2014, 8, 1, 23, 59), T(2014, 8, 3, 0, 1)),   # 48h02m, 2 days: kept
            (2, T(2014, 8, 1, 0, 0), T(2014, 8, 4, 0, 0)),     # 3 days: dropped
            (3, T(2014, 8, 1, 0, 1), T(2014, 8, 3, 23, 59)),   # 71h58m, 2 days: kept
            (4, T(2014, 8, 2, 0, 0), T(2014, 8, 1, 0, 0)),     # negative: kept
            (5, None, T(2014, 8, 1, 0, 0))]                      # no start: dropped
    df = spark.createDataFrame(rows, "id int, startDate timestamp, endDate timestamp")
    assert sorted(r.id for r in span_filter(df).collect()) == [1, 3, 4]


def test_enrichment_keeps_unmatched_trips_and_broadcasts_checked_side(spark):
    trips = spark.createDataFrame([(1, 10, 11), (2, 10, 99), (3, None, 10)],
                                  "id bigint, startTerminal int, endTerminal int")
    stations = spark.createDataFrame(
        [(10, "A", 37.0, -122.0, 5, "X", None), (11, "B", 37.1, -122.1, 7, "Y", None)],
        "id bigint, name string, lat double, lon double, dockcount int, landmark string, "
        "installation date")
    joined = enrich_trips(trips, stations)
    got = {r.id: (r.start_name, r.end_name) for r in joined.collect()}
    assert got == {1: ("A", "B"), 2: ("A", None), 3: (None, "A")}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan
    assert prefix_columns(stations, "s_").columns[0] == "s_id"


def test_sized_broadcast_declines_oversized_side(spark):
    big = spark.range(100)
    small = spark.range(5)
    assert "broadcast" not in sized_broadcast(big, max_rows=10)._jdf.queryExecution() \
        .logical().toString().lower()
    hinted = sized_broadcast(small, max_rows=10)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()


def test_typing_and_rules_run_without_python(spark):
    df = spark.createDataFrame([("8/31/2014 22:31", "1476000000123456", "temp", "100")],
                               "d string, ts string, t string, v string")
    out = df.select(parse_us_minute("d"), epoch_micros_to_millis_ts("ts"),
                    sensor_state_value("t", "v"), value_type_tag("t"),
                    haversine_m(F.lit(1.0), F.lit(2.0), F.lit(3.0), F.lit(4.0)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert all(v is not None for v in out.first())


def test_texts_that_end_in_a_line_break_are_no_values(spark):
    # Made-up texts that would be valid without their last character.
    row = spark.createDataFrame([("1476000000000000\n", "8/31/2014 22:31\n", "8/6/2013\n")], "ts string, minute string, day string").select(
        epoch_micros_to_millis_ts("ts"), parse_us_minute("minute"), parse_us_date("day")).first()
    assert tuple(row) == (None, None, None)
