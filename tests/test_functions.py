"""Edge cases of the column functions and operators on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gearwatch.functions.codec import encode_json, parse_json
from gearwatch.functions.eventtime import duration_micros, event_timestamp, window_bounds
from gearwatch.functions.rules import expected_gear, out_of_range_fields, speed_bucket
from gearwatch.operators.alerts import detect_alerts, summarize_alerts
from gearwatch.operators.enrich import enrich
from gearwatch.schemas import CAR_COLORS_SCHEMA, CAR_MODELS_SCHEMA, CARS_SCHEMA, READING_SCHEMA


@pytest.mark.parametrize(
    "speed,gear",
    [(-15, -1), (0, 0), (14, 0), (15, 1), (45, 2), (75, 3), (135, 5), (194, 6), (195, 7), (199, 7), (225, 8),
     (1000, 33), (None, None), (2147483647, 71582788)],
)
def test_expected_gear_rounds_half_away_from_zero(spark, speed, gear):
    df = spark.createDataFrame([(speed,)], "speed int")
    assert df.select(expected_gear(F.col("speed"), 30)).first()[0] == gear


def test_expected_gear_rejects_bad_band():
    with pytest.raises(ValueError):
        expected_gear(F.col("speed"), 0)


@pytest.mark.parametrize(
    "speed,rpm,gear,alert",
    [(120, 6000, 3, True), (119, 6000, 3, False), (120, 5999, 3, False), (199, 7999, 7, False),
     (135, 6500, 4, True), (1000, 10000, 1, True), (150, 7000, None, False), (150, None, 1, False),
     (None, 7000, 1, False)],
)
def test_alert_rule_vectors(spark, speed, rpm, gear, alert):
    df = spark.createDataFrame([(speed, rpm, gear)], "speed int, rpm int, gear int")
    df = df.withColumn("expected_gear", expected_gear(F.col("speed")))
    assert (detect_alerts(df).count() == 1) is alert


def test_json_decode_vectors(spark):
    schema = "s string, a int, b int"
    payloads = [
        '{"s":"x","a":1,"b":2}', '{"s":"x","a":1}', '{"s":"x","a":"1","b":2}', '{"s":"x","a":1.5,"b":2}',
        '{"s":"x","a":3000000000,"b":2}', '{"s":7,"a":1,"b":2,"z":9}', '{"S":"x","a":1,"b":2}',
        "junk", '{"s":"x","a":1', "[1,2]", "{}", "", None,
        ' {\n  "s" : "x" ,\n "a": 1, "b": 2 }\n',
        '{"s":"x","a":1}]', '{"s":"x"},{"_end":0}]', '{"s":"x"} junk', '{"s":"x"}}', '{"s":"x"} {"s":"y"}', '{"s":"x",}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    from pyspark.sql.types import _parse_datatype_string

    rows = parse_json(df, "p", _parse_datatype_string(schema), keep=["i"]).orderBy("i").collect()
    got = [(r.s, r.a, r.b) for r in rows]
    assert got == [
        ("x", 1, 2), ("x", 1, None), ("x", None, 2), ("x", None, 2), ("x", None, 2), ("7", 1, 2),
        (None, 1, 2), (None, None, None), (None, None, None), (None, None, None), (None, None, None),
        (None, None, None), (None, None, None), ("x", 1, 2),
    ] + [(None, None, None)] * 6


def test_json_round_trip_keeps_rows_and_drops_nulls(spark):
    rows = [("e1", "2024-03-04 10:00:00", 1, 2, 3, 4), (None, None, None, None, None, None),
            ('q"u\\o\te', "Weiß — Ω", -1, 0, 2147483647, -2147483648)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    enc = df.select(encode_json(list(READING_SCHEMA.names)).alias("value"))
    texts = [r.value for r in enc.collect()]
    assert texts[1] == "{}"
    assert '": ' not in texts[0] and ', "' not in texts[0]
    assert "Weiß — Ω" in texts[2]
    back = parse_json(enc, "value", READING_SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize(
    "text,ok",
    [("2024-03-04 10:00:00", True), ("2024-03-04 10:00:59.999999", True), ("2024-03-04 10:00:00.5", True),
     ("2024-03-04T10:00:00Z", False), ("04/03/2024 10:00:00", False), ("2024-03-04 10:00:00+01:00", False),
     ("2024-03-04", False), ("1709546400", False), ("2024-03-04  10:00:00", False), ("2024-03-04 25:61:00", False),
     ("2024-02-30 10:00:00", False), ("", False), (None, False), ("2024-03-04 10:00:00.1234567", False),
     ("2024-03-04 10:00:00\n", False)],
)
def test_event_time_is_strict(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(event_timestamp(F.col("t"))).first()[0] is not None) is ok


def test_window_bounds_keep_nulls_and_align_to_epoch(spark):
    df = spark.createDataFrame([("2024-03-04 10:00:59.999999",), ("2024-03-04 10:01:00",), (None,)], "t string")
    start, end = window_bounds(event_timestamp(F.col("t")), "1 minute")
    got = df.select(start.alias("s"), end.alias("e")).collect()
    assert got[0] == (dt.datetime(2024, 3, 4, 10, 0), dt.datetime(2024, 3, 4, 10, 1))
    assert got[1] == (dt.datetime(2024, 3, 4, 10, 1), dt.datetime(2024, 3, 4, 10, 2))
    assert got[2] == (None, None)
    assert duration_micros("1 day") == 86_400_000_000
    with pytest.raises(ValueError):
        duration_micros("1 month")


def test_out_of_range_and_buckets(spark):
    df = spark.createDataFrame([(200, 8000, 0), (-1, 5, 3), (10, 10, 3), (None, None, 9), (-12, 0, 1)],
                               "speed int, rpm int, gear int")
    got = df.select(out_of_range_fields(F.col("speed"), F.col("rpm"), F.col("gear")),
                    speed_bucket(F.col("speed"))).collect()
    assert [tuple(r) for r in got] == [("speed,rpm,gear", 200), ("speed", -10), ("", 10), ("gear", None),
                                       ("speed", -20)]


def test_summary_vectors(spark):
    rows = [("2024-03-04 10:00:00", "Black", 190, 1, 6000), ("2024-03-04 10:00:30", "black", 120, 7, 6100),
            ("2024-03-04 10:00:59.999999", None, 130, 2, 7900), ("2024-03-04 10:01:00", "White", 150, 3, 7000),
            ("2024-03-04 10:03:00", "Silver", 160, 2, 6500)]
    df = spark.createDataFrame(rows, "event_time string, color_name string, speed int, gear int, rpm int")
    got = {r.window_start.minute: tuple(r)[2:] for r in summarize_alerts(df, "1 minute").collect()}
    assert got == {0: (3, 1, 0, 0, 190, 7, 7900), 1: (1, 0, 1, 0, 150, 3, 7000), 3: (1, 0, 0, 1, 160, 2, 6500)}


def test_enrich_join_edge_cases(spark):
    readings = spark.createDataFrame(
        [("a", "t", 1, 150, 7000, 1), ("b", "t", 2, 150, 7000, 1), ("c", "t", 3, 150, 7000, 1),
         ("d", "t", 4, 150, 7000, 1), ("e", "t", None, 150, 7000, 1)], READING_SCHEMA)
    cars = spark.createDataFrame([(1, 10, 1, 1), (2, 20, 9, 1), (3, 30, 1, 9), (4, 40, 1, 1), (4, 41, 1, None)],
                                 CARS_SCHEMA)
    models = spark.createDataFrame([(1, "Brand", None)], CAR_MODELS_SCHEMA)
    colors = spark.createDataFrame([(1, "Black")], CAR_COLORS_SCHEMA)
    out = {(r.event_id, r.driver_id): r for r in enrich(readings, cars, models, colors).collect()}
    assert len(out) == 6
    assert out[("a", "10")].brand_name == "Brand" and out[("a", "10")].color_name == "Black"
    assert out[("b", "20")].brand_name is None and out[("b", "20")].color_name == "Black"
    assert out[("c", "30")].color_name is None and out[("c", "30")].brand_name == "Brand"
    assert out[("d", "41")].color_name is None
    assert out[("e", None)].expected_gear == 5
    empty = spark.createDataFrame([], CARS_SCHEMA)
    assert enrich(readings, empty, models, colors).count() == 5


def test_time_arithmetic_ignores_the_session_time_zone(spark):
    from gearwatch.functions.eventtime import ntz_epoch_micros
    from gearwatch.operators.quality import arrival_lag_seconds

    df = spark.createDataFrame([("2024-07-04 10:00:59.123456",)], "t string")
    ts = event_timestamp(F.col("t"))
    start, _ = window_bounds(ts, "1 hour")
    ingest = F.lit("2024-07-04 10:01:00").cast("timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # An ingest instant of 10:01:00 UTC, built without the session zone.
            instant = F.timestamp_micros(ntz_epoch_micros(ingest))
            r = df.select(ntz_epoch_micros(ts).alias("m"), start.alias("s"),
                          arrival_lag_seconds(instant, ts).alias("lag")).first()
            assert r.m == 1_720_087_259_123_456
            assert r.s == dt.datetime(2024, 7, 4, 10, 0)
            assert abs(r.lag - 0.876544) < 1e-9
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sessions_split_on_gaps_across_chunks(spark):
    from gearwatch.operators.fleet import sessions

    times = ["10:00:00", "10:05:00", "10:10:00.000001", "10:10:00.000001", "10:14:59", "11:00:00", "11:00:30"]
    rows = [(1, f"2024-03-04 {t}") for t in times] + [(2, "2024-03-04 10:07:00"), (None, "2024-03-04 10:00:00"),
                                                      (2, "bad time")]
    df = spark.createDataFrame(rows, "car_id int, event_time string")
    got = sorted((r.car_id, str(r.session_start.time()), str(r.session_end.time()), r.alerts)
                 for r in sessions(df).collect())
    assert got == [(1, "10:00:00", "10:05:00", 2), (1, "10:10:00.000001", "10:14:59", 3),
                   (1, "11:00:00", "11:00:30", 2), (2, "10:07:00", "10:07:00", 1)]


def test_hot_car_split_join_equals_plain_join(spark, sf_mid):
    from gearwatch.operators.decode import decode_messages
    from gearwatch.operators.enrich import attach_profile, attach_profile_split, fleet_profile
    from gearwatch.plans.inputs import Inputs

    inp = Inputs(spark, sf_mid)
    readings = decode_messages(inp.messages, keep=("msg_offset",))
    profile = fleet_profile(inp.cars, inp.models, inp.colors)
    hot = [r.car_id for r in readings.groupBy("car_id").count().orderBy(F.desc("count")).limit(3).collect()
           if r.car_id is not None]
    plain = attach_profile(readings, profile)
    split = attach_profile_split(readings, profile, hot)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
    assert "BroadcastHashJoin" in split._jdf.queryExecution().executedPlan().toString()


def test_numbers_in_text_fields_keep_their_text(spark):
    from gearwatch.operators.decode import decode_messages

    texts = {"12": "12", "12.50": "12.50", "1e3": "1e3", "-0.10": "-0.10", '"1000.0"': "1000.0", '"1E3"': "1E3", "123456789012345678901234567890": "123456789012345678901234567890"}
    rows = [(f'{{"event_time": "x", "event_id" : {given}, "note": "12.5"}}', kept) for given, kept in texts.items()]
    got = decode_messages(spark.createDataFrame(rows, "payload string, kept string"), keep=("kept",)).collect()
    assert [r.event_id for r in got] == [r.kept for r in got]
