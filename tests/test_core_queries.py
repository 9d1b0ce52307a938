"""Core batch jobs compared with reference SQL at two scales."""

import pytest
from pyspark.sql import functions as F

from gearwatch.plans import core
from gearwatch.plans import reference_sql as sql
from tests.oracle import assert_same

CASES = [
    (core.publish_car_models, sql.PUBLISHED_CAR_MODELS),
    (core.publish_car_colors, sql.PUBLISHED_CAR_COLORS),
    (core.decode_sensor_messages, sql.DECODED_MESSAGES),
    (core.join_readings_to_cars, sql.READINGS_JOINED_TO_CARS),
    (core.join_models, sql.READINGS_JOINED_TO_MODELS),
    (core.join_colors, sql.READINGS_JOINED_TO_COLORS),
    (core.expected_gear, sql.EXPECTED_GEARS),
    (core.enrich_readings, sql.ENRICHED_READINGS),
    (core.encode_enriched_json, sql.ENCODED_ENRICHED_JSON),
    (core.detect_alerts, sql.ALERTS),
    (core.detect_alerts_custom_thresholds, sql.ALERTS_CUSTOM_THRESHOLDS),
    (core.tumbling_window_assignment, sql.WINDOW_ASSIGNMENT_PER_MINUTE),
    (core.alert_summary_per_minute, sql.ALERT_SUMMARY_PER_MINUTE),
    (core.alert_summary_per_hour, sql.ALERT_SUMMARY_PER_HOUR),
    (core.alert_summary_per_day, sql.ALERT_SUMMARY_PER_DAY),
    (core.alert_count_per_minute, sql.ALERT_COUNT_PER_MINUTE),
    (core.alert_color_counts_per_hour, sql.ALERT_COLOR_COUNTS_PER_HOUR),
    (core.alert_peak_metrics_per_hour, sql.ALERT_PEAK_METRICS_PER_HOUR),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, query):
    assert assert_same(job(spark, sf_mid), sf_mid, query) > 0


@pytest.mark.parametrize("job,query", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, job, query):
    root = f"{data_dir}/odd"
    assert_same(job(spark, root), root, query)


def test_processing_time_is_one_value_within_the_run(spark, sf_small):
    import datetime as dt

    from pyspark.sql import functions as F

    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    df = core.stamp_processing_time(spark, sf_small)
    stats = df.agg(F.count("*"), F.countDistinct("processing_time"), F.min("processing_time"),
                   F.count("processing_time")).first()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert stats[0] == stats[3] > 0 and stats[1] == 1
    stamp = stats[2]
    if stamp.tzinfo is None:
        stamp = stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert before <= stamp <= after


@pytest.mark.parametrize("hot", [False, True], ids=["shuffle_join", "shuffle_join_with_hot_split"])
def test_enrichment_without_broadcast_matches(spark, sf_mid, monkeypatch, hot):
    from gearwatch.operators import enrich as enrich_ops
    from gearwatch.operators.decode import decode_messages
    from gearwatch.plans.inputs import Inputs

    monkeypatch.setattr(enrich_ops, "BROADCAST_MAX_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inp = Inputs(spark, sf_mid)
        readings = decode_messages(inp.messages, keep=("msg_offset", "ingest_time"))
        hot_cars = None
        if hot:
            top = readings.groupBy("car_id").count().orderBy(F.desc("count")).limit(2).collect()
            hot_cars = [r.car_id for r in top if r.car_id is not None]
        df = enrich_ops.enrich(readings, inp.cars, inp.models, inp.colors, hot_cars=hot_cars)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert assert_same(df, sf_mid, sql.ENRICHED_READINGS) > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
