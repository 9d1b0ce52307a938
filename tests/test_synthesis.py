"""Synthesised fleets and readings: sizes, ranges, independence from
partitioning, and the alert share the uniform draws imply."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gearwatch.operators import synthesis
from gearwatch.plans import synthetic


def test_fleet_is_exact_unique_and_repeatable(spark):
    a = synthesis.synthesize_fleet(spark, 1000, seed=3, num_partitions=1)
    b = synthesis.synthesize_fleet(spark, 1000, seed=3, num_partitions=7)
    c = synthesis.synthesize_fleet(spark, 1000, seed=4)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    s = a.agg(F.count("*"), F.countDistinct("car_id"), F.min("car_id"), F.max("car_id"), F.min("driver_id"),
              F.max("driver_id"), F.min("model_id"), F.max("model_id"), F.min("color_id"), F.max("color_id")).first()
    assert s[0] == s[1] == 1000
    assert 1_000_000 <= s[2] and s[3] <= 9_999_999
    assert 100_000_000 <= s[4] and s[5] <= 999_999_999
    assert (s[6], s[7], s[8], s[9]) == (1, 7, 1, 7)
    assert dict(a.dtypes) == {"car_id": "bigint", "driver_id": "bigint", "model_id": "bigint", "color_id": "bigint"}


def test_fleet_draws_are_uniform(spark):
    f = synthesis.synthesize_fleet(spark, 100_000, seed=1)
    for col in ("model_id", "color_id"):
        shares = [r["count"] / 100_000 for r in f.groupBy(col).count().collect()]
        assert len(shares) == 7 and all(0.13 <= s <= 0.156 for s in shares)
    spread = f.agg(F.min("car_id"), F.max("car_id")).first()
    assert spread[0] < 1_100_000 and spread[1] > 9_900_000


def test_published_fleet_is_replaced_whole(spark, sf_small, tmp_path):
    target = str(tmp_path / "cars")
    synthetic.synthesize_fleet(spark, sf_small, n=50, target=target)
    assert synthetic.synthesize_fleet(spark, sf_small, n=50, target=target).count() == 50


def test_readings_shape_and_alert_share(spark):
    cars = synthesis.synthesize_fleet(spark, 40, seed=2)
    cars = cars.unionByName(cars.limit(1))  # a fleet row present twice reads twice
    r = synthesis.synthesize_readings(cars, 2600, dt.datetime(2024, 3, 4, 0, 0, 0, 500000), 0.25, seed=2)
    n = r.count()
    assert n == 41 * 2600
    assert r.select(F.countDistinct("event_id")).first()[0] == n
    sample = r.limit(50).collect()
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", x.event_id) for x in sample)
    times = {x.event_time for x in r.filter(F.col("event_time").startswith("2024-03-04 00:00:00")).collect()}
    assert times == {"2024-03-04 00:00:00.5", "2024-03-04 00:00:00.75"}
    assert r.filter("event_time = '2024-03-04 00:00:01'").count() == 41
    s = r.agg(F.min("speed"), F.max("speed"), F.min("rpm"), F.max("rpm"), F.min("gear"), F.max("gear")).first()
    assert tuple(s) == (0, 199, 0, 7999, 1, 7)
    alerts = r.filter("speed >= 120 AND rpm >= 6000 AND gear <> CAST(floor((2 * speed + 30) / 60) AS INT)").count()
    assert abs(alerts / n - 3 / 35) <= 0.005


def test_enrichment_keeps_row_count_with_unique_car_ids(spark):
    from gearwatch.functions.codec import encode_json
    from gearwatch.operators.decode import decode_messages
    from gearwatch.operators.enrich import enrich
    from gearwatch.sources.lookups import standard_car_colors, standard_car_models

    fleet = synthesis.synthesize_fleet(spark, 300, seed=9)
    readings = synthesis.synthesize_readings(fleet, 20, dt.datetime(2024, 3, 4), seed=9)
    # Made-up extra messages: a reading of an unknown car and a junk payload.
    extra = spark.createDataFrame([('{"event_id": "x", "car_id": 42, "speed": 150}',), ("junk",)], "value string")
    msgs = readings.select(encode_json(list(readings.columns)).alias("value")).unionByName(extra)
    decoded = decode_messages(msgs, "value", keep=())
    out = enrich(decoded, fleet, standard_car_models(spark), standard_car_colors(spark))
    assert out.count() == decoded.count() == 300 * 20 + 2
    assert out.filter("driver_id IS NULL").count() == 2


def test_many_ticks_of_a_small_fleet_use_several_tasks(spark):
    cars = synthesis.synthesize_fleet(spark, 20)
    readings = synthesis.synthesize_readings(cars, 20_000, dt.datetime(2024, 3, 4), 2.0)
    parts = readings.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 400_000 and len(parts) > 1
    assert readings.agg(F.max("event_time")).first()[0] == "2024-03-04 11:06:38"


def test_fleet_needs_every_model_and_colour(spark, sf_small, tmp_path):
    assert synthetic.synthesize_fleet(spark, sf_small, n=1000).count() == 1000
    for name in ("car_models", "car_colors"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (rows.where("model_id != 3") if name == "car_models" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="model_id"):
        synthetic.synthesize_fleet(spark, str(tmp_path))
