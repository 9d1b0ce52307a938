"""Streaming jobs on small topics written by the tests: update-mode output,
stream equals batch, and restarts that lose and repeat nothing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from gearwatch.operators.decode import decode_messages
from gearwatch.operators.enrich import enrich
from gearwatch.schemas import CAR_COLORS_SCHEMA, CAR_MODELS_SCHEMA, CARS_SCHEMA
from gearwatch.sources import topics
from gearwatch.sources.topics import Topic
from gearwatch.streaming import jobs

NOW = {"availableNow": True}


def _reading(i, t, car, speed, rpm, gear):
    return json.dumps({"event_id": f"e{i}", "event_time": t, "car_id": car, "speed": speed, "rpm": rpm, "gear": gear})


def _publish(spark, topic, payloads, first_offset=0):
    rows = [(p, 0, first_offset + i, dt.datetime(2024, 3, 4, 12, 0)) for i, p in enumerate(payloads)]
    topics.publish(spark.createDataFrame(rows, "value string, partition int, offset long, timestamp timestamp"),
                   topic)


def _alert_json(t, color, speed, gear, rpm):
    return json.dumps({"event_id": t, "event_time": t, "car_id": 1, "speed": speed, "rpm": rpm, "gear": gear,
                       "color_name": color, "expected_gear": 9})


def _dims(spark):
    cars = spark.createDataFrame([(1, 11, 1, 1), (2, 22, 2, 2), (2, 23, 1, 2)], CARS_SCHEMA)
    models = spark.createDataFrame([(1, "Aa", "A1"), (2, "Bb", None)], CAR_MODELS_SCHEMA)
    colors = spark.createDataFrame([(1, "Black"), (2, "White")], CAR_COLORS_SCHEMA)
    return cars, models, colors


def test_enrichment_stream_equals_batch_across_restart(spark, tmp_path):
    raw, out = Topic.in_folder(str(tmp_path / "raw")), Topic.in_folder(str(tmp_path / "enriched"))
    payloads = [_reading(i, f"2024-03-04 10:00:0{i}", 1 + i % 3, 100 + i * 10, 6500, 1) for i in range(6)]
    payloads += ["junk", None, '{"event_id": "x", "Speed": 130}', payloads[0]]
    cars, models, colors = _dims(spark)
    ckpt = str(tmp_path / "ckpt")
    _publish(spark, raw, payloads[:5])
    jobs.run_to_end(jobs.start_enrichment(spark, raw, cars, models, colors, out, ckpt, NOW, 1))
    _publish(spark, raw, payloads[5:], 5)
    jobs.run_to_end(jobs.start_enrichment(spark, raw, cars, models, colors, out, ckpt, NOW, 1))
    got = sorted(map(tuple, decode_messages(topics.read_batch(spark, out), "value", keep=()).collect()), key=str)
    msgs = spark.createDataFrame([(p,) for p in payloads], "payload string")
    want = enrich(decode_messages(msgs, keep=()), cars, models, colors)
    got_full = sorted(map(tuple, topics.read_batch(spark, out).select(
        F.from_json("value", want.schema).alias("j")).select("j.*").collect()), key=str)
    assert got_full == sorted(map(tuple, want.collect()), key=str)
    assert len(got) == len(payloads) + 2  # car 2 is registered twice
    texts = [r.value for r in topics.read_batch(spark, out).collect()]
    assert texts.count("{}") == 2  # junk and null pass through as empty objects


def test_dedupe_remembers_ids_across_restart(spark, tmp_path):
    raw = Topic.in_folder(str(tmp_path / "raw"))
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    a, b = _reading(1, "2024-03-04 10:00:00", 1, 10, 10, 1), _reading(2, "2024-03-04 10:00:01", 1, 10, 10, 1)
    _publish(spark, raw, [a, b])
    jobs.run_to_end(jobs.start_dedupe(spark, raw, out, ckpt, NOW))
    _publish(spark, raw, [a, "junk"], 2)
    jobs.run_to_end(jobs.start_dedupe(spark, raw, out, ckpt, NOW))
    rows = jobs.read_deduped(spark, out).collect()
    assert sorted((r.event_id, r.msg_offset) for r in rows) == [("e1", 0), ("e2", 1)]


def test_dedupe_keeps_smallest_offset_within_a_batch(spark, tmp_path):
    raw = Topic.in_folder(str(tmp_path / "raw"))
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    copies = [(_reading(1, "2024-03-04 10:00:00", 1, 10, 10, 1), 0, off, dt.datetime(2024, 3, 4))
              for off in (50, 7, 30)]
    df = spark.createDataFrame(copies, "value string, partition int, offset long, timestamp timestamp")
    topics.publish(df.repartition(3), raw)  # copies land in different files and tasks
    jobs.run_to_end(jobs.start_dedupe(spark, raw, out, ckpt, NOW))
    assert [(r.event_id, r.msg_offset) for r in jobs.read_deduped(spark, out).collect()] == [("e1", 7)]


def test_resumed_enrichment_uses_the_new_fleet_for_new_messages_only(spark, tmp_path):
    raw, out = Topic.in_folder(str(tmp_path / "raw")), Topic.in_folder(str(tmp_path / "enriched"))
    cars, models, colors = _dims(spark)
    repainted = cars.withColumn("color_id", F.lit(2))
    for i, fleet in enumerate((cars, repainted)):
        _publish(spark, raw, [_reading(i, f"2024-03-04 10:00:0{i}", 1, 100, 6500, 1)], i)
        jobs.run_to_end(jobs.start_enrichment(spark, raw, fleet, models, colors, out, str(tmp_path / "ckpt"), NOW))
    got = {e["event_id"]: e["color_name"] for e in (json.loads(r.value) for r in topics.read_batch(spark, out).collect())}
    assert got == {"e0": "Black", "e1": "White"}
