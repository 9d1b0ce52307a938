"""Topic and dimension sources: option building for Kafka (not run against a
broker here), folder topics that keep message text byte for byte, and
dimension folders that are replaced whole."""

import pytest

from gearwatch.operators.synthesis import synthesize_fleet
from gearwatch.sources import topics
from gearwatch.sources.tables import publish_dimension
from gearwatch.sources.topics import Topic


def test_kafka_options():
    t = Topic(name="sensors-sample", bootstrap="broker:9092", kafka_options={"kafka.security.protocol": "SSL"})
    src = t.source_options(max_per_trigger=500)
    assert src == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "sensors-sample",
                   "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "500",
                   "kafka.security.protocol": "SSL"}
    sink = t.sink_options("/ckpt")
    assert sink == {"checkpointLocation": "/ckpt", "kafka.bootstrap.servers": "broker:9092",
                    "topic": "sensors-sample", "kafka.security.protocol": "SSL"}


def test_folder_topic_options():
    t = Topic.in_folder("/topics/raw")
    assert t.name == "raw" and not t.is_kafka
    assert t.source_options(max_per_trigger=2) == {"maxFilesPerTrigger": "2"}
    assert t.sink_options("/ck") == {"checkpointLocation": "/ck", "path": "/topics/raw"}
    with pytest.raises(ValueError):
        Topic(name="x")
    with pytest.raises(ValueError):
        t.source_options(starting="latest")


def test_folder_topic_keeps_text_exactly(spark, tmp_path):
    # Made-up payloads: pretty-printed JSON over lines, control characters, a long junk text.
    texts = ['{\n  "speed": 1\n}', "tab\tand\x01ctrl", "x" * 200_000, "", None, "Ünïcødé ✓"]
    t = Topic.in_folder(str(tmp_path / "t"))
    topics.publish(spark.createDataFrame([(x,) for x in texts], "value string"), t)
    got = [r.value for r in topics.read_batch(spark, t).collect()]
    assert sorted(got, key=repr) == sorted(texts, key=repr)


def test_dimension_is_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "dims" / "cars")
    publish_dimension(synthesize_fleet(spark, 30, seed=1), path)
    again = publish_dimension(synthesize_fleet(spark, 30, seed=1), path)
    assert again.count() == 30


def test_standard_lookups(spark):
    from gearwatch.sources.lookups import standard_car_colors, standard_car_models

    models = standard_car_models(spark)
    colors = standard_car_colors(spark)
    assert dict(models.dtypes) == {"model_id": "int", "car_brand": "string", "car_model": "string"}
    assert models.count() == 7 and models.select("car_brand").distinct().count() == 4
    assert colors.count() == 7 and colors.filter("color_name = 'Silver'").count() == 0


def test_command_line_lists_and_runs(spark, sf_small, tmp_path, capsys):
    from gearwatch.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "alert_summary_per_minute" in listed and "dedupe_readings" in listed
    out = str(tmp_path / "summary")
    assert main(["run", "alert_summary_per_day", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_a_folder_topic_takes_one_kind_of_writer(spark, tmp_path):
    batch, streamed = Topic.in_folder(str(tmp_path / "batch")), Topic.in_folder(str(tmp_path / "streamed"))
    rows = spark.createDataFrame([("a",), ("b",)], "value string")
    topics.publish(rows, batch)
    topics.write_stream(topics.read_stream(spark, batch), streamed, str(tmp_path / "c1")).trigger(availableNow=True).start().awaitTermination()
    assert topics.read_batch(spark, streamed).count() == 2
    with pytest.raises(ValueError):
        topics.publish(rows, streamed)
    with pytest.raises(ValueError):
        topics.write_stream(topics.read_stream(spark, streamed), batch, str(tmp_path / "c2"))
    topics.publish(rows, batch)
    assert topics.read_batch(spark, batch).count() == 4
