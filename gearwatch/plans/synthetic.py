"""Load-test data: a stand-in fleet published as the cars dimension, and
stand-in readings published as JSON messages on the raw topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.codec import encode_json
from gearwatch.operators import synthesis
from gearwatch.operators.decode import decode_messages
from gearwatch.plans.inputs import Inputs
from gearwatch.schemas import READING_FIELDS
from gearwatch.session import scratch_path
from gearwatch.sources import topics
from gearwatch.sources.tables import publish_dimension
from gearwatch.sources.topics import Topic


def synthesize_fleet(spark: SparkSession, root: str, n: int = 20, seed: int = 0,
                     target: str | None = None) -> DataFrame:
    """A fleet of ``n`` cars, published as the cars dimension and read back.

    Model and colour ids are drawn from 1..7. It is an error if a lookup under
    ``root`` lacks one of these keys.
    """
    inp = Inputs(spark, root)
    for lookup, key in ((inp.models, "model_id"), (inp.colors, "color_id")):
        found = {r[key] for r in lookup.where(F.col(key).between(1, 7)).select(key).distinct().collect()}
        if missing := set(range(1, 8)) - found:
            raise ValueError(f"the lookup has no {key} {sorted(missing)}")
    fleet = synthesis.synthesize_fleet(spark, n, seed)
    return publish_dimension(fleet, target or scratch_path(spark, "dims/cars"))


def synthesize_sensor_stream(spark: SparkSession, root: str, ticks: int = 500,
                             start: dt.datetime = dt.datetime(2024, 3, 4), spacing_seconds: float = 2.0,
                             seed: int = 0, topic: Topic | None = None) -> DataFrame:
    """``ticks`` readings per fleet row under ``root``, published as JSON
    messages on the raw topic; returns the topic's messages decoded."""
    topic = topic or Topic.in_folder(scratch_path(spark, "topics/sensors"))
    readings = synthesis.synthesize_readings(Inputs(spark, root).cars, ticks, start, spacing_seconds, seed)
    topics.publish(readings.select(encode_json(READING_FIELDS).alias("value")), topic)
    return decode_messages(topics.read_batch(spark, topic), payload="value", keep=())
