"""Data-quality jobs: message validation and quarantine, de-duplication,
delivery delay, dimension coverage and fleet integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.operators import quality as q
from gearwatch.plans.inputs import Inputs
from gearwatch.session import scratch_path
from gearwatch.sources.topics import Topic, publish


def validate_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every raw message with whether it is a valid reading and, if not, why."""
    v = q.validate_messages(Inputs(spark, root).messages)
    return v.select("msg_offset", "is_valid", "reason")


def quarantine_bad_messages(spark: SparkSession, root: str, folder: str | None = None,
                            passed: Topic | None = None) -> DataFrame:
    """Write invalid messages with their reason to a quarantine folder, publish
    the valid ones on the ``passed`` topic, and return the folder's contents."""
    folder = folder or scratch_path(spark, "quarantine")
    valid = q.quarantine(Inputs(spark, root).messages, folder)
    publish(valid.select(F.col("payload").alias("value"), F.col("topic_partition").alias("partition"),
                         F.col("msg_offset").alias("offset"), F.col("ingest_time").alias("timestamp")),
            passed or Topic.in_folder(scratch_path(spark, "topics/valid")))
    return spark.read.parquet(folder).select("msg_offset", "topic_partition", "ingest_time", "payload", "reason")


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One decoded reading per event id, from its earliest message."""
    d = q.dedupe_readings(Inputs(spark, root).decoded(keep=("msg_offset",)))
    return d.select("msg_offset", "event_id", "event_time", "car_id", "speed", "rpm", "gear")


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered more than once, with copies and arrival spread."""
    return q.redelivered(Inputs(spark, root).messages)


def late_readings_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per event-time hour: readings, late and early arrivals, worst lag."""
    return q.late_readings(Inputs(spark, root).decoded())


def approx_ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest hour: messages and approximate p50/p90/p99 arrival lag."""
    return q.ingest_lag_quantiles(Inputs(spark, root).decoded())


def enrichment_miss_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event-time hour: enriched rows lacking a car, model or colour."""
    return q.enrichment_misses(Inputs(spark, root).enriched_with_flags())


def unknown_car_readings(spark: SparkSession, root: str) -> DataFrame:
    """Car ids that send readings but are missing from the fleet."""
    inp = Inputs(spark, root)
    return q.unknown_cars(inp.decoded(), inp.cars)


def fleet_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each kind of defect in the fleet dimension."""
    inp = Inputs(spark, root)
    return q.fleet_issues(inp.cars, inp.models, inp.colors)


def duplicate_car_ids(spark: SparkSession, root: str) -> DataFrame:
    """Car ids registered more than once and the fan-out they cause."""
    inp = Inputs(spark, root)
    return q.duplicate_ids(inp.cars, inp.decoded(keep=()))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with values outside what a sensor can report."""
    d = q.out_of_range(Inputs(spark, root).decoded(keep=("msg_offset",)))
    return d.select("msg_offset", "car_id", "speed", "rpm", "gear", "fields")


def readings_per_ingest_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute: messages, unreadable ones and distinct cars."""
    return q.ingest_throughput(Inputs(spark, root).messages)


def clock_skew_by_car(spark: SparkSession, root: str) -> DataFrame:
    """Cars whose clocks run ahead of the broker: early readings and lead."""
    return q.clock_skew(Inputs(spark, root).decoded())


def ingest_health_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per broker partition: volume, unreadable, late and early messages."""
    return q.partition_health(Inputs(spark, root).decoded(keep=("msg_offset", "topic_partition", "ingest_time")))
