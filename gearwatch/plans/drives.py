"""Jobs over cars' drives and their lasting history: trips, risky manoeuvres, frozen
sensors, drivetrain faults, ageing clocks and engines, and the archive of readings."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import ntz_epoch_micros
from gearwatch.functions.rules import expected_gear
from gearwatch.operators import drives as d
from gearwatch.operators import health
from gearwatch.operators.compaction import compact_speeds
from gearwatch.operators.decode import decode_messages, with_event_ts
from gearwatch.operators.enrich import join_colors, join_models
from gearwatch.operators.followup import alert_outcomes, heard_intervals, join_intervals, silences
from gearwatch.operators.quality import dedupe_readings, validate_messages
from gearwatch.operators.timeline import as_of
from gearwatch.operators.warning import alert_risks
from gearwatch.plans.inputs import Inputs, spread
from gearwatch.session import materialize, scratch_path
from gearwatch.sources.tables import append_new, read_table
from gearwatch.streaming.sinks import MergedTable


def _readings(spark: SparkSession, root: str, table: str, *more: str) -> DataFrame:
    """Readings of a topic once per event id, with car and event time known."""
    messages = spread(read_table(spark, root, table), "msg_offset")
    readings = with_event_ts(dedupe_readings(decode_messages(messages, keep=("msg_offset", *more))))
    readings = readings.where("car_id IS NOT NULL AND event_ts IS NOT NULL")
    return materialize(readings.select("car_id", "event_ts", "event_id", "speed", "rpm", "gear", *more), table.split("_")[0])


def _drive_readings(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root, "drive_messages")


def driver_logbook(spark: SparkSession, root: str) -> DataFrame:
    """Trips per car, split by gaps over 5 minutes, with driver, distance and alerts."""
    return d.logbook(_drive_readings(spark, root), read_table(spark, root, "car_versions"))


def drivetrain_anomalies(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    """Readings whose rpm is far from the car's normal for its speed and gear, to
    find slipping clutches and faulty sensors."""
    return d.rpm_anomalies(_drive_readings(spark, root), limit)


def stuck_sensor_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of readings in which a moving car repeats its speed, rpm and gear, to
    find frozen sensors."""
    return d.stuck_runs(_drive_readings(spark, root))


def silent_cars(spark: SparkSession, root: str, limit: str = "30 minutes") -> DataFrame:
    """Times in which a car sent nothing for longer than ``limit``, to find parked cars,
    dead units and accidents."""
    messages = spread(read_table(spark, root, "drive_messages"), "msg_offset")
    heard = heard_intervals(with_event_ts(decode_messages(messages, keep=("ingest_time",))), limit)
    return silences(materialize(join_intervals(heard, limit), "heard"), limit)


def alert_follow_ups(spark: SparkSession, root: str, limit: str = "10 minutes") -> DataFrame:
    """Each alert with the time at which its car came to a stop, if within ``limit``."""
    return alert_outcomes(_drive_readings(spark, root), limit)


def risky_manoeuvres(spark: SparkSession, root: str) -> DataFrame:
    """Drives in which a car speeds up sharply, raises an alert, then brakes hard, for
    driver coaching."""
    return d.risky_manoeuvres(_drive_readings(spark, root), read_table(spark, root, "car_versions"))


def clock_drift_per_car(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How far each car's clock is off and how fast it drifts. Also writes the readings
    with their corrected event times."""
    readings = _readings(spark, root, "health_messages", "ingest_time")
    lines = materialize(health.clock_lines(readings), "clock-lines")
    health.correct_times(readings, lines).write.mode("errorifexists").parquet(folder or scratch_path(spark, "corrected-readings"))
    return lines


def wear_onset_per_car(spark: SparkSession, root: str) -> DataFrame:
    """Cars whose engine has begun to turn faster or slower than normal for the same
    speed, and since when, to plan their service."""
    return health.wear_onsets(_readings(spark, root, "health_messages"))


def compact_speed_curves(spark: SparkSession, root: str, error: int = 2, folder: str | None = None) -> DataFrame:
    """Keep, in a lasting table, only the readings needed to restore each trip's speed to
    within ``error`` km/h, and return the table.

    Trips whose readings are read again are decided anew, so a repeated run stores each
    once and a trip that has grown is replaced whole. Other stored trips stay, also when
    their raw messages are gone. Each run writes a new version of the table and leaves
    the earlier ones.
    """
    readings = _drive_readings(spark, root)

    def merge(kept: DataFrame, stored: DataFrame | None) -> DataFrame:
        return kept if stored is None else kept.unionByName(stored.join(readings.select("event_id"), "event_id", "left_anti"))

    table = MergedTable(folder or scratch_path(spark, "speed-curves"), merge)
    table(compact_speeds(readings, error), time.time_ns())
    return table.read(spark)


def alert_early_warning(spark: SparkSession, root: str) -> DataFrame:
    """How likely each newer reading is to lead to an alert within a minute, learnt from
    the older half of the time covered, to warn drivers in time."""
    return alert_risks(_drive_readings(spark, root))


def archive_enriched_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Add valid readings to a history stored by day, each with the driver, model
    and colour its car had at that moment, and return the history."""
    inp = Inputs(spark, root)
    valid = with_event_ts(dedupe_readings(validate_messages(inp.messages).where("is_valid")))
    valid = materialize(valid.drop("msg_offset", "is_valid", "reason"), "valid")
    dated = as_of(valid, ntz_epoch_micros(F.col("event_ts")), inp.table("car_versions"),
                  ["driver_id", "model_id", "color_id"])
    history = join_colors(join_models(dated, inp.models), inp.colors).select(
        F.to_date("event_ts").alias("event_date"), "event_id", "event_time", "car_id", "speed", "rpm", "gear",
        F.col("driver_id").cast("string").alias("driver_id"), F.col("car_brand").alias("brand_name"),
        F.col("car_model").alias("model_name"), "color_name", expected_gear(F.col("speed")).alias("expected_gear"))
    return append_new(history, folder or scratch_path(spark, "history"), "event_id", "event_date")
