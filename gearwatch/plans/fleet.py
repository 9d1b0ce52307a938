"""Fleet analytics jobs: per-car and per-driver alert views, alert rates by
model and colour, time-windowed counts, bursts and streaks, and approximate
summaries for very large fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import event_timestamp, window_bounds
from gearwatch.functions.rules import expected_gear
from gearwatch.operators import fleet as f
from gearwatch.operators.alerts import summary_measures
from gearwatch.operators.quality import dedupe_readings as dedupe
from gearwatch.plans.inputs import Inputs
from gearwatch.session import materialize


def latest_reading_per_car(spark: SparkSession, root: str) -> DataFrame:
    """Each car's most recent reading by event time."""
    return f.latest_per_car(Inputs(spark, root).decoded(keep=("msg_offset",)))


def car_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per car: messages, distinct events, first and last event time."""
    return f.activity_span(Inputs(spark, root).decoded(keep=()))


def expected_gear_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How often each expected gear occurs and how often the gear matches."""
    return f.gear_distribution(Inputs(spark, root).decoded(keep=()))


def alerts_per_car(spark: SparkSession, root: str) -> DataFrame:
    """Per car: alerts, distinct events, peak speed and rpm while alerting."""
    return f.alerts_by_car(Inputs(spark, root).alerts())


def top_alerting_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The ten drivers with the most alerts."""
    return f.top_drivers(Inputs(spark, root).alerts(), 10)


def driver_daily_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per driver per event-time day."""
    return f.driver_days(Inputs(spark, root).alerts())


def alert_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Readings, alerts and alert share per brand and model."""
    return f.alert_rate(Inputs(spark, root).enriched(), "brand_name", "model_name")


def alert_rate_by_color(spark: SparkSession, root: str) -> DataFrame:
    """Readings, alerts and alert share per colour name."""
    return f.alert_rate(Inputs(spark, root).enriched(), "color_name")


def hourly_alerts_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and peak speed per brand per event-time hour."""
    return f.hourly_by_brand(Inputs(spark, root).alerts())


def sliding_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and distinct cars over 5-minute windows sliding by 1 minute."""
    return f.sliding_counts(Inputs(spark, root).alerts())


def alert_sessions_per_car(spark: SparkSession, root: str) -> DataFrame:
    """Each car's alerts grouped into bursts split by gaps over 5 minutes."""
    alerts = Inputs(spark, root).alerts().select("car_id", "event_time")
    return f.sessions(materialize(alerts))


def alert_streaks_per_car(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more consecutive alerting readings per car."""
    readings = dedupe(Inputs(spark, root).decoded(keep=("msg_offset",)))
    readings = readings.select("car_id", "event_id", "event_time", "speed", "rpm", "gear",
                               expected_gear(F.col("speed"), 30).alias("expected_gear"))
    return f.streaks(materialize(readings), 3)


def gear_mismatch_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Alerts by engaged gear against expected gear."""
    return f.gear_mismatches(Inputs(spark, root).alerts())


def speed_histogram_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Readings per brand, model and 10 km/h speed bucket."""
    return f.speed_histogram(Inputs(spark, root).enriched())


def exact_distinct_alerting_cars_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and exact distinct alerting cars per event-time hour."""
    return f.distinct_alerting_cars(Inputs(spark, root).alerts())


def approx_distinct_alerting_cars_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and estimated distinct alerting cars per event-time hour."""
    return f.distinct_alerting_cars(Inputs(spark, root).alerts(), approximate=True)


def approx_rpm_quantiles_by_gear(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rpm median, p90 and p99 per engaged gear."""
    return f.rpm_quantiles(Inputs(spark, root).decoded(keep=()))


def approx_heavy_hitter_cars(spark: SparkSession, root: str) -> DataFrame:
    """Cars sending an outsized share of all messages (the hot keys)."""
    per_car = f.messages_per_car(Inputs(spark, root).decoded(keep=()))
    return f.heavy_hitters_from_counts(materialize(per_car))


def alert_rate_by_car(spark: SparkSession, root: str) -> DataFrame:
    """Readings, alerts and alert share per car id, to single out cars (and
    their drivers) that raise alerts far more often than the fleet."""
    return f.alert_rate(Inputs(spark, root).enriched(), "car_id")


def idle_runs_per_car(spark: SparkSession, root: str) -> DataFrame:
    """Runs of two or more consecutive standing-still readings per car, to
    measure idling and parking time."""
    readings = dedupe(Inputs(spark, root).decoded(keep=("msg_offset",)))
    return f.idle_runs(materialize(readings.select("car_id", "event_id", "event_time", "speed")), 2)


def alert_summary_by_model_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The alert summary per event-time hour, split by brand and model."""
    a = Inputs(spark, root).alerts()
    a = a.withColumn("event_ts", event_timestamp(F.col("event_time"))).filter("event_ts IS NOT NULL")
    start, end = window_bounds(F.col("event_ts"), "1 hour")
    g = a.groupBy(start.alias("window_start"), end.alias("window_end"), "brand_name", "model_name")
    return g.agg(*summary_measures())
