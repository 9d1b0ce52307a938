"""The core flow as batch jobs: publish dimensions, decode, enrich, detect,
and summarise alerts over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.codec import encode_json
from gearwatch.functions.eventtime import event_timestamp, window_bounds
from gearwatch.functions.rules import expected_gear as expected_gear_of
from gearwatch.operators.alerts import detect_alerts as detect, stamp_processing_time as stamp
from gearwatch.operators.alerts import summarize_alerts
from gearwatch.operators.enrich import ENRICHED_OUTPUT, join_cars, join_colors as join_colors_op
from gearwatch.operators.enrich import join_models as join_models_op
from gearwatch.plans.inputs import Inputs
from gearwatch.session import scratch_path
from gearwatch.sources.tables import publish_dimension


def publish_car_models(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the model lookup as a dimension folder and read it back."""
    models = Inputs(spark, root).models.select(
        F.col("model_id").cast("int"), "car_brand", "car_model"
    )
    return publish_dimension(models, target or scratch_path(spark, "dims/car_models"))


def publish_car_colors(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the colour lookup as a dimension folder and read it back."""
    colors = Inputs(spark, root).colors.select(F.col("color_id").cast("int"), "color_name")
    return publish_dimension(colors, target or scratch_path(spark, "dims/car_colors"))


def decode_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every raw message parsed into the six reading fields."""
    return Inputs(spark, root).decoded()


def join_readings_to_cars(spark: SparkSession, root: str) -> DataFrame:
    """First lookup hop: each reading with its car's driver, model and colour ids."""
    inp = Inputs(spark, root)
    joined = join_cars(inp.decoded(keep=("msg_offset",)), inp.cars)
    return joined.select("msg_offset", "car_id", "driver_id", "model_id", "color_id")


def join_models(spark: SparkSession, root: str) -> DataFrame:
    """Second lookup hop: brand and model names by the car's model id."""
    inp = Inputs(spark, root)
    hop1 = join_cars(inp.decoded(keep=("msg_offset",)), inp.cars)
    return join_models_op(hop1, inp.models).select("msg_offset", "model_id", "car_brand", "car_model")


def join_colors(spark: SparkSession, root: str) -> DataFrame:
    """Second lookup hop: colour name by the car's colour id."""
    inp = Inputs(spark, root)
    hop1 = join_cars(inp.decoded(keep=("msg_offset",)), inp.cars)
    return join_colors_op(hop1, inp.colors).select("msg_offset", "color_id", "color_name")


def expected_gear(spark: SparkSession, root: str, band: int = 30) -> DataFrame:
    """The gear each reading's speed calls for."""
    d = Inputs(spark, root).decoded(keep=("msg_offset",))
    return d.select("msg_offset", "speed", expected_gear_of(F.col("speed"), band).alias("expected_gear"))


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings in the eleven-column enriched form."""
    return Inputs(spark, root).enriched()


def encode_enriched_json(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings as the compact JSON messages of the enriched topic."""
    return Inputs(spark, root).enriched().select(encode_json(ENRICHED_OUTPUT).alias("value"))


def detect_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings that are alerts under the default thresholds."""
    return Inputs(spark, root).alerts()


def detect_alerts_custom_thresholds(spark: SparkSession, root: str, min_speed: int = 100,
                                    min_rpm: int = 5000, band: int = 25) -> DataFrame:
    """Alerts under caller-chosen thresholds and gear band."""
    return detect(Inputs(spark, root).enriched(), min_speed=min_speed, min_rpm=min_rpm, band=band)


def stamp_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded reading with the time its batch is processed."""
    return stamp(Inputs(spark, root).decoded(keep=("msg_offset",))).select("msg_offset", "processing_time")


def tumbling_window_assignment(spark: SparkSession, root: str, duration: str = "1 minute") -> DataFrame:
    """Each reading's epoch-aligned event-time window."""
    d = Inputs(spark, root).decoded(keep=("msg_offset",))
    start, end = window_bounds(event_timestamp(F.col("event_time")), duration)
    return d.select("msg_offset", "event_time", start.alias("window_start"), end.alias("window_end"))


def alert_summary(spark: SparkSession, root: str, duration: str) -> DataFrame:
    """The full alert summary per event-time window of ``duration``."""
    return summarize_alerts(Inputs(spark, root).alerts(), duration)


def alert_summary_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Alert count, black/white/silver counts and peaks per event-time minute."""
    return alert_summary(spark, root, "1 minute")


def alert_summary_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The alert summary per event-time hour."""
    return alert_summary(spark, root, "1 hour")


def alert_summary_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The alert summary per event-time day."""
    return alert_summary(spark, root, "1 day")


def alert_count_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Number of alerts per event-time minute."""
    return summarize_alerts(Inputs(spark, root).alerts(), "1 minute", colors=None, peaks=None)


def alert_color_counts_per_hour(spark: SparkSession, root: str,
                                colors: tuple[str, ...] = ("Black", "White", "Silver")) -> DataFrame:
    """Alerts of chosen colours per event-time hour."""
    return summarize_alerts(Inputs(spark, root).alerts(), "1 hour", colors=colors, peaks=None, count_rows=False)


def alert_peak_metrics_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Peak speed, gear and rpm of alerts per event-time hour."""
    return summarize_alerts(Inputs(spark, root).alerts(), "1 hour", colors=None, count_rows=False)
