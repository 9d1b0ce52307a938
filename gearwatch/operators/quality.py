"""Data-quality operators over raw messages and the fleet dimension.

They make the topic's dirt visible instead of letting it pass silently:
unreadable payloads, missing fields, bad clocks, repeated deliveries, late
arrivals, unknown or doubly registered cars, and values a sensor cannot
report. Every one is a set of joins and grouped aggregates that Spark runs
with map-side partial aggregation, so a hot car or a hot minute reaches the
shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import event_timestamp, ntz_epoch_micros, window_bounds
from gearwatch.functions.rules import out_of_range_fields
from gearwatch.operators.decode import decode_messages
from gearwatch.operators.enrich import bounded_broadcast

REASON_NOT_OBJECT = "not_json_object"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_EVENT_TIME = "bad_event_time"

READING_COLUMNS = ("event_id", "event_time", "car_id", "speed", "rpm", "gear")


def arrival_lag_seconds(ingest_time: Column, event_ts: Column) -> Column:
    """Broker ingest time minus event time (read as UTC), in seconds with
    microsecond fractions; negative when the car's clock runs ahead."""
    return (F.unix_micros(ingest_time) - ntz_epoch_micros(event_ts)) / F.lit(1_000_000.0)


def validate_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Decoded messages with ``reason`` (first failed check, or null) and
    ``is_valid``. Checks, in order: the payload is a JSON object; all six
    fields decode; event_time has the strict event-time form."""
    decoded = decode_messages(messages, keep=keep, is_object="_is_object")
    missing = F.lit(False)
    for c in READING_COLUMNS:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(~F.col("_is_object"), F.lit(REASON_NOT_OBJECT))
        .when(missing, F.lit(REASON_MISSING_FIELD))
        .when(event_timestamp(F.col("event_time")).isNull(), F.lit(REASON_BAD_EVENT_TIME))
    )
    return decoded.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull()).drop("_is_object")


def split_valid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) raw messages; the invalid ones carry ``reason``."""
    cols = messages.columns
    checked = validate_messages(messages, keep=tuple(cols))
    valid = checked.filter(F.col("is_valid")).select(*cols)
    invalid = checked.filter(~F.col("is_valid")).select(*cols, "reason")
    return valid, invalid


def quarantine(messages: DataFrame, folder: str) -> DataFrame:
    """Write invalid messages with their reason to the new Parquet ``folder`` and
    return the valid messages for the next stage. A folder that exists already is
    refused, so that a second run cannot double it."""
    valid, invalid = split_valid(messages)
    invalid.write.parquet(folder)
    return valid


def dedupe_readings(decoded: DataFrame) -> DataFrame:
    """One reading per non-null event_id, the copy with the smallest offset.

    Copies of a reading share the event_id, so the shuffle is on event_id and
    no car or minute can concentrate it; the ranking runs inside each key.
    """
    first = Window.partitionBy("event_id").orderBy(F.col("msg_offset").asc())
    return (
        decoded.filter(F.col("event_id").isNotNull())
        .withColumn("_copy", F.row_number().over(first))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def redelivered(messages: DataFrame) -> DataFrame:
    """Event ids carried by two or more messages, with copies, distinct
    payload texts, offset and ingest-time spans.

    Payload texts are compared through their SHA-256 digests, so the
    distinct count shuffles 32 bytes per message instead of the text (which
    may run to hundreds of kilobytes); equal digests of different texts would
    need a SHA-256 collision.
    """
    d = decode_messages(messages, keep=("msg_offset", "ingest_time", "payload"))
    d = d.withColumn("payload_digest", F.sha2(F.col("payload"), 256))
    g = d.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("payload_digest").alias("distinct_payloads"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )
    spread = (F.unix_micros("last_ingest") - F.unix_micros("first_ingest")) / F.lit(1_000_000.0)
    return g.filter(F.col("copies") >= 2).withColumn("spread_seconds", spread)


def late_readings(decoded: DataFrame, duration: str = "1 hour", late_after_seconds: float = 60.0) -> DataFrame:
    """Per event-time window: readings, late ones (lag above the limit),
    early ones (negative lag) and the largest lag in seconds."""
    ts = event_timestamp(F.col("event_time"))
    d = decoded.withColumn("event_ts", ts).filter(F.col("event_ts").isNotNull())
    d = d.withColumn("lag", arrival_lag_seconds(F.col("ingest_time"), F.col("event_ts")))
    start, _ = window_bounds(F.col("event_ts"), duration)
    return d.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lag") > late_after_seconds, 1)).alias("late_readings"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early_readings"),
        F.max("lag").alias("max_lag_seconds"),
    )


def ingest_lag_quantiles(decoded: DataFrame, duration: str = "1 hour",
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per ingest-time window: message count and approximate lag quantiles.

    ``percentile_approx`` keeps a bounded sketch per group and task, so the
    cost does not grow with the number of messages in an hour; its rank error
    is at most 1/accuracy of the group.
    """
    ts = event_timestamp(F.col("event_time"))
    d = decoded.withColumn("event_ts", ts).filter(F.col("event_ts").isNotNull())
    d = d.withColumn("lag", arrival_lag_seconds(F.col("ingest_time"), F.col("event_ts")))
    g = d.groupBy(F.window("ingest_time", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100):d}_lag_s" for q in quantiles]
    return g.select(
        F.col("w.start").alias("window_start"),
        "messages",
        *[F.col("q")[i].alias(n) for i, n in enumerate(names)],
    )


def enrichment_misses(enriched_flags: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per event-time window (null for readings without an event time):
    enriched rows and how many lacked a car, a model or a colour."""
    start, _ = window_bounds(event_timestamp(F.col("event_time")), duration)
    return enriched_flags.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count(F.when(~F.col("has_car"), 1)).alias("unknown_car"),
        F.count(F.when(F.col("has_car") & ~F.col("has_model"), 1)).alias("unknown_model"),
        F.count(F.when(F.col("has_car") & ~F.col("has_color"), 1)).alias("unknown_color"),
    )


def unknown_cars(decoded: DataFrame, cars: DataFrame) -> DataFrame:
    """Car ids that send readings but have no fleet row, with volumes."""
    fleet = bounded_broadcast(cars.select(F.col("car_id").cast("long").alias("_k")).distinct())
    d = decoded.filter(F.col("car_id").isNotNull())
    missing = d.join(fleet, d["car_id"].cast("long") == fleet["_k"], "left_anti")
    return missing.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("event_id").alias("distinct_events"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )


FLEET_ISSUES = (
    "duplicate_car_id",
    "repeated_row",
    "unknown_model",
    "unknown_color",
    "missing_color",
    "missing_driver",
)


def fleet_issues(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Exactly one row per issue in ``FLEET_ISSUES``: affected fleet rows and
    distinct car ids among them, zeros included.

    Repeats are found by grouping (per car id, per full row) rather than by
    windows, so a car id or a row repeated many times is reduced inside each
    task before the shuffle.
    """
    cols = ["car_id", "driver_id", "model_id", "color_id"]
    per_id = cars.groupBy("car_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    dup = per_id.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("cars"))
    per_row = cars.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    rep = per_row.agg(F.sum("n").alias("rows"), F.countDistinct("car_id").alias("cars"))
    m = bounded_broadcast(models.select(F.col("model_id").cast("long").alias("_mk")).distinct())
    c = bounded_broadcast(colors.select(F.col("color_id").cast("long").alias("_ck")).distinct())
    looked = (cars.join(m, F.col("model_id") == F.col("_mk"), "left")
              .join(c, F.col("color_id") == F.col("_ck"), "left"))
    flags = {
        "unknown_model": F.col("_mk").isNull(),
        "unknown_color": F.col("color_id").isNotNull() & F.col("_ck").isNull(),
        "missing_color": F.col("color_id").isNull(),
        "missing_driver": F.col("driver_id").isNull(),
    }
    aggs = []
    for name, flag in flags.items():
        aggs.append(F.count(F.when(flag, 1)).alias(f"r_{name}"))
        aggs.append(F.countDistinct(F.when(flag, F.col("car_id"))).alias(f"c_{name}"))
    per_row_flags = looked.agg(*aggs)
    stack = ", ".join(f"'{n}', r_{n}, c_{n}" for n in flags)
    flagged = per_row_flags.selectExpr(f"stack({len(flags)}, {stack}) AS (issue, affected_rows, affected_cars)")
    repeats = [
        dup.select(F.lit("duplicate_car_id").alias("issue"), F.coalesce("rows", F.lit(0)).alias("affected_rows"),
                   F.col("cars").alias("affected_cars")),
        rep.select(F.lit("repeated_row").alias("issue"), F.coalesce("rows", F.lit(0)).alias("affected_rows"),
                   F.col("cars").alias("affected_cars")),
    ]
    return repeats[0].unionByName(repeats[1]).unionByName(flagged)


def duplicate_ids(cars: DataFrame, decoded: DataFrame) -> DataFrame:
    """Car ids on two or more fleet rows: rows, distinct versions, readings
    and the enriched rows the fan-out produces (readings x rows)."""
    dup = (
        cars.groupBy(F.col("car_id").cast("long").alias("car_id"))
        .agg(
            F.count(F.lit(1)).alias("cars_rows"),
            F.countDistinct(F.struct("driver_id", "model_id", "color_id")).alias("distinct_versions"),
        )
        .filter(F.col("cars_rows") >= 2)
    )
    per_car = (
        decoded.filter(F.col("car_id").isNotNull())
        .groupBy(F.col("car_id").cast("long").alias("_k"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    out = dup.join(per_car, dup["car_id"] == per_car["_k"], "left").drop("_k")
    readings = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    return out.select(
        "car_id", "cars_rows", "distinct_versions", readings.alias("readings"),
        (readings * F.col("cars_rows")).alias("enriched_rows"),
    )


def out_of_range(decoded: DataFrame) -> DataFrame:
    """Readings with a speed, rpm or gear outside what a sensor reports,
    naming the offending fields in order."""
    fields = out_of_range_fields(F.col("speed"), F.col("rpm"), F.col("gear"))
    return decoded.withColumn("fields", fields).filter(F.col("fields") != "")


def ingest_throughput(messages: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per ingest-time window: messages, unreadable ones and distinct cars."""
    checked = validate_messages(messages, keep=("ingest_time",))
    g = checked.groupBy(F.window("ingest_time", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason") == REASON_NOT_OBJECT, 1)).alias("not_json_object"),
        F.countDistinct("car_id").alias("distinct_cars"),
    )
    return g.select(F.col("w.start").alias("window_start"), "messages", "not_json_object", "distinct_cars")


def clock_skew(decoded: DataFrame, ahead_only: bool = True) -> DataFrame:
    """Per car: readings with an event time, how many carry an event time
    after their arrival at the broker (the car's clock runs ahead), and the
    largest such lead in seconds. With ``ahead_only`` only cars with at least
    one early reading are listed."""
    d = decoded.filter(F.col("car_id").isNotNull())
    d = d.withColumn("event_ts", event_timestamp(F.col("event_time"))).filter(F.col("event_ts").isNotNull())
    lead = -arrival_lag_seconds(F.col("ingest_time"), F.col("event_ts"))
    g = d.withColumn("_lead", lead).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_lead") > 0, 1)).alias("early_readings"),
        F.max(F.when(F.col("_lead") > 0, F.col("_lead"))).alias("max_lead_seconds"),
    )
    return g.filter(F.col("early_readings") > 0) if ahead_only else g


def partition_health(decoded: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per broker partition: messages, unreadable ones (no event time),
    late and early arrivals, the worst lag, and the offset range seen."""
    ts = event_timestamp(F.col("event_time"))
    lag = arrival_lag_seconds(F.col("ingest_time"), ts)
    return decoded.withColumn("_lag", lag).groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_lag").isNull(), 1)).alias("without_event_time"),
        F.count(F.when(F.col("_lag") > late_after_seconds, 1)).alias("late_readings"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("early_readings"),
        F.max("_lag").alias("max_lag_seconds"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
