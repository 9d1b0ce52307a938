"""The streaming jobs.

Each ``start_*`` function builds the query and returns the started
``StreamingQuery``. ``trigger`` takes the keyword arguments of
``DataStreamWriter.trigger``: the default runs micro-batches back to back;
``{"availableNow": True}`` processes everything present at start and stops,
for catch-up runs and tests; ``{"processingTime": "1 minute"}`` paces a
summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearwatch.functions.codec import encode_json
from gearwatch.functions.eventtime import duration_micros, event_timestamp, ntz_epoch_micros, ntz_from_micros
from gearwatch.functions.rules import DEFAULT_BAND, DEFAULT_MIN_RPM, DEFAULT_MIN_SPEED
from gearwatch.operators.alerts import detect_alerts, summarize_alerts
from gearwatch.operators.decode import decode_enriched, decode_messages, with_event_ts
from gearwatch.operators.enrich import ENRICHED_OUTPUT, enrich
from gearwatch.operators.followup import alert_outcomes, heard_intervals, join_intervals
from gearwatch.session import materialize
from gearwatch.sources import topics
from gearwatch.sources.topics import Topic
from gearwatch.streaming.sinks import KeyedTable, MergedTable, VersionedFolder

RAW_KEEP = ("offset", "timestamp")


def _start(writer, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an optional trigger and query name. Names must
    be unique among a session's active queries, so none is set by default."""
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def raw_readings(spark: SparkSession, raw: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The raw topic as a stream of decoded readings with ``msg_offset`` and
    ``ingest_time`` taken from the message position and arrival time."""
    stream = topics.read_stream(spark, raw, max_per_trigger=max_per_trigger)
    d = decode_messages(stream, payload="value", keep=RAW_KEEP)
    return d.withColumnRenamed("offset", "msg_offset").withColumnRenamed("timestamp", "ingest_time")


def enriched_stream(spark: SparkSession, raw: Topic, cars: DataFrame, models: DataFrame, colors: DataFrame,
                    band: int = DEFAULT_BAND, max_per_trigger: int | None = None,
                    hot_cars: list[int] | None = None) -> DataFrame:
    """Raw topic to enriched readings.

    The dimensions are static frames. A snapshot of them is written to the shared
    folder when the query is built, so every micro-batch joins the same rows, also
    if the published files change or executors are lost. With a fleet too large to broadcast, the readings of ``hot_cars``
    are joined without a shuffle.
    """
    readings = raw_readings(spark, raw, max_per_trigger)
    dims = [materialize(d, "dimension") for d in (cars, models, colors)]
    return enrich(readings, *dims, band=band, hot_cars=hot_cars)


def start_payload_capture(spark: SparkSession, raw: Topic, out_folder: str, checkpoint: str,
                          trigger: dict | None = None, max_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Subscribe to a topic from its earliest message and store each
    message's text, unchanged, as a ``value`` column in ``out_folder``."""
    stream = topics.read_stream(spark, raw, max_per_trigger=max_per_trigger).select("value")
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out_folder).option("checkpointLocation", checkpoint))
    return _start(writer, trigger, name)


def start_enrichment(spark: SparkSession, raw: Topic, cars: DataFrame, models: DataFrame, colors: DataFrame,
                     out: Topic, checkpoint: str, trigger: dict | None = None,
                     max_per_trigger: int | None = None, band: int = DEFAULT_BAND, name: str | None = None,
                     hot_cars: list[int] | None = None) -> StreamingQuery:
    """The enrichment job: raw topic in, one compact JSON message per
    enriched reading out. Unreadable messages pass through as '{}'."""
    e = enriched_stream(spark, raw, cars, models, colors, band, max_per_trigger, hot_cars)
    msgs = e.select(encode_json(ENRICHED_OUTPUT).alias("value"))
    return _start(topics.write_stream(msgs, out, checkpoint), trigger, name)


def start_detection(spark: SparkSession, enriched: Topic, out: Topic, checkpoint: str,
                    trigger: dict | None = None, min_speed: int = DEFAULT_MIN_SPEED,
                    min_rpm: int = DEFAULT_MIN_RPM, max_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """The detection job: enriched topic in, alerts out as JSON messages."""
    stream = topics.read_stream(spark, enriched, max_per_trigger=max_per_trigger)
    alerts = detect_alerts(decode_enriched(stream), min_speed, min_rpm)
    msgs = alerts.select(encode_json(ENRICHED_OUTPUT).alias("value"))
    return _start(topics.write_stream(msgs, out, checkpoint), trigger, name)


def _windowed_summary(alerts: DataFrame, duration: str, time: str, watermark: str | None, max_ahead: str = "1 hour") -> DataFrame:
    if time == "processing":
        stamped = alerts.withColumn("processing_time", F.current_timestamp())
        if watermark:
            stamped = stamped.withWatermark("processing_time", watermark)
        return summarize_alerts(stamped, duration, time_col="processing_time")
    if time != "event":
        raise ValueError("time must be 'event' or 'processing'")
    ts = event_timestamp(F.col("event_time"))
    if watermark:
        # Watermarks need an instant; an event time read as UTC becomes one
        # without depending on the session's zone.
        keyed = alerts.withColumn("event_instant", F.timestamp_micros(ntz_epoch_micros(ts)))
        # One wrong clock must not push the watermark past everybody else's alerts.
        arrived = F.coalesce("timestamp", F.current_timestamp())
        ahead = F.unix_micros("event_instant") - F.unix_micros(arrived)
        keyed = keyed.where(ahead <= duration_micros(max_ahead)).withWatermark("event_instant", watermark)
        out = summarize_alerts(keyed, duration, time_col="event_instant")
        return out.withColumns({c: ntz_from_micros(F.unix_micros(c)) for c in ("window_start", "window_end")})
    return summarize_alerts(alerts.withColumn("event_ts", ts), duration, time_col="event_ts")


def start_summary(spark: SparkSession, alerts_topic: Topic, sink: KeyedTable | VersionedFolder, checkpoint: str,
                  duration: str = "1 minute", time: str = "event", watermark: str | None = None,
                  trigger: dict | None = None, max_per_trigger: int | None = None, name: str | None = None,
                  max_ahead: str = "1 hour") -> StreamingQuery:
    """The summary job over the alert topic.

    Without a watermark, each trigger emits the windows it changed with
    cumulative values (update mode). With one, each window is emitted once,
    when the watermark passes its end, and alerts later than the watermark are
    dropped (append mode); window state is then freed as windows close. Alerts dated
    more than ``max_ahead`` after their arrival are left out then, as they would make
    all others late.

    ``summary_table`` keeps one row per window; a ``VersionedFolder`` keeps every
    version that was emitted.
    """
    stream = topics.read_stream(spark, alerts_topic, max_per_trigger=max_per_trigger)
    summary = _windowed_summary(decode_enriched(stream, keep=("timestamp",)), duration, time, watermark, max_ahead)
    mode = "append" if watermark else "update"
    writer = (summary.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, name)


def start_fused(spark: SparkSession, raw: Topic, cars: DataFrame, models: DataFrame, colors: DataFrame,
                sink: KeyedTable | VersionedFolder, checkpoint: str, duration: str = "1 minute",
                trigger: dict | None = None, max_per_trigger: int | None = None,
                min_speed: int = DEFAULT_MIN_SPEED, min_rpm: int = DEFAULT_MIN_RPM, name: str | None = None,
                hot_cars: list[int] | None = None) -> StreamingQuery:
    """Raw messages to per-window alert summaries in one query: decode,
    enrich, detect and aggregate with no topic in between. The alert rule is
    applied before the dimension join, and only the window key is shuffled."""
    e = enriched_stream(spark, raw, cars, models, colors, max_per_trigger=max_per_trigger, hot_cars=hot_cars)
    summary = _windowed_summary(detect_alerts(e, min_speed, min_rpm), duration, "event", None)
    writer = (summary.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, name)


class _NewEventsOnly:
    """``foreachBatch`` target of the de-duplication job: of the event ids a
    batch touched, keeps those first seen in that batch and appends their
    earliest copy to the output folder (idempotently, one folder per batch)."""

    def __init__(self, folder: str):
        self.sink = VersionedFolder(folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first_seen") == F.col("last_seen")).select("first.*")
        self.sink(new, batch_id)


def start_dedupe(spark: SparkSession, raw: Topic, out_folder: str, checkpoint: str,
                 trigger: dict | None = None, max_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Pass on each reading whose event id was never seen before, in this run
    or an earlier one; of copies arriving in the same batch, the one with the
    smallest offset.

    The state store keeps, per event id, its earliest copy and the batch
    times it was first and last seen. ``current_timestamp()`` is the
    micro-batch's own time, so an id is new in a batch exactly when both
    times equal it. Read the output with ``read_deduped``.
    """
    r = raw_readings(spark, raw, max_per_trigger).filter(F.col("event_id").isNotNull())
    r = r.withColumn("_batch_time", F.current_timestamp())
    copy = F.struct("msg_offset", "event_id", "event_time", "car_id", "speed", "rpm", "gear")
    state = r.groupBy("event_id").agg(
        F.min(copy).alias("first"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
    )
    writer = (state.writeStream.outputMode("update").foreachBatch(_NewEventsOnly(out_folder))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, name)


def read_deduped(spark: SparkSession, out_folder: str) -> DataFrame:
    """The readings the de-duplication job has passed on so far."""
    return VersionedFolder(out_folder).read(spark).drop("batch_id")


def start_alerts_per_car(spark: SparkSession, alerts_topic: Topic, sink: KeyedTable, checkpoint: str,
                         trigger: dict | None = None, max_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Running alert totals per car over the alert topic, emitting the cars a
    batch changed. Distinct events are counted without keeping event ids per
    car: a de-duplicated branch of the same stream marks first sightings of
    each (car, event) pair, and one aggregation sums both branches."""
    alerts = decode_enriched(topics.read_stream(spark, alerts_topic, max_per_trigger=max_per_trigger))
    rows = alerts.select("car_id", "event_id", "speed", "rpm", F.lit(False).alias("first_sight"))
    firsts = (alerts.filter(F.col("event_id").isNotNull()).dropDuplicates(["car_id", "event_id"])
              .select("car_id", "event_id", F.lit(None).cast("int").alias("speed"),
                      F.lit(None).cast("int").alias("rpm"), F.lit(True).alias("first_sight")))
    totals = rows.unionByName(firsts).groupBy("car_id").agg(
        F.count(F.when(~F.col("first_sight"), 1)).alias("alerts"),
        F.count(F.when(F.col("first_sight"), 1)).alias("distinct_events"),
        F.max("speed").alias("max_speed"),
        F.max("rpm").alias("max_rpm"),
    )
    writer = (totals.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, name)


def start_latest_state(spark: SparkSession, raw: Topic, sink: KeyedTable, checkpoint: str,
                       trigger: dict | None = None, max_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Upsert each car's latest reading by event time into a per-car table.

    The state store holds one row per car; a newer reading replaces it and
    an older (late) one leaves it as it is. Each batch merges the cars it
    changed into the table.
    """
    r = raw_readings(spark, raw, max_per_trigger)
    r = r.withColumn("event_ts", event_timestamp(F.col("event_time")))
    r = r.filter(F.col("car_id").isNotNull() & F.col("event_ts").isNotNull())
    best = F.max(F.struct("event_ts", "msg_offset", "event_id", "event_time", "speed", "rpm", "gear"))
    state = r.groupBy("car_id").agg(best.alias("r")).select(
        "car_id", "r.msg_offset", "r.event_id", "r.event_time", "r.speed", "r.rpm", "r.gear"
    )
    writer = (state.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, name)


def heard_table(folder: str, limit: str = "30 minutes") -> MergedTable:
    """Where ``start_silence_watch`` keeps when each car was heard. Read the silences
    from it with ``operators.followup.silences`` at any time."""
    def merge(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        new = heard_intervals(batch, limit)
        return join_intervals(new if stored is None else new.unionByName(stored), limit)

    return MergedTable(folder, merge)


def start_silence_watch(spark: SparkSession, raw: Topic, sink: MergedTable, checkpoint: str, trigger: dict | None = None,
                        max_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Keep track of when each car reports. Any car's message moves the clock by
    which silent cars are noticed, so they need not send anything themselves."""
    readings = with_event_ts(raw_readings(spark, raw, max_per_trigger))
    writer = readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, name)


def start_alert_follow_up(spark: SparkSession, raw: Topic, sink: VersionedFolder, checkpoint: str, limit: str = "10 minutes",
                          trigger: dict | None = None, max_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Emit each alert with the time at which its car came to a stop, if it did within
    ``limit``; again whenever readings that arrive later change that. The state holds
    a minute of a car under each key, and nothing is dropped as late."""
    outcomes = alert_outcomes(with_event_ts(raw_readings(spark, raw, max_per_trigger)), limit)
    writer = outcomes.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, name)


def start_pipeline(spark: SparkSession, raw: Topic, cars: DataFrame, models: DataFrame, colors: DataFrame,
                   summary: KeyedTable | VersionedFolder, checkpoint_root: str, enriched: Topic | None = None,
                   alerts: Topic | None = None, fused: bool = False, duration: str = "1 minute",
                   trigger: dict | None = None, summary_trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the whole flow from raw messages to alert summaries.

    Staged: three queries linked by the enriched and alert topics, each with
    its own checkpoint under ``checkpoint_root``, so each stage can be
    restarted, scaled or read by other consumers on its own. Fused: one query
    with no topic in between, which saves two encode/publish/decode hops.
    Returns the started queries, upstream first.
    """
    root = checkpoint_root.rstrip("/")
    if fused:
        return [start_fused(spark, raw, cars, models, colors, summary, f"{root}/fused", duration, trigger)]
    if enriched is None or alerts is None:
        raise ValueError("a staged pipeline needs the enriched and alert topics")
    return [
        start_enrichment(spark, raw, cars, models, colors, enriched, f"{root}/enrichment", trigger),
        start_detection(spark, enriched, alerts, f"{root}/detection", trigger),
        start_summary(spark, alerts, summary, f"{root}/summary", duration, trigger=summary_trigger or trigger),
    ]


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded (availableNow) query to finish and surface errors."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
