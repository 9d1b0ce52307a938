"""Fleet analytics over readings, enriched readings and alerts.

Per-car questions meet the fleet's hot key: one car may send a large share of
all readings. Grouped aggregates are safe because each task pre-aggregates
before the shuffle. Order-dependent questions (sessions, streaks, latest
state) avoid a window partitioned by car alone, which would send all of the
hot car's rows to one task:

- sessions and streaks split each car's timeline into time chunks, scan
  inside a chunk with a window, and carry the state across chunks through a
  small per-chunk summary;
- the latest reading is a maximum of (event time, offset), a plain
  aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import duration_micros as _duration_micros
from gearwatch.functions.eventtime import event_timestamp, ntz_epoch_micros, window_bounds
from gearwatch.functions.rules import expected_gear, speed_bucket
from gearwatch.operators.alerts import is_alert
from gearwatch.operators.timeline import attach_prior, prior_chunks_max


def _with_ts(df: DataFrame) -> DataFrame:
    if "event_ts" in df.columns:
        return df
    return df.withColumn("event_ts", event_timestamp(F.col("event_time")))


def latest_per_car(decoded: DataFrame) -> DataFrame:
    """Each car's reading with the latest event time (largest offset on
    ties). A late arrival with an older event time never wins."""
    d = _with_ts(decoded).filter(F.col("car_id").isNotNull() & F.col("event_ts").isNotNull())
    best = F.max(F.struct("event_ts", "msg_offset", "event_id", "event_time", "speed", "rpm", "gear"))
    g = d.groupBy("car_id").agg(best.alias("r"))
    return g.select("car_id", "r.msg_offset", "r.event_id", "r.event_time", "r.speed", "r.rpm", "r.gear")


def activity_span(decoded: DataFrame) -> DataFrame:
    """Per car: messages, distinct event ids, first and last event time."""
    d = _with_ts(decoded).filter(F.col("car_id").isNotNull())
    return d.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("event_id").alias("distinct_events"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )


def gear_distribution(decoded: DataFrame, band: int = 30) -> DataFrame:
    """Per expected gear (null its own group): readings and matches."""
    d = decoded.withColumn("expected_gear", expected_gear(F.col("speed"), band))
    return d.groupBy("expected_gear").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("gear") == F.col("expected_gear"), 1)).alias("matching_gear"),
    )


def alerts_by_car(alerts: DataFrame) -> DataFrame:
    """Per car id (null its own group): alerts, distinct events, peaks."""
    return alerts.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("event_id").alias("distinct_events"),
        F.max("speed").alias("max_speed"),
        F.max("rpm").alias("max_rpm"),
    )


def top_drivers(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most alerts (ties by driver id text), ranked.

    The ranking is a top-k: each task keeps its best ``k`` and the driver
    merges at most ``k`` rows per task.
    """
    g = alerts.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("car_id").alias("cars")
    )
    top = g.orderBy(F.col("alerts").desc(), F.col("driver_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("driver_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "driver_id", "alerts", "cars")


def driver_days(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct cars per driver per event-time calendar day."""
    a = _with_ts(alerts).filter(F.col("driver_id").isNotNull() & F.col("event_ts").isNotNull())
    return a.groupBy("driver_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("car_id").alias("cars")
    )


def alert_rate(enriched: DataFrame, *keys: str) -> DataFrame:
    """Per group of ``keys`` (nulls grouped together): readings, alerts and
    the alert share."""
    g = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(is_alert(), 1)).alias("alerts"),
    )
    return g.withColumn("alert_share", F.col("alerts") / F.col("readings"))


def hourly_by_brand(alerts: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Alerts and peak speed per event-time window and brand."""
    a = _with_ts(alerts).filter(F.col("event_ts").isNotNull())
    start, _ = window_bounds(F.col("event_ts"), duration)
    return a.groupBy(start.alias("window_start"), "brand_name").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("speed").alias("max_speed")
    )


def sliding_counts(alerts: DataFrame, duration: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Alerts and distinct cars per sliding event-time window."""
    a = _with_ts(alerts).filter(F.col("event_ts").isNotNull())
    g = a.groupBy(F.window("event_ts", duration, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("car_id").alias("distinct_cars")
    )
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "alerts", "distinct_cars")


def sessions(alerts: DataFrame, max_gap: str = "5 minutes", chunk: str = "1 minute") -> DataFrame:
    """Bursts of each car's alerts: a new burst starts after a quiet gap
    longer than ``max_gap`` (a gap of exactly ``max_gap`` stays in).

    The input is read in three branches; pass a materialized frame (see
    ``gearwatch.session.materialize``) when it is expensive to compute.

    Each alert is compared with the car's previous alert: inside its (car,
    time chunk) by a window, and for the first alert of a chunk with the last
    alert of the earlier chunks, carried through a per-chunk summary. An alert
    after a longer gap starts a burst; every alert then belongs to the latest
    start at or before it, found the same way. No task ever holds more than
    one chunk of one car, and the final grouping pre-aggregates per task.
    """
    gap_us = _duration_micros(max_gap)
    a = _with_ts(alerts).filter(F.col("car_id").isNotNull() & F.col("event_ts").isNotNull())
    a = a.select("car_id", "event_ts").withColumn("_chunk", window_bounds(F.col("event_ts"), chunk)[0])
    in_chunk = Window.partitionBy("car_id", "_chunk").orderBy("event_ts")
    a = a.withColumn("_prev", F.lag("event_ts").over(in_chunk))
    a = attach_prior(a, prior_chunks_max(a, "event_ts", "_prev_chunk_last"))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_chunk_last"))
    starts = prev.isNull() | (ntz_epoch_micros(F.col("event_ts")) - ntz_epoch_micros(prev) > F.lit(gap_us))
    a = a.withColumn("_start", F.when(starts, F.col("event_ts")))
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = a.withColumn("_start_in_chunk", F.max("_start").over(running))
    a = attach_prior(a, prior_chunks_max(a, "_start", "_start_before"))
    a = a.withColumn("_session", F.coalesce("_start_in_chunk", "_start_before"))
    g = a.groupBy("car_id", "_session").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("alerts"),
    )
    return g.select("car_id", "session_start", "session_end", "alerts")


def streaks(readings: DataFrame, min_length: int = 3, chunk: str = "1 minute",
            alert: Column | None = None) -> DataFrame:
    """Runs of ``min_length`` or more consecutive alerting readings per car,
    in (event time, event id) order.

    Each alerting reading belongs to the streak that follows the car's last
    non-alerting reading before it. That anchor is found without sorting a
    whole car in one task: readings are cut into (car, time chunk) groups;
    inside a chunk a window finds the last non-alerting reading so far, and a
    small per-chunk summary carries the last one from earlier chunks. The
    input is read in two branches; pass a materialized frame when it is
    expensive to compute.
    """
    alert = is_alert() if alert is None else alert
    d = _with_ts(readings).filter(F.col("car_id").isNotNull() & F.col("event_ts").isNotNull())
    d = d.withColumn("_alert", F.coalesce(alert, F.lit(False)))
    chunk_start, _ = window_bounds(F.col("event_ts"), chunk)
    d = d.withColumn("_chunk", chunk_start)
    # Order key of a non-alerting reading: its position in the car's timeline.
    d = d.withColumn("_sep", F.when(~F.col("_alert"), F.struct("event_ts", "event_id")))
    in_chunk = (
        Window.partitionBy("car_id", "_chunk")
        .orderBy("event_ts", "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_sep_in_chunk", F.max("_sep").over(in_chunk))
    # The last separator of all earlier chunks, for alerts that have none
    # earlier in their own chunk.
    a = attach_prior(d.filter(F.col("_alert")), prior_chunks_max(d, "_sep", "_carry"))
    a = a.withColumn("_anchor", F.coalesce(F.col("_sep_in_chunk"), F.col("_carry")))
    # Null anchors (no earlier separator) form one group per car.
    g = a.groupBy("car_id", "_anchor").agg(
        F.min(F.struct("event_ts", "event_id")).alias("_first"),
        F.max("event_ts").alias("streak_end"),
        F.count(F.lit(1)).alias("readings"),
    )
    return g.filter(F.col("readings") >= min_length).select(
        "car_id",
        F.col("_first.event_id").alias("first_event_id"),
        F.col("_first.event_ts").alias("streak_start"),
        "streak_end",
        "readings",
    )


def idle_runs(readings: DataFrame, min_length: int = 2, chunk: str = "1 minute") -> DataFrame:
    """Runs of ``min_length`` or more consecutive readings in which a car
    stands still (speed 0), with start, end and duration in seconds."""
    runs = streaks(readings, min_length, chunk, alert=F.col("speed") == 0)
    seconds = (ntz_epoch_micros(F.col("streak_end")) - ntz_epoch_micros(F.col("streak_start"))) / F.lit(1_000_000.0)
    return runs.select(
        "car_id", "first_event_id", F.col("streak_start").alias("run_start"),
        F.col("streak_end").alias("run_end"), "readings", seconds.alias("idle_seconds"),
    )


def gear_mismatches(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct cars per (engaged gear, expected gear)."""
    return alerts.groupBy("gear", "expected_gear").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("car_id").alias("distinct_cars")
    )


def speed_histogram(enriched: DataFrame, width: int = 10) -> DataFrame:
    """Readings per brand, model and speed bucket of ``width`` km/h."""
    e = enriched.filter(F.col("speed").isNotNull())
    return e.groupBy("brand_name", "model_name", speed_bucket(F.col("speed"), width).alias("speed_bucket")).agg(
        F.count(F.lit(1)).alias("readings")
    )


def distinct_alerting_cars(alerts: DataFrame, duration: str = "1 hour", approximate: bool = False,
                           rsd: float = 0.01) -> DataFrame:
    """Alerts and distinct alerting cars per event-time window; with
    ``approximate`` the count is a HyperLogLog++ estimate (relative standard
    deviation ``rsd``), a fixed-size sketch per task instead of a shuffle of
    every (window, car) pair. The estimate is capped at the alert count."""
    a = _with_ts(alerts).filter(F.col("event_ts").isNotNull())
    cars = F.approx_count_distinct("car_id", rsd) if approximate else F.countDistinct("car_id")
    g = a.groupBy(F.window("event_ts", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("alerts"), cars.alias("alerting_cars")
    )
    out = F.least(F.col("alerting_cars"), F.col("alerts")) if approximate else F.col("alerting_cars")
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "alerts", out.alias("alerting_cars"))


def rpm_quantiles(decoded: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                  accuracy: int = 10_000) -> DataFrame:
    """Per engaged gear: readings and approximate rpm quantiles."""
    d = decoded.filter(F.col("gear").isNotNull() & F.col("rpm").isNotNull())
    g = d.groupBy("gear").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("rpm", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100):d}_rpm" for q in quantiles]
    return g.select("gear", "readings", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def messages_per_car(decoded: DataFrame) -> DataFrame:
    """Messages per car id, null car ids (junk included) as one group."""
    return decoded.groupBy("car_id").agg(F.count(F.lit(1)).alias("messages"))


def heavy_hitters_from_counts(per_car: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Car ids holding at least ``min_share`` of all messages, from the
    per-car counts of ``messages_per_car``; the total is a scalar subquery
    over the same counts, which are read twice (pass a materialized frame)."""
    total = per_car.agg(F.sum("messages")).scalar()
    share = F.col("messages") / total
    return per_car.filter(F.col("car_id").isNotNull()).select("car_id", share.alias("approx_share")).filter(
        F.col("approx_share") >= F.lit(min_share)
    )


def heavy_hitters(decoded: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Car ids sending at least ``min_share`` of all messages (junk and null
    car ids count in the total), with their share.

    Counting per car is a map-side-combined aggregate, so even the hottest
    car reaches the shuffle as one row per task.
    """
    return heavy_hitters_from_counts(messages_per_car(decoded), min_share)
