"""Alert detection and alert summaries over time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import event_timestamp
from gearwatch.functions.rules import (
    DEFAULT_MIN_RPM,
    DEFAULT_MIN_SPEED,
    alert_condition,
    expected_gear,
)

DEFAULT_COLORS = ("Black", "White", "Silver")
DEFAULT_PEAKS = ("speed", "gear", "rpm")


def is_alert(min_speed: int = DEFAULT_MIN_SPEED, min_rpm: int = DEFAULT_MIN_RPM,
             expected: str = "expected_gear") -> Column:
    """The alert rule over an enriched row's columns."""
    return alert_condition(F.col("speed"), F.col("rpm"), F.col("gear"), F.col(expected), min_speed, min_rpm)


def detect_alerts(enriched: DataFrame, min_speed: int = DEFAULT_MIN_SPEED,
                  min_rpm: int = DEFAULT_MIN_RPM, band: int | None = None) -> DataFrame:
    """Keep rows with speed >= min_speed, rpm >= min_rpm and a gear other than
    the expected one. With ``band`` the expected gear is first recomputed for
    that band and the column replaced. A null in any term drops the row.

    The rule reads only reading columns, so over an enrichment plan the
    optimizer applies it to the readings before the dimension join.
    """
    if band is not None:
        enriched = enriched.withColumn("expected_gear", expected_gear(F.col("speed"), band))
    return enriched.filter(is_alert(min_speed, min_rpm))


def stamp_processing_time(df: DataFrame, name: str = "processing_time") -> DataFrame:
    """Add the time the batch (or micro-batch) is processed, one value for all
    of its rows."""
    return df.withColumn(name, F.current_timestamp())


def with_event_window(df: DataFrame, duration: str, slide: str | None = None,
                      ts: str = "event_ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window of
    ``ts`` (computed from ``event_time`` when the column is absent)."""
    if ts not in df.columns:
        df = df.withColumn(ts, event_timestamp(F.col("event_time")))
    w = F.window(F.col(ts), duration) if slide is None else F.window(F.col(ts), duration, slide)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def summary_measures(colors: tuple[str, ...] | None = DEFAULT_COLORS,
                     peaks: tuple[str, ...] | None = DEFAULT_PEAKS,
                     count_rows: bool = True) -> list[Column]:
    """Aggregate columns of the alert summary: ``num_of_rows``, one
    ``num_of_<colour>`` per colour (exact, case-sensitive match; 0 when none)
    and one ``maximum_<column>`` per peak column, each maximum taken alone."""
    out = []
    if count_rows:
        out.append(F.count(F.lit(1)).alias("num_of_rows"))
    for c in colors or ():
        out.append(F.count(F.when(F.col("color_name") == F.lit(c), F.lit(1))).alias(f"num_of_{c.lower()}"))
    for p in peaks or ():
        out.append(F.max(p).alias(f"maximum_{p}"))
    return out


def summarize_alerts(alerts: DataFrame, duration: str = "1 minute", time_col: str | None = None,
                     colors: tuple[str, ...] | None = DEFAULT_COLORS,
                     peaks: tuple[str, ...] | None = DEFAULT_PEAKS, count_rows: bool = True) -> DataFrame:
    """Alert summary per tumbling window of ``duration``.

    Windows are taken over ``time_col`` (a timestamp column such as
    ``processing_time``) or, by default, over the parsed event time, leaving
    out alerts without one. Only windows holding an alert give a row. The
    group key is the window alone, so each task sends at most one partial row
    per window to the shuffle however skewed the input is.
    """
    if time_col is None:
        alerts = alerts.withColumn("event_ts", event_timestamp(F.col("event_time")))
        time_col = "event_ts"
    keyed = alerts.filter(F.col(time_col).isNotNull())
    grouped = keyed.groupBy(F.window(F.col(time_col), duration).alias("window"))
    agg = grouped.agg(*summary_measures(colors, peaks, count_rows))
    measures = [c for c in agg.columns if c != "window"]
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *measures
    )
