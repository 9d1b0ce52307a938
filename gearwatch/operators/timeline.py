"""Each car's readings in time order, without a whole car in one task.

One car may send a large share of all readings, so a car's timeline is cut into
short chunks. A window looks back inside a chunk; what came before the chunk
arrives through a summary of one row per car and chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import duration_micros, window_bounds


def prior_chunks_max(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Per (car, chunk): the largest ``value`` over the car's earlier chunks.

    The input is reduced to one row per (car, chunk) before the window, so a
    car with most of the data contributes only one row per chunk here.
    """
    per_chunk = rows.groupBy("car_id", "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy("car_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(
        F.col("car_id").alias("_c"), F.col("_chunk").alias("_k"), F.max("_chunk_max").over(earlier).alias(out)
    )


def attach_prior(rows: DataFrame, prior: DataFrame) -> DataFrame:
    """``rows`` with the value that ``prior_chunks_max`` found for their chunk."""
    cond = (F.col("car_id") == F.col("_c")) & (F.col("_chunk") == F.col("_k"))
    return rows.join(prior, cond, "left").drop("_c", "_k")


def with_runs(readings: DataFrame, fields: list[str], begins: Column, chunk: str = "1 minute") -> DataFrame:
    """``readings`` with ``prev`` and ``run``, in (event_ts, event_id) order per car.

    ``prev`` holds event_ts, event_id and ``fields`` of the car's reading before,
    null for its first. ``begins`` is a condition over a reading and its ``prev``;
    where it holds, a run begins. ``run`` holds event_ts and event_id of the first
    reading of the run. Car, time and event id must not be null. The input is read
    in several branches, so pass a materialized frame.
    """
    order = ("event_ts", "event_id")
    in_chunk = Window.partitionBy("car_id", "_chunk").orderBy(*order)
    r = readings.withColumn("_chunk", window_bounds(F.col("event_ts"), chunk)[0])
    r = r.withColumn("_here", F.struct(*order, *fields))
    r = r.withColumn("_lag", F.lag("_here").over(in_chunk))
    r = attach_prior(r, prior_chunks_max(r, "_here", "_last"))
    r = r.withColumn("prev", F.coalesce("_lag", "_last"))
    r = r.withColumn("_begin", F.when(begins, F.struct(*order)))
    r = r.withColumn("_latest", F.max("_begin").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    r = attach_prior(r, prior_chunks_max(r, "_begin", "_open"))
    return r.select(*readings.columns, "prev", F.coalesce("_latest", "_open").alias("run"))


def as_of(rows: DataFrame, at: Column, versions: DataFrame, fields: list[str], chunk: str = "1 minute") -> DataFrame:
    """``rows`` with ``fields`` of their car's latest version at the time ``at``.

    ``at`` is in microseconds since 1970 in UTC. ``versions`` has car_id,
    valid_from and version_id; of equal valid_from the largest version_id counts.
    A row before its car's first version gets nulls. Rows and versions are merged
    in time order, so a car with many of both never forms pairs. ``rows`` is read
    in two branches, so pass a materialized frame.
    """
    car = F.col("car_id").cast("long").alias("car_id")
    since = F.unix_micros("valid_from")
    asked = rows.select(car, at.alias("_at"), F.struct("*").alias("_row"))
    known = versions.select(car, since.alias("_at"), F.struct(since.alias("since"), "version_id", *fields).alias("_version"))
    both = asked.unionByName(known, allowMissingColumns=True)
    both = both.withColumn("_chunk", F.floor(F.col("_at") / F.lit(duration_micros(chunk))))
    # Without a row frame, rows of equal time see each other's versions.
    until_now = Window.partitionBy("car_id", "_chunk").orderBy("_at")
    found = both.withColumn("_now", F.max("_version").over(until_now)).where("_row IS NOT NULL")
    found = attach_prior(found, prior_chunks_max(both, "_version", "_before"))
    version = F.coalesce("_now", "_before")
    return found.select("_row.*", *[version[f].alias(f) for f in fields])
