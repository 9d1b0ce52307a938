"""Distributed synthesis of stand-in fleets and readings for load tests.

Every value is drawn from a hash of (seed, row key, field name), never from a
random generator, so the same parameters give the same rows however Spark
splits the work, and any number of executors can generate in parallel.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAR_ID_BASE = 1_000_000
CAR_ID_SPAN = 9_000_000  # car ids are 7-digit: 1,000,000 .. 9,999,999
DRIVER_ID_BASE = 100_000_000
DRIVER_ID_SPAN = 900_000_000  # driver ids are 9-digit


def _draw(seed: int, field: str, *keys: Column) -> Column:
    """A well-mixed non-negative 64-bit draw for ``field`` of the row ``keys``."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), *keys) % F.lit(2**62))


def uniform_int(seed: int, field: str, low: int, high: int, *keys: Column) -> Column:
    """Integer drawn uniformly from ``low..high`` inclusive."""
    return (F.lit(low) + F.pmod(_draw(seed, field, *keys), F.lit(high - low + 1))).cast("long")


def _car_id_multiplier(seed: int) -> int:
    """An odd multiplier coprime with the car id span, varying with the seed,
    so ``car_id = base + (a * i + b) mod span`` is a permutation of the span."""
    a = 2_654_435_761 + 2 * seed
    while math.gcd(a, CAR_ID_SPAN) != 1:
        a += 2
    return a % CAR_ID_SPAN


def synthesize_fleet(spark: SparkSession, n: int = 20, seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """``n`` cars with unique 7-digit car ids, 9-digit driver ids, and model
    and colour ids drawn uniformly from 1..7."""
    if not 0 <= n <= CAR_ID_SPAN:
        raise ValueError(f"n must be between 0 and {CAR_ID_SPAN}")
    a = _car_id_multiplier(seed)
    b = (seed * 7_919 + 12_345) % CAR_ID_SPAN
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    i = F.col("id")
    return ids.select(
        (F.lit(CAR_ID_BASE) + F.pmod(i * F.lit(a) + F.lit(b), F.lit(CAR_ID_SPAN))).cast("long").alias("car_id"),
        uniform_int(seed, "driver", DRIVER_ID_BASE, DRIVER_ID_BASE + DRIVER_ID_SPAN - 1, i).alias("driver_id"),
        uniform_int(seed, "model", 1, 7, i).alias("model_id"),
        uniform_int(seed, "color", 1, 7, i).alias("color_id"),
    )


def _uuid_text(seed: int, *keys: Column) -> Column:
    """Lower-case 36-character UUID text from a 128-bit hash of the keys."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def event_time_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus up to six fraction digits, trailing zeros
    (and a bare point) dropped, of a TIMESTAMP_NTZ."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.?0+$", "")


def synthesize_readings(cars: DataFrame, ticks: int, start: dt.datetime, spacing_seconds: float = 2.0,
                        seed: int = 0, ticks_per_block: int = 10_000, num_partitions: int | None = None,
                        first_tick: int = 0) -> DataFrame:
    """One reading per fleet row per tick: UUID event id, the tick's time as
    text, the row's car id, and speed 0..199, rpm 0..7999, gear 1..7 drawn
    independently and uniformly.

    Fleet rows are first given a key that does not depend on partitioning
    (their values plus an occurrence number among identical rows). Ticks are
    generated in blocks: each (fleet row, block) pair is spread over the
    cluster before it expands into its ticks, so a small fleet with many
    ticks still uses every executor.
    """
    if ticks < 0:
        raise ValueError("ticks must be non-negative")
    cols = ["car_id", "driver_id", "model_id", "color_id"]
    # Identical fleet rows are counted (a pre-aggregating group-by) and
    # re-expanded with occurrence numbers 1..n, which key them apart.
    copies = cars.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    keyed = copies.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).drop("_n")
    blocks = max(1, math.ceil(ticks / ticks_per_block))
    spread = keyed.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # A given number keeps adaptive execution from merging these few rows, which
    # expand into many, into one task.
    tasks = num_partitions or int(cars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = spread.repartition(tasks, "car_id", "_block")
    first = F.col("_block") * F.lit(ticks_per_block)
    last = F.least(first + F.lit(ticks_per_block), F.lit(ticks)) - F.lit(1)
    r = spread.filter(first < F.lit(ticks)).withColumn("tick", F.explode(F.sequence(first, last)))
    r = r.withColumn("tick", F.col("tick") + F.lit(first_tick))
    start_ntz = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    step_us = int(round(spacing_seconds * 1_000_000))
    tick_ts = F.timestamp_add("MICROSECOND", F.col("tick").cast("long") * F.lit(step_us), start_ntz)
    row_key = [F.col(c) for c in cols] + [F.col("_k"), F.col("tick")]
    return r.select(
        _uuid_text(seed, *row_key).alias("event_id"),
        event_time_text(tick_ts).alias("event_time"),
        F.col("car_id").cast("int").alias("car_id"),
        uniform_int(seed, "speed", 0, 199, *row_key).cast("int").alias("speed"),
        uniform_int(seed, "rpm", 0, 7999, *row_key).cast("int").alias("rpm"),
        uniform_int(seed, "gear", 1, 7, *row_key).cast("int").alias("gear"),
    )
