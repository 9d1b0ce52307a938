"""Enrichment: readings joined to the fleet, model and colour dimensions.

All joins are left outer joins with the readings on the left, so a reading of
an unknown car is kept with null lookups, and a car id registered on k fleet
rows yields k rows per reading, as SQL join semantics say.

The two lookups are joined to the fleet first, giving a fleet profile (one
row per fleet row, as lookup keys are unique); the readings then take a
single join. Both lookup joins test only fleet columns and reject nulls, so
joining them before the readings gives exactly the rows of joining them
after, with one pass over the readings instead of three. The profile is
broadcast only after its row count is checked against a limit. Above it the
join shuffles on car id, and adaptive execution splits the partition of a car
that sends a large share of all readings (a hot key) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.rules import DEFAULT_BAND, expected_gear

# Largest dimension, in rows, that is broadcast to every task. A fleet profile
# row is well under 200 bytes, so this bounds a broadcast near 100 MB.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows (by default
    ``BROADCAST_MAX_ROWS``, read when called), else ``df``.

    The count of a Parquet scan is answered from file footers, so the check
    is cheap for a dimension read straight from storage. Streaming frames
    cannot be counted and are returned unchanged.
    """
    if df.isStreaming:
        return df
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


def row_counts(*frames: DataFrame) -> list[int]:
    """Row counts of several frames, computed in a single Spark job."""
    tagged = None
    for i, df in enumerate(frames):
        part = df.select(F.lit(i).alias("_frame"))
        tagged = part if tagged is None else tagged.unionAll(part)
    got = {r["_frame"]: r["count"] for r in tagged.groupBy("_frame").count().collect()}
    return [got.get(i, 0) for i in range(len(frames))]


def join_cars(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Reading columns plus the car's ``driver_id``, ``model_id`` and
    ``color_id``; car ids are compared as 64-bit numbers."""
    c = cars.select(
        F.col("car_id").cast("long").alias("_car_key"), "driver_id", "model_id", "color_id"
    )
    c = bounded_broadcast(c)
    out = readings.join(c, readings["car_id"].cast("long") == c["_car_key"], "left")
    return out.drop("_car_key")


def join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``car_brand`` and ``car_model`` by ``model_id`` (unique in models)."""
    m = models.select(F.col("model_id").cast("long").alias("_model_key"), "car_brand", "car_model")
    out = df.join(bounded_broadcast(m), df["model_id"].cast("long") == F.col("_model_key"), "left")
    return out.drop("_model_key")


def join_colors(df: DataFrame, colors: DataFrame) -> DataFrame:
    """Add ``color_name`` by ``color_id`` (unique in colours)."""
    c = colors.select(F.col("color_id").cast("long").alias("_color_key"), "color_name")
    out = df.join(bounded_broadcast(c), df["color_id"].cast("long") == F.col("_color_key"), "left")
    return out.drop("_color_key")


def fleet_profile(cars: DataFrame, models: DataFrame, colors: DataFrame,
                  lookup_rows: tuple[int, int] | None = None) -> DataFrame:
    """One row per fleet row: the car key and its looked-up names.

    ``car_key`` is the 64-bit car id; ``driver_id`` is decimal text. The flags
    ``has_car``, ``has_model`` and ``has_color`` mark which lookups matched.
    ``lookup_rows`` gives the model and colour row counts when already known.
    """
    model_rows, color_rows = lookup_rows if lookup_rows else (None, None)
    m = models.select(
        F.col("model_id").cast("long").alias("_model_key"),
        F.col("car_brand").alias("brand_name"),
        F.col("car_model").alias("model_name"),
        F.lit(True).alias("_model_hit"),
    )
    c = colors.select(
        F.col("color_id").cast("long").alias("_color_key"),
        F.col("color_name"),
        F.lit(True).alias("_color_hit"),
    )
    prof = cars.select(
        F.col("car_id").cast("long").alias("car_key"),
        F.col("driver_id").cast("string").alias("driver_id"),
        F.col("model_id").cast("long").alias("model_id"),
        F.col("color_id").cast("long").alias("color_id"),
    )
    prof = prof.join(bounded_broadcast(m, rows=model_rows), F.col("model_id") == F.col("_model_key"), "left")
    prof = prof.join(bounded_broadcast(c, rows=color_rows), F.col("color_id") == F.col("_color_key"), "left")
    return prof.select(
        "car_key",
        "driver_id",
        "brand_name",
        "model_name",
        "color_name",
        "model_id",
        "color_id",
        F.lit(True).alias("has_car"),
        F.coalesce("_model_hit", F.lit(False)).alias("has_model"),
        F.coalesce("_color_hit", F.lit(False)).alias("has_color"),
    )


def attach_profile(readings: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join readings to a fleet profile on car id. A reading with no
    fleet row keeps null lookups and ``has_car`` false."""
    joined = readings.join(profile, readings["car_id"].cast("long") == profile["car_key"], "left")
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in ("has_car", "has_model", "has_color")]
    rest = [c for c in joined.columns if c not in ("car_key", "has_car", "has_model", "has_color")]
    return joined.select(*rest, *flags)


ENRICHED_OUTPUT = (
    "event_id",
    "event_time",
    "car_id",
    "speed",
    "rpm",
    "gear",
    "driver_id",
    "brand_name",
    "model_name",
    "color_name",
    "expected_gear",
)


def attach_profile_split(readings: DataFrame, profile: DataFrame, hot_cars: list[int],
                         max_rows: int = 500_000) -> DataFrame:
    """``attach_profile`` for a profile too large to broadcast, with the
    readings of known hot cars split off.

    Readings of ``hot_cars`` join only those cars' fleet rows, broadcast after
    a row-count check against ``max_rows``, so they never meet in one shuffle
    partition; all other readings take the shuffle join. The union equals
    the plain join.
    """
    keys = [int(k) for k in hot_cars]
    hot_key = readings["car_id"].cast("long").isin(keys)
    hot_profile = profile.filter(F.col("car_key").isin(keys))
    hot = attach_profile(readings.filter(hot_key), bounded_broadcast(hot_profile, max_rows))
    rest = attach_profile(readings.filter(~hot_key | readings["car_id"].isNull()), profile)
    return hot.unionByName(rest)


def enrich_with_flags(readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame,
                      band: int = DEFAULT_BAND, keep: tuple[str, ...] = (),
                      hot_cars: list[int] | None = None) -> DataFrame:
    """Enriched readings plus ``keep`` columns and the lookup-hit flags
    ``has_car``, ``has_model`` and ``has_color``.

    A fleet within the broadcast limit is broadcast. A larger one is joined
    by a shuffle on car id; ``hot_cars`` (for example the heavy-hitter
    report's car ids) are then split off and joined by broadcast.
    """
    cars_rows, model_rows, color_rows = row_counts(cars, models, colors)
    profile = fleet_profile(cars, models, colors, (model_rows, color_rows))
    if cars_rows > BROADCAST_MAX_ROWS and hot_cars:
        joined = attach_profile_split(readings, profile, hot_cars)
    else:
        joined = attach_profile(readings, bounded_broadcast(profile, rows=cars_rows))
    return joined.select(
        *keep,
        *ENRICHED_OUTPUT[:10],
        expected_gear(F.col("speed"), band).alias("expected_gear"),
        "has_car",
        "has_model",
        "has_color",
    )


def enrich(readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame,
           band: int = DEFAULT_BAND, keep: tuple[str, ...] = (), hot_cars: list[int] | None = None) -> DataFrame:
    """The eleven-column enriched form of each reading (plus ``keep``)."""
    out = enrich_with_flags(readings, cars, models, colors, band, keep, hot_cars)
    return out.select(*keep, *ENRICHED_OUTPUT)
