"""The slow ageing of cars: clocks that run fast or slow, and engines that wear.

Readings have car_id, event_ts, event_id, speed, rpm, gear and ingest_time, one per
event id, with car and time known. They are read in several branches, so pass a
materialized frame.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import duration_micros, ntz_epoch_micros, ntz_from_micros
from gearwatch.operators.enrich import bounded_broadcast
from gearwatch.session import materialize

MICROS_PER_DAY = 86_400_000_000
CARS_PER_TASK = 50_000  # cars whose hulls a task holds before it passes them on


def lower_hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the lower convex hull of ``points``, from left to right."""
    hull: list[tuple[int, int]] = []
    for x, y in sorted(points):
        if hull and hull[-1][0] == x:
            continue
        while len(hull) > 1:
            (a, b), (c, d) = hull[-2:]
            if (d - b) * (x - a) < (y - b) * (c - a):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def line_below(points: list[tuple[int, int]], mean: Fraction) -> tuple[Fraction, Fraction] | None:
    """The line through the hull of ``points`` that is highest at ``mean``: its value
    at the first point, and its slope. Of all lines below the points it
    has the least sum of distances, if ``mean`` is that of their x. One x gives none."""
    hull = lower_hull(points)
    for (a, b), (c, d) in zip(hull, hull[1:]):
        if mean < c or c == hull[-1][0]:
            slope = Fraction(d - b, c - a)
            return b - slope * (a - hull[0][0]), slope
    return None


def clock_lines(readings: DataFrame) -> DataFrame:
    """Per car, the line of arrival lag over event time that no reading lies below.

    Delivery only ever adds to the lag, so the smallest lags show the car's clock.
    Each task reduces its readings to the corners of their hull, so a car with most
    of the data sends few rows. Returns car_id, first_event, ahead_s (how far the
    clock is ahead then), drift_s_per_day (what it gains a day) and readings. Cars with
    only one event time have no line.
    """
    at = ntz_epoch_micros(F.col("event_ts"))
    points = readings.select("car_id", at.alias("at"), (F.unix_micros("ingest_time") - at).alias("lag"))

    def reduce_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cars = {}

        def reduced() -> pd.DataFrame:
            rows = [(car, [x for x, _ in hull], [y for _, y in hull], n, str(total)) for car, (hull, n, total) in cars.items()]
            return pd.DataFrame(rows, columns=["car_id", "at", "lag", "n", "total"])

        for batch in batches:
            for car, some in batch.groupby("car_id"):
                hull, n, total = cars.get(car, ([], 0, 0))
                times = some["at"].tolist()
                cars[car] = lower_hull([*hull, *zip(times, some["lag"].tolist())]), n + len(times), total + sum(times)
            if len(cars) > CARS_PER_TASK:
                yield reduced()
                cars = {}
        yield reduced()

    def fit(hulls: pd.DataFrame) -> pd.DataFrame:
        corners = [p for xs, ys in zip(hulls["at"], hulls["lag"]) for p in zip(map(int, xs), map(int, ys))]
        n = int(hulls["n"].sum())
        line = line_below(corners, Fraction(sum(map(int, hulls["total"])), n))
        rows = [(hulls["car_id"].iloc[0], min(corners)[0], -float(line[0] / 10**6), -float(line[1] * 86_400), n)] if line else []
        return pd.DataFrame(rows, columns=["car_id", "first_at", "ahead_s", "drift_s_per_day", "readings"])

    car = f"car_id {readings.schema['car_id'].dataType.simpleString()}"
    partial = points.mapInPandas(reduce_points, f"{car}, at array<long>, lag array<long>, n long, total string")
    lines = partial.groupBy("car_id").applyInPandas(fit, f"{car}, first_at long, ahead_s double, drift_s_per_day double, readings long")
    return lines.select("car_id", ntz_from_micros(F.col("first_at")).alias("first_event"), "ahead_s", "drift_s_per_day", "readings")


def correct_times(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """``readings`` with corrected_ts: their event time by a right clock, after the
    car's line in ``lines`` (few columns, one row per car). Null without a line."""
    since = ntz_epoch_micros(F.col("event_ts")) - ntz_epoch_micros(F.col("first_event"))
    ahead = F.col("ahead_s") * 1e6 + F.col("drift_s_per_day") * 1e6 * since / F.lit(MICROS_PER_DAY)
    few = bounded_broadcast(lines.select("car_id", "first_event", "ahead_s", "drift_s_per_day"))
    corrected = ntz_from_micros(ntz_epoch_micros(F.col("event_ts")) - F.round(ahead).cast("long"))
    return readings.join(few, "car_id", "left").select(*readings.columns, corrected.alias("corrected_ts"))


def excess_rpm(readings: DataFrame, learn: str = "30 days") -> DataFrame:
    """How far each moving reading's rpm is from the car's normal for speed and gear.

    Normal is the least-squares line through the readings of the car's first ``learn``
    in that gear. Gears with fewer than three of these, or one speed only, are left
    out. Returns car_id, event_ts and excess.
    """
    r = readings.where("speed > 0 AND rpm IS NOT NULL AND gear IS NOT NULL").select("car_id", "event_ts", "gear", "speed", "rpm")
    begun = bounded_broadcast(materialize(r.groupBy("car_id").agg(F.min("event_ts").alias("_first")), "first-readings"))
    new = ntz_epoch_micros(F.col("event_ts")) - ntz_epoch_micros(F.col("_first")) <= duration_micros(learn)
    lines = r.join(begun, "car_id").where(new).groupBy("car_id", "gear").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("speed").alias("_speed"), F.avg("rpm").alias("_rpm"),
        (F.covar_pop("rpm", "speed") / F.nullif(F.var_pop("speed"), F.lit(0.0))).alias("_slope"), (F.min("speed") < F.max("speed")).alias("_sloped"))
    known = bounded_broadcast(materialize(lines.where("_n > 2 AND _sloped").drop("_n", "_sloped"), "normal-rpm"))
    return r.join(known, ["car_id", "gear"]).select(
        "car_id", "event_ts", (F.col("rpm") - F.col("_rpm") - F.col("_slope") * (F.col("speed") - F.col("_speed"))).alias("excess"))


def _sums_after(rows: DataFrame, terms: dict[str, Column], chunk: str) -> DataFrame:
    """``rows`` (car_id, _at in microseconds) with the sums of ``terms`` over the car's
    later rows. A car is cut into chunks of time, and later chunks count as one row each."""
    rows = rows.withColumn("_chunk", F.floor(F.col("_at") / F.lit(duration_micros(chunk)))).withColumns(terms)
    later = Window.partitionBy("car_id").orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    chunks = rows.groupBy("car_id", "_chunk").agg(*[F.sum(t).alias(t) for t in terms]).select(
        "car_id", "_chunk", *[F.coalesce(F.sum(t).over(later), F.lit(0.0)).alias(f"_rest{t}") for t in terms])
    within = Window.partitionBy("car_id", "_chunk").orderBy("_at").rangeBetween(1, Window.unboundedFollowing)
    here = rows.select("car_id", "_chunk", "_at", *[F.coalesce(F.sum(t).over(within), F.lit(0.0)).alias(t) for t in terms])
    return here.join(chunks, ["car_id", "_chunk"]).select("car_id", "_at", *[(F.col(t) + F.col(f"_rest{t}")).alias(t) for t in terms])


def wear_onsets(readings: DataFrame, learn: str = "30 days", share: float = 0.3, min_later: int = 10, chunk: str = "1 hour") -> DataFrame:
    """Cars whose engine has begun to turn faster or slower than normal, and since when.

    To each car's excess rpm a curve is fitted by least squares that is level up to an
    onset and then changes steadily. The onset is the time of a reading with at least
    ``min_later`` later ones, the earliest of equally good ones. Returned are cars of
    which the curve explains more than ``share`` of the variance: car_id, onset_time,
    rpm_per_day, explained and readings.
    """
    rows = materialize(excess_rpm(readings, learn).withColumn("_at", ntz_epoch_micros(F.col("event_ts"))), "excess-rpm")
    cars = bounded_broadcast(materialize(rows.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("excess").alias("_mean"), F.min("_at").alias("_first"), F.var_pop("excess").alias("_var")), "cars"))
    # Centred on the car's mean and first reading, so the sums keep their digits.
    centred = rows.join(cars.select("car_id", "_mean", "_first"), "car_id").select(
        "car_id", "_at", ((F.col("_at") - F.col("_first")) / F.lit(MICROS_PER_DAY)).alias("_day"), (F.col("excess") - F.col("_mean")).alias("_e"))
    day, e = F.col("_day"), F.col("_e")
    sums = _sums_after(centred, {"_count": F.lit(1.0), "_t": day, "_tt": day * day, "_sum": e, "_te": day * e}, chunk)
    onset = (F.col("_at") - F.col("_first")) / F.lit(MICROS_PER_DAY)
    x = F.col("_t") - onset * F.col("_count")
    spread = F.col("_tt") - 2 * onset * F.col("_t") + onset * onset * F.col("_count") - x * x / F.col("_n")
    both = F.col("_te") - onset * F.col("_sum")
    tried = sums.where(F.col("_count") >= min_later).join(cars, "car_id").where((F.col("_var") > 0) & (spread > 0)).select(
        "car_id", "_n", F.struct((both * both / spread / (F.col("_n") * F.col("_var"))).alias("explained"), (-F.col("_at")).alias("before"),
                                 (both / spread).alias("slope")).alias("fit"))
    best = tried.groupBy("car_id", "_n").agg(F.max("fit").alias("fit")).where(F.col("fit.explained") > share)
    return best.select("car_id", ntz_from_micros(-F.col("fit.before")).alias("onset_time"), F.col("fit.slope").alias("rpm_per_day"),
                       "fit.explained", F.col("_n").alias("readings"))
