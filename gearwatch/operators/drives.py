"""What a car's consecutive readings tell: trips, frozen sensors, and engine
speeds that do not fit the road speed.

Readings have car_id, event_ts, event_id, speed, rpm and gear, one per event id,
with car and time known. They are read in several branches, so pass a
materialized frame.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import duration_micros, ntz_epoch_micros, ntz_from_micros
from gearwatch.functions.rules import expected_gear
from gearwatch.operators.alerts import is_alert
from gearwatch.operators.enrich import bounded_broadcast
from gearwatch.operators.timeline import as_of, with_runs
from gearwatch.session import materialize

MICROS_PER_HOUR = 3_600_000_000.0


def trips(readings: DataFrame, max_gap: str = "5 minutes") -> DataFrame:
    """Runs of readings at most ``max_gap`` apart, with distance and alerts. The
    distance takes each reading's speed until the next one; an unknown or negative
    speed counts as standing still."""
    since_prev = ntz_epoch_micros(F.col("event_ts")) - ntz_epoch_micros(F.col("prev.event_ts"))
    begins = F.col("prev").isNull() | (since_prev > duration_micros(max_gap))
    speed = F.greatest(F.col("prev.speed"), F.lit(0)).cast("double")
    r = with_runs(readings, ["speed"], begins).withColumn("expected_gear", expected_gear(F.col("speed")))
    return r.groupBy("car_id", F.col("run.event_ts").alias("trip_start")).agg(
        F.max("event_ts").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        (F.sum(F.when(begins, 0.0).otherwise(speed * since_prev)) / MICROS_PER_HOUR).alias("distance_km"),
        F.count_if(is_alert()).alias("alerts"),
    )


def logbook(readings: DataFrame, car_versions: DataFrame, max_gap: str = "5 minutes") -> DataFrame:
    """Each trip with the driver that its car had when it began."""
    found = materialize(trips(readings, max_gap), "trips")
    driven = as_of(found, ntz_epoch_micros(F.col("trip_start")), car_versions, ["driver_id"])
    return driven.select("car_id", "trip_start", "trip_end", F.col("driver_id").cast("string").alias("driver_id"),
                         "readings", "distance_km", "alerts")


def find_manoeuvres(events: pd.DataFrame, span: int) -> list[tuple[int, int, int]]:
    """The places in ``events`` (at, surge, alert, brake, in time order) of each surge,
    later alert and still later braking at most ``span`` apart. A manoeuvre ends as
    early as it can, and then has the latest surge and the earliest alert after it. The
    next one begins after its braking."""
    found, surge, armed = [], None, None
    times = events["at"].tolist()
    for i, (is_surge, alerts, brakes) in enumerate(zip(events["surge"], events["alert"], events["brake"])):
        if brakes and armed and times[i] - times[armed[0]] <= span:
            found.append((*armed, i))
            surge = armed = None
            continue
        if alerts and surge is not None and (armed is None or armed[0] != surge):
            armed = (surge, i)
        if is_surge:
            surge = i
    return found


def risky_manoeuvres(readings: DataFrame, car_versions: DataFrame, rate: int = 5, span: str = "2 minutes",
                     max_gap: str = "5 minutes") -> DataFrame:
    """Where a car speeds up by at least ``rate`` km/h a second, then raises an alert,
    then brakes as hard, within ``span`` and one trip.

    Only readings that are one of the three are kept. They are cut where none comes
    for longer than ``span``, which no manoeuvre can bridge, and each piece is searched
    on its own.
    """
    since_prev = ntz_epoch_micros(F.col("event_ts")) - ntz_epoch_micros(F.col("prev.event_ts"))
    begins = F.col("prev").isNull() | (since_prev > duration_micros(max_gap))
    gained = (F.col("speed").cast("long") - F.col("prev.speed")) * 1_000_000
    usable = ~begins & (since_prev > 0)
    marks = {"surge": usable & (gained >= rate * since_prev), "brake": usable & (-gained >= rate * since_prev), "alert": is_alert()}
    r = with_runs(readings, ["speed"], begins).withColumn("expected_gear", expected_gear(F.col("speed")))
    r = r.select("car_id", "event_ts", "event_id", F.col("run.event_ts").alias("trip_start"), *[F.coalesce(m, F.lit(False)).alias(n) for n, m in marks.items()])
    events = materialize(r.where("surge OR brake OR alert"), "events")
    apart = F.col("prev").isNull() | (F.col("prev.trip_start") != F.col("trip_start")) | (since_prev > duration_micros(span))
    pieces = with_runs(events, ["trip_start"], apart).select(
        "car_id", "run", ntz_epoch_micros(F.col("event_ts")).alias("at"), "event_id", ntz_epoch_micros(F.col("trip_start")).alias("trip"), *marks)
    width = duration_micros(span)

    def search(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["at", "event_id"], ignore_index=True)
        at = piece["at"]
        rows = [(piece["event_id"][b], piece["car_id"][b], piece["trip"][b], at[s], at[a], at[b]) for s, a, b in find_manoeuvres(piece, width)]
        return pd.DataFrame(rows, columns=["brake_event_id", "car_id", "trip", "surge", "alert", "brake"])

    car = readings.schema["car_id"].dataType.simpleString()
    found = materialize(pieces.groupBy("car_id", "run").applyInPandas(
        search, f"brake_event_id string, car_id {car}, trip long, surge long, alert long, brake long"), "manoeuvres")
    driven = as_of(found, F.col("trip"), car_versions, ["driver_id"])
    return driven.select("brake_event_id", F.col("car_id").cast(car).alias("car_id"), F.col("driver_id").cast("string").alias("driver_id"),
                         *[ntz_from_micros(F.col(c)).alias(f"{c}_time") for c in ("surge", "alert", "brake")])


def stuck_runs(readings: DataFrame, min_length: int = 2) -> DataFrame:
    """Runs of consecutive readings in which a moving car repeats its speed, rpm
    and gear. A null in any of them ends a run; a gap in time does not."""
    values = ["speed", "rpm", "gear"]
    same = F.col("speed") > 0
    for v in values:
        same = same & (F.col(v) == F.col(f"prev.{v}"))
    r = with_runs(readings, values, ~F.coalesce(same, F.lit(False)))
    g = r.groupBy("car_id", "run").agg(
        F.max("event_ts").alias("run_end"), F.count(F.lit(1)).alias("readings"),
        *[F.max(v).alias(v) for v in values],
    )
    return g.where(F.col("readings") >= min_length).select(
        "car_id", F.col("run.event_id").alias("first_event_id"), F.col("run.event_ts").alias("run_start"),
        "run_end", "readings", *values)


def rpm_anomalies(readings: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings of moving cars whose rpm is far from normal for speed and gear.

    Normal is the least-squares line of rpm over speed of the car's readings in
    that gear. A reading is listed if it is off by more than 1 rpm and by more than
    ``limit`` times the spread around the line. Fewer than three readings, or only
    one speed, give no line. The spread is summed over the differences themselves
    in a second pass, as a difference of large sums would lose digits.
    """
    key = ["car_id", "gear"]
    r = readings.where("speed > 0 AND rpm IS NOT NULL AND gear IS NOT NULL")
    lines = r.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("speed").alias("_speed"), F.avg("rpm").alias("_rpm"),
        F.covar_pop("rpm", "speed").alias("_both"), F.var_pop("speed").alias("_var"),
        (F.min("speed") < F.max("speed")).alias("_sloped"))
    lines = lines.where("_n > 2 AND _sloped").select(*key, "_n", "_speed", "_rpm", (F.col("_both") / F.col("_var")).alias("_slope"))
    normal = F.col("_rpm") + F.col("_slope") * (F.col("speed") - F.col("_speed"))
    fitted = r.join(bounded_broadcast(materialize(lines, "lines")), key).withColumn("normal_rpm", normal)
    off = F.col("rpm") - F.col("normal_rpm")
    spreads = fitted.groupBy(*key).agg(F.sqrt(F.sum(off * off) / (F.max("_n") - 2)).alias("_spread"))
    judged = fitted.join(bounded_broadcast(materialize(spreads, "spreads")), key)
    return judged.where((F.abs(off) > 1) & (F.abs(off) > limit * F.col("_spread"))).select(
        "event_id", "car_id", F.col("event_ts").alias("event_time"), "gear", "speed", "rpm", "normal_rpm",
        (off / F.col("_spread")).alias("deviation"))
