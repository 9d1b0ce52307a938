"""Shrinking drives to the readings that are needed to restore their speed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import duration_micros, ntz_epoch_micros, ntz_from_micros
from gearwatch.operators.timeline import with_runs

ROWS_PER_BATCH = 10_000


def needed_points(points: Iterable[tuple], error: int) -> Iterator[tuple]:
    """Those of ``points`` (time, value, ...) between which straight lines meet every
    other point to within ``error``. Times are integers and rise.

    After each kept point follows the latest one that a line can reach. Every point
    passed on the way narrows the slopes still allowed; once none is left, no later
    point can be reached. Only the points since the last kept one are held. Slopes are
    compared as fractions, so a point exactly ``error`` away counts as met.
    """
    points = iter(points)
    ahead = list(islice(points, 1))
    reached = 0
    while ahead:
        kept, ahead = ahead[reached], ahead[reached + 1:]
        yield kept
        reached, at = 0, 0
        low = high = None
        while low is None or low[0] * high[1] <= high[0] * low[1]:
            if at == len(ahead):
                point = next(points, None)
                if point is None:
                    break
                ahead.append(point)
            run, rise = ahead[at][0] - kept[0], ahead[at][1] - kept[1]
            if low is None or low[0] * run <= rise * low[1] and rise * high[1] <= high[0] * run:
                reached = at
            if low is None or (rise - error) * low[1] > low[0] * run:
                low = (rise - error, run)
            if high is None or (rise + error) * high[1] < high[0] * run:
                high = (rise + error, run)
            at += 1


def compact_speeds(readings: DataFrame, error: int = 2, max_gap: str = "5 minutes") -> DataFrame:
    """The readings from which each trip's speed can be restored to within ``error``
    km/h at any reading, by straight lines over event time: event_id, car_id,
    trip_start, event_time and speed.

    ``readings`` has car_id, event_ts, event_id and speed, one row per event id, with
    car and time known; pass a materialized frame. Readings without a speed are left
    out, but can begin a trip. Of several at one time the smallest event_id counts.
    The first and last reading of a trip are always kept. Trips are spread over all
    tasks, whichever car they belong to. A task reads its trips row by row in time
    order, so a long trip takes time but not memory.
    """
    since_prev = ntz_epoch_micros(F.col("event_ts")) - ntz_epoch_micros(F.col("prev.event_ts"))
    runs = with_runs(readings, [], F.col("prev").isNull() | (since_prev > duration_micros(max_gap)))
    rows = runs.where("speed IS NOT NULL").select(
        "car_id", ntz_epoch_micros(F.col("run.event_ts")).alias("trip"), ntz_epoch_micros(F.col("event_ts")).alias("at"), "event_id", "speed")
    rows = rows.repartition("car_id", "trip").sortWithinPartitions("car_id", "trip", "at", "event_id")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (row for b in batches for row in zip(*(b[c].tolist() for c in ("at", "speed", "event_id", "car_id", "trip"))))
        kept = []
        for _, trip in groupby(every, key=itemgetter(3, 4)):
            for point in needed_points((next(same) for _, same in groupby(trip, key=itemgetter(0))), error):
                kept.append(point)
                if len(kept) == ROWS_PER_BATCH:
                    yield pd.DataFrame(kept, columns=["at", "speed", "event_id", "car_id", "trip"])
                    kept = []
        yield pd.DataFrame(kept, columns=["at", "speed", "event_id", "car_id", "trip"])

    car, speed = (readings.schema[c].dataType.simpleString() for c in ("car_id", "speed"))
    found = rows.mapInPandas(keep, f"at long, speed {speed}, event_id string, car_id {car}, trip long")
    return found.select("event_id", "car_id", ntz_from_micros(F.col("trip")).alias("trip_start"),
                        ntz_from_micros(F.col("at")).alias("event_time"), "speed")
