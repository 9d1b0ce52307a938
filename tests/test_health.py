"""Drifting clocks and wearing engines, against brute force on readings made up for
these tests."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearwatch.operators import health
from gearwatch.plans import drives

NOON = dt.datetime(2024, 3, 4, 12)


def readings(spark, rows):
    """Rows of (car, seconds after noon, lag in seconds, speed, rpm, gear)."""
    full = [(car, NOON + dt.timedelta(seconds=t), f"e{i}", speed, rpm, gear, (NOON + dt.timedelta(seconds=t + lag)).replace(tzinfo=dt.timezone.utc))
            for i, (car, t, lag, speed, rpm, gear) in enumerate(rows)]
    return spark.createDataFrame(full, "car_id int, event_ts timestamp_ntz, event_id string, speed int, rpm int, gear int, ingest_time timestamp")


def best_line(points):
    """By trying all pairs of points: the line below all of them with the least sum of
    distances, of several the steepest."""
    lines = []
    for (a, b), (c, d) in combinations(sorted(set(points)), 2):
        if a < c:
            slope = (d - b) / (c - a)
            over = [y - b - slope * (x - a) for x, y in points]
            if min(over) > -1e-7:
                lines.append((round(sum(over), 5), -slope, b + slope * (min(points)[0] - a)))
    return min(lines)


def test_clock_lines_match_brute_force(spark):
    rng = random.Random(1)
    cars = {1: [(t * 600, 5 - t * 0.01 + rng.choice([0.25, 1, 90])) for t in range(60)], 2: [(0, 1.0), (100, 3.0)], 3: [(0, 1.0), (50, 0.0), (100, 1.0)],
            4: [(7, 2.0), (7, 1.0)], 5: [(rng.randint(0, 9) * 100, rng.randint(-3, 3)) for _ in range(30)]}
    r = readings(spark, [(car, t, lag, 1, 1, 1) for car, points in cars.items() for t, lag in points]).repartition(3)
    lines = health.clock_lines(r)
    got = {g.car_id: (g.first_event, g.ahead_s, g.drift_s_per_day, g.readings) for g in lines.collect()}
    assert set(got) == {1, 2, 3, 5}
    for car, (first, ahead, drift, n) in got.items():
        _, slope, value = best_line(cars[car])
        assert first == NOON + dt.timedelta(seconds=min(cars[car])[0]) and n == len(cars[car])
        assert ahead == pytest.approx(-value, abs=1e-5) and drift == pytest.approx(slope * 86_400, abs=1e-3)
    right = health.correct_times(r, lines).where("corrected_ts IS NOT NULL")
    early = right.select((F.unix_micros("ingest_time") - F.unix_micros(F.col("corrected_ts").cast("timestamp"))).alias("lag")).agg(F.min("lag")).first()[0]
    assert early == pytest.approx(0, abs=2) and right.count() == r.where("car_id != 4").count()


def test_wear_onset_matches_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for car, onset in ((1, 60), (2, 999), (3, 40)):
        for _ in range(150):
            day, speed, gear = rng.uniform(0, 120), rng.randint(20, 60), rng.choice([2, 3])
            wear = max(0, day - onset) * (4 if car == 1 else -3)
            rows.append((car, day * 86_400, 1, speed, int(900 + 30 * speed / gear + wear + rng.gauss(0, 12)), gear))
        rows += [(car, 5 * 86_400, 1, 30, 9000, 6), (car, 50 * 86_400, 1, 30, None, 2), (car, 50 * 86_400, 1, 0, 800, 2)]
    expected = {}
    for car in (1, 2, 3):
        own = [r for r in rows if r[0] == car and r[3] and r[4] is not None]
        first, points = min(r[1] for r in own), []
        for gear in (2, 3):
            some = np.array([(r[1], r[3], r[4]) for r in own if r[5] == gear])
            new = some[some[:, 0] <= first + 30 * 86_400]
            slope, start = np.polyfit(new[:, 1], new[:, 2], 1)
            points += [(t, rpm - start - slope * speed) for t, speed, rpm in some]
        t, e = np.array(sorted(points)).T
        fits = []
        for at in t[:-10]:
            x = np.maximum(0, t - at) / 86_400
            (slope, level), left = np.polyfit(x, e, 1), 0
            left = ((e - level - slope * x) ** 2).sum()
            fits.append((left, at, slope))
        left, at, slope = min(fits)
        explained = 1 - left / ((e - e.mean()) ** 2).sum()
        if explained > 0.3:
            expected[car] = (at, slope, explained, len(t))
    got = {g.car_id: ((g.onset_time - NOON).total_seconds(), g.rpm_per_day, g.explained, g.readings) for g in health.wear_onsets(readings(spark, rows)).collect()}
    assert set(got) == set(expected) == {1, 3}
    for car in got:
        assert got[car] == pytest.approx(expected[car], rel=1e-6)


def test_corrected_readings_are_written(spark, sf_small, tmp_path):
    lines = drives.clock_drift_per_car(spark, sf_small, str(tmp_path / "corrected"))
    written = spark.read.parquet(str(tmp_path / "corrected"))
    assert lines.agg(F.sum("readings")).first()[0] == written.where("corrected_ts IS NOT NULL").count() > 0
