"""Shrunk speed curves and early warnings, on readings made up for these tests."""

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import ntz_epoch_micros
from gearwatch.operators.compaction import compact_speeds, needed_points
from gearwatch.operators.warning import alert_risks, with_signs
from gearwatch.plans import drives

NOON = dt.datetime(2024, 3, 4, 12)


def readings(spark, rows):
    """Rows of (car, seconds after noon, event id, speed, rpm, gear)."""
    full = [(car, NOON + dt.timedelta(seconds=s), e, *values) for car, s, e, *values in rows]
    return spark.createDataFrame(full, "car_id int, event_ts timestamp_ntz, event_id string, speed int, rpm int, gear int")


def met(points, a, b, error):
    """Whether the line from point a to point b meets all points between to within error."""
    (t, v), (u, w) = points[a][:2], points[b][:2]
    return all(abs(v + Fraction((w - v) * (x - t), u - t) - y) <= error for x, y, *_ in points[a + 1:b])


def needed_by_trying(points, error):
    kept = [0]
    while kept[-1] < len(points) - 1:
        kept.append(max(b for b in range(kept[-1] + 1, len(points)) if met(points, kept[-1], b, error)))
    return [points[i] for i in kept]


@pytest.mark.parametrize("step", [1, 2, 5])
def test_kept_points_match_trying_all_lines(step):
    rng = random.Random(step)
    for _ in range(60):
        points, at, value = [], 0, 50
        for _ in range(rng.randint(1, 60)):
            at += rng.choice([1, 2, 2, 7])
            value += rng.choice([-step, 0, 0, step])
            points.append((at, value))
        for error in (0, 2):
            assert list(needed_points(points, error)) == needed_by_trying(points, error)
    assert list(needed_points([], 2)) == []


def test_exactly_the_error_is_allowed_and_trips_stay_apart(spark):
    r = readings(spark, [(1, 0, "a", None, 0, 1), (1, 2, "b", 10, 0, 1), (1, 4, "d", 12, 0, 1), (1, 4, "c", 8, 0, 1), (1, 6, "e", 10, 0, 1),
                         (1, 400, "f", 10, 0, 1), (2, 4, "g", 10, 0, 1), (2, 6, "h", 13, 0, 1), (2, 8, "i", 10, 0, 1), (3, 0, "j", None, 0, 1)])
    got = {g.event_id: (g.trip_start - NOON).total_seconds() for g in compact_speeds(r).collect()}
    assert got == {"b": 0, "e": 0, "f": 400, "g": 4, "h": 4, "i": 4}
    assert compact_speeds(r.limit(0)).count() == 0


def test_every_speed_can_be_restored_and_a_rerun_stores_nothing_twice(spark, sf_mid, tmp_path):
    kept = drives.compact_speed_curves(spark, sf_mid, folder=str(tmp_path)).collect()
    again = drives.compact_speed_curves(spark, sf_mid, folder=str(tmp_path)).collect()
    assert sorted(kept) == sorted(again) and len({k.event_id for k in kept}) == len(kept)
    curves, points = {}, {}
    for k in kept:
        curves.setdefault((k.car_id, k.trip_start), []).append((k.event_time, k.event_id))
    read = drives._drive_readings(spark, sf_mid).where("speed IS NOT NULL")
    first = read.groupBy("car_id", "event_ts").agg(F.min(F.struct("event_id", "speed")).alias("one"))
    for r in first.select("car_id", "event_ts", ntz_epoch_micros(F.col("event_ts")).alias("at"), "one.*").collect():
        points.setdefault(r.car_id, []).append((r.at, r.speed, r.event_id, r.event_ts))
    seen = 0
    for (car, _), curve in curves.items():
        begin, end = min(curve)[0], max(curve)[0]
        trip = sorted(p for p in points[car] if begin <= p[3] <= end)
        assert [p[2] for p in needed_by_trying(trip, 2)] == [e for _, e in sorted(curve)]
        seen += len(trip)
    assert seen == sum(map(len, points.values())) > len(kept)


def test_signs_see_a_minute_to_either_side_across_chunks(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 2]), 10 * rng.randint(0, 400), f"e{i}", rng.choice([60, 130]), rng.choice([3000, 6500]), rng.choice([2, 4])) for i in range(600)]
    rows.append((1, 5, "none", None, 6500, 1))
    alerts = [(car, s) for car, s, _, speed, rpm, gear in rows if speed == 130 and rpm == 6500 and gear != 4]
    got = {g.event_id: g for g in with_signs(readings(spark, rows)).collect()}
    assert len(got) == 600
    for car, s, e, speed, *_ in rows[:-1]:
        before = [v for c, t, _, v, *_ in rows[:-1] if c == car and s - 60 <= t < s]
        assert got[e].leads == any(c == car and s < t <= s + 60 for c, t in alerts)
        assert got[e].recent_alerts == sum(c == car and s - 60 <= t < s for c, t in alerts)
        assert got[e].speed_change == pytest.approx(speed - sum(before) / len(before) if before else 0)


def test_risks_rank_readings_before_alerts_first(spark, data_dir):
    read = drives._drive_readings(spark, f"{data_dir}/sf0.1")
    rated = alert_risks(read)
    truth = with_signs(read).select("event_id", "leads", "alerting")
    judged = rated.join(truth, "event_id").select("risk", "leads", "alerting").toPandas()
    assert len(judged) == rated.count() and judged["risk"].between(0, 1).all() and not judged["alerting"].any()
    ranks, led = judged["risk"].rank(), judged["leads"]
    pairs = led.sum() * (~led).sum()
    assert led.sum() >= 1000 and (ranks[led].sum() - led.sum() * (led.sum() + 1) / 2) / pairs > 0.95


def test_risks_without_any_alert_or_reading(spark):
    r = readings(spark, [(1, 100 * i, f"e{i}", 50, 2000, 2) for i in range(10)])
    assert [(g.event_id, g.risk) for g in alert_risks(r).orderBy("event_id").collect()] == [(f"e{i}", 0.0) for i in range(5, 10)]
    late = alert_risks(r, cutoff=NOON + dt.timedelta(seconds=800)).collect()
    assert {g.event_id for g in late} == {"e8", "e9"}
    assert alert_risks(r.limit(0)).count() == 0
