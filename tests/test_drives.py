"""Trips, frozen sensors, drivetrain faults and the history of readings."""

import datetime as dt
import random

import pytest

from gearwatch.operators import drives as operators
from gearwatch.plans import drives
from gearwatch.plans import reference_sql as sql
from tests.oracle import assert_same

CASES = [
    (drives.driver_logbook, sql.DRIVER_LOGBOOK),
    (drives.drivetrain_anomalies, sql.DRIVETRAIN_ANOMALIES),
    (drives.stuck_sensor_runs, sql.STUCK_SENSOR_RUNS),
    (drives.archive_enriched_history, sql.ENRICHED_HISTORY),
    (drives.silent_cars, sql.SILENT_CARS),
    (drives.alert_follow_ups, sql.ALERT_FOLLOW_UPS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, query, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, query)


def readings(spark, rows):
    """Made-up readings of car 1: (seconds after noon, event id, speed, rpm, gear)."""
    noon = dt.datetime(2024, 3, 4, 12)
    full = [(1, noon + dt.timedelta(seconds=s), e, *values) for s, e, *values in rows]
    return spark.createDataFrame(full, "car_id int, event_ts timestamp_ntz, event_id string, speed int, rpm int, gear int")


def test_trip_splits_after_more_than_five_minutes(spark):
    r = readings(spark, [(0, "a", 60, 2000, 2), (300, "b", None, 2000, 2), (600, "c", 130, 6500, 1), (901, "d", 0, 700, 1)])
    got = operators.trips(r).orderBy("trip_start").collect()
    assert [(g.readings, g.distance_km, g.alerts) for g in got] == [(3, 5.0, 1), (1, 0.0, 0)]


def test_driver_is_the_one_when_the_trip_began(spark):
    versions = spark.sql("""SELECT * FROM VALUES (1, 1L, TIMESTAMP '2024-03-04 11:00:00Z', 7L),
        (2, 1L, TIMESTAMP '2024-03-04 12:00:00Z', 8L), (3, 1L, TIMESTAMP '2024-03-04 12:00:00Z', 9L),
        (4, 1L, TIMESTAMP '2024-03-04 12:00:01Z', 5L) AS v(version_id, car_id, valid_from, driver_id)""")
    r = readings(spark, [(-7200, "z", 10, 900, 1), (0, "a", 60, 2000, 2), (10, "b", 60, 2000, 2)])
    got = operators.logbook(r, versions).orderBy("trip_start").collect()
    assert [g.driver_id for g in got] == [None, "9"]


def test_stuck_run_ends_at_a_null_and_outlasts_a_gap(spark):
    r = readings(spark, [(0, "a", 50, 2000, 2), (9000, "b", 50, 2000, 2), (9002, "c", 50, None, 2),
                         (9004, "d", 50, 2000, 2), (9006, "e", 0, 700, 1), (9008, "f", 0, 700, 1)])
    got = operators.stuck_runs(r).collect()
    assert [(g.first_event_id, g.readings, g.speed, g.rpm, g.gear) for g in got] == [("a", 2, 50, 2000, 2)]


def test_rpm_far_from_the_line_is_listed(spark):
    rows = [(i, f"e{i:02d}", 20 + i, 40 * (20 + i) + i % 2, 2) for i in range(40)]
    rows[20] = (20, "slip", 40, 5000, 2)
    flat = [(100 + i, f"f{i}", 30, 1000 * i, 3) for i in range(5)]
    assert [g.event_id for g in operators.rpm_anomalies(readings(spark, rows + flat)).collect()] == ["slip"]


def test_repeated_archive_run_stores_each_reading_once(spark, sf_small, tmp_path):
    folder = str(tmp_path / "history")
    first = drives.archive_enriched_history(spark, sf_small, folder).count()
    again = drives.archive_enriched_history(spark, sf_small, folder)
    assert first == again.count() == again.select("event_id").distinct().count() > 0


def first_manoeuvre(rows, begin, span, rate=5):
    """By trying all triples: the manoeuvre that ends first, then has the latest surge,
    then the earliest alert."""
    def change(i):
        (s, _, v, *_), (t, _, w, *_) = rows[i - 1], rows[i]
        return (w - v) / (t - s) if i and t > s and v is not None and w is not None else 0

    def alerts(i):
        _, _, v, rpm, gear = rows[i]
        return v is not None and v >= 120 and rpm >= 6000 and gear != (v + 15) // 30

    tried = [(b, -s, a) for b in range(begin, len(rows)) if change(b) <= -rate for a in range(begin, b) if alerts(a)
             for s in range(begin, a) if change(s) >= rate and rows[b][0] - rows[s][0] <= span]
    return min(tried, default=None)


def test_manoeuvres_match_all_triples(spark):
    versions = spark.sql("SELECT 1L AS version_id, 1L AS car_id, TIMESTAMP '2024-03-04 11:00:00Z' AS valid_from, 7L AS driver_id")
    for seed in range(4):
        rng = random.Random(seed)
        rows, at, speed = [], 0, 100
        for i in range(300):
            at += rng.choice([0, 1, 2, 2, 2, 40, 110])
            speed = max(0, min(199, (speed or 100) + rng.choice([-12, -4, 0, 4, 12, 30])))
            rows.append((at, f"e{i:03d}", speed if rng.random() < 0.97 else None, rng.choice([3000, 6500]), rng.choice([3, 5])))
        expected, begin = [], 0
        while found := first_manoeuvre(rows, begin, 120):
            brake, surge, alert = found[0], -found[1], found[2]
            expected.append((rows[brake][1], rows[surge][0], rows[alert][0], rows[brake][0]))
            begin = brake + 1
        noon = dt.datetime(2024, 3, 4, 12)
        got = operators.risky_manoeuvres(readings(spark, rows), versions).collect()
        assert sorted((g.brake_event_id, *((t - noon).total_seconds() for t in (g.surge_time, g.alert_time, g.brake_time))) for g in got) == sorted(expected)
        assert len(expected) > 3 and {g.driver_id for g in got} == {"7"}

