"""Data-quality and fleet analytics jobs compared with reference SQL."""

import pytest

from gearwatch.plans import fleet, quality
from gearwatch.plans import reference_sql as sql
from tests.oracle import assert_same

CASES = [
    (quality.validate_sensor_messages, sql.VALIDATED_MESSAGES),
    (quality.quarantine_bad_messages, sql.QUARANTINED_MESSAGES),
    (quality.dedupe_readings, sql.DEDUPED_READINGS),
    (quality.redelivered_messages, sql.REDELIVERED_MESSAGES),
    (quality.late_readings_per_hour, sql.LATE_READINGS_PER_HOUR),
    (quality.enrichment_miss_report, sql.ENRICHMENT_MISSES_PER_HOUR),
    (quality.unknown_car_readings, sql.UNKNOWN_CAR_READINGS),
    (quality.fleet_integrity_report, sql.FLEET_INTEGRITY),
    (quality.duplicate_car_ids, sql.DUPLICATE_CAR_IDS),
    (quality.out_of_range_readings, sql.OUT_OF_RANGE_READINGS),
    (quality.readings_per_ingest_minute, sql.READINGS_PER_INGEST_MINUTE),
    (fleet.latest_reading_per_car, sql.LATEST_READING_PER_CAR),
    (fleet.car_activity_span, sql.CAR_ACTIVITY_SPAN),
    (fleet.expected_gear_distribution, sql.EXPECTED_GEAR_DISTRIBUTION),
    (fleet.alerts_per_car, sql.ALERTS_PER_CAR),
    (fleet.top_alerting_drivers, sql.TOP_ALERTING_DRIVERS),
    (fleet.driver_daily_alerts, sql.DRIVER_DAILY_ALERTS),
    (fleet.alert_rate_by_model, sql.ALERT_RATE_BY_MODEL),
    (fleet.alert_rate_by_color, sql.ALERT_RATE_BY_COLOR),
    (fleet.hourly_alerts_by_brand, sql.HOURLY_ALERTS_BY_BRAND),
    (fleet.sliding_alert_counts, sql.SLIDING_ALERT_COUNTS),
    (fleet.alert_sessions_per_car, sql.ALERT_SESSIONS_PER_CAR),
    (fleet.alert_streaks_per_car, sql.ALERT_STREAKS_PER_CAR),
    (fleet.gear_mismatch_matrix, sql.GEAR_MISMATCH_MATRIX),
    (fleet.speed_histogram_by_model, sql.SPEED_HISTOGRAM_BY_MODEL),
    (fleet.exact_distinct_alerting_cars_per_hour, sql.EXACT_DISTINCT_ALERTING_CARS_PER_HOUR),
    (fleet.approx_heavy_hitter_cars, sql.HEAVY_HITTER_CARS),
    (fleet.alert_rate_by_car, sql.ALERT_RATE_BY_CAR),
    (quality.clock_skew_by_car, sql.CLOCK_SKEW_BY_CAR),
    (quality.ingest_health_by_partition, sql.INGEST_HEALTH_BY_PARTITION),
    (fleet.idle_runs_per_car, sql.IDLE_RUNS_PER_CAR),
    (fleet.alert_summary_by_model_per_hour, sql.ALERT_SUMMARY_BY_MODEL_PER_HOUR),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, query):
    assert_same(job(spark, sf_mid), sf_mid, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, job, query):
    root = f"{data_dir}/odd"
    assert_same(job(spark, root), root, query)
