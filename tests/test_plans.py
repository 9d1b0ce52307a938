"""Physical plans: one JSON parse per message, lookups broadcast after a
size check, the alert rule applied before the join, no Python in the plan."""

from gearwatch.operators.enrich import bounded_broadcast
from gearwatch.plans import core, fleet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_json_parse_even_under_a_filter(spark, sf_small):
    assert _optimized(core.detect_alerts(spark, sf_small)).count("from_json") == 1
    assert _optimized(core.alert_summary_per_minute(spark, sf_small)).count("from_json") == 1


def test_a_message_is_hashed_no_more_often_for_more_fields(spark, sf_small):
    assert _optimized(core.decode_sensor_messages(spark, sf_small)).count("xxhash64") == 2


def test_decoding_is_compiled(spark, sf_small):
    assert "lambda" not in _optimized(core.decode_sensor_messages(spark, sf_small))


def test_enrichment_broadcasts_small_dimensions_and_filters_first(spark, sf_small):
    plan = _plan(core.detect_alerts(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    optimized = _optimized(core.detect_alerts(spark, sf_small))
    join_at = optimized.index("Join LeftOuter")
    assert optimized.find("(speed#", join_at) > 0 or ">= 120" in optimized[join_at:]


def test_broadcast_only_under_the_row_limit(spark, sf_small):
    cars = spark.read.parquet(f"{sf_small}/cars.parquet")

    def analyzed(df):
        return df._jdf.queryExecution().analyzed().toString().lower()

    assert "broadcast" in analyzed(bounded_broadcast(cars, 10_000))
    assert "broadcast" not in analyzed(bounded_broadcast(cars, 1))


def test_no_python_udfs_in_plans(spark, sf_small):
    for job in (core.enrich_readings, core.alert_summary_per_hour, fleet.alert_streaks_per_car,
                fleet.alert_sessions_per_car, fleet.latest_reading_per_car):
        plan = _plan(job(spark, sf_small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(core.expected_gear(spark, sf_small))
    assert "ReadSchema: struct<msg_offset:bigint,payload:string>" in plan


def test_dedupe_keeps_one_copy_per_key_before_the_shuffle(spark, sf_small):
    from gearwatch.plans import quality

    plan = _plan(quality.dedupe_readings(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_chunked_scans_never_shuffle_rows_by_car_alone(spark, sf_small):
    import re

    for job in (fleet.alert_sessions_per_car, fleet.alert_streaks_per_car, fleet.idle_runs_per_car):
        lines = [ln for ln in _plan(job(spark, sf_small)).splitlines() if ln.strip()]
        by_car_and_chunk = 0
        for i, line in enumerate(lines):
            m = re.search(r"Exchange hashpartitioning\(([^)]*)\)", line)
            if not m:
                continue
            names = [k.split("#")[0].strip() for k in m.group(1).split(",")[:-1]]
            if names == ["car_id", "_chunk"]:
                by_car_and_chunk += 1
            elif names == ["car_id"]:
                # Only the one-row-per-chunk summaries are shuffled by car id.
                below = lines[i + 1]
                assert re.search(r"Aggregate\(keys?=\[car_id#\d+, _chunk", below), below
        assert by_car_and_chunk >= 1
