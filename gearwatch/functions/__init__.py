"""Column expressions shared by the operators. All are Spark built-ins, so they
run inside whole-stage code generation with no Python in the hot path."""

from gearwatch.functions.codec import encode_json, parse_json
from gearwatch.functions.eventtime import EVENT_TIME_PATTERN, event_timestamp, window_bounds
from gearwatch.functions.rules import (
    RANGES,
    alert_condition,
    expected_gear,
    out_of_range_fields,
    speed_bucket,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "RANGES",
    "alert_condition",
    "encode_json",
    "event_timestamp",
    "expected_gear",
    "out_of_range_fields",
    "parse_json",
    "speed_bucket",
    "window_bounds",
]
