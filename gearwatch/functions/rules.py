"""The gear rule, the alert rule and sensor range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BAND = 30
DEFAULT_MIN_SPEED = 120
DEFAULT_MIN_RPM = 6000

# Inclusive ranges a sensor can report, in the order fields are listed.
RANGES = (("speed", 0, 199), ("rpm", 0, 7999), ("gear", 1, 7))


def expected_gear(speed: Column, band: int = DEFAULT_BAND) -> Column:
    """``speed / band`` rounded to the nearest integer, halves away from zero.

    Computed in exact integer arithmetic on 64-bit values, so ties such as
    15/30 or 135/30 never depend on floating-point error and no speed can
    overflow. Null speed gives null. Not clamped to the gears a car has.
    """
    if not isinstance(band, int) or isinstance(band, bool) or band <= 0:
        raise ValueError(f"band must be a positive integer, got {band!r}")
    s = speed.cast("long")
    magnitude = F.floor((F.abs(s) * 2 + F.lit(band)) / F.lit(2 * band))
    return F.when(s.isNull(), F.lit(None)).otherwise(F.signum(s) * magnitude).cast("int")


def alert_condition(
    speed: Column,
    rpm: Column,
    gear: Column,
    expected: Column,
    min_speed: int = DEFAULT_MIN_SPEED,
    min_rpm: int = DEFAULT_MIN_RPM,
) -> Column:
    """True when speed and rpm reach their thresholds (inclusive) and the
    engaged gear differs from the expected one. A null anywhere gives null,
    which a filter treats as false."""
    return (speed >= F.lit(min_speed)) & (rpm >= F.lit(min_rpm)) & (gear != expected)


def out_of_range_fields(*columns: Column) -> Column:
    """Comma-joined names of the non-null fields outside their sensor range,
    in the order speed, rpm, gear; empty text when all are in range."""
    flags = []
    for (name, low, high), col in zip(RANGES, columns):
        flags.append(F.when((col < low) | (col > high), F.lit(name)))
    return F.concat_ws(",", *flags)


def speed_bucket(speed: Column, width: int = 10) -> Column:
    """The largest multiple of ``width`` not above ``speed`` (-12 gives -20), or
    null if that is beyond 32 bits."""
    low = speed.cast("long") - F.pmod(speed.cast("long"), F.lit(width))
    return low.try_cast("int")
