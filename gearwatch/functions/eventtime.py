"""Event time: strict parsing of the car's clock text and window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted event_time form: date, one space, clock, and an optional
# fraction of 1 to 6 digits. \z anchors at the very end, so a trailing newline
# does not match (a plain $ would allow one).
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def event_timestamp(text: Column) -> Column:
    """``text`` as a TIMESTAMP_NTZ when it has the strict event-time form and
    names a real date and time; null otherwise (ISO 'T'/'Z' forms, zones,
    day-first dates, epoch numbers, impossible clock values, empty text)."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(duration: str) -> int:
    """Length of a fixed duration such as '1 minute' or '5 minutes' in
    microseconds. Months and years have no fixed length and are rejected."""
    parts = duration.lower().split()
    if len(parts) % 2:
        raise ValueError(f"not a duration: {duration!r}")
    total = 0
    for amount, unit in zip(parts[0::2], parts[1::2]):
        unit = unit.rstrip("s")
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unsupported duration unit in {duration!r}")
        total += int(amount) * _UNIT_MICROS[unit]
    if total <= 0:
        raise ValueError(f"duration must be positive: {duration!r}")
    return total


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, read as UTC.

    Built from the calendar date and clock fields, which a TIMESTAMP_NTZ
    carries without a zone, so the result never depends on the session's
    time zone or its daylight-saving rules.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def ntz_from_micros(micros: Column) -> Column:
    """The TIMESTAMP_NTZ that ``ntz_epoch_micros`` turns into ``micros``."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def window_bounds(ts: Column, duration: str) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window holding ``ts``.

    ``F.window`` alone drops rows whose time is null; here it is applied to a
    never-null stand-in and the bounds are nulled again for a null time, so
    every row is kept. On TIMESTAMP_NTZ the window arithmetic involves no
    time zone.
    """
    duration_micros(duration)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    w = F.window(F.coalesce(ts, epoch), duration)
    return F.when(ts.isNotNull(), w.start), F.when(ts.isNotNull(), w.end)
