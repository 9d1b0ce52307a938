"""Decoding raw sensor messages into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.codec import parse_json
from gearwatch.functions.eventtime import event_timestamp
from gearwatch.schemas import ENRICHED_SCHEMA, READING_SCHEMA


def decode_messages(messages: DataFrame, payload: str = "payload",
                    keep: tuple[str, ...] = ("msg_offset", "ingest_time"), is_object: str | None = None) -> DataFrame:
    """One reading per message: the ``keep`` columns, then the six reading
    fields parsed from ``payload``, and whether it is a JSON object if ``is_object``
    names a column for that. Unreadable messages stay as null rows."""
    return parse_json(messages, payload, READING_SCHEMA, keep=list(keep), is_object=is_object)


def decode_enriched(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode enriched or alert topic messages with the eleven-field schema."""
    return parse_json(messages, value, ENRICHED_SCHEMA, keep=list(keep))


def with_event_ts(readings: DataFrame, name: str = "event_ts") -> DataFrame:
    """Add the parsed event time (TIMESTAMP_NTZ, null when not well formed)."""
    return readings.withColumn(name, event_timestamp(F.col("event_time")))
