"""Record schemas, each declared once.

All fields are nullable: a JSON parser fills a field with null when the message
lacks it or carries a value of the wrong type, whatever the schema says.
"""

from pyspark.sql import types as T

# One sensor reading as the car sends it, in message field order.
READING_FIELDS = ("event_id", "event_time", "car_id", "speed", "rpm", "gear")
READING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("car_id", T.IntegerType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("rpm", T.IntegerType()),
        T.StructField("gear", T.IntegerType()),
    ]
)

# An enriched reading: the reading, then the looked-up names and the derived gear.
# The alert topic carries the same record.
ENRICHED_FIELDS = READING_FIELDS + (
    "driver_id",
    "brand_name",
    "model_name",
    "color_name",
    "expected_gear",
)
ENRICHED_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields)
    + [
        T.StructField("driver_id", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("color_name", T.StringType()),
        T.StructField("expected_gear", T.IntegerType()),
    ]
)

CAR_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("car_brand", T.StringType()),
        T.StructField("car_model", T.StringType()),
    ]
)

CAR_COLORS_SCHEMA = T.StructType(
    [
        T.StructField("color_id", T.IntegerType()),
        T.StructField("color_name", T.StringType()),
    ]
)

CARS_SCHEMA = T.StructType(
    [
        T.StructField("car_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("color_id", T.LongType()),
    ]
)

# Raw messages as the broker stores them; consumers see the payload and position.
SENSOR_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# A topic kept as a folder of Parquet files: the columns a Kafka source exposes
# that the jobs use, with the message body as text.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The per-window alert summary, with the window flattened into two columns.
SUMMARY_COLUMNS = (
    "window_start",
    "window_end",
    "num_of_rows",
    "num_of_black",
    "num_of_white",
    "num_of_silver",
    "maximum_speed",
    "maximum_gear",
    "maximum_rpm",
)
