"""Reference SQL, in DuckDB's dialect, stating what the batch jobs return.

Each constant is a complete query over views named after the tables
(``sensor_messages``, ``cars``, ``car_models``, ``car_colors``). The test suite
runs them in DuckDB and compares the results with the Spark jobs. The shared
pieces below are the decoding, event-time and enrichment rules written once.
"""

# Decoding: a payload that is valid JSON and an object is parsed. DuckDB also
# accepts trailing commas, NaN and infinities, so these are ruled out. Text fields
# take strings as they are and other JSON values as their JSON text; integer
# fields take JSON integers that fit in 32 bits.
_TEXT = """CASE json_type(j, '$."{f}"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."{f}"')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$."{f}"')::VARCHAR END AS {f}"""
_INT = """CASE WHEN json_type(j, '$."{f}"') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract(j, '$."{f}"')::VARCHAR AS INTEGER) END AS {f}"""

IS_OBJECT = """(json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(payload, '"([^"\\\\]|\\\\.)*"', '', 'g'), ',\\s*[]}]|NaN|Inf'))"""

DECODED_CTE = (
    """decoded AS (
  SELECT msg_offset, topic_partition, ingest_time, payload,
    """
    + ",\n    ".join([_TEXT.format(f="event_id"), _TEXT.format(f="event_time")]
                     + [_INT.format(f=f) for f in ("car_id", "speed", "rpm", "gear")])
    + """
  FROM (SELECT *, CASE WHEN """ + IS_OBJECT + """
                       THEN payload::JSON END AS j
        FROM sensor_messages) m
),
readings AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
         THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_ts,
    CAST(sign(CAST(speed AS BIGINT)) * ((2 * abs(CAST(speed AS BIGINT)) + 30) // 60) AS INTEGER) AS expected_gear
  FROM decoded
)"""
)

ENRICHED_CTE = (
    DECODED_CTE
    + """,
enriched AS (
  SELECT r.msg_offset, r.ingest_time, r.event_ts,
    r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear,
    CAST(c.driver_id AS VARCHAR) AS driver_id,
    m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
    r.expected_gear,
    c.car_id IS NOT NULL AS has_car,
    m.model_id IS NOT NULL AS has_model,
    k.color_id IS NOT NULL AS has_color
  FROM readings r
  LEFT JOIN cars c ON CAST(r.car_id AS BIGINT) = c.car_id
  LEFT JOIN car_models m ON c.model_id = m.model_id
  LEFT JOIN car_colors k ON c.color_id = k.color_id
),
alerts AS (
  SELECT * FROM enriched
  WHERE speed >= 120 AND rpm >= 6000 AND gear <> expected_gear
)"""
)

ENRICHED_COLUMNS = ("event_id, event_time, car_id, speed, rpm, gear, driver_id, brand_name, "
                    "model_name, color_name, expected_gear")


def _summary(width: str) -> str:
    return (
        "WITH " + ENRICHED_CTE + f""",
w AS (SELECT *, time_bucket(INTERVAL '{width}', event_ts, TIMESTAMP '1970-01-01') AS window_start
      FROM alerts WHERE event_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL '{width}' AS window_end,
  count(*) AS num_of_rows,
  count(*) FILTER (WHERE color_name = 'Black') AS num_of_black,
  count(*) FILTER (WHERE color_name = 'White') AS num_of_white,
  count(*) FILTER (WHERE color_name = 'Silver') AS num_of_silver,
  max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM w GROUP BY window_start"""
    )


PUBLISHED_CAR_MODELS = "SELECT model_id, car_brand, car_model FROM car_models"
PUBLISHED_CAR_COLORS = "SELECT color_id, color_name FROM car_colors"

DECODED_MESSAGES = ("WITH " + DECODED_CTE + """
SELECT msg_offset, ingest_time, event_id, event_time, car_id, speed, rpm, gear FROM decoded""")

READINGS_JOINED_TO_CARS = ("WITH " + DECODED_CTE + """
SELECT r.msg_offset, r.car_id, c.driver_id, c.model_id, c.color_id
FROM readings r LEFT JOIN cars c ON CAST(r.car_id AS BIGINT) = c.car_id""")

READINGS_JOINED_TO_MODELS = ("WITH " + DECODED_CTE + """
SELECT r.msg_offset, c.model_id, m.car_brand, m.car_model
FROM readings r LEFT JOIN cars c ON CAST(r.car_id AS BIGINT) = c.car_id
LEFT JOIN car_models m ON c.model_id = m.model_id""")

READINGS_JOINED_TO_COLORS = ("WITH " + DECODED_CTE + """
SELECT r.msg_offset, c.color_id, k.color_name
FROM readings r LEFT JOIN cars c ON CAST(r.car_id AS BIGINT) = c.car_id
LEFT JOIN car_colors k ON c.color_id = k.color_id""")

EXPECTED_GEARS = "WITH " + DECODED_CTE + "\nSELECT msg_offset, speed, expected_gear FROM readings"

ENRICHED_READINGS = "WITH " + ENRICHED_CTE + f"\nSELECT {ENRICHED_COLUMNS} FROM enriched"

ALERTS = "WITH " + ENRICHED_CTE + f"\nSELECT {ENRICHED_COLUMNS} FROM alerts"

# Compact JSON of each enriched row, fields in order; merging into '{}' drops
# the null fields.
ENCODED_ENRICHED_JSON = ("WITH " + ENRICHED_CTE + """
SELECT CAST(json_merge_patch('{}', json_object(
  'event_id', event_id, 'event_time', event_time, 'car_id', car_id, 'speed', speed, 'rpm', rpm, 'gear', gear,
  'driver_id', driver_id, 'brand_name', brand_name, 'model_name', model_name, 'color_name', color_name,
  'expected_gear', expected_gear)) AS VARCHAR) AS value
FROM enriched""")

ALERTS_CUSTOM_THRESHOLDS = ("WITH " + ENRICHED_CTE + """,
e25 AS (SELECT * EXCLUDE (expected_gear),
          CAST(sign(CAST(speed AS BIGINT)) * ((2 * abs(CAST(speed AS BIGINT)) + 25) // 50) AS INTEGER) AS expected_gear
        FROM enriched)
SELECT """ + ENRICHED_COLUMNS + """ FROM e25
WHERE speed >= 100 AND rpm >= 5000 AND gear <> expected_gear""")

WINDOW_ASSIGNMENT_PER_MINUTE = ("WITH " + DECODED_CTE + """
SELECT msg_offset, event_time,
  time_bucket(INTERVAL '1 minute', event_ts, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '1 minute', event_ts, TIMESTAMP '1970-01-01') + INTERVAL '1 minute' AS window_end
FROM readings""")

ALERT_SUMMARY_PER_MINUTE = _summary("1 minute")
ALERT_SUMMARY_PER_HOUR = _summary("1 hour")
ALERT_SUMMARY_PER_DAY = _summary("1 day")

ALERT_COUNT_PER_MINUTE = ("SELECT window_start, window_end, num_of_rows FROM ("
                          + ALERT_SUMMARY_PER_MINUTE + ")")
ALERT_COLOR_COUNTS_PER_HOUR = ("SELECT window_start, window_end, num_of_black, num_of_white, num_of_silver FROM ("
                               + ALERT_SUMMARY_PER_HOUR + ")")
ALERT_PEAK_METRICS_PER_HOUR = ("SELECT window_start, window_end, maximum_speed, maximum_gear, maximum_rpm FROM ("
                               + ALERT_SUMMARY_PER_HOUR + ")")

# ---- data quality -------------------------------------------------------

_VALIDATED_CTE = (
    DECODED_CTE
    + """,
validated AS (
  SELECT *, CASE
      WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload::JSON) <> 'OBJECT' THEN 'not_json_object'
      WHEN event_id IS NULL OR event_time IS NULL OR car_id IS NULL OR speed IS NULL
           OR rpm IS NULL OR gear IS NULL THEN 'missing_field'
      WHEN event_ts IS NULL THEN 'bad_event_time' END AS reason
  FROM readings
)"""
)

VALIDATED_MESSAGES = ("WITH " + _VALIDATED_CTE
                      + "\nSELECT msg_offset, reason IS NULL AS is_valid, reason FROM validated")

QUARANTINED_MESSAGES = ("WITH " + _VALIDATED_CTE + """
SELECT msg_offset, topic_partition, ingest_time, payload, reason FROM validated WHERE reason IS NOT NULL""")

DEDUPED_READINGS = ("WITH " + DECODED_CTE + """
SELECT msg_offset, event_id, event_time, car_id, speed, rpm, gear FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS copy
  FROM readings WHERE event_id IS NOT NULL) WHERE copy = 1""")

REDELIVERED_MESSAGES = ("WITH " + DECODED_CTE + """
SELECT event_id, count(*) AS copies, count(DISTINCT payload) AS distinct_payloads,
  min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
  min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest,
  (epoch_us(max(ingest_time)) - epoch_us(min(ingest_time))) / 1e6 AS spread_seconds
FROM readings WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2""")

LATE_READINGS_PER_HOUR = ("WITH " + DECODED_CTE + """,
lagged AS (SELECT *, (epoch_us(ingest_time) - epoch_us(event_ts)) / 1e6 AS lag FROM readings WHERE event_ts IS NOT NULL)
SELECT time_bucket(INTERVAL '1 hour', event_ts, TIMESTAMP '1970-01-01') AS window_start,
  count(*) AS readings, count(*) FILTER (WHERE lag > 60) AS late_readings,
  count(*) FILTER (WHERE lag < 0) AS early_readings, max(lag) AS max_lag_seconds
FROM lagged GROUP BY 1""")

ENRICHMENT_MISSES_PER_HOUR = ("WITH " + ENRICHED_CTE + """
SELECT time_bucket(INTERVAL '1 hour', event_ts, TIMESTAMP '1970-01-01') AS window_start,
  count(*) AS enriched_rows,
  count(*) FILTER (WHERE NOT has_car) AS unknown_car,
  count(*) FILTER (WHERE has_car AND NOT has_model) AS unknown_model,
  count(*) FILTER (WHERE has_car AND NOT has_color) AS unknown_color
FROM enriched GROUP BY 1""")

UNKNOWN_CAR_READINGS = ("WITH " + DECODED_CTE + """
SELECT car_id, count(*) AS messages, count(DISTINCT event_id) AS distinct_events,
  min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM readings r
WHERE car_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cars c WHERE c.car_id = CAST(r.car_id AS BIGINT))
GROUP BY car_id""")

FLEET_INTEGRITY = """WITH f AS (
  SELECT c.*,
    count(*) OVER (PARTITION BY c.car_id) AS ids,
    count(*) OVER (PARTITION BY c.car_id, c.driver_id, c.model_id, c.color_id) AS same_rows,
    m.model_id IS NOT NULL AS has_model, k.color_id IS NOT NULL AS has_color
  FROM cars c
  LEFT JOIN car_models m ON c.model_id = m.model_id
  LEFT JOIN car_colors k ON c.color_id = k.color_id
)
SELECT 'duplicate_car_id' AS issue, count(*) FILTER (WHERE ids >= 2) AS affected_rows,
       count(DISTINCT car_id) FILTER (WHERE ids >= 2) AS affected_cars FROM f
UNION ALL SELECT 'repeated_row', count(*) FILTER (WHERE same_rows >= 2),
       count(DISTINCT car_id) FILTER (WHERE same_rows >= 2) FROM f
UNION ALL SELECT 'unknown_model', count(*) FILTER (WHERE NOT has_model),
       count(DISTINCT car_id) FILTER (WHERE NOT has_model) FROM f
UNION ALL SELECT 'unknown_color', count(*) FILTER (WHERE color_id IS NOT NULL AND NOT has_color),
       count(DISTINCT car_id) FILTER (WHERE color_id IS NOT NULL AND NOT has_color) FROM f
UNION ALL SELECT 'missing_color', count(*) FILTER (WHERE color_id IS NULL),
       count(DISTINCT car_id) FILTER (WHERE color_id IS NULL) FROM f
UNION ALL SELECT 'missing_driver', count(*) FILTER (WHERE driver_id IS NULL),
       count(DISTINCT car_id) FILTER (WHERE driver_id IS NULL) FROM f"""

DUPLICATE_CAR_IDS = ("WITH " + DECODED_CTE + """,
dup AS (SELECT car_id, count(*) AS cars_rows,
          count(DISTINCT row(driver_id, model_id, color_id)) AS distinct_versions
        FROM cars GROUP BY car_id HAVING count(*) >= 2),
n AS (SELECT CAST(car_id AS BIGINT) AS car_id, count(*) AS readings FROM readings
      WHERE car_id IS NOT NULL GROUP BY 1)
SELECT d.car_id, d.cars_rows, d.distinct_versions, coalesce(n.readings, 0) AS readings,
  coalesce(n.readings, 0) * d.cars_rows AS enriched_rows
FROM dup d LEFT JOIN n ON d.car_id = n.car_id""")

OUT_OF_RANGE_READINGS = ("WITH " + DECODED_CTE + """,
f AS (SELECT *, concat_ws(',',
        CASE WHEN speed < 0 OR speed > 199 THEN 'speed' END,
        CASE WHEN rpm < 0 OR rpm > 7999 THEN 'rpm' END,
        CASE WHEN gear < 1 OR gear > 7 THEN 'gear' END) AS fields FROM readings)
SELECT msg_offset, car_id, speed, rpm, gear, fields FROM f WHERE fields <> ''""")

READINGS_PER_INGEST_MINUTE = ("WITH " + _VALIDATED_CTE + """
SELECT time_bucket(INTERVAL '1 minute', ingest_time) AS window_start, count(*) AS messages,
  count(*) FILTER (WHERE reason = 'not_json_object') AS not_json_object,
  count(DISTINCT car_id) AS distinct_cars
FROM validated GROUP BY 1""")

# ---- fleet analytics ----------------------------------------------------

LATEST_READING_PER_CAR = ("WITH " + DECODED_CTE + """
SELECT car_id, msg_offset, event_id, event_time, speed, rpm, gear FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY event_ts DESC, msg_offset DESC) AS pos
  FROM readings WHERE car_id IS NOT NULL AND event_ts IS NOT NULL) WHERE pos = 1""")

CAR_ACTIVITY_SPAN = ("WITH " + DECODED_CTE + """
SELECT car_id, count(*) AS messages, count(DISTINCT event_id) AS distinct_events,
  min(event_ts) AS first_event, max(event_ts) AS last_event
FROM readings WHERE car_id IS NOT NULL GROUP BY car_id""")

EXPECTED_GEAR_DISTRIBUTION = ("WITH " + DECODED_CTE + """
SELECT expected_gear, count(*) AS readings, count(*) FILTER (WHERE gear = expected_gear) AS matching_gear
FROM readings GROUP BY expected_gear""")

ALERTS_PER_CAR = ("WITH " + ENRICHED_CTE + """
SELECT car_id, count(*) AS alerts, count(DISTINCT event_id) AS distinct_events,
  max(speed) AS max_speed, max(rpm) AS max_rpm FROM alerts GROUP BY car_id""")

TOP_ALERTING_DRIVERS = ("WITH " + ENRICHED_CTE + """,
d AS (SELECT driver_id, count(*) AS alerts, count(DISTINCT car_id) AS cars
      FROM alerts WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, driver_id ASC) AS INTEGER) AS rank, driver_id, alerts, cars
FROM d ORDER BY alerts DESC, driver_id ASC LIMIT 10""")

DRIVER_DAILY_ALERTS = ("WITH " + ENRICHED_CTE + """
SELECT driver_id, CAST(event_ts AS DATE) AS day, count(*) AS alerts, count(DISTINCT car_id) AS cars
FROM alerts WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2""")

ALERT_RATE_BY_MODEL = ("WITH " + ENRICHED_CTE + """,
g AS (SELECT brand_name, model_name, count(*) AS readings,
        count(*) FILTER (WHERE speed >= 120 AND rpm >= 6000 AND gear <> expected_gear) AS alerts
      FROM enriched GROUP BY brand_name, model_name)
SELECT brand_name, model_name, readings, alerts, alerts / readings AS alert_share FROM g""")

ALERT_RATE_BY_COLOR = ("WITH " + ENRICHED_CTE + """,
g AS (SELECT color_name, count(*) AS readings,
        count(*) FILTER (WHERE speed >= 120 AND rpm >= 6000 AND gear <> expected_gear) AS alerts
      FROM enriched GROUP BY color_name)
SELECT color_name, readings, alerts, alerts / readings AS alert_share FROM g""")

HOURLY_ALERTS_BY_BRAND = ("WITH " + ENRICHED_CTE + """
SELECT time_bucket(INTERVAL '1 hour', event_ts, TIMESTAMP '1970-01-01') AS window_start, brand_name,
  count(*) AS alerts, max(speed) AS max_speed
FROM alerts WHERE event_ts IS NOT NULL GROUP BY 1, 2""")

SLIDING_ALERT_COUNTS = ("WITH " + ENRICHED_CTE + """,
s AS (SELECT a.*, time_bucket(INTERVAL '1 minute', event_ts, TIMESTAMP '1970-01-01') - k * INTERVAL '1 minute' AS window_start
      FROM alerts a, range(0, 5) t(k) WHERE event_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL '5 minutes' AS window_end, count(*) AS alerts,
  count(DISTINCT car_id) AS distinct_cars FROM s GROUP BY window_start""")

ALERT_SESSIONS_PER_CAR = ("WITH " + ENRICHED_CTE + """,
o AS (SELECT car_id, event_ts, lag(event_ts) OVER (PARTITION BY car_id ORDER BY event_ts) AS prev
      FROM alerts WHERE car_id IS NOT NULL AND event_ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL '5 minutes' THEN 1 ELSE 0 END)
        OVER (PARTITION BY car_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_no FROM o)
SELECT car_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS alerts
FROM s GROUP BY car_id, session_no""")

ALERT_STREAKS_PER_CAR = ("WITH " + DECODED_CTE + """,
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS copy
                      FROM readings WHERE event_id IS NOT NULL) WHERE copy = 1
       AND car_id IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT *, coalesce(speed >= 120 AND rpm >= 6000 AND gear <> expected_gear, false) AS is_alert,
        row_number() OVER (PARTITION BY car_id ORDER BY event_ts, event_id) AS pos FROM dd),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY car_id ORDER BY event_ts, event_id) AS grp
      FROM f WHERE is_alert)
SELECT car_id, arg_min(event_id, pos) AS first_event_id, min(event_ts) AS streak_start,
  max(event_ts) AS streak_end, count(*) AS readings
FROM g GROUP BY car_id, grp HAVING count(*) >= 3""")

GEAR_MISMATCH_MATRIX = ("WITH " + ENRICHED_CTE + """
SELECT gear, expected_gear, count(*) AS alerts, count(DISTINCT car_id) AS distinct_cars
FROM alerts GROUP BY gear, expected_gear""")

SPEED_HISTOGRAM_BY_MODEL = ("WITH " + ENRICHED_CTE + """
SELECT brand_name, model_name, CAST(speed - (((speed % 10) + 10) % 10) AS INTEGER) AS speed_bucket,
  count(*) AS readings
FROM enriched WHERE speed IS NOT NULL GROUP BY 1, 2, 3""")

EXACT_DISTINCT_ALERTING_CARS_PER_HOUR = ("WITH " + ENRICHED_CTE + """
SELECT time_bucket(INTERVAL '1 hour', event_ts, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '1 hour', event_ts, TIMESTAMP '1970-01-01') + INTERVAL '1 hour' AS window_end,
  count(*) AS alerts, count(DISTINCT car_id) AS alerting_cars
FROM alerts WHERE event_ts IS NOT NULL GROUP BY 1""")

HEAVY_HITTER_CARS = ("WITH " + DECODED_CTE + """,
n AS (SELECT car_id, count(*) AS messages FROM readings GROUP BY car_id)
SELECT car_id, messages / (SELECT sum(messages) FROM n) AS approx_share
FROM n WHERE car_id IS NOT NULL AND messages / (SELECT sum(messages) FROM n) >= 0.015""")

# ---- further monitoring jobs --------------------------------------------

ALERT_RATE_BY_CAR = ("WITH " + ENRICHED_CTE + """,
g AS (SELECT car_id, count(*) AS readings,
        count(*) FILTER (WHERE speed >= 120 AND rpm >= 6000 AND gear <> expected_gear) AS alerts
      FROM enriched GROUP BY car_id)
SELECT car_id, readings, alerts, alerts / readings AS alert_share FROM g""")

CLOCK_SKEW_BY_CAR = ("WITH " + DECODED_CTE + """,
l AS (SELECT car_id, (epoch_us(event_ts) - epoch_us(ingest_time)) / 1e6 AS lead
      FROM readings WHERE car_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT car_id, count(*) AS readings, count(*) FILTER (WHERE lead > 0) AS early_readings,
  max(lead) FILTER (WHERE lead > 0) AS max_lead_seconds
FROM l GROUP BY car_id HAVING count(*) FILTER (WHERE lead > 0) > 0""")

INGEST_HEALTH_BY_PARTITION = ("WITH " + DECODED_CTE + """,
l AS (SELECT *, (epoch_us(ingest_time) - epoch_us(event_ts)) / 1e6 AS lag FROM readings)
SELECT topic_partition, count(*) AS messages, count(*) FILTER (WHERE lag IS NULL) AS without_event_time,
  count(*) FILTER (WHERE lag > 60) AS late_readings, count(*) FILTER (WHERE lag < 0) AS early_readings,
  max(lag) AS max_lag_seconds, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM l GROUP BY topic_partition""")

IDLE_RUNS_PER_CAR = ("WITH " + DECODED_CTE + """,
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS copy
                      FROM readings WHERE event_id IS NOT NULL) WHERE copy = 1
       AND car_id IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT *, coalesce(speed = 0, false) AS idle,
        row_number() OVER (PARTITION BY car_id ORDER BY event_ts, event_id) AS pos FROM dd),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY car_id ORDER BY event_ts, event_id) AS grp
      FROM f WHERE idle)
SELECT car_id, arg_min(event_id, pos) AS first_event_id, min(event_ts) AS run_start, max(event_ts) AS run_end,
  count(*) AS readings, (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS idle_seconds
FROM g GROUP BY car_id, grp HAVING count(*) >= 2""")

ALERT_SUMMARY_BY_MODEL_PER_HOUR = ("WITH " + ENRICHED_CTE + """,
w AS (SELECT *, time_bucket(INTERVAL '1 hour', event_ts, TIMESTAMP '1970-01-01') AS window_start
      FROM alerts WHERE event_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL '1 hour' AS window_end, brand_name, model_name,
  count(*) AS num_of_rows,
  count(*) FILTER (WHERE color_name = 'Black') AS num_of_black,
  count(*) FILTER (WHERE color_name = 'White') AS num_of_white,
  count(*) FILTER (WHERE color_name = 'Silver') AS num_of_silver,
  max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM w GROUP BY window_start, brand_name, model_name""")

# ---- drives and history ---------------------------------------------------

DRIVES_CTE = DECODED_CTE.replace("FROM sensor_messages", "FROM drive_messages") + """,
drives AS (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY event_ts, event_id) AS pos
  FROM (SELECT * FROM readings WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1)
  WHERE car_id IS NOT NULL AND event_ts IS NOT NULL)"""

DRIVER_LOGBOOK = ("WITH " + DRIVES_CTE + """,
steps AS (SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS since,
    greatest(coalesce(lag(speed) OVER w, 0), 0) AS before
  FROM drives WINDOW w AS (PARTITION BY car_id ORDER BY pos)),
numbered AS (SELECT *, since IS NULL OR since > 300000000 AS first,
    count(*) FILTER (WHERE since IS NULL OR since > 300000000) OVER (PARTITION BY car_id ORDER BY pos) AS trip
  FROM steps),
trips AS (SELECT car_id, min(event_ts) AS trip_start, max(event_ts) AS trip_end, count(*) AS readings,
    sum(CASE WHEN first THEN 0 ELSE before * (since / 3.6e9) END) AS distance_km,
    count(*) FILTER (WHERE speed >= 120 AND rpm >= 6000 AND gear <> expected_gear) AS alerts
  FROM numbered GROUP BY car_id, trip)
SELECT t.car_id, trip_start, trip_end, CAST(driver_id AS VARCHAR) AS driver_id, readings, distance_km, alerts
FROM trips t LEFT JOIN car_versions v ON v.car_id = t.car_id AND epoch_us(v.valid_from) <= epoch_us(t.trip_start)
QUALIFY row_number() OVER (PARTITION BY t.car_id, trip_start ORDER BY valid_from DESC NULLS LAST, version_id DESC) = 1""")

STUCK_SENSOR_RUNS = ("WITH " + DRIVES_CTE + """,
marked AS (SELECT *, pos - row_number() OVER (PARTITION BY car_id, speed, rpm, gear ORDER BY pos) AS run
  FROM drives)
SELECT car_id, arg_min(event_id, pos) AS first_event_id, min(event_ts) AS run_start, max(event_ts) AS run_end,
  count(*) AS readings, speed, rpm, gear
FROM marked WHERE speed > 0 AND rpm IS NOT NULL AND gear IS NOT NULL
GROUP BY car_id, speed, rpm, gear, run HAVING count(*) >= 2""")

DRIVETRAIN_ANOMALIES = ("WITH " + DRIVES_CTE + """,
moving AS (SELECT * FROM drives WHERE speed > 0 AND rpm IS NOT NULL AND gear IS NOT NULL),
lines AS (SELECT car_id, gear, count(*) AS n, regr_slope(rpm, speed) AS slope, avg(rpm) AS y, avg(speed) AS x
  FROM moving GROUP BY car_id, gear HAVING count(*) > 2 AND min(speed) < max(speed)),
fitted AS (SELECT m.*, n, y + slope * (speed - x) AS normal_rpm FROM moving m JOIN lines USING (car_id, gear)),
judged AS (SELECT *, sqrt(sum((rpm - normal_rpm) ** 2) OVER (PARTITION BY car_id, gear) / (n - 2)) AS spread
  FROM fitted)
SELECT event_id, car_id, event_ts AS event_time, gear, speed, rpm, normal_rpm, (rpm - normal_rpm) / spread AS deviation
FROM judged WHERE abs(rpm - normal_rpm) > 3 * spread AND abs(rpm - normal_rpm) > 1""")

SILENT_CARS = ("WITH " + DRIVES_CTE + """,
n AS (SELECT car_id, event_ts, speed, lead(event_ts) OVER (PARTITION BY car_id ORDER BY pos) AS heard_again FROM drives)
SELECT car_id, event_ts AS silent_since, speed AS last_speed, heard_again FROM n
WHERE epoch_us(heard_again) - epoch_us(event_ts) > 1800000000 OR (heard_again IS NULL
  AND (SELECT epoch_us(max(ingest_time)) FROM drive_messages) - epoch_us(event_ts) > 1800000000)""")

ALERT_FOLLOW_UPS = ("WITH " + DRIVES_CTE + """
SELECT a.event_id, a.car_id, a.event_ts AS alert_time, min(s.event_ts) AS stopped_at
FROM drives a LEFT JOIN drives s ON s.car_id = a.car_id AND s.speed = 0 AND s.event_ts > a.event_ts
  AND s.event_ts <= a.event_ts + INTERVAL 10 MINUTE
WHERE a.speed >= 120 AND a.rpm >= 6000 AND a.gear <> a.expected_gear
GROUP BY a.event_id, a.car_id, a.event_ts""")

ENRICHED_HISTORY = ("WITH " + DECODED_CTE + """,
valid AS (SELECT * FROM readings
  WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND car_id IS NOT NULL
    AND speed IS NOT NULL AND rpm IS NOT NULL AND gear IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1),
dated AS (SELECT r.*, v.driver_id, v.model_id, v.color_id
  FROM valid r LEFT JOIN car_versions v ON v.car_id = r.car_id AND epoch_us(v.valid_from) <= epoch_us(r.event_ts)
  QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY v.valid_from DESC NULLS LAST, v.version_id DESC) = 1)
SELECT CAST(event_ts AS DATE) AS event_date, event_id, event_time, car_id, speed, rpm, gear,
  CAST(driver_id AS VARCHAR) AS driver_id, car_brand AS brand_name, car_model AS model_name, color_name, expected_gear
FROM dated LEFT JOIN car_models USING (model_id) LEFT JOIN car_colors USING (color_id)""")
