"""The library's fixed schemas. All timestamps are TIMESTAMP_NTZ values in UTC."""

RECORD_SCHEMA = "record_offset BIGINT, appended_at TIMESTAMP_NTZ, record_key STRING, record_value STRING"

# Topic metadata: partition and headers. Both are null in a plain dump of a single-partition topic.
HEADERS_TYPE = "ARRAY<STRUCT<key: STRING, value: STRING>>"
TOPIC_RECORD_SCHEMA = f"{RECORD_SCHEMA}, topic_partition INT, headers {HEADERS_TYPE}"

READING_SCHEMA = (
    "reading_id BIGINT, type_id BIGINT, event_time TIMESTAMP_NTZ, "
    "temperature DOUBLE, humidity DOUBLE, proc_time TIMESTAMP_NTZ"
)

SAMPLE_SCHEMA = (
    "type_id BIGINT, sampled_at TIMESTAMP_NTZ, temperature DOUBLE, humidity DOUBLE"
)

DEVICE_TYPE_SCHEMA = "id BIGINT, type_name STRING"

DEVICE_TYPE_CHANGE_SCHEMA = "change_id BIGINT, batch_id BIGINT, changed_at TIMESTAMP_NTZ, id BIGINT, type_name STRING"

UNROUNDED_RESULT_SCHEMA = (
    "window_start TIMESTAMP_NTZ, type_name STRING, readings BIGINT, "
    "avg_temperature DOUBLE, median_humidity DOUBLE"
)

TABLE_SCHEMAS = {
    "event_records": RECORD_SCHEMA,
    "aggregate_records": RECORD_SCHEMA,
    "iot_readings": READING_SCHEMA,
    "sensor_samples": SAMPLE_SCHEMA,
    "device_types": DEVICE_TYPE_SCHEMA,
    "device_type_changes": DEVICE_TYPE_CHANGE_SCHEMA,
}

# JSON message fields for the input and output topics, in wire order.
EVENT_FIELDS = ("type_id", "event_time", "temperature", "humidity")
RESULT_FIELDS = ("window_time", "type_name", "avg_temperature", "median_humidity")

# Key columns and aggregate columns of a stored result.
RESULT_KEYS = ("window_start", "type_name")
STAT_COLUMNS = ("avg_temperature", "median_humidity")

# Fallback group for readings whose device type has no name.
UNKNOWN = "UNKNOWN"

# Maximum length of a type name in the dimension, in code points.
MAX_NAME_LENGTH = 100

# Relative humidity in percent.
HUMIDITY_RANGE = (0.0, 100.0)
