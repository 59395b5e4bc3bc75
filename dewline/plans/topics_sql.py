"""DuckDB SQL equivalents of the topic queries."""

from dewline.plans.inputs_sql import (
    DECODED_CTE,
    PUBLISHED_SAMPLES_CTE,
    extract_json_number,
    json_object_or_null,
)

DECODE_EVENT_RECORDS = f"""WITH {DECODED_CTE}
SELECT record_offset, type_id, event_time, temperature, humidity FROM decoded"""

QUARANTINE_EVENT_RECORDS = rf"""WITH {DECODED_CTE}
SELECT record_offset, record_key, record_value, CASE
    WHEN regexp_full_match(coalesce(record_value, ''), '[ \t\r\n]*') THEN 'empty'
    WHEN body IS NULL THEN 'not_object'
    WHEN time_text IS NULL THEN 'missing_event_time'
    ELSE 'bad_event_time'
END AS reason
FROM parsed WHERE event_time IS NULL"""

PUBLISH_SENSOR_SAMPLES = f"""WITH {PUBLISHED_SAMPLES_CTE},
sent AS (
    SELECT * REPLACE (strftime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS event_time)
    FROM published_samples)
SELECT CAST(type_id AS VARCHAR) AS record_key, CAST(to_json(sent) AS VARCHAR) AS record_value, *
FROM sent"""

_MESSAGES_CTE = rf"""bodies AS (
    SELECT *, {json_object_or_null("record_value")} AS body FROM aggregate_records),
messages AS (
    SELECT record_offset, appended_at,
        json_extract_string(body, '$.window_time') AS window_time,
        json_extract_string(body, '$.type_name') AS type_name,
        {extract_json_number("avg_temperature")} AS avg_temperature,
        {extract_json_number("median_humidity")} AS median_humidity
    FROM bodies
    WHERE regexp_full_match(window_time, '([01]\d|2[0-3]):[0-5]\d')
        AND json_type(body, '$.type_name') = 'VARCHAR')"""

REPLAY_AGGREGATE_RECORDS = f"WITH {_MESSAGES_CTE} SELECT * FROM messages"

DEDUP_AGGREGATE_RECORDS = f"""WITH {_MESSAGES_CTE}
SELECT min(record_offset) AS first_offset, window_time, type_name, avg_temperature, median_humidity,
    count(*) AS copies, min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM messages GROUP BY ALL"""

RESTORE_AGGREGATE_DATES = f"""WITH {_MESSAGES_CTE},
candidates AS (
    SELECT *, CAST(appended_at AS DATE) - unnest([0, 1]) + CAST(window_time || ':00' AS TIME)
        AS window_start
    FROM messages)
SELECT window_start, type_name, record_offset, avg_temperature, median_humidity
FROM candidates
WHERE window_start + INTERVAL 1 MINUTE <= appended_at
    AND window_start + INTERVAL 3 MINUTE > appended_at
QUALIFY record_offset = min(record_offset) OVER (PARTITION BY window_start, type_name)"""

REDRIVE_QUARANTINED_RECORDS = rf"""WITH {DECODED_CTE},
quarantined AS ({QUARANTINE_EVENT_RECORDS}),
written AS (
    SELECT record_offset, arg_max(member.value, (member.key = 'event_time', member.id)) AS time_json
    FROM parsed, json_each(body) member WHERE lower(member.key) = 'event_time' GROUP BY 1),
repaired AS (
    SELECT record_offset, time_json ->> '$' AS spelled, CASE
        WHEN regexp_full_match(time_json, '\d{{13}}') THEN epoch_ms(TRY_CAST(spelled AS BIGINT))
        WHEN regexp_full_match(spelled,
                '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?Z?')
            THEN TRY_CAST(left(rtrim(spelled, 'Z'), 23) AS TIMESTAMP)
    END AS usable_time
    FROM written),
resent AS (
    SELECT record_offset, type_id, usable_time AS event_time, temperature, humidity
    FROM repaired JOIN parsed USING (record_offset) WHERE usable_time IS NOT NULL)
SELECT record_offset, reason, if(event_time IS NULL, 'kept', 'resent') AS outcome,
    type_id, event_time, temperature, humidity
FROM quarantined LEFT JOIN resent USING (record_offset)"""

STREAM_FOLLOW_TOPICS = """WITH records AS (
    SELECT 'events' AS topic, record_offset, appended_at, record_value FROM event_records
    UNION ALL
    SELECT 'aggregates', record_offset, appended_at, record_value FROM aggregate_records),
cuts AS (
    SELECT topic, first(record_offset ORDER BY CAST(appended_at AS DATE) DESC, record_offset) AS cut
    FROM records GROUP BY topic)
SELECT records.*, if(record_offset < cut, 'backlog', 'live') AS phase,
    row_number() OVER (PARTITION BY topic ORDER BY record_offset) AS shown_position
FROM records JOIN cuts USING (topic)"""
