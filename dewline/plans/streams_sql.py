"""DuckDB SQL equivalents of the auxiliary streaming jobs' final output."""

from dewline.plans.inputs_sql import (
    CHANGES_CTE,
    DECODED_CTE,
    PRECEDING_ROWS_FRAME,
    STAT_EXPRS,
    MINUTE_RESULTS_CTE,
    ENRICHED_CTE,
    RAW_SAMPLES_CTE,
    millis_between,
)

_WATERMARK_EXPR = "(SELECT max(event_time) - INTERVAL 5 SECOND FROM iot_readings)"

STREAM_ENRICHED_ARCHIVE = f"""WITH {DECODED_CTE}
SELECT record_offset, CAST(event_time AS DATE) AS event_date, event_time,
    epoch_ms(event_time) AS event_epoch_ms, type_id, registered_name AS type_name,
    temperature, humidity
FROM decoded"""

STREAM_DEDUP_EVENT_RECORDS = f"""WITH {DECODED_CTE}
SELECT DISTINCT type_id, event_time, temperature + 0 AS temperature, humidity + 0 AS humidity
FROM decoded"""

STREAM_DIMENSION_REFRESH = f"""WITH {CHANGES_CTE}
SELECT reading_id, CAST(proc_time AS DATE) AS delivery_date, type_id,
    coalesce(effective.type_name, device_types.type_name, 'UNKNOWN') AS type_name
FROM iot_readings
ASOF LEFT JOIN effective ON type_id = effective.id AND date_trunc('day', proc_time) > changed_at
LEFT JOIN device_types ON type_id = device_types.id"""

STREAM_LATE_SIDE_OUTPUT = f"""WITH deliveries AS (
    SELECT CAST(proc_time AS DATE) AS delivery, max(event_time) AS newest
    FROM iot_readings GROUP BY 1),
marks AS (
    SELECT delivery,
        max(newest) OVER (ORDER BY delivery {PRECEDING_ROWS_FRAME}) - INTERVAL 5 SECOND AS watermark_time
    FROM deliveries)
SELECT reading_id, type_id, event_time, temperature, humidity,
    date_trunc('minute', event_time) AS window_start, watermark_time
FROM iot_readings JOIN marks ON CAST(proc_time AS DATE) = delivery
WHERE window_start + INTERVAL 1 MINUTE <= watermark_time"""

STREAM_INGEST_HEALTH = f"""WITH {DECODED_CTE}
SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS records,
    count(*) - count(event_time) AS rejected,
    count(event_time) FILTER (id IS NULL) AS unmatched,
    count(event_time) FILTER (temperature IS NULL OR humidity IS NULL) AS incomplete
FROM parsed LEFT JOIN device_types ON type_id = id GROUP BY 1"""

STREAM_LATEST_READING = f"""WITH {ENRICHED_CTE}
SELECT type_id, type_name, reading_id, event_time, temperature, humidity
FROM timed WHERE type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY event_time DESC, reading_id DESC) = 1"""

STREAM_RUNNING_DAILY_AGGREGATES = f"""WITH {ENRICHED_CTE}
SELECT CAST(event_time AS DATE) AS event_date, type_name, count(*) AS readings, {STAT_EXPRS}
FROM timed GROUP BY 1, 2"""

STREAM_SLIDING_AGGREGATES = f"""WITH {ENRICHED_CTE},
copies AS (
    SELECT * REPLACE (window_start - to_minutes(unnest(range(5))) AS window_start) FROM timed)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, type_name,
    count(*) AS readings, {STAT_EXPRS}
FROM copies WHERE window_end <= {_WATERMARK_EXPR} GROUP BY window_start, type_name"""

STREAM_RAW_SAMPLE_AGGREGATES = f"""WITH {RAW_SAMPLES_CTE}
SELECT date_trunc('minute', event_time) AS window_start, type_name, count(*) AS readings, {STAT_EXPRS}
FROM raw_samples
WHERE window_start + INTERVAL 65 SECOND <= (SELECT max(event_time) FROM raw_samples)
GROUP BY 1, 2"""

STREAM_ACTIVITY_SESSIONS = f"""WITH {ENRICHED_CTE},
pauses AS (
    SELECT *, coalesce(event_time > INTERVAL 5 MINUTE + lag(event_time) OVER (
        PARTITION BY type_name ORDER BY event_time), true) AS opens
    FROM timed),
spells AS (
    SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY type_name ORDER BY event_time)
        AS session_start
    FROM pauses)
SELECT type_name, session_start, max(event_time) AS last_event_time, count(*) AS readings, {STAT_EXPRS}
FROM spells GROUP BY 1, 2 HAVING last_event_time + INTERVAL 5 MINUTE <= {_WATERMARK_EXPR}"""

STREAM_CUSTOM_WINDOW_FUNCTION = f"""WITH {ENRICHED_CTE},
closed AS (
    SELECT *, window_start + INTERVAL 1 MINUTE AS window_end
    FROM timed WHERE temperature IS NOT NULL AND window_end <= {_WATERMARK_EXPR}),
held AS (
    SELECT *, epoch_us(lead(event_time, 1, window_end) OVER (
        PARTITION BY window_start, type_name ORDER BY event_time, reading_id
    )) - epoch_us(event_time) AS weight
    FROM closed)
SELECT window_start, type_name, count(*) AS value_count,
    sum(temperature * weight) / sum(weight) AS weighted_temperature,
    {millis_between("min(event_time)", "min(window_end)")} AS covered_ms
FROM held GROUP BY 1, 2"""

STREAM_HUMIDITY_ALERTS = f"""WITH {MINUTE_RESULTS_CTE},
damp AS (
    SELECT *, window_start - to_minutes(
        row_number() OVER (PARTITION BY type_name ORDER BY window_start)) AS spell
    FROM minute_results
    WHERE median_humidity > 70 AND window_start + INTERVAL 1 MINUTE <= {_WATERMARK_EXPR})
SELECT type_name, min(window_start) AS alert_start,
    max(window_start) + INTERVAL 1 MINUTE AS alert_end,
    count(*) AS damp_minutes, max(median_humidity) AS peak_humidity
FROM damp GROUP BY type_name, spell HAVING count(*) >= 3"""
