"""Reference DuckDB SQL for the audit queries."""

from dewline.plans.inputs_sql import CHANGES_CTE, DECODED_CTE, ENRICHED_CTE
from dewline.schemas import EVENT_FIELDS

EVENT_FIELD_AUDIT = f"WITH {DECODED_CTE} " + " UNION ALL ".join(
    f"""SELECT CAST(appended_at AS DATE) AS append_date, '{name}' AS field_name,
        count(*) FILTER (NOT json_exists(body, '$.{name}')) AS absent_count,
        count(*) FILTER (json_type(body, '$.{name}') = 'NULL') AS null_count,
        count({name}) AS valid_count,
        count(*) - absent_count - null_count - valid_count AS invalid_count
    FROM parsed WHERE body IS NOT NULL GROUP BY 1""" for name in EVENT_FIELDS
)

PAYLOAD_FIELD_DRIFT = f"""WITH {DECODED_CTE},
sent AS (SELECT appended_at, unnest(list_distinct(json_keys(body))) AS field_name FROM bodies)
SELECT field_name, count(*) AS records,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen,
    CASE WHEN lower(field_name) IN {EVENT_FIELDS} AND strlen(field_name) = length(field_name)
        THEN lower(field_name) END AS resembles
FROM sent WHERE field_name NOT IN {EVENT_FIELDS} GROUP BY 1"""

RECORD_KEY_AUDIT = f"""WITH {DECODED_CTE}
SELECT record_key, count(*) AS records, count(*) / sum(count(*)) OVER () AS record_share,
    CAST(coalesce(sum(strlen(record_value)), 0) AS BIGINT) AS value_bytes,
    count(event_time) AS decoded,
    count(event_time) FILTER (
        type_id IS NOT NULL AND record_key IS DISTINCT FROM CAST(type_id AS VARCHAR)) AS mismatched
FROM parsed GROUP BY 1"""

READING_QUALITY_REPORT = f"""WITH {ENRICHED_CTE}
SELECT CAST(proc_time AS DATE) AS proc_date, type_name, count(*) AS readings,
    count(*) - count(event_time) AS missing_time,
    count(*) - count(temperature) AS missing_temperature,
    count(*) - count(humidity) AS missing_humidity,
    count(*) FILTER (humidity < 0 OR humidity > 100) AS humidity_out_of_range,
    count(event_time) FILTER (temperature IS NOT NULL AND humidity BETWEEN 0 AND 100) AS clean
FROM named GROUP BY 1, 2"""

UNKNOWN_TYPE_REPORT = f"""WITH {CHANGES_CTE}
SELECT type_id, count(*) AS readings, count(*) / sum(count(*)) OVER () AS unknown_share,
    min(proc_time) AS first_seen, max(proc_time) AS last_seen,
    any_value(final_names.type_name) AS pending_name
FROM iot_readings
ANTI JOIN device_types ON type_id = device_types.id
LEFT JOIN final_names ON type_id = final_names.id
GROUP BY 1"""

DEVICE_TYPE_ACTIVITY = """WITH per_id AS (
    SELECT id, type_name, count(reading_id) AS readings, max(proc_time) AS last_seen
    FROM device_types LEFT JOIN iot_readings ON id = type_id GROUP BY 1, 2)
SELECT *,
    CASE
        WHEN readings = 0 THEN 'unused'
        WHEN last_seen + INTERVAL 10 MINUTE < (SELECT max(proc_time) FROM iot_readings)
            THEN 'silent'
        ELSE 'active'
    END AS activity,
    count(*) OVER (PARTITION BY type_name) AS ids_with_name,
    readings / nullif(sum(readings) OVER (PARTITION BY type_name), 0) AS name_share
FROM per_id"""
