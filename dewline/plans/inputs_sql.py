"""Shared DuckDB fragments for the reference SQL, written for clarity rather than scalability.

The tests compare each query with its reference SQL. Most fragments are common table expressions.
"""


def round_half_even(expr: str) -> str:
    """Build SQL that rounds the exact binary value to two decimals, with ties to even."""
    return f"CAST(printf('%.2f', {expr}) AS DOUBLE)"


def json_object_or_null(text: str) -> str:
    """Build SQL that returns ``text`` if it is a valid JSON object, and null otherwise."""
    return rf"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{') THEN {text} END"


def extract_json_number(field_name: str) -> str:
    """Build SQL that extracts a finite number, quoted or not, from the JSON column ``body``."""
    text = f"json_extract_string(body, '$.{field_name}')"
    number = f"TRY_CAST({text} AS DOUBLE)"
    number_pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    is_valid = f"regexp_full_match({text}, '{number_pattern}') AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


def median(expr: str) -> str:
    """Build SQL for the exact median, computed as the sum of the two middle values divided by 2."""
    sorted_values = f"list({expr} ORDER BY {expr}) FILTER ({expr} IS NOT NULL)"
    count = f"count({expr})"
    return f"(({sorted_values})[({count} + 1) // 2] + ({sorted_values})[{count} // 2 + 1]) / 2"


def millis_between(start: str, end: str) -> str:
    """Build SQL for the milliseconds between two timestamps, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000) AS BIGINT)"


STAT_EXPRS = (
    f"avg(temperature) AS avg_temperature, {median('humidity')} AS median_humidity"
)

_STABLE_MEAN_EXPR = """(avg(temperature) - avg(temperature) % 1)
    + round(avg(temperature) % 1 * 1e10) / 1e10"""
ROUNDED_STAT_EXPRS = f"""{round_half_even(_STABLE_MEAN_EXPR)} AS avg_temperature,
    {round_half_even(median("humidity"))} AS median_humidity"""

WINDOW_LABEL_EXPR = "strftime(window_start, '%H:%M') AS window_time"

ENRICHED_CTE = """named AS (
    SELECT reading_id, type_id, event_time, proc_time,
        date_trunc('minute', event_time) AS window_start,
        coalesce(type_name, 'UNKNOWN') AS type_name,
        CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
        CASE WHEN isfinite(humidity) THEN humidity END AS humidity
    FROM iot_readings LEFT JOIN device_types ON type_id = id),
timed AS (SELECT * FROM named WHERE event_time IS NOT NULL)"""

MINUTE_RESULTS_CTE = f"""{ENRICHED_CTE},
minute_results AS (
    SELECT window_start, type_name, count(*) AS readings, {STAT_EXPRS} FROM timed GROUP BY 1, 2)"""

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

LATE_FLAGS_CTE = f"""{ENRICHED_CTE},
seen AS (
    SELECT *, max(event_time) OVER (ORDER BY reading_id {PRECEDING_ROWS_FRAME}) AS newest_seen FROM timed),
judged AS (
    SELECT *, coalesce(window_start + INTERVAL 65 SECOND <= newest_seen, false) AS is_late
    FROM seen)"""

DECODED_CTE = rf"""bodies AS (SELECT *, {json_object_or_null("record_value")} AS body FROM event_records),
texts AS (
    SELECT *, json_extract_string(body, '$.type_id') AS id_text,
        json_extract_string(body, '$.event_time') AS time_text
    FROM bodies),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(id_text, '-?(0|[1-9]\d*)')
            THEN TRY_CAST(id_text AS INTEGER) END AS type_id,
        CASE WHEN regexp_full_match(
                time_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,3}})?')
            THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time,
        {extract_json_number("temperature")} AS temperature,
        {extract_json_number("humidity")} AS humidity
    FROM texts),
decoded AS (
    SELECT parsed.*, date_trunc('minute', event_time) AS window_start,
        type_name AS registered_name, coalesce(type_name, 'UNKNOWN') AS type_name
    FROM parsed LEFT JOIN device_types ON type_id = id
    WHERE event_time IS NOT NULL)"""

CHANGES_CTE = """faults AS (
    SELECT *, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN type_name IS NULL THEN 'null_name'
        WHEN length(type_name) > 100 THEN 'name_too_long'
        WHEN count(*) OVER (PARTITION BY batch_id, id) > 1 THEN 'repeated_id'
    END AS fault
    FROM device_type_changes),
accepted AS (SELECT * FROM faults QUALIFY count(fault) OVER (PARTITION BY batch_id) = 0),
effective AS (
    SELECT id, changed_at, change_id, type_name FROM accepted
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id, changed_at)),
final_names AS (SELECT id, arg_max(type_name, changed_at) AS type_name FROM effective GROUP BY id),
upserted AS (
    SELECT id, coalesce(final_names.type_name, device_types.type_name) AS type_name,
        device_types.type_name AS previous_name
    FROM device_types FULL JOIN final_names USING (id))"""

PUBLISHED_SAMPLES_CTE = f"""published_samples AS (
    SELECT type_id, date_trunc('millisecond', sampled_at) AS event_time,
        CASE WHEN isfinite(temperature) THEN {round_half_even("temperature")} + 0 END AS temperature,
        CASE WHEN isfinite(humidity)
            THEN {round_half_even("least(greatest(humidity, 0), 100)")} + 0 END AS humidity
    FROM sensor_samples)"""

RAW_SAMPLES_CTE = """raw_samples AS (
    SELECT sampled_at AS event_time, coalesce(type_name, 'UNKNOWN') AS type_name,
        CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
        CASE WHEN isfinite(humidity) THEN humidity END AS humidity
    FROM sensor_samples LEFT JOIN device_types ON type_id = id
    WHERE sampled_at IS NOT NULL)"""
