"""Reference DuckDB SQL for the batch aggregations."""

from dewline.plans.inputs_sql import (
    DECODED_CTE,
    STAT_EXPRS,
    WINDOW_LABEL_EXPR,
    ENRICHED_CTE,
    ROUNDED_STAT_EXPRS,
    PUBLISHED_SAMPLES_CTE,
    RAW_SAMPLES_CTE,
    median,
    extract_json_number,
    json_object_or_null,
    round_half_even,
)

BACKFILL_MINUTE_AGGREGATES = f"""WITH {DECODED_CTE}
SELECT window_start, type_name, {WINDOW_LABEL_EXPR}, {ROUNDED_STAT_EXPRS}, count(*) AS readings
FROM decoded GROUP BY 1, 2"""

MINUTE_MEDIAN_HUMIDITY = f"""WITH {ENRICHED_CTE}
SELECT window_start, type_name, {WINDOW_LABEL_EXPR}, count(humidity) AS humidity_values,
    {round_half_even(median("humidity"))} AS median_humidity
FROM timed GROUP BY 1, 2"""

HOURLY_AGGREGATES = f"""WITH {ENRICHED_CTE},
hourly AS (SELECT * REPLACE (date_trunc('hour', event_time) AS window_start) FROM timed)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, type_name, {WINDOW_LABEL_EXPR},
    count(*) AS readings, {ROUNDED_STAT_EXPRS}
FROM hourly GROUP BY window_start, type_name"""

MULTI_GRAIN_ROLLUP = f"""WITH {ENRICHED_CTE},
periods AS (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
        unnest([date_trunc('hour', event_time), date_trunc('day', event_time), NULL])
            AS period_start
    FROM timed)
SELECT grain, period_start, type_name, count(*) AS readings, {STAT_EXPRS}
FROM periods GROUP BY grain, period_start, ROLLUP (type_name)"""

CUSTOM_FEED_AGGREGATES = f"""WITH bodies AS (
    SELECT *, {json_object_or_null("props")} AS body FROM events WHERE ts IS NOT NULL),
mapped AS (SELECT *, value AS raw_value, {extract_json_number("k")} AS humidity FROM bodies),
feed AS (SELECT *, CASE WHEN isfinite(raw_value) THEN raw_value END AS temperature FROM mapped)
SELECT date_trunc('hour', ts) AS window_start, coalesce(event_type, 'UNKNOWN') AS group_key,
    count(*) AS readings, {STAT_EXPRS}
FROM feed GROUP BY 1, 2"""

CUSTOM_WINDOW_FUNCTION = f"""WITH {ENRICHED_CTE},
measured AS (
    SELECT *, unnest(['temperature', 'humidity']) AS metric, unnest([temperature, humidity]) AS x
    FROM timed),
steps AS (
    SELECT *, abs(x - lag(x) OVER (
        PARTITION BY window_start, type_name, metric ORDER BY event_time, reading_id)) AS jump
    FROM measured WHERE x IS NOT NULL)
SELECT window_start, type_name, metric, count(*) AS value_count,
    list_avg(list(x ORDER BY x)[2:-2]) AS trimmed_mean,
    first(x ORDER BY event_time, reading_id) AS opening,
    last(x ORDER BY event_time, reading_id) AS closing,
    max(jump) AS largest_jump
FROM steps GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

PUBLISHING_DISTORTION = f"""WITH {RAW_SAMPLES_CTE}, {PUBLISHED_SAMPLES_CTE},
measured AS (
    SELECT date_trunc('hour', event_time) AS window_start, type_name, count(*) AS readings,
        {STAT_EXPRS}
    FROM raw_samples GROUP BY 1, 2),
sent AS (
    SELECT date_trunc('hour', event_time) AS window_start,
        coalesce(type_name, 'UNKNOWN') AS type_name, {STAT_EXPRS}
    FROM published_samples LEFT JOIN device_types ON type_id = id GROUP BY 1, 2)
SELECT measured.*,
    sent.avg_temperature - measured.avg_temperature AS avg_temperature_shift,
    sent.median_humidity - measured.median_humidity AS median_humidity_shift
FROM measured JOIN sent USING (window_start, type_name)"""
