"""DuckDB SQL equivalents of the main job's published output."""

from dewline.plans.inputs_sql import (
    CHANGES_CTE,
    DECODED_CTE,
    PRECEDING_ROWS_FRAME,
    WINDOW_LABEL_EXPR,
    ROUNDED_STAT_EXPRS,
    PUBLISHED_SAMPLES_CTE,
)

_WINDOW_CLOSED_PREDICATE = (
    "window_start + INTERVAL 65 SECOND <= (SELECT max(event_time) FROM decoded)"
)

STREAM_MINUTE_AGGREGATES = f"""WITH {DECODED_CTE}
SELECT window_start, type_name, {WINDOW_LABEL_EXPR}, {ROUNDED_STAT_EXPRS}
FROM decoded WHERE {_WINDOW_CLOSED_PREDICATE} GROUP BY 1, 2"""

STREAM_RESTART_MINUTE_AGGREGATES = f"""WITH {DECODED_CTE},
deliveries AS (
    SELECT CAST(appended_at AS DATE) AS delivery, max(event_time) AS newest
    FROM decoded GROUP BY 1),
marks AS (
    SELECT delivery, max(newest) OVER (ORDER BY delivery {PRECEDING_ROWS_FRAME}) AS newest_seen
    FROM deliveries)
SELECT window_start, type_name, {WINDOW_LABEL_EXPR}, {ROUNDED_STAT_EXPRS}
FROM decoded JOIN marks ON CAST(appended_at AS DATE) = delivery
WHERE {_WINDOW_CLOSED_PREDICATE} AND coalesce(window_start + INTERVAL 65 SECOND > newest_seen, true)
GROUP BY 1, 2"""

SAMPLES_TO_AGGREGATES_END_TO_END = f"""WITH {CHANGES_CTE}, {PUBLISHED_SAMPLES_CTE},
decoded AS (
    SELECT published_samples.*, date_trunc('minute', event_time) AS window_start,
        coalesce(type_name, 'UNKNOWN') AS type_name
    FROM published_samples LEFT JOIN upserted ON TRY_CAST(type_id AS INTEGER) = id)
SELECT {WINDOW_LABEL_EXPR}, type_name, {ROUNDED_STAT_EXPRS}
FROM decoded WHERE {_WINDOW_CLOSED_PREDICATE} GROUP BY window_start, type_name"""

STREAM_RESUBMIT_MINUTE_AGGREGATES = f"""WITH {DECODED_CTE},
runs AS (
    SELECT 1 AS run_no, * FROM decoded
    WHERE appended_at < (SELECT CAST(max(appended_at) AS DATE) FROM event_records)
    UNION ALL
    SELECT 2, * FROM decoded),
closed AS (
    SELECT * FROM runs
    QUALIFY window_start + INTERVAL 65 SECOND <= max(event_time) OVER (PARTITION BY run_no))
SELECT run_no, window_start, type_name, {WINDOW_LABEL_EXPR}, {ROUNDED_STAT_EXPRS} FROM closed GROUP BY 1, 2, 3"""

STREAM_SQL_INSERT = f"""WITH {DECODED_CTE}
SELECT window_start, type_name, count(*) AS readings,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM decoded WHERE {_WINDOW_CLOSED_PREDICATE} GROUP BY 1, 2"""
