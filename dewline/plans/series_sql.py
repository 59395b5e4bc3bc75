"""DuckDB SQL for the time-series queries."""

from dewline.plans.inputs_sql import MINUTE_RESULTS_CTE

_NEXT_WINDOW_CTE = f"""{MINUTE_RESULTS_CTE},
neighbours AS (
    SELECT *, lead(window_start) OVER (PARTITION BY type_name ORDER BY window_start) AS next_start,
        date_diff('minute', window_start, next_start) - 1 AS hole
    FROM minute_results)"""

REPORTING_GAPS = f"""WITH {_NEXT_WINDOW_CTE}
SELECT type_name, window_start + INTERVAL 1 MINUTE AS gap_start, next_start AS gap_end,
    hole AS missing_minutes
FROM neighbours WHERE hole >= 10"""

GAP_FILLED_MINUTE_SERIES = f"""WITH {_NEXT_WINDOW_CTE},
copies AS (
    SELECT *, CAST(unnest(range(CASE WHEN hole <= 5 THEN hole + 1 ELSE 1 END)) AS INTEGER)
        AS minutes_carried
    FROM neighbours)
SELECT type_name, window_start + to_minutes(minutes_carried) AS window_start,
    avg_temperature, median_humidity, minutes_carried
FROM copies"""

DAY_OVER_DAY_COMPARISON = f"""WITH {MINUTE_RESULTS_CTE}
SELECT this.window_start, this.type_name, strftime(this.window_start, '%H:%M') AS window_time,
    this.readings, this.avg_temperature, this.median_humidity,
    coalesce(earlier.readings, 0) AS previous_readings,
    earlier.avg_temperature AS previous_avg_temperature,
    earlier.median_humidity AS previous_median_humidity
FROM minute_results AS this LEFT JOIN minute_results AS earlier
    ON this.type_name = earlier.type_name
    AND this.window_start = earlier.window_start + INTERVAL 24 HOUR"""

MOST_HUMID_MINUTES = f"""WITH {MINUTE_RESULTS_CTE}
SELECT CAST(window_start AS DATE) AS event_date, type_name,
    CAST(row_number() OVER (
        PARTITION BY event_date, type_name ORDER BY median_humidity DESC, window_start
    ) AS INTEGER) AS humidity_rank,
    window_start, median_humidity
FROM minute_results WHERE median_humidity IS NOT NULL QUALIFY humidity_rank <= 3"""

SMOOTHED_MINUTE_TEMPERATURE = f"""WITH RECURSIVE {MINUTE_RESULTS_CTE},
numbered AS MATERIALIZED (
    SELECT type_name, window_start, avg_temperature, row_number() OVER in_order AS place,
        pow(0.5, date_diff('minute', lag(window_start) OVER in_order, window_start) / 10) AS kept
    FROM minute_results WHERE avg_temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY type_name ORDER BY window_start)),
smoothed AS (
    SELECT *, avg_temperature AS smoothed_temperature FROM numbered WHERE place = 1
    UNION ALL
    SELECT this.*, this.kept * smoothed_temperature + (1 - this.kept) * this.avg_temperature
    FROM smoothed JOIN numbered AS this
        ON this.type_name = smoothed.type_name AND this.place = smoothed.place + 1)
SELECT type_name, window_start, avg_temperature, smoothed_temperature FROM smoothed"""
