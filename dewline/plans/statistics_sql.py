"""DuckDB SQL for the exact statistics queries."""

from dewline.plans.inputs_sql import ENRICHED_CTE, median

TYPE_CLIMATE_PROFILES = f"""WITH {ENRICHED_CTE}
SELECT type_name,
    count(temperature) AS temperature_values, avg(temperature) AS temperature_mean,
    stddev_samp(temperature) AS temperature_sd,
    count(humidity) AS humidity_values, avg(humidity) AS humidity_mean,
    stddev_samp(humidity) AS humidity_sd,
    CASE WHEN count(DISTINCT temperature) FILTER (humidity IS NOT NULL) > 1
        AND count(DISTINCT humidity) FILTER (temperature IS NOT NULL) > 1
        THEN corr(temperature, humidity) END AS correlation
FROM named GROUP BY 1"""

TEMPERATURE_OUTLIERS = f"""WITH {ENRICHED_CTE},
measured AS (
    SELECT *, CAST(event_time AS DATE) AS event_date FROM timed WHERE temperature IS NOT NULL),
centers AS (
    SELECT event_date, type_name, {median("temperature")} AS median_temperature
    FROM measured GROUP BY 1, 2 HAVING count(*) >= 10),
scales AS (
    SELECT event_date, type_name, median_temperature,
        {median("abs(temperature - median_temperature)")} AS spread
    FROM measured JOIN centers USING (event_date, type_name) GROUP BY 1, 2, 3)
SELECT reading_id, type_name, event_time, temperature, median_temperature,
    0.6745 * (temperature - median_temperature) / spread AS score
FROM measured JOIN scales USING (event_date, type_name)
WHERE spread > 0 AND abs(score) > 3.5"""

SIGMA_CLIPPED_PROFILES = f"""WITH RECURSIVE {ENRICHED_CTE},
passes AS (
    SELECT type_name, count(*) AS total, 0 AS rounds, list(temperature) AS kept_values
    FROM named WHERE temperature IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT type_name, total, rounds + 1, survivors
    FROM (
        SELECT *, [x FOR x IN kept_values IF abs(x - center) <= 3 * deviation] AS survivors
        FROM (
            SELECT *, list_avg(kept_values) AS center, list_stddev_samp(kept_values) AS deviation
            FROM passes))
    WHERE deviation > 0 AND len(survivors) < len(kept_values))
SELECT type_name, len(kept_values) AS kept, total - kept AS removed, rounds,
    list_avg(kept_values) AS temperature_mean, list_stddev_samp(kept_values) AS temperature_sd
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY type_name)"""
