"""DuckDB SQL for the models that have a unique solution."""

IMPUTE_MISSING_HUMIDITY = """WITH usable AS (
    SELECT * FROM iot_readings WHERE type_id IS NOT NULL AND temperature BETWEEN -50 AND 80),
fits AS (
    SELECT type_id, count(*) AS total, count(DISTINCT temperature) AS levels, avg(humidity) AS mean,
        regr_slope(humidity, temperature) AS slope, regr_intercept(humidity, temperature) AS base
    FROM usable WHERE humidity BETWEEN 0 AND 100 GROUP BY 1)
SELECT reading_id, type_id, temperature, coalesce(total, 0) AS training_rows,
    CASE WHEN total >= 10 AND levels > 1 THEN least(greatest(base + slope * temperature, 0), 100)
        ELSE mean END AS estimated_humidity
FROM usable LEFT JOIN fits USING (type_id)
WHERE humidity IS NULL OR NOT isfinite(humidity)"""

INFER_UNKNOWN_DEVICE_TYPES = """WITH usable AS (
    SELECT * FROM iot_readings LEFT JOIN device_types ON type_id = id
    WHERE temperature BETWEEN -50 AND 80 AND humidity BETWEEN 0 AND 100),
classes AS (
    SELECT id, type_name, count(*) AS size,
        avg(temperature) AS t_mean, var_pop(temperature) + 0.01 AS t_variance,
        avg(humidity) AS h_mean, var_pop(humidity) + 0.01 AS h_variance
    FROM usable WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10),
strangers AS (
    SELECT *, (SELECT list(classes ORDER BY classes.id) FROM classes) AS models
    FROM usable WHERE id IS NULL),
scored AS (
    SELECT *, [
        ln(m.size) - ln(m.t_variance) / 2 - ln(m.h_variance) / 2
        - pow(temperature - m.t_mean, 2) / (2 * m.t_variance)
        - pow(humidity - m.h_mean, 2) / (2 * m.h_variance) FOR m IN models] AS scores
    FROM strangers),
best AS (SELECT *, list_max(scores) AS top, models[list_position(scores, top)] AS model FROM scored)
SELECT reading_id, type_id, model.id AS predicted_type_id, model.type_name AS predicted_name,
    1 / list_sum([exp(score - top) FOR score IN scores]) AS probability
FROM best"""
