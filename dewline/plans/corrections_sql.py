"""Reference DuckDB SQL for the correction queries."""

from dewline.plans.inputs_sql import (
    CHANGES_CTE,
    STAT_EXPRS,
    LATE_FLAGS_CTE,
    ENRICHED_CTE,
    median,
)

MERGE_LATE_CORRECTIONS = f"""WITH {LATE_FLAGS_CTE}
SELECT window_start, type_name,
    CASE WHEN bool_and(is_late) THEN 'insert' ELSE 'update' END AS merge_action,
    count(*) AS readings, count(*) FILTER (is_late) AS late_readings, {STAT_EXPRS},
    avg(temperature) FILTER (NOT is_late) AS old_avg_temperature,
    {median("CASE WHEN NOT is_late THEN humidity END")} AS old_median_humidity
FROM judged GROUP BY 1, 2 HAVING bool_or(is_late)"""

RESTATE_AGGREGATES_AFTER_UPSERT = f"""WITH {ENRICHED_CTE}, {CHANGES_CTE},
old_groups AS (
    SELECT window_start, type_name, list(reading_id ORDER BY reading_id) AS old_members
    FROM timed GROUP BY 1, 2),
new_groups AS (
    SELECT window_start, coalesce(upserted.type_name, 'UNKNOWN') AS type_name,
        list(reading_id ORDER BY reading_id) AS new_members, {STAT_EXPRS}
    FROM timed LEFT JOIN upserted ON type_id = id GROUP BY 1, 2)
SELECT window_start, type_name,
    CASE
        WHEN old_members IS NULL THEN 'insert'
        WHEN new_members IS NULL THEN 'delete'
        ELSE 'update'
    END AS merge_action,
    coalesce(len(new_members), 0) AS readings, avg_temperature, median_humidity
FROM old_groups FULL JOIN new_groups USING (window_start, type_name)
WHERE old_members IS DISTINCT FROM new_members"""
