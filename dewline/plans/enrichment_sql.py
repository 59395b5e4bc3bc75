"""Reference DuckDB SQL for the enrichment queries."""

from dewline.plans.inputs_sql import CHANGES_CTE, ENRICHED_CTE, ROUNDED_STAT_EXPRS

_AS_OF_PROC_TIME_CTE = f"""{CHANGES_CTE},
on_receipt AS (
    SELECT reading_id, type_id, proc_time,
        coalesce(effective.type_name, device_types.type_name) AS type_name, change_id
    FROM iot_readings
    ASOF LEFT JOIN effective ON type_id = effective.id AND proc_time >= changed_at
    LEFT JOIN device_types ON type_id = device_types.id)"""

ENRICH_READINGS = """SELECT reading_id, event_time, type_id, type_name, temperature, humidity
FROM iot_readings LEFT JOIN device_types ON type_id = id"""

ENRICH_AS_OF_PROCESSING_TIME = f"WITH {_AS_OF_PROC_TIME_CTE} SELECT * FROM on_receipt"

ENRICH_WITH_LOOKUP_CACHE = f"""WITH RECURSIVE {_AS_OF_PROC_TIME_CTE},
instants AS (
    SELECT DISTINCT type_id, proc_time, type_name FROM on_receipt WHERE type_id IS NOT NULL),
successors AS MATERIALIZED (
    SELECT this.*, later.proc_time AS next_load
    FROM instants AS this ASOF LEFT JOIN instants AS later
        ON this.type_id = later.type_id AND this.proc_time + INTERVAL 10 MINUTE <= later.proc_time),
loads AS (
    SELECT * FROM successors QUALIFY proc_time = min(proc_time) OVER (PARTITION BY type_id)
    UNION ALL
    SELECT successors.* FROM loads JOIN successors
        ON loads.type_id = successors.type_id AND loads.next_load = successors.proc_time)
SELECT reading_id, on_receipt.type_id, loads.proc_time AS loaded_at, loads.type_name,
    loads.type_name IS DISTINCT FROM on_receipt.type_name AS stale
FROM on_receipt ASOF LEFT JOIN loads
    ON on_receipt.type_id = loads.type_id AND on_receipt.proc_time >= loads.proc_time"""

MINUTE_AGGREGATES_ACROSS_RENAMES = f"""WITH {_AS_OF_PROC_TIME_CTE}, {ENRICHED_CTE}
SELECT window_start, coalesce(on_receipt.type_name, 'UNKNOWN') AS type_name,
    count(*) AS readings, {ROUNDED_STAT_EXPRS}
FROM timed JOIN on_receipt USING (reading_id) GROUP BY 1, 2"""
