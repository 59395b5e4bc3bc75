"""Reference DuckDB SQL for the dimension queries."""

from dewline.plans.inputs_sql import CHANGES_CTE

LOAD_DEVICE_TYPES = """SELECT id, type_name, row_number() OVER (ORDER BY id) AS list_position
FROM device_types
WHERE (SELECT count(*) = count(DISTINCT id) FILTER (length(type_name) <= 100) FROM device_types)
ORDER BY id"""

UPSERT_DEVICE_TYPES = f"""WITH {CHANGES_CTE}
SELECT *, CASE
    WHEN previous_name IS NULL THEN 'inserted'
    WHEN previous_name != type_name THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM upserted"""

VALIDATE_DEVICE_TYPE_CHANGES = f"""WITH {CHANGES_CTE}
SELECT change_id, batch_id, id, type_name, coalesce(fault, 'batch_refused') AS reason
FROM faults ANTI JOIN accepted USING (change_id)"""

DEVICE_TYPE_NAME_HISTORY = f"""WITH {CHANGES_CTE},
stated AS (
    SELECT id, type_name, changed_at AS valid_from FROM effective
    UNION ALL SELECT id, type_name, NULL FROM device_types),
versions AS (
    SELECT * FROM stated
    QUALIFY type_name IS DISTINCT FROM
        lag(type_name) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST))
SELECT id, row_number() OVER in_order AS version_no, type_name, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)"""
