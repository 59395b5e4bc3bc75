"""DuckDB SQL for the lateness queries, each computed in a single pass in arrival order."""

from dewline.plans.inputs_sql import (
    DECODED_CTE,
    PRECEDING_ROWS_FRAME,
    LATE_FLAGS_CTE,
    WINDOW_LABEL_EXPR,
    ENRICHED_CTE,
    ROUNDED_STAT_EXPRS,
    millis_between,
)

REPLAY_MINUTE_AGGREGATES_IN_ORDER = f"""WITH {DECODED_CTE},
seen AS (
    SELECT *, window_start + INTERVAL 65 SECOND AS deadline, max(event_time) OVER () AS newest,
        max(event_time) OVER (ORDER BY record_offset {PRECEDING_ROWS_FRAME}) AS newest_seen
    FROM decoded)
SELECT window_start, type_name, {WINDOW_LABEL_EXPR}, {ROUNDED_STAT_EXPRS}, count(*) AS readings
FROM seen WHERE deadline <= newest AND coalesce(deadline > newest_seen, true) GROUP BY 1, 2"""

LATE_READINGS = f"""WITH {LATE_FLAGS_CTE}
SELECT reading_id, type_id, event_time, window_start,
    newest_seen - INTERVAL 5 SECOND AS watermark_time,
    {millis_between("window_start + INTERVAL 1 MINUTE", "watermark_time")} AS late_by_ms
FROM judged WHERE is_late"""

LATE_LOSS_BY_TYPE = f"""WITH {LATE_FLAGS_CTE},
own AS (
    SELECT *, bool_and(is_late) OVER (PARTITION BY type_name, window_start) AS is_lost,
        max(event_time) OVER (PARTITION BY type_id ORDER BY reading_id {PRECEDING_ROWS_FRAME}) AS own_newest
    FROM judged)
SELECT type_name, count(*) AS readings, count(*) FILTER (is_late) AS late_shared,
    count(*) FILTER (window_start + INTERVAL 65 SECOND <= own_newest) AS late_own,
    count(DISTINCT window_start) FILTER (is_lost) AS lost_windows
FROM own GROUP BY 1"""

WATERMARK_DELAY_SWEEP = f"WITH {LATE_FLAGS_CTE} " + " UNION ALL ".join(
    f"""SELECT {delay_seconds} AS delay_seconds, count(*) AS readings,
        count(*) FILTER (missed) AS late_readings,
        late_readings / nullif(readings, 0) AS late_share,
        count(DISTINCT window_start) FILTER (missed) AS minutes_hit
    FROM (
        SELECT *, window_start + INTERVAL {60 + delay_seconds} SECOND <= newest_seen AS missed
        FROM seen)""" for delay_seconds in (0, 1, 5, 15, 30, 60, 300, 3600)
)

WINDOW_CLOSE_LATENCY = f"""WITH {LATE_FLAGS_CTE},
leaders AS (SELECT * FROM judged WHERE coalesce(event_time > newest_seen, true)),
filled AS (
    SELECT window_start, count(*) AS on_time_readings FROM judged WHERE NOT is_late GROUP BY 1)
SELECT filled.*, reading_id AS closing_reading_id, proc_time AS closed_at,
    {millis_between("filled.window_start + INTERVAL 1 MINUTE", "proc_time")} AS latency_ms
FROM filled ASOF JOIN leaders ON filled.window_start + INTERVAL 65 SECOND <= event_time"""

OPEN_WINDOWS = f"""WITH {ENRICHED_CTE},
stops AS (
    SELECT date_trunc('hour', proc_time) + INTERVAL 1 HOUR AS stop_time, max(event_time) AS newest
    FROM timed GROUP BY 1),
marks AS (SELECT stop_time, max(newest) OVER (ORDER BY stop_time) AS newest FROM stops)
SELECT stop_time, window_start, type_name, count(*) AS readings
FROM marks JOIN timed ON proc_time < stop_time AND window_start + INTERVAL 65 SECOND > newest
GROUP BY 1, 2, 3"""

FAST_CLOCK_DAMAGE = f"""WITH {LATE_FLAGS_CTE},
first_with_time AS (
    SELECT event_time AS newest_seen, min(reading_id) AS leader FROM timed GROUP BY 1),
followers AS (
    SELECT leader, count(*) AS total FROM judged JOIN first_with_time USING (newest_seen)
    WHERE is_late GROUP BY 1)
SELECT reading_id, type_id, {millis_between("proc_time", "event_time")} AS ahead_ms,
    coalesce(total, 0) AS late_followers
FROM timed LEFT JOIN followers ON reading_id = leader
WHERE event_time > proc_time + INTERVAL 5 SECOND"""

ARRIVAL_DELAY_PERCENTILES = f"""WITH {ENRICHED_CTE},
per_name AS (
    SELECT type_name, count(*) AS readings,
        list_sort(list({millis_between("event_time", "proc_time")})) AS delays
    FROM timed GROUP BY 1)
SELECT type_name, readings,
    delays[(50 * readings + 99) // 100] AS p50_ms,
    delays[(95 * readings + 99) // 100] AS p95_ms,
    delays[(99 * readings + 99) // 100] AS p99_ms,
    delays[-1] AS max_ms,
    len([delay FOR delay IN delays IF delay > 5000]) AS over_5_seconds
FROM per_name"""

_CRC32_OF_KEY = """xor(4294967295, list_reduce(
    list_transform(range(8 * strlen(key)), lambda bit: CAST(
        (CAST('0x' || substr(hex(key), 2 * (bit // 8) + 1, 2) AS INTEGER) >> bit % 8) & 1
        AS BIGINT)),
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295))"""

_MAX_EVENT_TIME_PER_PARTITION = ", ".join(
    f"max(event_time) FILTER (topic_partition = {partition}) OVER earlier"
    for partition in range(4)
)

REPLAY_PARTITIONED_TOPIC = f"""WITH {DECODED_CTE},
keys AS (SELECT DISTINCT coalesce(record_key, '') AS key FROM parsed),
dealt AS (SELECT key, CAST({_CRC32_OF_KEY} % 4 AS INTEGER) AS topic_partition FROM keys),
placed AS (
    SELECT *, row_number() OVER log - 1 AS partition_offset, max(appended_at) OVER log AS arrival
    FROM parsed JOIN dealt ON coalesce(record_key, '') = key
    WINDOW log AS (PARTITION BY topic_partition ORDER BY record_offset)),
seen AS (
    SELECT *, [{_MAX_EVENT_TIME_PER_PARTITION}] AS newest FROM placed
    WINDOW earlier AS (ORDER BY arrival, topic_partition, partition_offset {PRECEDING_ROWS_FRAME}))
SELECT topic_partition, partition_offset, record_offset,
    CASE WHEN list_count(newest) = 4 THEN list_min(newest) - INTERVAL 5 SECOND
        END AS watermark_time,
    CASE WHEN event_time IS NULL THEN 'skipped'
        WHEN date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark_time THEN 'late'
        ELSE 'on_time' END AS outcome
FROM seen"""
