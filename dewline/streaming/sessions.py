"""Activity sessions per type name, with an exact median for sessions of any length."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    session_window,
    timestamp_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.numbers import normalize_negative_zero
from dewline.functions.times import HOUR, MICROSECOND, MINUTE, duration, epoch_micros
from dewline.operators.aggregation import compute_stats_from_totals
from dewline.operators.bundles import compute_time_bounds
from dewline.operators.lookup import Lookup
from dewline.sources.stored import BatchTable
from dewline.streaming.runs import RunConfig
from dewline.streaming.watermarks import to_watermark_time, with_watermark
from dewline.streaming.windows import approximate_aggregates
from dewline.windowing import BY_MINUTE

_SESSION_BOUNDS_SCHEMA = (
    "type_name STRING, session_start TIMESTAMP_NTZ, last_event_time TIMESTAMP_NTZ"
)
_SESSIONS_SCHEMA = f"{_SESSION_BOUNDS_SCHEMA}, readings BIGINT, avg_temperature DOUBLE, median_humidity DOUBLE"
# Each log row holds either a reading or the bounds of a closed session.
_SESSION_LOG_SCHEMA = f"{_SESSION_BOUNDS_SCHEMA}, event_time TIMESTAMP_NTZ, temperature DOUBLE, humidity DOUBLE"


class ActivitySessions:
    """Writes statistics per session: consecutive readings of a type name at most ``gap`` apart.

    The state store holds one small row per open session, used only to detect when it closes.
    Sessions can be unbounded, so readings bypass the state store without a sort or shuffle and
    are buffered in a log table until their session closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = 5 * MINUTE,
        delay: timedelta = BY_MINUTE.delay,
    ) -> None:
        self.table = BatchTable(spark, f"{folder}/table", _SESSIONS_SCHEMA)
        self._log = BatchTable(spark, f"{folder}/log", _SESSION_LOG_SCHEMA)
        self._gap = gap
        self._delay = delay

    def start(self, enriched_df: DataFrame, run: RunConfig) -> StreamingQuery:
        """Start or resume the sessionization query."""
        run.claim(self.table.spark, self.table.path)
        # An interval shorter than the gap cannot span two sessions, so only its endpoints need sorting.
        bounds_df = compute_time_bounds(enriched_df, "type_name", self._gap)
        endpoints = explode(array_distinct(array("first_time", "last_time")))
        closed_sessions_df = (
            with_watermark(bounds_df.withColumn("event_time", endpoints), self._delay)
            .groupBy("type_name", session_window("event_instant", duration(self._gap)))
            .agg(*_session_bound_aggregates("first_time", "last_time"))
            .drop("session_window")
        )
        humidity = normalize_negative_zero("humidity").alias("humidity")
        readings_df = enriched_df.select(
            "type_name", "event_time", "temperature", humidity
        )
        combined_df = closed_sessions_df.unionByName(
            readings_df, allowMissingColumns=True
        )
        return run.for_each_batch(combined_df, partial(self._add, run))

    def _add(self, run: RunConfig, batch_df: DataFrame, batch_id: int) -> None:
        watermark_ms = run.watermark_millis(batch_df.sparkSession, batch_id)
        is_session = isnotnull("session_start")
        is_on_time = to_watermark_time("event_time") > timestamp_micros(
            lit(1000 * watermark_ms - self._gap // MICROSECOND)
        )
        self._log.append(
            batch_df.filter(is_session | is_on_time), batch_id, watermark_ms
        )
        sessions_df = self._log.read_batches(batch_id, batch_id).filter(is_session)
        min_watermark = to_watermark_time(F.min("session_start") - self._delay)
        min_watermark_ms = sessions_df.agg(unix_millis(min_watermark)).first()[0]
        if min_watermark_ms is None:
            return
        # Every reading in these sessions advanced the next micro-batch's watermark to at least
        # min_watermark_ms, which bounds how far back the log must be read.
        first_batch_id = batch_id
        while first_batch_id > 0 and self._log.note(first_batch_id) >= min_watermark_ms:
            first_batch_id -= 1
        totals_df = _get_session_readings(
            sessions_df, self._log.read_batches(first_batch_id, batch_id - 1)
        ).withColumns(
            {
                "readings": lit(1),
                "temperature_values": isnotnull("temperature").cast("long"),
                "temperature_sum": col("temperature"),
            }
        )
        self.table.append(
            compute_stats_from_totals(
                totals_df, ["type_name", "opens"], *_session_bound_aggregates()
            ),
            batch_id,
        )


def approximate_sessions(
    enriched_df: DataFrame,
    gap: timedelta = 5 * MINUTE,
    delay: timedelta = BY_MINUTE.delay,
) -> DataFrame:
    """Return activity sessions as a stream, with an approximate median and one state row each."""
    return (
        with_watermark(enriched_df, delay)
        .groupBy("type_name", session_window("event_instant", duration(gap)))
        .agg(*_session_bound_aggregates(), *approximate_aggregates())
        .drop("session_window", "temperature_values", "humidity_values")
    )


def _get_session_readings(sessions_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the readings of the closing sessions, with the session start time in ``opens``."""
    published = history_df.filter(isnotnull("session_start")).groupBy("type_name")
    published = published.agg(F.max("last_event_time").alias("published_until"))
    session_hours_df = sessions_df.join(published, "type_name", "left").select(
        "type_name",
        explode(
            sequence(_epoch_hour("session_start"), _epoch_hour("last_event_time"))
        ).alias("hour"),
        col("session_start").alias("opens"),
        col("last_event_time").alias("ends"),
        "published_until",
    )
    readings_df = history_df.select(
        "type_name", "event_time", "temperature", "humidity"
    )
    candidates_df = Lookup.of(session_hours_df, "type_name", "hour").join(
        readings_df.withColumn("hour", _epoch_hour("event_time")), "inner"
    )
    # Late data can extend a session back over a published one, whose readings must not count twice.
    is_published = coalesce(col("event_time") <= col("published_until"), lit(False))
    return candidates_df.filter(
        col("event_time").between(col("opens"), col("ends")) & ~is_published
    )


def _session_bound_aggregates(
    start_col: str = "event_time", end_col: str = "event_time"
) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("last_event_time"),
    ]


def _epoch_hour(time_col: str) -> Column:
    return floor(epoch_micros(time_col) / (HOUR // MICROSECOND))
