"""Row-level streaming jobs: archiving, enrichment, deduplication and late-data routing."""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from dewline import schemas
from dewline.functions.numbers import normalize_negative_zero
from dewline.functions.times import DAY, to_utc_date, epoch_millis, utc_now
from dewline.operators.aggregation import with_window_start
from dewline.operators.enrichment import build_name_lookup, name_or_unknown
from dewline.operators.events import decode_events
from dewline.operators.lookup import Lookup
from dewline.sources.dimensions import DimensionSource
from dewline.sources.files import materialize
from dewline.sources.stored import BatchTable
from dewline.streaming.runs import LateReadingSink, RunConfig
from dewline.streaming.watermarks import with_watermark
from dewline.windowing import BY_MINUTE, Windowing

log = logging.getLogger(__name__)

_EVENTS_SCHEMA = (
    "type_id INT, event_time TIMESTAMP_NTZ, temperature DOUBLE, humidity DOUBLE"
)

# Counting state rows for the progress report costs an extra lookup per row written.
_DISABLE_STATE_ROW_TRACKING = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def build_archive_rows(readings: DataFrame, name_lookup: Lookup) -> DataFrame:
    """Add the type name, event date, epoch time and processing time to decoded readings."""
    return name_lookup.join(readings).select(
        "record_offset",
        to_utc_date("event_time").alias("event_date"),
        "event_time",
        epoch_millis("event_time").alias("event_epoch_ms"),
        "type_id",
        "type_name",
        "temperature",
        "humidity",
        utc_now().alias("proc_time"),
    )


class ReadingDeduplicator:
    """Deduplicates readings, appending each to ``table`` as soon as it first arrives.

    State is retained for ``memory`` in event time. Older arrivals cannot be deduplicated, so they
    are written to the ``too_old`` table, duplicates included, and their count is logged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, memory: timedelta = DAY
    ) -> None:
        self.table = BatchTable(spark, f"{folder}/table", _EVENTS_SCHEMA)
        self.too_old = BatchTable(
            spark, f"{folder}/too_old", f"record_offset BIGINT, {_EVENTS_SCHEMA}"
        )
        self._memory = memory

    def start(self, records: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start or resume. Unlike ``dropDuplicates``, this merges duplicates before the shuffle."""
        run_config.claim(self.table.spark, self.table.path)
        readings = decode_events(records).withColumns(
            {
                "temperature": normalize_negative_zero("temperature"),
                "humidity": normalize_negative_zero("humidity"),
                "batch_time": current_timestamp(),
            }
        )
        # A reading is new if it has only appeared in the current micro-batch.
        new_readings = (
            with_watermark(readings, self._memory)
            .groupBy("event_instant", *schemas.EVENT_FIELDS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .select(*schemas.EVENT_FIELDS)
        )
        late_sink = LateReadingSink(records, col("event_time"), self._divert)
        run_config = replace(
            run_config, tuning={**_DISABLE_STATE_ROW_TRACKING, **run_config.tuning}
        )
        return run_config.for_each_release(
            new_readings, self.table.append, "update", late_sink
        )

    def _divert(self, readings: DataFrame, batch_id: int) -> None:
        if count := readings.count():
            self.too_old.append(readings, batch_id)
            log.warning(
                "%d readings are too old to judge; see %s", count, self.too_old.path
            )


class NameLookupCache:
    """Caches the name lookup of a changing dimension table for ``ttl`` after each load."""

    def __init__(
        self,
        spark: SparkSession,
        dimension: DimensionSource,
        ttl: timedelta = timedelta(0),
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        self._spark = spark
        self._dimension = dimension
        self._lifetime = ttl.total_seconds()
        self._clock = clock
        self._names: Lookup | None = None
        self._read_at = 0.0

    def current(self) -> Lookup:
        """Return a validated snapshot of the dimension, reloading it if the TTL has expired."""
        now = self._clock()
        if self._names is None or now - self._read_at >= self._lifetime:
            self._names = build_name_lookup(
                materialize(self._dimension.read(self._spark))
            )
            self._read_at = now
        return self._names


def start_enrichment(
    readings: DataFrame,
    lookup_cache: NameLookupCache,
    table: BatchTable,
    run_config: RunConfig,
) -> StreamingQuery:
    """Append each reading with its type name as of processing time, defaulting to 'UNKNOWN'."""

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = (
            lookup_cache.current()
            .join(batch_df)
            .withColumn("type_name", name_or_unknown())
        )
        table.append(enriched_df, batch_id)

    run_config.claim(table.spark, table.path)
    return run_config.for_each_batch(readings, enrich_batch)


class LateReadingRouter:
    """Routes each timestamped reading to the ``late`` or ``on_time`` table, exactly once.

    Spark's built-in watermark can only drop rows, so the max event time is stored per micro-batch.
    Each batch derives its watermark from the previous batch's value, making replays deterministic.
    """

    def __init__(
        self, spark: SparkSession, folder: str, windowing: Windowing = BY_MINUTE
    ) -> None:
        late_schema = f"{schemas.READING_SCHEMA}, window_start TIMESTAMP_NTZ, watermark_time TIMESTAMP_NTZ"
        self.late = BatchTable(spark, f"{folder}/late", late_schema)
        self.on_time = BatchTable(spark, f"{folder}/on_time", schemas.READING_SCHEMA)
        self._newest = BatchTable(
            spark, f"{folder}/newest_event_time", "event_time TIMESTAMP_NTZ"
        )
        self._windowing = windowing

    def start(self, readings: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start or resume the routing query."""
        run_config.claim(self.late.spark, self.late.path)
        return run_config.for_each_batch(readings, self._split)

    def _split(self, batch_df: DataFrame, batch_id: int) -> None:
        windowing = self._windowing
        previous_max_df = self._newest.read_batches(batch_id - 1, batch_id - 1)
        watermark = previous_max_df.select(col("event_time") - windowing.delay).scalar()
        windowed_df = with_window_start(batch_df, windowing).withColumn(
            "watermark_time", watermark
        )
        is_window_closed = col("window_start") + windowing.length <= col(
            "watermark_time"
        )
        is_late = coalesce(is_window_closed, lit(False))
        self.late.append(windowed_df.filter(is_late), batch_id)
        self.on_time.append(windowed_df.filter(~is_late), batch_id)
        event_times = previous_max_df.union(batch_df.select("event_time"))
        self._newest.append(
            event_times.agg(F.max("event_time").alias("event_time")), batch_id
        )
