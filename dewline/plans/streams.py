"""Queries that run the auxiliary streaming jobs over stored input and return their output."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.streaming import StreamingQuery

from dewline import schemas
from dewline.archive import ReadingArchive
from dewline.dimension_store import DimensionStore
from dewline.functions.times import DAY, MINUTE, to_utc_date
from dewline.operators.events import decode_events
from dewline.operators.samples import SAMPLE_FEED
from dewline.operators.window_library import TIME_WEIGHTED_TEMPERATURE
from dewline.plans.inputs import get_input_topic, read_enriched_stream, load_type_lookup
from dewline.sources.dimensions import StoredDimension
from dewline.sources.files import new_work_dir
from dewline.sources.replay import DailyReplay
from dewline.sources.stored import BatchTable, VersionedTable
from dewline.sources.tables import read_table, stream_table
from dewline.streaming import ingest, views, windows
from dewline.streaming.alerts import HumidityAlerts
from dewline.streaming.runs import Handler, RunConfig
from dewline.streaming.sessions import ActivitySessions
from dewline.windowing import Windowing

_DELIVERED_SCHEMA = (
    "reading_id BIGINT, delivery_date DATE, type_id BIGINT, type_name STRING"
)
_SLIDING_AGG_SCHEMA = (
    "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, type_name STRING, readings BIGINT, "
    "avg_temperature DOUBLE, median_humidity DOUBLE"
)
_APPROX_AGG_SCHEMA = (
    "window_start TIMESTAMP_NTZ, type_name STRING, avg_temperature DOUBLE, "
    "humidity_values BIGINT, median_humidity DOUBLE"
)


def stream_enriched_archive(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Ingest the input topic into a date-partitioned table of decoded, enriched readings.

    Downstream analyses use the archive because topic retention is short and JSON is slow to read.
    It keeps late readings and duplicates from retries, and stores each row's processing time.
    """
    decoded = decode_events(get_input_topic(data_dir).read_stream(spark))
    enriched = ingest.build_archive_rows(decoded, load_type_lookup(spark, data_dir))
    folder = folder or new_work_dir(spark, "archive")
    run_config = _build_run_config(folder)
    path = f"{folder}/table"
    run_config.claim(spark, path)
    writer = (
        enriched.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path)
    )
    run_config.start(spark, writer).awaitTermination()
    return (
        spark.read.schema(enriched.schema)
        .parquet(path)
        .select(enriched.drop("proc_time").columns)
    )


def compact_reading_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    kept_days: int = 2,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Archive readings in hourly files, apply compaction and retention, and return the archive.

    Streaming writes accumulate small files. Of the ``kept_days`` retained days, the latest stays
    open and the rest are compacted. Older days expire.
    """
    archive = ReadingArchive(spark, folder or new_work_dir(spark, "reading-archive"))
    archive.append(read_table(spark, data_dir, "iot_readings"), batch_id=0)
    reports = archive.maintain(kept_days, rows_per_file)
    partition_stats = spark.createDataFrame(
        [
            (report.day, report.state, report.files_after)
            for report in reports[-kept_days:]
        ],
        "proc_date DATE, date_state STRING, date_files BIGINT",
    )
    readings = archive.read()
    dated_readings = readings.withColumn("proc_date", to_utc_date("proc_time"))
    return dated_readings.join(broadcast(partition_stats), "proc_date").select(
        *readings.columns, *partition_stats.columns
    )


def stream_dedup_event_records(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    memory: timedelta = DAY,
) -> DataFrame:
    """Deduplicate the readings in the input topic.

    Producer retries would otherwise be double-counted in aggregates. The deduplication key is the
    four decoded fields. State is retained for ``memory`` of event time and survives restarts.
    Readings that arrive too late to deduplicate go to the ``too_old`` table next to the output.
    """
    folder = folder or new_work_dir(spark, "distinct-readings")
    deduplicator = ingest.ReadingDeduplicator(spark, folder, memory)
    deduplicator.start(
        get_input_topic(data_dir).read_stream(spark), _build_run_config(folder)
    ).awaitTermination()
    return deduplicator.table.read()


def stream_dimension_refresh(
    spark: SparkSession, data_dir: str, *, reuse_names_for: timedelta = timedelta(0)
) -> DataFrame:
    """Enrich daily batches of readings with type names, upserting the dimension between batches.

    Each batch sees the dimension changes made before its day; earlier output is not updated.
    ``reuse_names_for`` is the lookup cache TTL. Setting it to, say, ten minutes reduces load on
    the dimension source.
    """
    folder = new_work_dir(spark, "dimension-refresh")
    store = DimensionStore(spark, f"{folder}/dimension")
    store.adopt(read_table(spark, data_dir, "device_types"))
    valid_changes = pending_changes = store.screen(
        read_table(spark, data_dir, "device_type_changes")
    )
    lookup_cache = ingest.NameLookupCache(
        spark, StoredDimension(store.table.path), reuse_names_for
    )
    table = BatchTable(spark, f"{folder}/table", _DELIVERED_SCHEMA)
    readings = read_table(spark, data_dir, "iot_readings")[
        "reading_id", "type_id", "proc_time"
    ]
    replay = DailyReplay(readings, "proc_time", f"{folder}/replay")
    dated_readings = replay.stream().withColumn(
        "delivery_date", to_utc_date("proc_time")
    )
    for batch_date in replay.deliveries():
        is_effective = to_utc_date("changed_at") < lit(batch_date)
        store.apply(pending_changes.filter(is_effective))
        pending_changes = valid_changes.filter(~is_effective)
        ingest.start_enrichment(
            dated_readings, lookup_cache, table, _build_run_config(folder)
        ).awaitTermination()
    return table.read()


def stream_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late readings from daily batches to a side output and return them.

    Readings for closed windows are kept for later corrections instead of being dropped. Each batch
    is checked against the watermark from earlier batches; its other readings go to a second table.
    """
    folder = new_work_dir(spark, "late-split")
    router = ingest.LateReadingRouter(spark, folder)
    readings = read_table(spark, data_dir, "iot_readings")
    replay = DailyReplay(readings, "proc_time", f"{folder}/replay")
    for _ in replay.deliveries():
        router.start(replay.stream(), _build_run_config(folder)).awaitTermination()
    return router.late.read().drop("proc_time")


def stream_ingest_health(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain hourly counts of received, rejected, unmatched and incomplete records.

    Monitor this table for producer problems. Records are grouped by arrival time, which is
    available even for malformed records.
    """
    records = get_input_topic(data_dir).read_stream(spark)
    hourly_counts = views.ingest_health(records, load_type_lookup(spark, data_dir))
    return _run_upsert_stream(
        hourly_counts, folder or new_work_dir(spark, "ingest-health"), ["hour_start"]
    )


def stream_latest_reading(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain the latest reading per type ID; late arrivals never overwrite a newer reading.

    Provides each type's current values without scanning the history.
    """
    readings = stream_table(spark, data_dir, "iot_readings")
    latest = views.latest_readings(readings, load_type_lookup(spark, data_dir))
    return _run_upsert_stream(
        latest, folder or new_work_dir(spark, "latest-readings"), ["type_id"]
    )


def stream_running_daily_aggregates(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain daily mean temperature and median humidity per type, including late readings.

    The current day's aggregates are available before the day ends, and each batch writes only the
    rows it changed.
    """
    folder = folder or new_work_dir(spark, "daily-results")
    daily_aggregates = views.DailyAggregates(spark, folder)
    daily_aggregates.start(
        read_enriched_stream(spark, data_dir), _build_run_config(folder)
    ).awaitTermination()
    return daily_aggregates.table.read()


def stream_sliding_aggregates(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish per-type aggregates over five-minute windows that slide every minute.

    These are less noisy than one-minute aggregates and update just as often.
    """
    sliding_window = Windowing(length=5 * MINUTE, slide=MINUTE)
    start_query = partial(
        windows.start_exact_figures,
        read_enriched_stream(spark, data_dir),
        windowing=sliding_window,
    )
    return _run_append_stream(
        spark,
        start_query,
        folder or new_work_dir(spark, "sliding-results"),
        _SLIDING_AGG_SCHEMA,
    )


def stream_approx_median_humidity(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish minute aggregates with an approximate median, using a small sketch per open window.

    Use this when state must stay small regardless of value cardinality. The median has a rank
    error of at most one percentage point.
    """
    start_query = partial(
        windows.start_approximate_figures, read_enriched_stream(spark, data_dir)
    )
    results = _run_append_stream(
        spark,
        start_query,
        folder or new_work_dir(spark, "approximate"),
        _APPROX_AGG_SCHEMA,
    )
    return results.withColumnRenamed("median_humidity", "approx_median_humidity")


def stream_raw_sample_aggregates(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish exact minute aggregates of unrounded samples, whose values may all be distinct.

    Shows what the devices measured before the values were clamped and rounded for the wire format.
    """
    samples = load_type_lookup(spark, data_dir).join(
        stream_table(spark, data_dir, "sensor_samples")
    )
    start_query = partial(windows.start_exact_figures, samples, feed=SAMPLE_FEED)
    folder = folder or new_work_dir(spark, "raw-results")
    return _run_append_stream(
        spark, start_query, folder, schemas.UNROUNDED_RESULT_SCHEMA
    )


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish per-type session window aggregates once an inactivity gap closes the session.

    Session windows suit devices that report in bursts better than tumbling windows do. A gap of
    more than five minutes starts a new session.
    """
    folder = folder or new_work_dir(spark, "sessions")
    sessions = ActivitySessions(spark, folder)
    sessions.start(
        read_enriched_stream(spark, data_dir), _build_run_config(folder)
    ).awaitTermination()
    return sessions.table.read()


def stream_custom_window_function(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run a custom function (time-weighted temperature) once per closed one-minute window.

    The function receives the whole window even if its readings span several batches. Time
    weighting keeps a burst of readings from outweighing a long period with few readings.
    """
    folder = folder or new_work_dir(spark, "weighted-temperatures")
    window_function = TIME_WEIGHTED_TEMPERATURE
    table = BatchTable(spark, f"{folder}/table", window_function.result_schema)
    enriched = read_enriched_stream(spark, data_dir)
    windows.start_window_function(
        enriched, window_function, table, _build_run_config(folder)
    ).awaitTermination()
    return table.read()


def stream_humidity_alerts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Raise an alert while a type's median humidity stays above 70 for three minutes or more.

    Targets sustained high humidity rather than one-minute spikes. Each alert is a single row that
    is updated while active. A minute at or below the threshold, or with no readings, ends it.
    """
    folder = folder or new_work_dir(spark, "humidity-alerts")
    alerts = HumidityAlerts(spark, f"{folder}/table")
    alerts.start(
        read_enriched_stream(spark, data_dir), _build_run_config(folder)
    ).awaitTermination()
    return alerts.read()


def _build_run_config(folder: str) -> RunConfig:
    return RunConfig(f"{folder}/checkpoint")


def _run_append_stream(
    spark: SparkSession,
    start_query: Callable[[Handler, RunConfig], StreamingQuery],
    folder: str,
    schema: str,
) -> DataFrame:
    table = BatchTable(spark, f"{folder}/table", schema)
    run_config = _build_run_config(folder)
    run_config.claim(spark, table.path)
    start_query(table.append, run_config).awaitTermination()
    return table.read()


def _run_upsert_stream(
    aggregates: DataFrame, folder: str, key_columns: Sequence[str]
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in aggregates.dtypes)
    table = VersionedTable(
        aggregates.sparkSession, f"{folder}/table", schema, key_columns
    )
    _build_run_config(folder).upsert(aggregates, table).awaitTermination()
    return table.read()
