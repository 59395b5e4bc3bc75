"""Batch jobs that support the main streaming job and share its settings."""

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.dimension_store import DimensionStore
from dewline.functions.times import to_utc_date, utc_now
from dewline.operators.aggregation import format_window_results, compute_window_stats
from dewline.operators.enrichment import build_name_lookup
from dewline.operators.events import decode_events, encode_samples
from dewline.operators.results import decode_results
from dewline.settings import JobSettings, SettingsError
from dewline.sources.dimensions import StoredDimension
from dewline.sources.stored import VersionedTable
from dewline.sources.topics import read_or_empty
from dewline.streaming.main_job import MainJob

BACKFILLED_RESULTS = (
    "window_start TIMESTAMP_NTZ, type_name STRING, window_time STRING, "
    "avg_temperature DOUBLE, median_humidity DOUBLE, readings BIGINT, event_date DATE"
)


def backfill(spark: SparkSession, settings: JobSettings, path: str) -> VersionedTable:
    """Aggregate the entire input topic into a date-partitioned table.

    Includes late records and open windows. Rerunning overwrites the table.
    """
    name_lookup = build_name_lookup(settings.dimension.read(spark))
    readings = name_lookup.join(decode_events(settings.source.read(spark)))
    results = format_window_results(compute_window_stats(readings, settings.windowing))
    output_df = results.withColumn("event_date", to_utc_date("window_start"))
    table = VersionedTable(spark, path, BACKFILLED_RESULTS, partition_by=["event_date"])
    table.replace(output_df)
    return table


def get_dimension_store(spark: SparkSession, settings: JobSettings) -> DimensionStore:
    """Return the store for the job's 'stored' dimension. Other kinds are managed externally."""
    if not isinstance(settings.dimension, StoredDimension):
        raise SettingsError(
            "only a dimension of the kind 'stored' can be changed from here"
        )
    return DimensionStore(spark, settings.dimension.path)


def register_views(spark: SparkSession, settings: JobSettings) -> None:
    """Register the inputs and output as temp views iot_events, device_types and iot_aggregates."""
    events = decode_events(settings.source.read(spark)).withColumn(
        "proc_time", utc_now()
    )
    events.createOrReplaceTempView("iot_events")
    settings.dimension.read(spark).createOrReplaceTempView("device_types")
    results = decode_results(read_or_empty(settings.sink, spark)).select(
        *schemas.RESULT_FIELDS
    )
    results.createOrReplaceTempView("iot_aggregates")


def run_end_to_end(
    spark: SparkSession,
    settings: JobSettings,
    device_types: DataFrame,
    changes: DataFrame,
    samples: DataFrame,
) -> DataFrame:
    """Set up the dimension, publish the samples, run the main job and read its output topic."""
    get_dimension_store(spark, settings).upsert(changes, seed=device_types)
    settings.source.append(encode_samples(samples))
    MainJob(spark, settings).catch_up()
    return decode_results(settings.sink.read(spark)).select(*schemas.RESULT_FIELDS)
