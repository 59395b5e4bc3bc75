"""Batch versions and variants of the main aggregation."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline import jobs
from dewline.functions.json_text import parse_number, with_json_fields
from dewline.functions.numbers import round_hundredths
from dewline.functions.times import HOUR, clock_label
from dewline.operators.aggregation import (
    FeedConfig,
    format_window_results,
    compute_rollup_stats,
    compute_window_stats,
    compute_window_medians,
    with_window_start,
)
from dewline.operators.samples import compute_publishing_distortion
from dewline.operators.window_functions import apply_window_function
from dewline.operators.window_library import TRIMMED_MEAN_AND_JUMP
from dewline.plans.inputs import (
    build_job_settings,
    load_enriched_readings,
    load_type_lookup,
)
from dewline.sources.files import new_work_dir
from dewline.sources.tables import read_table, table_path
from dewline.windowing import Windowing

_STAT_COLUMNS = ("readings", "avg_temperature", "median_humidity")


def backfill_minute_aggregates(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Reprocess the whole input topic as a batch and write minute aggregates partitioned by date.

    Run it after a fix or an outage. Unlike the streaming job, it includes late records and the
    latest windows.
    """
    folder = folder or new_work_dir(spark, "backfill")
    table = jobs.backfill(spark, build_job_settings(data_dir, folder), folder)
    return table.read().drop("event_date")


def minute_median_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median humidity per minute and type, rounded as in the main job's output.

    Use it to validate published medians against stored readings. ``humidity_values`` is the sample
    size of each median.
    """
    return compute_window_medians(load_enriched_readings(spark, data_dir)).select(
        "window_start",
        "type_name",
        clock_label("window_start").alias("window_time"),
        "humidity_values",
        round_hundredths("median_humidity").alias("median_humidity"),
    )


def hourly_aggregates(
    spark: SparkSession, data_dir: str, *, length: timedelta = HOUR
) -> DataFrame:
    """Run the main aggregation over typed readings in windows of ``length`` (default one hour).

    Per-minute medians cannot be merged into an hourly median, so longer windows are computed from
    the readings.
    """
    results = format_window_results(
        compute_window_stats(load_enriched_readings(spark, data_dir), Windowing(length))
    )
    return results.select(
        "window_start", "window_end", "type_name", "window_time", *_STAT_COLUMNS
    )


def multi_grain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean temperature and median humidity per hour, day and all time, by type and overall.

    Computes every grain for a dashboard in one pass over the readings. A null ``type_name`` means
    all types, and a null ``period_start`` means all time.
    """
    stats = compute_rollup_stats(load_enriched_readings(spark, data_dir))
    return stats.select("grain", "period_start", "type_name", *_STAT_COLUMNS)


def custom_feed_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly aggregation over application events, a feed with a different schema.

    Use it as a template for adding a source: only the ``FeedConfig`` differs. It groups by event
    type, averages ``value``, and takes the median of the JSON field ``k`` in ``props``.
    """
    path = table_path(data_dir, "events")
    events = spark.read.parquet(path)
    feed_config = FeedConfig(
        prepare=partial(with_json_fields, text="props", fields={"k": "STRING"}),
        key="event_type",
        key_name="group_key",
        event_time="ts",
        temperature="value",
        humidity=parse_number(col("payload.k")),
    )
    stats = compute_window_stats(events, Windowing(HOUR), feed_config)
    return stats.select("window_start", "group_key", *_STAT_COLUMNS)


def publishing_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics of the raw samples and the shift caused by clamping and rounding.

    A large shift indicates a type whose sensors read outside 0 to 100, which downstream consumers
    cannot detect after publishing.
    """
    samples = load_type_lookup(spark, data_dir).join(
        read_table(spark, data_dir, "sensor_samples")
    )
    return compute_publishing_distortion(samples, Windowing(HOUR))


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed mean and largest jump per minute and type with a custom window function.

    Use it as a template for statistics that SQL cannot express. Temperature and humidity each
    produce a row if the window has at least three values for that metric.
    """
    windowed = with_window_start(load_enriched_readings(spark, data_dir))
    return apply_window_function(windowed, TRIMMED_MEAN_AND_JUMP)
