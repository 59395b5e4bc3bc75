"""Queries that measure watermark trade-offs: late data, output latency and clock skew."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import lateness
from dewline.operators.aggregation import format_window_results, compute_window_stats
from dewline.operators.closings import filter_publishable_readings
from dewline.operators.events import decode_events
from dewline.operators.partitions import (
    partition_by_key,
    replay_partitions,
    validate_single_partition,
)
from dewline.plans.inputs import (
    get_input_topic,
    load_enriched_readings,
    load_type_lookup,
)
from dewline.schemas import RECORD_SCHEMA
from dewline.sources.files import materialize_to_parquet, new_work_dir
from dewline.sources.stored import VersionedTable
from dewline.sources.tables import read_table


def replay_minute_aggregates_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the main job's output when records arrive one at a time and late ones are dropped.

    Micro-batching is more lenient, so this gives an upper bound on data lost to the watermark. It
    also reproduces the output of a record-at-a-time job.
    """
    records = get_input_topic(data_dir).read(spark)
    validate_single_partition(records)
    readings = materialize_to_parquet(decode_events(records), "decoded")
    publishable = filter_publishable_readings(readings, arrival="record_offset")
    results = format_window_results(
        compute_window_stats(load_type_lookup(spark, data_dir).join(publishable))
    )
    return results.select(
        "window_start",
        "type_name",
        "window_time",
        "avg_temperature",
        "median_humidity",
        "readings",
    )


def replay_partitioned_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    partitions: int = 4,
) -> DataFrame:
    """Partition a copy of the input topic by key and report which records would be late.

    The slowest partition determines when a window closes, so fewer records are late but output
    latency increases. Run it before scaling a topic out.
    """
    schema = f"topic_partition INT, partition_offset BIGINT, {RECORD_SCHEMA}"
    table = VersionedTable(
        spark, folder or new_work_dir(spark, "partitioned-topic"), schema
    )
    records = get_input_topic(data_dir).read(spark)
    offsets = validate_single_partition(records)
    table.replace(partition_by_key(records, partitions, offsets))
    return replay_partitions(table.read(), partitions)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that a streaming job drops because their window had already closed.

    The stream does not retain them. Each row includes the watermark on arrival and how far it was
    past the window end.
    """
    return lateness.find_late_arrivals(read_table(spark, data_dir, "iot_readings"))


def late_loss_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each type's late-data loss under a global watermark and a watermark per type id.

    A large difference means faster types advance the watermark past a slow type, which would
    benefit from its own job. ``lost_windows`` counts the windows in which every reading was late.
    """
    return lateness.compute_late_loss_by_type(load_enriched_readings(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and windows that would be dropped at each of several watermark delays.

    Use it to tune the delay: a longer one drops less data but increases output latency.
    """
    return lateness.sweep_watermark_delays(read_table(spark, data_dir, "iot_readings"))


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading that closes each minute window and the resulting output latency.

    Only new readings advance the watermark, so idle periods delay results. A clock running ahead
    closes a window early, which makes its latency negative.
    """
    return lateness.compute_close_latency(read_table(spark, data_dir, "iot_readings"))


def open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the windows that would stay unpublished if the feed stopped at each hour boundary.

    Shows how many readings a stalled feed leaves buffered in the job's state, not yet visible to
    consumers.
    """
    return lateness.count_open_windows(load_enriched_readings(spark, data_dir))


def fast_clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with future timestamps and count how many other readings each one made late.

    One skewed clock advances the watermark for all devices. Each late reading is attributed to the
    first reading with the maximum event time seen before it.
    """
    return lateness.find_future_readings(read_table(spark, data_dir, "iot_readings"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles per type of the delay between event time and processing time.

    Shows which types have too much network latency for a five-second watermark delay. Delays are
    not corrected for clock skew.
    """
    return lateness.compute_delay_percentiles(load_enriched_readings(spark, data_dir))
