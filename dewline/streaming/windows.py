"""Event-time windows over a stream. Each window is emitted once, when it closes.

Spark advances the watermark between micro-batches, so a reading is late only if an earlier
micro-batch closed its window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    current_timestamp,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.aggregation import DEVICE_FEED, FeedConfig, count_and_mean_aggs
from dewline.operators.bundles import (
    preaggregate_readings,
    compute_stats_from_partials,
    merge_partial_aggs,
)
from dewline.operators.window_functions import WindowFunction, apply_window_function
from dewline.sources.stored import BatchTable
from dewline.streaming.runs import Handler, LateReadingSink, RunConfig
from dewline.streaming.watermarks import (
    stream_window,
    with_window_bounds,
    with_watermark,
)
from dewline.windowing import BY_MINUTE, Windowing

# The approximate median keeps a few hundred values; its rank error is at most 0.25 percentage points.
_APPROXIMATE_ACCURACY = 400

_BUNDLES_PER_TASK = 16


def start_exact_figures(
    stream: DataFrame,
    store: Handler,
    run: RunConfig,
    windowing: Windowing = BY_MINUTE,
    feed: FeedConfig = DEVICE_FEED,
    late: LateReadingSink | None = None,
) -> StreamingQuery:
    """Write exact statistics for each closed window, regardless of humidity cardinality.

    Each state row is one task's partial aggregate for a window and key in one micro-batch. This
    limits the number of state rows and distributes a hot window across all tasks. A window's
    partial aggregates are emitted in the same micro-batch and merged by the batch operator.
    """

    def write_stats(batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["window_start", "window_end", feed.key_name]
        store(compute_stats_from_partials(batch_df, group_keys), batch_id)

    preaggregated_df = preaggregate_readings(
        feed.readings(stream), feed.key_name, windowing
    )
    partials_df = (
        with_watermark(preaggregated_df, windowing.delay)
        .withColumn("_bundle", xxhash64(current_timestamp(), spark_partition_id()))
        .groupBy(stream_window(windowing), feed.key_name, "_bundle")
        .agg(*merge_partial_aggs())
    )
    return run.for_each_release(with_window_bounds(partials_df), write_stats, late=late)


def approximate_aggregates() -> list[Column]:
    """Return the ``compute_group_stats`` aggregates, approximating the median to keep state small."""
    median = percentile_approx("humidity", 0.5, _APPROXIMATE_ACCURACY)
    return [*count_and_mean_aggs(), median.alias("median_humidity")]


def start_approximate_figures(
    stream: DataFrame,
    store: Handler,
    run: RunConfig,
    windowing: Windowing = BY_MINUTE,
    feed: FeedConfig = DEVICE_FEED,
    late: LateReadingSink | None = None,
) -> StreamingQuery:
    """Write window statistics with an approximate median, using one small state row per window and key."""
    readings_df = with_watermark(feed.readings(stream), windowing.delay)
    stats_df = readings_df.groupBy(stream_window(windowing), feed.key_name).agg(
        *approximate_aggregates()
    )
    return run.for_each_release(with_window_bounds(stats_df), store, late=late)


def start_window_function(
    enriched_df: DataFrame,
    window_function: WindowFunction,
    table: BatchTable,
    run: RunConfig,
    windowing: Windowing = BY_MINUTE,
) -> StreamingQuery:
    """Apply ``window_function`` to each closed window and append the results to ``table``.

    Readings are buffered under salted keys, each holding part of one task's input for one
    micro-batch, so a hot window is distributed across all tasks. A window's buffers are emitted
    in the same micro-batch and processed by the batch operator.
    """
    run.claim(table.spark, table.path)
    salt = pmod(F.hash("reading_id"), lit(_BUNDLES_PER_TASK))
    buffered_df = (
        with_watermark(enriched_df, windowing.delay)
        .withColumn("bundle", xxhash64(current_timestamp(), spark_partition_id(), salt))
        .groupBy(stream_window(windowing), "bundle")
        .agg(
            collect_list(struct("type_name", *window_function.columns_read)).alias(
                "readings"
            )
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_df = batch_df.select("window_start", inline("readings"))
        table.append(
            apply_window_function(readings_df, window_function, windowing.length),
            batch_id,
        )

    return run.for_each_release(
        with_window_bounds(buffered_df).select("window_start", "readings"),
        process_batch,
    )
