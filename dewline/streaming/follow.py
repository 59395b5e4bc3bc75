"""Tail a topic: read from the earliest offset, then stream new records as they are appended."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import SECOND
from dewline.operators.ranges import (
    MAX_RANGES,
    RANGES_PER_PARTITION,
    TableStats,
    position,
    sort_by_position,
    with_running_aggregates,
)
from dewline.session import MAX_TASK_ROWS
from dewline.sources.files import cached, new_work_dir
from dewline.sources.topics import Topic
from dewline.streaming.runs import RunConfig

_LOG_ORDER = ["topic_partition", "record_offset"]
_POSITION_COLUMN = "shown_position"
# Target many small offset blocks per task to tolerate skew from uneven gaps between offsets.
_BLOCKS_PER_TASK = 250
# Let AQE coalesce a small micro-batch's cached counts, avoiding one task per shuffle partition.
_SPARK_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def follow_topic(
    spark: SparkSession,
    topic: Topic,
    handler: Callable[[DataFrame], None],
    interval: timedelta = SECOND,
) -> StreamingQuery:
    """Pass records to ``handler`` in partition and offset order until the query is stopped.

    Each call receives the records added since the previous one, sorted by the 1-based
    ``shown_position``. The query uses its own checkpoint, so it does not affect other jobs.
    """
    emitted_count = 0

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        nonlocal emitted_count
        with cached(records.select(*_LOG_ORDER)) as offsets:
            row_count, span = _get_count_and_offset_span(offsets)
            if not row_count:
                return
            with _with_block_positions(records, offsets, row_count, span) as (
                positioned_df,
                max_block_rows,
            ):
                sorted_df = sort_by_position(
                    positioned_df,
                    row_count,
                    _POSITION_COLUMN,
                    _LOG_ORDER[1:],
                    max_block_rows,
                )
                handler(
                    sorted_df.withColumn(
                        _POSITION_COLUMN, col(_POSITION_COLUMN) + emitted_count
                    )
                )
        emitted_count += row_count

    run_config = RunConfig(new_work_dir(spark, "follower"), interval, _SPARK_CONF)
    return run_config.for_each_batch(topic.read_stream(spark), process_batch)


def _get_count_and_offset_span(places: DataFrame) -> tuple[int, int]:
    """Return the record count and offset range length, each summed over the topic partitions."""
    stats_df = places.groupBy("topic_partition").agg(
        count("*").alias("size"),
        zeroifnull(F.min("record_offset")).alias("first"),
        zeroifnull(F.max("record_offset")).alias("last"),
    )
    stats = stats_df.collect()
    return sum(row.size for row in stats), sum(
        row.last - row.first + 1 for row in stats
    )


@contextmanager
def _with_block_positions(
    records: DataFrame, places: DataFrame, size: int, span: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the records with their offset block's start position, and the largest block size.

    Only the offsets in ``places`` are counted per block, which avoids shuffling the records. If a
    block is too large, fall back to a shuffle and treat each record as its own block.
    """
    max_task_rows = MAX_TASK_ROWS.of(records.sparkSession)
    target_blocks = min(_BLOCKS_PER_TASK * size / max_task_rows, MAX_RANGES, span)
    block_index = floor(col("record_offset") / (span / target_blocks))
    block_key = struct("topic_partition", block_index.alias("number")).alias("_block")
    with cached(places.groupBy(block_key).count()) as block_sizes:
        block_count, max_block_rows = block_sizes.agg(
            count("*"), F.max("count")
        ).first()
        if max_block_rows <= max_task_rows / RANGES_PER_PARTITION:
            stats = TableStats(along=None, size=block_count)
            block_starts = with_running_aggregates(
                block_sizes,
                {_POSITION_COLUMN: position("count")},
                ["_block"],
                extent=stats,
            )
            positioned_df = records.select("*", block_key).join(
                broadcast(block_starts), "_block"
            )
            yield positioned_df.drop("_block", "count"), max_block_rows
        else:
            aggregates, stats = {_POSITION_COLUMN: position()}, TableStats(
                along=None, size=size
            )
            yield with_running_aggregates(
                records, aggregates, _LOG_ORDER, extent=stats, outline=places
            ), 1
