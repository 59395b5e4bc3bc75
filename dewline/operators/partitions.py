"""Partition, validate and replay topics with per-partition offsets."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    crc32,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from dewline.functions.times import epoch_micros
from dewline.operators.events import parse_events
from dewline.operators.ranges import (
    TableStats,
    max_before,
    position,
    with_running_aggregates,
)
from dewline.sources.files import materialize_to_parquet
from dewline.windowing import BY_MINUTE, Windowing

_POSITION_COLUMNS = ["topic_partition", "partition_offset"]


class ArrivalOrderError(ValueError):
    """The arrival order cannot be determined from the records."""


def validate_single_partition(records: DataFrame) -> TableStats:
    """Raise ``ArrivalOrderError`` if any offset is null or the records span multiple partitions.

    Returns the row count and offset range, computed in the same pass.
    """
    offset = col("record_offset")
    null_offset_count, min_partition, max_partition, *offset_stats = records.agg(
        count_if(isnull(offset)),
        F.min("topic_partition"),
        F.max("topic_partition"),
        F.count("*"),
        F.min(offset),
        F.max(offset),
    ).first()
    if null_offset_count:
        raise ArrivalOrderError(f"{null_offset_count} records have no offset")
    if min_partition != max_partition:
        raise ArrivalOrderError(
            "the topic has several partitions; use replay_partitions"
        )
    return TableStats(offset, *offset_stats)


def partition_by_key(
    records: DataFrame, partitions: int, offset_stats: TableStats | None = None
) -> DataFrame:
    """Hash-partition a single log by the CRC-32 of its keys, with per-partition offsets from 0.

    Passing the ``offset_stats`` from ``validate_single_partition`` saves two passes over the records.
    """
    if partitions < 1:
        raise ValueError("a topic needs at least one partition")
    key_hash = crc32(coalesce("record_key", lit("")))
    partitioned = records.withColumn(
        "topic_partition", (key_hash % partitions).cast("int")
    )
    stats = offset_stats._replace(most_keys=partitions) if offset_stats else None
    numbered = with_running_aggregates(
        partitioned,
        {"place": position()},
        ["record_offset"],
        _POSITION_COLUMNS[:1],
        stats,
    )
    return numbered.withColumn("partition_offset", col("place") - 1).drop("place")


def replay_partitions(
    records: DataFrame, partitions: int, windowing: Windowing = BY_MINUTE
) -> DataFrame:
    """Compute each record's ``watermark_time`` and ``outcome`` from the minimum partition watermark.

    A record arrives no earlier than those before it in its partition. The watermark is null until
    every partition has produced an event time.
    """
    arrivals, arrival_stats = _with_arrival_order(records, partitions)
    max_time_aggs = {
        f"newest_{partition}": max_before(
            when(col(_POSITION_COLUMNS[0]) == partition, col("event_time"))
        )
        for partition in range(partitions)
    }
    min_partition_time = when(
        reduce(and_, map(isnotnull, max_time_aggs)), array_min(array(*max_time_aggs))
    )
    replayed = with_running_aggregates(
        arrivals, max_time_aggs, ["arrival", *_POSITION_COLUMNS], extent=arrival_stats
    )
    replayed = replayed.withColumn(
        "watermark_time", min_partition_time - windowing.delay
    )
    outcome = (
        when(isnull("event_time"), "skipped")
        .when(windowing.last_end("event_time") <= col("watermark_time"), "late")
        .otherwise("on_time")
    )
    return replayed.select(
        *_POSITION_COLUMNS, "record_offset", "watermark_time", outcome.alias("outcome")
    )


def _with_arrival_order(
    records: DataFrame, partitions: int
) -> tuple[DataFrame, TableStats]:
    """Return validated records with ``event_time`` and ``arrival``, plus arrival time statistics."""
    offset = col("partition_offset")
    parsed = parse_events(records, ["event_time"])
    events, event_metrics = _materialize_with_metrics(
        parsed.select(*_POSITION_COLUMNS, "record_offset", "appended_at", "event_time"),
        "timed",
        size=F.count("*"),
        unplaced=count_if(_has_invalid_position(partitions)),
        first=F.min(offset),
        last=F.max(offset),
        earliest=epoch_micros(F.min("appended_at")),
        latest=epoch_micros(F.max("appended_at")),
    )
    _validate_positions(events, partitions, event_metrics["unplaced"])

    offset_stats = TableStats(
        offset,
        event_metrics["size"],
        event_metrics["first"],
        event_metrics["last"],
        partitions,
    )
    prior_max_aggs = {
        "ahead": max_before("appended_at"),
        "previous": max_before(offset),
    }
    with_prior_max = with_running_aggregates(
        events,
        prior_max_aggs,
        _POSITION_COLUMNS[1:],
        _POSITION_COLUMNS[:1],
        offset_stats,
    )
    arrival_time = greatest("ahead", "appended_at").alias("arrival")
    is_duplicate = (col("previous") == offset).alias("is_repeated")
    arrivals, arrival_metrics = _materialize_with_metrics(
        with_prior_max.select(
            *_POSITION_COLUMNS,
            "record_offset",
            "event_time",
            arrival_time,
            is_duplicate,
        ),
        "arrived",
        repeated=count_if("is_repeated"),
    )
    _validate_positions(events, partitions, arrival_metrics["repeated"])
    return arrivals, TableStats(
        epoch_micros("arrival"),
        event_metrics["size"],
        event_metrics["earliest"],
        event_metrics["latest"],
    )


def _materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` to Parquet and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize_to_parquet(observed, label), observation.get


def _has_invalid_position(partitions: int) -> Column:
    is_valid = col(_POSITION_COLUMNS[0]).between(0, partitions - 1) & isnotnull(
        _POSITION_COLUMNS[1]
    )
    return ~equal_null(is_valid, lit(True))


def _validate_positions(
    records: DataFrame, partitions: int, invalid_count: int
) -> None:
    """Raise if ``invalid_count`` is nonzero; only then scan for an invalid position to report."""
    if invalid_count:
        position_counts = records.groupBy(*_POSITION_COLUMNS).count()
        invalid_positions = position_counts.filter(
            _has_invalid_position(partitions) | (col("count") > 1)
        )
        partition, offset, count = invalid_positions.first()
        raise ArrivalOrderError(
            f"each record needs a place of its own in one of {partitions} partitions, "
            f"but {count} have partition {partition} and offset {offset}"
        )
