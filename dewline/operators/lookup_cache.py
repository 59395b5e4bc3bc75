"""Simulate a name lookup cache whose entries expire a fixed TTL after they are loaded.

A type's cache loads are sequential: each is triggered by the first reading at least one TTL after
the previous load. A sequential scan would put all of a type's readings in one task, so time is
instead split into segments that are processed in parallel:

1. Build a transition table per segment, mapping each possible first load to the resulting last load.
2. Find each segment's actual first load with one lookup in its transition table.
3. Compute each segment's remaining loads from that first load.

A task holds the distinct timestamps of one type and segment at a time. With millisecond precision
and the default TTL, that is at most 3.6 million values, regardless of data volume.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, lit, pmod

from dewline.functions.times import MICROSECOND, MINUTE, epoch_micros, from_epoch_micros
from dewline.operators.enrichment import join_as_of_proc_time, build_rename_history
from dewline.operators.lookup import Lookup
from dewline.operators.sorted_batches import concatenate_slices, iter_group_slices
from dewline.sources.files import materialize

CACHE_TTL = 10 * MINUTE

_TTLS_PER_SEGMENT = 6
_SEGMENTS_PER_BATCH = 16
_SEGMENT_KEYS = ("type_id", "segment")


def enrich_through_cache(
    readings: DataFrame,
    initial_names: Lookup,
    valid_changes: DataFrame,
    ttl: timedelta = CACHE_TTL,
) -> DataFrame:
    """Return each reading's cache load time, cached type name and staleness flag."""
    lookups = readings.select("reading_id", "type_id", "proc_time")
    renames = build_rename_history(valid_changes)
    misses = materialize(find_cache_misses(lookups, ttl)).withColumn(
        "reading_id", lit(0)
    )
    loads = materialize(
        join_as_of_proc_time(misses, change=renames).select(
            "type_id", "proc_time", "change.type_name"
        )
    )
    cached_name = coalesce("load.type_name", "type_name")
    current_name = coalesce("change.type_name", "type_name")
    return initial_names.join(
        join_as_of_proc_time(lookups, change=renames, load=loads)
    ).select(
        "reading_id",
        "type_id",
        col("load.proc_time").alias("loaded_at"),
        cached_name.alias("type_name"),
        (~equal_null(cached_name, current_name)).alias("stale"),
    )


def find_cache_misses(readings: DataFrame, ttl: timedelta = CACHE_TTL) -> DataFrame:
    """Return the ``type_id`` and ``proc_time`` of every cache miss."""
    ttl_micros = ttl // MICROSECOND
    segment_length = lit(_TTLS_PER_SEGMENT * ttl_micros)
    timestamps = materialize(
        readings.filter(isnotnull("type_id"))
        .select(col("type_id").cast("long"), epoch_micros("proc_time").alias("instant"))
        .distinct()
        .withColumn("segment", col("instant") - pmod("instant", segment_length))
    )
    transitions = _map_segments(
        timestamps,
        _SEGMENT_KEYS,
        partial(_compute_segment_transitions, ttl_micros),
        "instant",
        "last_load",
    )
    prior_loads = _map_segments(
        transitions, ["type_id"], partial(_find_prior_loads, ttl_micros), "instant"
    )
    loads = _map_segments(
        timestamps.unionByName(prior_loads),
        _SEGMENT_KEYS,
        partial(_compute_segment_loads, ttl_micros),
        "instant",
    )
    return loads.select("type_id", from_epoch_micros("instant").alias("proc_time"))


def _compute_segment_transitions(span: int, segments: Iterable) -> Iterator[tuple]:
    """Yield each segment's possible last loads, each with the latest first load leading to it."""
    for (type_id, segment_start), slices in segments:
        timestamps = concatenate_slices(slices)["instant"]
        first_loads = timestamps[
            : np.searchsorted(timestamps, segment_start + span) + 1
        ]
        last_loads = first_loads.copy()
        while (has_next_load := last_loads + span <= timestamps[-1]).any():
            last_loads[has_next_load] = timestamps[
                np.searchsorted(timestamps, last_loads[has_next_load] + span)
            ]
        is_latest = np.append(last_loads[:-1] != last_loads[1:], True)
        yield type_id, segment_start, first_loads[is_latest], last_loads[is_latest]


def _find_prior_loads(span: int, segments: Iterable) -> Iterator[tuple]:
    """Yield the type's last cache load before each segment, if there is one."""
    current_type_id = last_load = None
    for (type_id, segment_start), slices in segments:
        transitions = concatenate_slices(slices)
        if type_id != current_type_id:
            current_type_id = type_id
            last_load = transitions["last_load"][0]
            continue
        yield type_id, segment_start, [last_load]
        index = np.searchsorted(transitions["instant"], last_load + span)
        if index < len(transitions["instant"]):
            last_load = transitions["last_load"][index]


def _compute_segment_loads(span: int, segments: Iterable) -> Iterator[tuple]:
    """Yield each segment's cache loads, starting from the prior load or the type's first lookup."""
    for (type_id, segment_start), slices in segments:
        timestamps = concatenate_slices(slices)["instant"]
        load_times = [timestamps[0]]
        while load_times[-1] + span <= timestamps[-1]:
            load_times.append(
                timestamps[np.searchsorted(timestamps, load_times[-1] + span)]
            )
        yield type_id, segment_start, [
            load_time for load_time in load_times if load_time >= segment_start
        ]


def _map_segments(
    df: DataFrame, partition_by: Iterable[str], segment_func, *columns: str
) -> DataFrame:
    """Apply ``segment_func``, which yields a segment's key and one timestamp sequence per column."""
    output_columns = [*_SEGMENT_KEYS, *columns]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for outputs in batched(
            segment_func(iter_group_slices(batches, _SEGMENT_KEYS)), _SEGMENTS_PER_BATCH
        ):
            type_ids, segment_starts, *column_chunks = zip(*outputs)
            row_counts = [len(chunk) for chunk in column_chunks[0]]
            keys = [
                np.repeat(type_ids, row_counts),
                np.repeat(segment_starts, row_counts),
            ]
            values = [
                np.concatenate(chunks, dtype=np.int64, casting="unsafe")
                for chunks in column_chunks
            ]
            yield pa.record_batch(keys + values, output_columns)

    sorted_df = df.repartition(*partition_by).sortWithinPartitions(
        *_SEGMENT_KEYS, "instant"
    )
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} BIGINT" for name in output_columns)
    )
