"""Partial aggregates that combine a group's readings into one row of totals and a humidity array.

Streaming state and shuffles cost far more per row than per value. Partial aggregates retain
everything needed for the mean and the exact median, and are mergeable within a group.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    sort_array,
    try_divide,
    when,
)

from dewline.functions.numbers import normalize_negative_zero
from dewline.functions.times import MICROSECOND, epoch_micros
from dewline.operators.aggregation import compute_stats_from_totals
from dewline.operators.lookup import Lookup
from dewline.operators.sorted_batches import Batches
from dewline.session import MAX_SORTED_VALUES
from dewline.sources.files import materialize
from dewline.windowing import Windowing

_SUM_COLUMNS = ("readings", "temperature_values", "temperature_sum")
_PARTIAL_AGG_SCHEMA = (
    "key STRING, event_time TIMESTAMP_NTZ, readings BIGINT, temperature_values BIGINT, "
    "temperature_sum DOUBLE, humidities ARRAY<DOUBLE>"
)
_TIME_BOUNDS_SCHEMA = "key STRING, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ"
# Approximate number of readings a task pre-aggregates at a time.
_CHUNK_ROWS = 500_000


def preaggregate_readings(
    readings: DataFrame, key: str, windowing: Windowing
) -> DataFrame:
    """Pre-aggregate readings with the same key and set of windows within each task.

    Each partial aggregate takes the latest ``event_time`` of its readings, so it falls in the same
    windows and advances the watermark equally far. Readings with a null event time are dropped.
    """
    pane_micros = math.gcd(
        windowing.length // MICROSECOND, windowing.step // MICROSECOND
    )
    humidity = normalize_negative_zero("humidity").alias("humidity")
    with_panes = _assign_panes(
        readings, key, pane_micros * MICROSECOND, col("temperature"), humidity
    )
    return with_panes.mapInArrow(
        _preaggregate_batches, _PARTIAL_AGG_SCHEMA
    ).withColumnRenamed("key", key)


def compute_time_bounds(readings: DataFrame, key: str, length: timedelta) -> DataFrame:
    """Pre-aggregate only ``first_time`` and ``last_time`` over tumbling windows of ``length``."""
    return (
        _assign_panes(readings, key, length)
        .mapInArrow(_aggregate_time_bounds, _TIME_BOUNDS_SCHEMA)
        .withColumnRenamed("key", key)
    )


def merge_partial_aggs() -> list[Column]:
    """Return the expressions that merge several partial aggregates into one."""
    humidities = flatten(collect_list("humidities")).alias("humidities")
    return [*(F.sum(column).alias(column) for column in _SUM_COLUMNS), humidities]


def compute_stats_from_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute and materialize the counts, mean temperature and median humidity per group.

    A group with at most ``MAX_SORTED_VALUES`` values is sorted as a single array. Larger groups
    stay distributed across tasks and use ``compute_stats_from_totals``. The ``keys`` columns must
    be non-null, and ``partials`` is scanned several times.
    """
    limit = MAX_SORTED_VALUES.of(partials.sparkSession)
    group_sizes = partials.groupBy(*keys).agg(
        F.sum(F.size("humidities")).alias("_values")
    )
    large_groups = Lookup.of(
        group_sizes.filter(col("_values") > limit).select(*keys), *keys
    )
    if large_groups.is_empty:
        return materialize(_compute_stats_by_sorting(partials, keys))
    large_stats = compute_stats_from_totals(
        _explode_to_totals(large_groups.join(partials, "semi"), keys), keys
    )
    return materialize(
        _compute_stats_by_sorting(
            large_groups.join(partials, "anti"), keys
        ).unionByName(large_stats)
    )


def _compute_stats_by_sorting(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = partials.groupBy(*keys).agg(*merge_partial_aggs())
    size = F.size("ascending")
    lower, upper = (get("ascending", (end / 2).cast("int")) for end in (size - 1, size))
    return merged.withColumn("ascending", sort_array("humidities")).select(
        *keys,
        "readings",
        "temperature_values",
        try_divide("temperature_sum", "temperature_values").alias("avg_temperature"),
        when(lower == upper, lower)
        .otherwise(lower / 2 + upper / 2)
        .alias("median_humidity"),
    )


def _explode_to_totals(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each partial aggregate into one row per humidity value.

    An extra row with null humidity holds the temperature totals and the remaining reading count.
    """
    humidity = explode("humidities").alias("humidity")
    exploded = partials.select(*keys, humidity, lit(1).alias("readings"))
    remainder = partials.withColumn("readings", col("readings") - F.size("humidities"))
    return exploded.unionByName(
        remainder.select(*keys, *_SUM_COLUMNS), allowMissingColumns=True
    )


def _assign_panes(
    readings: DataFrame, key: str, length: timedelta, *columns: Column
) -> DataFrame:
    micros = epoch_micros("event_time")
    pane = micros - pmod(micros, length // MICROSECOND)
    timestamped = readings.filter(isnotnull("event_time"))
    return timestamped.select(
        col(key).alias("key"), pane.alias("pane"), "event_time", *columns
    )


def _aggregate_time_bounds(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        groups = chunk.group_by(["key", "pane"], use_threads=False)
        time_bounds = groups.aggregate([("event_time", "min"), ("event_time", "max")])
        yield from time_bounds.select(
            ["key", "event_time_min", "event_time_max"]
        ).to_batches()


def _preaggregate_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        groups = chunk.group_by(["key", "pane"], use_threads=False).aggregate(
            [
                ("event_time", "max"),
                ("event_time", "count"),
                ("temperature", "count"),
                ("temperature", "sum"),
                ("humidity", "count"),
                ("humidity", "list"),
            ]
        )
        offsets = np.concatenate([[0], np.cumsum(groups["humidity_count"].to_numpy())])
        values = groups["humidity_list"].combine_chunks().flatten().drop_null()
        totals = groups.select(
            [
                "key",
                "event_time_max",
                "event_time_count",
                "temperature_count",
                "temperature_sum",
            ]
        )
        humidities = pa.ListArray.from_arrays(offsets, values)
        yield from totals.append_column("humidities", humidities).to_batches()


def _iter_chunks(batches: Batches) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
