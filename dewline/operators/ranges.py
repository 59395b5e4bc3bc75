"""Skew-resistant running aggregates and as-of joins that split hot keys across tasks.

If a key has more rows than one task should process, the table is split along its sort order into
ranges with similar row counts. A running aggregate is then a window aggregate within each range,
combined with one value carried across each range boundary. Boundaries are sampled, so a hot key or
a traffic spike spans many ranges; they affect load balancing only, never the result. The task count
scales with the table, so the number of rows per task stays bounded.

Passing ``TableStats`` skips the row count. Unless the rows are heavily skewed, it also skips the
sampling and the per-row range search, because equal-width ranges can be assigned by division.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from dewline.functions import ColumnOrName, as_column
from dewline.operators.lookup import estimate_total_bytes
from dewline.session import BROADCAST_BYTES, MAX_TASK_ROWS, MAX_UNSPLIT_ROWS
from dewline.sources.files import materialize

RANGES_PER_PARTITION = 8
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16
# Use this many equal-width ranges in place of each sampled range to allow for uneven traffic.
EVEN_RANGES_PER_RANGE = 4


class RunningAggregate(NamedTuple):
    """An aggregate over a key's preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc


class TableStats(NamedTuple):
    """A table's row count, maximum key count and bounds for range partitioning.

    ``low`` and ``high`` bound ``along``, an integer column that is non-decreasing in sort order.
    Without such a column, ranges are sampled. These statistics affect load balancing only, never
    the result.
    """

    along: Column | None
    size: int
    low: int | None = None
    high: int | None = None
    most_keys: int = 1


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum over the preceding rows."""
    return RunningAggregate(as_column(value), F.max, greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum over the following rows."""
    return RunningAggregate(as_column(value), F.min, least, desc)


def position(weight_col: str | None = None) -> RunningAggregate:
    """Return a running aggregate for each row's 1-based position within its key.

    With ``weight_col``, each row occupies that many positions and is assigned the first.
    """
    weight = col(weight_col) if weight_col else lit(1)
    return RunningAggregate(
        weight, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry) + 1
    )


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order: Sequence[str],
    keys: Sequence[str] = (),
    extent: TableStats | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order``, nulls first.

    ``keys`` and ``order`` together must uniquely identify a row. ``df`` is scanned up to four
    times, or twice if ``extent`` is given and the rows are evenly distributed over it.

    ``outline`` is an optional projection of the same rows with only the key, order and value
    columns. It is read instead of ``df`` to sample boundaries and compute per-range totals.
    """
    spark = df.sparkSession
    if extent:
        row_count = max_key_rows = extent.size
    else:
        key_counts_df = df.groupBy(*keys).count()
        row_count, max_key_rows = key_counts_df.agg(
            zeroifnull(F.sum("count")), F.max("count")
        ).first()
    num_partitions = max(
        _get_shuffle_partitions(spark), _estimate_task_count(spark, row_count)
    )
    if not row_count or max_key_rows <= max(
        MAX_UNSPLIT_ROWS.of(spark), row_count / num_partitions
    ):
        unsplit_aggs = {
            name: agg.combine(_aggregate_over_window(agg, keys, order), lit(None))
            for name, agg in aggregates.items()
        }
        return repartition_if_needed(df, row_count, keys).withColumns(unsplit_aggs)

    num_ranges = min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    equal_width_split = (
        _split_equal_width_ranges(df, aggregates, keys, extent, num_ranges)
        if extent
        else None
    )
    ranged_df, carry_df = equal_width_split or _split_sampled_ranges(
        df, outline, aggregates, keys, order, row_count, num_ranges
    )
    local_aggs = {
        name: _aggregate_over_window(agg, ["_range", *keys], order)
        for name, agg in aggregates.items()
    }
    combined_aggs = (
        agg.combine(col(name), col("_far")[name]).alias(name)
        for name, agg in aggregates.items()
    )
    return (
        repartition_if_needed(ranged_df, row_count, ["_range", *keys])
        .withColumns(local_aggs)
        .withColumn("_part", struct(*keys, "_range"))
        .join(
            broadcast(carry_df), "_part", "left"
        )  # At most about 2 * MAX_RANGES rows.
        .select(*df.columns, *combined_aggs)
    )


def repartition_if_needed(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` if the session has too few shuffle partitions for ``row_count``."""
    num_tasks = _estimate_task_count(df.sparkSession, row_count)
    needs_repartition = num_tasks > _get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_tasks, *keys) if needs_repartition else df


def sort_by_position(
    df: DataFrame,
    row_count: int,
    position_col: str,
    order: Sequence[str],
    max_block_rows: int = 1,
) -> DataFrame:
    """Sort by ``position_col`` (1 to ``row_count``), deriving each row's partition from it.

    A block of up to ``max_block_rows`` consecutive rows may share the position of its first row.
    Each block stays in one partition, which reserves room for it, and its rows are renumbered from
    that position by ``order``.
    """
    rows_per_task = MAX_TASK_ROWS.of(df.sparkSession) - (max_block_rows - 1)
    # Including ``_task`` in the window's partition keys avoids an extra shuffle.
    block_window = Window.partitionBy(position_col, "_task").orderBy(*order)
    return (
        df.withColumn(
            "_task", floor((col(position_col) - 1) / rows_per_task).cast("int")
        )
        .repartitionById(max(1, math.ceil(row_count / rows_per_task)), "_task")
        .sortWithinPartitions(position_col, "_task", *order)
        .withColumn(
            position_col, col(position_col) + row_number().over(block_window) - 1
        )
        .drop("_task")
    )


def join_as_of(
    df: DataFrame, histories: Mapping[str, DataFrame], key: str, time: str, row_id: str
) -> DataFrame:
    """Add a struct column per history with the key's latest version at or before the row's time.

    All tables must have the ``key`` and ``time`` columns, which uniquely identify a version.
    ``row_id`` must be non-null and distinguish rows with the same key and time. The histories must
    be cheap to rescan.

    A history within the broadcast threshold is broadcast as a sorted array per key and looked up by
    binary search, so ``df`` is neither shuffled nor scanned twice. Larger histories are unioned
    with ``df`` and forward-filled, which is linear in the number of rows and versions per key.
    """
    large_histories = {}
    for name, history_df in histories.items():
        size_aggs = estimate_total_bytes(history_df).alias("size"), count("*").alias(
            "count"
        )
        key_stats_df = history_df.groupBy(key).agg(*size_aggs)
        total_bytes, max_versions = key_stats_df.agg(
            zeroifnull(F.sum("size")), zeroifnull(F.max("count"))
        ).first()
        if total_bytes <= BROADCAST_BYTES.of(df.sparkSession):
            df = _join_by_binary_search(df, name, history_df, key, time, max_versions)
        else:
            large_histories[name] = history_df
    return (
        _join_by_forward_fill(df, large_histories, key, time, row_id)
        if large_histories
        else df
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_task_count(spark: SparkSession, row_count: int) -> int:
    return max(1, math.ceil(row_count / MAX_TASK_ROWS.of(spark)))


def _join_by_binary_search(
    df: DataFrame,
    output_col: str,
    history_df: DataFrame,
    key: str,
    time: str,
    max_versions: int,
) -> DataFrame:
    version = struct(time, *history_df.drop(key, time).columns)
    version_arrays_df = history_df.groupBy(key).agg(
        sort_array(collect_list(version)).alias("_versions")
    )
    joined_df = df.join(broadcast(version_arrays_df), key, "left")
    indexed_df = _binary_search(
        joined_df,
        lambda index: get("_versions", index)[time] <= col(time),
        max_versions,
    )
    return indexed_df.select(
        *df.columns, get("_versions", col("_passed") - 1).alias(output_col)
    )


def _join_by_forward_fill(
    df: DataFrame, histories: Mapping[str, DataFrame], key: str, time: str, row_id: str
) -> DataFrame:
    timeline_df = df
    for name, history_df in histories.items():
        version = struct(time, *history_df.drop(key, time).columns).alias(name)
        versions_df = history_df.select(key, time, version)
        timeline_df = timeline_df.unionByName(versions_df, allowMissingColumns=True)
    # Versions have a null row_id, so they sort before input rows with the same timestamp.
    latest_version_aggs = {f"_{name}": max_before(name) for name in histories}
    return (
        with_running_aggregates(
            timeline_df, latest_version_aggs, keys=[key], order=[time, row_id]
        )
        .filter(isnotnull(row_id))
        .select(*df.columns, *(col(f"_{name}").alias(name) for name in histories))
    )


def _aggregate_over_window(
    agg: RunningAggregate, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window_spec = _build_window_spec(agg, keys, order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return agg.aggregate(agg.value).over(window_spec)


def _build_window_spec(
    agg: RunningAggregate, keys: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(agg.direction, order))


def _split_equal_width_ranges(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    extent: TableStats,
    num_ranges: int,
) -> tuple[DataFrame, DataFrame] | None:
    """Split like ``_split_sampled_ranges``, but into equal-width ranges.

    Returns None if the bounds are unknown or a range would be larger than the sampled ones.
    """
    if extent.low is None:
        return None
    num_equal_width_ranges = min(
        EVEN_RANGES_PER_RANGE * num_ranges, math.ceil(2 * MAX_RANGES / extent.most_keys)
    )
    width = (extent.high - extent.low) // num_equal_width_ranges + 1
    ranged_df = df.withColumn("_range", call_function("div", extent.along, lit(width)))
    range_aggs = (
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    )
    totals_df = materialize(
        ranged_df.groupBy(*keys, "_range").agg(count("*").alias("_rows"), *range_aggs)
    )
    # Sampling variance makes the largest sampled range about twice the average size.
    max_range_rows = max(
        MAX_UNSPLIT_ROWS.of(df.sparkSession), 2 * extent.size / num_ranges
    )
    if not totals_df.filter(col("_rows") > max_range_rows).isEmpty():
        return None
    carry_aggs = (
        _aggregate_over_window(agg._replace(value=col(name)), keys, ["_range"]).alias(
            name
        )
        for name, agg in aggregates.items()
    )
    join_key = struct(*keys, "_range").alias("_part")
    return ranged_df, totals_df.select(join_key, struct(*carry_aggs).alias("_far"))


def _split_sampled_ranges(
    df: DataFrame,
    outline: DataFrame | None,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
    num_ranges: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``_range`` column, and the aggregates carried into each range."""
    sort_key = struct(*keys, *order)
    sort_keys_df = (df if outline is None else outline).select(sort_key.alias("place"))
    boundaries_df = _cuts(sort_keys_df, row_count, num_ranges - 1)
    ranged_df = _with_range_id(df, sort_key, boundaries_df, num_ranges - 1)
    ranged_projection_df = (
        ranged_df
        if outline is None
        else _with_range_id(outline, sort_key, boundaries_df, num_ranges - 1)
    )
    return ranged_df, _compute_boundary_aggregates(
        ranged_projection_df, aggregates, keys, boundaries_df
    )


def _cuts(sort_keys_df: DataFrame, row_count: int, max_boundaries: int) -> DataFrame:
    """Return one row whose ``cuts`` array holds evenly spaced sort keys from a bounded sample."""
    sample_df = sort_keys_df.sample(
        min(1.0, SAMPLES_PER_RANGE * max_boundaries / row_count), seed=0
    )
    boundaries = F.filter(
        sort_array(collect_list("place")),
        lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0,
    )
    return materialize(
        sample_df.agg(F.slice(boundaries, 1, max_boundaries).alias("cuts"))
    )


def _with_range_id(
    df: DataFrame, sort_key: Column, boundaries_df: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add ``_range``, the number of boundaries at or before the row, using binary search."""
    df = df.withColumns({"_cuts": boundaries_df.scalar(), "_place": sort_key})
    df = _binary_search(
        df, lambda index: get("_cuts", index) <= col("_place"), max_boundaries
    )
    # The optimizer traces a join key's lineage by inlining each search step into the next, which
    # takes exponential time. It stops at generators, so explode acts as an optimization barrier.
    ranged_df = df.drop("_cuts", "_place").withColumn(
        "_range", explode(array("_passed"))
    )
    return ranged_df.drop("_passed")


def _binary_search(
    df: DataFrame, predicate: Callable[[Column], Column], max_length: int
) -> DataFrame:
    """Add ``_passed``, the count of leading indexes matching ``predicate``, up to ``max_length``."""
    prefix_length = col("_passed")
    df = df.withColumn("_passed", lit(0))
    for bit in reversed(range(max_length.bit_length())):
        extended_length = when(
            predicate(prefix_length + (2**bit - 1)), prefix_length + 2**bit
        )
        df = df.withColumn("_passed", extended_length.otherwise(prefix_length))
    return df


def _compute_boundary_aggregates(
    ranged_df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    boundaries_df: DataFrame,
) -> DataFrame:
    """Compute the aggregates to carry across each range boundary.

    Returns a row for the key and range (``_part``) on each side of a boundary. ``_far`` holds the
    aggregates over that key's preceding ranges, in each aggregate's sort direction.
    """
    totals_df = (
        ranged_df.filter(
            reduce(or_, (agg.value.isNotNull() for agg in aggregates.values()))
        )
        .groupBy(*keys, "_range")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    # Only the key that contains a boundary can have rows on both sides of it.
    adjacent_ranges = explode(array("pos", col("pos") + 1)).alias("_range")
    boundary_ranges_df = (
        boundaries_df.select(posexplode("cuts").alias("pos", "cut"))
        .select(
            *(f"cut.{key}" for key in keys), adjacent_ranges, lit(True).alias("_at_cut")
        )
        .distinct()
    )
    carry_aggs = (
        agg.aggregate(name)
        .over(
            _build_window_spec(agg, keys, ["_range"]).rangeBetween(
                Window.unboundedPreceding, -1
            )
        )
        .alias(name)
        for name, agg in aggregates.items()
    )
    return (
        totals_df.unionByName(boundary_ranges_df, allowMissingColumns=True)
        .select(*keys, "_range", "_at_cut", *carry_aggs)
        .filter("_at_cut")
        .select(
            struct(*keys, "_range").alias("_part"), struct(*aggregates).alias("_far")
        )
    )
