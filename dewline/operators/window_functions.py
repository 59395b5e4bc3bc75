"""Apply a user-defined Python function to the readings of each window and type name."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.operators.lookup import Lookup
from dewline.operators.sorted_batches import (
    Batches,
    Columns,
    concatenate_slices,
    iter_group_slices,
)
from dewline.session import MAX_UNSPLIT_ROWS
from dewline.windowing import BY_MINUTE

_WINDOW_KEYS = ("window_start", "type_name")
_SORT_COLUMNS = ("event_time", "reading_id")
_PARTIAL_RESULT_SCHEMA = (
    "window_start TIMESTAMP_NTZ, type_name STRING, part INT, outcome BINARY"
)
_ROWS_PER_BATCH = 10_000


class KeyedWindow(NamedTuple):
    """The key and UTC bounds of the window passed to a window function."""

    key: str
    start: datetime
    end: datetime


@dataclass(frozen=True)
class WindowFunction:
    """A user-defined function that maps a window's readings to zero or more rows of ``schema``.

    ``apply(window, readings)`` receives the ``inputs`` columns as NumPy arrays, sorted by event
    time and reading ID, and returns rows as tuples. Without ``merge``, a window must fit in memory.

    Providing ``merge(earlier, later)`` removes that limit. Large windows are then split into
    consecutive slices that separate tasks pass to ``apply``, and the partial results are merged in
    order. A partial result can be any value, as long as ``finish`` converts the merged one to rows.
    """

    schema: str
    apply: Callable[[KeyedWindow, Columns], Any]
    inputs: Sequence[str] = ("event_time", "temperature", "humidity")
    merge: Callable[[Any, Any], Any] | None = None
    finish: Callable[[Any], Iterable[tuple]] = list

    @property
    def columns_read(self) -> list[str]:
        """The sort columns and the function's input columns, without duplicates."""
        return list(dict.fromkeys([*_SORT_COLUMNS, *self.inputs]))

    @property
    def result_schema(self) -> str:
        """The DDL schema of the window key columns followed by the function's output columns."""
        return f"window_start TIMESTAMP_NTZ, type_name STRING, {self.schema}"


def apply_window_function(
    windowed_df: DataFrame,
    function: WindowFunction,
    length: timedelta = BY_MINUTE.length,
) -> DataFrame:
    """Apply ``function`` to the readings of each ``window_start`` and ``type_name``.

    Readings are shuffled once. If the function defines ``merge``, skewed windows are detected first
    and range-partitioned, and only their partial results are shuffled again for merging.
    """
    readings_df = windowed_df.select(*_WINDOW_KEYS, *function.columns_read)
    skewed_windows = function.merge and _find_skewed_windows(readings_df)
    if not skewed_windows or skewed_windows.is_empty:
        return _apply_to_whole_windows(readings_df, function, length)

    skewed_df = skewed_windows.join(readings_df, "semi").repartitionByRange(
        *_WINDOW_KEYS, *_SORT_COLUMNS
    )
    partials_df = _map_in_arrow(
        _sort_inputs(skewed_df, function),
        partial(_compute_partial_results, function, length),
        _PARTIAL_RESULT_SCHEMA,
    )
    sorted_partials_df = partials_df.repartition(*_WINDOW_KEYS).sortWithinPartitions(
        *_WINDOW_KEYS, "part"
    )
    merged_df = _map_in_arrow(
        sorted_partials_df,
        partial(_merge_partial_results, function),
        function.result_schema,
    )
    return _apply_to_whole_windows(
        skewed_windows.join(readings_df, "anti"), function, length
    ).union(merged_df)


def _find_skewed_windows(readings_df: DataFrame) -> Lookup:
    """Find windows whose row count exceeds both the per-task average and ``MAX_UNSPLIT_ROWS``.

    There are always fewer such windows than tasks.
    """
    spark = readings_df.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = readings_df.agg(count("*") / num_tasks).scalar()
    skew_threshold = greatest(rows_per_task, lit(MAX_UNSPLIT_ROWS.of(spark)))
    return Lookup.of(
        readings_df.groupBy(*_WINDOW_KEYS).count().where(col("count") > skew_threshold),
        *_WINDOW_KEYS,
    )


def _apply_to_whole_windows(
    readings_df: DataFrame, function: WindowFunction, length: timedelta
) -> DataFrame:
    sorted_df = _sort_inputs(readings_df.repartition(*_WINDOW_KEYS), function)
    return _map_in_arrow(
        sorted_df, partial(_finalize_windows, function, length), function.result_schema
    )


def _sort_inputs(readings_df: DataFrame, function: WindowFunction) -> DataFrame:
    return readings_df.sortWithinPartitions(*_WINDOW_KEYS, *_SORT_COLUMNS).select(
        *_WINDOW_KEYS, *function.inputs
    )


def _map_in_arrow(df: DataFrame, partition_fn: Callable, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return df.mapInArrow(partial(partition_fn, to_arrow_schema(schema)), schema)


def _iter_window_results(
    function: WindowFunction, length: timedelta, batches: Batches
) -> Iterator[tuple]:
    """Yield each window's key and its result over the readings in this partition."""
    for (start, type_name), slices in iter_group_slices(batches, _WINDOW_KEYS):
        window = KeyedWindow(type_name, start, start + length)
        chunks = slices if function.merge else [concatenate_slices(slices)]
        results = (function.apply(window, chunk) for chunk in chunks)
        yield (start, type_name), reduce(function.merge, results)


def _finalize_windows(
    function: WindowFunction, length: timedelta, schema: pa.Schema, batches: Batches
) -> Batches:
    results = _iter_window_results(function, length, batches)
    rows = ((*key, *row) for key, result in results for row in function.finish(result))
    return _to_batches(rows, schema)


def _compute_partial_results(
    function: WindowFunction, length: timedelta, schema: pa.Schema, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    results = _iter_window_results(function, length, batches)
    return _to_batches(
        ((*key, partition_id, cloudpickle.dumps(result)) for key, result in results),
        schema,
    )


def _merge_partial_results(
    function: WindowFunction, schema: pa.Schema, batches: Batches
) -> Batches:
    partials = (record for batch in batches for record in batch.to_pylist())
    for key, window_partials in groupby(partials, itemgetter(*_WINDOW_KEYS)):
        result = reduce(
            function.merge,
            (cloudpickle.loads(record["outcome"]) for record in window_partials),
        )
        yield from _to_batches(
            ((*key, *row) for row in function.finish(result)), schema
        )


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        columns = zip(zip(*batch_rows, strict=True), schema, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        yield pa.record_batch(arrays, schema=schema)
