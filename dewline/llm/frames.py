"""Shared DataFrame utilities for corpus operators: materialization, join keys and Arrow UDFs."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.session import settings_in
from dewline.sources.files import materialize_to_parquet

# Maximum input size processed in Python at a time, unless a single row exceeds it.
SLICE_BYTES = 5 * 1024 * 1024
# With Spark's 64 MB default, each task would hold several times that outside the executor heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "3m"

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

_STEP_SETTINGS = {
    # Each step is materialized, so its shuffle files are not needed after it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def step(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to Parquet in the shared directory, with skew join handling enabled."""
    with settings_in(df.sparkSession, _STEP_SETTINGS):
        return materialize_to_parquet(df, label)


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def document_key() -> Column:
    """Build a document join key that works even if the id is null or shared by different texts."""
    # Match the stored key type exactly so the next step can reuse the join's partitioning.
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's join ``key`` and sanitized ``text``."""
    return docs.select(document_key().alias("key"), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` (at most one row per ``key``) and add ``build_columns(result)``.

    ``result`` is a struct of the result columns, or null for an unmatched document.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "result")
    result_struct = struct(*results.drop("key").columns)
    nested_results = results.select(
        col("key").alias(key_col), result_struct.alias(result_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        nested_results, key_col, "left"
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def exclude_keys(
    docs: DataFrame, keys: DataFrame, each_once: bool = False
) -> DataFrame:
    """Anti join documents against ``keys``, deduplicating by key if ``each_once`` is set."""
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, document_key())
    remaining_docs = keyed_docs.join(
        keys.select(col("key").alias(key_col)), key_col, "anti"
    )
    return (
        remaining_docs.dropDuplicates([key_col]) if each_once else remaining_docs
    ).drop(key_col)


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Assign a bucket by hashing ``columns``, so it is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def split_batch(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice fits in ``limit`` bytes or is a single row."""
    if len(batch) > 1 and batch.nbytes > limit:
        yield from split_batch(batch[: len(batch) // 2], limit)
        yield from split_batch(batch[len(batch) // 2 :], limit)
    elif len(batch):
        yield batch


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(data: Mapping | list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a mapping of names to columns, or from a list of row tuples."""
    if not isinstance(data, Mapping):
        data = {name: [row[i] for row in data] for i, name in enumerate(schema.names)}
    return pa.RecordBatch.from_pydict(data, schema)


def map_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Pass each partition's slices to ``func``, which yields data for ``to_record_batch``."""
    _set_default_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in func(_iter_task_slices(batches, SLICE_BYTES)):
            yield to_record_batch(data, output_schema)

    return df.mapInArrow(apply, schema)


def map_slices(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows, in a format ``to_record_batch`` accepts."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    """Like ``map_slices``, but apply ``func`` to whole groups. The caller must limit group size."""
    output_schema = arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([to_record_batch(func(batch), output_schema)])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame, right: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames and skip keys missing from either side."""
    output_schema = arrow_schema(schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (len(left_group) and len(right_group)):
            return output_schema.empty_table()
        batches = [
            pa.concat_batches(group.to_batches()) for group in (left_group, right_group)
        ]
        return pa.Table.from_batches([to_record_batch(func(*batches), output_schema)])

    # Re-alias columns to avoid ambiguous references when both sides derive from one DataFrame.
    right = right.select(*(col(name).alias(name) for name in right.columns))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def arrow_udf_columns(
    func_factory: Callable[[], Callable],
    input_col: Column,
    schema: str,
    limit: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Compute columns from ``input_col`` with an Arrow UDF, keeping all other columns in the JVM.

    Each task calls ``func_factory`` once. The returned function maps a slice of values to one row
    per value, in a format ``to_record_batch`` accepts.
    """
    _set_default_batch_size(SparkSession.active())
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch_slice in _iter_task_slices(batches, limit):
            yield to_record_batch(func(batch_slice), output_schema).to_struct_array()

    result_struct = arrow_udf(apply, StructType.fromDDL(schema))(input_col)
    return {name: result_struct[name] for name in output_schema.names}


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. It must stay set because plans are evaluated lazily."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def _iter_task_slices(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(batch, limit)
    # Workers are reused across tasks and would otherwise hold unused Arrow memory while idle.
    pa.default_memory_pool().release_unused()
