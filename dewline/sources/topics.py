"""Append-only topics of keyed text records, backed by Kafka or a Parquet directory.

Both backends read as ``schemas.TOPIC_RECORD_SCHEMA`` and write ``record_key``, ``record_value``
and optional ``headers``, so jobs can use them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_element_at,
)

from dewline import schemas
from dewline.functions.times import from_instant, utc_now
from dewline.sources.files import SPLITTABLE_PARQUET_OPTIONS, cached, exists
from dewline.sources.stored import NumberedFolders
from dewline.sources.tables import stream_parquet

# Idempotency key for a write: (stream name, micro-batch ID).
type Delivery = tuple[str, int]

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """Interface for reading from and appending to a topic."""

    @property
    def notes_folder(self) -> str | None:
        """Directory where writers can store metadata alongside the records, if there is one."""

    @property
    def is_throttled(self) -> bool:
        """Whether a rate limit may split the backlog across several micro-batches."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch, from the earliest offset to the latest."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new records, starting at the earliest offset."""

    def append(
        self, records: DataFrame, idempotency_key: Delivery | None = None
    ) -> None:
        """Append a batch of records. Backends that track ``idempotency_key`` skip replays."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-partition Parquet topic with idempotent appends, for one writer at a time.

    Appended records get consecutive offsets in DataFrame order. ``options`` are passed to the
    stream reader, for example ``maxFilesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def notes_folder(self) -> str:
        return self.path

    @property
    def is_throttled(self) -> bool:
        return _has_trigger_limit(self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.TOPIC_RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = {"recursiveFileLookup": "true", **self.options}
        return stream_parquet(spark, self.path, schemas.TOPIC_RECORD_SCHEMA, **options)

    def append(
        self, records: DataFrame, idempotency_key: Delivery | None = None
    ) -> None:
        folders = NumberedFolders(records.sparkSession, self.path)
        last_index = folders.last()
        metadata = folders.note(last_index) or self._first_note(records.sparkSession)
        if idempotency_key:
            stream_name, batch_id = idempotency_key
            if batch_id <= metadata["delivered"].get(stream_name, -1):
                return
            metadata["delivered"][stream_name] = batch_id
        with cached(_with_headers(records)) as cached_df:
            offset, metadata["next_offset"] = _assign_offsets(
                cached_df, metadata["next_offset"]
            )
            output_df = cached_df.select(offset, utc_now().alias("appended_at"), "*")
            folders.add(
                last_index + 1,
                output_df.write.options(**SPLITTABLE_PARQUET_OPTIONS),
                metadata,
            )

    def _first_note(self, spark: SparkSession) -> dict:
        """Build the initial metadata for a new topic or one seeded from an external dump."""
        if exists(spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a file sink, which would hide new records"
            )
        max_offset = read_or_empty(self, spark).agg(F.max("record_offset")).first()[0]
        return {
            "next_offset": 0 if max_offset is None else max_offset + 1,
            "delivered": {},
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires the ``spark-sql-kafka-0-10`` package.

    Offsets are per ``topic_partition``. ``options`` are passed to the connector and may contain
    secrets, so they are excluded from the repr.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def notes_folder(self) -> None:
        return None

    @property
    def is_throttled(self) -> bool:
        return _has_trigger_limit(self.options)

    def reader_options(self, tasks: int) -> dict[str, str]:
        """Return connector options that read with ``tasks`` tasks, even on a single partition."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(tasks),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return connector options for batch and streaming writes."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.linger.ms": "50",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_kafka(spark.read.format("kafka").options(**options).load())

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def append(
        self, records: DataFrame, idempotency_key: Delivery | None = None
    ) -> None:
        to_kafka(records).write.format("kafka").options(**self.writer_options()).save()


def read_or_empty(topic: Topic, spark: SparkSession) -> DataFrame:
    """Read a topic, returning an empty DataFrame if its directory does not exist yet."""
    if topic.notes_folder and not exists(spark, topic.notes_folder):
        return spark.read.schema(schemas.TOPIC_RECORD_SCHEMA).parquet()
    return topic.read(spark)


def headers(values: Mapping[str, Column]) -> Column:
    """Build the ``headers`` column for outgoing records."""
    pairs = (struct(lit(name), value.cast("string")) for name, value in values.items())
    return array(*pairs).cast(schemas.HEADERS_TYPE).alias("headers")


def header(name: str) -> Column:
    """Return the value of a record's last header with the given name, or null if absent."""
    matches = F.filter("headers", lambda pair: pair["key"] == name)
    return try_element_at(matches, lit(-1))["value"]


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return messages.select(
        col("offset").alias("record_offset"),
        from_instant("timestamp").alias("appended_at"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
        col("partition").alias("topic_partition"),
        col("headers").cast(schemas.HEADERS_TYPE),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Map records to the Kafka connector's columns, as UTF-8 bytes."""
    return _with_headers(records).select(
        col("record_key").cast("binary").alias("key"),
        col("record_value").cast("binary").alias("value"),
        col("headers").cast("ARRAY<STRUCT<key: STRING, value: BINARY>>"),
    )


def _has_trigger_limit(options: Mapping[str, str]) -> bool:
    """Check reader options for a per-trigger file, byte or offset limit (case-insensitive)."""
    return any(name.lower().endswith("pertrigger") for name in options)


def _assign_offsets(cached_df: DataFrame, first_offset: int) -> tuple[Column, int]:
    """Return a consecutive offset column and the next offset, using per-partition row counts."""
    row_counts = dict(cached_df.groupBy(spark_partition_id()).count().collect())
    partition_sizes = (
        row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
    )
    *base_offsets, next_offset = accumulate(partition_sizes, initial=first_offset)
    base_offset = get(
        from_json(lit(str(base_offsets)), "ARRAY<BIGINT>"), spark_partition_id()
    )
    return (base_offset + monotonically_increasing_id() % 2**_ROW_BITS).alias(
        "record_offset"
    ), next_offset


def _with_headers(records: DataFrame) -> DataFrame:
    raw_headers = col("headers") if "headers" in records.columns else lit(None)
    typed_headers = raw_headers.cast(schemas.HEADERS_TYPE).alias("headers")
    return records.select("record_key", "record_value", typed_headers)
