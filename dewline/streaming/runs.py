"""Configure and start streaming queries, and write their output to tables."""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewline.functions.times import duration
from dewline.operators.events import decode_events, may_be_at_or_before
from dewline.session import is_local, settings_in
from dewline.sources.files import (
    cached,
    glob_paths,
    read_metadata,
    read_text,
    write_metadata,
)
from dewline.sources.stored import VersionedTable
from dewline.streaming.watermarks import event_time_of

type Handler = Callable[[DataFrame, int], None]

# Applied unless already set on the session. RocksDB keeps state off-heap and spills it to disk.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, all readings for a key are shuffled to one task before sessions are merged.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Otherwise input is filtered by an older watermark, so a closed window accepts one more batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

_STREAM_METADATA_FILE = "_stream.json"


class CheckpointMismatchError(ValueError):
    """Raised when a checkpoint does not match an output, which would lose or duplicate results."""


@dataclass(frozen=True)
class LateReadingSink:
    """Side output for readings whose event-time ``deadline`` is at or before the watermark.

    Spark's stateful operators silently drop these rows, so the raw ``records`` also take a branch
    that bypasses the operator. Only potentially late records are decoded on that branch.
    """

    records: DataFrame
    deadline: Column
    handle: Handler

    def pass_on(self, watermark: Column, candidates: DataFrame, batch_id: int) -> None:
        """Decode the candidates and call the handler with the late readings, which may be empty."""
        self.handle(
            decode_events(candidates).filter(self.deadline <= watermark), batch_id
        )


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, the query processes all available data and stops. ``tuning`` extends
    or overrides ``STREAM_DEFAULTS``.
    """

    checkpoint: str
    interval: timedelta | None = None
    tuning: Mapping[str, str] = field(default_factory=dict)

    def claim(self, spark: SparkSession, output_dir: str) -> None:
        """Bind an output directory to this checkpoint on first start, and verify it on restarts."""
        checkpoint_id_path = f"{self.checkpoint}/{_STREAM_METADATA_FILE}"
        owner_id_path = f"{output_dir}/{_STREAM_METADATA_FILE}"
        checkpoint_id = read_metadata(spark, checkpoint_id_path)
        owner_id = read_metadata(spark, owner_id_path)
        if owner_id is None and not glob_paths(
            spark, f"{self.checkpoint}/offsets/[0-9]*"
        ):
            if checkpoint_id is None:
                write_metadata(
                    spark, checkpoint_id_path, checkpoint_id := uuid.uuid4().hex
                )
            write_metadata(spark, owner_id_path, checkpoint_id)
        elif owner_id is None or owner_id != checkpoint_id:
            raise CheckpointMismatchError(
                f"the checkpoint {self.checkpoint} does not belong to {output_dir}: "
                "use the two that were started together, or start both afresh"
            )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the writer, resuming from the checkpoint if there is one."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=duration(self.interval))
        defaults = {**STREAM_DEFAULTS, **self.tuning}
        if is_local(spark):
            # Maintaining Spark's default 200 state stores is too much overhead for one machine.
            num_partitions = str(spark.sparkContext.defaultParallelism)
            defaults.setdefault("spark.sql.shuffle.partitions", num_partitions)
        missing_conf = {
            key: defaults[key] for key in defaults if spark.conf.get(key, None) is None
        }
        # A query copies the session config at startup, so the config can be restored afterwards.
        with settings_in(spark, missing_conf):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def is_first_catch_up(self, spark: SparkSession) -> bool:
        """Return whether this is an ``availableNow`` run with no checkpointed offsets."""
        offsets_glob = f"{self.checkpoint}/offsets/[0-9]*"
        return self.interval is None and not glob_paths(spark, offsets_glob)

    def watermark_millis(self, spark: SparkSession, batch_id: int) -> int:
        """Read a running micro-batch's watermark from the offset log; 0 if there is none yet."""
        _, metadata_json, *_ = read_text(
            spark, f"{self.checkpoint}/offsets/{batch_id}"
        ).splitlines()
        return json.loads(metadata_json)["batchWatermarkMs"]

    def for_each_batch(
        self, stream: DataFrame, handler: Handler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. Failed batches are replayed."""
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        return self.start(stream.sparkSession, writer)

    def for_each_release(
        self,
        results: DataFrame,
        handler: Handler,
        output_mode: str = "append",
        late: LateReadingSink | None = None,
    ) -> StreamingQuery:
        """Call ``handler`` with each non-empty micro-batch of results, cached for reuse."""
        combined_df = results.select(struct("*").alias("result"))
        if late:
            records = late.records.select(
                struct("record_offset", "record_value").alias("record")
            )
            combined_df = combined_df.unionByName(records, allowMissingColumns=True)

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            handlers = {"result": handler}
            if late:
                watermark_ms = lit(
                    self.watermark_millis(batch_df.sparkSession, batch_id)
                )
                watermark = event_time_of(timestamp_millis(watermark_ms))
                may_be_late = (watermark_ms > 0) & may_be_at_or_before(
                    col("record.record_value"), watermark
                )
                batch_df = batch_df.filter(isnotnull("result") | may_be_late)
                handlers["record"] = partial(late.pass_on, watermark)
            with cached(batch_df):
                counts = batch_df.agg(*map(F.count, batch_df.columns)).first()
                for column, count in zip(batch_df.columns, counts, strict=True):
                    if count:
                        handlers[column](
                            batch_df.filter(isnotnull(column)).select(f"{column}.*"),
                            batch_id,
                        )

        return self.for_each_batch(combined_df, dispatch_batch, output_mode)

    def upsert(self, aggregates: DataFrame, table: VersionedTable) -> StreamingQuery:
        """Upsert each micro-batch's updated rows. They hold totals, so replays are idempotent."""
        self.claim(table.spark, table.path)
        return self.for_each_batch(
            aggregates, lambda updates, _: table.merge(updates), "update"
        )
