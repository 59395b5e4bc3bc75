"""Micro-batch progress metrics for the main job."""

import json
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.events import DECODING_METRICS
from dewline.streaming.watermarks import parse_reported_watermark


class BatchProgress(NamedTuple):
    """Metrics for a micro-batch. Times are UTC; ``watermark`` is null until an event time is seen.

    ``late_records`` counts records that arrived after their last window closed. Groups are state
    store entries: one per window and type name, or per chunk of its readings for the exact median.
    """

    batch_id: int
    started_at: datetime
    input_records: int
    skipped_records: int
    records_per_second: float
    watermark: datetime | None
    late_records: int
    late_groups: int
    closed_groups: int
    state_rows: int
    state_bytes: int
    duration_ms: int

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self._asdict().items())


_NON_INTEGER_FIELDS = {
    "started_at": pa.timestamp("us"),
    "records_per_second": pa.float64(),
    "watermark": pa.timestamp("us"),
}
_BATCH_PROGRESS_SCHEMA = pa.schema(
    (name, _NON_INTEGER_FIELDS.get(name, pa.int64())) for name in BatchProgress._fields
)


class BatchProgressTracker:
    """Parses progress reports into one ``BatchProgress`` per batch, even across query restarts."""

    def __init__(self) -> None:
        self._last: BatchProgress | None = None
        self._late_records: dict[int, int] = {}

    def count_late(self, records: DataFrame, batch_id: int) -> None:
        """Store the late-record count for a micro-batch that is still running."""
        self._late_records[batch_id] = records.count()

    def new_steps(self, query: StreamingQuery) -> list[BatchProgress]:
        """Return progress for the micro-batches completed since the last call."""
        completed_batches = []
        for report in (json.loads(progress.json) for progress in query.recentProgress):
            is_new = self._last is None or report["batchId"] > self._last.batch_id
            if is_new and "addBatch" in report["durationMs"]:
                self._last = self._step(report)
                completed_batches.append(self._last)
        return completed_batches

    def _step(self, report: dict) -> BatchProgress:
        (state_metrics,) = report["stateOperators"]
        duration_ms = report["durationMs"]["triggerExecution"]
        decoding_metrics = report.get("observedMetrics", {}).get(DECODING_METRICS, {})
        return BatchProgress(
            batch_id=report["batchId"],
            started_at=datetime.fromisoformat(report["timestamp"]).replace(tzinfo=None),
            input_records=decoding_metrics.get("records", 0),
            skipped_records=decoding_metrics.get("skipped", 0),
            records_per_second=1000
            * decoding_metrics.get("records", 0)
            / max(duration_ms, 1),
            watermark=parse_reported_watermark(report["eventTime"]["watermark"]),
            late_records=self._late_records.pop(report["batchId"], 0),
            late_groups=state_metrics["numRowsDroppedByWatermark"],
            closed_groups=state_metrics["numRowsRemoved"],
            state_rows=state_metrics["numRowsTotal"],
            state_bytes=state_metrics["memoryUsedBytes"],
            duration_ms=duration_ms,
        )


def create_progress_df(
    spark: SparkSession, batches: Iterable[BatchProgress]
) -> DataFrame:
    """Create a DataFrame with one row of progress metrics per micro-batch."""
    table = pa.Table.from_pylist(
        [batch._asdict() for batch in batches], _BATCH_PROGRESS_SCHEMA
    )
    return spark.createDataFrame(
        table, from_arrow_schema(_BATCH_PROGRESS_SCHEMA, prefer_timestamp_ntz=True)
    )
