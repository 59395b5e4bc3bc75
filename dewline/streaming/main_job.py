"""Main job: aggregate JSON device records into one JSON result per closed window and type name."""

import logging
import time
from collections.abc import Generator, Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.aggregation import format_window_results
from dewline.operators.enrichment import build_name_lookup
from dewline.operators.events import DECODING_METRICS, decode_events
from dewline.operators.lookup import Lookup
from dewline.operators.results import encode_results
from dewline.settings import JobSettings, MedianStrategy
from dewline.sources.files import materialize
from dewline.sources.topics import headers
from dewline.streaming.progress import BatchProgress, BatchProgressTracker
from dewline.streaming.runs import LateReadingSink, RunConfig
from dewline.streaming.submissions import RUN_HEADER, SubmissionRegistry
from dewline.streaming.windows import start_approximate_figures, start_exact_figures

log = logging.getLogger(__name__)

_POLL_SECONDS = 2


class MainJob:
    """Decodes, enriches, aggregates and publishes readings, counting skipped and late records."""

    def __init__(self, spark: SparkSession, settings: JobSettings) -> None:
        self._spark = spark
        self._settings = settings
        self._tracker = BatchProgressTracker()
        self._submissions = SubmissionRegistry(spark, settings)
        self._records = settings.source.read_stream(spark)
        self._readings = decode_events(self._records, DECODING_METRICS)

    def resubmit(self) -> list[BatchProgress]:
        """Reprocess the topic from the earliest offset as a new run, publishing to the same sink.

        The settings may differ from the previous run's. Subsequent starts resume the new run.
        """
        run_number, self._tracker = self._submissions.begin(), BatchProgressTracker()
        progress = self.catch_up()
        self._submissions.finish(run_number)
        return progress

    def catch_up(self) -> list[BatchProgress]:
        """Process all available records and stop. Open windows remain in the checkpoint."""
        query = self._start(self._current_names())
        progress = []
        while not query.awaitTermination(_POLL_SECONDS):
            progress += self._new_steps(query)
        return progress + self._new_steps(query)

    def follow(self) -> Iterator[list[BatchProgress]]:
        """Run until the iterator is closed, yielding completed batches' progress every few seconds.

        Each query uses one validated snapshot of the dimension. When a refresh detects a change,
        the query is restarted from its checkpoint with the new snapshot.
        """
        name_lookup = self._current_names()
        while True:
            query = self._start(name_lookup, self._settings.trigger)
            try:
                name_lookup = yield from self._watch_until_renamed(query, name_lookup)
            finally:
                query.stop()
            log.info("the dimension has changed; restarting with the new names")
            yield self._new_steps(query)

    def _watch_until_renamed(
        self, query: StreamingQuery, name_lookup: Lookup
    ) -> Generator[list[BatchProgress], None, Lookup]:
        refresh_seconds = self._settings.dimension_refresh.total_seconds()
        next_refresh = time.monotonic() + refresh_seconds
        while not query.awaitTermination(_POLL_SECONDS):
            yield self._new_steps(query)
            # Wait for the first progress report so frequent restarts cannot starve a long batch.
            if time.monotonic() >= next_refresh and query.lastProgress is not None:
                latest_lookup = self._current_names()
                if _rows_differ(name_lookup.rows, latest_lookup.rows):
                    return latest_lookup
                next_refresh = time.monotonic() + refresh_seconds
        raise RuntimeError("the query was stopped from outside")

    def _current_names(self) -> Lookup:
        # Materialize so a database source is not re-read, unvalidated, in every micro-batch.
        return build_name_lookup(
            materialize(self._settings.dimension.read(self._spark))
        )

    def _start(
        self, name_lookup: Lookup, interval: timedelta | None = None
    ) -> StreamingQuery:
        run_number = self._submissions.resume()
        run_config = RunConfig(self._submissions.checkpoint(run_number), interval)
        is_exact = self._settings.median == MedianStrategy.EXACT
        start_query = start_exact_figures if is_exact else start_approximate_figures
        deadline = self._settings.windowing.last_end("event_time")
        return start_query(
            name_lookup.join(self._readings),
            partial(self._publish, run_number),
            run_config,
            self._settings.windowing,
            late=LateReadingSink(
                self._possibly_late(run_config), deadline, self._tracker.count_late
            ),
        )

    def _possibly_late(self, run_config: RunConfig) -> DataFrame:
        """Return the records that must be read a second time to detect late arrivals.

        None are late if all arrive in the first micro-batch, which has no watermark. The stream is
        then emptied rather than omitted, because a checkpoint requires a fixed number of sources.
        """
        if (
            run_config.is_first_catch_up(self._spark)
            and not self._settings.source.is_throttled
        ):
            return self._records.limit(0)
        return self._records

    def _publish(self, run_number: int, aggregates: DataFrame, batch_id: int) -> None:
        run_headers = headers({RUN_HEADER: lit(run_number)})
        records = encode_results(format_window_results(aggregates)).select(
            "*", run_headers
        )
        self._settings.sink.append(records, (f"run {run_number}", batch_id))

    def _new_steps(self, query: StreamingQuery) -> list[BatchProgress]:
        progress = self._tracker.new_steps(query)
        for batch_progress in progress:
            log.info("%s", batch_progress)
        return progress


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()
