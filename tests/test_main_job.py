"""Incremental tests for the main streaming job. The corrupt records are synthetic test data."""

import os
import time
from contextlib import closing
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest

from dewline import jobs, schemas
from dewline.dimension_store import build_inline_changes
from dewline.operators.enrichment import DuplicateIdError
from dewline.operators.results import decode_keyed_results
from dewline.plans.main_job import stream_progress_report
from dewline.settings import JobSettings, MedianStrategy
from dewline.sources.dimensions import StoredDimension
from dewline.sources.topics import FolderTopic
from dewline.streaming.main_job import MainJob
from dewline.streaming.progress import BatchProgressTracker
from dewline.streaming.runs import CheckpointMismatchError
from dewline.streaming.submissions import SubmissionRegistry
from dewline.windowing import Windowing
from tests import odd_fleet
from tests.rows import at, append_parquet_file, event, create_df, collect_sorted
from tests.sessions import remove_last_commit


@pytest.fixture
def settings(spark, tmp_path):
    (tmp_path / "events").mkdir()
    job_settings = JobSettings(
        source=FolderTopic(str(tmp_path / "events")),
        dimension=StoredDimension(str(tmp_path / "types")),
        sink=FolderTopic(str(tmp_path / "aggregates")),
        checkpoint=str(tmp_path / "checkpoint"),
    )
    set_types(spark, job_settings, [(1, "Cellar")])
    return job_settings


def set_types(spark, settings, rows):
    jobs.get_dimension_store(spark, settings).adopt(
        create_df(spark, schemas.DEVICE_TYPE_SCHEMA, rows)
    )


def send(settings, *payloads):
    append_parquet_file(
        Path(settings.source.path),
        schemas.RECORD_SCHEMA,
        [(0, at(), "1", payload) for payload in payloads],
    )


def output(spark, settings):
    results_df = decode_keyed_results(settings.sink.read(spark))
    return collect_sorted(results_df, *schemas.RESULT_FIELDS)


def test_window_is_published_once_when_watermark_reaches_window_end(spark, settings):
    def send_and_restart(*payloads):
        send(settings, *payloads)
        return MainJob(spark, settings).catch_up()

    batches = send_and_restart(
        event(1, at(10), 10.0, 40.0),
        event(1, at(59.999), 20.0, 70.0),
        event(9, at(20), 1.0, 1.0),
        event(None, at(20), 2.0, None),
        event(1, at(64.999), 5.0, 5.0),
        '{"type_id": 1, "event_ti',
    )
    assert sum(batch.skipped_records for batch in batches) == 1
    assert output(spark, settings) == []

    send_and_restart(event(1, at(40), 60.0, 41.0), event(1, at(65), 7.0, 7.0))
    first_minute = [("00:00", "Cellar", 30.0, 41.0), ("00:00", "UNKNOWN", 1.5, 1.0)]
    assert output(spark, settings) == first_minute

    batches = send_and_restart(event(1, at(45)), event(1, at(46)), event(1, at(130)))
    assert sum(batch.late_records for batch in batches) == 2
    assert output(spark, settings) == [*first_minute, ("00:01", "Cellar", 6.0, 6.0)]

    assert MainJob(spark, settings).catch_up() == []
    assert len(output(spark, settings)) == 3


def test_drops_and_counts_all_late_records_in_consecutive_micro_batches(
    spark, settings
):
    send(settings, event(1, at(10), 10.0, 10.0), event(1, at(100)))
    os.utime(next(Path(settings.source.path).iterdir()), (time.time() - 60,) * 2)
    send(settings, *(event(1, at(20, minutes=-n), 90.0, 90.0) for n in range(100_001)))
    rate_limited_source = replace(settings.source, options={"maxFilesPerTrigger": "1"})
    batches = MainJob(spark, replace(settings, source=rate_limited_source)).catch_up()
    assert [batch.late_records for batch in batches] == [0, 100_001]
    assert output(spark, settings) == [("00:00", "Cellar", 10.0, 10.0)]


def test_stream_matches_backfill_for_extreme_dates_and_custom_window_length(
    spark, settings, tmp_path
):
    event_times = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 30),
        at(),
        datetime(9999, 12, 31),
    ]
    send(settings, *(event(1, event_time) for event_time in event_times))
    settings = replace(settings, windowing=Windowing(timedelta(minutes=11)))
    batches = MainJob(spark, settings).catch_up()
    assert batches[-1].watermark == datetime(9999, 12, 30, 23, 59, 55)
    backfill_rows = collect_sorted(
        jobs.backfill(spark, settings, str(tmp_path / "batch")).read(), "window_start"
    )
    assert (
        collect_sorted(decode_keyed_results(settings.sink.read(spark)), "window_start")
        == backfill_rows[:3]
    )


def test_crash_after_write_does_not_duplicate_output(spark, settings):
    send(settings, event(1, at(1), 1.0, 1.2345), event(1, at(65)))
    MainJob(spark, settings).catch_up()
    remove_last_commit(Path(settings.checkpoint))
    MainJob(spark, settings).catch_up()
    assert output(spark, settings) == [("00:00", "Cellar", 1.0, 1.23)]


def test_new_checkpoint_on_existing_sink_requires_resubmit(spark, settings, tmp_path):
    def read_published_windows(latest_only=False):
        messages_df = SubmissionRegistry(spark, settings).messages(latest_only)
        return collect_sorted(
            decode_keyed_results(messages_df, "run_no"), "run_no", "window_time"
        )

    send(settings, event(1, at(1)), event(1, at(65)))
    MainJob(spark, settings).catch_up()
    new_settings = replace(
        settings, checkpoint=str(tmp_path / "new"), median=MedianStrategy.APPROXIMATE
    )
    for mismatched in (
        new_settings,
        replace(settings, sink=FolderTopic(str(tmp_path / "other"))),
    ):
        with pytest.raises(CheckpointMismatchError, match="resubmit"):
            MainJob(spark, mismatched).catch_up()

    with mock.patch.object(
        SubmissionRegistry, "finish", side_effect=OSError
    ), pytest.raises(OSError):
        MainJob(spark, new_settings).resubmit()
    MainJob(spark, new_settings).resubmit()
    send(settings, event(1, at(125)))
    MainJob(spark, new_settings).catch_up()
    assert read_published_windows() == [(1, "00:00"), (2, "00:00"), (2, "00:01")]
    MainJob(spark, new_settings).resubmit()
    assert read_published_windows(latest_only=True) == [(3, "00:00"), (3, "00:01")]


@pytest.mark.parametrize("median", list(MedianStrategy))
def test_new_run_reads_topic_once_and_counts_subsequent_late_records(
    spark, settings, median
):
    def count_input_rows(run_job):
        original_new_steps = BatchProgressTracker.new_steps
        with mock.patch.object(BatchProgressTracker, "new_steps", autospec=True) as spy:
            spy.side_effect = original_new_steps
            first_batch, _ = run_job()
        assert (
            first_batch.input_records,
            first_batch.skipped_records,
            first_batch.late_records,
        ) == (6, 2, 0)
        _, query = spy.call_args.args
        return sum(progress.numInputRows for progress in query.recentProgress)

    settings = replace(settings, median=median)
    send(
        settings, event(1, at(65)), None, "", *[event(1, at(1))] * 2, event(None, at(2))
    )
    assert count_input_rows(MainJob(spark, settings).catch_up) == 6
    assert count_input_rows(MainJob(spark, settings).resubmit) == 6

    send(settings, event(1, at(3), 90.0, 90.0))
    assert [batch.late_records for batch in MainJob(spark, settings).catch_up()] == [1]
    expected_per_run = [("00:00", name, 20.5, 40.5) for name in ("Cellar", "UNKNOWN")]
    assert output(spark, settings) == sorted(expected_per_run * 2)


def test_long_running_job_counts_late_records_from_first_start(spark, settings):
    batches, deadline = [], time.monotonic() + 120
    assert MainJob(spark, settings).catch_up() == []
    with closing(MainJob(spark, settings).follow()) as progress:
        for sent_count, second in enumerate((65, 1), 1):
            send(settings, event(1, at(second)))
            while sum(batch.input_records for batch in batches) < sent_count:
                assert time.monotonic() < deadline
                batches += next(progress)
    assert sum(batch.late_records for batch in batches) == 1


def test_dimension_refresh_applies_rename_and_preserves_open_windows(spark, settings):
    def wait_for(progress, condition):
        deadline = time.monotonic() + 120
        while not condition(next(progress)):
            assert time.monotonic() < deadline

    job = MainJob(spark, replace(settings, dimension_refresh=timedelta(0)))
    send(settings, event(1, at(1), 1.0, 1.0))
    with closing(job.follow()) as progress:
        wait_for(
            progress, lambda batches: any(batch.input_records for batch in batches)
        )
        jobs.get_dimension_store(spark, settings).upsert(
            build_inline_changes(spark, [(1, "Vault")])
        )
        wait_for(progress, lambda _: not spark.streams.active)
        send(settings, event(1, at(2), 2.0, 2.0), event(1, at(65)))
        wait_for(
            progress, lambda batches: any(batch.closed_groups for batch in batches)
        )
    assert not spark.streams.active
    assert output(spark, settings) == [
        ("00:00", "Cellar", 1.0, 1.0),
        ("00:00", "Vault", 2.0, 2.0),
    ]


@pytest.mark.parametrize(
    ("median", "expected"),
    [(MedianStrategy.EXACT, 2.62), (MedianStrategy.APPROXIMATE, 2.12)],
)
def test_median_strategy_is_configurable(spark, settings, median, expected):
    send(settings, *(event(1, at(n), 1.0, n + 0.1234) for n in (1, 2, 3, 9, 65)))
    MainJob(spark, replace(settings, median=median)).catch_up()
    assert output(spark, settings) == [("00:00", "Cellar", 1.0, expected)]


def test_rejects_dimension_with_duplicate_id(spark, settings):
    set_types(spark, settings, [(1, "Cellar"), (1, "Roof")])
    with pytest.raises(DuplicateIdError):
        MainJob(spark, settings).catch_up()


def test_backfill_includes_open_windows_and_reruns_without_duplicates(
    spark, settings, tmp_path
):
    send(settings, event(1, at(days=1)), event(1, at()))
    jobs.backfill(spark, settings, str(tmp_path / "results"))
    send(settings, event(1, at(1)))
    table = jobs.backfill(spark, settings, str(tmp_path / "results"))
    assert collect_sorted(table.read(), "window_start", "readings") == [
        (at(), 2),
        (at(days=1), 1),
    ]
    assert len(list((tmp_path / "results").glob("*/*/event_date=2025-03-31"))) == 2


def test_progress_report_accounts_for_every_record(spark, tmp_path):
    first_day = [event(1, at(-200)), event(1, at(-10)), "garbled"]
    second_day = [
        event(1, at(-190)),
        event(1, at(-191)),
        event(2, at(-100)),
        event(1, at(70)),
    ]
    records = [(0, at(-1), None, payload) for payload in first_day]
    records += [(1, at(80), None, payload) for payload in second_day]
    tables = {"event_records": records, "device_types": odd_fleet.DEVICE_TYPES}
    report_df = stream_progress_report(spark, odd_fleet.write(tmp_path, tables))
    count_columns = (
        "input_records",
        "skipped_records",
        "late_records",
        "closed_groups",
        "state_rows",
    )
    assert collect_sorted(report_df, "batch_id", "watermark", *count_columns) == [
        (0, None, 3, 1, 0, 0, 2),
        (1, at(-15), 0, 0, 0, 1, 1),
        (2, at(-15), 4, 0, 3, 0, 2),
        (3, at(65), 0, 0, 0, 1, 1),
    ]
