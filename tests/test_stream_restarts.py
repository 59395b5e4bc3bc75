"""Tests that streaming jobs restarted between input batches match an uninterrupted run."""

from datetime import datetime, timedelta

import pytest

from dewline.plans import main_job, streams
from dewline.streaming.runs import CheckpointMismatchError
from tests import odd_fleet
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.rows import at, event, collect_sorted
from tests.sessions import remove_last_commit

INPUT_TABLES = ("iot_readings", "event_records")


def assert_resumes(spark, tmp_path, query, first_batch, second_batch):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    odd_fleet.write(data_dir, {"device_types": odd_fleet.DEVICE_TYPES})
    query(spark, odd_fleet.write(data_dir, first_batch), folder=str(job_dir))
    remove_last_commit(job_dir / "checkpoint")
    actual = query(
        spark, odd_fleet.write(data_dir, second_batch), folder=str(job_dir)
    ).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(get_reference_sql(query), str(data_dir)))


@pytest.mark.usefixtures("berlin_time")
@pytest.mark.parametrize(
    "query",
    [
        streams.stream_enriched_archive,
        streams.stream_ingest_health,
        streams.stream_latest_reading,
        streams.stream_running_daily_aggregates,
    ],
)
def test_jobs_without_watermark_accept_out_of_order_rows(
    spark, tmp_path, large_scale, query
):
    tables = odd_fleet.generate_tables()
    first_batch, second_batch = (
        {name: tables[name][start::2] for name in INPUT_TABLES} for start in (0, 1)
    )
    assert_resumes(spark, tmp_path, query, first_batch, second_batch)


@pytest.mark.usefixtures("berlin_time")
@pytest.mark.parametrize(
    ("query", "table", "time_column"),
    [
        (streams.stream_sliding_aggregates, "iot_readings", 2),
        (streams.stream_activity_sessions, "iot_readings", 2),
        (streams.stream_custom_window_function, "iot_readings", 2),
        (streams.stream_humidity_alerts, "iot_readings", 2),
        (streams.stream_raw_sample_aggregates, "sensor_samples", 1),
    ],
)
def test_open_windows_are_restored_after_mid_minute_restart(
    spark, tmp_path, query, table, time_column
):
    rows = odd_fleet.generate_tables()[table]
    cutoff = at(hours=2, minutes=3, seconds=30)
    first_batch = [row for row in rows if (row[time_column] or cutoff) < cutoff]
    second_batch = [row for row in rows if (row[time_column] or cutoff) >= cutoff]
    assert_resumes(spark, tmp_path, query, {table: first_batch}, {table: second_batch})


def test_gap_of_exactly_five_minutes_does_not_close_session(spark, tmp_path):
    def restart_with_readings(*event_seconds):
        rows = [(0, 1, at(second), 1.0, 1.0, at()) for second in event_seconds]
        data_dir = odd_fleet.write(tmp_path / "data", {"iot_readings": rows})
        sessions_df = streams.stream_activity_sessions(
            spark, data_dir, folder=str(tmp_path / "job")
        )
        return collect_sorted(
            sessions_df, "session_start", "last_event_time", "readings"
        )

    odd_fleet.write(tmp_path / "data", {"device_types": odd_fleet.DEVICE_TYPES})
    assert restart_with_readings(0, 300) == []
    assert restart_with_readings(600, 900.001, 905) == [(at(0), at(600), 3)]


def test_late_readings_do_not_reopen_emitted_session(spark, tmp_path):
    def restart_with_readings(*event_seconds):
        rows = [(0, 1, at(second), 1.0, second / 7, at()) for second in event_seconds]
        data_dir = odd_fleet.write(tmp_path / "data", {"iot_readings": rows})
        sessions_df = streams.stream_activity_sessions(
            spark, data_dir, folder=str(tmp_path / "job")
        )
        return collect_sorted(
            sessions_df, "session_start", "readings", "median_humidity"
        )

    odd_fleet.write(tmp_path / "data", {"device_types": odd_fleet.DEVICE_TYPES})
    assert restart_with_readings(70, 420) == [(at(70), 1, 10.0)]
    assert restart_with_readings(0, 210, 700, 2000) == [
        (at(70), 1, 10.0),
        (at(210), 3, 60.0),
    ]


@pytest.mark.parametrize(
    "query",
    [
        main_job.stream_sql_insert,
        streams.stream_sliding_aggregates,
        streams.stream_approx_median_humidity,
        streams.stream_activity_sessions,
        streams.stream_custom_window_function,
        streams.stream_humidity_alerts,
        streams.stream_raw_sample_aggregates,
    ],
)
def test_pre_epoch_readings_are_not_dropped_as_late(spark, tmp_path, query):
    event_times = [
        *(datetime(1969, 12, 31, 20) + timedelta(minutes=n) for n in range(3)),
        at(),
    ]
    tables = {
        "device_types": odd_fleet.DEVICE_TYPES,
        "event_records": [
            (n, at(), None, event(1, ts)) for n, ts in enumerate(event_times)
        ],
        "iot_readings": [
            (n, 1, ts, 1.0, 90.0, at()) for n, ts in enumerate(event_times)
        ],
        "sensor_samples": [(1, ts, 1.0, 90.0) for ts in event_times],
    }
    assert any(
        event_times[0] in tuple(row)
        for row in query(spark, odd_fleet.write(tmp_path, tables)).collect()
    )


def test_new_checkpoint_with_existing_table_raises_mismatch_error(spark, tmp_path):
    data_dir = odd_fleet.write(
        tmp_path / "data", {"event_records": [(0, at(), None, event(1, at()))]}
    )
    streams.stream_dedup_event_records(spark, data_dir, folder=str(tmp_path))
    (tmp_path / "checkpoint").rename(tmp_path / "old-checkpoint")
    with pytest.raises(CheckpointMismatchError):
        streams.stream_dedup_event_records(spark, data_dir, folder=str(tmp_path))
