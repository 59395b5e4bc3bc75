"""Tests for topic replay and redrive. The malformed records are synthetic test data."""

import random
import zlib
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import udf

from dewline import schemas
from dewline.operators.partitions import (
    ArrivalOrderError,
    replay_partitions,
    validate_single_partition,
)
from dewline.plans.lateness import (
    replay_minute_aggregates_in_order,
    replay_partitioned_topic,
)
from dewline.plans.topics import publish_sensor_samples
from dewline.quarantine import Quarantine
from dewline.sources.stored import VersionedTable
from dewline.sources.topics import FolderTopic
from tests import odd_fleet
from tests.rows import at, event, create_df, collect_sorted

PARTITIONED_RECORDS_SCHEMA = (
    f"topic_partition INT, partition_offset BIGINT, {schemas.RECORD_SCHEMA}"
)


def test_published_samples_replay_in_original_order(spark, tmp_path):
    samples = [(1, at(second), float(second), 1.0) for second in (10, 65, 20)]
    data_dir = odd_fleet.write(
        tmp_path, {"sensor_samples": samples, "device_types": [(1, "A")]}
    )
    publish_sensor_samples(spark, data_dir, folder=f"{data_dir}/event_records.parquet")
    results_df = replay_minute_aggregates_in_order(spark, data_dir)
    assert collect_sorted(
        results_df, "window_start", "avg_temperature", "readings"
    ) == [(at(), 10.0, 1)]


@pytest.mark.parametrize("places", [[(None, None)], [(0, 5), (1, 6)]])
def test_rejects_records_without_total_order(spark, places):
    with pytest.raises(ArrivalOrderError):
        validate_single_partition(
            create_df(spark, "topic_partition INT, record_offset BIGINT", places)
        )


@pytest.mark.usefixtures("any_scale")
def test_slowest_partition_determines_watermark(spark):
    rows = [
        (0, 0, 1, at(1), None, event(1, at(200))),
        (0, 1, 2, at(2), None, event(1, at(10))),
        (1, 0, 3, at(3), None, event(1, at(65))),
        (0, 2, 4, at(4), None, "garbled"),
        (0, 3, 5, at(0), None, event(1, at(59.999))),
        (1, 1, 6, at(4), None, event(1, at(60))),
    ]
    replayed_df = replay_partitions(
        create_df(spark, PARTITIONED_RECORDS_SCHEMA, rows), partitions=2
    )
    assert collect_sorted(
        replayed_df, "record_offset", "watermark_time", "outcome"
    ) == [
        *[(offset, None, "on_time") for offset in (1, 2, 3)],
        (4, at(60), "skipped"),
        (5, at(60), "late"),
        (6, at(60), "on_time"),
    ]


@pytest.mark.parametrize(
    "places", [[(None, 0)], [(0, None)], [(2, 0)], [(1, 7), (1, 7)]]
)
def test_rejects_invalid_or_duplicate_partition_offsets(spark, places):
    rows = [
        (*partition_and_offset, 0, at(), None, None) for partition_and_offset in places
    ]
    with pytest.raises(ArrivalOrderError, match="a place of its own"):
        replay_partitions(
            create_df(spark, PARTITIONED_RECORDS_SCHEMA, rows), partitions=2
        )


@pytest.mark.usefixtures("any_scale")
def test_error_identifies_duplicate_offset_in_large_partition(spark):
    rows = [(1, offset, 0, at(), None, None) for offset in [700, *range(2000), 700]]
    with pytest.raises(ArrivalOrderError, match="3 have partition 1 and offset 700"):
        replay_partitions(
            create_df(spark, PARTITIONED_RECORDS_SCHEMA, rows), partitions=2
        )


def test_replay_of_empty_topic_returns_no_rows(spark, tmp_path):
    data_dir = odd_fleet.write(tmp_path, {"event_records": []})
    assert replay_partitioned_topic(spark, data_dir).isEmpty()
    assert replay_partitions(
        create_df(spark, PARTITIONED_RECORDS_SCHEMA, []), partitions=2
    ).isEmpty()


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("clock", ["steady", "leaping", "missing"])
def test_partitioned_replay_matches_python_reference_on_edge_cases(
    spark, tmp_path, clock
):
    rng = random.Random(7)
    records = []
    partition_logs = [[], [], [], []]
    for offset in range(-300, 900):
        key = rng.choice(["1"] * 5 + ["2", "3", "4", "5", "6", "7", "", None])
        event_time = rng.choice([at(offset - rng.randrange(120))] * 9 + [None])
        append_time = (
            at(days=999) if clock == "leaping" and offset == 0 else at(offset // 7 * 7)
        )
        if clock == "missing" or offset < -290 or offset % 50 == 1:
            append_time = None
        for _ in range(rng.choice([1, 1, 1, 2])):
            records.append(
                (offset, append_time, key, event_time and event(1, event_time))
            )
            log = partition_logs[zlib.crc32((key or "").encode()) % 4]
            arrival_time = max(
                log[-1][0] if log else datetime.min, append_time or datetime.min
            )
            log.append((arrival_time, len(log), offset, event_time))

    expected, max_event_times = [], [None] * 4
    arrivals = [
        (arrival_time, partition, *rest)
        for partition, log in enumerate(partition_logs)
        for arrival_time, *rest in log
    ]
    for _, partition, partition_offset, offset, event_time in sorted(arrivals):
        watermark = (
            min(max_event_times) - timedelta(seconds=5)
            if all(max_event_times)
            else None
        )
        outcome = "skipped"
        if event_time:
            window_end = event_time.replace(second=0) + timedelta(minutes=1)
            outcome = "late" if watermark and window_end <= watermark else "on_time"
            max_event_times[partition] = max(
                event_time, max_event_times[partition] or event_time
            )
        expected.append((partition, partition_offset, offset, watermark, outcome))

    data_dir = odd_fleet.write(tmp_path, {"event_records": records})
    assert collect_sorted(replay_partitioned_topic(spark, data_dir)) == sorted(expected)


@pytest.mark.usefixtures("large_scale")
def test_partitioned_replay_scans_input_eight_times_even_with_single_hot_key(
    spark, tmp_path
):
    def read_parquet_with_count(*args, **options):
        return original_parquet(*args, **options).filter(count_row())

    original_parquet = DataFrameReader.parquet
    rows_read = spark.sparkContext.accumulator(0)
    count_row = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    records = [(n, at(n), "hot", event(1, at(n))) for n in range(5000)]
    data_dir = odd_fleet.write(tmp_path, {"event_records": records})
    with mock.patch.object(DataFrameReader, "parquet", read_parquet_with_count):
        assert len(collect_sorted(replay_partitioned_topic(spark, data_dir))) == 5000
    assert rows_read.value == 8 * 5000


def test_redrive_resends_only_records_with_repairable_timestamps_exactly_once(
    spark, tmp_path
):
    cases = {
        '{"event_time": "2025-03-30T00:00:01.123999999Z"}': at(1.123),
        '{"event_time": 1743292802500}': at(2.5),
        '{"Event_Time": "bad", "EVENT_TIME": "2025-03-30 00:00:03.5"}': at(3.5),
        '{"event_time": null, "EVENT_TIME": "2025-03-30 00:00:04"}': None,
        '{"event_time": "1743292802500", "log": 1743292802500}': None,
        '{"event_time": 1743292802.500}': None,
        '{"event_time": "2025-02-30T00:00:00"}': None,
        '{"event_time": "2025-03-30T00:00:01.1234567890"}': None,
        '{"event_time": "2025-03-30T00:00:01"} junk': None,
    }
    quarantine = Quarantine(spark, str(tmp_path / "held"))
    topic = FolderTopic(str(tmp_path / "topic"))
    records_df = create_df(
        spark,
        schemas.RECORD_SCHEMA,
        [(n, at(), "key", payload) for n, payload in enumerate(cases)],
    )
    quarantine.admit(records_df)
    with mock.patch.object(VersionedTable, "merge", side_effect=OSError), pytest.raises(
        OSError
    ):
        quarantine.redrive(topic)
    quarantine.admit(records_df)
    assert collect_sorted(
        quarantine.redrive(topic), "record_offset", "outcome", "event_time"
    ) == [
        (n, "resent" if event_time else "kept", event_time)
        for n, event_time in enumerate(cases.values())
    ]
    assert collect_sorted(topic.read(spark), "record_key") == [("key",)] * 3
