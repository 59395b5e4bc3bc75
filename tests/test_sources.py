"""Tests for topics, dimensions and stored tables. All hostnames and passwords are dummy values."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from dewline import schemas
from dewline.session import settings_in
from dewline.sources import files, stored
from dewline.sources.dimensions import CatalogDimension, JdbcDimension, StoredDimension
from dewline.sources.stored import BatchTable, VersionedTable
from dewline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    headers,
    to_kafka,
)
from dewline.streaming.follow import follow_topic
from tests.rows import at, append_parquet_file, create_df, collect_sorted

PAIRS_SCHEMA = "id INT, text STRING"
KEYED_RECORDS_SCHEMA = "record_key STRING, record_value STRING"


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all():
    topic = KafkaTopic(
        "broker.invalid:9092", "iot-events", {"kafka.ssl.key.password": "made-up"}
    )
    assert topic.reader_options(tasks=4) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "iot-events",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "4",
        "kafka.ssl.key.password": "made-up",
    }
    assert (
        topic.writer_options().items()
        >= {"topic": "iot-events", "kafka.acks": "all"}.items()
    )
    assert "made-up" not in repr(topic)


def test_topic_is_throttled_only_by_per_trigger_limit():
    assert KafkaTopic(
        "broker.invalid:9092", "events", {"maxOffsetsPerTrigger": "9"}
    ).is_throttled
    assert not KafkaTopic("broker.invalid:9092", "events").is_throttled
    assert FolderTopic("events", {"MAXBYTESPERTRIGGER": "9"}).is_throttled
    assert not FolderTopic("events", {"latestFirst": "true"}).is_throttled


@pytest.mark.usefixtures("berlin_time")
def test_kafka_serialization_round_trips_as_utf8(spark):
    records_df = create_df(spark, KEYED_RECORDS_SCHEMA, [(None, "°C")]).select(
        "*", headers({"run_no": lit(2)})
    )
    serialized_df = to_kafka(records_df)
    assert collect_sorted(serialized_df) == [(None, "°C".encode(), [("run_no", b"2")])]
    timestamp = lit("2025-03-30 02:00:00Z").cast("timestamp")
    kafka_df = serialized_df.withColumns(
        {"partition": lit(3), "offset": lit(7), "timestamp": timestamp}
    )
    assert collect_sorted(from_kafka(kafka_df)) == [
        (7, at(hours=2), None, "°C", 3, [("run_no", "2")])
    ]


def test_folder_topic_assigns_sequential_offsets_and_appends_idempotently(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    for start, end, delivery_id in (
        (0, 7, None),
        (7, 7, None),
        (7, 9, ("job", 0)),
        (7, 9, ("job", 0)),
    ):
        records_df = spark.range(start, end, numPartitions=5).select(
            lit("key"), col("id").cast("string")
        )
        topic.append(records_df.toDF("record_key", "record_value"), delivery_id)
    assert collect_sorted(topic.read(spark), "record_offset", "record_value") == [
        (n, str(n)) for n in range(9)
    ]


def test_follow_topic_waits_on_empty_topic_then_emits_new_records(spark, tmp_path):
    topic, batches = FolderTopic(str(tmp_path)), []
    query = follow_topic(
        spark,
        topic,
        lambda df: batches.append(df["shown_position", "record_value"].collect()),
    )
    try:
        query.processAllAvailable()
        for values in (["b", None], ["a"]):
            topic.append(
                create_df(
                    spark, KEYED_RECORDS_SCHEMA, [(None, value) for value in values]
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert batches == [[(1, "b"), (2, None)], [(3, "a")]]


def test_large_backlog_is_emitted_in_order_with_bounded_partition_size(spark, tmp_path):
    def process_batch(batch_df):
        emitted_rows.extend(
            batch_df.select(
                "record_offset", "shown_position", partition_id
            ).toLocalIterator()
        )

    emitted_rows = []
    partition_id = spark_partition_id()
    append_parquet_file(
        tmp_path,
        schemas.RECORD_SCHEMA,
        [(n * n, at(), None, "") for n in range(12_000, 0, -1)],
    )
    with settings_in(spark, {"spark.dewline.taskRows": "1000"}):
        query = follow_topic(spark, FolderTopic(str(tmp_path)), process_batch)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert emitted_rows == [(n * n, n, (n - 1) // 1000) for n in range(1, 12_001)]


def follow_backlog(spark, topic_dir, process_batch):
    with settings_in(spark, {"spark.dewline.taskRows": "1000"}):
        query = follow_topic(spark, FolderTopic(str(topic_dir)), process_batch)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.mark.usefixtures("any_scale")
@pytest.mark.parametrize("odd", [[0, 8] * 5, [7] * 300, [-(2**63), 10**9, 2**63 - 1]])
def test_null_duplicate_and_extreme_offsets_are_emitted_in_order(spark, tmp_path, odd):
    def process_batch(batch_df):
        emitted_rows.extend(batch_df.collect())
        emitted_offsets.extend(
            batch_df["topic_partition", "record_offset"].toLocalIterator()
        )

    emitted_rows, emitted_offsets = [], []
    offsets = [None, None, *sorted([*range(-20, 900), *odd])]
    partition_offsets = [
        (partition, offset) for partition in (None, 0, 3) for offset in offsets
    ]
    rows = [
        (offset, None, None, None, partition, None)
        for partition, offset in partition_offsets
    ]
    append_parquet_file(
        tmp_path, schemas.TOPIC_RECORD_SCHEMA, random.Random(8).sample(rows, len(rows))
    )
    follow_backlog(spark, tmp_path, process_batch)
    assert emitted_rows == [(*row, position) for position, row in enumerate(rows, 1)]
    assert emitted_offsets == partition_offsets


def test_skewed_offsets_do_not_exceed_task_row_limit(spark, tmp_path):
    def process_batch(batch_df):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    partition_sizes = []
    offsets = [*range(0, 3_000_000, 1000), *range(990_001, 990_101)]
    append_parquet_file(
        tmp_path,
        schemas.RECORD_SCHEMA,
        [(offset, at(), None, "") for offset in offsets],
    )
    follow_backlog(spark, tmp_path, process_batch)
    assert sum(partition_sizes) == len(offsets)
    assert max(partition_sizes) <= 1000


def test_follow_topic_skips_empty_batches(spark, tmp_path):
    batches = []
    append_parquet_file(tmp_path, schemas.RECORD_SCHEMA, [])
    follow_backlog(spark, tmp_path, batches.append)
    assert batches == []


@pytest.mark.parametrize("gap", [1, 10**6])
def test_backlog_payloads_are_shuffled_once_and_not_cached(
    spark, tmp_path, capsys, gap
):
    rows = [
        (n % 2 * 10**15 + n // 2 * gap, at(), None, "", n % 2, None)
        for n in range(12_000)
    ]
    append_parquet_file(tmp_path, schemas.TOPIC_RECORD_SCHEMA, rows)
    follow_backlog(spark, tmp_path, lambda df: df.explain("formatted"))
    plan_nodes = capsys.readouterr().out.split("\n\n")
    payload_operators = [
        node.split()[1] for node in plan_nodes if "record_value" in node
    ]
    assert payload_operators.count("Exchange") == payload_operators.count("Sort") == 1
    assert "InMemoryTableScan" not in payload_operators


def test_backlog_payloads_are_not_cached_with_skewed_offsets(spark, tmp_path, capsys):
    append_parquet_file(
        tmp_path,
        schemas.RECORD_SCHEMA,
        [(n, at(), None, "") for n in [*range(12_000), 10**15]],
    )
    follow_backlog(spark, tmp_path, lambda df: df.explain("formatted"))
    plan_nodes = capsys.readouterr().out.split("\n\n")
    payload_operators = [
        node.split()[1] for node in plan_nodes if "record_value" in node
    ]
    assert payload_operators.count("Exchange") == 2
    assert "InMemoryTableScan" not in payload_operators


def test_jdbc_dimension_forwards_credentials_and_selects_only_id_and_name(spark):
    source = JdbcDimension(
        "jdbc:postgresql://db.invalid/fleet", options={"password": "made-up"}
    )
    jdbc_df = create_df(
        spark, "ID INT, TYPE_NAME STRING, NOTES STRING", [(1, "Cellar", "")]
    )
    with mock.patch.object(DataFrameReader, "jdbc", return_value=jdbc_df) as mock_jdbc:
        assert source.read(spark).dtypes == [("id", "bigint"), ("type_name", "string")]
    mock_jdbc.assert_called_once_with(
        source.url, "device_types", properties={"password": "made-up"}
    )
    assert "made-up" not in repr(source)


def test_catalog_dimension_reads_temp_view(spark):
    create_df(spark, "id INT, type_name STRING", [(1, "Cellar")]).createTempView(
        "some_types"
    )
    assert collect_sorted(CatalogDimension("some_types").read(spark)) == [(1, "Cellar")]


def test_stored_dimension_raises_if_never_loaded(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredDimension(str(tmp_path)).read(spark)


def test_work_dir_is_under_session_shared_dir(spark):
    assert files.new_work_dir(spark, "job").startswith(
        spark.conf.get(files.SHARED_DIR_CONF_KEY)
    )


def test_get_shared_dir_raises_on_cluster_when_not_configured():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=files.SHARED_DIR_CONF_KEY):
        files.get_shared_dir(mock_spark)


def test_merges_insert_update_and_delete_before_and_after_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, keys=["id"], max_pending_merges=3
    )
    assert collect_sorted(table.read()) == []
    expected = {1: "a", 2: "b"}
    table.replace(create_df(spark, PAIRS_SCHEMA, expected.items()))
    first_version_df = table.read()
    for changes in ({2: "B", 3: "c"}, {1: None, 3: "C"}, {1: "back"}, {2: None}):
        table.merge(
            create_df(spark, PAIRS_SCHEMA, changes.items()), delete_when=isnull("text")
        )
        expected = {key: text for key, text in (expected | changes).items() if text}
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert table.current_folders() == [table.folder(version) for version in (1, 5, 4)]
    assert collect_sorted(first_version_df) == [(1, "a"), (2, "b")]


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA)
    table.replace(create_df(spark, PAIRS_SCHEMA, [(1, "whole")]))
    with mock.patch.object(stored, "move", side_effect=OSError), pytest.raises(OSError):
        table.replace(create_df(spark, PAIRS_SCHEMA, [(1, "unfinished")]))
    assert collect_sorted(table.read()) == [(1, "whole")]


def test_replayed_micro_batch_is_stored_once(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), PAIRS_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(create_df(spark, PAIRS_SCHEMA, [(batch_id, "x")]), batch_id)
    assert collect_sorted(table.read()) == [(0, "x"), (1, "x")]


def test_compaction_preserves_deletes_and_limits_directories_read(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, keys=["id"], max_pending_merges=2
    )
    table.replace(create_df(spark, PAIRS_SCHEMA, [(None, "deleted"), (0, "untouched")]))
    for change in [(None, None), *((1, str(n)) for n in range(7))]:
        table.merge(
            create_df(spark, PAIRS_SCHEMA, [change]), delete_when=isnull("text")
        )
    assert collect_sorted(table.read()) == [(0, "untouched"), (1, "6")]
    assert table.current_folders() == [table.folder(1), table.folder(9)]


def test_writes_need_few_existence_checks_after_thousands_of_commits(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "batches"), PAIRS_SCHEMA)
    versioned_table = VersionedTable(
        spark, str(tmp_path / "versions"), PAIRS_SCHEMA, keys=["id"]
    )
    for commit_id in range(1, 3001):
        for table in (batch_table, versioned_table):
            Path(table.folder(commit_id)).mkdir(parents=True)
    new_row_df = create_df(spark, PAIRS_SCHEMA, [(1, "new")])
    with mock.patch.object(stored, "exists", wraps=files.exists) as mock_exists:
        batch_table.append(new_row_df, 3001)
        assert mock_exists.call_count == 1
        versioned_table.merge(new_row_df)
        assert mock_exists.call_count < 30
    assert versioned_table.current_folders() == [versioned_table.folder(3001)]
