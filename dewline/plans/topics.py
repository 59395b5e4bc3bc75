"""Queries that write to or replay the input and output topics."""

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnotnull, isnull, lit, max_by

from dewline import schemas
from dewline.functions.times import to_utc_date
from dewline.operators import events, results
from dewline.plans.inputs import get_input_topic, raw_samples
from dewline.quarantine import Quarantine
from dewline.sources.files import materialize_to_parquet, new_work_dir
from dewline.sources.stored import BatchTable, NumberedFolders, VersionedTable
from dewline.sources.tables import table_path
from dewline.sources.topics import FolderTopic
from dewline.streaming.follow import follow_topic

_WIRE_EVENT_SCHEMA = (
    "type_id BIGINT, event_time STRING, temperature DOUBLE, humidity DOUBLE"
)
_FOLLOW_OUTPUT_SCHEMA = (
    "topic STRING, record_offset BIGINT, appended_at TIMESTAMP_NTZ, record_value STRING, "
    "phase STRING, shown_position BIGINT"
)
_HISTORY_SCHEMA = (
    "window_start TIMESTAMP_NTZ, type_name STRING, record_offset BIGINT, "
    "avg_temperature DOUBLE, median_humidity DOUBLE"
)


def decode_event_records(
    spark: SparkSession,
    data_dir: str,
    *,
    counts: Observation | str = events.DECODING_METRICS,
) -> DataFrame:
    """Decode the input topic into typed readings, skipping malformed records.

    Skipped records are counted in ``counts``. Duplicates from retries are retained, and invalid ids
    or measurements become null. This is the main job's input, so start here when debugging a result.
    """
    return events.decode_events(get_input_topic(data_dir).read(spark), counts)


def quarantine_event_records(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Quarantine records that fail decoding, with a reason, so their producers can be fixed.

    Keys and values are stored unchanged for later replay. The reason is 'empty', 'not_object',
    'missing_event_time' or 'bad_event_time'.
    """
    quarantine = Quarantine(spark, folder or new_work_dir(spark, "quarantine"))
    quarantine.admit(get_input_topic(data_dir).read(spark))
    return quarantine.table.read().drop("resent")


def redrive_quarantined_records(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Repair and republish quarantined records whose event time is in a nonstandard format.

    Handles ISO timestamps, extra fractional digits, epoch milliseconds and a wrongly cased field
    name. Repaired records are published once to the ``repaired`` topic in ``folder``; all others
    stay in quarantine.
    """
    folder = folder or new_work_dir(spark, "redrive")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    quarantine.admit(get_input_topic(data_dir).read(spark))
    return quarantine.redrive(FolderTopic(f"{folder}/repaired"))


def stream_follow_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow both topics while their last day of records is appended, and return the output.

    Simulates ``events --follow`` and ``aggregates --follow``: the backlog is emitted first, then
    the live records, each exactly once and in offset order.
    """
    events_df = _follow_topic(get_input_topic(data_dir).read(spark), "events")
    return events_df.union(
        _follow_topic(_get_output_topic(data_dir).read(spark), "aggregates")
    )


def publish_sensor_samples(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish raw samples in the input topic's wire format and return the topic's contents.

    Use this to feed the main job from stored data. Each sample becomes a record keyed by its type
    id. Not idempotent: rerunning with the same ``folder`` appends the records again.
    """
    topic = FolderTopic(folder or new_work_dir(spark, "published-samples"))
    topic.append(events.encode_samples(raw_samples(spark, data_dir)))
    published_df = topic.read(spark).withColumn(
        "event", from_json("record_value", _WIRE_EVENT_SCHEMA)
    )
    return published_df.select("record_key", "record_value", "event.*")


def replay_aggregate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the output topic from the earliest offset as typed results, including duplicates.

    This is what consumers have received. Messages without a valid ``HH:mm`` window time or a type
    name are skipped.
    """
    return _read_result_messages(spark, data_dir).select(
        "record_offset", "appended_at", *schemas.RESULT_FIELDS
    )


def dedup_aggregate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the output topic and drop the duplicates published by resubmitted jobs.

    A job restarted without its checkpoint republishes its history. Messages are deduplicated on
    all four fields, since the same window time and type name recur every day.
    """
    return results.deduplicate_messages(_read_result_messages(spark, data_dir))


def restore_aggregate_dates(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Infer the date of each output message and write the results to a history table.

    A live job publishes a window's result one to three minutes after the window starts, so the date
    can be inferred from the append time. The first such message per window and type name is kept.
    Messages whose date cannot be inferred go to a separate table.
    """
    folder = folder or new_work_dir(spark, "dated-results")
    dated_df = materialize_to_parquet(
        results.infer_window_start(_read_result_messages(spark, data_dir)),
        "dated-messages",
    )
    undated_table = VersionedTable(spark, f"{folder}/undatable", schemas.RECORD_SCHEMA)
    undated_table.replace(dated_df.filter(isnull("window_start")))
    history_table = VersionedTable(spark, f"{folder}/history", _HISTORY_SCHEMA)
    history_table.replace(
        results.get_first_per_window(dated_df.filter(isnotnull("window_start")))
    )
    return history_table.read()


def _get_output_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "aggregate_records"))


def _read_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.decode_results(_get_output_topic(data_dir).read(spark))


def _follow_topic(records: DataFrame, topic_name: str) -> DataFrame:
    spark = records.sparkSession
    work_dir = new_work_dir(records.sparkSession, "followed")
    by_day = records.groupBy(to_utc_date("appended_at").alias("day"))
    cutoff_offset = (
        by_day.agg(F.min("record_offset").alias("first"))
        .agg(max_by("first", "day"))
        .first()[0]
    )
    is_backlog = col("record_offset") < lit(cutoff_offset)
    topic_log = NumberedFolders(spark, f"{work_dir}/topic")
    output_table, batch_ids, phase = (
        BatchTable(spark, f"{work_dir}/shown", _FOLLOW_OUTPUT_SCHEMA),
        count(),
        "backlog",
    )

    def write_batch(batch_df: DataFrame) -> None:
        labels = {"topic": lit(topic_name), "phase": lit(phase)}
        output_table.append(batch_df.withColumns(labels), next(batch_ids))

    topic_log.add(1, records.filter(is_backlog).write)
    query = follow_topic(spark, FolderTopic(topic_log.path), write_batch, timedelta(0))
    try:
        query.processAllAvailable()
        phase = "live"
        topic_log.add(2, records.filter(~is_backlog).write)
        query.processAllAvailable()
    finally:
        query.stop()
    return output_table.read()
