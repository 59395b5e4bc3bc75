"""Queries that run the main streaming job over stored input."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dewline import jobs
from dewline.functions.times import to_utc_date
from dewline.operators.results import decode_keyed_results
from dewline.plans.inputs import build_job_settings, raw_samples
from dewline.settings import JobSettings
from dewline.sources.dimensions import StoredDimension
from dewline.sources.files import SPLITTABLE_PARQUET_OPTIONS, new_work_dir
from dewline.sources.replay import DailyReplay
from dewline.sources.stored import NumberedFolders
from dewline.sources.tables import read_table
from dewline.sources.topics import FolderTopic
from dewline.streaming.live_sql import JsonSink, register_live_views
from dewline.streaming.main_job import MainJob
from dewline.streaming.progress import BatchProgress, create_progress_df
from dewline.streaming.runs import RunConfig
from dewline.streaming.submissions import SubmissionRegistry

MINUTE_EXTREMES_SQL = """
SELECT event_time_of(window.start) AS window_start, * EXCEPT (window) FROM (
    SELECT window, coalesce(type_name, 'UNKNOWN') AS type_name, count(*) AS readings,
        min(temperature) AS min_temperature, max(temperature) AS max_temperature,
        min(humidity) AS min_humidity, max(humidity) AS max_humidity
    FROM iot_events LEFT JOIN device_types ON type_id = id
    GROUP BY window(event_instant, '1 minute'), coalesce(type_name, 'UNKNOWN'))
"""
MINUTE_EXTREMES_SCHEMA = (
    "window_start TIMESTAMP_NTZ, type_name STRING, readings BIGINT, min_temperature DOUBLE, "
    "max_temperature DOUBLE, min_humidity DOUBLE, max_humidity DOUBLE"
)


def stream_minute_aggregates(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run the main job over all available records and return the published aggregates.

    The backlog is processed in a single micro-batch, so none of its records are late. The latest
    windows stay open until a later run with the same ``folder`` closes them.
    """
    settings = build_job_settings(data_dir, folder or new_work_dir(spark, "main-job"))
    MainJob(spark, settings).catch_up()
    return decode_keyed_results(settings.sink.read(spark))


def stream_restart_minute_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the main job from its checkpoint for each daily batch and return its output.

    Simulates scheduled runs or redeployments on historical data: open windows survive restarts,
    records for windows closed by an earlier batch are dropped, and no duplicates are published.
    """
    settings = build_job_settings(data_dir, new_work_dir(spark, "main-job"))
    _run_day_by_day(spark, settings)
    return decode_keyed_results(settings.sink.read(spark))


def stream_resubmit_minute_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job without the last day, resubmit it on the full input, and return both runs.

    Resubmitting republishes the results after a fix or a settings change. Earlier messages stay
    in the sink, and ``run_no`` identifies the run that produced each one.
    """
    settings = build_job_settings(data_dir, new_work_dir(spark, "main-job"))
    records = settings.source.read(spark)
    arrival_date = to_utc_date("appended_at")
    is_before_last_day = arrival_date < lit(records.agg(F.max(arrival_date)).first()[0])
    topic_log = NumberedFolders(spark, new_work_dir(spark, "topic"))
    settings = replace(settings, source=FolderTopic(topic_log.path))
    topic_log.add(
        1,
        records.filter(is_before_last_day).write.options(**SPLITTABLE_PARQUET_OPTIONS),
    )
    MainJob(spark, settings).catch_up()
    topic_log.add(
        2,
        records.filter(~is_before_last_day).write.options(**SPLITTABLE_PARQUET_OPTIONS),
    )
    MainJob(spark, settings).resubmit()
    return decode_keyed_results(
        SubmissionRegistry(spark, settings).messages(), "run_no"
    )


def stream_sql_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    statement: str = MINUTE_EXTREMES_SQL,
    columns: str = MINUTE_EXTREMES_SCHEMA,
) -> DataFrame:
    """Run SQL over the input stream, insert the results into a sink, and return its contents.

    Lets analysts define a streaming job in SQL alone. The default ``statement`` computes min and
    max measurements per type and closed one-minute window. ``columns`` declares the sink schema.
    """
    settings = build_job_settings(data_dir, folder or new_work_dir(spark, "sql-job"))
    register_live_views(spark, settings)
    sink = JsonSink(settings.sink, columns)
    sink.insert(spark.sql(statement), RunConfig(settings.checkpoint)).awaitTermination()
    return sink.read(spark)


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's progress metrics for a daily replay, one row per micro-batch.

    Reports input rows, watermark, dropped rows, state size and duration. Use it to size a
    deployment and to estimate state size and drops. A day usually takes two micro-batches: one to
    read its records and one to close its windows.
    """
    settings = build_job_settings(data_dir, new_work_dir(spark, "main-job"))
    return create_progress_df(spark, _run_day_by_day(spark, settings))


def samples_to_aggregates_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the dimension, publish the samples, run the main job and read its output topic.

    Serves as an integration check, since every component runs through its real interface. Returns
    the messages as a consumer sees them, without dates.
    """
    folder = new_work_dir(spark, "end-to-end")
    settings = replace(
        build_job_settings(data_dir, folder),
        source=FolderTopic(f"{folder}/events"),
        dimension=StoredDimension(f"{folder}/dimension"),
    )
    return jobs.run_end_to_end(
        spark,
        settings,
        device_types=read_table(spark, data_dir, "device_types"),
        changes=read_table(spark, data_dir, "device_type_changes"),
        samples=raw_samples(spark, data_dir),
    )


def _run_day_by_day(spark: SparkSession, settings: JobSettings) -> list[BatchProgress]:
    replay = DailyReplay(
        settings.source.read(spark), "appended_at", new_work_dir(spark, "replay")
    )
    job = MainJob(spark, replace(settings, source=FolderTopic(replay.inbox)))
    batch_progress = [
        progress for _ in replay.deliveries() for progress in job.catch_up()
    ]
    return (
        batch_progress or job.catch_up()
    )  # Run once on empty input to initialize the sink
