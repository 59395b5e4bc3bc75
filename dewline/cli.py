"""Enrich and aggregate device telemetry on Apache Spark."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from pathlib import Path
from signal import SIGINT, SIGTERM, signal
from threading import Event

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dewline import jobs, schemas
from dewline.dimension_store import build_inline_changes, starter_device_types
from dewline.operators.dimension import list_device_types
from dewline.operators.enrichment import DuplicateIdError
from dewline.operators.events import decode_events, encode_samples
from dewline.operators.partitions import ArrivalOrderError, validate_single_partition
from dewline.operators.results import decode_results
from dewline.plans.catalog import QUERIES
from dewline.quarantine import Quarantine
from dewline.session import build_session
from dewline.settings import JobSettings, SettingsError, parse_settings
from dewline.sources.topics import Topic
from dewline.streaming.follow import follow_topic
from dewline.streaming.live_sql import JsonSink, SinkMismatchError, register_live_views
from dewline.streaming.main_job import MainJob
from dewline.streaming.runs import CheckpointMismatchError, RunConfig
from dewline.streaming.submissions import SubmissionRegistry

log = logging.getLogger(__name__)

type Command = Callable[[SparkSession, Namespace], None]


class CommandError(Exception):
    """Raised when a command fails or only partially succeeds."""


# Usage, configuration and data errors, which are reported as a message instead of a traceback.
_USER_ERRORS = (
    ArrivalOrderError,
    CommandError,
    FileNotFoundError,
    CheckpointMismatchError,
    DuplicateIdError,
    SettingsError,
    SinkMismatchError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run the main streaming job, resuming from its checkpoint."""
    job = MainJob(spark, args.settings)
    if args.resubmit:
        job.resubmit()
    if args.once:
        job.catch_up()
        return
    with _trap_shutdown_signals() as shutdown_event, closing(job.follow()) as progress:
        while not shutdown_event.is_set():
            next(progress)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the entire input topic, including late records, into a date-partitioned table."""
    table = jobs.backfill(spark, args.settings, args.table)
    log.info("the results are in %s", *table.current_folders())


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish raw measurements from a Parquet table to the input topic."""
    samples = spark.read.schema(schemas.SAMPLE_SCHEMA).parquet(args.samples)
    args.settings.source.append(encode_samples(samples))


def _read_events(spark: SparkSession, args: Namespace) -> None:
    """Read the input topic from the earliest offset as typed readings."""
    if args.follow:
        _tail_topic(spark, args.settings.source)
        return
    observation = Observation() if args.output else None
    _write_or_show(decode_events(args.settings.source.read(spark), observation), args)
    if observation:
        log.info("skipped %(skipped)d of %(records)d records", observation.get)


def _read_aggregates(spark: SparkSession, args: Namespace) -> None:
    """Read the output topic from the earliest offset as typed results, tagged with their run."""
    if args.follow:
        _tail_topic(spark, args.settings.sink)
        return
    messages = SubmissionRegistry(spark, args.settings).messages(args.newest_run)
    _write_or_show(decode_results(messages).drop("record_value", "headers"), args)


def _tail_topic(spark: SparkSession, topic: Topic) -> None:
    def print_batch(batch_df: DataFrame) -> None:
        for offset, value in batch_df.select(
            "record_offset", "record_value"
        ).toLocalIterator():
            print(offset, value, sep="\t", flush=True)

    _await_termination(follow_topic(spark, topic, print_batch))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the views iot_events, device_types and iot_aggregates."""
    jobs.register_views(spark, args.settings)
    _write_or_show(spark.sql(args.statement), args)


def _insert(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the iot_events stream and append the results to the sink as JSON."""
    settings = args.settings
    register_live_views(spark, settings)
    config = RunConfig(settings.checkpoint, None if args.once else settings.trigger)
    _await_termination(
        JsonSink(settings.sink, args.columns).insert(spark.sql(args.statement), config)
    )


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed input records and republish the repairable ones to the input topic."""
    records = args.settings.source.read(spark)
    validate_single_partition(records)
    quarantine = Quarantine(spark, args.quarantine)
    quarantine.admit(records)
    _write_or_show(quarantine.redrive(args.settings.source), args)


def _await_termination(query: StreamingQuery) -> None:
    with _trap_shutdown_signals() as shutdown_event:
        while not (shutdown_event.is_set() or query.awaitTermination(1)):
            pass
        query.stop()


@contextmanager
def _trap_shutdown_signals() -> Iterator[Event]:
    """Set an event on SIGINT or SIGTERM, since raising would break an in-flight Spark call."""
    shutdown_event = Event()
    prev_handlers = {
        sig: signal(sig, lambda *_: shutdown_event.set()) for sig in (SIGINT, SIGTERM)
    }
    try:
        yield shutdown_event
    finally:
        for sig, handler in prev_handlers.items():
            signal(sig, handler)


def _types(spark: SparkSession, args: Namespace) -> None:
    """List the device types ordered by ID."""
    _write_or_show(list_device_types(args.settings.dimension.read(spark)), args)


def _load_types(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored dimension with a Parquet table or the five default device types."""
    store = jobs.get_dimension_store(spark, args.settings)
    reader = spark.read.schema(schemas.DEVICE_TYPE_SCHEMA)
    if not store.load(
        reader.parquet(args.table) if args.table else starter_device_types(spark)
    ):
        raise CommandError(
            "the rows break a constraint, and the dimension is now empty"
        )
    if args.register:
        store.register(args.register)


def _upsert_types(spark: SparkSession, args: Namespace) -> None:
    """Upsert device types from inline values or a Parquet table of staged changes."""
    store = jobs.get_dimension_store(spark, args.settings)
    reader = spark.read.schema(schemas.DEVICE_TYPE_CHANGE_SCHEMA)
    store.upsert(
        reader.parquet(args.changes)
        if args.changes
        else build_inline_changes(spark, args.set)
    )
    if args.register:
        store.register(args.register)
    if not store.refused.read().isEmpty():
        raise CommandError("only the valid batches were applied")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    query = QUERIES[args.name]
    if args.folder is None:
        _write_or_show(query(spark, args.data), args)
    elif "folder" in inspect.signature(query).parameters:
        _write_or_show(query(spark, args.data, folder=args.folder), args)
    else:
        raise CommandError(
            f"{args.name} keeps nothing between runs, so it takes no folder"
        )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _load_settings_file(path: str) -> JobSettings:
    try:
        return parse_settings(Path(path).read_text(encoding="utf-8"))
    except (OSError, SettingsError) as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_id_and_name(text: str) -> tuple[int, str]:
    type_id, name = text.split("=", 1)
    return int(type_id), name


def _build_parser() -> ArgumentParser:
    job = ArgumentParser(add_help=False)
    job.add_argument("settings", type=_load_settings_file, help="the job's TOML file")
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="N", help="else print N rows"
    )
    once = ArgumentParser(add_help=False)
    once.add_argument(
        "--once", action="store_true", help="handle what is waiting, then stop"
    )
    follow = ArgumentParser(add_help=False)
    follow.add_argument(
        "--follow", action="store_true", help="print raw records until stopped"
    )
    catalog = ArgumentParser(add_help=False)
    catalog.add_argument(
        "--register", metavar="TABLE", help="also point a catalog table at it"
    )

    parser = ArgumentParser(prog="dewline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run_stream, job, once).add_argument(
        "--resubmit",
        action="store_true",
        help="first publish everything again, as a new run",
    )
    add_command("backfill", _backfill, job).add_argument(
        "table", help="the result table's folder"
    )
    add_command("publish", _publish, job).add_argument(
        "samples", help="the Parquet table to send"
    )
    add_command("events", _read_events, job, output, follow)
    add_command("aggregates", _read_aggregates, job, output, follow).add_argument(
        "--newest-run",
        action="store_true",
        help="leave out what earlier runs have sent",
    )
    add_command("sql", _sql, job, output).add_argument("statement")
    insert_parser = add_command("insert", _insert, job, once)
    insert_parser.add_argument("statement")
    insert_parser.add_argument(
        "--columns", required=True, help='the sink\'s columns, as in "n BIGINT, ..."'
    )
    add_command("redrive", _redrive, job, output).add_argument(
        "quarantine", help="the table's folder"
    )
    add_command("types", _types, job, output)
    add_command("load-types", _load_types, job, catalog).add_argument(
        "table", nargs="?"
    )
    changes = add_command(
        "upsert-types", _upsert_types, job, catalog
    ).add_mutually_exclusive_group(required=True)
    changes.add_argument("--changes", metavar="PATH")
    changes.add_argument("--set", nargs="+", type=_parse_id_and_name, metavar="ID=NAME")
    query_parser = add_command("query", _run_query, output)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument("data", help="the folder that holds the tables")
    query_parser.add_argument(
        "--folder", help="where to keep tables and progress for the next run"
    )
    return parser
