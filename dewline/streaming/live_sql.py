"""Query the input stream with Spark SQL and write the results to a topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dewline.functions.times import MICROSECOND, utc_now
from dewline.operators.enrichment import build_name_lookup
from dewline.operators.events import decode_events
from dewline.settings import JobSettings
from dewline.sources.files import materialize
from dewline.sources.topics import Topic
from dewline.streaming.runs import RunConfig
from dewline.streaming.watermarks import WATERMARK_SHIFT, with_watermark

# A result column can be widened to the sink's declared type along any one of these chains.
_TYPE_WIDENINGS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("int", "double"),
    ("float", "double"),
)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class SinkMismatchError(ValueError):
    """Raised when a query result is incompatible with a sink."""


def register_live_views(spark: SparkSession, settings: JobSettings) -> None:
    """Register the views ``iot_events`` (input stream) and ``device_types`` (validated dimension).

    Besides the decoded fields and ``proc_time``, the stream has the watermark column
    ``event_instant``. Group by ``window(event_instant, ...)`` and convert the bounds to event time
    with ``event_time_of(window.start)``. ``spark.sql`` returns a regular streaming DataFrame, which
    can be transformed further and registered again with ``createOrReplaceTempView``.
    """
    name_lookup = build_name_lookup(materialize(settings.dimension.read(spark)))
    device_types = broadcast(name_lookup.rows) if name_lookup.fits else name_lookup.rows
    device_types.withColumnRenamed("type_id", "id").createOrReplaceTempView(
        "device_types"
    )
    events = decode_events(settings.source.read_stream(spark)).withColumn(
        "proc_time", utc_now()
    )
    with_watermark(events, settings.windowing.delay).createOrReplaceTempView(
        "iot_events"
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION event_time_of(instant TIMESTAMP)
        RETURNS TIMESTAMP_NTZ RETURN TIMESTAMP_NTZ '1970-01-01 00:00:00'
            + (unix_micros(instant) - {WATERMARK_SHIFT // MICROSECOND}) * INTERVAL '0.000001' SECOND"""
    )


@dataclass(frozen=True)
class JsonSink:
    """Writes rows to a topic as JSON objects, using the DDL schema in ``columns``."""

    topic: Topic
    columns: str

    def insert(self, df: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Validate a stream against the sink schema, then start appending each row once."""
        spark = df.sparkSession
        schema = StructType.fromDDL(self.columns)
        sink_types = {field.name: field.dataType.simpleString() for field in schema}
        if not df.isStreaming:
            raise SinkMismatchError("the statement does not read the live input")
        if sorted(df.columns) != sorted(sink_types) or not all(
            _is_compatible_type(dtype, sink_types[name]) for name, dtype in df.dtypes
        ):
            actual_schema = df.schema.simpleString()
            raise SinkMismatchError(
                f"the result {actual_schema} does not fit the sink ({self.columns})"
            )
        row = struct(*(df[field.name].cast(field.dataType) for field in schema))
        records = df.select(
            lit(None).cast("string").alias("record_key"),
            to_json(row.cast(schema), _JSON_OPTIONS).alias("record_value"),
        )
        if self.topic.notes_folder:
            run_config.claim(spark, self.topic.notes_folder)
        return run_config.for_each_release(
            records,
            lambda batch_df, batch_id: self.topic.append(
                batch_df, ("insert", batch_id)
            ),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages and parse them with the sink schema."""
        message = from_json("record_value", self.columns, _JSON_OPTIONS).alias(
            "message"
        )
        return self.topic.read(spark).select(message).select("message.*")


def _is_compatible_type(source_type: str, target_type: str) -> bool:
    widenings = (
        chain[chain.index(source_type) :]
        for chain in _TYPE_WIDENINGS
        if source_type in chain
    )
    return source_type == target_type or any(
        target_type in dtypes for dtypes in widenings
    )
