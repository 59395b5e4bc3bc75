"""Encode, decode and deduplicate the result messages on the output topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    schema_of_variant,
    struct,
    substring_index,
    when,
)

from dewline.functions.json_text import (
    json_object,
    matches,
    parse_number,
    with_json_fields,
)
from dewline.functions.times import MINUTE, clock_label, floor_time
from dewline.schemas import STAT_COLUMNS, RESULT_FIELDS, RESULT_KEYS

_MESSAGE_SCHEMA = "window_time STRING, type_name STRING, avg_temperature DOUBLE, median_humidity DOUBLE"
_TIME_LABEL_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_KEY_SEPARATOR = "|"

# Possible delays, in whole minutes, between a window's start and a live job publishing its result.
_LIVE_MESSAGE_AGES = (1, 2)


def encode_results(results_df: DataFrame) -> DataFrame:
    """Serialize results as key-value records for the output topic.

    Messages have no date, so the same time label and type name recur daily. The record key holds
    the full window start and type name so that consumers and log compaction can detect duplicates.
    """
    key = concat_ws(_KEY_SEPARATOR, col("window_start").cast("string"), "type_name")
    message = json_object(*RESULT_FIELDS)
    return results_df.select(key.alias("record_key"), message.alias("record_value"))


def decode_keyed_results(records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse records written by ``encode_results``, reading the window start from the key."""
    window_start = substring_index("record_key", _KEY_SEPARATOR, 1).try_cast(
        "timestamp_ntz"
    )
    return (
        records_df.withColumn("sent", from_json("record_value", _MESSAGE_SCHEMA))
        .select(*passthrough_cols, window_start.alias("window_start"), "sent.*")
        .select(*passthrough_cols, *RESULT_KEYS, "window_time", *STAT_COLUMNS)
    )


def decode_results(records_df: DataFrame) -> DataFrame:
    """Parse records from any producer, keeping those with a valid time label and type name."""
    # Parse type_name as VARIANT to distinguish the string "5" from the number 5.
    field_types = {**dict.fromkeys(RESULT_FIELDS, "STRING"), "type_name": "VARIANT"}
    payload = col("payload")
    return (
        with_json_fields(records_df, "record_value", field_types)
        .filter(matches(payload["window_time"], _TIME_LABEL_PATTERN))
        .filter(schema_of_variant(payload["type_name"]) == "STRING")
        .select(
            *records_df.columns,
            "payload.window_time",
            payload["type_name"].cast("string").alias("type_name"),
            *(
                parse_number(payload[stat_col]).alias(stat_col)
                for stat_col in STAT_COLUMNS
            ),
        )
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages on all four result fields.

    Messages that differ only in their statistics are treated as results from different days.
    """
    deduplicated_df = messages_df.groupBy(*RESULT_FIELDS).agg(
        F.min("record_offset").alias("first_offset"),
        count("*").alias("copies"),
        F.min("appended_at").alias("first_appended_at"),
        F.max("appended_at").alias("last_appended_at"),
    )
    return deduplicated_df.select(
        "first_offset",
        *RESULT_FIELDS,
        "copies",
        "first_appended_at",
        "last_appended_at",
    )


def infer_window_start(messages_df: DataFrame) -> DataFrame:
    """Infer ``window_start`` from a message's append time; null if no live job could have sent it."""
    candidate_starts = (
        col("_appended_minute") - delay * MINUTE for delay in _LIVE_MESSAGE_AGES
    )
    matching_starts = (
        when(clock_label(start) == col("window_time"), start)
        for start in candidate_starts
    )
    return (
        messages_df.withColumn("_appended_minute", floor_time("appended_at", MINUTE))
        .withColumn("window_start", coalesce(*matching_starts))
        .drop("_appended_minute")
    )


def get_first_per_window(messages_df: DataFrame) -> DataFrame:
    """Return the message with the lowest offset for each window start and type name."""
    earliest = F.min(struct("record_offset", *STAT_COLUMNS)).alias("earliest")
    return (
        messages_df.groupBy(*RESULT_KEYS)
        .agg(earliest)
        .select(*RESULT_KEYS, "earliest.*")
    )
