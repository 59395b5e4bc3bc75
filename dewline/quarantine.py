"""Quarantine records that fail decoding and redrive those that can be repaired."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from dewline.functions.json_text import json_members, json_object, matches, parse_time
from dewline.functions.times import from_epoch_micros, wire_time
from dewline.operators.events import parse_events, get_rejected_events
from dewline.schemas import EVENT_FIELDS
from dewline.sources.stored import VersionedTable
from dewline.sources.topics import Topic, header, headers, read_or_empty

_QUARANTINE_SCHEMA = "record_offset BIGINT, record_key STRING, record_value STRING, reason STRING, resent BOOLEAN"
_ORIGIN_HEADER = "repaired_from_offset"
_LENIENT_TIME_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(?:(\.\d{1,3})\d{0,6})?Z?\z"
)


class Quarantine:
    """A dead-letter table that stores one log's rejected records unchanged, with their reasons."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, _QUARANTINE_SCHEMA, keys=["record_offset"]
        )

    def admit(self, records: DataFrame) -> None:
        """Insert the records that fail decoding and are not already quarantined."""
        new_rejects_df = get_rejected_events(records).join(
            self.table.read(), "record_offset", "left_anti"
        )
        self.table.merge(new_rejects_df.withColumn("resent", lit(False)))

    def redrive(self, topic: Topic) -> DataFrame:
        """Publish repairable records to a topic, mark them resent and return each record's outcome.

        Each resent record carries its source offset in a header. Records already in the topic are
        not republished, even if an earlier attempt failed before marking them.
        """
        spark = self.table.spark
        pending_df = self.table.read().filter("NOT resent")
        unsent_df = pending_df.join(
            _get_resent_records(read_or_empty(topic, spark)),
            "record_offset",
            "left_anti",
        )
        topic.append(_repair_records(unsent_df))
        resent_df = _get_resent_records(topic.read(spark))
        newly_resent_df = pending_df.join(resent_df, "record_offset", "semi")
        self.table.merge(newly_resent_df.withColumn("resent", lit(True)))
        outcome = when(col("resent"), "resent").otherwise("kept").alias("outcome")
        decoded_df = parse_events(resent_df).select("record_offset", *EVENT_FIELDS)
        outcomes_df = self.table.read().select("record_offset", "reason", outcome)
        return outcomes_df.join(decoded_df, "record_offset", "left")


def _get_resent_records(records: DataFrame) -> DataFrame:
    source_offset = header(_ORIGIN_HEADER).try_cast("long").alias("record_offset")
    return records.select(source_offset, "record_value").filter(
        isnotnull("record_offset")
    )


def _repair_records(quarantined_df: DataFrame) -> DataFrame:
    """Return the records with a recoverable event time, re-encoded in the wire format."""
    candidates_df = quarantined_df.filter(
        col("reason").isin("missing_event_time", "bad_event_time")
    )
    events_df = parse_events(candidates_df.drop("reason")).withColumn(
        "written", _extract_raw_event_time()
    )
    reparsed_df = events_df.withColumn(
        "event_time", _parse_lenient_time(col("written"))
    )
    return (
        reparsed_df.filter(isnotnull("event_time"))
        .withColumn("event_time", wire_time("event_time"))
        .select(
            "record_key",
            json_object(*EVENT_FIELDS).alias("record_value"),
            headers({_ORIGIN_HEADER: col("record_offset")}),
        )
    )


def _extract_raw_event_time() -> Column:
    """Return the last JSON member named event_time, or the last ASCII case-insensitive match."""
    members = json_members("record_value")
    exact_matches = F.filter(members, lambda member: member["key"] == "event_time")
    case_insensitive_matches = F.filter(
        members,
        lambda member: translate(member["key"], ascii_uppercase, ascii_lowercase)
        == "event_time",
    )
    return try_element_at(concat(case_insensitive_matches, exact_matches), lit(-1))


def _parse_lenient_time(member: Column) -> Column:
    text = member["value"]
    normalized = when(
        text.rlike(_LENIENT_TIME_PATTERN),
        regexp_replace(text, _LENIENT_TIME_PATTERN, "$1 $2$3"),
    )
    # Quoted and unquoted numbers parse to the same text, so suffix the quoted ones and reparse.
    tagged_members = json_members(
        regexp_replace("record_value", r'"(\d{13})"', '"$1?"')
    )
    key_matches = F.filter(tagged_members, lambda other: other["key"] == member["key"])
    is_epoch_millis = matches(text, r"\d{13}") & (
        try_element_at(key_matches, lit(-1))["value"] == text
    )
    epoch_timestamp = from_epoch_micros(text.try_cast("long") * 1000)
    return when(is_epoch_millis, epoch_timestamp).otherwise(parse_time(normalized))
