"""Data quality reports on issues that permissive parsing and lookup fallbacks would hide."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from dewline.functions.json_text import json_members, matches, with_json_fields
from dewline.functions.times import MINUTE, to_utc_date
from dewline.operators.events import is_canonical_event, parse_events
from dewline.schemas import EVENT_FIELDS, HUMIDITY_RANGE
from dewline.sources.files import materialize

_FIELD_STATUSES = ("absent", "null", "valid", "invalid")


def count_field_statuses(records: DataFrame) -> DataFrame:
    """Count the JSON objects per day where each event field is absent, null, valid or invalid."""
    json_objects = parse_events(records).filter(
        isnull("reason") | col("reason").isin("missing_event_time", "bad_event_time")
    )
    # Only the few objects with a null parsed field need to be parsed again.
    has_null_field = greatest(*map(isnull, EVENT_FIELDS))
    members = json_members(when(has_null_field, col("record_value")))
    statuses = when(has_null_field, array(*map(_classify_field, EVENT_FIELDS)))
    statuses_or_default = coalesce("outcomes", lit(["valid"] * len(EVENT_FIELDS)))
    field_status = explode(
        map_from_arrays(lit(list(EVENT_FIELDS)), statuses_or_default)
    )
    status_counts = (
        F.sum(when(col("outcome") == status, col("count")).otherwise(0)).alias(
            f"{status}_count"
        )
        for status in _FIELD_STATUSES
    )
    return (
        json_objects.withColumn("members", members)
        .groupBy(
            to_utc_date("appended_at").alias("append_date"), statuses.alias("outcomes")
        )
        .count()
        .select("append_date", "count", field_status.alias("field_name", "outcome"))
        .groupBy("append_date", "field_name")
        .agg(*status_counts)
    )


def find_unexpected_fields(records: DataFrame) -> DataFrame:
    """Find top-level fields outside the event schema, with any case-insensitive schema match."""
    value = col("record_value")
    non_canonical = with_json_fields(
        records.filter(~is_canonical_event(value)), value, fields={}
    )
    extra_fields = array_except(json_members(value)["key"], lit(list(EVENT_FIELDS)))
    similar_fields = (
        when(matches("field_name", f"(?i){name}"), name) for name in EVENT_FIELDS
    )
    return (
        non_canonical.filter(isnotnull("payload"))
        .select("appended_at", explode(extra_fields).alias("field_name"))
        .groupBy("field_name")
        .agg(count("*").alias("records"), *_first_and_last_seen("appended_at"))
        .withColumn("resembles", coalesce(*similar_fields))
    )


def audit_record_keys(records: DataFrame) -> DataFrame:
    """Report each record key's share of the topic and its mismatches with the payload's type id."""
    is_mismatched = (
        isnotnull("event_time")
        & isnotnull("type_id")
        & ~equal_null("record_key", col("type_id").cast("string"))
    )
    return (
        parse_events(records, ["type_id", "event_time"])
        .groupBy("record_key")
        .agg(
            count("*").alias("records"),
            zeroifnull(F.sum(octet_length("record_value"))).alias("value_bytes"),
            count("event_time").alias("decoded"),
            count_if(is_mismatched).alias("mismatched"),
        )
        .withColumn("record_share", col("records") / records.groupBy().count().scalar())
        .select(
            "record_key",
            "records",
            "record_share",
            "value_bytes",
            "decoded",
            "mismatched",
        )
    )


def audit_reading_quality(readings: DataFrame) -> DataFrame:
    """Count readings with null fields or out-of-range humidity by processing date and type name."""
    is_valid_humidity = col("humidity").between(*HUMIDITY_RANGE)
    is_clean = isnotnull("event_time") & isnotnull("temperature") & is_valid_humidity
    return readings.groupBy(
        to_utc_date("proc_time").alias("proc_date"), "type_name"
    ).agg(
        count("*").alias("readings"),
        count_if(isnull("event_time")).alias("missing_time"),
        count_if(isnull("temperature")).alias("missing_temperature"),
        count_if(isnull("humidity")).alias("missing_humidity"),
        count_if(~is_valid_humidity).alias("humidity_out_of_range"),
        count_if(is_clean).alias("clean"),
    )


def find_unregistered_types(
    readings: DataFrame, device_types: DataFrame, pending: DataFrame
) -> DataFrame:
    """Find type ids missing from the dimension table, with their name in ``pending``, if any."""
    unknown = materialize(
        _count_readings_by_type(readings).join(device_types, "id", "left_anti")
    )
    return unknown.join(pending, "id", "left").select(
        col("id").alias("type_id"),
        "readings",
        (col("readings") / unknown.agg(F.sum("readings")).scalar()).alias(
            "unknown_share"
        ),
        "first_seen",
        "last_seen",
        col("type_name").alias("pending_name"),
    )


def summarize_type_activity(
    readings: DataFrame,
    device_types: DataFrame,
    inactivity_threshold: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Classify each registered type id as unused, silent or active.

    Also reports each id's share of the readings among the ids with the same type name.
    """
    reading_counts = materialize(_count_readings_by_type(readings))
    per_id = device_types.join(reading_counts, "id", "left").fillna(0, ["readings"])
    per_name = per_id.groupBy("type_name").agg(
        count("*").alias("ids_with_name"), F.sum("readings").alias("name_readings")
    )
    feed_end = reading_counts.agg(F.max("last_seen")).scalar()
    activity = (
        when(col("readings") == 0, "unused")
        .when(col("last_seen") + inactivity_threshold < feed_end, "silent")
        .otherwise("active")
    )
    return per_id.join(per_name, "type_name").select(
        "id",
        "type_name",
        "readings",
        "last_seen",
        activity.alias("activity"),
        "ids_with_name",
        try_divide("readings", "name_readings").alias("name_share"),
    )


def _classify_field(field: str) -> Column:
    occurrences = F.filter("members", lambda member: member["key"] == field)
    last_occurrence = try_element_at(occurrences, lit(-1))
    return (
        when(isnotnull(field), "valid")
        .when(last_occurrence.isNull(), "absent")
        .when(last_occurrence["value"].isNull(), "null")
        .otherwise("invalid")
    )


def _count_readings_by_type(readings: DataFrame) -> DataFrame:
    per_id = readings.groupBy(col("type_id").alias("id"))
    return per_id.agg(count("*").alias("readings"), *_first_and_last_seen("proc_time"))


def _first_and_last_seen(time_col: str) -> tuple[Column, Column]:
    return F.min(time_col).alias("first_seen"), F.max(time_col).alias("last_seen")
