"""Serialize and deserialize readings as keyed JSON records, the input topic's wire format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    get,
    inline,
    instr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from dewline.functions.json_text import (
    json_object,
    matches,
    parse_int,
    parse_number,
    parse_time,
    with_json_fields,
)
from dewline.functions.numbers import clamp, finite, round_hundredths
from dewline.functions.times import wire_time
from dewline.schemas import EVENT_FIELDS, HUMIDITY_RANGE

# Observation name for the ``decode_events`` metrics in listeners and streaming query progress.
DECODING_METRICS = "decoding"

_FIELD_PARSERS = {
    "type_id": parse_int,
    "event_time": parse_time,
    "temperature": parse_number,
    "humidity": parse_number,
}

_DECIMAL_PATTERN = r"-?+(?!0\d)\d{1,9}+\.\d{1,20}+"
_CANONICAL_EVENT_PATTERN = (
    r'\{"type_id": ?+[1-9]\d{0,8}+'
    r', ?+"event_time": ?+"[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\.\d\d\d"'
    rf', ?+"temperature": ?+{_DECIMAL_PATTERN}'
    rf'(?:, ?+"humidity": ?+{_DECIMAL_PATTERN})?+\}}'
)
_WIRE_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSS")
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def is_canonical_event(value: Column) -> Column:
    """Check whether the value has the exact format devices emit: only known fields, in order.

    Over 90% of records do. Splitting them on commas instead of parsing them as JSON more than
    doubles decoding throughput.
    """
    return matches(value, _CANONICAL_EVENT_PATTERN)


def may_be_at_or_before(value: Column, cutoff: Column) -> Column:
    """Return false only if the record's event time, when present, is definitely after ``cutoff``.

    This cheap prefilter avoids JSON parsing, so few records need decoding to find the late ones.
    """
    field_name = "event_time"
    suffix = substring_index(value, field_name, -1)
    occurs_at_most_once = instr(value, field_name) + len(field_name) + length(
        suffix
    ) > length(value)
    truncated_time = left(
        btrim(left(suffix, lit(32)), lit('": ')), lit(_WHOLE_SECONDS_LENGTH)
    )
    return (
        ~occurs_at_most_once
        | value.contains("\\")
        | (truncated_time <= cutoff.cast("string"))
    )


def parse_events(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse ``fields`` into typed columns and add a ``reason`` for records that must be skipped.

    ``fields`` must include ``event_time``. Invalid ids and measurements become null; a record is
    rejected only if it has no valid event time.
    """
    value = col("record_value")
    canonical_fields = col("_plain")
    fallback_value = col("_unusual")
    split_fields = struct(
        *(_extract_canonical_field(col("_parts"), name).alias(name) for name in fields)
    )
    classified = records.withColumn(
        "_parts", when(is_canonical_event(value), split(value, ","))
    )
    classified = classified.withColumns(
        {
            "_plain": when(isnotnull("_parts"), split_fields),
            "_unusual": when(isnull("_parts"), value),
        }
    )
    parsed = with_json_fields(
        classified, fallback_value, dict.fromkeys(fields, "STRING")
    )
    payload = col("payload")
    payload_fields = struct(
        *(_FIELD_PARSERS[name](payload[name]).alias(name) for name in fields)
    )
    # The generator ensures each field is cast only once, however many filters and joins use it.
    typed = parsed.select(
        "*", inline(array(coalesce(canonical_fields, payload_fields)))
    )
    reason = (
        when(isnotnull("event_time"), None)
        .when(
            canonical_fields.isNotNull() | payload["event_time"].isNotNull(),
            "bad_event_time",
        )
        .when(payload.isNotNull(), "missing_event_time")
        .when(
            fallback_value.isNull() | matches(fallback_value, _WHITESPACE_PATTERN),
            "empty",
        )
        .otherwise("not_object")
    )
    return typed.select(*records.columns, *fields, reason.alias("reason"))


def decode_events(
    records: DataFrame, observation: Observation | str | None = None
) -> DataFrame:
    """Decode valid batch or streaming records into typed readings with their offsets.

    ``observation`` collects the ``records`` and ``skipped`` counts without a second pass.
    """
    parsed = parse_events(records).select("record_offset", *EVENT_FIELDS)
    if observation is not None:
        skipped_count = count("*") - count("event_time")
        parsed = parsed.observe(
            observation, count("*").alias("records"), skipped_count.alias("skipped")
        )
    return parsed.filter(isnotnull("event_time"))


def get_rejected_events(records: DataFrame) -> DataFrame:
    """Return the raw records that ``decode_events`` skips, each with its rejection reason."""
    rejected = parse_events(records, ["event_time"]).filter(isnull("event_time"))
    return rejected.select("record_offset", "record_key", "record_value", "reason")


def normalize_samples(samples: DataFrame) -> DataFrame:
    """Normalize raw measurements for serialization.

    Humidity is clamped to [0, 100], and both measurements are rounded to two decimals. NaN and
    infinities become null because JSON cannot represent them.
    """
    cleaned = samples.withColumns(
        {
            "temperature": finite("temperature"),
            "humidity": clamp(finite("humidity"), *HUMIDITY_RANGE),
        }
    )
    return cleaned.withColumns(
        {
            "temperature": round_hundredths("temperature"),
            "humidity": round_hundredths("humidity"),
        }
    )


def encode_samples(samples: DataFrame) -> DataFrame:
    """Encode raw measurements as JSON records keyed by type id, truncating times to milliseconds."""
    events = normalize_samples(samples).withColumn(
        "event_time", wire_time("sampled_at")
    )
    return events.select(
        col("type_id").cast("string").alias("record_key"),
        json_object(*EVENT_FIELDS).alias("record_value"),
    )


def _extract_canonical_field(parts: Column, name: str) -> Column:
    """Extract and cast a field from its ``"name": value`` pair in a split canonical event."""
    part = get(parts, EVENT_FIELDS.index(name))
    if name == "event_time":
        unquoted = substring(part, -_WIRE_TIME_LENGTH - 1, _WIRE_TIME_LENGTH)
        return unquoted.try_cast("timestamp_ntz")
    number = substring_index(substring_index(part, ":", -1), "}", 1)
    return number.try_cast("int" if name == "type_id" else "double")
