"""Strict JSON object parsing with lenient field casting.

Fields are extracted as strings and cast individually, so a malformed field does not affect the
others and quoted numbers parse the same as unquoted ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    md5,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from dewline.functions import ColumnOrName, as_column
from dewline.functions.numbers import finite

_INTEGER = r"-?(?:0|[1-9]\d*)"
_NUMBER = rf"{_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,3})?"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer with no fraction or exponent; return null if invalid."""
    return when(matches(text, _INTEGER), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a finite JSON number as a double; return null if invalid."""
    return when(matches(text, _NUMBER), finite(text.try_cast("double")))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to three fractional digits; return null if invalid."""
    return when(matches(text, _TIME), text.try_cast("timestamp_ntz"))


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize the fields to a JSON object in the given order, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def json_members(text: ColumnOrName) -> Column:
    """Return a JSON object's raw top-level ``(key, value)`` pairs, including duplicate keys."""
    return map_entries(from_json(text, "MAP<STRING, STRING>"))


def with_json_fields(
    rows: DataFrame, text: ColumnOrName, fields: Mapping[str, str]
) -> DataFrame:
    """Add ``payload``, a struct of the named top-level fields with the given SQL types.

    The struct is null unless ``text`` contains exactly one JSON object. Unquoted NaN, Infinity and
    -Infinity are allowed. For duplicate keys, the last value is used.
    """
    text = as_column(text)
    fields_ddl = "".join(
        f"`{name}`: {data_type}, " for name, data_type in fields.items()
    )
    # from_json ignores content after the first value, so wrap the text in an array between two
    # sentinels. Extra content then causes a syntax error or shifts a sentinel. The input cannot
    # forge a sentinel because it cannot contain its own hash.
    sentinel = concat(lit('{"_seal":"'), col("_digest"), lit('"}'))
    parsed = from_json(
        concat(
            lit('{"_items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        ),
        f"_items ARRAY<STRUCT<{fields_ddl}_seal: STRING>>, _broken STRING",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_broken"},
    )
    items = col("_parsed._items")
    is_single_object = (
        isnull("_parsed._broken")
        & (size(items) == 3)
        & (get(items, 0)["_seal"] == col("_digest"))
        & (get(items, 2)["_seal"] == col("_digest"))
        & ~_has_nonstandard_infinity(text)
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    payload = explode(array(when(is_single_object, get(items, 1))))
    return (
        rows.withColumn("_digest", md5(text))
        .withColumn("_parsed", parsed)
        .withColumn("payload", payload)
        .drop("_digest", "_parsed")
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Detect unquoted +INF, -INF or +Infinity, which from_json accepts besides NaN and Infinity."""
    is_candidate = text.contains("INF") | text.contains("+Inf")
    return is_candidate & regexp_replace(text, _STRING, "").rlike("INF|[+]Inf")
