"""Tests for the output topic's wire format. The invalid messages are synthetic test data."""

import json

from dewline import schemas
from dewline.operators import results
from tests.rows import at, create_df, collect_sorted

PUBLISHED_SCHEMA = (
    "window_start TIMESTAMP_NTZ, type_name STRING, window_time STRING, "
    "avg_temperature DOUBLE, median_humidity DOUBLE"
)


def message(**fields) -> str:
    defaults = {
        "window_time": "23:59",
        "type_name": "A",
        "avg_temperature": 1,
        "median_humidity": 2,
    }
    return json.dumps(defaults | fields)


def decoded(spark, *records):
    rows = [
        (offset, append_time, None, payload)
        for offset, (append_time, payload) in enumerate(records)
    ]
    return results.decode_results(create_df(spark, schemas.RECORD_SCHEMA, rows))


def test_encoded_message_has_exactly_four_fields(spark):
    result = (at(hours=12, minutes=34), "Cellar", "12:34", 20.13, 45.2)
    assert collect_sorted(
        results.encode_results(create_df(spark, PUBLISHED_SCHEMA, [result]))
    ) == [
        (
            "2025-03-30 12:34:00|Cellar",
            '{"window_time":"12:34","type_name":"Cellar",'
            '"avg_temperature":20.13,"median_humidity":45.2}',
        )
    ]


def test_encode_decode_round_trip(spark):
    rows = [
        (at(), "", "00:00", None, None),
        (at(days=1), 'a|"b"\\ 🌡', "00:00", -1e21, 0.0),
    ]
    encoded_df = results.encode_results(create_df(spark, PUBLISHED_SCHEMA, rows))
    assert collect_sorted(results.decode_keyed_results(encoded_df)) == rows


def test_decoding_requires_valid_window_time_and_string_type_name(spark):
    invalid_payloads = [
        None,
        message()[:-1],
        message(window_time="24:00"),
        message(window_time="7:05"),
        message(type_name=5),
        message(type_name=None),
    ]
    accepted_payload = message(
        type_name="5", avg_temperature="1.5", median_humidity="wet"
    )
    messages_df = decoded(
        spark, *((at(), payload) for payload in [*invalid_payloads, accepted_payload])
    )
    assert collect_sorted(messages_df, *schemas.RESULT_FIELDS) == [
        ("23:59", "5", 1.5, None)
    ]


def test_removes_duplicates_but_keeps_messages_with_different_values(spark):
    messages_df = decoded(
        spark,
        (at(9), message()),
        (at(5), message(avg_temperature="1.0")),
        (at(7), message(avg_temperature=3)),
    )
    assert collect_sorted(results.deduplicate_messages(messages_df)) == [
        (0, "23:59", "A", 1.0, 2.0, 2, at(5), at(9)),
        (2, "23:59", "A", 3.0, 2.0, 1, at(7), at(7)),
    ]


def test_infers_window_start_only_for_messages_appended_one_to_three_minutes_later(
    spark,
):
    messages_df = decoded(
        spark, *((at(delay - 60), message()) for delay in (59.9, 60, 179.9, 180))
    )
    window_starts = collect_sorted(
        results.infer_window_start(messages_df), "record_offset", "window_start"
    )
    assert window_starts == [(0, None), (1, at(-60)), (2, at(-60)), (3, None)]


def test_drops_messages_with_trailing_content(spark):
    suffixes = (',{"_end":1}]}', ',{"_seal":"x"}]} junk', " {}")
    assert (
        decoded(spark, *((at(), message() + suffix) for suffix in suffixes)).collect()
        == []
    )
