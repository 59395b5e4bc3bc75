"""Test the input topic's wire format. The malformed records are synthetic test data."""

import json
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, lit

from dewline import schemas
from dewline.operators import events
from tests.rows import at, event, create_df, collect_sorted

EVENT_TIME = at(1.123)
EVENT_TIME_JSON = '"event_time": "2025-03-30 00:00:01.123"'


def sent(**overrides: str) -> str:
    """Build an event payload from valid defaults, overriding or adding fields as raw JSON text."""
    defaults = {
        "type_id": "1",
        "event_time": '"2025-03-30 00:00:01.123"',
        "temperature": "20.5",
        "humidity": "45.25",
    }
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in (defaults | overrides).items()
        )
        + "}"
    )


DECODED = {
    sent(): (1, EVENT_TIME, 20.5, 45.25),
    sent().replace(": ", ":").replace(", ", ","): (1, EVENT_TIME, 20.5, 45.25),
    f" \n{sent()}\t": (1, EVENT_TIME, 20.5, 45.25),
    f'{{"type_id": 1, {EVENT_TIME_JSON}, "temperature": -0.5}}': (
        1,
        EVENT_TIME,
        -0.5,
        None,
    ),
    f'{{"humidity": 3, {EVENT_TIME_JSON}, "TYPE_ID": 2}}': (
        None,
        EVENT_TIME,
        None,
        3.0,
    ),
    sent()[:-1] + ', "type_id": 2, "humidity": null}': (2, EVENT_TIME, 20.5, None),
    f'{{"type\\u005fid": 4, {EVENT_TIME_JSON}}}': (4, EVENT_TIME, None, None),
    sent(board='{"type_id": 9}', note='"+INF"', _seal='"x"'): (
        1,
        EVENT_TIME,
        20.5,
        45.25,
    ),
    sent(log=json.dumps('INFO "quoted" \\ ' * 4000)): (1, EVENT_TIME, 20.5, 45.25),
    sent(type_id='"2"', temperature='"-1.5e1"'): (2, EVENT_TIME, -15.0, 45.25),
    sent(type_id="-2147483648"): (-(2**31), EVENT_TIME, 20.5, 45.25),
    sent(type_id="2147483648"): (None, EVENT_TIME, 20.5, 45.25),
    sent(type_id="2.0"): (None, EVENT_TIME, 20.5, 45.25),
    sent(type_id="1e1"): (None, EVENT_TIME, 20.5, 45.25),
    sent(type_id="true", temperature="[1]", humidity="{}"): (
        None,
        EVENT_TIME,
        None,
        None,
    ),
    sent(temperature="NaN", humidity="-Infinity"): (1, EVENT_TIME, None, None),
    sent(temperature="1e999", humidity='"NaN"'): (1, EVENT_TIME, None, None),
    sent(temperature='"1.5d"', humidity='"0x10"'): (1, EVENT_TIME, None, None),
    sent(temperature="20.123456", humidity="255.0"): (1, EVENT_TIME, 20.123456, 255.0),
    sent(event_time='"2025-03-30 00:00:01"'): (1, at(1), 20.5, 45.25),
    sent(event_time='"2025-03-30 00:00:01.5"'): (1, at(1.5), 20.5, 45.25),
}

REJECTED = {
    None: "empty",
    "": "empty",
    " \t\r\n": "empty",
    "hello": "not_object",
    "null": "not_object",
    "12": "not_object",
    sent() + ',{"_end":1}]}': "not_object",
    sent() + ',{"_end":"x"}]} junk': "not_object",
    sent() + ',{"_seal":"x"}]}': "not_object",
    '{}],"_items":[{"_seal":"x"},' + sent(): "not_object",
    sent()[:-1]: "not_object",
    sent() + "}": "not_object",
    sent() + " and more": "not_object",
    sent() + sent(): "not_object",
    f"{sent()},{sent()}": "not_object",
    f"[{sent()}]": "not_object",
    json.dumps(sent()): "not_object",
    sent().replace('"', "'"): "not_object",
    sent(type_id="01"): "not_object",
    sent(temperature="01.5"): "not_object",
    sent(temperature="+INF"): "not_object",
    "{}": "missing_event_time",
    sent(event_time="null"): "missing_event_time",
    sent().replace("event_time", "Event_Time"): "missing_event_time",
    sent(event_time="1743292801123"): "bad_event_time",
    sent(event_time='""'): "bad_event_time",
    sent(event_time='"2025-03-30T00:00:01.123"'): "bad_event_time",
    sent(event_time='"2025-03-30 00:00:01.123Z"'): "bad_event_time",
    sent(event_time='"2025-03-30 00:00:01.123456"'): "bad_event_time",
    sent(event_time='"2025-03-30 00:00:01.123\\n"'): "bad_event_time",
    sent(event_time='"2025-02-29 00:00:01.123"'): "bad_event_time",
    sent(event_time='"2025-03-30 24:00:00.000"'): "bad_event_time",
    sent(event_time='"2025-03-30 23:59:60"'): "bad_event_time",
}


def records(spark, values):
    return create_df(
        spark,
        schemas.RECORD_SCHEMA,
        [(n, EVENT_TIME, "1", text) for n, text in enumerate(values)],
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    parsed = events.parse_events(records(spark, [*DECODED, *REJECTED]))
    return {row.record_value: row for row in parsed.collect()}


@pytest.mark.parametrize("value", DECODED, ids=range(len(DECODED)))
def test_invalid_fields_become_null_without_rejecting_record(outcomes, value):
    assert (
        tuple(outcomes[value][name] for name in schemas.EVENT_FIELDS) == DECODED[value]
    )
    assert outcomes[value].reason is None


@pytest.mark.parametrize("value", REJECTED, ids=range(len(REJECTED)))
def test_record_without_valid_event_time_has_rejection_reason(outcomes, value):
    assert (outcomes[value].event_time, outcomes[value].reason) == (
        None,
        REJECTED[value],
    )


def test_each_record_is_counted_and_either_decoded_or_rejected(spark):
    raw_records = records(spark, [*DECODED, *REJECTED])
    observation = Observation()
    decoded = collect_sorted(
        events.decode_events(raw_records, observation), "record_offset"
    )
    rejected = collect_sorted(events.get_rejected_events(raw_records), "record_offset")
    assert decoded + rejected == collect_sorted(raw_records, "record_offset")
    assert observation.get == {
        "records": len(DECODED) + len(REJECTED),
        "skipped": len(REJECTED),
    }


def test_canonical_event_fast_path_matches_json_parser(spark):
    rng = random.Random(2)
    payload = event(120, EVENT_TIME, -10.25, 0.5)
    fuzzed_payloads = []
    for _ in range(5000):
        index = rng.randrange(len(payload))
        inserted = rng.choice(["", *'0123456789012345 ,:."-+e{}\\'])
        fuzzed_payloads.append(
            payload[:index] + inserted + payload[index + rng.randint(0, 1) :]
        )
    fast_path_input = records(spark, fuzzed_payloads)
    json_parser_input = records(spark, [f" {text}" for text in fuzzed_payloads])
    assert (
        fast_path_input.filter(events.is_canonical_event(col("record_value"))).count()
        > 500
    )
    columns = ("record_offset", *schemas.EVENT_FIELDS, "reason")
    expected = collect_sorted(events.parse_events(json_parser_input), *columns)
    assert collect_sorted(events.parse_events(fast_path_input), *columns) == expected


def test_encoding_truncates_clamps_and_rounds_samples(spark):
    samples = [(7, at(1.999_999), 2.675, 100.4), (None, None, math.nan, -math.inf)]
    assert collect_sorted(
        events.encode_samples(create_df(spark, schemas.SAMPLE_SCHEMA, samples))
    ) == [
        (None, '{"type_id":null,"event_time":null,"temperature":null,"humidity":null}'),
        (
            "7",
            '{"type_id":7,"event_time":"2025-03-30 00:00:01.999",'
            '"temperature":2.67,"humidity":100.0}',
        ),
    ]


def test_sample_encoding_round_trips(spark):
    samples = [(n - 3, at(n / 4), -(10.0**n), n / 4) for n in range(20)]
    encoded = events.encode_samples(create_df(spark, schemas.SAMPLE_SCHEMA, samples))
    assert (
        collect_sorted(events.parse_events(encoded), *schemas.EVENT_FIELDS) == samples
    )


def test_event_time_prefilter_has_no_false_negatives(spark):
    later_time_json = '"event_time": "2025-03-30 00:00:02"'
    edge_cases = [
        f'{{{EVENT_TIME_JSON}, "copy": {{{later_time_json}}}}}',
        f"{{{later_time_json}, {EVENT_TIME_JSON}}}",
        f"{{{later_time_json}, {EVENT_TIME_JSON.replace('_', r'\u005f')}}}",
        f"{{{EVENT_TIME_JSON.replace(': ', ':\t')}}}",
        f"{{{EVENT_TIME_JSON.replace(': ', ':' + ' ' * 25)}}}",
    ]
    payloads = create_df(
        spark,
        "text STRING",
        [(text,) for text in (*DECODED, *edge_cases, f"{{{later_time_json}}}")],
    )
    prefilter = events.may_be_at_or_before(
        col("text"), lit(str(at(1.5))).cast("timestamp_ntz")
    )
    assert collect_sorted(payloads.filter(~prefilter)) == [(f"{{{later_time_json}}}",)]
