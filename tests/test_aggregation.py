import math

import pytest
from pyspark.sql.functions import col, isnull

from dewline import schemas
from dewline.functions.times import HOUR, MINUTE, SECOND
from dewline.operators.aggregation import (
    FeedConfig,
    format_window_results,
    compute_rollup_stats,
    compute_window_stats,
)
from dewline.operators.enrichment import DuplicateIdError, name_readings
from dewline.windowing import Windowing
from tests.rows import at, create_df, collect_sorted

READINGS_SCHEMA = (
    "type_id BIGINT, event_time TIMESTAMP_NTZ, temperature DOUBLE, humidity DOUBLE"
)


def named(spark, readings, device_types=((1, "A"), (2, "A"), (3, "a"))):
    device_types_df = create_df(spark, schemas.DEVICE_TYPE_SCHEMA, device_types)
    return name_readings(create_df(spark, READINGS_SCHEMA, readings), device_types_df)


def test_groups_by_exact_name_with_unmatched_ids_as_unknown(spark):
    readings = [(type_id, at(), 1.0, 1.0) for type_id in (1, 2, 3, 9, None)]
    stats_df = compute_window_stats(named(spark, readings))
    assert collect_sorted(stats_df, "type_name", "readings") == [
        ("A", 2),
        ("UNKNOWN", 2),
        ("a", 1),
    ]


def test_duplicate_dimension_id_raises_before_join_fan_out(spark):
    with pytest.raises(DuplicateIdError):
        named(spark, [], device_types=[(1, "A"), (1, "B")])


def test_window_start_is_inclusive_and_labels_repeat_daily(spark):
    event_times = [at(0), at(59.999), at(60), at(days=1), None]
    result_df = format_window_results(
        compute_window_stats(named(spark, [(1, ts, 1.0, 1.0) for ts in event_times]))
    )
    assert collect_sorted(result_df, "window_start", "window_time", "readings") == [
        (at(0), "00:00", 2),
        (at(60), "00:01", 1),
        (at(days=1), "00:00", 1),
    ]


def test_stats_skip_null_and_non_finite_values_and_round_like_python(spark):
    values_by_minute = [
        [40, 60, 53],
        [40, 50],
        [7, None, math.inf],
        [math.nan],
        [2.67, 2.68],
    ]
    readings = [
        (1, at(minutes=minute), value, value)
        for minute, values in enumerate(values_by_minute)
        for value in values
    ]
    result_df = format_window_results(compute_window_stats(named(spark, readings)))
    assert collect_sorted(
        result_df, "window_time", "readings", *schemas.STAT_COLUMNS
    ) == [
        ("00:00", 3, 51.0, 53.0),
        ("00:01", 2, 45.0, 45.0),
        ("00:02", 3, 7.0, 7.0),
        ("00:03", 1, None, None),
        ("00:04", 2, 2.67, 2.67),
    ]


def test_assigns_reading_to_every_overlapping_sliding_window(spark):
    windowing = Windowing(length=2 * MINUTE, slide=MINUTE)
    stats_df = compute_window_stats(named(spark, [(1, at(30), 1.0, 1.0)]), windowing)
    assert collect_sorted(stats_df, "window_start", "window_end") == [
        (at(-60), at(60)),
        (at(0), at(120)),
    ]


def test_feed_config_overrides_key_event_time_and_measurement_columns(spark):
    input_df = create_df(
        spark,
        "site INT, seen TIMESTAMP_NTZ, fahrenheit INT, moisture STRING",
        [(4, at(10), 212, "10"), (4, at(3000), 32, "20"), (None, at(), 50, "30")],
    )
    feed_config = FeedConfig(
        prepare=lambda df: df.withColumn("celsius", (col("fahrenheit") - 32) / 1.8),
        key="site",
        key_name="place",
        event_time="seen",
        temperature="celsius",
        humidity=col("moisture").cast("int"),
    )
    stats = collect_sorted(
        compute_window_stats(input_df, Windowing(HOUR), feed_config),
        "place",
        *schemas.STAT_COLUMNS
    )
    assert stats == [("4", 50.0, 15.0), ("UNKNOWN", 10.0, 30.0)]


def test_rollups_use_raw_readings_not_finer_aggregates(spark):
    readings = [(1, at(), 1.0, 1.0)] * 3 + [(3, at(hours=1), 9.0, 9.0)]
    fleet_stats_df = compute_rollup_stats(named(spark, readings)).filter(
        isnull("type_name")
    )
    assert collect_sorted(
        fleet_stats_df, "grain", "period_start", "readings", *schemas.STAT_COLUMNS
    ) == [
        ("all", None, 4, 3.0, 1.0),
        ("day", at(), 4, 3.0, 1.0),
        ("hour", at(), 3, 1.0, 1.0),
        ("hour", at(hours=1), 1, 9.0, 9.0),
    ]


@pytest.mark.parametrize(
    "spans", [{"length": 0 * SECOND}, {"delay": -SECOND}, {"slide": HOUR}]
)
def test_rejects_invalid_window_durations(spans):
    with pytest.raises(ValueError):
        Windowing(**spans)
