import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import struct, unix_seconds

from dewline.functions import numbers, times
from tests.rows import at, create_df


def apply_column_function(spark, data_type, values, function):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("x")).collect()]


def test_rounding_uses_exact_binary_value(spark):
    values = [2.675, 2.665, 1.005, 0.125, 0.375, -2.675, None]
    rounded = apply_column_function(spark, "DOUBLE", values, numbers.round_hundredths)
    assert rounded == [2.67, 2.67, 1.0, 0.12, 0.38, -2.67, None]


def test_rounding_matches_python_around_ties_and_across_magnitudes(spark):
    rng = random.Random(1)
    ties = [(rng.randint(-9999, 9999) / 100 + n / 100) / 2 for n in range(10_000)]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    scaled = [rng.uniform(-1, 1) * 2.0 ** rng.randint(-20, 60) for _ in range(20_000)]
    values = [*ties, *near_ties, *scaled, 5e-324, 1.7e308, math.inf]
    rounded = apply_column_function(spark, "DOUBLE", values, numbers.round_hundredths)
    assert rounded == [round(value, 2) for value in values]


def test_rounding_never_returns_negative_zero(spark):
    assert (
        str(
            apply_column_function(
                spark, "DOUBLE", [-0.001, -0.0], numbers.round_hundredths
            )
        )
        == "[0.0, 0.0]"
    )


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, "DOUBLE", values, numbers.finite) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_clamp_preserves_null(spark):
    clamped = apply_column_function(
        spark, "DOUBLE", [-1, 5, 101, None], lambda x: numbers.clamp(x, 0, 100)
    )
    assert clamped == [0, 5, 100, None]


@pytest.mark.usefixtures("berlin_time")
class TestTimesIgnoreTheSessionZone:
    SKIPPED_IN_BERLIN = datetime(2025, 3, 30, 2, 5, 9, 999_999)

    def test_label_uses_24_hour_format(self, spark):
        values = [self.SKIPPED_IN_BERLIN, at(hours=13, minutes=5), at()]
        labels = apply_column_function(
            spark, "TIMESTAMP_NTZ", values, times.clock_label
        )
        assert labels == ["02:05", "13:05", "00:00"]

    def test_wire_time_truncates_to_milliseconds(self, spark):
        values = [self.SKIPPED_IN_BERLIN, at(0.5), at(), None]
        assert apply_column_function(
            spark, "TIMESTAMP_NTZ", values, times.wire_time
        ) == [
            "2025-03-30 02:05:09.999",
            "2025-03-30 00:00:00.500",
            "2025-03-30 00:00:00.000",
            None,
        ]

    def test_epoch_milliseconds_round_down(self, spark):
        values = [self.SKIPPED_IN_BERLIN, datetime(1969, 12, 31, 23, 59, 59, 999_500)]
        assert apply_column_function(
            spark, "TIMESTAMP_NTZ", values, times.epoch_millis
        ) == [1743300309999, -1]

    def test_instant_conversion_uses_utc_and_round_trips(self, spark):
        def round_trip(timestamp):
            instant = times.to_instant(timestamp)
            return struct(unix_seconds(instant), times.from_instant(instant))

        (result,) = apply_column_function(
            spark, "TIMESTAMP_NTZ", [self.SKIPPED_IN_BERLIN], round_trip
        )
        assert tuple(result) == (1743300309, self.SKIPPED_IN_BERLIN)
