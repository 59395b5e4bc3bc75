import random

import numpy as np
import pytest

from dewline.operators.aggregation import with_window_start
from dewline.operators.window_functions import WindowFunction, apply_window_function
from dewline.operators.window_library import (
    TIME_WEIGHTED_TEMPERATURE,
    TRIMMED_MEAN_AND_JUMP,
)
from dewline.session import settings_in
from tests.rows import at, create_df, collect_sorted

NAMED_READINGS_SCHEMA = (
    "reading_id BIGINT, type_name STRING, event_time TIMESTAMP_NTZ, "
    "temperature DOUBLE, humidity DOUBLE"
)


@pytest.fixture(autouse=True)
def short_batches(spark):
    with settings_in(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield


@pytest.fixture
def busy_minute(spark, any_scale):
    """Yield (DataFrame, offsets in ms, temperatures) for one window that may span all partitions."""
    rng = random.Random(9)
    offsets_ms = np.sort(
        [rng.choice([30_000, rng.randrange(60_000)]) for _ in range(3000)]
    )
    temperatures = np.array([rng.gauss(20, 5) for _ in offsets_ms])
    rows = [
        (n, "hot", at(offsets_ms[n] / 1000), temperatures[n], None)
        for n in range(len(offsets_ms))
    ]
    with settings_in(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield with_window_start(
            create_df(spark, NAMED_READINGS_SCHEMA, rng.sample(rows, len(rows)))
        ), offsets_ms, temperatures


def test_window_function_receives_key_bounds_and_all_readings_in_order(spark):
    def describe_window(window, readings):
        if window.key != "silent":
            yield f"{window.key} until {window.end:%H:%M}", readings[
                "temperature"
            ].tolist()
            yield "one more row", []

    rows = [(n, "busy", at(n // 4), float(n), None) for n in reversed(range(120))]
    windowed_df = with_window_start(
        create_df(
            spark, NAMED_READINGS_SCHEMA, [*rows, (-1, "silent", at(), 1.0, None)]
        )
    )
    window_func = WindowFunction("label STRING, seen ARRAY<DOUBLE>", describe_window)
    assert collect_sorted(apply_window_function(windowed_df, window_func)) == [
        (at(), "busy", "busy until 00:01", list(range(120))),
        (at(), "busy", "one more row", []),
    ]


def test_mergeable_function_processes_large_window_in_slices(busy_minute):
    slice_size_func = WindowFunction(
        "total BIGINT, largest_slice BIGINT",
        apply=lambda _, readings: [len(readings["temperature"])],
        merge=lambda left, right: left + right,
        finish=lambda slice_sizes: [(sum(slice_sizes), max(slice_sizes))],
    )
    assert collect_sorted(apply_window_function(busy_minute[0], slice_size_func)) == [
        (at(), "hot", 3000, 50)
    ]


def test_trimmed_mean_and_jump_are_merged_across_slices(busy_minute):
    windowed_df, _, temperatures = busy_minute
    (row,) = apply_window_function(windowed_df, TRIMMED_MEAN_AND_JUMP).collect()
    trimmed_mean = np.sort(temperatures)[1:-1].mean()
    max_jump = np.abs(np.diff(temperatures)).max()
    assert row[3:] == pytest.approx(
        (len(temperatures), trimmed_mean, temperatures[0], temperatures[-1], max_jump)
    )


def test_time_weights_are_merged_across_slices(busy_minute):
    windowed_df, offsets_ms, temperatures = busy_minute
    (row,) = apply_window_function(windowed_df, TIME_WEIGHTED_TEMPERATURE).collect()
    weighted_mean = np.average(temperatures, weights=np.diff(offsets_ms, append=60_000))
    assert row[2:] == pytest.approx(
        (len(temperatures), weighted_mean, 60_000 - offsets_ms[0])
    )
