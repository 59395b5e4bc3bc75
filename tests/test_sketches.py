"""Compare approximate queries against exact results on groups far larger than their sketches."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from dewline.plans import statistics, streams
from dewline.plans.inputs import read_enriched_stream
from dewline.sources.stored import BatchTable
from dewline.streaming.runs import RunConfig
from dewline.streaming.sessions import approximate_sessions
from tests import odd_fleet
from tests.rows import at

NAMES = {1: "Cellar", 2: "Roof", None: "UNKNOWN"}


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(8)
    samplers = {
        1: lambda hour: rng.lognormvariate(hour / 9, 1),
        2: lambda hour: rng.choice([0.0, -0.0, 5.0, None, math.nan]),
        None: lambda hour: round(rng.gauss(hour, 3), 2),
    }
    rows = []
    for reading_id, type_id in enumerate(
        rng.choices(list(samplers), [90, 9.9, 0.1], k=60_000)
    ):
        hour = rng.choice([0, 1, 2, 25])
        value = samplers[type_id](hour)
        event_time = at(hours=hour, seconds=rng.randrange(60))
        rows.append((reading_id, type_id, event_time, value, value, event_time))
    return [*rows, (-1, 1, at(days=2), None, None, at()), (-2, 1, None, 1.0, 1.0, at())]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, readings):
    tables = {"iot_readings": readings, "device_types": odd_fleet.DEVICE_TYPES}
    return odd_fleet.write(tmp_path_factory.mktemp("dense"), tables)


def finite_values(readings, key):
    groups = defaultdict(list)
    for _, type_id, event_time, value, *_ in readings:
        if event_time and value is not None and math.isfinite(value):
            groups[key(event_time), NAMES[type_id]].append(value)
    return {group: np.array(values) for group, values in groups.items()}


def assert_near_rank(values, estimate, quantile, tolerance):
    assert np.mean(values <= estimate) >= quantile - tolerance
    assert np.mean(values >= estimate) >= 1 - quantile - tolerance


def test_daily_quantiles_from_hourly_sketches_have_rank_error_within_two_percent(
    spark, data_dir, readings
):
    groups = finite_values(readings, key=lambda ts: ts.date())
    rows = statistics.approx_daily_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(groups)
    for row in rows:
        values = groups[row.event_date, row.type_name]
        assert row.temperature_values == len(values)
        assert_near_rank(
            values, row.approx_temperature, row.percent_level / 100, tolerance=0.02
        )


def test_approximate_streaming_median_has_rank_error_within_one_percent(
    spark, data_dir, readings
):
    groups = finite_values(readings, key=lambda ts: ts.replace(second=0))
    rows = streams.stream_approx_median_humidity(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.window_start, row.type_name]
        assert row.humidity_values == len(values)
        assert row.avg_temperature == pytest.approx(values.mean())
        assert_near_rank(values, row.approx_median_humidity, 0.5, tolerance=0.01)


def test_session_windows_support_approximate_median(
    spark, data_dir, readings, tmp_path
):
    groups = finite_values(readings, key=lambda ts: ts.replace(second=0))
    sessions_df = approximate_sessions(read_enriched_stream(spark, data_dir))
    table = BatchTable(spark, str(tmp_path / "table"), sessions_df.schema.toDDL())
    RunConfig(str(tmp_path / "checkpoint")).for_each_batch(
        sessions_df, table.append
    ).awaitTermination()
    rows = table.read().collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.session_start.replace(second=0), row.type_name]
        assert_near_rank(values, row.median_humidity, 0.5, tolerance=0.01)


def test_state_size_estimate_is_within_five_percent(spark, data_dir, readings):
    exact_counts = defaultdict(int)
    for (window_start, _), values in finite_values(
        readings, lambda ts: ts.replace(second=0)
    ).items():
        exact_counts[window_start] += len(set(values))
    rows = statistics.approx_window_state_size(spark, data_dir).collect()
    estimates = {row.window_start: row.approx_distinct_values for row in rows}
    assert estimates == pytest.approx(dict(exact_counts), rel=0.05)
