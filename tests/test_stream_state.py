"""Tests that exact streaming aggregates use few state rows, regardless of value cardinality."""

import random
from collections import defaultdict
from statistics import mean, median

import pytest

from dewline.functions.times import MINUTE
from dewline.operators.bundles import compute_time_bounds
from dewline.session import settings_in
from dewline.sources.tables import stream_parquet
from dewline.streaming.runs import RunConfig
from dewline.streaming.sessions import ActivitySessions
from dewline.streaming.windows import start_exact_figures
from dewline.windowing import Windowing
from tests.rows import at, append_parquet_file, create_df, collect_sorted

NAMED_READINGS_SCHEMA = (
    "type_name STRING, event_time TIMESTAMP_NTZ, temperature DOUBLE, humidity DOUBLE"
)
AGGREGATE_COLUMNS = ("type_name", "readings", "avg_temperature", "median_humidity")
SLIDING = Windowing(5 * MINUTE, slide=MINUTE)
HIGH_VOLUME_READINGS = [("Cellar", at(n / 20), 2.0, n / 100) for n in range(1001)]
NEXT_DAY_READING = ("Roof", at(days=1), 1.0, 1.0)


def create_file_stream(spark, base_dir, *rows_per_file):
    for rows in rows_per_file:
        append_parquet_file(base_dir / "input", NAMED_READINGS_SCHEMA, rows)
    return stream_parquet(
        spark, str(base_dir / "input"), NAMED_READINGS_SCHEMA
    ), RunConfig(str(base_dir / "checkpoint"))


def get_max_state_rows(query):
    query.awaitTermination()
    return max(
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    )


def run_windows(spark, base_dir, windowing, *rows_per_file):
    """Run the windowed aggregation and return the emitted rows and the peak state row count."""
    emitted_rows = []

    def collect_batch(aggregates_df, _batch_id):
        emitted_rows.extend(
            collect_sorted(aggregates_df, "window_start", *AGGREGATE_COLUMNS)
        )

    stream_df, run_config = create_file_stream(spark, base_dir, *rows_per_file)
    return emitted_rows, get_max_state_rows(
        start_exact_figures(stream_df, collect_batch, run_config, windowing)
    )


def test_window_state_scales_with_tasks_not_distinct_humidity_values(spark, tmp_path):
    rows_per_file = HIGH_VOLUME_READINGS[::2], [
        *HIGH_VOLUME_READINGS[1::2],
        NEXT_DAY_READING,
    ]
    with settings_in(spark, {"spark.sql.files.minPartitionNum": "8"}):
        emitted_rows, max_state_rows = run_windows(
            spark, tmp_path, SLIDING, *rows_per_file
        )
    assert emitted_rows == [
        (at(minutes=start), "Cellar", 1001, 2.0, 5.0) for start in range(-4, 1)
    ]
    assert max_state_rows == 2 * 5 + 5


def test_late_reading_is_counted_only_in_open_windows(spark, tmp_path):
    first_batch = [("Cellar", at(10), 1.0, 10.0), ("Roof", at(185), 1.0, 1.0)]
    second_batch = [("Cellar", at(20), 3.0, 30.0), NEXT_DAY_READING]
    run_outputs = [
        run_windows(spark, tmp_path, SLIDING, rows)[0]
        for rows in (first_batch, second_batch)
    ]
    assert [
        [row for row in emitted_rows if row[1] == "Cellar"]
        for emitted_rows in run_outputs
    ] == [
        [(at(minutes=start), "Cellar", 1, 1.0, 10.0) for start in (-4, -3, -2)],
        [(at(minutes=start), "Cellar", 2, 2.0, 20.0) for start in (-1, 0)],
    ]


@pytest.mark.parametrize("sorted_values", ["20", "100000"])
def test_small_and_large_windows_match_python_reference_with_uneven_slide(
    spark, tmp_path, sorted_values
):
    rng = random.Random(3)
    rows = [("Empty", at(), None, None)]
    for type_name in rng.choices(["Coarse", "Fine", "Rare"], [20, 20, 1], k=600):
        humidity = rng.randrange(-50, 50) / (1024 if type_name == "Fine" else 4)
        values = (
            rng.choice([value] * 4 + [None]) for value in (rng.randrange(9), humidity)
        )
        rows.append((type_name, at(rng.randrange(0, 600, 15)), *values))
    groups = defaultdict(list)
    for type_name, event_time, *values in rows:
        for window_start in (at(minutes=minute) for minute in range(-4, 10, 2)):
            if window_start <= event_time < window_start + 5 * MINUTE:
                groups[window_start, type_name].append(values)

    def aggregate_non_null(agg_func, values):
        non_null_values = [value for value in values if value is not None]
        return agg_func(non_null_values) if non_null_values else None

    uneven_windowing = Windowing(5 * MINUTE, slide=2 * MINUTE)
    with settings_in(spark, {"spark.dewline.sortedValues": sorted_values}):
        emitted_rows, _ = run_windows(
            spark,
            tmp_path,
            uneven_windowing,
            rows[::2],
            [*rows[1::2], NEXT_DAY_READING],
        )
    assert emitted_rows == [
        (*key, len(group), *map(aggregate_non_null, (mean, median), zip(*group)))
        for key, group in sorted(groups.items())
    ]


def test_session_uses_one_state_row_regardless_of_humidity_cardinality(spark, tmp_path):
    sessions = ActivitySessions(spark, str(tmp_path))
    query = sessions.start(
        *create_file_stream(spark, tmp_path, [*HIGH_VOLUME_READINGS, NEXT_DAY_READING])
    )
    assert get_max_state_rows(query) == 2
    assert collect_sorted(sessions.table.read(), *AGGREGATE_COLUMNS) == [
        ("Cellar", 1001, 2.0, 5.0)
    ]


def test_session_aggregates_across_batches_and_drops_late_readings(spark, tmp_path):
    sessions = ActivitySessions(spark, str(tmp_path))
    for rows in (
        [("Cellar", at(400), 1.0, 10.0)],
        [("Cellar", at(605), None, 20.0), ("Cellar", None, 9.0, 90.0)],
        [("Cellar", at(300), 9.0, 90.0), ("Cellar", at(300.001), 3.0, None)],
        [NEXT_DAY_READING],
    ):
        sessions.start(*create_file_stream(spark, tmp_path, rows)).awaitTermination()
    assert collect_sorted(sessions.table.read()) == [
        ("Cellar", at(300.001), at(605), 3, 2.0, 15.0)
    ]


def test_compute_time_bounds_reduces_dense_readings_to_min_and_max_event_time(spark):
    readings_df = create_df(
        spark,
        NAMED_READINGS_SCHEMA,
        [*HIGH_VOLUME_READINGS, NEXT_DAY_READING, ("Roof", None, 1.0, 1.0)],
    ).coalesce(1)
    assert collect_sorted(
        compute_time_bounds(readings_df, "type_name", 5 * MINUTE)
    ) == [
        ("Cellar", at(), at(50)),
        ("Roof", at(days=1), at(days=1)),
    ]
