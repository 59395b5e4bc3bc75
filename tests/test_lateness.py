import pytest

from dewline import schemas
from dewline.functions.times import MINUTE, SECOND
from dewline.operators import lateness
from dewline.operators.aggregation import with_window_start
from dewline.operators.closings import flag_late, filter_publishable_readings
from dewline.windowing import Windowing
from tests import odd_fleet
from tests.rows import at, create_df, collect_sorted

# (event time, processing time) in seconds, in arrival order.
ARRIVALS = [
    (64.999, 65),
    (10, 66),  # Older than the watermark, but its window is still open
    (65, 67),  # Closes the first window
    (59.999, 68),
    (190, 69),  # Device clock skew closes two more windows
    (190, 70),  # Retry of the previous reading
    (70, 71),
    (121, 122),
]


@pytest.fixture
def readings(spark):
    rows = [
        (n, 1, at(event_secs), 0.0, 0.0, at(proc_secs))
        for n, (event_secs, proc_secs) in enumerate(ARRIVALS)
    ]
    return create_df(
        spark, schemas.READING_SCHEMA, [*rows, (99, 1, None, 0.0, 0.0, at(999))]
    )


def test_reading_is_late_once_watermark_reaches_window_end(readings):
    late = collect_sorted(
        lateness.find_late_arrivals(readings),
        "reading_id",
        "watermark_time",
        "late_by_ms",
    )
    assert late == [(3, at(60), 0), (6, at(185), 65_000), (7, at(185), 5000)]


def test_only_on_time_readings_in_closed_windows_are_published(readings):
    assert collect_sorted(
        filter_publishable_readings(readings, "reading_id"), "reading_id"
    ) == [(0,), (1,), (2,)]


def test_late_arrivals_are_attributed_to_first_future_reading(readings):
    assert collect_sorted(lateness.find_future_readings(readings)) == [
        (4, 1, 121_000, 2),
        (5, 1, 120_000, 0),
    ]


def test_clock_skew_causes_negative_close_latency(readings):
    assert collect_sorted(lateness.compute_close_latency(readings)) == [
        (at(0), 1, 2, at(67), 7000),
        (at(60), 2, 4, at(69), -51_000),
    ]


def test_watermark_sweep_returns_one_row_per_delay_for_empty_input(readings):
    assert collect_sorted(
        lateness.sweep_watermark_delays(readings.limit(0), [0, 5])
    ) == [
        (0, 0, 0, None, 0),
        (5, 0, 0, None, 0),
    ]


@pytest.mark.parametrize(
    "windowing",
    [Windowing(10 * SECOND, 0 * SECOND), Windowing(2 * MINUTE, 7.5 * SECOND)],
)
def test_flag_late_matches_sequential_scan_in_arrival_order(spark, windowing):
    rows = odd_fleet.generate_tables()["iot_readings"]
    expected, max_event_time = [], None
    for reading_id, _, event_time, *_ in (row for row in rows if row[2]):
        window_end = (
            event_time - (event_time - at()) % windowing.length + windowing.length
        )
        expected.append(
            (
                reading_id,
                max_event_time is not None
                and window_end + windowing.delay <= max_event_time,
            )
        )
        max_event_time = max(max_event_time or event_time, event_time)
    windowed = with_window_start(
        create_df(spark, schemas.READING_SCHEMA, rows), windowing
    )
    assert (
        collect_sorted(flag_late(windowed, windowing), "reading_id", "is_late")
        == expected
    )
