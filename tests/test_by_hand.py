"""Test query edge cases on small inputs against manually calculated results.

The malformed records are synthetic test data.
"""

import json
import math

import pytest

from dewline import schemas
from dewline.plans.catalog import QUERIES
from dewline.sources.stored import VersionedTable
from tests import odd_fleet
from tests.rows import at, event, collect_sorted

TYPES = [(1, "A"), (2, "A"), (3, "B"), (4, "UNKNOWN")]
DAY, NEXT_DAY = at().date(), at(days=1).date()


def make_reading(type_id, event_time, temperature=1.0, humidity=1.0, proc_time=at()):
    return type_id, event_time, temperature, humidity, proc_time


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends rows, generating IDs and offsets, and runs a named query."""
    data_dir = odd_fleet.write(tmp_path / "data", {"device_types": TYPES})
    row_ids = iter(range(10**6))

    def run_query(name, *, folder=None, **tables):
        for table in tables.keys() - {"sensor_samples"}:
            tables[table] = [(next(row_ids), *row) for row in tables[table]]
        odd_fleet.write(tmp_path / "data", tables)
        options = {"folder": str(tmp_path / folder)} if folder else {}
        return collect_sorted(QUERIES[name](spark, data_dir, **options))

    return run_query


def test_event_field_audit(run):
    values = [
        event(1, at()),
        '{"type_id": 1.5, "temperature": null, "HUMIDITY": 3}',
        "[]",
    ]
    assert run(
        "event_field_audit", event_records=[(at(), None, value) for value in values]
    ) == [
        (DAY, "event_time", 1, 0, 1, 0),
        (DAY, "humidity", 1, 0, 1, 0),
        (DAY, "temperature", 0, 1, 1, 0),
        (DAY, "type_id", 0, 0, 1, 1),
    ]


def test_payload_field_drift(run):
    values = [
        '{"Type_ID": 1, "rssi": null}',
        '{"rssi": {"inner": 1}, "humidity": 2}',
        '{"cut',
    ]
    records = [(at(second), None, value) for second, value in enumerate(values)]
    assert run("payload_field_drift", event_records=records) == [
        ("Type_ID", 1, at(0), at(0), "type_id"),
        ("rssi", 2, at(0), at(1), None),
    ]


def test_record_key_audit(run):
    value = event(12, at())
    records = [("12", value), ("12", "é"), ("0012", value), (None, value), ("", None)]
    assert run(
        "record_key_audit", event_records=[(at(), *record) for record in records]
    ) == [
        (None, 1, 0.2, len(value), 1, 1),
        ("", 1, 0.2, 0, 0, 0),
        ("0012", 1, 0.2, len(value), 1, 1),
        ("12", 2, 0.4, len(value) + 2, 1, 0),
    ]


def test_reading_quality_report(run):
    readings = [
        make_reading(1, at(), 1.0, humidity)
        for humidity in (0.0, 100.0, 100.01, math.inf)
    ]
    readings.append(make_reading(2, None, math.nan, -0.01))
    assert run("reading_quality_report", iot_readings=readings) == [
        (DAY, "A", 5, 1, 1, 1, 2, 2)
    ]


def test_unknown_type_report(run):
    readings = [
        make_reading(type_id, None, proc_time=at(n))
        for n, type_id in enumerate([8, 8, 9, None, 4])
    ]
    changes = [
        (1, at(1), 8, "New"),
        (2, at(0), 8, "Older"),
        (3, at(), 9, "Refused"),
        (3, at(), 7, None),
    ]
    assert run(
        "unknown_type_report", iot_readings=readings, device_type_changes=changes
    ) == [
        (None, 1, 0.25, at(3), at(3), None),
        (8, 2, 0.5, at(0), at(1), "New"),
        (9, 1, 0.25, at(2), at(2), None),
    ]


def test_type_is_silent_only_after_more_than_ten_minutes(run):
    arrivals = [(1, at(1)), (1, at()), (1, at()), (2, at(0.999)), (9, at(601))]
    readings = [
        make_reading(type_id, None, proc_time=time) for type_id, time in arrivals
    ]
    assert run("device_type_activity", iot_readings=readings) == [
        (1, "A", 3, at(1), "active", 2, 0.75),
        (2, "A", 1, at(0.999), "silent", 2, 0.25),
        (3, "B", 0, None, "unused", 1, None),
        (4, "UNKNOWN", 0, None, "unused", 1, None),
    ]


def test_reporting_gap_requires_ten_empty_minutes(run):
    readings = [
        make_reading(1, at(59)),
        make_reading(2, at(minutes=10)),
        make_reading(1, at(minutes=21)),
    ]
    assert run("reporting_gaps", iot_readings=readings) == [
        ("A", at(minutes=11), at(minutes=21), 10)
    ]


def test_forward_fills_only_gaps_up_to_five_minutes(run):
    readings = [make_reading(1, at(minutes=n), float(n), n or None) for n in (0, 6, 13)]
    assert run("gap_filled_minute_series", iot_readings=readings) == [
        *(("A", at(minutes=n), 0.0, None, n) for n in range(6)),
        ("A", at(minutes=6), 6.0, 6.0, 0),
        ("A", at(minutes=13), 13.0, 13.0, 0),
    ]


def test_day_over_day_compares_only_same_minute_of_previous_day(run):
    times = [at(), at(days=1), at(days=1, minutes=1), at(days=3)]
    readings = [
        make_reading(1, time, float(n), 10.0 * n) for n, time in enumerate(times, 1)
    ]
    assert run("day_over_day_comparison", iot_readings=readings) == [
        (times[0], "A", "00:00", 1, 1.0, 10.0, 0, None, None),
        (times[1], "A", "00:00", 1, 2.0, 20.0, 1, 1.0, 10.0),
        (times[2], "A", "00:01", 1, 3.0, 30.0, 0, None, None),
        (times[3], "A", "00:00", 1, 4.0, 40.0, 0, None, None),
    ]


def test_most_humid_minutes_breaks_ties_by_time(run):
    humidities = [(0, 50.0), (1, 40.0), (1, 80.0), (2, 60.0), (3, 50.0), (4, math.inf)]
    readings = [
        make_reading(1, at(minutes=n), humidity=humidity) for n, humidity in humidities
    ]
    assert run("most_humid_minutes", iot_readings=readings) == [
        (DAY, "A", 1, at(minutes=1), 60.0),
        (DAY, "A", 2, at(minutes=2), 60.0),
        (DAY, "A", 3, at(), 50.0),
    ]


def test_exponential_smoothing_has_ten_minute_half_life(run):
    temperatures = [(0, 8.0), (10, 15.0), (10, 17.0), (20, None), (30, 0.0)]
    readings = [
        make_reading(1, at(minutes=n), temperature) for n, temperature in temperatures
    ]
    assert run("smoothed_minute_temperature", iot_readings=readings) == [
        ("A", at(), 8.0, pytest.approx(8)),
        ("A", at(minutes=10), 16.0, pytest.approx(12)),
        ("A", at(minutes=30), 0.0, pytest.approx(3)),
    ]


def test_type_climate_profiles(run):
    readings = [
        make_reading(1, None, *pair) for pair in ((1.0, 10.0), (2.0, 30.0), (3.0, 20.0))
    ]
    assert run(
        "type_climate_profiles",
        iot_readings=[*readings, make_reading(3, None, 5.0, None)],
    ) == [
        ("A", 3, 2.0, 1.0, 3, 20.0, 10.0, pytest.approx(0.5)),
        ("B", 1, 5.0, None, 0, None, None, None),
    ]


def test_outliers_require_score_above_threshold_and_ten_readings(run):
    temperatures = [5.19, -5.18, 0.0, 0.0, 1.0, 1.0, 1.0, -1.0, -1.0, -1.0]
    readings = [make_reading(1, at(), value) for value in temperatures]
    readings += [make_reading(3, at(), value) for value in temperatures[:9]]
    assert run("temperature_outliers", iot_readings=readings) == [
        (0, "A", at(), 5.19, 0.0, pytest.approx(3.500655))
    ]


def test_window_stays_open_until_five_seconds_after_end(run):
    readings = [
        make_reading(1, at(10)),
        make_reading(3, at(64.999), proc_time=at(3599.999)),
    ]
    readings.append(make_reading(3, at(65), proc_time=at(hours=1)))
    assert run("open_windows", iot_readings=readings) == [
        (at(hours=1), at(), "A", 1),
        (at(hours=1), at(60), "B", 1),
        (at(hours=2), at(60), "B", 2),
    ]


PARTLY_LATE_READINGS = [
    make_reading(1, at(10), 10.0, 10.0),
    make_reading(1, at(65)),
    make_reading(1, at(20), 20.0, 20.0),
    make_reading(2, at(30), 60.0, 60.0),
    make_reading(3, at(59.999), 5.0, 5.0),
    make_reading(3, at(60)),
]


def test_late_loss_by_type(run):
    assert run("late_loss_by_type", iot_readings=PARTLY_LATE_READINGS) == [
        ("A", 4, 2, 1, 0),
        ("B", 2, 1, 0, 1),
    ]


def test_merge_late_corrections(run):
    assert run("merge_late_corrections", iot_readings=PARTLY_LATE_READINGS) == [
        (at(), "A", "update", 3, 2, 30.0, 20.0, 10.0, 10.0),
        (at(), "B", "insert", 1, 1, 5.0, 5.0, None, None),
    ]


def test_restate_aggregates_after_upsert(run):
    readings = [
        make_reading(type_id, at(), float(type_id), 10.0 * type_id)
        for type_id in (1, 2, 3, 9)
    ]
    changes = [(1, at(), 2, "C"), (1, at(), 3, "C"), (1, at(), 9, "UNKNOWN")]
    assert run(
        "restate_aggregates_after_upsert",
        iot_readings=readings,
        device_type_changes=changes,
    ) == [
        (at(), "A", "update", 1, 1.0, 10.0),
        (at(), "B", "delete", 0, None, None),
        (at(), "C", "insert", 2, 2.5, 25.0),
    ]


def test_publishing_distortion(run):
    samples = [(1, at(), 0.125, 104.0), (2, at(3599), 1.125, 98.0)]
    assert run("publishing_distortion", sensor_samples=samples) == [
        (at(), "A", 2, 0.625, 101.0, pytest.approx(-0.005), -2.0)
    ]


def test_mean_rounding_is_independent_of_group_size(run):
    temperatures = {0: [0.35, 0.36], 1: [0.35, 0.355, 0.36], 2: [0.355], 3: [0.01, 0.7]}
    values = [
        event(1, at(minutes=n), value)
        for n, group in temperatures.items()
        for value in group
    ]
    results = run(
        "backfill_minute_aggregates",
        event_records=[(at(), None, text) for text in values],
    )
    assert [row[3] for row in results] == [0.35] * 4


def test_humidity_alert_requires_three_consecutive_minutes_above_seventy(run):
    medians = [71.0, 71.0, 70.0, 70.01, 90.0, 80.0, None, 99.0, 99.0, 99.0]
    readings = [
        make_reading(1, at(5, minutes=n), humidity=value)
        for n, value in enumerate(medians)
    ]
    assert run("stream_humidity_alerts", iot_readings=readings) == [
        ("A", at(minutes=3), at(minutes=6), 3, 90.0)
    ]


def test_stream_ingest_health(run):
    records = [
        (at(3599.999), None, text)
        for text in (event(1, at()), event(9, at(), None), "?")
    ]
    assert run(
        "stream_ingest_health", event_records=[*records, (at(3600), None, None)]
    ) == [
        (at(), 3, 1, 1, 1),
        (at(3600), 1, 1, 0, 0),
    ]


def test_latest_reading_breaks_ties_by_arrival_and_preserves_nulls(run):
    readings = [
        make_reading(1, at(5)),
        make_reading(1, at(5), math.nan, 2.0),
        make_reading(1, at(4)),
        make_reading(None, at()),
    ]
    assert run("stream_latest_reading", iot_readings=readings) == [
        (1, "A", 1, at(5), None, 2.0)
    ]


def test_late_reading_updates_daily_aggregate(run):
    initial_readings = [
        make_reading(1, at(), 1.0, 0.125),
        make_reading(1, at(), 2.0, None),
        make_reading(1, at(days=1)),
    ]
    run("stream_running_daily_aggregates", folder="job", iot_readings=initial_readings)
    late_readings = [
        make_reading(2, at(-0.001, days=1), 6.0, 0.25),
        make_reading(1, at(), None, None),
    ]
    assert run(
        "stream_running_daily_aggregates", folder="job", iot_readings=late_readings
    ) == [
        (DAY, "A", 4, 3.0, 0.1875),
        (NEXT_DAY, "A", 1, 1.0, 1.0),
    ]


def test_quarantine_and_name_history_are_idempotent(run):
    quarantined = run(
        "quarantine_event_records", folder="held", event_records=[(at(), "k", "?")]
    )
    assert (
        quarantined
        == run("quarantine_event_records", folder="held")
        == [(0, "k", "?", "not_object")]
    )
    history = run(
        "device_type_name_history",
        folder="names",
        device_type_changes=[(1, at(), 3, "C")],
    )
    assert len(history) == len(TYPES) + 1
    assert run("device_type_name_history", folder="names") == history


def test_messages_with_unresolvable_dates_are_quarantined(run, spark, tmp_path):
    message = json.dumps(
        {"window_time": "23:59", "type_name": "A", "avg_temperature": 1.5}
    )
    records = [(at(second), None, message) for second in (-0.001, 0, 119.999, 120)]
    assert run("restore_aggregate_dates", folder="job", aggregate_records=records) == [
        (at(-60), "A", 1, 1.5, None)
    ]
    quarantine = VersionedTable(
        spark, str(tmp_path / "job" / "undatable"), schemas.RECORD_SCHEMA
    )
    assert collect_sorted(quarantine.read(), "record_offset") == [(0,), (3,)]


def test_archive_stores_processing_time(run, spark, tmp_path):
    (start_time,) = spark.sql("SELECT localtimestamp() - INTERVAL 1 SECOND").first()
    run(
        "stream_enriched_archive",
        folder="job",
        event_records=[(at(), None, event(1, at()))],
    )
    ((proc_time,),) = collect_sorted(
        spark.read.parquet(str(tmp_path / "job" / "table")), "proc_time"
    )
    assert start_time <= proc_time <= spark.sql("SELECT localtimestamp()").first()[0]
