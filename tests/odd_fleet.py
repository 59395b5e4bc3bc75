"""Generate a small synthetic fleet dataset with edge cases that commonly break queries.

The data is skewed: one device type sends a third of the readings. It includes late-arriving rows,
fast and reset clocks, retry storms, null and non-finite values, humidities with more than two
decimal places, deliberately corrupted records, renames and invalid change records. The active
intervals span midnight and a daylight-saving gap.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from dewline import schemas
from tests.rows import at, append_parquet_file, event

APPLICATION_EVENTS_SCHEMA = (
    "ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE, props STRING"
)

DEVICE_TYPES = [
    (1, "Cellar"),
    (2, "Roof"),
    (3, "Roof"),
    (4, "roof "),
    (5, ""),
    (6, "UNKNOWN"),
    (7, 'Küche "2" | \\ 🌡'),
    (8, "Never reports"),
]

_SENDER_TYPE_IDS = [1] * 6 + [2, 3, 4, 5, 6, 7, 9, 10, -1, None]
_INTERVAL_STARTS = [
    at(minutes=-8),
    at(hours=1, minutes=52),
    at(hours=14),
    at(days=1, minutes=-8),
]
_INTERVAL_MILLISECONDS = 24 * 60 * 1000


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    readings = _readings(rng)
    return {
        "device_types": DEVICE_TYPES,
        "device_type_changes": _generate_changes(rng),
        "iot_readings": readings,
        "event_records": [_generate_record(rng, *reading) for reading in readings],
        "sensor_samples": [
            _generate_sample(rng, *reading[1:5]) for reading in readings
        ],
        "aggregate_records": [_generate_message(rng, offset) for offset in range(300)],
        "events": [
            (
                event_time,
                rng.choice(["a", "A", None]),
                temperature,
                json.dumps({"k": humidity}),
            )
            for _, _, event_time, temperature, humidity, _ in readings
        ],
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Append the rows to their Parquet tables under ``data_dir`` and return its path."""
    for name, rows in rows_by_table.items():
        append_parquet_file(
            data_dir / f"{name}.parquet",
            schemas.TABLE_SCHEMAS.get(name, APPLICATION_EVENTS_SCHEMA),
            rows,
        )
    return str(data_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(milliseconds=rng.randrange(0, _INTERVAL_MILLISECONDS, 250))
    return rng.choice(_INTERVAL_STARTS) + offset


def _random_measurement(rng: random.Random, mean: float, stddev: float) -> float | None:
    value = rng.gauss(mean, stddev)
    if rng.random() < 0.12:
        return rng.choice(
            [None, math.nan, math.inf, -math.inf, -0.0, -127.0, 3276.7, value]
        )
    return round(value, 2)


def _readings(rng: random.Random) -> list[tuple]:
    rows = []
    for received_at in sorted(_random_timestamp(rng) for _ in range(1500)):
        lag = rng.choices([0.25, 4, 30, 70, 900, -2, -100], [80, 6, 5, 4, 2, 2, 0.5])[0]
        event_time = rng.choices(
            [received_at - timedelta(seconds=lag), None, datetime(1970, 1, 1)],
            [98, 1.5, 0.5],
        )[0]
        type_id = rng.choice(_SENDER_TYPE_IDS)
        temperature = (
            4.0 if type_id == 5 else _random_measurement(rng, 3 * (type_id or 0), 2)
        )
        num_copies = rng.choices([1, 2, 150], [97, 2.9, 0.1])[0]
        rows += [
            (
                type_id,
                event_time,
                temperature,
                _random_measurement(rng, 72, 6),
                received_at,
            )
        ] * num_copies
    reading_ids = [i**3 - 1000 for i in range(len(rows))]
    return [(reading_id, *row) for reading_id, row in zip(reading_ids, rows)]


def _generate_record(
    rng, offset, type_id, event_time, temperature, humidity, received_at
) -> tuple:
    payload = (
        event(type_id, event_time, temperature, humidity)
        if event_time
        else '{"event_time": null}'
    )
    if rng.random() < 0.1:
        with_extra_fields = payload[:-1] + ', "Humidity": 1, "board": {"type_id": 3}}'
        with_iso_timestamp = payload.replace("-30 ", "-30T")
        payload = rng.choice(
            [
                None,
                " \n",
                payload[:30],
                f"[{payload}]",
                "7",
                with_extra_fields,
                with_iso_timestamp,
            ]
        )
    return (
        offset,
        received_at,
        rng.choice([str(type_id)] * 8 + [None, "", "01"]),
        payload,
    )


def _generate_sample(rng, type_id, event_time, temperature, humidity) -> tuple:
    sampled_at = event_time and event_time + timedelta(microseconds=rng.randrange(1000))
    return (
        type_id,
        sampled_at,
        temperature and temperature / 2,
        humidity and humidity * 1.25,
    )


def _generate_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_id in range(120):
        changed_at = _random_timestamp(rng).replace(second=0, microsecond=0)
        for _ in range(rng.choice([1, 1, 2, 3])):
            type_id = rng.choice([1] * 8 + [2, 6, 9, None, *range(20, 32)])
            name = rng.choice(
                ["Cellar", "Roof", "Shed", "UNKNOWN"] * 6 + [None, "🌡" * 101]
            )
            rows.append((len(rows), batch_id, changed_at, type_id, name))
    return rows


def _generate_message(rng: random.Random, offset: int) -> tuple:
    window_start = _random_timestamp(rng).replace(second=0, microsecond=0)
    fields = {
        "window_time": rng.choice([f"{window_start:%H:%M}"] * 9 + ["24:00", None]),
        "type_name": rng.choice(["Cellar", "Küche", "", "5", 5, None]),
        "avg_temperature": rng.choice([1.5, "1.5", None]),
        "median_humidity": rng.choice([40, "wet", math.nan]),
    }
    age = timedelta(seconds=rng.choice([59.999, 60, 65, 179.999, 180, 90_000]))
    return (
        offset,
        window_start + age,
        None,
        json.dumps(fields, ensure_ascii=rng.random() < 0.5),
    )
