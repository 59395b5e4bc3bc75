"""Tests for settings file parsing. The addresses and password are dummy values."""

from pathlib import Path

import pytest

from dewline.functions.times import HOUR, MINUTE
from dewline.settings import SettingsError, parse_settings
from dewline.sources.topics import KafkaTopic
from dewline.windowing import BY_MINUTE

EXAMPLE_TOML = (
    Path(__file__).parents[1] / "examples" / "kafka_postgres.toml"
).read_text()
ENVIRONMENT = {
    "DEWLINE_HOME": "hdfs:///fleet",
    "KAFKA_SERVERS": "broker.invalid:9092",
    "DIMENSION_URL": "jdbc:postgresql://db.invalid/fleet",
    "DIMENSION_USER": "reader",
    "DIMENSION_PASSWORD": "made-up",
}


def test_secrets_are_read_from_environment_and_hidden_from_repr():
    settings = parse_settings(EXAMPLE_TOML, ENVIRONMENT)
    source_options = {"maxOffsetsPerTrigger": "5000000"}
    assert settings.source == KafkaTopic(
        "broker.invalid:9092", "iot-events", source_options
    )
    assert settings.dimension.options == {"user": "reader", "password": "made-up"}
    assert (settings.windowing, settings.dimension_refresh) == (BY_MINUTE, 10 * MINUTE)
    assert "made-up" not in repr(settings)


def test_window_length_is_configurable():
    hourly_toml = EXAMPLE_TOML.replace("length_seconds = 60", "length_seconds = 3600")
    assert parse_settings(hourly_toml, ENVIRONMENT).windowing.length == HOUR


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("DIMENSION_USER", "UNSET_VARIABLE", "UNSET_VARIABLE"),
        ('"jdbc"', '"spreadsheet"', "spreadsheet"),
        ("trigger_seconds", "triger_seconds", "triger"),
        ("[sink]", "[target]", "sink"),
        ("delay_seconds = 5", "delay_seconds = -5", "negative"),
    ],
)
def test_invalid_setting_raises_descriptive_error(right, wrong, complaint):
    with pytest.raises(SettingsError, match=complaint):
        parse_settings(EXAMPLE_TOML.replace(right, wrong), ENVIRONMENT)
