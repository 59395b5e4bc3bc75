"""Settings shared by the streaming and batch jobs, and their TOML parser."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from string import Template
from typing import Any

from dewline.functions.times import MINUTE, SECOND
from dewline.sources.dimensions import (
    CatalogDimension,
    DimensionSource,
    JdbcDimension,
    ParquetDimension,
    StoredDimension,
)
from dewline.sources.topics import FolderTopic, KafkaTopic, Topic
from dewline.windowing import BY_MINUTE, Windowing

_TOPIC_CLASSES = {"folder": FolderTopic, "kafka": KafkaTopic}
_DIMENSION_CLASSES = {
    "stored": StoredDimension,
    "parquet": ParquetDimension,
    "catalog": CatalogDimension,
    "jdbc": JdbcDimension,
}


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


class MedianStrategy(StrEnum):
    """How the streaming job keeps median state per open window. Changing it requires a resubmit."""

    # Uses one state row per task that read the window, so a hot window is spread across all tasks.
    EXACT = "exact"
    # Uses a compact quantile sketch, with a rank error of at most 0.25 percentage points.
    APPROXIMATE = "approximate"


@dataclass(frozen=True)
class JobSettings:
    """Source, sink and aggregation settings for the main job.

    A running job polls for new input every ``trigger`` and for dimension changes every
    ``dimension_refresh``.
    """

    source: Topic
    dimension: DimensionSource
    sink: Topic
    checkpoint: str
    windowing: Windowing = BY_MINUTE
    median: MedianStrategy = MedianStrategy.EXACT
    trigger: timedelta = SECOND
    dimension_refresh: timedelta = 10 * MINUTE


def parse_settings(
    toml: str, environment: Mapping[str, str] = os.environ
) -> JobSettings:
    """Parse job settings from TOML text.

    ``${NAME}`` in a string expands to an environment variable, which keeps secrets out of files.
    Durations are given as numbers, under the field name with a ``_seconds`` suffix.
    """
    try:
        fields = _substitute_env_vars(tomllib.loads(toml), environment)
        return JobSettings(
            source=_build_by_kind(_TOPIC_CLASSES, fields.pop("source")),
            dimension=_build_by_kind(_DIMENSION_CLASSES, fields.pop("dimension")),
            sink=_build_by_kind(_TOPIC_CLASSES, fields.pop("sink")),
            windowing=Windowing(**_parse_durations(fields.pop("windowing", {}))),
            median=MedianStrategy(fields.pop("median", MedianStrategy.EXACT)),
            **_parse_durations(fields),
        )
    except KeyError as error:
        raise SettingsError(
            f"the setting or environment variable {error} is missing"
        ) from error
    except (TypeError, ValueError) as error:
        raise SettingsError(str(error)) from error


def _build_by_kind(registry: Mapping[str, type], fields: dict[str, Any]) -> Any:
    kind = fields.pop("kind")
    if kind not in registry:
        raise ValueError(f"kind must be one of {', '.join(registry)}, not {kind!r}")
    return registry[kind](**fields)


def _parse_durations(fields: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name.removesuffix("_seconds"): (
            value * SECOND if name.endswith("_seconds") else value
        )
        for name, value in fields.items()
    }


def _substitute_env_vars(value: Any, environment: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            name: _substitute_env_vars(nested, environment)
            for name, nested in value.items()
        }
    return Template(value).substitute(environment) if isinstance(value, str) else value
