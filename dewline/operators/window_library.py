"""Built-in window functions, which also serve as examples of scalable implementations."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dewline.operators.sorted_batches import Columns
from dewline.operators.window_functions import KeyedWindow, WindowFunction

_METRICS = ("temperature", "humidity")


class _SeriesSummary(NamedTuple):
    """Mergeable summary of a sequence of consecutive values."""

    size: int
    extremes: list[float]  # [min, max], or a single value when size is 1
    inner_sum: float
    opening: float
    closing: float
    largest_jump: float


def _summarize_metrics(
    window: KeyedWindow, readings: Columns
) -> dict[str, _SeriesSummary]:
    summaries = {}
    for metric in _METRICS:
        values = readings[metric][np.isfinite(readings[metric])]
        if len(values) == 1:
            value = values.item()
            summaries[metric] = _SeriesSummary(1, [value], 0.0, value, value, 0.0)
        elif len(values) > 1:
            sorted_values = np.sort(values)
            max_jump = np.abs(values[1:] - values[:-1]).max()
            extremes = [sorted_values[0], sorted_values[-1]]
            inner_sum = sorted_values[1:-1].sum()
            summaries[metric] = _SeriesSummary(
                len(values), extremes, inner_sum, values[0], values[-1], max_jump
            )
    return summaries


def _merge_summaries(
    earlier: dict[str, _SeriesSummary], later: dict[str, _SeriesSummary]
) -> dict[str, _SeriesSummary]:
    merged = earlier | later
    for metric in earlier.keys() & later.keys():
        first, second = earlier[metric], later[metric]
        min_value, *inner, max_value = sorted(first.extremes + second.extremes)
        merged[metric] = _SeriesSummary(
            first.size + second.size,
            [min_value, max_value],
            first.inner_sum + second.inner_sum + sum(inner),
            first.opening,
            second.closing,
            max(
                first.largest_jump,
                second.largest_jump,
                abs(second.opening - first.closing),
            ),
        )
    return merged


def _finalize_trimmed_mean(courses: dict[str, _SeriesSummary]) -> Iterator[tuple]:
    for metric, summary in courses.items():
        if summary.size >= 3:
            mean = summary.inner_sum / (summary.size - 2)
            yield metric, summary.size, mean, summary.opening, summary.closing, summary.largest_jump


# For each metric with at least three values: the mean excluding one minimum and one maximum,
# the first and last values, and the largest absolute difference between consecutive values.
TRIMMED_MEAN_AND_JUMP = WindowFunction(
    schema=(
        "metric STRING, value_count BIGINT, trimmed_mean DOUBLE, "
        "opening DOUBLE, closing DOUBLE, largest_jump DOUBLE"
    ),
    inputs=_METRICS,
    apply=_summarize_metrics,
    merge=_merge_summaries,
    finish=_finalize_trimmed_mean,
)


class _TimeWeightedState(NamedTuple):
    """Partial integral of a temperature step function. Times are microseconds before window end."""

    size: int
    first_at: int
    last_at: int
    last_value: float
    area_until_last: float

    def area_until(self, remaining_us: int) -> float:
        return self.area_until_last + self.last_value * (self.last_at - remaining_us)


def _build_time_weighted_state(
    window: KeyedWindow, readings: Columns
) -> _TimeWeightedState | None:
    is_finite = np.isfinite(readings["temperature"])
    values = readings["temperature"][is_finite]
    if len(values) == 0:
        return None
    remaining_us = (
        np.datetime64(window.end, "us") - readings["event_time"][is_finite]
    ).astype(np.int64)
    area = values[:-1] @ (remaining_us[:-1] - remaining_us[1:])
    return _TimeWeightedState(
        len(values),
        int(remaining_us[0]),
        int(remaining_us[-1]),
        float(values[-1]),
        float(area),
    )


def _merge_time_weighted_states(
    earlier: _TimeWeightedState | None, later: _TimeWeightedState | None
) -> _TimeWeightedState | None:
    if earlier is None or later is None:
        return earlier or later
    area = earlier.area_until(later.first_at) + later.area_until_last
    return later._replace(
        size=earlier.size + later.size, first_at=earlier.first_at, area_until_last=area
    )


def _finalize_time_weighted_mean(steps: _TimeWeightedState | None) -> Iterator[tuple]:
    if steps is not None:
        yield steps.size, steps.area_until(0) / steps.first_at, steps.first_at // 1000


# Mean temperature per window, weighting each value by the time to the next one or the window end.
TIME_WEIGHTED_TEMPERATURE = WindowFunction(
    schema="value_count BIGINT, weighted_temperature DOUBLE, covered_ms BIGINT",
    inputs=("event_time", "temperature"),
    apply=_build_time_weighted_state,
    merge=_merge_time_weighted_states,
    finish=_finalize_time_weighted_mean,
)
