import random
import statistics

import pytest

from dewline.operators.sigma_clipping import sigma_clip
from tests.rows import create_df, collect_sorted

NAMED_READINGS_SCHEMA = "type_name STRING, temperature DOUBLE"


def reference_sigma_clip(values):
    remaining, iterations = values, 0
    while True:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
        if inliers == remaining:
            return (
                len(remaining),
                len(values) - len(remaining),
                iterations,
                mean,
                stddev,
            )
        remaining, iterations = inliers, iterations + 1


def test_histogram_based_clipping_matches_python_reference(spark):
    rng = random.Random(10)
    groups = {
        "heavy tails": [round(rng.gauss(0, 1) / rng.random(), 2) for _ in range(3000)],
        "all in one cell": [20 + rng.gauss(0, 1e-4) for _ in range(1000)] + [20.004],
        "beyond the grid": [5000.0 + n for n in range(50)] + [1e9],
        "stuck but for a glitch": [0.1] * 300 + [85.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    actual = sigma_clip(create_df(spark, NAMED_READINGS_SCHEMA, rows)).collect()
    assert {row.type_name: row[1:] for row in actual} == {
        name: pytest.approx(reference_sigma_clip(values), rel=1e-9)
        for name, values in groups.items()
    }


def test_single_value_is_retained_with_null_stddev(spark):
    assert collect_sorted(
        sigma_clip(create_df(spark, NAMED_READINGS_SCHEMA, [("A", 4.5)]))
    ) == [("A", 1, 0, 0, 4.5, None)]
