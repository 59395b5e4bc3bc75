import math
import random
import statistics

from pyspark.sql.functions import count

from dewline.operators.quantiles import (
    compute_medians,
    nearest_rank,
    compute_order_statistics,
)
from tests.rows import create_df


def generate_edge_case_groups() -> dict:
    rng = random.Random(3)
    return {
        "two decimals": [round(rng.gauss(50, 9), 2) for _ in range(2000)],
        "unrounded": [rng.gauss(0, 9) for _ in range(3001)],
        "crowded": [50 + rng.random() / 1e4 for _ in range(3000)],
        "neighbouring doubles": [1.5 + n * math.ulp(1.5) for n in range(400)]
        + [1.5001] * 2,
        "all magnitudes": [
            sign * 10.0**n for sign in (1, 1, -1) for n in range(-320, 308, 7)
        ],
        "one fine value": [1.0, 2.0, 2.001, 3.0],
        "zeros": [-0.0, 0.0, 0.0, 5e-324, -5e-324],
        None: [0.123, 0.456],
    }


def test_medians_are_exact_for_edge_case_values(spark, any_scale):
    groups = generate_edge_case_groups()
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = create_df(
        spark, "key STRING, value DOUBLE", [*rows, ("no values", None)]
    )
    actual = compute_medians(
        values_df, ["key"], "value", count("value").alias("size")
    ).collect()
    expected = {
        key: (len(values), statistics.median(values)) for key, values in groups.items()
    }
    assert {row.key: (row.size, row.median) for row in actual} == expected | {
        "no values": (0, None)
    }


def test_weighted_median_treats_weights_as_frequencies(spark):
    rows = [
        ("coarse", 1.0, 3 * 10**9),
        ("coarse", 2.0, 10**9),
        ("coarse", 4.0, 2 * 10**9),
    ]
    rows += [("fine", value + 2**-10, weight) for _, value, weight in rows]
    counts_df = create_df(spark, "key STRING, value DOUBLE, copies BIGINT", rows)
    actual = compute_medians(counts_df, ["key"], "value", weight="copies").collect()
    assert dict(actual) == {"coarse": 1.5, "fine": 1.5 + 2**-10}


def test_integer_percentiles_match_sorted_list_reference(spark):
    rng = random.Random(4)
    values = [int(rng.lognormvariate(12, 1)) - 50_000 for _ in range(5000)]
    values += [2**62 + n for n in range(100)]
    percentiles = (1, 50, 95, 99, 100)
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}
    values_df = create_df(
        spark, "key INT, value BIGINT", [(1, value) for value in values]
    )
    (actual,) = (
        compute_order_statistics(values_df, ["key"], "value", ranks)
        .drop("key")
        .collect()
    )
    assert list(actual) == [
        sorted(values)[math.ceil(p * len(values) / 100) - 1] for p in percentiles
    ]
