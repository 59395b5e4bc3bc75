"""Approximate statistics from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    xxhash64,
)

from dewline.functions.numbers import normalize_negative_zero
from dewline.functions.times import to_utc_date

# A KLL sketch of this size retains about 1,500 values, with rank error under 0.7 percentage points.
QUANTILE_SKETCH_SIZE = 512
# HyperLogLog with 2**14 buckets has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def temperature_sketches(windowed_df: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of the temperatures for each window and type name."""
    return (
        windowed_df.filter(isnotnull("temperature"))
        .groupBy("window_start", "type_name")
        .agg(
            count("*").alias("temperature_values"),
            kll_sketch_agg_double("temperature", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("event_date", to_utc_date("window_start"))
    )


def estimate_daily_quantiles(
    sketches_df: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Merge the sketches for each day and type name, and return one row per percentile."""
    quantile_structs = (
        struct(
            lit(percentile).alias("percent_level"),
            kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(
                "quantile"
            ),
        )
        for percentile in percentiles
    )
    return (
        sketches_df.groupBy("event_date", "type_name")
        .agg(
            F.sum("temperature_values").alias("temperature_values"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("*", inline(array(*quantile_structs)))
        .select(
            "event_date", "type_name", "percent_level", "temperature_values", "quantile"
        )
        .withColumnRenamed("quantile", "approx_temperature")
    )


def estimate_median_state_size(windowed_df: DataFrame) -> DataFrame:
    """Estimate the per-window state size of an exact streaming median.

    State size is measured as the number of distinct (type name, humidity) pairs.
    """
    pair_hash = xxhash64("type_name", normalize_negative_zero("humidity"))
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(pair_hash, DISTINCT_SKETCH_BITS)
    )
    return (
        windowed_df.filter(isnotnull("humidity"))
        .groupBy("window_start")
        .agg(
            count("*").alias("humidity_values"),
            approx_distinct.alias("approx_distinct_values"),
        )
    )
