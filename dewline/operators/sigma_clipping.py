"""Estimate the baseline temperature per type name with iterative sigma clipping.

Convergence can take dozens of iterations, but the retained values always form an interval. Spark
therefore aggregates the readings into a bounded-size histogram per type name, and a task iterates
on that histogram for as long as only whole bins are removed. Two-decimal values each have their own
bin, so they need just one pass over the readings. If a clipping bound falls inside a bin, Spark
re-aggregates the remaining readings for that type name.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, rint, var_pop

from dewline.functions.numbers import clamp
from dewline.operators.lookup import Lookup
from dewline.operators.quantiles import COARSE_LIMIT
from dewline.sources.files import materialize

_PROGRESS_SCHEMA = (
    "type_name STRING, total BIGINT, rounds INT, is_settled BOOLEAN, low DOUBLE, high DOUBLE, "
    "kept BIGINT, temperature_mean DOUBLE, temperature_sd DOUBLE"
)


def sigma_clip(readings_df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute sigma-clipped temperature statistics per type name.

    Outliers are removed until all values are within ``sigmas`` standard deviations of the mean.
    """
    if sigmas < 1:
        raise ValueError("below one standard deviation, every value could be removed")
    temperatures_df = readings_df.where(isnotnull("temperature")).select(
        "type_name", "temperature"
    )
    active_df = temperatures_df.withColumns({"total": lit(0), "rounds": lit(0)})
    converged_dfs = []
    while True:
        grouped_bins = _build_histograms(active_df).groupBy(
            "type_name", "total", "rounds"
        )
        clipped_df = grouped_bins.applyInPandas(
            lambda key, bins: _clip_histogram(key, bins, sigmas), _PROGRESS_SCHEMA
        )
        progress_df = materialize(clipped_df)
        converged_dfs.append(progress_df.where("is_settled"))
        unconverged = Lookup.of_stored(
            progress_df.where(~col("is_settled")), "type_name"
        )
        if unconverged.is_empty:
            break
        is_within_bounds = col("temperature").between(col("low"), col("high"))
        active_df = unconverged.join(temperatures_df, "inner").where(is_within_bounds)
    return (
        reduce(DataFrame.union, converged_dfs)
        .withColumn("removed", col("total") - col("kept"))
        .select(
            "type_name",
            "kept",
            "removed",
            "rounds",
            "temperature_mean",
            "temperature_sd",
        )
    )


def _build_histograms(active_df: DataFrame) -> DataFrame:
    bin_id = rint(clamp("temperature", -COARSE_LIMIT, COARSE_LIMIT) * 100).cast("int")
    return active_df.groupBy("type_name", "total", "rounds", bin_id.alias("cell")).agg(
        F.count("*").alias("copies"),
        avg("temperature").alias("center"),
        var_pop("temperature").alias("variance"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    )


def _clip_histogram(key: tuple, bins: pd.DataFrame, sigmas: float) -> pd.DataFrame:
    """Clip until convergence or a bound splits a bin, and return one ``_PROGRESS_SCHEMA`` row."""
    type_name, total_count, iterations = key
    total_count = total_count or bins["copies"].sum()
    remaining_bins = bins[["copies", "center", "variance", "low", "high"]].to_records(
        index=False
    )
    while True:
        retained_count, mean, stddev = _compute_moments(remaining_bins)
        max_deviation = sigmas * (stddev or 0.0)
        low = max(remaining_bins.low.min(), mean - max_deviation)
        high = min(remaining_bins.high.max(), mean + max_deviation)
        inside_mask = (remaining_bins.low >= low) & (remaining_bins.high <= high)
        outside_mask = (remaining_bins.high < low) | (remaining_bins.low > high)
        has_converged = inside_mask.all()
        iterations += not has_converged
        if has_converged or not (inside_mask | outside_mask).all():
            break
        remaining_bins = remaining_bins[inside_mask]
    return pd.DataFrame(
        [
            (
                type_name,
                total_count,
                iterations,
                has_converged,
                low,
                high,
                retained_count,
                mean,
                stddev,
            )
        ]
    )


def _compute_moments(bins: np.recarray) -> tuple[int, float, float | None]:
    """Return the count, mean and sample standard deviation, exact when all values are equal."""
    count = bins.copies.sum()
    if bins.low.min() == bins.high.max():
        return count, bins.low[0], 0.0 if count > 1 else None
    mean = np.average(bins.center, weights=bins.copies)
    sum_of_squares = np.sum(bins.copies * (bins.variance + (bins.center - mean) ** 2))
    return count, mean, math.sqrt(sum_of_squares / (count - 1))
