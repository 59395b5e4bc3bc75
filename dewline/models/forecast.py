"""Forecast each device type's hourly temperature from its daily cycle.

The model is the type's mean plus a sinusoid with a 24-hour period. Ridge regression shrinks the
coefficients towards the fleet-wide fit, so a type with few readings stays close to that fit.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, hour, lit, sin, struct

from dewline.functions.times import HOUR, floor_time
from dewline.models.training_data import MIN_TRAINING_ROWS, has_plausible_temperature
from dewline.operators.aggregation import with_window_start
from dewline.operators.lookup import Lookup
from dewline.sources.files import materialize
from dewline.windowing import Windowing

# Ridge penalty towards the fleet-wide coefficients, roughly the weight of two readings.
SHRINKAGE = 1.0

# Centered sums of products required by the normal equations.
_PRODUCTS = {
    "sine_sine": ("sine", "sine"),
    "sine_cosine": ("sine", "cosine"),
    "cosine_cosine": ("cosine", "cosine"),
    "sine_target": ("sine", "temperature"),
    "cosine_target": ("cosine", "temperature"),
}


def backtest(
    readings: DataFrame, type_lookup: Lookup, horizon: timedelta = 6 * HOUR
) -> DataFrame:
    """Hold out the feed's last ``horizon``, fit on the rest, and return forecasts with actuals."""
    feed_end = readings.agg(F.max("proc_time").alias("feed_end"))
    cutoff = feed_end.select(floor_time("feed_end", HOUR) - horizon).scalar()
    registered = type_lookup.join(
        readings.filter(has_plausible_temperature()), "left_semi"
    )
    is_past = col("window_start") < cutoff
    hourly = materialize(hourly_means(registered).withColumn("is_past", is_past))
    models = fit_daily_cycles(hourly.filter("is_past"))
    return forecast(hourly.filter(~col("is_past")), models).select(
        "type_id",
        "window_start",
        col("temperature").alias("actual_temperature"),
        "baseline_temperature",
        "forecast_temperature",
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the ``readings`` count and mean ``temperature`` per type id and hour."""
    return (
        with_window_start(readings, Windowing(HOUR))
        .groupBy("type_id", "window_start")
        .agg(count("*").alias("readings"), avg("temperature").alias("temperature"))
    )


def fit_daily_cycles(hourly: DataFrame) -> DataFrame:
    """Fit one model per type id with enough readings, from the output of ``hourly_means``."""
    n = _weighted_sum()
    means = (
        (_weighted_sum(x) / n).alias(f"mean_{x}")
        for x in ("sine", "cosine", "temperature")
    )
    products = (
        (_weighted_sum(x, y) - _weighted_sum(x) * _weighted_sum(y) / n).alias(name)
        for name, (x, y) in _PRODUCTS.items()
    )
    per_type = (
        _with_phase(hourly).groupBy("type_id").agg(n.alias("size"), *means, *products)
    )
    pooled = per_type.agg(*(F.sum(name).alias(name) for name in _PRODUCTS))
    return (
        per_type.filter(col("size") >= MIN_TRAINING_ROWS)
        .withColumn(
            "fleet",
            pooled.select(_solve_ridge_coefficients(lit(0.0), lit(0.0))).scalar(),
        )
        .select(
            "type_id",
            col("mean_temperature").alias("baseline_temperature"),
            "mean_sine",
            "mean_cosine",
            _solve_ridge_coefficients(col("fleet.sine"), col("fleet.cosine")).alias(
                "wave"
            ),
        )
    )


def forecast(hourly: DataFrame, models: DataFrame) -> DataFrame:
    """Add the baseline and forecast for each ``type_id`` and ``window_start`` that has a model."""
    prediction = col("baseline_temperature")
    for term in ("sine", "cosine"):
        prediction += col("wave")[term] * (col(term) - col(f"mean_{term}"))
    return (
        _with_phase(hourly)
        .join(models, "type_id")
        .select(
            *hourly.columns,
            "baseline_temperature",
            prediction.alias("forecast_temperature"),
        )
    )


def _with_phase(hourly: DataFrame) -> DataFrame:
    angle = hour("window_start") * (math.tau / 24)
    return hourly.withColumns({"sine": sin(angle), "cosine": cos(angle)})


def _weighted_sum(*factors: str) -> Column:
    """Sum the product of the ``factors`` columns, weighting each hour by its reading count."""
    return F.sum(math.prod(map(col, factors), start=col("readings")))


def _solve_ridge_coefficients(prior_sine: Column, prior_cosine: Column) -> Column:
    """Solve the 2x2 ridge normal equations using Cramer's rule."""
    a = col("sine_sine") + SHRINKAGE
    b = col("sine_cosine")
    d = col("cosine_cosine") + SHRINKAGE
    u = col("sine_target") + SHRINKAGE * prior_sine
    v = col("cosine_target") + SHRINKAGE * prior_cosine
    determinant = a * d - b * b
    sine = (u * d - v * b) / determinant
    cosine = (v * a - u * b) / determinant
    return struct(sine.alias("sine"), cosine.alias("cosine"))
