"""Impute missing humidity values by linear regression on temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    regr_slope,
    when,
    zeroifnull,
)

from dewline.functions.numbers import clamp, finite
from dewline.models.training_data import (
    MIN_TRAINING_ROWS,
    has_valid_humidity,
    has_plausible_temperature,
)
from dewline.operators.lookup import Lookup
from dewline.schemas import HUMIDITY_RANGE


def fit_humidity_lines(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of humidity on temperature for each type id.

    The slope is zero if there are too few rows or the temperature is constant.
    """
    can_fit = (count("*") >= MIN_TRAINING_ROWS) & (
        F.min("temperature") < F.max("temperature")
    )
    return (
        _filter_valid_readings(readings)
        .filter(has_valid_humidity())
        .groupBy("type_id")
        .agg(
            count("*").alias("training_rows"),
            avg("temperature").alias("mean_temperature"),
            avg("humidity").alias("mean_humidity"),
            zeroifnull(when(can_fit, regr_slope("humidity", "temperature"))).alias(
                "slope"
            ),
        )
    )


def estimate_humidity(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Estimate missing humidity values, clamped to [0, 100]; null if the type has no model."""
    missing_humidity = _filter_valid_readings(readings).filter(
        finite("humidity").isNull()
    )
    centered_temperature = col("temperature") - col("mean_temperature")
    prediction = col("mean_humidity") + col("slope") * centered_temperature
    return (
        Lookup.of(models, "type_id")
        .join(missing_humidity)
        .select(
            "reading_id",
            "type_id",
            "temperature",
            zeroifnull("training_rows").alias("training_rows"),
            clamp(prediction, *HUMIDITY_RANGE).alias("estimated_humidity"),
        )
    )


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(isnotnull("type_id") & has_plausible_temperature())
