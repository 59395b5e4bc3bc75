"""Filters and thresholds for selecting training data."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from dewline.schemas import HUMIDITY_RANGE

# Temperatures outside this range, in degrees Celsius, are treated as sensor errors.
TEMPERATURE_RANGE = (-50.0, 80.0)

# Minimum number of readings required to fit a per-type model.
MIN_TRAINING_ROWS = 10


def has_plausible_temperature() -> Column:
    """Check whether the temperature is within ``TEMPERATURE_RANGE``."""
    return col("temperature").between(*TEMPERATURE_RANGE)


def has_valid_humidity() -> Column:
    """Check whether the humidity is within the physically possible ``HUMIDITY_RANGE``."""
    return col("humidity").between(*HUMIDITY_RANGE)
