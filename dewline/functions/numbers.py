"""Column expressions for numeric measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, rint, signum, when

from dewline.functions import ColumnOrName, as_column

# At or above this magnitude doubles are over 0.01 apart, so rounding to two decimals is a no-op.
_TWO_DECIMAL_PRECISION_LIMIT = 2.0**46


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def clamp(number: ColumnOrName, low: float, high: float) -> Column:
    """Clamp values to the inclusive range ``[low, high]``, preserving nulls."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)


def normalize_negative_zero(number: ColumnOrName) -> Column:
    """Replace -0.0 with 0.0."""
    return as_column(number) + 0.0


def round_hundredths(number: ColumnOrName) -> Column:
    """Round a double to two decimals using its exact binary value, with ties to even.

    Matches Python's ``round(x, 2)``: 2.675 is stored just below the midpoint and rounds to 2.67,
    whereas Spark's ``round`` and ``bround`` use the decimal representation and return 2.68.

    Scaling by 100 can create a false tie. Splitting the value into a single-precision part and a
    residual makes both products exact, which recovers the sign of the scaling error.
    """
    number = as_column(number)
    scaled = number * 100
    high_part = number.cast("float").cast("double")
    scaling_error = (high_part * 100 - scaled) + (number - high_part) * 100
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    adjusted = when(is_tie, scaled + signum(scaling_error) / 2).otherwise(scaled)
    rounded = normalize_negative_zero(rint(adjusted) / 100)
    return when(F.abs(number) >= _TWO_DECIMAL_PRECISION_LIMIT, number).otherwise(
        rounded
    )


def round_summation_error(mean: ColumnOrName) -> Column:
    """Round a mean to ten decimals so that summation order cannot affect a rounding tie."""
    mean = as_column(mean)
    fraction = nanvl(mean % 1, lit(0.0))
    return (mean - fraction) + rint(fraction * 1e10) / 1e10
