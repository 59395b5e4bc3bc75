"""Exact baseline statistics and outlier detection for each type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from dewline.functions.times import to_utc_date
from dewline.operators.lookup import Lookup
from dewline.operators.quantiles import is_low_precision, compute_medians
from dewline.sources.files import materialize

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
_MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def compute_climate_profiles(readings_df: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev and correlation of temperature and humidity per type name."""
    x = when(isnotnull("humidity"), col("temperature"))
    y = when(isnotnull("temperature"), col("humidity"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Avoid F.corr, which fails with a divide-by-zero error on a constant column.
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return readings_df.groupBy("type_name").agg(
        *_moment_aggs("temperature"),
        *_moment_aggs("humidity"),
        when(both_vary, correlation).alias("correlation"),
    )


def find_daily_outliers(
    readings_df: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_readings: int = 10
) -> DataFrame:
    """Return readings whose absolute modified z-score for temperature exceeds ``threshold``.

    Scores use the median and median absolute deviation (MAD) per day and type name.
    """
    keys = ["event_date", "type_name"]
    valid_df = readings_df.dropna(subset=["event_time", "temperature"]).withColumn(
        "event_date", to_utc_date("event_time")
    )
    counts_df = materialize(valid_df.groupBy(*keys, "temperature").count())
    medians_df = (
        compute_medians(
            counts_df,
            keys,
            "temperature",
            F.sum("count").alias("readings"),
            weight="count",
        )
        .filter(col("readings") >= min_readings)
        .select(*keys, col("median").alias("median_temperature"))
    )
    deviation = col("temperature") - col("median_temperature")
    mad_df = compute_medians(
        Lookup.of_stored(medians_df, *keys).join(counts_df, "inner"),
        medians_df.columns,
        F.abs(deviation),
        weight="count",
        coarse=is_low_precision("temperature"),
    ).withColumnRenamed("median", "spread")
    score = (_MODIFIED_Z_SCALE * deviation / col("spread")).alias("score")
    return (
        Lookup.of_stored(mad_df.filter(col("spread") > 0), *keys)
        .join(valid_df, "inner")
        .select(
            "reading_id",
            "type_name",
            "event_time",
            "temperature",
            "median_temperature",
            score,
        )
        .filter(F.abs("score") > threshold)
    )


def _moment_aggs(col_name: str) -> list[Column]:
    # Rounding errors from merging partial moments can give a constant column nonzero variance.
    is_constant = (count(col_name) > 1) & (F.min(col_name) == F.max(col_name))
    return [
        count(col_name).alias(f"{col_name}_values"),
        avg(col_name).alias(f"{col_name}_mean"),
        when(is_constant, 0.0).otherwise(stddev_samp(col_name)).alias(f"{col_name}_sd"),
    ]
