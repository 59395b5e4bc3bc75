"""Time-series queries over each device type's minute aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from dewline.operators import series
from dewline.operators.aggregation import (
    compute_window_stats,
    compute_window_medians,
    with_window_start,
)
from dewline.plans.inputs import load_enriched_readings


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps of ten or more minutes in which a type has no readings.

    Empty windows produce no rows, so outages are otherwise easy to miss. Only gaps between two
    readings are reported.
    """
    windowed = with_window_start(load_enriched_readings(spark, data_dir))
    return series.find_gaps(windowed.select("type_name", "window_start").distinct())


def gap_filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps of up to five minutes in each type's minute aggregates for charting.

    ``minutes_carried`` is zero for observed rows. Longer gaps are left entirely unfilled so that
    outages remain visible.
    """
    return series.forward_fill_gaps(
        compute_window_stats(load_enriched_readings(spark, data_dir))
    )


def day_over_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each minute aggregate to the previous day's for the same type and time of day.

    This removes daily seasonality from the comparison. If the earlier window had no readings,
    its temperature and humidity are left null.
    """
    return series.join_previous_day(
        compute_window_stats(load_enriched_readings(spark, data_dir))
    )


def most_humid_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most humid minutes per day and type.

    Useful as a starting point for investigating condensation. Minutes are ranked by median
    humidity so that a single outlier does not determine the ranking.
    """
    return series.get_top_humidity_minutes(
        compute_window_medians(load_enriched_readings(spark, data_dir))
    )


def smoothed_minute_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each type's per-minute mean temperature with a ten-minute half-life.

    Shows the trend when sparse readings make individual minutes noisy. Weights decay with elapsed
    time, so values from before a long gap have little influence.
    """
    minute_averages = (
        with_window_start(load_enriched_readings(spark, data_dir))
        .filter("temperature IS NOT NULL")
        .groupBy("type_name", "window_start")
        .agg(avg("temperature").alias("avg_temperature"))
    )
    return series.smooth_exponentially(minute_averages)
