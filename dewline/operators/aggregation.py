"""Batch aggregations of mean temperature and exact median humidity over stored readings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, try_divide, when

from dewline.functions import ColumnOrName, as_column
from dewline.functions.numbers import finite, round_hundredths, round_summation_error
from dewline.functions.times import HOUR, clock_label, to_utc_date, floor_time
from dewline.operators.quantiles import compute_medians
from dewline.schemas import RESULT_KEYS, UNKNOWN
from dewline.windowing import BY_MINUTE, Windowing


@dataclass(frozen=True, eq=False)
class FeedConfig:
    """Mapping from a feed's column names or expressions to the aggregation inputs.

    ``prepare`` is an optional preprocessing step. The key is output as the column ``key_name``,
    and the event time is a TIMESTAMP_NTZ interpreted as UTC.
    """

    key: ColumnOrName = "type_name"
    event_time: ColumnOrName = "event_time"
    temperature: ColumnOrName = "temperature"
    humidity: ColumnOrName = "humidity"
    key_name: str = "type_name"
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def readings(self, df: DataFrame) -> DataFrame:
        """Normalize to the standard schema: null keys become 'UNKNOWN', non-finite values null."""
        return (self.prepare(df) if self.prepare else df).select(
            coalesce(as_column(self.key).cast("string"), lit(UNKNOWN)).alias(
                self.key_name
            ),
            as_column(self.event_time).alias("event_time"),
            finite(as_column(self.temperature).cast("double")).alias("temperature"),
            finite(as_column(self.humidity).cast("double")).alias("humidity"),
        )


DEVICE_FEED = FeedConfig()


def compute_window_stats(
    df: DataFrame, windowing: Windowing = BY_MINUTE, feed: FeedConfig = DEVICE_FEED
) -> DataFrame:
    """Apply ``compute_group_stats`` per non-empty window and key; batch mode drops no late data."""
    windowed = with_window_start(feed.readings(df), windowing)
    stats = compute_group_stats(windowed, ["window_start", feed.key_name])
    return stats.withColumn("window_end", col("window_start") + windowing.length)


def compute_window_medians(
    readings: DataFrame, windowing: Windowing = BY_MINUTE
) -> DataFrame:
    """Compute only ``humidity_values`` and ``median_humidity`` per window and type name.

    Cheaper than ``compute_window_stats`` when the other statistics are not needed.
    """
    count = F.count("humidity").alias("humidity_values")
    medians = compute_medians(
        with_window_start(readings, windowing), RESULT_KEYS, "humidity", count
    )
    return medians.withColumnRenamed("median", "median_humidity")


def with_window_start(
    readings: DataFrame, windowing: Windowing = BY_MINUTE
) -> DataFrame:
    """Add ``window_start``. Readings with a null event time belong to no window and are dropped."""
    return readings.withColumn("window_start", windowing.window("event_time")["start"])


def count_and_mean_aggs() -> list[Column]:
    """Return aggregates for the row count, non-null measurement counts and mean temperature."""
    return [
        F.count("*").alias("readings"),
        F.count("temperature").alias("temperature_values"),
        avg("temperature").alias("avg_temperature"),
        F.count("humidity").alias("humidity_values"),
    ]


def compute_group_stats(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``count_and_mean_aggs`` and ``median_humidity`` per group.

    The result is unrounded and materialized.
    """
    stats = compute_medians(readings, keys, "humidity", *count_and_mean_aggs())
    return stats.withColumnRenamed("median", "median_humidity")


def humidity_total_aggs() -> list[Column]:
    """Return the partial aggregates ``compute_stats_from_totals`` needs per group and humidity."""
    return [
        F.count("*").alias("readings"),
        F.count("temperature").alias("temperature_values"),
        F.sum("temperature").alias("temperature_sum"),
    ]


def compute_stats_from_totals(
    totals: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute counts, mean temperature, median humidity and any extra ``aggs`` per group.

    Unlike medians, totals are additive and can be re-aggregated.
    """
    counts = (
        F.sum(column).alias(column) for column in ("readings", "temperature_values")
    )
    mean = try_divide(F.sum("temperature_sum"), F.sum("temperature_values"))
    stats = compute_medians(
        totals,
        keys,
        "humidity",
        *counts,
        mean.alias("avg_temperature"),
        *aggs,
        weight="readings"
    )
    return stats.withColumnRenamed("median", "median_humidity")


def compute_rollup_stats(readings: DataFrame) -> DataFrame:
    """Roll up statistics by hour, day and all time, per type name and overall (null name).

    Readings are pre-aggregated once by hour, type name and humidity, so only those totals are
    expanded into the six grouping sets.
    """
    hourly = (
        readings.withColumn("hour", floor_time("event_time", HOUR))
        .groupBy("hour", "type_name", "humidity")
        .agg(*humidity_total_aggs())
        .withColumn("day", to_utc_date("hour").cast("timestamp_ntz"))
    )
    group_cols = ["hour", "day", "type_name", "humidity"]
    grouping_sets = [
        [*period_cols, *name_cols, "humidity"]
        for period_cols in (["hour"], ["day"], [])
        for name_cols in (["type_name"], [])
    ]
    totals = hourly.groupingSets(grouping_sets, *group_cols).agg(
        *(F.sum(column).alias(column) for column in hourly.drop(*group_cols).columns)
    )
    grain = (
        when(isnotnull("hour"), "hour").when(isnotnull("day"), "day").otherwise("all")
    )
    return (
        compute_stats_from_totals(totals, ["type_name", "hour", "day"])
        .withColumns({"grain": grain, "period_start": coalesce("hour", "day")})
        .drop("hour", "day")
    )


def format_window_results(stats: DataFrame) -> DataFrame:
    """Format window statistics for consumers: round to two decimals and add an ``HH:mm`` label.

    The last bit of a floating-point sum depends on summation order. That error is removed from
    each mean first, so streaming runs, backfills and reruns publish identical results.
    """
    mean = col("avg_temperature")
    return stats.withColumn("avg_temperature", round_summation_error(mean)).withColumns(
        {
            "window_time": clock_label("window_start"),
            "avg_temperature": round_hundredths(mean),
            "median_humidity": round_hundredths("median_humidity"),
        }
    )
