"""Time-series operations on per-minute results.

Inputs have one row per type name and minute, so high-volume types do not cause skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from dewline.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    clock_label,
    to_utc_date,
    epoch_micros,
    intervals_between,
)
from dewline.schemas import STAT_COLUMNS

# Smoothing works in blocks of this many half-lives, within which weights cannot underflow.
_BLOCK_HALF_LIVES = 128
# The weight of anything older than this many blocks underflows to zero as a double.
_BLOCKS_UNTIL_ZERO = 8


def find_gaps(minute_stats_df: DataFrame, min_gap_minutes: int = 10) -> DataFrame:
    """Return gaps of at least ``min_gap_minutes`` between consecutive results per type name."""
    return (
        minute_stats_df.select(
            "type_name",
            (col("window_start") + MINUTE).alias("gap_start"),
            lead("window_start").over(_series_window_spec()).alias("gap_end"),
        )
        .withColumn(
            "missing_minutes", intervals_between("gap_start", "gap_end", MINUTE)
        )
        .filter(col("missing_minutes") >= min_gap_minutes)
    )


def forward_fill_gaps(
    minute_stats_df: DataFrame, max_gap_minutes: int = 5
) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap_minutes``, leaving longer gaps entirely unfilled."""
    gap_minutes = (
        intervals_between(
            "window_start", lead("window_start").over(_series_window_spec()), MINUTE
        )
        - 1
    )
    minutes_to_fill = when(
        col("hole") <= max_gap_minutes, col("hole").cast("int")
    ).otherwise(0)
    return (
        minute_stats_df.withColumn("hole", gap_minutes)
        .withColumn("minutes_carried", explode(sequence(lit(0), minutes_to_fill)))
        .withColumn(
            "window_start", col("window_start") + col("minutes_carried") * MINUTE
        )
        .select("type_name", "window_start", *STAT_COLUMNS, "minutes_carried")
    )


def join_previous_day(minute_stats_df: DataFrame) -> DataFrame:
    """Pair each result with the result for the same type name exactly 24 hours earlier."""
    time_of_day_window = _series_window_spec("window_time")
    has_previous_day = (
        lag("window_start").over(time_of_day_window) == col("window_start") - DAY
    )
    comparison_cols = ("readings", *STAT_COLUMNS)
    previous_day_cols = (
        when(has_previous_day, lag(name).over(time_of_day_window)).alias(
            f"previous_{name}"
        )
        for name in comparison_cols
    )
    return (
        minute_stats_df.withColumn("window_time", clock_label("window_start"))
        .select(
            "window_start",
            "type_name",
            "window_time",
            *comparison_cols,
            *previous_day_cols,
        )
        .fillna(0, ["previous_readings"])
    )


def get_top_humidity_minutes(minute_stats_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` minutes by median humidity per day and type name.

    Ties are broken in favor of the earlier minute.
    """
    daily_window = Window.partitionBy("event_date", "type_name")
    rank = row_number().over(
        daily_window.orderBy(desc("median_humidity"), "window_start")
    )
    return (
        minute_stats_df.filter(isnotnull("median_humidity"))
        .withColumn("event_date", to_utc_date("window_start"))
        .withColumn("humidity_rank", rank)
        .filter(col("humidity_rank") <= top_n)
        .select(
            "event_date",
            "type_name",
            "humidity_rank",
            "window_start",
            "median_humidity",
        )
    )


def smooth_exponentially(
    minute_stats_df: DataFrame, half_life: timedelta = 10 * MINUTE
) -> DataFrame:
    """Add ``smoothed_temperature``, an exponential moving average with the given ``half_life``.

    The recurrence unrolls to a sum of independently decaying contributions. It is computed as a
    running sum within each time block, plus the decayed totals of earlier blocks.
    """
    half_life_micros = half_life // MICROSECOND
    block_micros = _BLOCK_HALF_LIVES * half_life_micros
    time_micros = col("clock")
    block_age = col("age")
    block_offset = pmod(time_micros, lit(block_micros))
    decay_factor = F.pow(
        0.5,
        (time_micros - lag(time_micros).over(_series_window_spec())) / half_life_micros,
    )
    contributions_df = minute_stats_df.withColumn(
        "clock", epoch_micros("window_start")
    ).withColumns(
        {
            "contribution": col("avg_temperature") * (1 - zeroifnull(decay_factor)),
            "block": time_micros - block_offset,
            "fade": F.pow(0.5, (block_micros - block_offset) / half_life_micros),
        }
    )
    sum_at_block_end = F.sum(col("contribution") * col("fade"))
    carry_df = (
        contributions_df.groupBy("type_name", "block")
        .agg(sum_at_block_end.alias("total"))
        .withColumn("age", explode(sequence(lit(1), lit(_BLOCKS_UNTIL_ZERO))))
        .groupBy(
            "type_name",
            (col("block") + block_age.cast("long") * block_micros).alias("block"),
        )
        .agg(
            F.sum(col("total") * F.pow(0.5, block_age * _BLOCK_HALF_LIVES)).alias(
                "inherited"
            )
        )
    )
    preceding_sum = sum_at_block_end.over(
        _series_window_spec("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    decayed_history = (zeroifnull("earlier") + zeroifnull("inherited")) / col("fade")
    return (
        contributions_df.withColumn("earlier", preceding_sum)
        .join(carry_df, ["type_name", "block"], "left")
        .select(
            *minute_stats_df.columns,
            (col("contribution") + decayed_history).alias("smoothed_temperature"),
        )
    )


def _series_window_spec(*extra_partition_cols: str) -> WindowSpec:
    return Window.partitionBy("type_name", *extra_partition_cols).orderBy(
        "window_start"
    )
