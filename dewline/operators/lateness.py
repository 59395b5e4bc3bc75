"""Measure watermark data loss and latency on stored readings, assuming record-at-a-time processing.

Arrival order is defined by ``reading_id``, and all windows are tumbling.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from dewline.functions.times import HOUR, SECOND, floor_time, millis_between
from dewline.operators.aggregation import with_window_start
from dewline.operators.closings import (
    aggregate_arrivals_by_tick,
    compute_window_closures,
    flag_late,
)
from dewline.operators.lookup import Lookup
from dewline.operators.quantiles import nearest_rank, compute_order_statistics
from dewline.operators.ranges import max_before, with_running_aggregates
from dewline.sources.files import materialize, materialize_to_parquet
from dewline.windowing import BY_MINUTE, Windowing

SWEEP_DELAY_SECONDS = (0, 1, 5, 15, 30, 60, 300, 3600)


def find_late_arrivals(
    readings: DataFrame, windowing: Windowing = BY_MINUTE
) -> DataFrame:
    """Return late readings with the watermark at arrival and how far it was past the window end."""
    watermark = col("newest_seen") - windowing.delay
    window_end = col("window_start") + windowing.length
    late_readings = _with_prior_max_event_time(readings, windowing).filter("is_late")
    return late_readings.select(
        "reading_id",
        "type_id",
        "event_time",
        "window_start",
        watermark.alias("watermark_time"),
        millis_between(window_end, watermark).alias("late_by_ms"),
    )


def find_future_readings(
    readings: DataFrame,
    windowing: Windowing = BY_MINUTE,
    tolerance: timedelta = 5 * SECOND,
) -> DataFrame:
    """Return future-dated readings and the count of late arrivals while each set the watermark."""
    event_time = col("event_time")
    prior_max_time = col("newest_seen")
    is_future = event_time > col("proc_time") + tolerance
    flagged = _with_prior_max_event_time(readings, windowing).select(
        "reading_id", "type_id", "event_time", "proc_time", "newest_seen", "is_late"
    )
    late_or_future = materialize_to_parquet(
        flagged.filter(col("is_late") | is_future), "late-or-fast"
    )
    late_counts = (
        late_or_future.filter("is_late")
        .groupBy(prior_max_time.alias("event_time"))
        .count()
    )
    # Only the first reading with a new maximum event time advances the watermark, so that time
    # uniquely identifies it and the join has no duplicate keys.
    advances_watermark = prior_max_time.isNull() | (event_time > prior_max_time)
    future_readings = late_or_future.filter(is_future)
    return (
        future_readings.filter(advances_watermark)
        .join(late_counts, "event_time", "left")
        .unionByName(
            future_readings.filter(~advances_watermark), allowMissingColumns=True
        )
        .select(
            "reading_id",
            "type_id",
            millis_between("proc_time", event_time).alias("ahead_ms"),
            zeroifnull("count").alias("late_followers"),
        )
    )


def compute_late_loss_by_type(
    named_readings: DataFrame, windowing: Windowing = BY_MINUTE
) -> DataFrame:
    """Count late readings per type name under a global watermark and per-type-id watermarks."""
    sender_keys = {
        "sender_id": zeroifnull("type_id"),
        "is_anonymous": isnull("type_id"),
    }
    windowed = with_window_start(named_readings, windowing).withColumns(sender_keys)
    flagged = flag_late(windowed, windowing, name="late_shared")
    flagged = flag_late(flagged, windowing, by=list(sender_keys), name="late_own")
    per_window = flagged.groupBy("type_name", "window_start").agg(
        count("*").alias("total"),
        count_if("late_shared").alias("shared"),
        count_if("late_own").alias("own"),
    )
    return per_window.groupBy("type_name").agg(
        F.sum("total").alias("readings"),
        F.sum("shared").alias("late_shared"),
        F.sum("own").alias("late_own"),
        count_if(col("shared") == col("total")).alias("lost_windows"),
    )


def sweep_watermark_delays(
    readings: DataFrame,
    delay_seconds: Sequence[int] = SWEEP_DELAY_SECONDS,
    window_length: timedelta = BY_MINUTE.length,
) -> DataFrame:
    """Compute late-data loss for each watermark delay, evaluating all delays in two passes."""
    delays = {f"delay_{seconds}": seconds * SECOND for seconds in delay_seconds}
    ticks = aggregate_arrivals_by_tick(
        readings, "reading_id", [window_length, *delays.values()]
    )
    closing_by_delay = (
        F.min(when(col("delay") == delay, col("closing"))).alias(name)
        for name, delay in delays.items()
    )
    closures = compute_window_closures(
        ticks, window_length, list(delays.values())
    ).groupBy("window_start")
    late_by_delay = (
        count_if(col("reading_id") > col(name)).alias(name) for name in delays
    )
    per_window = (
        Lookup.of(closures.agg(*closing_by_delay), "window_start")
        .join(with_window_start(readings, Windowing(window_length)))
        .groupBy("window_start")
        .agg(count("*").alias("total"), *late_by_delay)
    )
    metrics_by_delay = (
        struct(
            lit(delay // SECOND).alias("delay_seconds"),
            zeroifnull(F.sum("total")).alias("readings"),
            zeroifnull(F.sum(name)).alias("late_readings"),
            (F.sum(name) / F.sum("total")).alias("late_share"),
            count_if(col(name) > 0).alias("minutes_hit"),
        )
        for name, delay in delays.items()
    )
    return per_window.agg(array(*metrics_by_delay).alias("outcomes")).select(
        inline("outcomes")
    )


def compute_close_latency(
    readings: DataFrame, windowing: Windowing = BY_MINUTE
) -> DataFrame:
    """Return each published window's closing reading and the latency from window end to close."""
    closed_at = min_by("proc_time", "reading_id").alias("closed_at")
    durations = [windowing.length, windowing.delay]
    ticks = materialize(
        aggregate_arrivals_by_tick(readings, "reading_id", durations, closed_at)
    )
    closures = (
        compute_window_closures(ticks, windowing.length, [windowing.delay])
        .join(
            ticks.select(col("first_arrival").alias("closing"), "closed_at"), "closing"
        )
        .select("window_start", col("closing").alias("closing_reading_id"), "closed_at")
    )
    latency = millis_between(col("window_start") + windowing.length, "closed_at")
    return (
        Lookup.of(closures, "window_start")
        .join(with_window_start(readings, windowing), "inner")
        .filter(col("reading_id") < col("closing_reading_id"))
        .groupBy(closures.columns)
        .agg(count("*").alias("on_time_readings"))
        .select("window_start", "on_time_readings", "closing_reading_id", "closed_at")
        .withColumn("latency_ms", latency)
    )


def count_open_windows(
    named_readings: DataFrame,
    windowing: Windowing = BY_MINUTE,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Count readings in the windows left open if the stream stopped at the end of each interval."""
    counts = materialize(
        with_window_start(named_readings, windowing)
        .withColumn("received_by", Windowing(interval).window("proc_time")["end"])
        .groupBy("received_by", "window_start", "type_name")
        .agg(count("*").alias("readings"), F.max("event_time").alias("newest"))
    )
    by_stop_time = counts.groupBy(col("received_by").alias("stop_time"))
    stop_times = with_running_aggregates(
        by_stop_time.agg(F.max("newest").alias("newest")),
        {"newest_before": max_before("newest")},
        order=["stop_time"],
    )
    watermark = greatest("newest", "newest_before") - windowing.delay
    # Event times exceed the watermark by at most the delay, which bounds the number of open windows
    # after the one containing the watermark.
    max_extra_windows = math.ceil(windowing.delay / windowing.length)
    window_offset = explode(sequence(lit(0), lit(max_extra_windows)))
    window_start = (
        floor_time(watermark, windowing.length) + col("step") * windowing.length
    )
    open_windows = stop_times.withColumn("step", window_offset).select(
        "stop_time", window_start.alias("window_start")
    )
    return (
        counts.join(open_windows, "window_start")
        .filter(col("received_by") <= col("stop_time"))
        .groupBy("stop_time", "window_start", "type_name")
        .agg(F.sum("readings").alias("readings"))
    )


def compute_delay_percentiles(
    named_readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of event-to-processing-time delay (ms) per type name."""
    delay_counts = materialize(
        named_readings.filter(isnotnull("event_time"))
        .groupBy(
            "type_name", millis_between("event_time", "proc_time").alias("delay_ms")
        )
        .count()
    )
    ranks = {
        f"p{percentile}_ms": nearest_rank(percentile) for percentile in percentiles
    }
    slow_count = when(col("delay_ms") > 5000, col("count")).otherwise(0)
    totals = delay_counts.groupBy("type_name").agg(
        F.sum("count").alias("readings"),
        F.max("delay_ms").alias("max_ms"),
        F.sum(slow_count).alias("over_5_seconds"),
    )
    return (
        compute_order_statistics(
            delay_counts, ["type_name"], "delay_ms", ranks, weight="count"
        )
        .join(totals, "type_name")
        .select("type_name", "readings", *ranks, "max_ms", "over_5_seconds")
    )


def _with_prior_max_event_time(readings: DataFrame, windowing: Windowing) -> DataFrame:
    """Add the maximum event time of earlier arrivals, for reports that need the exact value."""
    with_prior_max = with_running_aggregates(
        readings, {"newest_seen": max_before("event_time")}, order=["reading_id"]
    )
    close_threshold = col("window_start") + (windowing.length + windowing.delay)
    is_late = col("newest_seen") >= close_threshold
    return with_window_start(with_prior_max, windowing).withColumn("is_late", is_late)
