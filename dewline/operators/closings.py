"""Compute which arrival closes each window under record-at-a-time processing.

A window closes on the first arrival whose event time is at least the watermark delay past the
window end; all subsequent arrivals for that window are late. No global sort is needed: closing
arrivals are derived from an aggregate whose size depends on the time range rather than the row
count, and each reading is classified by joining to that aggregate.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, isnotnull, lit, stack

from dewline.functions.times import MICROSECOND, floor_time
from dewline.operators.aggregation import with_window_start
from dewline.operators.lookup import Lookup
from dewline.windowing import BY_MINUTE, Windowing


def flag_late(
    windowed: DataFrame,
    windowing: Windowing = BY_MINUTE,
    by: Sequence[str] = (),
    name: str = "is_late",
) -> DataFrame:
    """Add a boolean column ``name`` that flags readings arriving after their window closed.

    The input must have a ``window_start`` column, and ``reading_id`` defines arrival order.
    Watermarks are tracked per group of the ``by`` columns, which must be non-null.
    """
    closing_arrival = col("closing")
    windows_with_late_data = (
        _compute_closures_from_readings(windowed, "reading_id", windowing, by)
        .filter(col("last_arrival") > closing_arrival)
        .select(*by, "window_start", "closing")
    )
    is_late = coalesce(col("reading_id") > closing_arrival, lit(False))
    joined = Lookup.of(windows_with_late_data, *by, "window_start").join(windowed)
    return joined.select(*windowed.columns, is_late.alias(name))


def filter_publishable_readings(
    readings: DataFrame, arrival: str, windowing: Windowing = BY_MINUTE
) -> DataFrame:
    """Return the readings included in published results: on-time arrivals in closed windows."""
    closures = _compute_closures_from_readings(readings, arrival, windowing).select(
        "window_start", "closing"
    )
    return (
        Lookup.of(closures, "window_start")
        .join(with_window_start(readings, windowing), "inner")
        .filter(col(arrival) < col("closing"))
        .select(readings.columns)
    )


def aggregate_arrivals_by_tick(
    readings: DataFrame,
    arrival: str,
    durations: Sequence[timedelta],
    *extra_aggs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the first arrival, last arrival and ``extra_aggs`` per event-time bucket (tick).

    The tick length is the GCD of ``durations``, so all readings in a tick belong to the same window
    and close the same windows.
    """
    tick_length = (
        math.gcd(*(duration // MICROSECOND for duration in durations)) * MICROSECOND
    )
    return (
        readings.withColumn("tick", floor_time("event_time", tick_length))
        .groupBy(*by, "tick")
        .agg(
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
            *extra_aggs,
        )
    )


def compute_window_closures(
    ticks: DataFrame,
    window_length: timedelta,
    delays: Sequence[timedelta],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``last_arrival`` and ``closing`` (null if still open) per delay and non-empty window.

    Each tick yields two rows: one for the window containing it and one for the window it advances
    the watermark into. The closing arrival is the earliest one that advances the watermark into any
    later window.
    """
    tick, null = col("tick"), lit(None)
    event_row = (tick, col("last_arrival"), null)
    watermark_row = (tick - col("delay"), null, col("first_arrival"))
    stacked_rows = stack(lit(2), *event_row, *watermark_row).alias(
        "moment", "last_arrival", "reached_by"
    )
    later_windows = (
        Window.partitionBy("delay", *by)
        .orderBy(desc("window_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ticks.withColumn("delay", explode(lit(list(delays))))
        .select(*by, "delay", stacked_rows)
        .withColumn("window_start", floor_time("moment", window_length))
        .groupBy(*by, "delay", "window_start")
        .agg(
            F.max("last_arrival").alias("last_arrival"),
            F.min("reached_by").alias("reached_by"),
        )
        .withColumn("closing", F.min("reached_by").over(later_windows))
        .filter(isnotnull("last_arrival"))
    )


def _compute_closures_from_readings(
    readings: DataFrame, arrival: str, windowing: Windowing, by: Sequence[str] = ()
) -> DataFrame:
    if windowing.step != windowing.length:
        raise ValueError("lateness is defined for tumbling windows only")
    ticks = aggregate_arrivals_by_tick(
        readings, arrival, [windowing.length, windowing.delay], by=by
    )
    return compute_window_closures(ticks, windowing.length, [windowing.delay], by)
