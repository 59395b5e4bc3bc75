"""Shifted timestamps for streaming watermarks.

Spark's initial watermark is the Unix epoch, so it would drop pre-1970 events as late, such as those
from a device whose clock was reset. Watermarks, windows and sessions therefore use event times
shifted forward by 2,000 years. The calendar repeats after that interval, including weekdays.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, timestamp_micros, unix_micros, window

from dewline.functions import ColumnOrName
from dewline.functions.times import (
    MICROSECOND,
    duration,
    epoch_micros,
    from_epoch_micros,
)
from dewline.windowing import Windowing

_WATERMARK_SHIFT_YEARS = 2000
WATERMARK_SHIFT = datetime(1 + _WATERMARK_SHIFT_YEARS, 1, 1) - datetime(1, 1, 1)


def to_watermark_time(event_time: ColumnOrName) -> Column:
    """Convert an event time to the shifted timestamp used for watermarks."""
    return timestamp_micros(epoch_micros(event_time) + WATERMARK_SHIFT // MICROSECOND)


def event_time_of(watermark_time: ColumnOrName) -> Column:
    """Convert a shifted timestamp back to event time; the inverse of ``to_watermark_time``."""
    return from_epoch_micros(
        unix_micros(watermark_time) - WATERMARK_SHIFT // MICROSECOND
    )


def parse_reported_watermark(text: str) -> datetime | None:
    """Parse a progress report's watermark as an event time, or return None if it is not set yet."""
    year, _, rest = text.partition("-")
    year = int(year) - _WATERMARK_SHIFT_YEARS
    return (
        datetime.fromisoformat(f"{year:04}-{rest}").replace(tzinfo=None)
        if year > 0
        else None
    )


def with_watermark(readings_df: DataFrame, delay: timedelta) -> DataFrame:
    """Add ``event_instant``, with a watermark that lags the maximum event time by ``delay``."""
    return (
        readings_df.filter(isnotnull("event_time"))
        .withColumn("event_instant", to_watermark_time("event_time"))
        .withWatermark("event_instant", duration(delay))
    )


def stream_window(windowing: Windowing) -> Column:
    """Return the windows containing ``event_instant``, offset to preserve event-time alignment."""
    intervals = (windowing.length, windowing.step, WATERMARK_SHIFT % windowing.step)
    return window("event_instant", *map(duration, intervals))


def with_window_bounds(windowed_df: DataFrame) -> DataFrame:
    """Replace ``window`` with ``window_start`` and ``window_end`` in event time."""
    bounds = {
        f"window_{bound}": event_time_of(f"window.{bound}")
        for bound in ("start", "end")
    }
    return windowed_df.withColumns(bounds).drop("window")
