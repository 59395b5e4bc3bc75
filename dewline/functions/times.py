"""Column expressions for TIMESTAMP_NTZ values interpreted as UTC.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values through the session time
zone, shifting timestamps in a daylight-saving gap. These helpers do not depend on that time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    expr,
    lit,
    lpad,
    rpad,
    split_part,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_millis,
    window,
)

from dewline.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def duration(span: timedelta) -> str:
    """Format a timedelta as an interval string for windows, watermarks and triggers."""
    return f"{span // MICROSECOND} microseconds"


def to_utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(time).cast("date")


def floor_time(time: ColumnOrName, window_size: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp.

    Uses ``window``, so only one is allowed per projection and rows with a null time are dropped.
    """
    return window(time, duration(window_size))["start"]


def intervals_between(
    start: ColumnOrName, end: ColumnOrName, span: timedelta
) -> Column:
    """Return the number of ``span`` intervals between two timestamps, truncated towards zero."""
    return call_function("div", as_column(end) - as_column(start), lit(span))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, floored even when negative."""
    return unix_millis(timestamp_micros(intervals_between(start, end, MICROSECOND)))


def epoch_micros(time: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    return intervals_between(_epoch(), time, MICROSECOND)


def epoch_millis(time: ColumnOrName) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return millis_between(_epoch(), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a UTC TIMESTAMP_NTZ."""
    return _epoch() + as_column(micros) * MICROSECOND


def to_instant(time: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(time))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return from_epoch_micros(unix_micros(instant))


def utc_now() -> Column:
    """Return the UTC processing time, which is constant within a query or micro-batch."""
    return from_instant(current_timestamp())


def clock_label(time: ColumnOrName) -> Column:
    """Format the time of day as 24-hour ``HH:mm``."""
    hour, minute = (
        lpad(extract(time).cast("string"), 2, "0") for extract in (F.hour, F.minute)
    )
    return concat(hour, lit(":"), minute)


def wire_time(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating rather than rounding."""
    text = as_column(time).cast("string")
    dot = lit(".")
    fraction = split_part(text, dot, lit(2))
    return concat(substring_index(text, ".", 1), dot, rpad(fraction, 3, "0"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
