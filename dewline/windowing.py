"""Configuration for tumbling and sliding event-time windows."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from dewline.functions import ColumnOrName
from dewline.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    duration,
    epoch_micros,
    from_epoch_micros,
)


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned windows with an inclusive start and an exclusive end.

    A window closes once an event time at least ``delay`` past its end has been seen.
    Omit ``slide`` for tumbling windows.
    """

    length: timedelta = MINUTE
    delay: timedelta = 5 * SECOND
    slide: timedelta | None = None

    def __post_init__(self) -> None:
        if self.length <= timedelta(0):
            raise ValueError("the window length must be positive")
        if self.delay < timedelta(0):
            raise ValueError("the delay must not be negative")
        if self.slide is not None and not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and at most the window length")

    @property
    def step(self) -> timedelta:
        """The interval between consecutive window starts."""
        return self.slide or self.length

    def window(self, time_col: ColumnOrName) -> Column:
        """Return the ``(start, end)`` of each window containing the timestamp."""
        return F.window(time_col, duration(self.length), duration(self.step))

    def last_end(self, time_col: ColumnOrName) -> Column:
        """Return the end of the last window containing the timestamp."""
        micros = epoch_micros(time_col)
        return (
            from_epoch_micros(micros - pmod(micros, self.step // MICROSECOND))
            + self.length
        )


BY_MINUTE = Windowing()
